"""Unbroken periods of demand per pickup zone, kept up to date while trip files arrive.

Two pickups of a zone belong to one period if at most ``gap`` lies between them, directly or through
others.  Pickups in the same slot of that length always do, so the stream only keeps one row per zone and
slot: its first and last pickup, trips and revenue.  These are plain sums and extremes, so the order of
arrival does not matter.  There is no watermark: a row counts however late it comes, and may extend a
period or join two.  The state grows with the time that the trips span, not with their number.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareframe.functions.schema import map_source_names
from fareframe.operators.occupancy import wall_clock_micros
from fareframe.operators.series import cents
from fareframe.streaming.aggregates import start_running_result

HALF_AN_HOUR = timedelta(minutes=30)


def zone_slots(trips: DataFrame, gap: timedelta = HALF_AN_HOUR) -> DataFrame:
    """Pickups of each zone within slots as long as ``gap``; ``trips`` may be a stream."""
    slot = F.floor(wall_clock_micros("pickup_datetime") / (gap // timedelta(microseconds=1)))
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy("pickup_location_id", slot.alias("slot"))
        .agg(
            F.min("pickup_datetime").alias("period_start"),
            F.max("pickup_datetime").alias("period_end"),
            F.count("*").alias("trips"),
            F.sum(cents(F.col("total_amount"))).alias("total_amount"),
        )
    )


def busy_periods(slots: DataFrame, gap: timedelta = HALF_AN_HOUR) -> DataFrame:
    """The periods that ``slots`` make up: zone, first and last pickup, trips and revenue."""
    by_time = Window.partitionBy("pickup_location_id").orderBy("slot")
    follows = F.col("period_start") <= F.lag("period_end").over(by_time) + F.lit(gap)
    return (
        slots.withColumn("begins", F.when(follows, 0).otherwise(1))
        .withColumn("period", F.sum("begins").over(by_time))
        .groupBy("pickup_location_id", "period")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("trips").alias("trips"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("total_amount"),
        )
        .drop("period")
    )


def start_busy_periods(
    source: DataFrame,
    result_folder: str,
    checkpoint: str,
    gap: timedelta = HALF_AN_HOUR,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to the periods of all trips that the ``source`` stream has brought."""
    slots = zone_slots(map_source_names(source), gap)
    return start_running_result(
        slots, lambda known: busy_periods(known, gap), result_folder, checkpoint, available_now, processing_time
    )
