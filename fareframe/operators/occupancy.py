"""How many trips are under way at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_micros(ts: str) -> Column:
    """A wall-clock time as a number of microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(ts))


def _hour_start(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(_HOUR))


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Per date with a trip under way: the most at one moment, and the first moment with that many.

    A trip counts from its pickup until just before its dropoff.  Trips are cut at full hours, so each
    hour is counted by itself and no window has to order a whole day.  Starts and ends at the same
    moment are summed before the shuffle.
    """
    hours = (
        trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
        .select(wall_clock_micros("pickup_datetime").alias("start"), wall_clock_micros("dropoff_datetime").alias("end"))
        .select(
            "start",
            "end",
            F.explode(F.sequence(_hour_start(F.col("start")), _hour_start(F.col("end") - 1), F.lit(_HOUR))).alias("hour"),
        )
    )
    starts = F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    ends_within = F.col("end") < F.col("hour") + _HOUR
    changes = (
        hours.select("hour", F.inline(F.when(ends_within, F.array(starts, ends)).otherwise(F.array(starts))))
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    under_way = changes.select("at", F.sum("change").over(Window.partitionBy("hour").orderBy("at")).alias("trips"))
    time = F.expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, CAST(at AS DECIMAL(20, 0)) / 1000000)")
    # Of equal counts, the one with the smallest time is the largest pair of count and negated time.
    return (
        under_way.groupBy(F.floor(F.col("at") / (24 * _HOUR)).alias("day"))
        .agg(F.max(F.struct("trips", (-F.col("at")).alias("before"))).alias("peak"))
        .select("peak.trips", (-F.col("peak.before")).alias("at"))
        .select(F.to_date(time).alias("trip_date"), F.col("trips").alias("peak_trips"), time.alias("peak_time"))
    )
