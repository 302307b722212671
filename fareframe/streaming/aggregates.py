"""Streaming daily revenue and per-trip features over arriving trip files.

Daily revenue keeps one running row per pickup date in the query's state store (no watermark:
rows for old dates still count, and the state is bounded by the number of dates, not trips).
Every micro-batch writes the complete running result as a version of its own, so re-running a
batch rewrites the same version, and a failed write leaves the one before in place.

Per-trip features need no state: each arriving row is completed, featured and appended through
the file sink, whose commit log makes the appends exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareframe.functions.features import add_trip_features
from fareframe.functions.schema import map_source_names, payment_code
from fareframe.operators.cleaning import CLEANING_COLUMNS, complete
from fareframe.operators.series import cents
from fareframe.sources.workspace import remove_folder
from fareframe.streaming.sources import trigger_options


def daily_revenue_state(trips: DataFrame) -> DataFrame:
    """Running trips and exact revenue per pickup date of a stream with trip table names."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents(F.col("total_amount"))).alias("_revenue"))
    )


def start_running_result(
    totals: DataFrame,
    result: Callable[[DataFrame], DataFrame],
    result_folder: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to ``result`` of the running aggregates ``totals``.

    Of the versions that this run writes, the last two stay, so that a reader can finish with the one before.
    """
    versions: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.append(f"{result_folder}/version={batch_id}")
        result(batch).write.mode("overwrite").parquet(versions[-1])
        while len(versions) > 2:
            remove_folder(batch.sparkSession, versions.pop(0))

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def start_daily_revenue(
    source: DataFrame,
    result_folder: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to the running daily totals of the ``source`` stream."""
    totals = daily_revenue_state(map_source_names(source))

    def result(totals: DataFrame) -> DataFrame:
        return totals.select("pickup_date", "trips", F.coalesce(F.col("_revenue"), F.lit(0)).cast("double").alias("total_amount"))

    return start_running_result(totals, result, result_folder, checkpoint, available_now, processing_time)


def trip_feature_rows(source: DataFrame) -> DataFrame:
    """Complete rows of a source stream (or frame) with the four trip features."""
    mapped = map_source_names(source).withColumn("payment_type", payment_code(F.col("payment_type")))
    kept = mapped.select(*CLEANING_COLUMNS).where(complete(mapped, CLEANING_COLUMNS))
    return add_trip_features(kept)


def start_trip_features(
    source: DataFrame,
    table_folder: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append featured complete rows of the ``source`` stream to the table at ``table_folder``."""
    return (
        trip_feature_rows(source)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a streamed result; of one kept in versions, the latest."""
    rows = spark.read.parquet(folder)
    if "version" not in rows.columns:
        return rows
    return rows.where(F.col("version") == rows.agg(F.max("version")).first()[0]).drop("version")
