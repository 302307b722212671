"""Streaming jobs over the trip source files, run to completion over what has arrived.

Each entry point streams ``<data_dir>/trip_records.parquet``, a file or a folder of part files, with ``availableNow``: every file present is processed in micro-batches, progress is kept in
a checkpoint, and the query stops.  Started again with the same checkpoint it would take only new
files; a continuous deployment uses the same functions with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareframe.plans.cleaning import CLEANED_TRIPS_SQL
from fareframe.plans.ingest import INGEST_TRIP_FILES_SQL
from fareframe.sources.workspace import scratch_path
from fareframe.streaming.aggregates import read_folder, start_daily_revenue, start_trip_features
from fareframe.streaming.ingest import ingest_new_files, read_trip_table
from fareframe.streaming.periods import start_busy_periods
from fareframe.streaming.sources import trip_file_stream

# A stream reads folders; as a pattern, the path may also be a single file.
SOURCE_PATTERN = "trip_records.parque[t]"

STREAM_INGEST_TRIP_FILES_SQL = INGEST_TRIP_FILES_SQL

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(coalesce(sum(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan'
                              THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0) AS DOUBLE) AS total_amount
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

STREAM_TRIP_FEATURES_SQL = CLEANED_TRIPS_SQL.replace(
    "FROM taxi_trips",
    """FROM (SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
                passenger_count, trip_distance, fare_amount, CAST(payment_type AS SMALLINT) AS payment_type,
                total_amount FROM trip_records)""",
).replace("FROM f)", "FROM c)")


STREAM_BUSY_PERIODS_SQL = """
WITH t AS (SELECT PULocationID AS zone, tpep_pickup_datetime AS moment,
                  CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN CAST(total_amount AS DECIMAL(18, 2)) END AS amount FROM trip_records),
s AS (SELECT *, CASE WHEN moment <= lag(moment) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM t WINDOW w AS (PARTITION BY zone ORDER BY moment)),
p AS (SELECT *, sum(begins) OVER (PARTITION BY zone ORDER BY moment ROWS UNBOUNDED PRECEDING) AS period FROM s)
SELECT zone AS pickup_location_id, min(moment) AS period_start, max(moment) AS period_end, count(*) AS trips,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_amount
FROM p GROUP BY zone, period
"""


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip source files into a new typed trip table folder and return its rows."""
    table = scratch_path(spark, "streamed-trips")
    ingest_new_files(spark, f"{data_dir}/{SOURCE_PATTERN}", table, scratch_path(spark, "streamed-trips-checkpoint"))
    return read_trip_table(spark, table)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily trips and revenue over the streamed source files, after all have arrived."""
    result = scratch_path(spark, "daily-revenue")
    query = start_daily_revenue(
        trip_file_stream(spark, f"{data_dir}/{SOURCE_PATTERN}"),
        result,
        scratch_path(spark, "daily-revenue-checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return read_folder(spark, result)


def stream_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, featured rows of the streamed source files, as appended to a feature table."""
    table = scratch_path(spark, "trip-features")
    query = start_trip_features(
        trip_file_stream(spark, f"{data_dir}/{SOURCE_PATTERN}"),
        table,
        scratch_path(spark, "trip-features-checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return read_folder(spark, table)


def stream_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods of demand per pickup zone over the streamed source files, after all have arrived."""
    result = scratch_path(spark, "busy-periods")
    source = trip_file_stream(spark, f"{data_dir}/{SOURCE_PATTERN}")
    start_busy_periods(source, result, scratch_path(spark, "busy-periods-checkpoint"), available_now=True).awaitTermination()
    return read_folder(spark, result)
