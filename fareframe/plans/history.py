"""The whole trip history: every table and file layout together, and what loading lost or repeated.

Two rows are the same trip when all 19 columns are equal.  Spark's grouping compares them as needed
here: NULL with NULL and NaN with NaN are equal, 0.0 equals -0.0, and text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareframe.functions.schema import TRIP_TABLE_COLUMNS
from fareframe.operators.drift import value_drift
from fareframe.operators.series import cents
from fareframe.plans.cleaning import MEASURE_COLUMNS
from fareframe.plans.ingest import INGEST_LEGACY_TRIP_FILES_SQL, INGEST_TRIP_FILES_SQL, converted_rows, split_by_rules
from fareframe.sources import tables
from fareframe.sources.files import read_table_file
from fareframe.sources.workspace import fresh_table_name, materialize

TRIP_HISTORY_SQL = f"""
SELECT DISTINCT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month
FROM (SELECT * FROM taxi_trips
      UNION ALL SELECT * EXCLUDE (trip_id) FROM loaded_trips
      UNION ALL SELECT * FROM ({INGEST_TRIP_FILES_SQL}) current_files
      UNION ALL SELECT * FROM ({INGEST_LEGACY_TRIP_FILES_SQL}) older_files) every_trip
"""

TRIP_LOAD_RECONCILIATION_SQL = f"""
WITH copies AS (
  SELECT * EXCLUDE (side), count(*) FILTER (WHERE side = 'delivered') AS delivered,
         count(*) FILTER (WHERE side = 'stored') AS stored
  FROM (SELECT *, 'delivered' AS side FROM ({INGEST_TRIP_FILES_SQL}) files
        UNION ALL SELECT *, 'stored' FROM taxi_trips) both_sides
  GROUP BY ALL)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(sum(delivered) AS BIGINT) AS delivered_rows,
       CAST(sum(stored) AS BIGINT) AS stored_rows,
       CAST(sum(greatest(delivered - stored, 0)) AS BIGINT) AS missing_rows,
       CAST(sum(greatest(stored - delivered, 0)) AS BIGINT) AS surplus_rows
FROM copies GROUP BY 1
"""

TRIP_VALUE_DRIFT_SQL = f"""
WITH v AS (
  SELECT column_name, side, CASE WHEN CAST(value AS VARCHAR) <> 'nan' THEN value END AS value FROM (
    SELECT 1 AS side, {", ".join(MEASURE_COLUMNS)} FROM ({INGEST_TRIP_FILES_SQL}) files
    UNION ALL SELECT 0, {", ".join(MEASURE_COLUMNS)} FROM taxi_trips) both_sides
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(MEASURE_COLUMNS)}))),
n AS (SELECT column_name, count(value) FILTER (side = 1) AS a, count(value) FILTER (side = 0) AS b,
             count(*) FILTER (side = 1) AS rows_a, count(*) FILTER (side = 0) AS rows_b FROM v GROUP BY 1),
g AS (SELECT column_name, value, sum(count(*) FILTER (side = 1)) OVER w AS a, sum(count(*) FILTER (side = 0)) OVER w AS b
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2 WINDOW w AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, n.a AS delivered_values, n.b AS stored_values, (rows_a - n.a) / rows_a AS delivered_missing_share,
       (rows_b - n.b) / rows_b AS stored_missing_share, max(abs(g.a / n.a - g.b / n.b)) AS largest_gap
FROM n LEFT JOIN g USING (column_name) GROUP BY ALL
"""

REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (
  SELECT pickup_month, count(*) AS trips,
         CAST(coalesce(sum(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan'
                                THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0) AS DOUBLE) AS total_amount
  FROM ({TRIP_HISTORY_SQL}) h WHERE pickup_month IS NOT NULL GROUP BY 1)
SELECT m.pickup_month, m.trips, m.total_amount, p.trips AS previous_year_trips, p.total_amount AS previous_year_amount,
       CASE WHEN p.total_amount > 0 THEN (m.total_amount - p.total_amount) / p.total_amount * 100 END AS change_pct
FROM m LEFT JOIN m p ON p.pickup_month = m.pickup_month - INTERVAL 1 YEAR
"""


def pickup_month() -> Column:
    """The first day of the pickup's month."""
    return F.trunc(F.to_date("pickup_datetime"), "MM")


def distinct_trips(*sources: DataFrame) -> DataFrame:
    """Each trip of ``sources`` (frames with the trip table's columns) once, with its ``pickup_month``."""
    every_trip = sources[0].select(*TRIP_TABLE_COLUMNS)
    for source in sources[1:]:
        every_trip = every_trip.unionByName(source.select(*TRIP_TABLE_COLUMNS))
    return every_trip.distinct().withColumn("pickup_month", pickup_month())


def write_by_month(history: DataFrame, table: str) -> DataFrame:
    """Write ``history`` to new ``table`` with a folder per pickup month, so that a month is read alone.

    Rows are rebalanced by month first: a small month makes one file, and a large one is split.
    """
    history.hint("rebalance", F.col("pickup_month")).write.partitionBy("pickup_month").format("parquet").saveAsTable(table)
    return history.sparkSession.table(table)


def add_to_history(delivered: DataFrame, table: str) -> DataFrame:
    """Add the trips of ``delivered`` that the history in ``table`` lacks; returns what changed per month.

    Only months with delivered trips are compared, and new trips go to new files beside the stored ones,
    all at once when the last is written.  So other months stay as they are, a failed run leaves the history
    as it was, and a second run with the same trips adds nothing.
    """
    spark = delivered.sparkSession

    def per_month(trips: DataFrame, name: str) -> DataFrame:
        return materialize(trips.groupBy("pickup_month").agg(F.count("*").alias(name)))

    before = per_month(spark.table(table), "trips_before")
    arrived = per_month(delivered.select(pickup_month().alias("pickup_month")), "delivered_rows")
    months = [row["pickup_month"] for row in arrived.collect()]
    stored = spark.table(table).where(F.col("pickup_month").isin([m for m in months if m]) | (F.col("pickup_month").isNull() & F.lit(None in months)))
    missing = copies_on_each_side(delivered, stored).where("_stored = 0").select(*TRIP_TABLE_COLUMNS, pickup_month().alias("pickup_month"))
    missing.hint("rebalance", F.col("pickup_month")).write.mode("append").partitionBy("pickup_month").format("parquet").saveAsTable(table)
    after = per_month(spark.table(table), "trips_after")

    counts = before.unionByName(arrived, allowMissingColumns=True).unionByName(after, allowMissingColumns=True)
    before, arrived, after = (F.coalesce(F.sum(name), F.lit(0)) for name in ("trips_before", "delivered_rows", "trips_after"))
    return counts.groupBy("pickup_month").agg(
        before.alias("trips_before"), arrived.alias("delivered_rows"), (after - before).alias("trips_added"), after.alias("trips_after")
    )


def update_trip_history(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Add the trip files of both layouts in ``data_dir`` to the history in ``table``; bad older rows are quarantined."""
    accepted, rejected = split_by_rules(read_table_file(spark, data_dir, "trip_records_legacy"))
    tables.replace(rejected, fresh_table_name(spark, "trip_history_quarantine"))
    delivered = converted_rows(read_table_file(spark, data_dir, "trip_records"))
    return add_to_history(delivered.unionByName(accepted), table)


def _history_sources(spark: SparkSession, data_dir: str) -> tuple[list[DataFrame], DataFrame]:
    """Trips of all tables and file layouts, and the older files' rows that cannot be converted."""
    accepted, rejected = split_by_rules(read_table_file(spark, data_dir, "trip_records_legacy"))
    stored = [read_table_file(spark, data_dir, name) for name in ("taxi_trips", "loaded_trips")]
    return [*stored, converted_rows(read_table_file(spark, data_dir, "trip_records")), accepted], rejected


def consolidate_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips of every table and file layout once, stored by month; bad older rows are quarantined."""
    sources, rejected = _history_sources(spark, data_dir)
    tables.replace(rejected, fresh_table_name(spark, "trip_history_quarantine"))
    return write_by_month(distinct_trips(*sources), fresh_table_name(spark, "trip_history"))


def copies_on_each_side(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct trip with how often it is ``_delivered`` and ``_stored``."""
    sides = [
        df.select(*TRIP_TABLE_COLUMNS, F.lit(a).alias("_delivered"), F.lit(b).alias("_stored"))
        for df, a, b in ((delivered, 1, 0), (stored, 0, 1))
    ]
    return (
        sides[0]
        .unionByName(sides[1])
        .groupBy(*TRIP_TABLE_COLUMNS)
        .agg(F.sum("_delivered").alias("_delivered"), F.sum("_stored").alias("_stored"))
    )


def load_differences(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Per pickup date: rows on each side, copies delivered but not stored, and copies stored beyond those."""
    copies = copies_on_each_side(delivered, stored)

    def beyond(more: str, less: str) -> Column:
        return F.sum(F.greatest(F.col(more) - F.col(less), F.lit(0)))

    return copies.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.sum("_delivered").alias("delivered_rows"),
        F.sum("_stored").alias("stored_rows"),
        beyond("_delivered", "_stored").alias("missing_rows"),
        beyond("_stored", "_delivered").alias("surplus_rows"),
    )


def reconcile_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the delivered files that the trip table lacks or holds too often, per pickup date."""
    delivered = converted_rows(read_table_file(spark, data_dir, "trip_records"))
    return load_differences(delivered, read_table_file(spark, data_dir, "taxi_trips"))


def trip_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values in delivered trip files have moved from those in the trip table, per column."""
    delivered = converted_rows(read_table_file(spark, data_dir, "trip_records"))
    return value_drift(delivered, read_table_file(spark, data_dir, "taxi_trips"), MEASURE_COLUMNS)


def yearly_change(history: DataFrame) -> DataFrame:
    """Trips and revenue per month of ``history``, next to the same month a year earlier."""
    months = (
        history.where(F.col("pickup_month").isNotNull())
        .groupBy("pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("double").alias("total_amount"),
        )
    )
    # The ordered window holds one row per month.
    year_before = Window.orderBy(F.year("pickup_month") * 12 + F.month("pickup_month")).rangeBetween(-12, -12)
    before = F.col("previous_year_amount")
    return months.select(
        "*",
        F.first("trips").over(year_before).alias("previous_year_trips"),
        F.first("total_amount").over(year_before).alias("previous_year_amount"),
    ).withColumn("change_pct", F.when(before > 0, (F.col("total_amount") - before) / before * 100))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue over the whole trip history, compared with the same month a year earlier."""
    return yearly_change(distinct_trips(*_history_sources(spark, data_dir)[0]))
