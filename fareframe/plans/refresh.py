"""End-to-end refresh and in-place table maintenance of the stored trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareframe.plans.cleaning import clean_trip_table
from fareframe.plans.ingest import load_trip_files
from fareframe.plans.trends import write_revenue_trend
from fareframe.sources import tables


def refresh_trip_analytics(
    spark: SparkSession,
    new_files: str,
    trip_table: str,
    cleaned_table: str,
    trend_table: str,
) -> DataFrame:
    """Append ``new_files`` to ``trip_table``, then rebuild the cleaned and trend tables from it.

    The trend is computed over the raw grown table, the cleaned table by cleaning it.  Running
    the refresh twice with the same files appends them twice.  Returns the trend table.
    """
    load_trip_files(spark, new_files, trip_table)
    grown = spark.table(trip_table)
    clean_trip_table(grown, cleaned_table)
    return write_revenue_trend(grown.select("pickup_datetime", "total_amount"), trend_table)


def add_feature_columns(spark: SparkSession, table: str) -> DataFrame:
    """Add the four feature columns to ``table`` where absent (rows read NULL); return the table."""
    tables.add_missing_columns(spark, table)
    return spark.table(table)


def backfill_feature_columns(spark: SparkSession, table: str) -> DataFrame:
    """Compute the four features for every row of ``table`` and store them in place."""
    return tables.backfill_features(spark, table)
