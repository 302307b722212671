"""The trip jobs against an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions.schema import TRIP_TABLE_SCHEMA, TRIP_TABLE_SQL_TYPES
from fareframe.operators.cleaning import CLEANING_COLUMNS
from fareframe.plans.cleaning import CLEANED_SCHEMA, clean_trip_rows
from fareframe.plans.ingest import converted_rows
from fareframe.sources import jdbc
from fareframe.sources.files import read_parquet


def typed(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """``stored`` with the types of ``schema``; databases differ in how they report small and decimal numbers."""
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_trip_files_to_database(spark: SparkSession, source_path: str, database: jdbc.Database, table: str) -> DataFrame:
    """Append the trip source files at ``source_path`` to a database table.

    The table is created with the trip table's SQL types when absent.  Conversion and failure rules
    are those of batch loading: an unknown column or a value that does not fit fails the job, and the
    table stays as it was.  Returns the rows that this run added, as the database stored them.
    """
    rows = converted_rows(read_parquet(spark, source_path))
    return typed(jdbc.append_rows(rows, database, table, TRIP_TABLE_SQL_TYPES), TRIP_TABLE_SCHEMA)


def clean_trips_to_database(database: jdbc.Database, source_table: str, target_table: str, num_partitions: int = 64) -> DataFrame:
    """Read ``source_table`` in parallel ranges, clean it, and replace ``target_table``.

    The source table is only read.  The cleaned table has double precision speed, so infinities and NaN
    are stored as they are, or the job fails.  Returns the cleaned table as read back.
    """
    if source_table == target_table:
        raise ValueError("the cleaned table must differ from the source table")
    stored = jdbc.read_table_in_ranges(database, source_table, "pickup_datetime", num_partitions)
    # NUMERIC columns arrive as decimals; clean with the trip table's own types.
    trips = stored.select(*[F.col(c).cast(TRIP_TABLE_SCHEMA[c].dataType) for c in CLEANING_COLUMNS])
    return typed(jdbc.replace_table(clean_trip_rows(trips), database, target_table, jdbc.CLEANED_SQL_TYPES), CLEANED_SCHEMA)
