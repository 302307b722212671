"""Column types of database tables and the shared scratch space; no database is started."""

from __future__ import annotations

import re

from fareframe.functions.schema import TRIP_TABLE_COLUMNS, TRIP_TABLE_SCHEMA, TRIP_TABLE_SQL_TYPES
from fareframe.plans.cleaning import CLEANED_SCHEMA
from fareframe.sources import jdbc
from fareframe.sources.workspace import checkpoint_root, fresh_table_name, scratch_path


def created_types(spark, schema, column_types):
    """The column types of the table that Spark would create in PostgreSQL; no database is asked."""
    jvm = spark._jvm
    columns = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.schemaString(
        jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:postgresql://host/db"),
        spark.createDataFrame([], schema)._jdf.schema(),
        False,
        jvm.scala.Option.apply(jdbc.column_types_option(column_types)),
    )
    return {name: kind.strip().upper() for name, kind in re.findall(r'"(\w+)" ([^"]+?)\s*(?:NOT NULL)?(?:, (?=")|$)', columns)}


def test_database_tables_keep_cents_and_wall_clock_times(spark):
    types = created_types(spark, TRIP_TABLE_SCHEMA, TRIP_TABLE_SQL_TYPES)
    assert list(types) == list(TRIP_TABLE_COLUMNS)
    assert types["pickup_datetime"] == types["dropoff_datetime"] == "TIMESTAMP"
    assert {types[c] for c in ("vendor_id", "rate_code_id", "payment_type")} == {"SMALLINT"}
    assert types["passenger_count"] == "FLOAT8"
    assert types["store_and_fwd_flag"] == "VARCHAR(1)"
    assert {types[c].replace(" ", "") for c in ("trip_distance", "total_amount", "airport_fee")} == {"NUMERIC(38,15)"}
    cleaned = created_types(spark, CLEANED_SCHEMA, jdbc.CLEANED_SQL_TYPES)
    assert (cleaned["speed"], cleaned["time_of_day"], cleaned["is_weekend"]) == ("FLOAT8", "VARCHAR(20)", "BOOLEAN")


def test_scratch_space_lives_in_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert scratch_path(spark, "x").startswith(root.rstrip("/") + "/x-")
    assert fresh_table_name(spark, "t") != fresh_table_name(spark, "t")
