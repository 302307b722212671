"""Loading trip files: name mapping, casts, failure rules, repeated loads and the legacy split."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fareframe.functions.schema import TRIP_TABLE_COLUMNS, TRIP_TABLE_SCHEMA, map_source_names
from fareframe.plans import ingest
from fareframe.sources import tables
from fareframe.sources.workspace import fresh_table_name
from tests.conftest import counts, scale_dir

SOURCE_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, `Trip Distance` double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double"
)


def _row(vendor=2, rate=1.0, flag="N", fee=1.25):
    """A made-up trip row in the source layout; arguments plant bad values for the tests."""
    t = datetime(2023, 1, 5, 8, 30)
    return (vendor, t, t, 1.0, 2.5, rate, flag, 143, 236, 1, 12.0, 1.0, 0.5, 2.0, 0.0, 1.0, 18.0, 2.5, fee)


def _write_source(spark, rows, ddl=SOURCE_DDL):
    folder = tempfile.mkdtemp(prefix="trip-source-")
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(folder)
    return folder


def test_names_map_and_codes_round_half_to_even(spark):
    folder = _write_source(spark, [_row(rate=2.5), _row(rate=3.5), _row(rate=float("nan")), _row(rate=1.4)])
    table = fresh_table_name(spark, "trips")
    ingest.load_trip_files(spark, folder, table)
    out = spark.table(table)
    assert out.columns == list(TRIP_TABLE_COLUMNS)
    assert out.schema == TRIP_TABLE_SCHEMA
    assert sorted((r.rate_code_id is None, r.rate_code_id) for r in out.collect()) == [
        (False, 1), (False, 2), (False, 4), (True, None)
    ]
    assert {r.trip_distance for r in out.collect()} == {2.5}


def test_absent_column_becomes_null_and_second_load_doubles(spark):
    ddl = SOURCE_DDL.replace(", Airport_fee double", "")
    folder = _write_source(spark, [r[:-1] for r in (_row(), _row())], ddl)
    table = fresh_table_name(spark, "trips")
    ingest.load_trip_files(spark, folder, table)
    ingest.load_trip_files(spark, folder, table)
    out = spark.table(table).collect()
    assert len(out) == 4
    assert all(r.airport_fee is None for r in out)


def test_missing_path_fails_before_writing(spark):
    table = fresh_table_name(spark, "trips")
    with pytest.raises(FileNotFoundError):
        ingest.load_trip_files(spark, os.path.join(tempfile.mkdtemp(), "absent.parquet"), table)
    assert not spark.catalog.tableExists(table)


def test_unknown_column_fails_before_writing(spark):
    folder = _write_source(spark, [_row() + ("x",)], SOURCE_DDL + ", surprise string")
    table = fresh_table_name(spark, "trips")
    with pytest.raises(ValueError):
        ingest.load_trip_files(spark, folder, table)
    assert not spark.catalog.tableExists(table)


@pytest.mark.parametrize("bad", [_row(vendor=40000), _row(flag="YY"), _row(rate=1e9)])
def test_value_that_does_not_fit_fails_and_writes_nothing(spark, bad):
    folder = _write_source(spark, [_row(), bad])
    table = fresh_table_name(spark, "trips")
    tables.ensure_table(spark, table)
    with pytest.raises(PySparkException):
        ingest.load_trip_files(spark, folder, table)
    assert spark.table(table).count() == 0


def test_flag_keeps_case_and_spaces_in_quarantine(spark):
    legacy = spark.read.parquet(os.path.join(scale_dir("odd"), "trip_records_legacy.parquet"))
    accepted, rejected = ingest.split_by_rules(legacy)
    assert accepted.count() + rejected.count() == legacy.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert {"pickup_time_invalid", "vendor_id_out_of_range", "flag_too_long"} <= reasons
    assert rejected.where(F.col("store_and_fwd_flag") == "N ").count() > 0
    assert rejected.schema["pickup_datetime"].dataType.simpleString() == "string"


def test_legacy_split_accounts_for_every_row(spark, sf001):
    legacy = ingest.read_table_file(spark, sf001, "trip_records_legacy")
    accepted, rejected = ingest.split_by_rules(legacy)
    mapped = map_source_names(legacy)
    back = counts(rejected.drop("reason").collect())
    assert sum(back.values()) + accepted.count() == mapped.count()


def test_validation_covers_every_rule_and_table(spark, sf001):
    rows = ingest.trip_file_validation(spark, sf001).collect()
    assert len(rows) == 14
    assert {r.rows for r in rows if r.source_table == "trip_records"} == {21000}


def test_schema_check_flags_conflicts_unknowns_and_missing(spark):
    df = spark.createDataFrame([], "VendorID bigint, vendorid bigint, `Trip Distance` double, extra_col string")
    rows = {(r.source_column, r.target_column, r.status) for r in ingest.schema_check(spark, {"t": df}).collect()}
    assert ("VendorID", "vendor_id", "conflict") in rows
    assert ("vendorid", "vendor_id", "conflict") in rows
    assert ("Trip Distance", "trip_distance", "mapped") in rows
    assert ("extra_col", None, "unknown") in rows
    assert (None, "airport_fee", "missing") in rows
    assert (None, "vendor_id", "missing") not in rows


def test_loaded_row_count(spark, sf001):
    row = ingest.loaded_row_count(spark, sf001).first()
    assert (row.rows, row.columns) == (21000, 19)


def test_text_that_is_not_a_number_fails_in_any_ansi_mode(spark):
    from fareframe.functions.schema import conform

    # Made-up rows: one fare given as text that is not a number.
    df = spark.createDataFrame([("12.5",), ("n/a",)], "fare_amount string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(PySparkException):
                conform(df).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", previous)
    assert conform(df.where(F.col("fare_amount") == "12.5")).first().fare_amount == 12.5
