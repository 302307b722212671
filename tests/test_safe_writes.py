"""Loads and rewrites that fail midway, late or odd files, and values that do not fit."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareframe.functions.schema import payment_code, valid_time_text
from fareframe.plans import ingest, profiles, streams
from fareframe.plans.cleaning import approx_trip_quartiles
from fareframe.sources import tables
from fareframe.sources.workspace import fresh_table_name, scratch_path
from fareframe.streaming.ingest import ingest_new_files, read_trip_table, register_trip_table


def failing(df):
    return df.withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id")))


def test_failed_replacement_keeps_the_table(spark):
    table = fresh_table_name(spark, "kept")
    tables.replace(spark.range(10), table)
    with pytest.raises(Exception, match="stopped midway"):
        tables.replace(failing(spark.range(20)), table)
    assert spark.table(table).count() == 10
    assert tables.replace(spark.range(3), table).count() == 3


def test_replaced_tables_stay_partitioned(spark, sf0001):
    table = fresh_table_name(spark, "by_vendor")
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").write.partitionBy("vendor_id").saveAsTable(table)
    rows = spark.table(table).count()
    assert tables.backfill_features(spark, table).where("time_of_day is not null").count() > 0.9 * rows
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["vendor_id"]
    assert spark.table(table).count() == rows


def test_late_files_with_old_times_are_loaded(spark, sf0001, tmp_path):
    landing, table, progress = (str(tmp_path / part) for part in ("landing", "table", "progress"))
    source = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    source.coalesce(1).write.parquet(landing)
    ingest_new_files(spark, landing, table, progress)
    before = set(os.listdir(landing))
    source.limit(50).coalesce(1).write.mode("append").parquet(landing)
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (1_000_000_000, 1_000_000_000))
    ingest_new_files(spark, landing, table, progress)
    assert read_trip_table(spark, table).count() == source.count() + 50


def test_undeclared_columns_stop_the_load(spark, sf0001, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    source = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    source.withColumnRenamed("trip_distance", "Trip Distance").write.parquet(landing)
    with pytest.raises(ValueError, match="Trip Distance"):
        ingest_new_files(spark, landing, table, str(tmp_path / "progress"))
    assert not os.path.exists(table)


def test_streams_read_tables_of_part_files(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    source.repartition(3).write.parquet(str(tmp_path / "trip_records.parquet"))
    assert streams.stream_ingest_trip_files(spark, str(tmp_path)).count() == source.count()
    assert streams.stream_daily_revenue(spark, str(tmp_path)).agg(F.sum("trips")).first()[0] == source.count()
    assert streams.stream_trip_features(spark, str(tmp_path)).count() == streams.stream_trip_features(spark, sf0001).count()


def test_appends_to_streamed_tables_are_refused(spark, sf0001):
    folder, name = scratch_path(spark, "streamed"), fresh_table_name(spark, "streamed")
    ingest_new_files(spark, f"{sf0001}/trip_records.parque[t]", folder, scratch_path(spark, "progress"))
    rows = register_trip_table(spark, name, folder)
    with pytest.raises(ValueError, match="written by a stream"):
        tables.append(rows.limit(1), name)


def test_failed_load_leaves_no_new_table(spark, sf0001, tmp_path):
    path, table = str(tmp_path / "bad"), fresh_table_name(spark, "never")
    source = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    source.withColumn("VendorID", F.lit(40001).cast("long")).write.parquet(path)
    with pytest.raises(Exception):
        ingest.load_trip_files(spark, path, table)
    assert not spark.catalog.tableExists(table)


def test_values_that_do_not_fit(spark):
    texts = spark.createDataFrame([("2021-07-01 10:00:00",), ("2021-07-01 10:00:00\n",)], "t string")
    assert [r[0] for r in texts.select(valid_time_text(F.col("t"))).collect()] == [True, False]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            spark.range(40001, 40002).select(payment_code(F.col("id"))).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_quartiles_of_no_trips(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(0).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    rows = approx_trip_quartiles(spark, str(tmp_path)).collect()
    assert sorted((r.column_name, r.row_count) for r in rows) == [("fare_amount", 0), ("trip_distance", 0)]


def test_implausible_speeds(spark):
    """A mile in 30 s is 120 mph; 36 s is exactly 100; none in no time; and one back in time."""
    start = datetime(2024, 2, 1, 12, 0, 0)
    ends = [datetime(2024, 2, 1, 12, 0, 30), datetime(2024, 2, 1, 12, 0, 36), start, datetime(2024, 2, 1, 11, 0, 0)]
    rows = [(n, start, end, 1.0, 1.0, 5.0, 1, 6.0) for n, end in enumerate(ends)]
    trips = spark.createDataFrame(
        rows,
        "trip_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, "
        "trip_distance double, fare_amount double, payment_type smallint, total_amount double",
    )
    found = {r.trip_id: round(r.speed, 6) for r in profiles.implausible_speeds(trips).collect()}
    assert found == {0: 120.0, 3: -1.0}
