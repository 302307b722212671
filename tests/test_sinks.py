"""Sinks and table maintenance: CSV round trip, replaced tables, added and backfilled columns."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from fareframe.functions.features import FEATURE_COLUMNS
from fareframe.plans import cleaning, refresh
from fareframe.sources import csv as csv_sink
from fareframe.sources import tables
from fareframe.sources.workspace import fresh_table_name
from tests.conftest import counts


def test_csv_round_trip_keeps_values(spark):
    t = datetime(2023, 1, 7, 16, 59, 59, 123456)
    rows = [
        (t, t, 1.0, 1.0, 10.0, 1, 11.0, 0.0, math.inf, "afternoon", True),
        (t, t, 1.0, -1.0, 10.0, 1, 11.0, 0.0, -math.inf, "afternoon", True),
        (t, t, 1.0, 0.0, 10.0, 1, 11.0, 0.0, math.nan, "afternoon", False),
    ]
    df = spark.createDataFrame(rows, cleaning.CLEANED_SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(), "out")
    csv_sink.write_csv(df, folder)
    back = csv_sink.read_csv(spark, folder, cleaning.CLEANED_SCHEMA).collect()
    assert sorted(r.speed for r in back if not math.isnan(r.speed or 0.0) and r.speed is not None) == [-math.inf, math.inf]
    assert all(r.pickup_datetime == t for r in back)
    assert {r.is_weekend for r in back} == {True, False}
    parts = glob.glob(os.path.join(folder, "part-*"))
    assert parts and all(open(p).readline().startswith("pickup_datetime,dropoff_datetime") for p in parts)


def test_csv_of_empty_result_has_header_and_replaces_old_content(spark):
    folder = os.path.join(tempfile.mkdtemp(), "out")
    full = spark.createDataFrame([], cleaning.CLEANED_SCHEMA)
    csv_sink.write_csv(spark.range(3).toDF("x"), folder)
    csv_sink.write_csv(full, folder)
    lines = [line for p in glob.glob(os.path.join(folder, "part-*")) for line in open(p)]
    assert lines == [",".join(cleaning.CLEANED_COLUMNS) + "\n"]


def test_clean_trips_replaces_the_table(spark, sf0001):
    trips = cleaning.read_trips(spark, sf0001)
    target = fresh_table_name(spark, "cleaned")
    cleaning.clean_trip_table(trips, target)
    first = counts(spark.table(target).collect())
    cleaning.clean_trip_table(trips, target)
    assert counts(spark.table(target).collect()) == first
    empty = cleaning.clean_trip_table(trips.limit(0), target)
    assert empty.count() == 0
    assert empty.columns == list(cleaning.CLEANED_COLUMNS)


def _stored(spark, data_dir):
    table = fresh_table_name(spark, "trips")
    cleaning.read_trips(spark, data_dir).write.saveAsTable(table)
    return table


def test_add_columns_twice_then_append_without_them(spark, sf0001):
    table = _stored(spark, sf0001)
    before = spark.table(table).count()
    assert tables.add_missing_columns(spark, table) == list(FEATURE_COLUMNS)
    assert tables.add_missing_columns(spark, table) == []
    out = spark.table(table)
    assert out.columns[-4:] == list(FEATURE_COLUMNS)
    assert out.where(F.col("speed").isNotNull()).count() == 0
    tables.append(cleaning.read_trips(spark, sf0001), table)
    assert spark.table(table).count() == 2 * before


def test_backfill_fills_every_row_in_place(spark, sf0001):
    table = _stored(spark, sf0001)
    original = counts(spark.table(table).collect())
    out = refresh.backfill_feature_columns(spark, table)
    rows = out.collect()
    assert len(rows) == sum(original.values())
    assert counts(r[:19] for r in rows) == original
    with_pickup = [r for r in rows if r.pickup_datetime is not None]
    assert all(r.time_of_day is not None for r in with_pickup)
    again = counts(refresh.backfill_feature_columns(spark, table).collect())
    assert again == counts(rows)


def test_jobs_by_table_name(spark, sf0001):
    import pytest

    from fareframe.plans import trends

    source = _stored(spark, sf0001)
    cleaned = fresh_table_name(spark, "cleaned")
    out = cleaning.clean_trip_table_by_name(spark, source, cleaned)
    assert counts(out.collect()) == counts(cleaning.clean_trip_rows(spark.table(source)).collect())
    with pytest.raises(ValueError):
        cleaning.clean_trip_table_by_name(spark, source, source)
    trend = trends.write_revenue_trend_by_name(spark, source, fresh_table_name(spark, "trend"))
    assert trend.count() == trends.revenue_series(spark.table(source)).count()


def test_refresh_twice_appends_the_new_files_twice(spark, sf0001):
    from fareframe.sources.files import table_file

    table = _stored(spark, sf0001)
    base = spark.table(table).count()
    new = spark.read.parquet(table_file(sf0001, "trip_records")).count()
    names = [fresh_table_name(spark, s) for s in ("cleaned", "trend")]
    refresh.refresh_trip_analytics(spark, table_file(sf0001, "trip_records"), table, *names)
    trend = refresh.refresh_trip_analytics(spark, table_file(sf0001, "trip_records"), table, *names)
    assert spark.table(table).count() == base + 2 * new
    assert trend.count() == spark.table(names[1]).count() > 0
    cleaned = spark.table(names[0])
    assert cleaned.columns == list(cleaning.CLEANED_COLUMNS)
