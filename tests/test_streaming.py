"""Streaming jobs: files arriving over time, stops and restarts, final results equal to batch."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fareframe.operators.series import daily_revenue
from fareframe.plans import ingest, streams
from fareframe.streaming.aggregates import read_folder, start_daily_revenue, start_trip_features
from fareframe.streaming.ingest import ingest_new_files, read_trip_table, start_trip_file_ingest
from fareframe.streaming.periods import start_busy_periods
from fareframe.streaming.sources import trip_file_stream
from tests.conftest import assert_same_rows, counts, duck


def _split_into_files(spark, data_dir, n):
    folder = tempfile.mkdtemp(prefix="trip-files-")
    ingest.read_table_file(spark, data_dir, "trip_records").repartition(n).write.mode("overwrite").parquet(folder)
    return sorted(spark.read.parquet(folder).inputFiles())


def _land(spark, files, landing):
    for f in files:
        spark.read.parquet(f).write.mode("append").parquet(landing)


def test_ingest_survives_a_stop_and_loads_each_file_once(spark, sf0001):
    files = _split_into_files(spark, sf0001, 4)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, checkpoint = (os.path.join(root, s) for s in ("landing", "table", "checkpoint"))
    _land(spark, files[:2], landing)
    query = start_trip_file_ingest(spark, landing, table, checkpoint, processing_time="1 second", max_files_per_trigger=1)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    ingest_new_files(spark, landing, table, checkpoint)
    _land(spark, files[2:], landing)
    ingest_new_files(spark, landing, table, checkpoint)
    ingest_new_files(spark, landing, table, checkpoint)
    expected = counts(ingest.converted_rows(ingest.read_table_file(spark, sf0001, "trip_records")).collect())
    assert counts(read_trip_table(spark, table).collect()) == expected


def test_daily_revenue_stream_equals_batch_after_restart(spark, sf0001):
    files = _split_into_files(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, result, checkpoint = (os.path.join(root, s) for s in ("landing", "result", "checkpoint"))
    for f in files:
        _land(spark, [f], landing)
        start_daily_revenue(trip_file_stream(spark, landing), result, checkpoint, available_now=True).awaitTermination()
    batch = ingest.map_source_names(ingest.read_table_file(spark, sf0001, "trip_records"))
    expected = {
        r.pickup_date: float(r.revenue) for r in daily_revenue(batch).collect()
    }
    got = {r.pickup_date: r.total_amount for r in read_folder(spark, result).collect()}
    assert got == expected
    trips = {r.pickup_date: r.trips for r in read_folder(spark, result).collect()}
    assert sum(trips.values()) == batch.where(F.col("pickup_datetime").isNotNull()).count()


def test_feature_stream_appends_each_row_once(spark, sf0001):
    files = _split_into_files(spark, sf0001, 2)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, checkpoint = (os.path.join(root, s) for s in ("landing", "table", "checkpoint"))
    for f in files:
        _land(spark, [f], landing)
        start_trip_features(trip_file_stream(spark, landing), table, checkpoint, available_now=True).awaitTermination()
    start_trip_features(trip_file_stream(spark, landing), table, checkpoint, available_now=True).awaitTermination()
    from fareframe.streaming.aggregates import trip_feature_rows

    expected = counts(trip_feature_rows(ingest.read_table_file(spark, sf0001, "trip_records")).collect())
    assert counts(read_folder(spark, table).collect()) == expected


def test_catalog_table_sees_committed_files_only(spark, sf0001):
    import shutil

    from fareframe.sources.workspace import fresh_table_name
    from fareframe.streaming.ingest import register_trip_table

    root = tempfile.mkdtemp(prefix="stream-")
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    ingest_new_files(spark, sf0001, table, checkpoint, file_glob="trip_records.parquet")
    committed = read_trip_table(spark, table).count()
    # A leftover file as an interrupted micro-batch would leave it: written here for the test.
    stray = os.path.join(root, "stray")
    read_trip_table(spark, table).limit(5).write.parquet(stray)
    leftover = next(f for f in os.listdir(stray) if f.endswith(".parquet"))
    shutil.copy(os.path.join(stray, leftover), os.path.join(table, "part-leftover.parquet"))
    assert read_trip_table(spark, table).count() == committed
    assert register_trip_table(spark, fresh_table_name(spark, "streamed"), table).count() == committed


def test_value_that_does_not_fit_stops_the_stream(spark, sf0001):
    import pytest
    from pyspark.errors import StreamingQueryException
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, checkpoint = (os.path.join(root, s) for s in ("landing", "table", "checkpoint"))
    # A made-up bad file: a vendor code too large for the trip table's smallint column.
    bad = ingest.read_table_file(spark, sf0001, "trip_records").limit(3).withColumn("VendorID", F.lit(40000).cast("bigint"))
    bad.write.parquet(landing)
    with pytest.raises(StreamingQueryException):
        ingest_new_files(spark, landing, table, checkpoint)
    assert not os.path.exists(table) or read_trip_table(spark, table).count() == 0


def test_busy_periods_are_corrected_by_late_rows(spark, tmp_path):
    """Made-up pickups of zone 5; each file closes or leaves a gap in what came before."""
    landing, result, checkpoint = (str(tmp_path / part) for part in ("landing", "result", "checkpoint"))

    def arrive(*minutes):
        rows = [(5, datetime(2023, 3, 1, 9) + timedelta(minutes=m), 1.5) for m in minutes]
        schema = "PULocationID long, tpep_pickup_datetime timestamp_ntz, total_amount double"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        start_busy_periods(trip_file_stream(spark, landing), result, checkpoint, available_now=True).awaitTermination()
        found = read_folder(spark, result).orderBy("period_start").collect()
        start = datetime(2023, 3, 1, 9)
        return [((r.period_start - start).seconds // 60, (r.period_end - start).seconds // 60, r.trips, r.total_amount) for r in found]

    assert arrive(0, 30, 61) == [(0, 30, 2, 3.0), (61, 61, 1, 1.5)]  # exactly 30 minutes still join, 31 do not
    assert arrive(120, 0) == [(0, 30, 3, 4.5), (61, 61, 1, 1.5), (120, 120, 1, 1.5)]
    assert arrive(45) == [(0, 61, 5, 7.5), (120, 120, 1, 1.5)]  # a late row joins two periods
    assert arrive(91) == [(0, 120, 7, 10.5)]
    start_busy_periods(trip_file_stream(spark, landing), result, checkpoint, available_now=True).awaitTermination()
    assert read_folder(spark, result).agg(F.sum("trips")).first()[0] == 7  # a restart counts nothing twice


def test_busy_periods_match_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        expected = duck(data_dir).execute(streams.STREAM_BUSY_PERIODS_SQL).fetchall()
        assert_same_rows(streams.stream_busy_periods(spark, data_dir).collect(), expected)


def test_old_versions_of_a_running_result_go(spark, sf0001, tmp_path):
    source = str(tmp_path / "files")
    ingest.read_table_file(spark, sf0001, "trip_records").repartition(4).write.parquet(source)
    stream = trip_file_stream(spark, source, max_files_per_trigger=1)
    start_daily_revenue(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert len(os.listdir(tmp_path / "result")) == 2
