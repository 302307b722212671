"""Fences per consecutive batch of rows in read order."""

from __future__ import annotations

from datetime import datetime

from fareframe.operators.batches import with_read_position
from fareframe.plans import cleaning as plans
from tests.conftest import counts


def test_read_positions_are_dense(spark, sf001):
    positions = with_read_position(plans.read_trips(spark, sf001)).select("read_position")
    values = sorted(r[0] for r in positions.collect())
    assert values == list(range(len(values)))


def test_fences_of_known_batches(spark, tmp_path):
    """Two batches of eight rows: 9 miles is far out in the first and usual in the second."""
    start = datetime(2022, 5, 1, 12)
    first = [(1.0, 10.0), (2.0, 10.0), (2.0, 11.0), (2.0, 11.0), (3.0, 12.0), (3.0, 90.0), (9.0, 10.0), (None, 10.0)]
    second = [(8.0, 30.0), (9.0, 30.0), (9.0, 31.0), (9.0, 31.0), (10.0, 32.0), (10.0, 33.0), (1.0, 30.0), (9.0, -50.0)]
    rows = [(start, start, 1.0, miles, fare, 1, fare) for miles, fare in first + second]
    schema = (
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
        "fare_amount double, payment_type smallint, total_amount double"
    )
    folder = str(tmp_path / "trips")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    kept = plans.batch_cleaned_trips(spark.read.parquet(folder), batch_rows=8)
    # Distances 1 to 3 and 9: fences 0.5 and 4.5.  Fares 10 to 12 and 90: fences 7.375 and 14.375.
    # Distances 1 and 8 to 10: fences 7.125 and 11.125.  Fares -50 and 30 to 33: fences 27.75 and 33.75.
    assert sorted((r.batch, r.trip_distance, r.fare_amount) for r in kept.collect()) == [
        *[(0, miles, fare) for miles, fare in first[:5]],
        *[(1, miles, fare) for miles, fare in second[:6]],
    ]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" in plan


def test_default_batch_covers_small_tables_whole(spark, sf001):
    by_batch = counts(plans.clean_trips_by_batch(spark, sf001).drop("batch").collect())
    assert by_batch == counts(plans.cleaned_trips(spark, sf001).collect())


def test_read_positions_follow_file_order(spark, sf0001, tmp_path):
    folder = str(tmp_path / "trips")
    plans.read_trips(spark, sf0001).repartition(3).write.parquet(folder)
    from pyspark.sql import functions as F

    positioned = with_read_position(spark.read.parquet(folder)).select(
        F.col("_metadata.file_path").alias("file"), "read_position"
    )
    rows = positioned.collect()
    assert sorted(r.read_position for r in rows) == list(range(len(rows)))
    spans = {}
    for r in rows:
        lo, hi = spans.get(r.file, (r.read_position, r.read_position))
        spans[r.file] = (min(lo, r.read_position), max(hi, r.read_position))
    ordered = [spans[f] for f in sorted(spans)]
    assert ordered[0][0] == 0
    for (_, end), (start, _) in zip(ordered, ordered[1:]):
        assert start == end + 1
