"""Per-trip features on boundary cases: hour edges, weekends, zero and negative durations."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from fareframe.functions.features import add_trip_features

# (pickup, seconds to dropoff, distance, duration, speed, time_of_day, is_weekend)
CASES = [
    ("2023-01-06 05:59:59", 1800, 5.0, 30.0, 10.0, "night", False),
    ("2023-01-06 06:00:00", 90, 0.75, 1.5, 30.0, "morning", False),
    ("2023-01-06 11:59:59", 0, 2.0, 0.0, math.inf, "morning", False),
    ("2023-01-06 12:00:00", 0, 0.0, 0.0, math.nan, "afternoon", False),
    ("2023-01-07 16:59:59", -60, 1.0, -1.0, -60.0, "afternoon", True),
    ("2023-01-07 17:00:00", 3600, 0.0, 60.0, 0.0, "evening", True),
    ("2023-01-08 21:59:59", 7.5, 0.125, 0.125, 60.0, "evening", True),
    ("2023-01-08 22:00:00", 10800, 30.0, 180.0, 10.0, "night", True),
    ("2023-01-09 00:00:00", 60, 1.0, 1.0, 60.0, "night", False),
    ("2023-03-12 01:30:00", 7200, 10.0, 120.0, 5.0, "night", True),
    ("2023-01-06 10:00:00", 0, -3.0, 0.0, -math.inf, "morning", False),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double"
    )


def _same(a, b):
    if isinstance(b, float) and math.isnan(b):
        return a is not None and math.isnan(a)
    return a == b


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_features_on_boundaries(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = []
        for pickup, seconds, distance, *_ in CASES:
            start = datetime.fromisoformat(pickup)
            rows.append((start, start + timedelta(seconds=seconds), distance))
        out = add_trip_features(_frame(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    by_pickup = {(r.pickup_datetime, r.trip_distance): r for r in out}
    for pickup, _, distance, duration, speed, tod, weekend in CASES:
        r = by_pickup[(datetime.fromisoformat(pickup), distance)]
        assert r.trip_duration == duration
        assert _same(r.speed, speed), (pickup, r.speed, speed)
        assert r.time_of_day == tod
        assert r.is_weekend is weekend


def test_null_inputs_give_null_features(spark):
    start = datetime(2023, 1, 6, 8)
    rows = [(None, start, 1.0), (start, None, 1.0), (start, start + timedelta(minutes=6), None)]
    out = add_trip_features(_frame(spark, rows)).collect()
    assert [r.trip_duration for r in out] == [None, None, 0.1 * 60]
    assert [r.speed for r in out] == [None, None, None]
    assert [r.time_of_day for r in out] == [None, "morning", "morning"]
    assert [r.is_weekend for r in out] == [None, False, False]


def test_nan_distance_gives_nan_speed(spark):
    start = datetime(2023, 1, 6, 8)
    rows = [(start, start + timedelta(minutes=10), math.nan), (start, start, math.nan)]
    out = add_trip_features(_frame(spark, rows)).collect()
    assert all(math.isnan(r.speed) for r in out)


def test_null_speed_variant(spark):
    from pyspark.sql import functions as F

    from fareframe.functions.features import trip_speed

    df = spark.createDataFrame([(2.0, 0.0), (2.0, 4.0)], "d double, m double")
    out = df.select(trip_speed(F.col("d"), F.col("m"), zero_duration="null").alias("s")).collect()
    assert [r.s for r in out] == [None, 30.0]
