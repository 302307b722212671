"""Profiles and the trend per vendor, on fixed rows with results worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fareframe.functions.features import add_trip_features
from fareframe.operators import profiles as P
from fareframe.operators import series as S
from tests.conftest import assert_same_rows
from tests.test_history import trips

COLUMNS = ("pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "total_amount", "pickup_location_id", "vendor_id", "payment_type")
ROWS = [
    (datetime(2022, 3, 1, 8), datetime(2022, 3, 1, 8, 30), 10.0, 20.0, 25.5, 143, 1, 1),
    (datetime(2022, 3, 1, 8, 10), datetime(2022, 3, 1, 8, 10), 0.0, 10.0, 5.25, 143, 2, 1),
    (datetime(2022, 3, 5, 23), datetime(2022, 3, 5, 22, 50), 2.0, 30.0, -1.0, 7, 1, 4),
]
MONTH = date(2022, 3, 1)

CASES = {
    "time_of_day": (P.time_of_day_profile, [("morning", False, 2, 30.75, 15.0), ("night", True, 1, -1.0, -10.0)]),
    "durations": (P.duration_anomaly_counts, [("zero_duration", 1, 1), ("negative_duration", 1, 0)]),
    "speeds": (P.speed_profile, [("morning", 2, 1, 20.0), ("night", 1, 1, -12.0)]),
    "zones": (P.zone_profile, [(143, 2, 2 / 3, 30.75, 15.0, 5.0), (7, 1, 1 / 3, -1.0, 30.0, 2.0)]),
    "hours": (P.hourly_profile, [(8, 1, 2, 30.75, 15.0), (23, 5, 1, -1.0, -10.0)]),
    "payments": (
        lambda df: P.payment_mix(df, F.trunc(F.to_date("pickup_datetime"), "MM"), "pickup_month"),
        [(MONTH, 1, 2, 30.75, 0), (MONTH, 4, 1, -1.0, 1)],
    ),
    "repeated": (lambda df: P.repeated_rows(df.union(df.where("vendor_id = 2"))).select("vendor_id", "copies"), [(2, 2)]),
    "vendors": (
        lambda df: S.revenue_trend(S.daily_revenue(df, by=("vendor_id",)), by=("vendor_id",)).select(
            "vendor_id", "pickup_date", "total_amount", "avg_7d"
        ),
        [(1, MONTH, 25.5, 25.5), (1, date(2022, 3, 5), -1.0, 12.25), (2, MONTH, 5.25, 5.25)],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_fixed_rows(spark, name):
    profile, expected = CASES[name]
    rows = add_trip_features(trips(spark, *[dict(zip(COLUMNS, row)) for row in ROWS]))
    assert_same_rows(profile(rows).collect(), expected)


def test_missing_values(spark):
    rows = trips(spark, {"total_amount": math.nan}, {"total_amount": 1.0, "passenger_count": 1.0}, {"passenger_count": 1.0})
    found = P.missing_value_profile(rows, ("total_amount", "passenger_count")).collect()
    assert_same_rows(found, [("total_amount", 1, 1, 3, 2), ("passenger_count", 1, 0, 3, 2)])
