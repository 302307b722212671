"""Daily series on a small hand-made input: short frames, plateaus, gaps, empty days, labels."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from fareframe.operators import series as S

AMOUNTS = [
    ("2023-01-01", 4.0),
    ("2023-01-01", 6.0),
    ("2023-01-02", 30.0),
    ("2023-01-03", 20.0),
    ("2023-01-04", 20.0),
    ("2023-01-05", 40.0),
    ("2023-01-06", None),
    ("2023-01-07", 20.0),
    ("2023-01-20", 80.0),
    ("2023-01-21", -10.0),
]

# pickup_date: (total, 7-row average, extremum)
EXPECTED = {
    "2023-01-01": (10.0, 10.0, None),
    "2023-01-02": (30.0, 20.0, "peak"),
    "2023-01-03": (20.0, 20.0, None),
    "2023-01-04": (20.0, 20.0, None),
    "2023-01-05": (40.0, 24.0, "peak"),
    "2023-01-06": (0.0, 20.0, "trough"),
    "2023-01-07": (20.0, 20.0, None),
    "2023-01-20": (80.0, 30.0, "peak"),
    "2023-01-21": (-10.0, 170.0 / 7, None),
}


@pytest.fixture()
def trips(spark):
    rows = [(datetime.fromisoformat(d + " 12:00:00"), a) for d, a in AMOUNTS]
    rows.append((None, 999.0))
    rows.append((datetime(2023, 1, 3, 23, 59, 59), float("nan")))
    return spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, total_amount double")


def test_revenue_trend(trips):
    out = S.revenue_trend(S.daily_revenue(trips)).collect()
    assert [r.pickup_date.isoformat() for r in out] == list(EXPECTED)
    for r in out:
        total, avg, kind = EXPECTED[r.pickup_date.isoformat()]
        assert r.total_amount == total
        assert r.avg_7d == pytest.approx(avg, rel=1e-12)
        assert r.extremum == kind
    labels = {r.pickup_date: (r.label, r.label_date, r.label_amount) for r in out if r.extremum}
    assert labels[date(2023, 1, 2)] == ("Peak: $30.00", date(2023, 1, 9), 130.0)
    assert labels[date(2023, 1, 6)] == ("Trough: $0.00", date(2023, 1, 13), -100.0)
    assert all(r.label is None and r.label_date is None and r.label_amount is None for r in out if not r.extremum)


def test_negative_label_and_cents(spark):
    rows = [(datetime(2023, 1, d, 9), a) for d, a in [(1, 5.0), (2, -1234.5), (3, 5.0), (4, 2.675), (5, 10.0)]]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, total_amount double")
    labels = {r.pickup_date.day: r.label for r in S.revenue_trend(S.daily_revenue(df)).collect() if r.label}
    assert labels == {2: "Trough: $-1234.50", 3: "Peak: $5.00", 4: "Trough: $2.68"}


def test_calendar_average_skips_absent_dates(trips):
    out = {r.pickup_date.isoformat(): r for r in S.calendar_trend(S.daily_revenue(trips)).collect()}
    assert out["2023-01-20"].days_in_window == 1
    assert out["2023-01-20"].avg_7_calendar_days == 80.0
    assert out["2023-01-21"].days_in_window == 2
    assert out["2023-01-21"].avg_7_calendar_days == 35.0
    assert out["2023-01-07"].avg_7_calendar_days == pytest.approx(out["2023-01-07"].avg_7d)


def test_count_trend(trips):
    out = S.count_trend(S.daily_counts(trips)).collect()
    assert [(r.pickup_date.day, r.trips) for r in out][:3] == [(1, 2), (2, 1), (3, 2)]
    assert out[0].extremum is None and out[-1].extremum is None
    assert out[1].extremum == "trough"


def test_trend_of_known_days(spark):
    """Ten days with a gap, a day of missing amounts, equal neighbours, and figures worked out by hand."""
    amounts = {1: [10.0], 2: [20.0, 10.0], 3: [5.0], 4: [5.0], 5: [None], 8: [40.0], 9: [8.0], 10: [9.0]}
    rows = [(datetime(2023, 3, day, 7), amount) for day, found in amounts.items() for amount in found]
    df = spark.createDataFrame([*rows, (None, 99.0)], "pickup_datetime timestamp_ntz, total_amount double")
    got = [(r.pickup_date.day, r.total_amount, round(r.avg_7d, 4), r.extremum) for r in S.revenue_trend(S.daily_revenue(df)).collect()]
    assert got == [
        (1, 10.0, 10.0, None),
        (2, 30.0, 20.0, "peak"),
        (3, 5.0, 15.0, None),
        (4, 5.0, 12.5, None),
        (5, 0.0, 10.0, "trough"),
        (8, 40.0, 15.0, "peak"),
        (9, 8.0, 14.0, "trough"),
        (10, 9.0, 13.8571, None),
    ]


def test_infinite_amounts_fail(spark):
    df = spark.createDataFrame([(datetime(2023, 3, 1), float("inf"))], "pickup_datetime timestamp_ntz, total_amount double")
    with pytest.raises(Exception, match="infinite amount"):
        S.daily_revenue(df).collect()
