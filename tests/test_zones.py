"""Demand forecasts, revenue levels and value drift on fixed series and against plain versions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from fareframe.operators.demand import fit_demand, forecast_demand
from fareframe.operators.drift import value_drift
from fareframe.operators.levels import level_ends, revenue_levels
from fareframe.plans import history, zones
from tests.conftest import assert_same_rows, duck, scale_dir


def cost(values, ends, price):
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, ends[:-1])) + price * (len(ends) - 1)


def best_cut(values, shortest, price):
    """The smallest cost over all ways to cut ``values``, tried one by one."""
    def cuts(start):
        yield [len(values)]
        for end in range(start + shortest, len(values) - shortest + 1):
            for rest in cuts(end):
                yield [end, *rest]

    return min(cost(values, ends, price) for ends in cuts(0))


def test_levels_are_the_best_cut():
    draw = np.random.default_rng(5)
    for jumps in range(12):
        values = draw.normal(size=24) + np.repeat(draw.normal(size=6) * jumps, 4)
        price = 4 * np.mean(np.diff(values) ** 2) / 2 * math.log(24)
        ends = level_ends(values, 4)
        assert all(b - a >= 4 for a, b in zip([0, *ends], ends))
        assert math.isclose(cost(values, ends, price), best_cut(values, 4, price), rel_tol=1e-9)


def test_planted_shifts_are_found_and_a_flat_series_has_none():
    noise = np.random.default_rng(1).normal(size=1200) * 10
    assert level_ends(noise + np.repeat([100.0, 160.0, 130.0], 400), 90) == [400, 800, 1200]
    assert level_ends(noise, 90) == [1200] and level_ends(np.zeros(1200), 90) == [1200]
    assert level_ends(np.repeat([0.0, 9.0], 60), 90) == [120]


def taken(spark, *days):
    """Trips as zone, date and amount."""
    rows = [(zone, day and datetime(day.year, day.month, day.day, 12), amount) for zone, day, amount in days]
    return spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz, total_amount double")


def test_revenue_levels_of_two_zones(spark):
    start = date(2024, 1, 1)
    moved = [(1, start + timedelta(n), 10.0 + n % 2 + 20 * (n >= 100)) for n in range(200)]
    others = [(2, start, 5.0), (2, start, math.nan), (3, date(2023, 12, 31), 1.0), (None, start, 1.0), (3, None, 1.0)]
    found = revenue_levels(taken(spark, *moved, *others), start, start + timedelta(199)).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == [
        (1, start, date(2024, 4, 9), 10.5, None),
        (1, date(2024, 4, 10), date(2024, 7, 18), 30.5, 20.0),
        (2, start, date(2024, 7, 18), 0.025, None),
    ]


def test_levels_cover_the_history(spark, sf0001):
    rows = zones.revenue_level_shifts(spark, sf0001).toPandas().sort_values(["pickup_location_id", "first_date"])
    for _, levels in rows.groupby("pickup_location_id"):
        assert levels["first_date"].iat[0] == date(2021, 7, 1) and levels["last_date"].iat[-1] == date(2024, 12, 31)
        assert (levels["first_date"].iloc[1:].to_numpy() - levels["last_date"].iloc[:-1].to_numpy() == timedelta(1)).all()


def test_forecast_matches_a_plain_least_squares_fit(spark, sf001):
    first, last = date(2024, 1, 1), date(2024, 12, 31)
    trips = spark.read.parquet(f"{sf001}/loaded_trips.parquet").toPandas()
    number = (trips["pickup_datetime"].dt.normalize() - np.datetime64(first)).dt.days
    dates = np.arange(366 + 28)
    known = np.column_stack([(dates[:, None] + first.weekday()) % 7 == np.arange(7), dates]).astype(float)
    expected = {}
    for zone, days in number[number.between(0, 365)].groupby(trips["pickup_location_id"]):
        demand = np.bincount(days.astype(int), minlength=366)
        fit = known @ np.linalg.lstsq(known[:366], demand, rcond=None)[0]
        expected |= {(zone, first + timedelta(int(n))): max(fit[n], 0) for n in dates[366:]}
    found = {tuple(row)[:2]: row[2] for row in zones.forecast_zone_demand(spark, sf001).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[key], expected[key], rel_tol=1e-7, abs_tol=1e-7) for key in found)
    with pytest.raises(ValueError, match="every weekday"):
        fit_demand(taken(spark), last, last)


def test_steady_growth_goes_on(spark):
    start = date(2024, 1, 1)
    trips = taken(spark, *[(7, start + timedelta(n), 1.0) for n in range(14) for _ in range(n + 1)])
    models = fit_demand(trips, start, start + timedelta(13))
    expected = [row[2] for row in forecast_demand(models, start + timedelta(20), 2).collect()]
    assert np.allclose(expected, [21, 22])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, scale):
    result, expected = history.trip_value_drift(spark, scale_dir(scale)), duck(scale_dir(scale)).execute(history.TRIP_VALUE_DRIFT_SQL)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def test_drift_of_small_tables(spark):
    def of(*values):
        return spark.createDataFrame([(v,) for v in values], "x double")

    def gap(a, b):
        return tuple(value_drift(a, b, ["x"]).first())

    assert gap(of(1.0, 2.0, None, math.nan), of(5.0, 6.0)) == ("x", 2, 2, 0.5, 0.0, 1.0)
    assert gap(of(0.0, 1.0), of(-0.0, 1.0, 0.0, 1.0)) == ("x", 2, 4, 0.0, 0.0, 0.0)
    assert gap(of(1.0, 3.0), of(1.0, 2.0)) == gap(of(1.0, 2.0), of(1.0, 3.0)) == ("x", 2, 2, 0.0, 0.0, 0.5)
    assert gap(of(), of(1.0)) == ("x", 0, 1, None, 0.0, None) and gap(of(), of()) == ("x", 0, 0, None, None, None)
