"""The flow between zones, and trips matched with others of their route, on fixed rows and against plain versions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from fareframe.operators.flows import daily_routes, routes_between, zone_flow_ranking
from fareframe.operators.matching import last_trip_before, recorded_twice
from fareframe.plans import routes
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "last_fare": (routes.last_fare_before_trip, routes.LAST_FARE_BEFORE_TRIP_SQL),
    "recorded_twice": (routes.trips_recorded_twice, routes.TRIPS_RECORDED_TWICE_SQL),
}
NOON = datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_as_sql(spark, name, scale):
    query, sql = CASES[name]
    result, expected = query(spark, scale_dir(scale)), duck(scale_dir(scale)).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), name)


def solved(pairs):
    """Scores of the zones in ``pairs`` as the solution of the linear equations."""
    zones = sorted({zone for pair in pairs for zone in pair})
    shares = np.zeros((len(zones), len(zones)))
    for origin, target in pairs:
        shares[zones.index(target), zones.index(origin)] += 1
    out = shares.sum(axis=0)
    shares = np.where(out > 0, shares / np.where(out > 0, out, 1), 1 / len(zones))
    return dict(zip(zones, np.linalg.solve(np.eye(len(zones)) - 0.85 * shares, np.full(len(zones), 0.15 / len(zones)))))


@pytest.mark.parametrize("pairs", [
    [(1, 2), (1, 2), (1, 3), (2, 3), (3, 3), (3, 1), (4, 1), (1, 5), (2, 6)],  # 4 is never reached; 5 and 6 are never left
    [(1, 2), (2, 1)],
    [(7, 7)],
    [(1, 2)],
])
def test_scores_solve_the_flow_equations(spark, pairs):
    rows = zone_flow_ranking(spark.createDataFrame(pairs, "pickup_location_id int, dropoff_location_id int")).collect()
    expected = solved(pairs)
    assert {r.location_id for r in rows} == set(expected) and math.isclose(sum(r.score for r in rows), 1)
    assert all(math.isclose(r.score, expected[r.location_id], rel_tol=1e-7) for r in rows)
    assert all(r.trips_out == sum(a == r.location_id for a, _ in pairs) for r in rows)
    assert all(r.trips_in == sum(b == r.location_id for _, b in pairs) for r in rows)


def test_ranking_of_a_trip_table(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").select("pickup_location_id", "dropoff_location_id")
    found, expected = routes.zone_flow_ranking(spark, sf0001), solved([tuple(r) for r in trips.collect()])
    assert all(math.isclose(r.score, expected[r.location_id], rel_tol=1e-7) for r in found.collect())
    assert zone_flow_ranking(trips.limit(0)).count() == 0


def loaded(spark, *rows):
    """Trips from zone 1 to zone 2, given as trip_id, minutes of pickup and dropoff after noon, and amount."""
    def at(minutes):
        return None if minutes is None else NOON + timedelta(minutes=minutes)

    return spark.createDataFrame(
        [(trip_id, 1, 2, at(start), at(end), amount, amount) for trip_id, start, end, amount in rows],
        "trip_id long, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, fare_amount double, total_amount double",
    )


def test_the_trip_before(spark):
    trips = loaded(
        spark,
        (1, 0, 10, 1.0),
        (2, 1, 10, 2.0),  # ends with trip 1 and has the larger id
        (3, 10, 20, 3.0),  # begins at that moment
        (4, 600, 600, 4.0),  # ends as it begins, hours later
        (5, 601, 300, 5.0),  # ends before it begins
        (6, None, 601, 6.0),  # never asks, but answers
        (7, 602, None, 7.0),  # asks, but never answers
        (8, 9, 9, 8.0),
    )
    found = {r.trip_id: (r.previous_trip_id, r.previous_fare_amount) for r in last_trip_before(trips).collect()}
    none = (None, None)
    assert found == {1: none, 2: none, 3: (2, 2.0), 4: (5, 5.0), 5: (6, 6.0), 7: (6, 6.0), 8: none}


def test_trips_recorded_twice(spark):
    trips = loaded(
        spark,
        (1, 0, 10, 10.0),
        (2, 5, 15, 12.0),  # every difference at its limit
        (3, 10, 20, 14.0),  # matches 2, but not 1
        (4, 5.02, 15, 10.0),  # too late for 1 by a second
        (5, 0, 10, 12.01),  # a cent too much for 1
        (6, -5, 5, 8.0),
        (7, 0, 10, math.nan),
        (8, 0, None, 10.0),
        (9, 0, 10, 10.0),
    )
    found = {r[0]: tuple(r)[1:] for r in recorded_twice(trips).collect()}
    assert found == {
        2: (1, 300.0, 300.0, 2.0),
        3: (2, 300.0, 300.0, 2.0),
        4: (2, 1.2, 0.0, -2.0),
        5: (2, -300.0, -300.0, 0.01),
        6: (1, -300.0, -300.0, -2.0),
        9: (1, 0.0, 0.0, 0.0),
    }


def test_trips_loaded_very_often_are_compared_once(spark):
    trips = loaded(spark, (1, 0, 10, 10.0)).drop("trip_id").crossJoin(spark.range(50_000).withColumnRenamed("id", "trip_id"))
    found = recorded_twice(trips)
    assert found.count() == 49_999 and [tuple(r) for r in found.select("earlier_trip_id").distinct().collect()] == [(0,)]
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()


PERIODS_SQL = """
SELECT kind, CAST(date_trunc(kind, pickup_datetime) AS DATE) AS start, count(*) AS trips,
       count(DISTINCT (pickup_location_id, dropoff_location_id)) AS routes
FROM taxi_trips, (VALUES ('month'), ('quarter'), ('year')) kinds(kind)
WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_different_routes_are_estimated_closely(spark, scale):
    exact = {row[:2]: row[2:] for row in duck(scale_dir(scale)).execute(PERIODS_SQL).fetchall()}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in routes.distinct_routes_by_period(spark, scale_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    for period, (trips, estimate) in found.items():
        assert trips == exact[period][0] and abs(estimate - exact[period][1]) <= max(1, 0.05 * exact[period][1])


def test_any_range_of_dates_is_answered_from_summaries(spark, sf001, tmp_path):
    daily_routes(spark.read.parquet(f"{sf001}/taxi_trips.parquet")).write.parquet(str(tmp_path / "days"))
    days = spark.read.parquet(str(tmp_path / "days"))
    trips, estimate = routes_between(days, date(2022, 2, 10), date(2022, 5, 3)).first()
    where = "CAST(pickup_datetime AS DATE) BETWEEN DATE '2022-02-10' AND DATE '2022-05-03'"
    sql = f"SELECT count(*), count(DISTINCT (pickup_location_id, dropoff_location_id)) FROM taxi_trips WHERE {where}"
    exact = duck(sf001).execute(sql).fetchone()
    assert trips == exact[0] and abs(estimate - exact[1]) <= 0.05 * exact[1]
