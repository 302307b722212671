"""The whole trip history, load differences, trips under way and estimated fares."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from fareframe.functions.schema import TRIP_TABLE_COLUMNS, TRIP_TABLE_SCHEMA
from fareframe.operators.occupancy import daily_peaks
from fareframe.plans import cleaning, fares, history, profiles
from fareframe.sources.workspace import fresh_table_name
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "history": (history.consolidate_trip_history, history.TRIP_HISTORY_SQL),
    "reconcile": (history.reconcile_trip_load, history.TRIP_LOAD_RECONCILIATION_SQL),
    "year_over_year": (history.revenue_year_over_year, history.REVENUE_YEAR_OVER_YEAR_SQL),
    "peaks": (profiles.peak_trips_under_way, profiles.PEAK_TRIPS_UNDER_WAY_SQL),
    "subtotals": (profiles.revenue_subtotals, profiles.REVENUE_SUBTOTALS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_as_sql(spark, name, scale):
    query, sql = CASES[name]
    result, expected = query(spark, scale_dir(scale)), duck(scale_dir(scale)).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), name)


def trips(spark, *rows):
    """Trip table rows with the given values; all other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_TABLE_COLUMNS) for r in rows], TRIP_TABLE_SCHEMA)


def test_equal_trips_and_their_copies(spark):
    noon = datetime(2024, 2, 29, 12)
    one = trips(spark, *[{"pickup_datetime": noon, "total_amount": x} for x in (0.0, -0.0, math.nan, math.nan, None)])
    other = trips(spark, {"pickup_datetime": noon, "total_amount": 0.0}, {"total_amount": 5.0})
    assert history.distinct_trips(one, other, one).count() == 4
    assert set(map(tuple, history.load_differences(one, other).collect())) == {(noon.date(), 5, 1, 4, 0), (None, 0, 1, 0, 1)}


def test_change_from_the_same_month_a_year_earlier(spark):
    amounts = {datetime(2022, 5, 1): 100.0, datetime(2023, 5, 31): 150.0, datetime(2023, 6, 1): -1.0, datetime(2024, 6, 1): 9.0}
    rows = trips(spark, *[{"pickup_datetime": at, "total_amount": amount} for at, amount in amounts.items()])
    found = {r.pickup_month: r[3:] for r in history.yearly_change(history.distinct_trips(rows)).collect()}
    assert found == {
        date(2022, 5, 1): (None, None, None),
        date(2023, 5, 1): (1, 100.0, 50.0),
        date(2023, 6, 1): (None, None, None),
        date(2024, 6, 1): (1, -1.0, None),
    }


def test_trips_under_way(spark):
    def at(day, hour, minute=0):
        return datetime(2022, 3, day, hour, minute)

    rows = trips(
        spark,
        *[
            {"pickup_datetime": start, "dropoff_datetime": end}
            for start, end in [
                (at(1, 9), at(1, 11)),
                (at(1, 10, 30), at(1, 10, 40)),
                (at(1, 11), at(1, 12)),  # begins as the first one ends
                (at(1, 12), at(1, 12)),  # never under way
                (at(1, 23), at(2, 0)),  # ends at midnight
                (at(3, 22), at(4, 1)),
            ]
        ],
    )
    assert sorted(map(tuple, daily_peaks(rows).collect())) == [
        (date(2022, 3, 1), 2, at(1, 10, 30)),
        (date(2022, 3, 3), 1, at(3, 22)),
        (date(2022, 3, 4), 1, at(4, 0)),
    ]


def test_estimated_fares_are_the_least_squares_fit(spark, sf0001):
    cleaned = cleaning.cleaned_trips(spark, sf0001)

    def inputs(r):
        return [1.0, r.trip_distance, float(r.is_weekend), *[float(r.time_of_day == time) for time in fares.TIMES_OF_DAY]]

    rows = cleaned.collect()
    x = np.array([inputs(r) for r in rows])
    expected = x @ np.linalg.lstsq(x, np.array([r.fare_amount for r in rows]), rcond=None)[0]
    estimated = fares.with_estimated_fare(cleaned, fares.fit_fares(cleaned)).collect()
    by_trip = {tuple(r[:4]): value for r, value in zip(rows, expected)}
    assert all(math.isclose(r.estimated_fare, by_trip[tuple(r[:4])], rel_tol=1e-9) for r in estimated)


def test_no_estimate_without_pickup_distance_or_model(spark):
    noon = datetime(2022, 3, 1, 12)
    model = spark.createDataFrame([(term, 1.0) for term in fares.TERMS], "term string, coefficient double")
    rows = trips(spark, *[{"pickup_datetime": noon, "trip_distance": x} for x in (2.0, None, math.nan, math.inf)], {"trip_distance": 1.0})
    assert [r.estimated_fare for r in fares.with_estimated_fare(rows, model).collect()] == [4.0, None, None, None, None]
    none = fares.fit_fares(cleaning.clean_trip_rows(rows.limit(0)))
    assert {r.estimated_fare for r in fares.with_estimated_fare(rows, none).collect()} == {None}


def files_of(spark, table):
    """The table's data files by month folder, with their times of change."""
    found = {}
    for path in spark.table(table).inputFiles():
        path = unquote(urlparse(path).path)
        found.setdefault(os.path.basename(os.path.dirname(path)), set()).add((path, os.stat(path).st_mtime_ns))
    return found


def test_new_trips_join_the_history_once(spark):
    def at(month, fare=1.0, day=5):
        return {"pickup_datetime": month and datetime(2024, month, day), "fare_amount": fare}

    table = fresh_table_name(spark, "history")
    history.write_by_month(history.distinct_trips(trips(spark, at(1), at(1, 2.0), at(2), at(None), at(3, math.nan))), table)
    stored = files_of(spark, table)
    delivered = trips(spark, at(1), at(1, 3.0), at(1, 3.0), at(3, math.nan), at(4), at(None, 9.0))
    january, march, april, february = date(2024, 1, 1), date(2024, 3, 1), date(2024, 4, 1), date(2024, 2, 1)
    report = {tuple(row) for row in history.add_to_history(delivered, table).collect()}
    assert report == {(None, 1, 1, 1, 2), (january, 2, 3, 1, 3), (february, 1, 0, 0, 1), (march, 1, 1, 0, 1), (april, 0, 1, 1, 1)}
    spark.catalog.refreshTable(table)
    updated = files_of(spark, table)
    assert all(updated[month] == stored[month] for month in ("pickup_month=2024-02-01", "pickup_month=2024-03-01"))

    again = history.add_to_history(delivered, table)
    assert again.agg({"trips_added": "sum"}).first()[0] == 0 and again.count() == 5
    spark.catalog.refreshTable(table)
    assert files_of(spark, table) == updated


def test_updated_history_holds_all_inputs(spark, sf0001):
    table = fresh_table_name(spark, "history")
    stored = [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("taxi_trips", "loaded_trips")]
    history.write_by_month(history.distinct_trips(*stored), table)
    history.update_trip_history(spark, sf0001, table)
    assert_same_rows(spark.table(table).collect(), duck(sf0001).execute(history.TRIP_HISTORY_SQL).fetchall())
