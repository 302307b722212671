"""IQR cleaning on small hand-made inputs, and properties of cleaning on the given tables."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareframe.operators import cleaning as C
from fareframe.operators.quantiles import exact_quantiles
from fareframe.plans import cleaning as plans
from tests.conftest import counts


def _values(spark, values, column="x"):
    return spark.createDataFrame([(float(v),) for v in values], f"{column} double")


def _kept(spark, values):
    df = _values(spark, values)
    return sorted(r.x for r in C.keep_inside(df, C.fit_fences(df, "x")).collect())


def test_quartiles_interpolate(spark):
    row = exact_quantiles(_values(spark, [1, 2, 3, 4]), "x", (0.25, 0.75), names=("q1", "q3")).first()
    assert (row.n, row.q1, row.q3) == (4, 1.75, 3.25)


def test_fence_bounds_are_inclusive(spark):
    assert _kept(spark, [10, 11, 12, 13, 16]) == [10, 11, 12, 13, 16]


def test_zero_iqr_keeps_only_the_quartile_value(spark):
    assert _kept(spark, [5, 5, 5, 5, 6]) == [5, 5, 5, 5]


def test_single_row_is_kept(spark):
    assert _kept(spark, [7]) == [7]


def test_fences_are_sequential(spark):
    pairs = [(1, 10), (2, 11), (3, 12), (4, 13), (5, 18), (100, 100)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "trip_distance double, fare_amount double")
    fences = C.fit_sequential_fences(df)
    kept = sorted(r.trip_distance for r in C.remove_outliers(df, fences).collect())
    assert kept == [1, 2, 3, 4]


def test_fences_per_group(spark):
    values = [1, 2, 3, 4, 50, 48, 49, 50, 51, 52]
    rows = [(i // 5, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, x double")
    assert len(C.keep_inside(df, C.fit_fences(_values(spark, values), "x")).collect()) == 10
    grouped = C.keep_inside(df, C.fit_fences(df, "x", by=("g",)))
    assert sorted(r.x for r in grouped.collect()) == [1, 2, 3, 4, 48, 49, 50, 51, 52]


def test_null_group_keys_form_their_own_group(spark):
    rows = [(None, 1.0), (None, 2.0), (None, 3.0), (None, 100.0), (1, 100.0), (1, 101.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    kept = C.keep_inside(df, C.fit_fences(df, "x", by=("g",))).collect()
    assert sorted((r.g is None, r.x) for r in kept) == [(False, 100.0), (False, 101.0), (True, 1.0), (True, 2.0), (True, 3.0)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.one_of(
                st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
                st.sampled_from([0.0, -0.0, 1.5, 2.25, 1e-300, -7.0]),
            ),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double").repartition(3)
    got = {r.g: r for r in exact_quantiles(df, "x", (0.1, 0.25, 0.5, 0.75), by=("g",)).collect()}
    for g in {g for g, _ in rows}:
        values = np.array([v for k, v in rows if k == g])
        expected = np.quantile(values, [0.1, 0.25, 0.5, 0.75])
        r = got[g]
        assert r.n == len(values)
        assert np.allclose([r.q0, r.q1, r.q2, r.q3], expected, rtol=1e-12, atol=0)


def test_exact_quantiles_ignore_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    row = exact_quantiles(df, "x", (0.5,)).first()
    assert (row.n, row.q0) == (2, 2.0)


def test_approx_quartiles_within_rank_error(spark, sf001):
    out = {r.column_name: r for r in plans.approx_trip_quartiles(spark, sf001).collect()}
    base = plans.complete_trips(spark, sf001)
    for column in C.OUTLIER_COLUMNS:
        values = np.array([r[0] for r in base.select(column).collect()])
        n = len(values)
        r = out[column]
        assert r.row_count == n
        for p, v in ((0.25, r.q1_estimate), (0.75, r.q3_estimate)):
            assert v in set(values)
            assert (values < v).sum() <= p * n + 0.01 * n
            assert (values <= v).sum() >= p * n - 0.01 * n


def test_cleaning_is_a_subset_and_audit_adds_up(spark, sf001):
    cleaned = plans.cleaned_trips(spark, sf001)
    complete = plans.complete_trips(spark, sf001)
    kept = counts(cleaned.select(*C.CLEANING_COLUMNS).collect())
    allowed = counts(complete.collect())
    assert all(allowed[row] >= n for row, n in kept.items())
    audit = sorted(plans.cleaning_audit(spark, sf001).collect(), key=lambda r: r.step_order)
    assert audit[0].rows_in == plans.read_trips(spark, sf001).count()
    assert audit[-1].rows_out == sum(kept.values())
    for a, b in zip(audit, audit[1:]):
        assert a.rows_out == b.rows_in
    outliers = plans.trip_outliers(spark, sf001).count()
    assert outliers + audit[-1].rows_out == complete.count()


def test_cleaning_ignores_partitioning(spark, sf001):
    trips = plans.read_trips(spark, sf001)
    a = counts(plans.clean_trip_rows(trips).collect())
    b = counts(plans.clean_trip_rows(trips.repartition(7, "payment_type")).collect())
    assert a == b


def test_preview_rows_come_from_cleaning(spark, sf001):
    preview = plans.cleaned_trips_preview(spark, sf001).collect()
    assert len(preview) == 5
    allowed = counts(plans.cleaned_trips(spark, sf001).collect())
    for row, n in counts(preview).items():
        assert allowed[row] >= n


def test_empty_input_keeps_the_cleaned_schema(spark, sf0001):
    empty = spark.createDataFrame([], plans.read_trips(spark, sf0001).schema)
    out = plans.clean_trip_rows(empty)
    assert out.count() == 0
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in plans.CLEANED_SCHEMA]
    report = C.fence_report(C.complete_rows(empty), C.fit_sequential_fences(C.complete_rows(empty))).collect()
    assert [(r.column_name, r.rows_in, r.q1, r.rows_out) for r in report] == [
        ("trip_distance", 0, None, 0),
        ("fare_amount", 0, None, 0),
    ]


def test_row_missing_only_airport_fee_survives(spark):
    t = datetime(2022, 3, 1, 9)
    rows = [(t, t, 1.0, 1.0, 10.0, 1, 11.0, None), (t, t, None, 1.0, 10.0, 1, 11.0, 1.0), (t, t, float("nan"), 1.0, 10.0, 1, 11.0, 1.0)]
    df = spark.createDataFrame(
        rows,
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
        "fare_amount double, payment_type smallint, total_amount double, airport_fee double",
    )
    assert C.complete_rows(df).count() == 1


def test_global_fences_are_literal_filters_on_one_scan(spark, sf001):
    plan = plans.cleaned_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("seed", [3, 11])
def test_grouped_fences_match_separate_runs(spark, seed):
    rng = random.Random(seed)
    rows = [(g, round(rng.uniform(0, 20), 2), round(rng.expovariate(0.05), 2)) for g in "ab" for _ in range(80)]
    df = spark.createDataFrame(rows, "g string, trip_distance double, fare_amount double")
    together = C.remove_outliers(df, C.fit_sequential_fences(df, by=("g",)))
    for g in "ab":
        part = df.where(F.col("g") == g)
        alone = C.remove_outliers(part, C.fit_sequential_fences(part))
        assert counts(together.where(F.col("g") == g).collect()) == counts(alone.collect())


def test_grouped_paths_accept_empty_input(spark, sf0001):
    trips = plans.with_pickup_month(plans.read_trips(spark, sf0001).limit(0))
    by = ("pickup_month",)
    assert plans.clean_trip_rows(trips, by=by).count() == 0
    base = trips.select(*by, *C.CLEANING_COLUMNS).where(C.complete(trips))
    fences = C.fit_sequential_fences(base, by=by)
    assert C.fence_report_by_group(base, fences).count() == 0
    assert C.step_counts(C.tag_removals(trips.select(*by, *C.CLEANING_COLUMNS), fences), by=by).count() == 0


def test_per_month_report_chains_rows_from_test_to_test(spark):
    # Made-up trips: four March trips with one distance and spread fares, one April trip that
    # keeps itself.
    t3, t4 = datetime(2022, 3, 2, 9), datetime(2022, 4, 2, 9)
    rows = [(t3, t3, 1.0, 2.0, float(f), 1, 10.0) for f in (5, 6, 7, 8)] + [(t4, t4, 1.0, 3.0, 9.0, 1, 10.0)]
    df = spark.createDataFrame(
        rows,
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
        "fare_amount double, payment_type smallint, total_amount double",
    )
    trips = plans.with_pickup_month(df)
    by = ("pickup_month",)
    base = trips.select(*by, *C.CLEANING_COLUMNS)
    report = C.fence_report_by_group(base, C.fit_sequential_fences(base, by=by)).collect()
    by_key = {(r.pickup_month.month, r.column_name): (r.rows_in, r.rows_out) for r in report}
    assert by_key == {
        (3, "trip_distance"): (4, 4),
        (3, "fare_amount"): (4, 4),
        (4, "trip_distance"): (1, 1),
        (4, "fare_amount"): (1, 1),
    }


def test_approximate_fences_are_opt_in_and_close(spark, sf001):
    base = plans.complete_trips(spark, sf001)
    exact = C.fit_fences(base, "trip_distance")
    approx = C.fit_fences(base, "trip_distance", method="approx")
    n = exact.row["rows_in"]
    assert approx.row["rows_in"] == n
    values = np.array(sorted(r[0] for r in base.select("trip_distance").collect()))
    for q, p in (("q1", 0.25), ("q3", 0.75)):
        v = approx.row[q]
        assert (values < v).sum() <= p * n + C.APPROX_RELATIVE_ERROR * n + 1
        assert (values <= v).sum() >= p * n - C.APPROX_RELATIVE_ERROR * n - 1
    with pytest.raises(ValueError):
        C.fit_fences(base, "trip_distance", method="median")


def test_grouped_fences_without_broadcast_give_the_same_rows(spark, sf001):
    trips = plans.with_pickup_month(plans.read_trips(spark, sf001))
    broadcast = counts(plans.clean_trip_rows(trips, by=("pickup_month",)).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = plans.clean_trip_rows(trips, by=("pickup_month",))
        shuffled = counts(shuffled_df.collect())
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert shuffled == broadcast
    assert "BroadcastHashJoin" not in plan.split("== Initial Plan ==")[0]
