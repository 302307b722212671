"""Physical plans: no Python evaluation, pruned scans, and no ordered window over trip rows."""

from __future__ import annotations

import re

import pytest

from fareframe.plans import cleaning, ingest, profiles, trends

READ_ONLY_QUERIES = [
    cleaning.complete_trips,
    cleaning.trip_distance_iqr_filter,
    cleaning.cleaned_trips,
    cleaning.trip_features,
    cleaning.trip_outliers,
    cleaning.clean_trips_by_month,
    cleaning.cleaning_audit,
    cleaning.trip_value_quartiles,
    cleaning.approx_trip_quartiles,
    cleaning.clean_trip_sources_separately,
    trends.revenue_extrema,
    trends.revenue_trend_calendar_days,
    trends.daily_trip_count_trend,
    trends.revenue_trend_by_vendor,
    profiles.missing_value_profile,
    profiles.time_of_day_profile,
    profiles.speed_profile_by_time_of_day,
    profiles.zone_revenue_profile,
    profiles.duplicate_trip_rows,
    profiles.payment_mix_by_month,
    profiles.hourly_demand_profile,
    ingest.legacy_trip_quarantine,
    ingest.trip_file_validation,
    ingest.loaded_row_count,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_trend_reads_two_columns(spark, sf0001):
    plan = plan_text(trends.revenue_series(cleaning.read_trips(spark, sf0001)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["pickup_datetime:timestamp_ntz,total_amount:double"]
    assert "IsNotNull(pickup_datetime)" in plan


def test_trend_window_sees_daily_rows_only(spark, sf0001):
    plan = plan_text(trends.revenue_series(cleaning.read_trips(spark, sf0001)))
    window = plan.index("Window")
    aggregate = plan.index("HashAggregate")
    assert aggregate > window, "the daily aggregate must sit below the ordered window"


def test_cleaning_reads_only_cleaning_columns(spark, sf0001):
    plan = plan_text(cleaning.cleaned_trips(spark, sf0001))
    (columns,) = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert {c.split("#")[0] for c in columns.split(",")} == set(cleaning.C.CLEANING_COLUMNS)


@pytest.mark.parametrize("by", [(), ("pickup_month",)])
def test_exact_quantiles_scan_once_and_reuse_the_histogram(spark, sf0001, by):
    from pyspark.sql import functions as F

    from fareframe.operators.quantiles import exact_quantiles

    trips = cleaning.read_trips(spark, sf0001).withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "MM"))
    q = exact_quantiles(trips, "trip_distance", (0.25, 0.75), by=by)
    q.collect()
    final = plan_text(q).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
