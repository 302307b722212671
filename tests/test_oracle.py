"""Every query with equivalent DuckDB SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fareframe.plans import cleaning, ingest, profiles, trends
from tests.conftest import assert_same_rows, duck

CASES = {
    "complete_trips": (cleaning.complete_trips, cleaning.COMPLETE_TRIPS_SQL),
    "trip_distance_iqr_filter": (cleaning.trip_distance_iqr_filter, cleaning.TRIP_DISTANCE_IQR_FILTER_SQL),
    "clean_trips": (cleaning.clean_trips, cleaning.CLEANED_TRIPS_SQL),
    "clean_trips_to_csv": (cleaning.clean_trips_to_csv, cleaning.CLEANED_TRIPS_SQL),
    "trip_features": (cleaning.trip_features, cleaning.TRIP_FEATURES_SQL),
    "cleaning_fences": (cleaning.cleaning_fences, cleaning.CLEANING_FENCES_SQL),
    "cleaning_audit": (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "trip_outliers": (cleaning.trip_outliers, cleaning.TRIP_OUTLIERS_SQL),
    "clean_trips_by_month": (cleaning.clean_trips_by_month, cleaning.CLEAN_TRIPS_BY_MONTH_SQL),
    "cleaning_audit_by_month": (cleaning.cleaning_audit_by_month, cleaning.CLEANING_AUDIT_BY_MONTH_SQL),
    "cleaning_fences_by_month": (cleaning.cleaning_fences_by_month, cleaning.CLEANING_FENCES_BY_MONTH_SQL),
    "trip_value_quartiles": (cleaning.trip_value_quartiles, cleaning.TRIP_VALUE_QUARTILES_SQL),
    "clean_trip_sources_separately": (
        cleaning.clean_trip_sources_separately,
        cleaning.CLEAN_TRIP_SOURCES_SEPARATELY_SQL,
    ),
    "revenue_trend": (trends.revenue_trend, trends.REVENUE_TREND_SQL),
    "cleaned_revenue_trend": (trends.cleaned_revenue_trend, trends.CLEANED_REVENUE_TREND_SQL),
    "revenue_extrema": (trends.revenue_extrema, trends.REVENUE_EXTREMA_SQL),
    "revenue_trend_calendar_days": (trends.revenue_trend_calendar_days, trends.REVENUE_TREND_CALENDAR_DAYS_SQL),
    "daily_trip_count_trend": (trends.daily_trip_count_trend, trends.DAILY_TRIP_COUNT_TREND_SQL),
    "revenue_trend_by_vendor": (trends.revenue_trend_by_vendor, trends.REVENUE_TREND_BY_VENDOR_SQL),
    "missing_value_profile": (profiles.missing_value_profile, profiles.MISSING_VALUE_PROFILE_SQL),
    "zone_revenue_profile": (profiles.zone_revenue_profile, profiles.ZONE_REVENUE_PROFILE_SQL),
    "duplicate_trip_rows": (profiles.duplicate_trip_rows, profiles.DUPLICATE_TRIP_ROWS_SQL),
    "payment_mix_by_month": (profiles.payment_mix_by_month, profiles.PAYMENT_MIX_BY_MONTH_SQL),
    "hourly_demand_profile": (profiles.hourly_demand_profile, profiles.HOURLY_DEMAND_PROFILE_SQL),
    "time_of_day_profile": (profiles.time_of_day_profile, profiles.TIME_OF_DAY_PROFILE_SQL),
    "duration_anomaly_counts": (profiles.duration_anomaly_counts, profiles.DURATION_ANOMALY_COUNTS_SQL),
    "speed_profile_by_time_of_day": (profiles.speed_profile_by_time_of_day, profiles.SPEED_PROFILE_BY_TIME_OF_DAY_SQL),
    "ingest_trip_files": (ingest.ingest_trip_files, ingest.INGEST_TRIP_FILES_SQL),
    "ingest_legacy_trip_files": (ingest.ingest_legacy_trip_files, ingest.INGEST_LEGACY_TRIP_FILES_SQL),
    "legacy_trip_quarantine": (ingest.legacy_trip_quarantine, ingest.LEGACY_TRIP_QUARANTINE_SQL),
    "trip_file_validation": (ingest.trip_file_validation, ingest.TRIP_FILE_VALIDATION_SQL),
    "loaded_row_count": (ingest.loaded_row_count, ingest.LOADED_ROW_COUNT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, name, scale):
    from tests.conftest import scale_dir

    data_dir = scale_dir(scale)
    fn, sql = CASES[name]
    result = fn(spark, data_dir)
    expected = duck(data_dir).execute(sql)
    expected_columns = [d[0] for d in expected.description]
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected.fetchall(), name)
