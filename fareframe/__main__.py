"""Run fareframe jobs from the command line.

    python -m fareframe list
    python -m fareframe run JOB DATA_DIR OUTPUT [--mode overwrite]
    python -m fareframe ingest SOURCE_PATH TABLE
    python -m fareframe ingest-new-files LANDING_FOLDER TABLE_FOLDER CHECKPOINT
    python -m fareframe refresh NEW_FILES TRIP_TABLE CLEANED_TABLE TREND_TABLE
    python -m fareframe update-history DATA_DIR HISTORY_TABLE
    python -m fareframe add-feature-columns TABLE
    python -m fareframe backfill TABLE

``run`` reads a folder of ``<table>.parquet`` files and writes the job's result as Parquet; the
other commands work on catalog tables or folders named on the command line.

The Spark session comes from the environment (``spark-submit`` settings or a local default);
``spark.checkpoint.dir`` should name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fareframe.plans import cleaning, fares, history, ingest, profiles, refresh, routes, streams, trends, zones
from fareframe.streaming.ingest import ingest_new_files

JOBS = {
    "complete_trips": cleaning.complete_trips,
    "trip_distance_iqr_filter": cleaning.trip_distance_iqr_filter,
    "cleaning_fences": cleaning.cleaning_fences,
    "trip_value_quartiles": cleaning.trip_value_quartiles,
    "cleaning_audit": cleaning.cleaning_audit,
    "cleaned_trips_preview": cleaning.cleaned_trips_preview,
    "clean_trip_sources_separately": cleaning.clean_trip_sources_separately,
    "trip_features": cleaning.trip_features,
    "clean_trips": cleaning.clean_trips,
    "clean_trips_to_csv": cleaning.clean_trips_to_csv,
    "trip_outliers": cleaning.trip_outliers,
    "clean_trips_by_month": cleaning.clean_trips_by_month,
    "clean_trips_by_batch": cleaning.clean_trips_by_batch,
    "cleaning_audit_by_month": cleaning.cleaning_audit_by_month,
    "cleaning_fences_by_month": cleaning.cleaning_fences_by_month,
    "approx_trip_quartiles": cleaning.approx_trip_quartiles,
    "revenue_trend": trends.revenue_trend,
    "revenue_extrema": trends.revenue_extrema,
    "revenue_trend_calendar_days": trends.revenue_trend_calendar_days,
    "cleaned_revenue_trend": trends.cleaned_revenue_trend,
    "daily_trip_count_trend": trends.daily_trip_count_trend,
    "revenue_trend_by_vendor": trends.revenue_trend_by_vendor,
    "time_of_day_profile": profiles.time_of_day_profile,
    "duration_anomaly_counts": profiles.duration_anomaly_counts,
    "speed_profile_by_time_of_day": profiles.speed_profile_by_time_of_day,
    "implausible_speed_trips": profiles.implausible_speed_trips,
    "missing_value_profile": profiles.missing_value_profile,
    "zone_revenue_profile": profiles.zone_revenue_profile,
    "duplicate_trip_rows": profiles.duplicate_trip_rows,
    "payment_mix_by_month": profiles.payment_mix_by_month,
    "hourly_demand_profile": profiles.hourly_demand_profile,
    "peak_trips_under_way": profiles.peak_trips_under_way,
    "revenue_subtotals": profiles.revenue_subtotals,
    "estimate_fares": fares.estimate_fares,
    "consolidate_trip_history": history.consolidate_trip_history,
    "reconcile_trip_load": history.reconcile_trip_load,
    "revenue_year_over_year": history.revenue_year_over_year,
    "trip_value_drift": history.trip_value_drift,
    "zone_flow_ranking": routes.zone_flow_ranking,
    "last_fare_before_trip": routes.last_fare_before_trip,
    "trips_recorded_twice": routes.trips_recorded_twice,
    "distinct_routes_by_period": routes.distinct_routes_by_period,
    "forecast_zone_demand": zones.forecast_zone_demand,
    "revenue_level_shifts": zones.revenue_level_shifts,
    "ingest_trip_files": ingest.ingest_trip_files,
    "ingest_legacy_trip_files": ingest.ingest_legacy_trip_files,
    "legacy_trip_quarantine": ingest.legacy_trip_quarantine,
    "trip_file_schema_check": ingest.trip_file_schema_check,
    "trip_file_validation": ingest.trip_file_validation,
    "loaded_row_count": ingest.loaded_row_count,
    "stream_ingest_trip_files": streams.stream_ingest_trip_files,
    "stream_daily_revenue": streams.stream_daily_revenue,
    "stream_trip_features": streams.stream_trip_features,
    "stream_busy_periods": streams.stream_busy_periods,
}


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"fareframe {name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareframe", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the jobs that run over a folder of table files")

    run = commands.add_parser("run", help="run one job over a folder of table files")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("output", help="folder for the result, written as Parquet")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])

    load = commands.add_parser("ingest", help="append trip source files to a trip table")
    load.add_argument("source_path")
    load.add_argument("table")

    new_files = commands.add_parser("ingest-new-files", help="append files not loaded yet from a landing folder")
    new_files.add_argument("landing_folder")
    new_files.add_argument("table_folder")
    new_files.add_argument("checkpoint")

    rebuild = commands.add_parser("refresh", help="append new files, rebuild the cleaned and trend tables")
    rebuild.add_argument("new_files")
    rebuild.add_argument("trip_table")
    rebuild.add_argument("cleaned_table")
    rebuild.add_argument("trend_table")

    history_update = commands.add_parser("update-history", help="add trip files of both layouts to the stored history")
    history_update.add_argument("data_dir")
    history_update.add_argument("history_table")

    for name, text in (
        ("add-feature-columns", "add the four feature columns to a trip table where absent"),
        ("backfill", "compute the four feature columns for every row of a trip table"),
    ):
        commands.add_parser(name, help=text).add_argument("table")

    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = _session(args.command)
    if args.command == "run":
        JOBS[args.job](spark, args.data_dir).write.mode(args.mode).parquet(args.output)
    elif args.command == "ingest":
        ingest.load_trip_files(spark, args.source_path, args.table)
    elif args.command == "ingest-new-files":
        ingest_new_files(spark, args.landing_folder, args.table_folder, args.checkpoint)
    elif args.command == "refresh":
        refresh.refresh_trip_analytics(spark, args.new_files, args.trip_table, args.cleaned_table, args.trend_table)
    elif args.command == "update-history":
        history.update_trip_history(spark, args.data_dir, args.history_table).show(1000)
    elif args.command == "add-feature-columns":
        refresh.add_feature_columns(spark, args.table)
    else:
        refresh.backfill_feature_columns(spark, args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
