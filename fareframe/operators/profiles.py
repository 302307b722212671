"""Small summaries of trips: missing values, time-of-day mix, duration anomalies, speed.

Each is one aggregation pass (partial aggregation on every task, a tiny final shuffle); tables
with one row per column or kind are produced by unpivoting the single aggregate row with
``inline`` rather than by separate passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.operators.series import cents


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def missing_value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: NULL rows, NaN rows (0 for non-floating columns), table rows, rows missing any."""
    missing_any = F.lit(False)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        nan = F.isnan(c) if _is_floating(df, c) else F.lit(False)
        missing_any = missing_any | F.col(c).isNull() | F.coalesce(nan, F.lit(False))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null{i}"), F.count_if(nan).alias(f"_nan{i}")]
    aggs.append(F.count_if(missing_any).alias("_any"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_null{i}").alias("null_rows"),
            F.col(f"_nan{i}").alias("nan_rows"),
            F.col("_rows").alias("rows"),
            F.col("_any").alias("rows_with_any_missing"),
        )
        for i, c in enumerate(columns)
    ]
    return totals.select(F.inline(F.array(*entries)))


def time_of_day_profile(trips: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean duration per (time_of_day, is_weekend)."""
    return trips.groupBy("time_of_day", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("double").alias("total_amount"),
        F.avg("trip_duration").alias("avg_trip_duration"),
    )


def duration_anomaly_counts(trips: DataFrame) -> DataFrame:
    """Trips with zero and with negative duration, and how many of each have zero distance."""
    zero, negative = F.col("trip_duration") == 0, F.col("trip_duration") < 0
    no_distance = F.col("trip_distance") == 0
    totals = trips.agg(
        F.count_if(zero).alias("_z"),
        F.count_if(zero & no_distance).alias("_zd"),
        F.count_if(negative).alias("_n"),
        F.count_if(negative & no_distance).alias("_nd"),
    )
    entries = [
        F.struct(F.lit("zero_duration").alias("kind"), F.col("_z").alias("trips"), F.col("_zd").alias("zero_distance_trips")),
        F.struct(F.lit("negative_duration").alias("kind"), F.col("_n").alias("trips"), F.col("_nd").alias("zero_distance_trips")),
    ]
    return totals.select(F.inline(F.array(*entries)))


def finite(col: Column) -> Column:
    """True for values that are neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def speed_profile(trips: DataFrame) -> DataFrame:
    """Per time of day: trips, trips with a finite speed, and their mean speed."""
    ok = finite(F.col("speed"))
    return trips.groupBy("time_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(ok).alias("finite_speed_trips"),
        F.avg(F.when(ok, F.col("speed"))).alias("avg_speed"),
    )


def zone_profile(trips: DataFrame, zone: str = "pickup_location_id") -> DataFrame:
    """Per zone: trips, their share of all trips, exact revenue, mean fare and mean distance.

    A zone holding a large share of the trips costs one partial-aggregate row per task; only the
    one-row-per-zone result meets in a window for the shares.
    """
    per_zone = trips.groupBy(zone).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("double").alias("total_amount"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )
    everything = Window.partitionBy()
    return per_zone.select(
        zone,
        "trips",
        (F.col("trips") / F.sum("trips").over(everything)).alias("trip_share"),
        "total_amount",
        "avg_fare_amount",
        "avg_trip_distance",
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, each with ``copies``, how often it occurs.

    Grouping by every column treats NULL as equal to NULL and NaN as equal to NaN; partial
    aggregation collapses copies within each task before the shuffle, so a row repeated very many
    times costs one shuffled row per task.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def payment_mix(trips: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Per period and payment code: trips, exact revenue, and refunds (negative totals)."""
    return (
        trips.where(period.isNotNull())
        .groupBy(period.alias(period_name), F.col("payment_type"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("double").alias("total_amount"),
            F.count_if(F.col("total_amount") < 0).alias("refund_trips"),
        )
    )


def hourly_profile(trips: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Per pickup hour (0-23) and weekday (Monday = 0): trips, exact revenue, mean duration."""
    return trips.groupBy(F.hour(ts).alias("pickup_hour"), F.weekday(ts).alias("pickup_weekday")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("double").alias("total_amount"),
        F.avg("trip_duration").alias("avg_trip_duration"),
    )


def subtotals(trips: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Trips and exact revenue by every subset of the ``dimensions``, up to the grand total.

    ``dimensions`` names each column with the flag that is true where the row covers all of its values,
    so a subtotal can be told from rows without a value.  Trips are totalled by all dimensions first, so
    the subtotals are built from that small table and not from copies of the trips.
    """
    finest = trips.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("trips"), F.sum(cents(F.col("total_amount"))).alias("total_amount"))
    covers_all = [(F.grouping(name) == 1).alias(flag) for name, flag in dimensions.items()]
    revenue = F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double")
    totals = finest.cube(*dimensions).agg(*covers_all, F.sum("trips").alias("trips"), revenue.alias("total_amount"))
    return totals.select(*dimensions, *dimensions.values(), "trips", "total_amount")
