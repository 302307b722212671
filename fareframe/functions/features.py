"""Per-trip features derived from a trip's own columns: duration, speed, time of day, weekend.

All are built-in column expressions, so they run inside whole-stage code generation and need no
Python on the executors.  Timestamps are ``timestamp_ntz`` (wall-clock), so none of these depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("trip_duration", "speed", "time_of_day", "is_weekend")

FEATURE_DDL = "trip_duration double, speed double, time_of_day string, is_weekend boolean"

_MICROS_PER_SECOND = 1_000_000.0
_SECONDS_PER_MINUTE = 60.0


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in fractional, signed minutes (wall-clock difference)."""
    micros = F.timestamp_diff("MICROSECOND", pickup, dropoff)
    return micros / _MICROS_PER_SECOND / _SECONDS_PER_MINUTE


def trip_speed(distance: Column, duration_minutes: Column, zero_duration: str = "ieee") -> Column:
    """Miles per hour: ``distance / duration * 60``.

    A zero duration gives +Infinity or -Infinity by the sign of the distance and NaN for a zero
    or NaN distance (``zero_duration="ieee"``, floating-point division), or NULL
    (``zero_duration="null"``).  NULL inputs give NULL.  NaN is tested before the sign because
    Spark orders NaN above every number.
    """
    ratio = distance / duration_minutes * 60.0
    if zero_duration == "null":
        return F.when(duration_minutes != 0, ratio)
    if zero_duration != "ieee":
        raise ValueError("zero_duration must be 'ieee' or 'null'")
    return (
        F.when(duration_minutes.isNull() | distance.isNull(), F.lit(None).cast("double"))
        .when(duration_minutes != 0, ratio)
        .when(F.isnan(distance), F.lit(float("nan")))
        .when(distance > 0, F.lit(float("inf")))
        .when(distance < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def time_of_day(ts: Column) -> Column:
    """'morning' for pickup hours 6-11, 'afternoon' 12-16, 'evening' 17-21, else 'night'."""
    hour = F.hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(hour.between(6, 11), F.lit("morning"))
        .when(hour.between(12, 16), F.lit("afternoon"))
        .when(hour.between(17, 21), F.lit("evening"))
        .otherwise(F.lit("night"))
    )


def is_weekend(ts: Column) -> Column:
    """True when the pickup falls on a Saturday or Sunday (``weekday``: Monday = 0)."""
    return F.weekday(ts).isin(5, 6)


def add_trip_features(
    df: DataFrame,
    pickup: str = "pickup_datetime",
    dropoff: str = "dropoff_datetime",
    distance: str = "trip_distance",
    zero_duration: str = "ieee",
) -> DataFrame:
    """Append ``trip_duration``, ``speed``, ``time_of_day`` and ``is_weekend`` to ``df``."""
    duration = trip_duration_minutes(F.col(pickup), F.col(dropoff))
    return df.select(
        "*",
        duration.alias("trip_duration"),
        trip_speed(F.col(distance), duration, zero_duration).alias("speed"),
        time_of_day(F.col(pickup)).alias("time_of_day"),
        is_weekend(F.col(pickup)).alias("is_weekend"),
    )
