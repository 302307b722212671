"""Profiles of the trip table and of cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.operators import profiles as P
from fareframe.operators.cleaning import CLEANING_COLUMNS
from fareframe.operators.occupancy import daily_peaks
from fareframe.plans.cleaning import CLEANED_TRIPS_SQL, clean_trip_rows, read_trips
from fareframe.sources.files import read_table_file

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       {f"count(*) FILTER (WHERE CAST({c} AS VARCHAR) = 'nan')" if c in ("passenger_count", "trip_distance", "fare_amount", "total_amount") else "0"} AS nan_rows,
       count(*) AS rows,
       count(*) FILTER (WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL
                         OR passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) = 'nan'
                         OR trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan'
                         OR fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan' OR payment_type IS NULL
                         OR total_amount IS NULL OR CAST(total_amount AS VARCHAR) = 'nan') AS rows_with_any_missing
FROM taxi_trips"""
    for c in CLEANING_COLUMNS
)

TIME_OF_DAY_PROFILE_SQL = f"""
SELECT time_of_day, is_weekend, count(*) AS trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_amount,
       avg(trip_duration) AS avg_trip_duration
FROM ({CLEANED_TRIPS_SQL}) c GROUP BY time_of_day, is_weekend
"""

DURATION_ANOMALY_COUNTS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT 'zero_duration' AS kind, count(*) FILTER (WHERE trip_duration = 0) AS trips,
       count(*) FILTER (WHERE trip_duration = 0 AND trip_distance = 0) AS zero_distance_trips FROM c
UNION ALL
SELECT 'negative_duration', count(*) FILTER (WHERE trip_duration < 0),
       count(*) FILTER (WHERE trip_duration < 0 AND trip_distance = 0) FROM c
"""

SPEED_PROFILE_BY_TIME_OF_DAY_SQL = f"""
SELECT time_of_day, count(*) AS trips,
       count(*) FILTER (WHERE isfinite(speed)) AS finite_speed_trips,
       avg(speed) FILTER (WHERE isfinite(speed)) AS avg_speed
FROM ({CLEANED_TRIPS_SQL}) c GROUP BY time_of_day
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of each cleaning column, and rows missing any of them."""
    return P.missing_value_profile(read_trips(spark, data_dir), CLEANING_COLUMNS)


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips, revenue and mean duration by time of day and weekday versus weekend."""
    return P.time_of_day_profile(clean_trip_rows(read_trips(spark, data_dir)))


def duration_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with zero or negative duration, and those of them with zero distance."""
    return P.duration_anomaly_counts(clean_trip_rows(read_trips(spark, data_dir)))


def speed_profile_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean finite speed of cleaned trips by time of day."""
    return P.speed_profile(clean_trip_rows(read_trips(spark, data_dir)))


def implausible_speeds(trips: DataFrame, above: float = 100.0) -> DataFrame:
    """Cleaned rows of ``trips`` whose finite speed is over ``above`` miles per hour or negative."""
    speed = F.col("speed")
    finite = ~F.isnan(speed) & (F.abs(speed) != float("inf"))
    return clean_trip_rows(trips, carry=("trip_id",)).where(finite & ((speed > above) | (speed < 0))).select(
        "trip_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "trip_duration", "speed"
    )


def implausible_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips driven implausibly fast or backwards in time, for review."""
    return implausible_speeds(read_table_file(spark, data_dir, "loaded_trips"))


ZONE_REVENUE_PROFILE_SQL = """
WITH c AS (SELECT pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
                  payment_type, total_amount, pickup_location_id
           FROM taxi_trips
           WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
             AND passenger_count IS NOT NULL AND CAST(passenger_count AS VARCHAR) <> 'nan'
             AND trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) <> 'nan'
             AND fare_amount IS NOT NULL AND CAST(fare_amount AS VARCHAR) <> 'nan'
             AND payment_type IS NOT NULL
             AND total_amount IS NOT NULL AND CAST(total_amount AS VARCHAR) <> 'nan'),
qd AS (SELECT quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3 FROM c),
d AS (SELECT c.* FROM c, qd
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
qf AS (SELECT quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM d),
f AS (SELECT d.* FROM d, qf
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
z AS (SELECT pickup_location_id, count(*) AS trips,
             CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_amount,
             avg(fare_amount) AS avg_fare_amount, avg(trip_distance) AS avg_trip_distance
      FROM f GROUP BY pickup_location_id)
SELECT pickup_location_id, trips, trips / sum(trips) OVER () AS trip_share, total_amount,
       avg_fare_amount, avg_trip_distance
FROM z
"""


def zone_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips, their share, revenue, mean fare and mean distance per pickup zone."""
    cleaned = clean_trip_rows(read_trips(spark, data_dir), carry=("pickup_location_id",))
    return P.zone_profile(cleaned)


DUPLICATE_TRIP_ROWS_SQL = """
SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the trip table that occur more than once, with how often each occurs."""
    return P.repeated_rows(read_trips(spark, data_dir))


PAYMENT_MIX_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, payment_type, count(*) AS trips,
       CAST(coalesce(sum(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan'
                              THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE total_amount < 0) AS refund_trips
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and refunds per pickup month and payment code of the trip table."""
    month = F.trunc(F.to_date("pickup_datetime"), "MM")
    return P.payment_mix(read_trips(spark, data_dir), month, "pickup_month")


HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pickup_weekday,
       count(*) AS trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_amount,
       avg(trip_duration) AS avg_trip_duration
FROM ({CLEANED_TRIPS_SQL}) c GROUP BY 1, 2
"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips, revenue and mean duration per pickup hour and weekday (Monday = 0)."""
    return P.hourly_profile(clean_trip_rows(read_trips(spark, data_dir)))


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH c AS (SELECT pickup_datetime AS s, dropoff_datetime AS e FROM ({CLEANED_TRIPS_SQL}) t
           WHERE dropoff_datetime > pickup_datetime),
d AS (SELECT s, e, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM c),
x AS (SELECT day, greatest(s, day) AS moment, 1 AS change FROM d
      UNION ALL SELECT day, e, -1 FROM d WHERE e < day + INTERVAL 1 DAY),
g AS (SELECT day, moment, sum(change) AS change FROM x GROUP BY day, moment),
w AS (SELECT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS trips FROM g)
SELECT CAST(day AS DATE) AS trip_date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_time
FROM w QUALIFY row_number() OVER (PARTITION BY day ORDER BY trips DESC, moment) = 1
"""


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most cleaned trips under way at the same moment and when that was."""
    return daily_peaks(clean_trip_rows(read_trips(spark, data_dir)))


REVENUE_SUBTOTALS_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, pickup_location_id, payment_type,
                  CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN CAST(total_amount AS DECIMAL(18, 2)) END AS amount
           FROM taxi_trips)
SELECT pickup_month, pickup_location_id, payment_type, grouping(pickup_month) = 1 AS all_months,
       grouping(pickup_location_id) = 1 AS all_zones, grouping(payment_type) = 1 AS all_payment_types,
       count(*) AS trips, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_amount
FROM m GROUP BY CUBE (pickup_month, pickup_location_id, payment_type)
"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips by pickup month, pickup zone and payment type, with every subtotal and the grand total."""
    trips = read_trips(spark, data_dir).withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "MM"))
    flags = {"pickup_month": "all_months", "pickup_location_id": "all_zones", "payment_type": "all_payment_types"}
    return P.subtotals(trips, flags)
