"""Reports on where trips go, and on trips of the same route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareframe.operators import flows, matching
from fareframe.sources import tables
from fareframe.sources.files import read_table_file
from fareframe.sources.workspace import fresh_table_name

LAST_FARE_BEFORE_TRIP_SQL = """
SELECT t.trip_id, t.pickup_datetime, t.fare_amount, p.trip_id AS previous_trip_id,
       p.dropoff_datetime AS previous_dropoff_datetime, p.fare_amount AS previous_fare_amount
FROM loaded_trips t LEFT JOIN loaded_trips p
  ON p.pickup_location_id = t.pickup_location_id AND p.dropoff_location_id = t.dropoff_location_id
 AND p.trip_id <> t.trip_id AND p.dropoff_datetime <= t.pickup_datetime
WHERE t.pickup_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY p.dropoff_datetime DESC NULLS LAST, p.trip_id DESC) = 1
"""

TRIPS_RECORDED_TWICE_SQL = """
WITH t AS (SELECT trip_id, pickup_location_id AS a, dropoff_location_id AS b, pickup_datetime AS p, dropoff_datetime AS d,
                  CAST(total_amount AS DECIMAL(18, 2)) AS amount
           FROM loaded_trips WHERE CAST(total_amount AS VARCHAR) <> 'nan')
SELECT t.trip_id, e.trip_id AS earlier_trip_id, epoch(t.p) - epoch(e.p) AS pickup_gap_seconds,
       epoch(t.d) - epoch(e.d) AS dropoff_gap_seconds, CAST(t.amount - e.amount AS DOUBLE) AS amount_gap
FROM t JOIN t e ON t.a = e.a AND t.b = e.b AND e.trip_id < t.trip_id
 AND t.p BETWEEN e.p - INTERVAL 5 MINUTE AND e.p + INTERVAL 5 MINUTE
 AND t.d BETWEEN e.d - INTERVAL 5 MINUTE AND e.d + INTERVAL 5 MINUTE AND abs(t.amount - e.amount) <= 2
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY e.trip_id) = 1
"""


def zone_flow_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each zone is in the flow of trips, counting arrivals from central zones more."""
    return flows.zone_flow_ranking(read_table_file(spark, data_dir, "taxi_trips"))


def last_fare_before_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, the fare of the last trip between the same zones that had ended when it began."""
    return matching.last_trip_before(read_table_file(spark, data_dir, "loaded_trips"))


def trips_recorded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that repeat an earlier loaded one except for small differences in time and amount."""
    return matching.recorded_twice(read_table_file(spark, data_dir, "loaded_trips"))


def distinct_routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different routes trips took per month, quarter and year, from stored daily summaries."""
    days = flows.daily_routes(read_table_file(spark, data_dir, "taxi_trips"))
    return flows.routes_by_period(tables.replace(days, fresh_table_name(spark, "daily_routes")))
