"""Daily revenue and demand trends, as chart-ready tables.

The revenue trend reads the raw trip table (every row with a pickup), not the cleaned one;
``cleaned_revenue_trend`` is the same series over cleaned trips.  Series are aggregated per date
first, so the ordered windows only ever see one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.operators import series as S
from fareframe.plans.cleaning import CLEANED_TRIPS_SQL, clean_trip_rows, read_trips
from fareframe.sources import tables
from fareframe.sources.workspace import fresh_table_name

DAILY_REVENUE_SERIES_SQL_TEMPLATE = """
WITH d AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
         coalesce(sum(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0) AS rev
  FROM ({source}) src WHERE pickup_datetime IS NOT NULL GROUP BY 1),
w AS (
  SELECT pickup_date, rev,
         avg(CAST(rev AS DOUBLE)) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
         lag(rev) OVER (ORDER BY pickup_date) AS prev_rev, lead(rev) OVER (ORDER BY pickup_date) AS next_rev
  FROM d),
e AS (
  SELECT *, CASE WHEN prev_rev < rev AND next_rev < rev THEN 'peak'
                 WHEN prev_rev > rev AND next_rev > rev THEN 'trough' END AS extremum
  FROM w)
SELECT pickup_date, CAST(rev AS DOUBLE) AS total_amount, avg_7d, extremum,
       CASE extremum WHEN 'peak' THEN 'Peak: $' || CAST(rev AS VARCHAR)
                     WHEN 'trough' THEN 'Trough: $' || CAST(rev AS VARCHAR) END AS label,
       CASE WHEN extremum IS NOT NULL THEN pickup_date + 7 END AS label_date,
       CASE extremum WHEN 'peak' THEN CAST(rev AS DOUBLE) + 100
                     WHEN 'trough' THEN CAST(rev AS DOUBLE) - 100 END AS label_amount
FROM e
"""

REVENUE_TREND_SQL = DAILY_REVENUE_SERIES_SQL_TEMPLATE.format(source="SELECT * FROM taxi_trips")

CLEANED_REVENUE_TREND_SQL = DAILY_REVENUE_SERIES_SQL_TEMPLATE.format(source=CLEANED_TRIPS_SQL)

REVENUE_EXTREMA_SQL = f"""
SELECT pickup_date, extremum, total_amount, label, label_date, label_amount
FROM ({REVENUE_TREND_SQL}) t WHERE extremum IS NOT NULL
"""

REVENUE_TREND_CALENDAR_DAYS_SQL = """
WITH d AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
         coalesce(sum(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0) AS rev
  FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pickup_date, CAST(rev AS DOUBLE) AS total_amount,
       avg(CAST(rev AS DOUBLE)) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
       avg(CAST(rev AS DOUBLE)) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS avg_7_calendar_days,
       CAST(count(*) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS INTEGER)
         AS days_in_window
FROM d
"""

DAILY_TRIP_COUNT_TREND_SQL = """
WITH d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1),
w AS (SELECT pickup_date, trips,
             avg(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
             lag(trips) OVER (ORDER BY pickup_date) AS p, lead(trips) OVER (ORDER BY pickup_date) AS n
      FROM d)
SELECT pickup_date, trips, avg_7d,
       CASE WHEN p < trips AND n < trips THEN 'peak' WHEN p > trips AND n > trips THEN 'trough' END AS extremum
FROM w
"""


def revenue_series(trips: DataFrame) -> DataFrame:
    """Chart-ready daily revenue rows for any frame with a pickup time and a total amount."""
    return S.revenue_trend(S.daily_revenue(trips))


def write_revenue_trend(trips: DataFrame, target_table: str) -> DataFrame:
    """Replace ``target_table`` with the chart-ready revenue series of ``trips``."""
    return tables.replace(revenue_series(trips), target_table).orderBy("pickup_date")


def write_revenue_trend_by_name(spark: SparkSession, source_table: str, target_table: str) -> DataFrame:
    """Replace ``target_table`` with the revenue series of raw catalog table ``source_table``."""
    trips = spark.table(source_table).select("pickup_datetime", "total_amount")
    return write_revenue_trend(trips, target_table)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of the raw trip table with its 7-row average and labelled extrema.

    Written to a new trend table, which is returned.
    """
    trips = read_trips(spark, data_dir).select("pickup_datetime", "total_amount")
    return write_revenue_trend(trips, fresh_table_name(spark, "revenue_trend"))


def revenue_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the peak and trough days of the daily revenue series, with labels."""
    trend = revenue_series(read_trips(spark, data_dir))
    return trend.where(F.col("extremum").isNotNull()).select(
        "pickup_date", "extremum", "total_amount", "label", "label_date", "label_amount"
    )


def revenue_trend_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the 7-row average next to a true 7-calendar-day average."""
    return S.calendar_trend(S.daily_revenue(read_trips(spark, data_dir)))


def cleaned_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue trend over cleaned trips, written to a new trend table."""
    cleaned = clean_trip_rows(read_trips(spark, data_dir))
    return write_revenue_trend(cleaned, fresh_table_name(spark, "cleaned_revenue_trend"))


def daily_trip_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip counts with the 7-row average and strict peaks and troughs."""
    return S.count_trend(S.daily_counts(read_trips(spark, data_dir)))


REVENUE_TREND_BY_VENDOR_SQL = """
WITH d AS (
  SELECT vendor_id, CAST(pickup_datetime AS DATE) AS pickup_date,
         coalesce(sum(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0) AS rev
  FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT vendor_id, pickup_date, rev,
         avg(CAST(rev AS DOUBLE)) OVER (PARTITION BY vendor_id ORDER BY pickup_date
                                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
         lag(rev) OVER (PARTITION BY vendor_id ORDER BY pickup_date) AS prev_rev,
         lead(rev) OVER (PARTITION BY vendor_id ORDER BY pickup_date) AS next_rev
  FROM d),
e AS (
  SELECT *, CASE WHEN prev_rev < rev AND next_rev < rev THEN 'peak'
                 WHEN prev_rev > rev AND next_rev > rev THEN 'trough' END AS extremum
  FROM w)
SELECT vendor_id, pickup_date, CAST(rev AS DOUBLE) AS total_amount, avg_7d, extremum,
       CASE extremum WHEN 'peak' THEN 'Peak: $' || CAST(rev AS VARCHAR)
                     WHEN 'trough' THEN 'Trough: $' || CAST(rev AS VARCHAR) END AS label,
       CASE WHEN extremum IS NOT NULL THEN pickup_date + 7 END AS label_date,
       CASE extremum WHEN 'peak' THEN CAST(rev AS DOUBLE) + 100
                     WHEN 'trough' THEN CAST(rev AS DOUBLE) - 100 END AS label_amount
FROM e
"""


def revenue_trend_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue trend computed separately for each vendor code of the raw trip table."""
    trips = read_trips(spark, data_dir)
    by = ("vendor_id",)
    return S.revenue_trend(S.daily_revenue(trips, by=by), by=by)
