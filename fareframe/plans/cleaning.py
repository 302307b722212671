"""Cleaning jobs and reports over the trip table.

``clean_trip_rows`` is the core: complete rows of the seven cleaning columns, inside sequential
distance-then-fare IQR fences, with the four trip features.  The jobs below reuse it to write a
cleaned table or CSV export, and the reports explain what cleaning did (fences, audit, outliers).

Each ``fn(spark, data_dir)`` reads the table files ``<data_dir>/<name>.parquet``.  The SQL
constants state the same results for DuckDB over views with the tables' names.  They test NaN
through the value's text (``CAST(x AS VARCHAR) <> 'nan'``) because DuckDB's planner drops an
``isnan`` filter on a Parquet column whose statistics record no NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions.features import add_trip_features
from fareframe.functions.schema import map_source_names, payment_code
from fareframe.operators import cleaning as C
from fareframe.operators.batches import DEFAULT_BATCH_ROWS, with_batch
from fareframe.operators.quantiles import approx_quantiles, exact_quantiles
from fareframe.sources import csv as csv_sink
from fareframe.sources import tables
from fareframe.sources.files import read_table_file
from fareframe.sources.workspace import fresh_table_name, scratch_path

CLEANED_COLUMNS = (*C.CLEANING_COLUMNS, "trip_duration", "speed", "time_of_day", "is_weekend")

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("payment_type", T.ShortType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("trip_duration", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

# Numeric measures of the trip table profiled by trip_value_quartiles.
MEASURE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Rank error allowed for approximate quartiles, as a fraction of the row count.
APPROX_RANK_ERROR = 0.01


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "taxi_trips")


def clean_trip_rows(
    trips: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = (), method: str = "exact"
) -> DataFrame:
    """Cleaned trips: the 11 columns (plus ``by`` and ``carry``), fences over the whole input or per group.

    ``method="approx"`` uses approximate quartiles for the fences (one sketch pass per fence).
    """
    kept, _ = C.clean(trips, by=by, carry=carry, method=method)
    return add_trip_features(kept).select(*by, *CLEANED_COLUMNS, *carry)


# --- complete trips -------------------------------------------------------------------------

COMPLETE_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
       payment_type, total_amount
FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND CAST(passenger_count AS VARCHAR) <> 'nan'
  AND trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND fare_amount IS NOT NULL AND CAST(fare_amount AS VARCHAR) <> 'nan'
  AND payment_type IS NOT NULL
  AND total_amount IS NOT NULL AND CAST(total_amount AS VARCHAR) <> 'nan'
"""


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with all seven cleaning columns present (no NULL or NaN)."""
    return C.complete_rows(read_trips(spark, data_dir))


# --- distance fence only --------------------------------------------------------------------

TRIP_DISTANCE_IQR_FILTER_SQL = f"""
WITH c AS ({COMPLETE_TRIPS_SQL}),
q AS (SELECT quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3 FROM c)
SELECT c.* FROM c, q
WHERE c.trip_distance BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""


def trip_distance_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips inside distance fences fitted over all complete trips (no fare test)."""
    base = C.complete_rows(read_trips(spark, data_dir))
    return C.keep_inside(base, C.fit_fences(base, "trip_distance"))


# --- the cleaned rows -----------------------------------------------------------------------

CLEANED_TRIPS_SQL = f"""
WITH c AS ({COMPLETE_TRIPS_SQL}),
qd AS (SELECT quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3 FROM c),
d AS (SELECT c.* FROM c, qd
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
qf AS (SELECT quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM d),
f AS (SELECT d.* FROM d, qf
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
m AS (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 60 AS trip_duration FROM f)
SELECT pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, payment_type,
       total_amount, trip_duration,
       CASE WHEN trip_duration <> 0 THEN trip_distance / trip_duration * 60
            WHEN CAST(trip_distance AS VARCHAR) = 'nan' THEN 'NaN'::DOUBLE
            WHEN trip_distance > 0 THEN 'Infinity'::DOUBLE
            WHEN trip_distance < 0 THEN '-Infinity'::DOUBLE
            ELSE 'NaN'::DOUBLE END AS speed,
       CASE WHEN hour(pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(pickup_datetime) BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN hour(pickup_datetime) BETWEEN 17 AND 21 THEN 'evening'
            ELSE 'night' END AS time_of_day,
       isodow(pickup_datetime) >= 6 AS is_weekend
FROM m
"""


def cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows cleaning keeps, with features (not written anywhere)."""
    return clean_trip_rows(read_trips(spark, data_dir))


def clean_trip_table(trips: DataFrame, target_table: str) -> DataFrame:
    """Clean ``trips`` and replace ``target_table`` with the result (written even when empty)."""
    return tables.replace(clean_trip_rows(trips), target_table)


def clean_trip_table_by_name(spark: SparkSession, source_table: str, target_table: str) -> DataFrame:
    """Clean catalog table ``source_table`` into ``target_table`` (replaced; never the source)."""
    if _same_table(spark, source_table, target_table):
        raise ValueError("the cleaned table must differ from the source table")
    return clean_trip_table(spark.table(source_table), target_table)


def _same_table(spark: SparkSession, a: str, b: str) -> bool:
    def qualified(name: str) -> str:
        return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"

    return qualified(a).lower() == qualified(b).lower()


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip table into a new cleaned-trips table and return that table."""
    return clean_trip_table(read_trips(spark, data_dir), fresh_table_name(spark, "cleaned_trips"))


def clean_trips_to_csv_folder(trips: DataFrame, folder: str) -> DataFrame:
    """Clean ``trips``, export them as CSV with a header into ``folder``, and read them back."""
    csv_sink.write_csv(clean_trip_rows(trips), folder)
    return csv_sink.read_csv(trips.sparkSession, folder, CLEANED_SCHEMA)


def clean_trips_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips exported to a new CSV folder, as read back from it."""
    return clean_trips_to_csv_folder(read_trips(spark, data_dir), scratch_path(spark, "cleaned-csv"))


def cleaned_trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cleaned rows for a quick look (which five is not fixed)."""
    return cleaned_trips(spark, data_dir).limit(5)


# --- features before cleaning ---------------------------------------------------------------

TRIP_FEATURES_SQL = CLEANED_TRIPS_SQL.replace("FROM f)", "FROM c)")


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips with the four features, before any outlier removal."""
    return add_trip_features(C.complete_rows(read_trips(spark, data_dir)))


# --- what cleaning did ----------------------------------------------------------------------

CLEANING_FENCES_SQL = f"""
WITH c AS ({COMPLETE_TRIPS_SQL}),
qd AS (SELECT count(*) AS n, quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3 FROM c),
d AS (SELECT c.* FROM c, qd
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
qf AS (SELECT count(*) AS n, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM d),
f AS (SELECT d.* FROM d, qf
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1))
SELECT 'trip_distance' AS column_name, n AS rows_in, q1, q3, q3 - q1 AS iqr,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM d) AS rows_out FROM qd
UNION ALL
SELECT 'fare_amount', n, q1, q3, q3 - q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
       (SELECT count(*) FROM f) FROM qf
"""


def cleaning_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and rows in and out of the distance test, then the fare test."""
    base = C.complete_rows(read_trips(spark, data_dir))
    return C.fence_report(base, C.fit_sequential_fences(base))


CLEANING_AUDIT_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM taxi_trips),
c AS ({COMPLETE_TRIPS_SQL}),
qd AS (SELECT quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3 FROM c),
d AS (SELECT c.* FROM c, qd
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
qf AS (SELECT quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM d),
f AS (SELECT d.* FROM d, qf
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
k AS (SELECT (SELECT n FROM t) AS n0, (SELECT count(*) FROM c) AS n1,
             (SELECT count(*) FROM d) AS n2, (SELECT count(*) FROM f) AS n3)
SELECT 'missing_values' AS step, 1 AS step_order, n0 AS rows_in, n0 - n1 AS rows_removed, n1 AS rows_out FROM k
UNION ALL SELECT 'trip_distance_outliers', 2, n1, n1 - n2, n2 FROM k
UNION ALL SELECT 'fare_amount_outliers', 3, n2, n2 - n3, n3 FROM k
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering, removed and left by each cleaning step."""
    trips = read_trips(spark, data_dir)
    base = C.complete_rows(trips)
    fences = C.fit_sequential_fences(base)
    tagged = C.tag_removals(trips.select(*C.CLEANING_COLUMNS), fences)
    return C.step_counts(tagged)


TRIP_OUTLIERS_SQL = f"""
WITH c AS ({COMPLETE_TRIPS_SQL}),
qd AS (SELECT quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3 FROM c),
fd AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qd),
d AS (SELECT c.* FROM c, fd WHERE c.trip_distance BETWEEN fd.lo AND fd.hi),
qf AS (SELECT quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM d),
ff AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qf)
SELECT c.*, 'trip_distance' AS removed_by, fd.lo AS lower_fence, fd.hi AS upper_fence
FROM c, fd WHERE NOT (c.trip_distance BETWEEN fd.lo AND fd.hi)
UNION ALL
SELECT d.*, 'fare_amount', ff.lo, ff.hi
FROM d, ff WHERE NOT (d.fare_amount BETWEEN ff.lo AND ff.hi)
"""


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips that the fences remove, with the test and fences that removed them."""
    base = C.complete_rows(read_trips(spark, data_dir))
    fences = C.fit_sequential_fences(base)
    tagged = C.tag_removals(base, fences)
    return tagged.where(F.col("removed_by").isNotNull()).select(
        *C.CLEANING_COLUMNS, "removed_by", "lower_fence", "upper_fence"
    )


# --- per-month fences -----------------------------------------------------------------------


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month``: the first day of the pickup's calendar month."""
    return trips.withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "MM"))


CLEAN_TRIPS_BY_MONTH_SQL = f"""
WITH c AS (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM ({COMPLETE_TRIPS_SQL})),
qd AS (SELECT pickup_month, quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3
       FROM c GROUP BY pickup_month),
d AS (SELECT c.* FROM c JOIN qd USING (pickup_month)
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
qf AS (SELECT pickup_month, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
       FROM d GROUP BY pickup_month),
f AS (SELECT d.* FROM d JOIN qf USING (pickup_month)
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
m AS (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 60 AS trip_duration FROM f)
SELECT pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, payment_type,
       total_amount, trip_duration,
       CASE WHEN trip_duration <> 0 THEN trip_distance / trip_duration * 60
            WHEN CAST(trip_distance AS VARCHAR) = 'nan' THEN 'NaN'::DOUBLE
            WHEN trip_distance > 0 THEN 'Infinity'::DOUBLE
            WHEN trip_distance < 0 THEN '-Infinity'::DOUBLE
            ELSE 'NaN'::DOUBLE END AS speed,
       CASE WHEN hour(pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(pickup_datetime) BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN hour(pickup_datetime) BETWEEN 17 AND 21 THEN 'evening'
            ELSE 'night' END AS time_of_day,
       isodow(pickup_datetime) >= 6 AS is_weekend,
       pickup_month
FROM m
"""


def clean_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with fences fitted separately for each pickup month."""
    rows = clean_trip_rows(with_pickup_month(read_trips(spark, data_dir)), by=("pickup_month",))
    return rows.select(*CLEANED_COLUMNS, "pickup_month")


CLEANING_FENCES_BY_MONTH_SQL = f"""
WITH c AS (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM ({COMPLETE_TRIPS_SQL})),
qd AS (SELECT pickup_month, count(*) AS n, quantile_cont(trip_distance, 0.25) AS q1,
              quantile_cont(trip_distance, 0.75) AS q3 FROM c GROUP BY pickup_month),
d AS (SELECT c.* FROM c JOIN qd USING (pickup_month)
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
qf AS (SELECT pickup_month, count(*) AS n, quantile_cont(fare_amount, 0.25) AS q1,
              quantile_cont(fare_amount, 0.75) AS q3 FROM d GROUP BY pickup_month),
f AS (SELECT d.* FROM d JOIN qf USING (pickup_month)
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
nf AS (SELECT pickup_month, count(*) AS n FROM f GROUP BY pickup_month)
SELECT qd.pickup_month, 'trip_distance' AS column_name, qd.n AS rows_in, qd.q1, qd.q3, qd.q3 - qd.q1 AS iqr,
       qd.q1 - 1.5 * (qd.q3 - qd.q1) AS lower_fence, qd.q3 + 1.5 * (qd.q3 - qd.q1) AS upper_fence,
       coalesce(qf.n, 0) AS rows_out
FROM qd LEFT JOIN qf USING (pickup_month)
UNION ALL
SELECT qd.pickup_month, 'fare_amount', coalesce(qf.n, 0), qf.q1, qf.q3, qf.q3 - qf.q1,
       qf.q1 - 1.5 * (qf.q3 - qf.q1), qf.q3 + 1.5 * (qf.q3 - qf.q1), coalesce(nf.n, 0)
FROM qd LEFT JOIN qf USING (pickup_month) LEFT JOIN nf USING (pickup_month)
"""


def cleaning_fences_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month, the distance and fare quartiles, fences and rows in and out."""
    trips = with_pickup_month(read_trips(spark, data_dir))
    by = ("pickup_month",)
    base = trips.select(*by, *C.CLEANING_COLUMNS).where(C.complete(trips))
    return C.fence_report_by_group(base, C.fit_sequential_fences(base, by=by))


CLEANING_AUDIT_BY_MONTH_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM taxi_trips
           WHERE pickup_datetime IS NOT NULL),
n0 AS (SELECT pickup_month, count(*) AS n FROM t GROUP BY pickup_month),
c AS (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM ({COMPLETE_TRIPS_SQL})),
n1 AS (SELECT pickup_month, count(*) AS n FROM c GROUP BY pickup_month),
qd AS (SELECT pickup_month, quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3
       FROM c GROUP BY pickup_month),
d AS (SELECT c.* FROM c JOIN qd USING (pickup_month)
      WHERE c.trip_distance BETWEEN qd.q1 - 1.5 * (qd.q3 - qd.q1) AND qd.q3 + 1.5 * (qd.q3 - qd.q1)),
n2 AS (SELECT pickup_month, count(*) AS n FROM d GROUP BY pickup_month),
qf AS (SELECT pickup_month, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
       FROM d GROUP BY pickup_month),
f AS (SELECT d.* FROM d JOIN qf USING (pickup_month)
      WHERE d.fare_amount BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
n3 AS (SELECT pickup_month, count(*) AS n FROM f GROUP BY pickup_month),
k AS (SELECT n0.pickup_month, n0.n AS a, coalesce(n1.n, 0) AS b, coalesce(n2.n, 0) AS c2, coalesce(n3.n, 0) AS d2
      FROM n0 LEFT JOIN n1 USING (pickup_month) LEFT JOIN n2 USING (pickup_month) LEFT JOIN n3 USING (pickup_month))
SELECT pickup_month, 'missing_values' AS step, 1 AS step_order, a AS rows_in, a - b AS rows_removed, b AS rows_out FROM k
UNION ALL SELECT pickup_month, 'trip_distance_outliers', 2, b, b - c2, c2 FROM k
UNION ALL SELECT pickup_month, 'fare_amount_outliers', 3, c2, c2 - d2, d2 FROM k
"""


def cleaning_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month, rows entering, removed and left by each step with per-month fences."""
    trips = with_pickup_month(read_trips(spark, data_dir)).where(F.col("pickup_datetime").isNotNull())
    by = ("pickup_month",)
    base = trips.select(*by, *C.CLEANING_COLUMNS).where(C.complete(trips))
    fences = C.fit_sequential_fences(base, by=by)
    tagged = C.tag_removals(trips.select(*by, *C.CLEANING_COLUMNS), fences)
    return C.step_counts(tagged, by=by)


# --- quartiles ------------------------------------------------------------------------------

TRIP_VALUE_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) FILTER (WHERE NOT CAST({c} AS VARCHAR) = 'nan') AS value_count,
       quantile_cont({c}, 0.25) FILTER (WHERE NOT CAST({c} AS VARCHAR) = 'nan') AS q1,
       quantile_cont({c}, 0.75) FILTER (WHERE NOT CAST({c} AS VARCHAR) = 'nan') AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM taxi_trips"""
    for c in MEASURE_COLUMNS
)


def trip_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and IQR fences of every numeric measure, each column on its own.

    All columns are unpivoted into (column_name, value) rows and handled in one grouped pass.
    """
    trips = read_trips(spark, data_dir)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in MEASURE_COLUMNS]
    long = trips.select(F.inline(F.array(*entries)))
    q = exact_quantiles(long, "value", (0.25, 0.75), by=("column_name",), names=("q1", "q3"))
    names = long.sparkSession.createDataFrame([(c,) for c in MEASURE_COLUMNS], "column_name string")
    iqr = F.col("q3") - F.col("q1")
    return names.join(F.broadcast(q), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("value_count"),
        "q1",
        "q3",
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )


def approx_trip_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance and fare quartiles over complete trips, rank error at most 1 %."""
    base = C.complete_rows(read_trips(spark, data_dir))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in C.OUTLIER_COLUMNS]
    long = base.select(F.inline(F.array(*entries)))
    # A tenth of the allowed error, so the estimate is well inside the stated bound.
    q = approx_quantiles(
        long, "value", (0.25, 0.75), by=("column_name",), relative_error=APPROX_RANK_ERROR / 10,
        names=("q1_estimate", "q3_estimate"),
    )
    names = spark.createDataFrame([(c,) for c in C.OUTLIER_COLUMNS], "column_name string")
    return names.join(F.broadcast(q), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"), "q1_estimate", "q3_estimate"
    )


# --- two sources, cleaned separately --------------------------------------------------------

CLEAN_TRIP_SOURCES_SEPARATELY_SQL = (
    "SELECT *, 'taxi_trips' AS source FROM ("
    + CLEANED_TRIPS_SQL
    + ")\nUNION ALL\nSELECT *, 'trip_records' AS source FROM ("
    + CLEANED_TRIPS_SQL.replace(
        "FROM taxi_trips",
        """FROM (SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
                passenger_count, trip_distance, fare_amount, CAST(payment_type AS SMALLINT) AS payment_type,
                total_amount FROM trip_records)""",
    )
    + ")"
)


def new_source_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new trip source files with trip table names and the cleaning columns' types."""
    source = map_source_names(read_table_file(spark, data_dir, "trip_records"))
    return source.withColumn("payment_type", payment_code(F.col("payment_type")))


def clean_sources_separately(sources: dict[str, DataFrame]) -> DataFrame:
    """Clean each named source with its own fences and stack the results with a ``source`` tag.

    The sources are stacked first and cleaned in one pass with fences grouped by ``source``, so
    fences of one source never see rows of another.
    """
    stacked = None
    for name, df in sources.items():
        part = df.select(*C.CLEANING_COLUMNS).withColumn("source", F.lit(name))
        stacked = part if stacked is None else stacked.unionByName(part)
    rows = clean_trip_rows(stacked, by=("source",))
    return rows.select(*CLEANED_COLUMNS, "source")


def clean_trip_sources_separately(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table and the new source files, each cleaned with its own fences, stacked."""
    return clean_sources_separately(
        {"taxi_trips": read_trips(spark, data_dir), "trip_records": new_source_trips(spark, data_dir)}
    )


# --- fences per batch of rows in read order -------------------------------------------------


def batch_cleaned_trips(trips_files: DataFrame, batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Cleaned trips with fences fitted per consecutive ``batch_rows``-row batch of read order.

    ``trips_files`` must be read directly from Parquet files (row positions come from them).
    Batches are cut before incomplete rows are dropped, so a batch may clean fewer rows.  A batch is
    small, so its rows meet in one task, which fits both fences after a single shuffle.
    """
    batched = with_batch(trips_files, batch_rows)
    kept = batched.select(*C.CLEANING_COLUMNS, "batch").where(C.complete(batched))
    for column in C.OUTLIER_COLUMNS:
        quartiles = F.percentile(column, F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy("batch"))
        low, high = F.col("_quartiles")[0], F.col("_quartiles")[1]
        reach = 1.5 * (high - low)
        kept = kept.withColumn("_quartiles", quartiles).where(F.col(column).between(low - reach, high + reach))
    return add_trip_features(kept).select(*CLEANED_COLUMNS, "batch")


def clean_trips_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with fences per 100,000-row batch of the trip table in file order."""
    return batch_cleaned_trips(read_trips(spark, data_dir))
