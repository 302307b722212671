"""Loading trip source files into the typed trip table, and checking them beforehand.

Loading is one read-convert-write job per call with no shuffle: names are normalised and mapped,
values cast to the table's types with explicit range checks, and rows appended through Spark's
commit protocol.  A value that does not fit fails the job before anything is committed.

Older-layout files (text times, whole-number codes, no airport fee) are split instead of failing:
rows breaking a rule go to a quarantine table with their original values and the first rule they
break; the rest are loaded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions.schema import (
    RULES,
    SOURCE_NAME_MAP,
    TRIP_TABLE_COLUMNS,
    TRIP_TABLE_SCHEMA,
    conform,
    first_violation,
    map_source_names,
    rule_violations,
    target_name,
)
from fareframe.sources import tables
from fareframe.sources.files import read_parquet, read_table_file, table_file
from fareframe.sources.workspace import fresh_table_name

# --- typed loading --------------------------------------------------------------------------


def converted_rows(source: DataFrame) -> DataFrame:
    """Source rows as trip table rows: names mapped, values cast, absent columns NULL.

    Unknown columns raise ``ValueError`` at once; values that do not fit fail the job that
    evaluates the result.
    """
    return conform(map_source_names(source), TRIP_TABLE_SCHEMA, on_violation="fail")


def load_trip_files(spark: SparkSession, source_path: str, table: str) -> DataFrame:
    """Append every row of the Parquet files at ``source_path`` to ``table`` (created if absent).

    A missing path raises ``FileNotFoundError`` and unknown columns ``ValueError``, both before
    anything is written; an out-of-range value or over-long flag fails the write, which then
    commits nothing.  Loading the same files twice appends them twice.  Returns the converted
    rows (lazy).
    """
    rows = converted_rows(read_parquet(spark, source_path))
    created = tables.ensure_table(spark, table, TRIP_TABLE_SCHEMA)
    try:
        tables.append(rows, table)
    except Exception:
        if created:
            spark.sql(f"DROP TABLE {table}")
        raise
    return rows


INGEST_TRIP_FILES_SQL = """
SELECT CAST(VendorID AS SMALLINT) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       CAST(CASE WHEN CAST(RatecodeID AS VARCHAR) <> 'nan' THEN round_even(RatecodeID, 0) END AS SMALLINT) AS rate_code_id,
       store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id, CAST(payment_type AS SMALLINT) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee
FROM trip_records
"""


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip source files into a new trip table and return the table."""
    table = fresh_table_name(spark, "trips")
    load_trip_files(spark, table_file(data_dir, "trip_records"), table)
    return spark.table(table)


# --- older layout: split into loaded and quarantined rows -----------------------------------


def split_by_rules(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` for a source frame.

    ``accepted`` holds trip table rows converted from the rows that break no rule; ``rejected``
    holds the other rows with mapped names, original values and types, plus ``reason``, the
    first rule broken.  Together they account for every input row once.
    """
    mapped = map_source_names(source)
    tagged = mapped.withColumn("reason", first_violation(mapped))
    accepted = conform(tagged.where(F.col("reason").isNull()).drop("reason"), TRIP_TABLE_SCHEMA)
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def load_legacy_trip_files(
    spark: SparkSession, source_path: str, table: str, quarantine_table: str
) -> tuple[DataFrame, DataFrame]:
    """Append convertible rows of older-layout files to ``table`` and the rest to ``quarantine_table``."""
    accepted, rejected = split_by_rules(read_parquet(spark, source_path))
    tables.ensure_table(spark, table, TRIP_TABLE_SCHEMA)
    tables.append(accepted, table)
    tables.ensure_table(spark, quarantine_table, rejected.schema)
    tables.append(rejected, quarantine_table)
    return accepted, rejected


_LEGACY_CHECKS_SQL = """
WITH t AS (SELECT *,
  tpep_pickup_datetime IS NULL OR (regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS ok_pickup,
  tpep_dropoff_datetime IS NULL OR (regexp_full_match(tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS ok_dropoff
  FROM trip_records_legacy),
r AS (SELECT *, CASE
  WHEN NOT ok_pickup THEN 'pickup_time_invalid'
  WHEN NOT ok_dropoff THEN 'dropoff_time_invalid'
  WHEN VendorID NOT BETWEEN -32768 AND 32767 THEN 'vendor_id_out_of_range'
  WHEN RatecodeID NOT BETWEEN -32768 AND 32767 THEN 'rate_code_id_out_of_range'
  WHEN payment_type NOT BETWEEN -32768 AND 32767 THEN 'payment_type_out_of_range'
  WHEN PULocationID NOT BETWEEN -2147483648 AND 2147483647
    OR DOLocationID NOT BETWEEN -2147483648 AND 2147483647 THEN 'location_out_of_range'
  WHEN length(store_and_fwd_flag) > 1 THEN 'flag_too_long' END AS reason
  FROM t)
"""

INGEST_LEGACY_TRIP_FILES_SQL = (
    _LEGACY_CHECKS_SQL
    + """
SELECT CAST(VendorID AS SMALLINT) AS vendor_id,
       strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS SMALLINT) AS rate_code_id, store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(payment_type AS SMALLINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee
FROM r WHERE reason IS NULL
"""
)

LEGACY_TRIP_QUARANTINE_SQL = (
    _LEGACY_CHECKS_SQL
    + """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, reason
FROM r WHERE reason IS NOT NULL
"""
)


def ingest_legacy_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older-layout files into a new trip table (bad rows quarantined); return the table."""
    table = fresh_table_name(spark, "trips")
    quarantine = fresh_table_name(spark, "trip_quarantine")
    load_legacy_trip_files(spark, table_file(data_dir, "trip_records_legacy"), table, quarantine)
    return spark.table(table)


def legacy_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the older-layout files that cannot enter the trip table, with the first rule broken."""
    _, rejected = split_by_rules(read_table_file(spark, data_dir, "trip_records_legacy"))
    return rejected


# --- checks before loading ------------------------------------------------------------------


def validation_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source and rule: rows breaking the rule (a row may break several) and total rows."""
    parts = []
    for name, df in sources.items():
        mapped = map_source_names(df)
        rules = rule_violations(mapped)
        totals = mapped.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(rules[r]).alias(f"_r{i}") for i, r in enumerate(RULES)],
        )
        entries = [
            F.struct(
                F.lit(name).alias("source_table"),
                F.lit(r).alias("rule"),
                F.col(f"_r{i}").alias("failing_rows"),
                F.col("_rows").alias("rows"),
            )
            for i, r in enumerate(RULES)
        ]
        parts.append(totals.select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _validation_sql() -> str:
    rules_current = {
        "pickup_time_invalid": "0",
        "dropoff_time_invalid": "0",
        "vendor_id_out_of_range": "count(*) FILTER (WHERE VendorID NOT BETWEEN -32768 AND 32767)",
        "rate_code_id_out_of_range": "count(*) FILTER (WHERE CAST(RatecodeID AS VARCHAR) <> 'nan' AND round_even(RatecodeID, 0) NOT BETWEEN -32768 AND 32767)",
        "payment_type_out_of_range": "count(*) FILTER (WHERE payment_type NOT BETWEEN -32768 AND 32767)",
        "location_out_of_range": "count(*) FILTER (WHERE PULocationID NOT BETWEEN -2147483648 AND 2147483647 OR DOLocationID NOT BETWEEN -2147483648 AND 2147483647)",
        "flag_too_long": "count(*) FILTER (WHERE length(store_and_fwd_flag) > 1)",
    }
    rules_legacy = {
        "pickup_time_invalid": "count(*) FILTER (WHERE NOT ok_pickup)",
        "dropoff_time_invalid": "count(*) FILTER (WHERE NOT ok_dropoff)",
        "vendor_id_out_of_range": "count(*) FILTER (WHERE VendorID NOT BETWEEN -32768 AND 32767)",
        "rate_code_id_out_of_range": "count(*) FILTER (WHERE RatecodeID NOT BETWEEN -32768 AND 32767)",
        "payment_type_out_of_range": "count(*) FILTER (WHERE payment_type NOT BETWEEN -32768 AND 32767)",
        "location_out_of_range": rules_current["location_out_of_range"],
        "flag_too_long": rules_current["flag_too_long"],
    }
    parts = []
    for r in RULES:
        parts.append(f"SELECT 'trip_records' AS source_table, '{r}' AS rule, {rules_current[r]} AS failing_rows, count(*) AS rows FROM trip_records")
        parts.append(f"SELECT 'trip_records_legacy', '{r}', {rules_legacy[r]}, count(*) FROM r")
    return _LEGACY_CHECKS_SQL + "\nUNION ALL\n".join(parts)


TRIP_FILE_VALIDATION_SQL = _validation_sql()


def trip_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each trip source table would have refused, per rule, before loading."""
    return validation_counts(
        {
            "trip_records": read_table_file(spark, data_dir, "trip_records"),
            "trip_records_legacy": read_table_file(spark, data_dir, "trip_records_legacy"),
        }
    )


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_check_rows(source_table: str, columns: Sequence[str]) -> list[tuple]:
    """Rows comparing one source's column names with the trip table's columns."""
    targets = [target_name(c) for c in columns]
    seen: dict[str, int] = {}
    for t in targets:
        seen[t] = seen.get(t, 0) + 1
    rows = []
    for source, t in zip(columns, targets):
        known = t in TRIP_TABLE_COLUMNS
        status = "conflict" if seen[t] > 1 else ("mapped" if known else "unknown")
        rows.append((source_table, source, t if known else None, status))
    covered = set(targets)
    rows += [(source_table, None, c, "missing") for c in TRIP_TABLE_COLUMNS if c not in covered]
    return rows


def schema_check(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each source frame: mapped, unknown and conflicting columns, and missing table columns."""
    rows = [r for name, df in sources.items() for r in schema_check_rows(name, df.columns)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def trip_file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-name comparison of both trip source tables with the 19-column trip table."""
    return schema_check(
        spark,
        {
            "trip_records": read_table_file(spark, data_dir, "trip_records"),
            "trip_records_legacy": read_table_file(spark, data_dir, "trip_records_legacy"),
        },
    )


LOADED_ROW_COUNT_SQL = """
SELECT count(*) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM trip_records)) AS INTEGER) AS columns
FROM trip_records
"""


def row_and_column_count(df: DataFrame) -> DataFrame:
    """One row: the frame's row count and its number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns read from the trip source files, before anything is written."""
    return row_and_column_count(read_table_file(spark, data_dir, "trip_records"))


__all__ = [
    "converted_rows",
    "load_trip_files",
    "load_legacy_trip_files",
    "split_by_rules",
    "validation_counts",
    "schema_check",
    "row_and_column_count",
]


def _schema_check_sql() -> str:
    renames = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SOURCE_NAME_MAP.items())
    targets = ", ".join(f"('{c}')" for c in TRIP_TABLE_COLUMNS)
    return f"""
WITH src AS (SELECT table_name AS source_table, column_name AS source_column,
                    replace(lower(column_name), ' ', '_') AS normal
             FROM information_schema.columns WHERE table_name IN ('trip_records', 'trip_records_legacy')),
m AS (SELECT *, CASE normal {renames} ELSE normal END AS mapped FROM src),
tgt(target) AS (VALUES {targets}),
k AS (SELECT m.*, count(*) OVER (PARTITION BY source_table, mapped) AS uses,
             mapped IN (SELECT target FROM tgt) AS known FROM m)
SELECT source_table, source_column, CASE WHEN known THEN mapped END AS target_column,
       CASE WHEN uses > 1 THEN 'conflict' WHEN known THEN 'mapped' ELSE 'unknown' END AS status
FROM k
UNION ALL
SELECT s.source_table, NULL, tgt.target, 'missing'
FROM (SELECT DISTINCT source_table FROM src) s, tgt
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.source_table = s.source_table AND m.mapped = tgt.target)
"""


TRIP_FILE_SCHEMA_CHECK_SQL = _schema_check_sql()
