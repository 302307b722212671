"""Catalog tables: create the trip table, append, replace, add and fill feature columns.

Tables are Spark catalog tables stored as Parquet.  Writes go through Spark's commit protocol, so a
job that fails (for example on a value that does not fit its column) commits no files and leaves
the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions.features import FEATURE_COLUMNS, add_trip_features
from fareframe.functions.schema import TRIP_TABLE_SCHEMA, ddl

# Table property of folders that a stream writes; their readers see only what the stream committed.
STREAMED = "fareframe.streamed"

# Spark's setting that makes the catalog list the partitions of a table.
CATALOG_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType = TRIP_TABLE_SCHEMA) -> bool:
    """Create ``table`` with ``schema`` unless a table of that name exists; True if created."""
    if spark.catalog.tableExists(table):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet")
    return True


def conform_to_table(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Select ``df`` in the table's column order; columns the frame lacks become NULL.

    Columns of ``df`` that the table lacks raise ``ValueError``.
    """
    extra = [c for c in df.columns if c not in table_schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the table: {extra}")
    return df.select(
        *[
            F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in table_schema.fields
        ]
    )


def append(df: DataFrame, table: str) -> None:
    """Append every row of ``df`` to ``table`` (no de-duplication), matching columns by name."""
    spark = df.sparkSession
    if spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == STREAMED).count():
        raise ValueError(f"{table} is written by a stream; load more files through it")
    current = spark.table(table).schema
    conform_to_table(df, current).write.mode("append").saveAsTable(table)


def replace(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with the rows and schema of ``df`` (also when empty).

    The new table is written in full before it takes the name, so a failed write leaves the old one.  It is
    partitioned by the columns that the old one was, as far as ``df`` has them.
    """
    spark = df.sparkSession
    new, old = (f"{table}_{part}_{uuid.uuid4().hex[:8]}" for part in ("new", "old"))
    existed = spark.catalog.tableExists(table)
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition] if existed else []
    folders = [name for name in partitions if name in df.columns]
    # Spark's in-memory catalog does not move the partitions of a table that is renamed.  So it gets no list of
    # the new ones, and the old table goes first; such a catalog does not outlive a failed job anyway.
    stays = bool(partitions) and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    listed = spark.conf.get(CATALOG_PARTITIONS)
    spark.conf.set(CATALOG_PARTITIONS, "false" if stays else listed)
    try:
        writer = df.hint("rebalance", *map(F.col, folders)).write.partitionBy(*folders) if folders else df.write
        writer.format("parquet").saveAsTable(new)
    finally:
        spark.conf.set(CATALOG_PARTITIONS, listed)
    if existed:
        spark.sql(f"DROP TABLE {table}" if stays else f"ALTER TABLE {table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    spark.sql(f"DROP TABLE IF EXISTS {old}")
    return spark.table(table)


def add_missing_columns(spark: SparkSession, table: str, columns: T.StructType = FEATURE_SCHEMA) -> list[str]:
    """Add the ``columns`` the table lacks, at the end; existing rows read NULL there.

    Returns the names added (empty when all exist, so a second call changes nothing).
    """
    existing = set(spark.table(table).columns)
    missing = [f for f in columns.fields if f.name not in existing]
    if missing:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    return [f.name for f in missing]


def backfill_features(spark: SparkSession, table: str) -> DataFrame:
    """Recompute the four feature columns for every row of ``table`` and store them in place.

    The table gains the columns if absent.  Rows and their other values are unchanged.
    """
    add_missing_columns(spark, table)
    source = spark.table(table)
    base = [c for c in source.columns if c not in FEATURE_COLUMNS]
    filled = add_trip_features(source.select(*base))
    return replace(filled.select(*source.columns), table)
