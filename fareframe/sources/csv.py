"""CSV export: a folder of part files, each starting with a header line.

Timestamps are written with microseconds so they read back equal; doubles are written as Java
prints them (``Infinity``, ``-Infinity``, ``NaN``), which the reader parses back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "escapeQuotes": "true",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` into ``folder`` as CSV with a header, replacing what the folder held.

    An empty frame still produces a header-only file.
    """
    df.write.mode("overwrite").options(**_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with a declared schema."""
    return spark.read.schema(schema).options(**_OPTIONS).csv(folder)
