"""Row positions in file read order, and consecutive fixed-size batches of them.

Cleaning a stream of fixed-size chunks fits its fences per chunk, so results depend on which rows
share a chunk.  Spark rows have no order of their own, but rows read from Parquet files do: the
files in path order, and each row's index inside its file (``_metadata.row_index``).  The global
position is that index plus the number of rows in all earlier files.  The per-file offsets come
from a table with one row per file, so no step ever orders the rows themselves, and batch numbers
are assigned in the scan stage with a broadcast (size-checked) join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareframe.operators.cleaning import attach_groups
from fareframe.sources.workspace import materialize

# Rows per batch of the original chunked cleaning.
DEFAULT_BATCH_ROWS = 100_000


def with_read_position(files: DataFrame, name: str = "read_position") -> DataFrame:
    """Add the row's position in file read order to a frame read directly from Parquet files."""
    located = files.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index")
    )
    per_file = located.groupBy("_file").agg((F.max("_index") + 1).alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        per_file.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    positioned = attach_groups(located, offsets, ("_file",), how="inner")
    return positioned.withColumn(name, F.col("_offset") + F.col("_index")).drop("_file", "_index", "_offset")


def with_batch(files: DataFrame, batch_rows: int = DEFAULT_BATCH_ROWS, name: str = "batch") -> DataFrame:
    """Add ``batch``: the consecutive ``batch_rows``-row slice of read order the row falls in."""
    if batch_rows < 1:
        raise ValueError("batch_rows must be positive")
    positioned = with_read_position(files, "_position")
    return positioned.withColumn(name, F.floor(F.col("_position") / F.lit(batch_rows))).drop("_position")
