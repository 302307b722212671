"""Continuous and incremental loading of trip files into the typed trip table.

The table is a Parquet folder written by Spark's file sink.  The sink's commit log
(``_spark_metadata``) lists the files of every completed micro-batch, and readers of the folder
see only those, so a batch interrupted midway leaves nothing visible; the query's checkpoint
records which source files each batch took, so a restart re-runs an unfinished batch with the
same files and skips files already committed.  Together: every source file is appended exactly
once, completely, however often the job stops and restarts.

Rows are converted exactly as batch loading converts them; a value that does not fit its column
fails the micro-batch (and stops the query) instead of being altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareframe.functions.schema import TRIP_TABLE_SCHEMA
from fareframe.plans.ingest import converted_rows
from fareframe.sources.tables import STREAMED
from fareframe.streaming.sources import TRIP_SOURCE_SCHEMA, refuse_undeclared_columns, trigger_options, trip_file_stream


def start_trip_file_ingest(
    spark: SparkSession,
    landing_folder: str,
    table_folder: str,
    checkpoint: str,
    schema: T.StructType = TRIP_SOURCE_SCHEMA,
    file_glob: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading files that land in ``landing_folder`` into the table at ``table_folder``.

    Files with undeclared columns that are there at the start are refused before anything is loaded.
    """
    refuse_undeclared_columns(spark, landing_folder, schema, file_glob)
    rows = converted_rows(trip_file_stream(spark, landing_folder, schema, file_glob, max_files_per_trigger))
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def ingest_new_files(
    spark: SparkSession,
    landing_folder: str,
    table_folder: str,
    checkpoint: str,
    schema: T.StructType = TRIP_SOURCE_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every file in ``landing_folder`` not yet loaded, then return (one incremental run).

    A large backlog is best taken in several micro-batches: ``max_files_per_trigger`` bounds the
    files per batch, and each committed batch is kept even if a later one fails.
    """
    query = start_trip_file_ingest(
        spark,
        landing_folder,
        table_folder,
        checkpoint,
        schema,
        file_glob,
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()


def read_trip_table(spark: SparkSession, table_folder: str) -> DataFrame:
    """The committed rows of a table folder written by the file sink (none yet is an empty table)."""
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(table_folder)


def register_trip_table(spark: SparkSession, name: str, table_folder: str) -> DataFrame:
    """Expose a table folder written by the file sink as catalog table ``name``.

    Reads through the catalog honour the sink's commit log too, so files of an unfinished
    micro-batch stay invisible.  Batch appends to the table are refused, as readers would not see them.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{table_folder}' TBLPROPERTIES ('{STREAMED}' = 'true')"
    )
    return spark.table(name)
