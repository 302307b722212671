"""Streaming reads of trip source files landing in a folder, with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Layout of current trip source files, declared up front so that no file's footer decides it.
TRIP_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)


def trip_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = TRIP_SOURCE_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder`` (optionally matching a glob).

    Each file is read once, whole, in the micro-batch that first sees it; the query's checkpoint
    records which files have been taken.
    """
    # Files count as new by name alone: a late file may carry an old modification time.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def refuse_undeclared_columns(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None) -> None:
    """Raise ``ValueError`` if a Parquet file in ``folder`` has columns that ``schema`` lacks.

    A stream reads the declared columns by name, so any other column would be lost without notice.
    """
    reader = spark.read.option("mergeSchema", "true")
    try:
        found = (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(folder).columns
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return  # nothing has arrived yet
        raise
    if undeclared := sorted(set(found) - set(schema.fieldNames())):
        raise ValueError(f"trip files in {folder} have undeclared columns: {undeclared}")


def trigger_options(available_now: bool, processing_time: str | None) -> dict:
    """``DataStreamWriter.trigger`` keywords: drain what is there now, or run every interval."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": processing_time or "1 minute"}
