"""Trip source files: read a Parquet file, folder or glob, failing clearly when it is missing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet at ``path``; a path that does not exist raises ``FileNotFoundError``.

    With ``schema`` the files are read with that declared schema instead of their footers.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"trip source files not found at {path}") from error
        raise


def table_file(data_dir: str, name: str) -> str:
    """Path of the Parquet file holding table ``name`` in a folder of table files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` table files."""
    return read_parquet(spark, table_file(data_dir, name))
