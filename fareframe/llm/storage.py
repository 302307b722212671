"""Intermediate results written once to the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from fareframe.sources.workspace import scratch_path

#: Spark's setting that frees a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, stem: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage with files that survive a lost executor, and tells the planner the
    result's true size, so that a join broadcasts it only below Spark's broadcast threshold.
    """
    return _written(df, scratch_path(df.sparkSession, stem))


@contextmanager
def saved(df: DataFrame, stem: str) -> Iterator[DataFrame]:
    """``save`` for a result that is needed only within the ``with`` block, and removed after it."""
    path = scratch_path(df.sparkSession, stem)
    try:
        yield _written(df, path)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back; its shuffle files go at once, as nothing reads them again."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
