"""Shared scratch space: the session's checkpoint folder and a work database inside it.

Small intermediate results (fences, per-group statistics) are materialised with reliable
``DataFrame.checkpoint`` so that later stages reuse them instead of recomputing their lineage, and
so that the result survives the loss of the executors that computed it.  Jobs that need somewhere
to put output tables when the caller names none (the demo entry points in ``fareframe.plans``)
create them in a work database located in the same shared folder.

The folder comes from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
Only a ``local`` master without one gets a fresh temporary folder; on a cluster an unset folder
is an error, because a machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_work_databases: dict[str, str] = {}
_counter = itertools.count(1)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="fareframe-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint (for small results)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, stem: str) -> str:
    """A new, unused folder path under the checkpoint folder (not created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{stem}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of results that the caller wrote itself and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def work_database(spark: SparkSession) -> str:
    """A database for job output tables, created once per application in the checkpoint folder."""
    app = spark.sparkContext.applicationId
    name = _work_databases.get(app)
    if name is None:
        name = f"fareframe_work_{uuid.uuid4().hex[:10]}"
        location = scratch_path(spark, name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
        _work_databases[app] = name
    return name


def fresh_table_name(spark: SparkSession, stem: str) -> str:
    """A qualified table name in the work database that no earlier call returned."""
    return f"{work_database(spark)}.{stem}_{next(_counter)}"
