"""Where jobs keep the tables they write.

Jobs that store tables (the clean table, exports, the audit log, streaming
checkpoints) put them under the shared folder that the cluster names in
``spark.checkpoint.dir``. On a local master with no such folder set, a fresh
temporary folder is created and registered as the checkpoint folder; on a
cluster the setting is required, because executors must all see the folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for written tables and checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="shoplens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job_name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "shoplens", job_name, f"run-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written once to a new folder for ``name``: later uses read those rows instead of computing them again.

    Compressed columns take a fraction of the space of a checkpoint's rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")
