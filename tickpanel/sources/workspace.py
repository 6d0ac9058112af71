"""Where jobs keep checkpoints and the tables they write.

Jobs write only below the folder named by ``spark.checkpoint.dir``, which
on a cluster must be a shared file system that every executor can reach.
A local session without that setting gets a fresh temporary folder, so
tests and single-machine runs need no configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_KEY} is not set: on a cluster it must name a shared folder for checkpoints and job output"
        )
    local = tempfile.mkdtemp(prefix="tickpanel-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/tickpanel/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Checkpoint ``df`` to the shared folder so that a lost executor recomputes from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def stored(df, name: str):
    """Write ``df`` to a new folder below the shared folder and read it from there, for results that several steps read."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
