"""Where jobs keep intermediate and output data.

On a cluster every executor must see these folders, so they live under the session's
checkpoint directory (``spark.checkpoint.dir``), which the cluster points at shared
storage. Only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local-mode sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cyclestats-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
