"""Where a job keeps its stages, targets and stream checkpoints.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that is unset and Spark runs in local mode does a job pick a fresh local
folder (and register it as the checkpoint folder); on a cluster it must be set.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cirrus-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root (created on write)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/cirrus/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
