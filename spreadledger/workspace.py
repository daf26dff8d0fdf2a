"""Folders for job outputs, streaming progress and staging, under the cluster's shared checkpoint folder.

The root is the session's ``spark.checkpoint.dir``, which a cluster points at shared storage. Each
run takes a new sub-folder, so reruns never clear or overwrite another run's files. Only a local
session without the setting gets a fresh temporary folder, which is then registered as its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder on shared storage.")
    local = tempfile.mkdtemp(prefix="spreadledger-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job: ``<root>/spreadledger/<purpose>/<run id>``."""
    return f"{shared_root(spark)}/spreadledger/{purpose}/{uuid.uuid4().hex}"
