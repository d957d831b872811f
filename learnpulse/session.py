"""Where jobs keep checkpoints and serving tables.

Streaming checkpoints and the serving tables must live in a folder every
executor and the driver can reach: the one the cluster names in
``spark.checkpoint.dir``. On a local master with no such setting (tests,
laptops) a scratch folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="learnpulse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
