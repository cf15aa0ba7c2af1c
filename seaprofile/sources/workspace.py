"""Where jobs keep the tables they write.

On a cluster every executor must see the same folder, so jobs write under the
shared folder the session names as its checkpoint directory
(``spark.checkpoint.dir``). Only a local-mode session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="seaprofile-")
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/seaprofile/{job}/{uuid.uuid4().hex}"

