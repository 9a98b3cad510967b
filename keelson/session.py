"""Where jobs keep their state: targets, side tables, checkpoints and saved cuts.

Everything lives below the shared folder the cluster names in ``spark.checkpoint.dir``, so
that state survives the loss of any executor or of the driver host. On a cluster a session
without that setting is refused; only a local-mode session gets a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured as ``spark.checkpoint.dir``.

    A session running in local mode (one machine) without the setting gets a fresh local
    folder, registered as its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/keelson/{name}-{uuid.uuid4().hex[:12]}"


