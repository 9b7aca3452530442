"""Where jobs write intermediate and output tables when the caller names no place.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster must be shared storage that every executor reaches. Only a local
session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one up for local sessions without it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"{CHECKPOINT_KEY} is not set: point it at shared storage for checkpoints and job output"
                )
            root = tempfile.mkdtemp(prefix="logmetrics-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
