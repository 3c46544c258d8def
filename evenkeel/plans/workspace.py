"""Where jobs write their outputs when the caller names no folder.

Outputs go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
session, in a new sub-folder per run; without one, under the session's warehouse folder
(``spark.sql.warehouse.dir``), the cluster's location for tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else its warehouse folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("no shared folder for job outputs: set spark.checkpoint.dir")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(shared_root(spark), "evenkeel-runs", f"{job}-{uuid.uuid4().hex[:12]}")
