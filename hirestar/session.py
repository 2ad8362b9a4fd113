"""Session settings the library relies on, and where jobs keep their state.

Durable state (checkpoints, written tables of a run) lives under the shared
folder that the session names in ``spark.checkpoint.dir``. The library never
invents a machine-local folder: callers that run without a configured folder,
such as tests, set one first.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings for large fact tables: adaptive execution re-plans joins from
# runtime sizes, splits skewed shuffle partitions (one customer may hold a
# large share of all bookings) and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session for durable job state."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job state"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of ``job`` for the tables under ``root``: a later call finds what an earlier one stored."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/hirestar/{job}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's shared folder."""
    return f"{checkpoint_root(spark)}/hirestar/{job}/{uuid.uuid4().hex}"
