"""Where jobs keep staged tables, checkpoints and completion markers.

Staged snapshots and stream checkpoints must live in a folder every executor
and a restarted driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the driver and executors"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder.

    Pass the same ``run_id`` to resume a run (its staged snapshot and markers
    are found again); a new id gives a fresh folder.
    """
    return f"{shared_dir(spark)}/monsoon/{job}/{run_id or uuid.uuid4().hex}"
