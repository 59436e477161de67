"""Where jobs keep their working files.

Jobs that write tables, reports or models put them under the folder the session names in
``spark.checkpoint.dir``: on a cluster that is a shared folder every executor can reach.
Only when the session names none (a local session, as in tests) is a fresh local folder
created and set as the checkpoint folder.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import SparkSession

TIMESTAMP_FORMAT = "%Y-%m-%dT%H-%M-%S"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared working folder, setting one only if none is set."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach; "
                    "jobs keep their working tables there")
            configured = tempfile.mkdtemp(prefix="prunewood-")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return configured


def run_dir(spark: SparkSession, kind: str) -> str:
    """A new folder for one run of a job, unique under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{kind}-{run_timestamp()}-{uuid.uuid4().hex[:8]}"


def run_timestamp(now: datetime.datetime | None = None) -> str:
    """The run timestamp used in report and model names, ``%Y-%m-%dT%H-%M-%S``."""
    return (now or datetime.datetime.now()).strftime(TIMESTAMP_FORMAT)
