"""Where jobs put what they write: a fresh folder under the session's shared folder.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir`` (it must be
visible to every executor). Only a local-mode session without that setting gets a
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, from ``spark.checkpoint.dir``; also the folder that
    ``DataFrame.checkpoint()`` writes to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        # Set on the session after the context started: hand it to the context as well.
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="larkspur-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/larkspur/{job}-{uuid.uuid4().hex[:12]}"


def partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is sized for (the default parallelism when the
    setting is not a number)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if value.strip().isdigit() else spark.sparkContext.defaultParallelism
