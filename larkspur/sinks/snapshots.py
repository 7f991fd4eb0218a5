"""Writing feature snapshots into a queue folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from larkspur.schemas import FEATURE_COLUMNS

COMMIT_MARKER = "_SUCCESS"


def snapshot_name(run_time: datetime) -> str:
    """``YYYYMMDD-HHMMSS.parquet`` from one UTC run time (a naive time is taken as UTC)."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc)
    return f"{run_time:%Y%m%d-%H%M%S}.parquet"


def snapshot_path(queue_folder: str, run_time: datetime) -> str:
    """The folder of the snapshot of ``run_time`` in ``queue_folder``."""
    return f"{queue_folder.rstrip('/')}/{snapshot_name(run_time)}"


def write_snapshot(
    features: DataFrame, queue_folder: str, run_time: datetime, columns: Sequence[str] = FEATURE_COLUMNS
) -> str:
    """Write ``columns``, by default the six feature columns, as the snapshot of ``run_time`` and return
    its path.

    The write replaces any earlier folder of the same name, including parts left by a stopped
    attempt. The output committer writes the ``_SUCCESS`` marker only after every data part is
    committed, so readers that trust only committed snapshots never see a partial one. The
    snapshot has one file per partition of the job's last stage, so the session's shuffle
    partition count sizes its files.
    """
    path = snapshot_path(queue_folder, run_time)
    (
        features.select(*columns)
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path)
    )
    return path
