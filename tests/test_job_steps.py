"""What the jobs must do besides returning rows: commit markers, reruns, splits."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larkspur.operators.quality import split_quarantine
from larkspur.plans.feature_jobs import write_backfill
from larkspur.plans.features import read_snapshot, run_prepare
from larkspur.sources import read_source_records

RUN = datetime(2025, 3, 20, 0, 30, tzinfo=timezone.utc)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_prepare_rerun_replaces_snapshot(spark, small, scratch):
    source = read_source_records(spark, small)
    queue = os.path.join(scratch, "queue")
    first = run_prepare(spark, source, queue, RUN)
    assert first.endswith("/20250320-003000.parquet")
    before = rows_of(read_snapshot(spark, first))
    # A leftover part from an earlier attempt must not survive the rerun.
    with open(os.path.join(first, "part-99999-leftover.parquet"), "wb") as handle:
        handle.write(b"not parquet")
    second = run_prepare(spark, source, queue, RUN)
    assert second == first
    assert not os.path.exists(os.path.join(first, "part-99999-leftover.parquet"))
    assert os.path.exists(os.path.join(first, "_SUCCESS"))
    assert rows_of(read_snapshot(spark, second)) == before
    assert read_snapshot(spark, first).columns == [
        "item_key", "end_month", "duration_hours", "prior_count", "running_min", "kind_present",
    ]


def test_backfill_writes_one_committed_folder_per_run(spark, small, scratch):
    times = [datetime(2025, 3, d, 0, 30, tzinfo=timezone.utc) for d in (5, 12, 31)]
    rows, paths = write_backfill(spark, read_source_records(spark, small), scratch, times)
    assert [os.path.basename(p) for p in paths] == [
        "20250305-003000.parquet", "20250312-003000.parquet", "20250331-003000.parquet",
    ]
    assert all(os.path.exists(os.path.join(p, "_SUCCESS")) for p in paths)
    per_run = {r.run_time: r["count"] for r in rows.groupBy("run_time").count().collect()}
    folder_rows = [spark.read.parquet(p).count() for p in paths]
    assert sorted(per_run.values()) == sorted(folder_rows)
    assert folder_rows == sorted(folder_rows)


def test_quarantine_split_is_complete(spark, small):
    raw = read_source_records(spark, small)
    clean, held = split_quarantine(raw)
    assert clean.count() + held.count() == raw.count()
    assert held.filter(F.col("reason").isNull()).count() == 0
    assert set(r.reason for r in held.select("reason").distinct().collect()) <= {
        "no_user", "no_start", "ends_before_start", "bad_deleted", "nan_amount", "bad_tags",
    }
