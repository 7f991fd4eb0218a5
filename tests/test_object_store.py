"""Real snapshot folders: write, list the store, judge commits, read the newest one back."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larkspur.operators.manifest import committed_snapshots, newest_committed_snapshot, uncommitted_snapshots
from larkspur.sinks.snapshots import write_snapshot
from larkspur.sources.object_store import _ENTRY, _lister, list_objects, marker_listing, read_snapshots


def features(spark, value):
    return spark.createDataFrame(
        [(value, 1, 1.0, 0, 1.0, "1"), (value + 1, 2, 2.0, 1, 1.0, "0")],
        "item_key long, end_month int, duration_hours double, prior_count long, running_min double, kind_present string",
    )


def test_newest_committed_snapshot_from_real_folders(spark, scratch):
    queue = os.path.join(scratch, "feature-queue", "q1")
    times = [datetime(2025, 3, d, 0, 30, tzinfo=timezone.utc) for d in (3, 4, 5)]
    paths = [write_snapshot(features(spark, 10 * i), queue, t) for i, t in enumerate(times)]
    # The middle snapshot commits last: its marker is touched after the others.
    os.utime(os.path.join(paths[0], "_SUCCESS"), (1_000, 1_000))
    os.utime(os.path.join(paths[1], "_SUCCESS"), (3_000, 3_000))
    os.remove(os.path.join(paths[2], "_SUCCESS"))  # the newest run never committed

    listing = marker_listing(list_objects(spark, scratch, ["feature-queue/q1"], parallelism=3))
    keys = {r.object_key for r in listing.collect()}
    assert "feature-queue/q1/20250303-003000.parquet/_SUCCESS" in keys
    assert any(k.startswith("feature-queue/q1/20250305-003000.parquet/part-") for k in keys)

    committed = committed_snapshots(listing)
    assert {r.snapshot_path for r in committed.collect()} == {
        "feature-queue/q1/20250303-003000.parquet", "feature-queue/q1/20250304-003000.parquet",
    }
    newest = newest_committed_snapshot(committed).first()
    assert newest.snapshot_path == "feature-queue/q1/20250304-003000.parquet"
    pending = uncommitted_snapshots(listing, committed).collect()
    assert [(r.snapshot_path, r.marker_state) for r in pending] == [("feature-queue/q1/20250305-003000.parquet", "missing")]

    rows = read_snapshots(spark, scratch, [newest.snapshot_path])
    assert sorted(r.item_key for r in rows.collect()) == [10, 11]
    assert rows.select("snapshot_key").distinct().first()[0] == newest.snapshot_path
    assert rows.filter(F.col("snapshot_key") != newest.snapshot_path).count() == 0


def test_store_root_with_space_and_plus(spark, scratch):
    root = os.path.join(scratch, "a store+x")
    path = write_snapshot(features(spark, 5), os.path.join(root, "q"), datetime(2025, 3, 3, tzinfo=timezone.utc))
    listing = marker_listing(list_objects(spark, root, ["q"], parallelism=2))
    newest = newest_committed_snapshot(committed_snapshots(listing)).first()
    assert newest.snapshot_path == "q/20250303-000000.parquet" and os.path.isdir(path)
    rows = read_snapshots(spark, root, [newest.snapshot_path]).collect()
    assert {r.snapshot_key for r in rows} == {newest.snapshot_path}


def test_a_vanished_folder_fails_the_listing(spark, scratch):
    gone = spark.createDataFrame([(scratch, f"{scratch}/q/gone.parquet")], "root string, path string")
    with pytest.raises(Exception, match="gone.parquet"):
        gone.mapInArrow(_lister(True), _ENTRY).collect()
    assert list_objects(spark, scratch, ["no-such-queue"]).count() == 0
