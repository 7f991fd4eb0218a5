"""Streaming jobs over input split into arrival-ordered files, stopped and restarted midway."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.plans import feature_jobs, payload_jobs, store_jobs
from larkspur.sources import read_table
from larkspur.streaming import jobs as sj


def stage_in_parts(df, order_col, folder, name, parts=4):
    """Write ``df`` as ``parts`` files of consecutive ``order_col`` ranges, as arrivals would
    come; returns the file paths in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, "staged", f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        (data_file,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(os.path.join(path, data_file))
    return paths


def run_in_two_goes(spark, paths, source_dir, name, start):
    """Expose the first half of the files, run, then expose the rest and run again from the
    same checkpoint: a stop and restart."""
    os.makedirs(source_dir, exist_ok=True)
    half = len(paths) // 2
    for group in (paths[:half], paths[half:]):
        for p in group:
            os.symlink(p, os.path.join(source_dir, f"{name}-{os.path.basename(os.path.dirname(p))}.parquet"))
        start(sj.table_stream(spark, source_dir, name))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dedupe_and_features_survive_restart(spark, small, scratch):
    raw = read_table(spark, small, "source_records")
    paths = stage_in_parts(raw, "ingested_at", scratch, "source_records")
    out, cp = f"{scratch}/dedupe", f"{scratch}/dedupe-cp"
    run_in_two_goes(spark, paths, f"{scratch}/src", "source_records", lambda s: sj.dedupe_stream(s, out, cp))
    emitted = sj.read_deduped(spark, out)
    keyed = emitted.filter(F.col("rec_id").isNotNull())
    assert keyed.count() == keyed.select("rec_id").distinct().count() == raw.select("rec_id").distinct().dropna().count()
    assert emitted.filter(F.col("rec_id").isNull()).count() == raw.filter(F.col("rec_id").isNull()).count()
    earliest = raw.groupBy("rec_id").agg(F.min("ingested_at").alias("first"))
    assert keyed.join(earliest, "rec_id").filter(F.col("ingested_at") != F.col("first")).count() == 0

    folder = f"{scratch}/features"
    run_in_two_goes(spark, paths, f"{scratch}/src2", "source_records",
                    lambda s: sj.feature_stream(s, folder, f"{folder}/cp"))
    assert sorted_rows(sj.current_features(spark, folder)) == sorted_rows(feature_jobs.prepare_features(spark, small))


def test_stored_features_do_not_grow_with_repeated_users(spark, small, scratch):
    # The same rows arrive three times, so each batch touches every user again.
    raw = read_table(spark, small, "source_records").filter("user_id % 10 = 1")
    folder, source = f"{scratch}/features", f"{scratch}/source_records.parquet"
    stored = []
    for _ in range(3):
        raw.write.mode("append").parquet(source)
        sj.feature_stream(sj.table_stream(spark, scratch, "source_records"), folder, f"{folder}-cp")
        stored.append(sj.current_features(spark, folder).count())
    assert 0 < stored[0] and stored == [stored[0], 2 * stored[0], 3 * stored[0]]
    # Every arrival is a feature row of its own; only the current and the previous state are kept.
    assert spark.read.parquet(f"{folder}/features").count() == stored[1] + stored[2]
    assert sorted_rows(sj.current_features(spark, folder)) == sorted_rows(feature_jobs.prepare_features(spark, scratch))


def test_hourly_counts_within_allowance(spark, small, scratch):
    raw = read_table(spark, small, "source_records")
    paths = stage_in_parts(raw, "ingested_at", scratch, "source_records")
    out = f"{scratch}/hourly"
    run_in_two_goes(spark, paths, f"{scratch}/src", "source_records",
                    lambda s: sj.hourly_counts_stream(s, out, f"{out}-cp"))
    got = {r.hour_start: r.rows for r in sj.latest_per_key(sj.read_batches(spark, out, sj._HOURLY), ["hour_start"]).collect()}
    started = raw.filter(F.col("started_at").isNotNull())
    # A row must be counted unless it starts over 2 hours before the latest start among rows
    # ingested no later than it (the test data is small, so one ordered window is fine here).
    seen = Window.orderBy("ingested_at").rangeBetween(Window.unboundedPreceding, 0)
    judged = started.withColumn(
        "must", F.col("started_at") >= F.max("started_at").over(seen) - F.expr("INTERVAL 2 HOURS")
    )
    bounds = judged.groupBy(F.window("started_at", "1 hour").start.alias("h")).agg(
        F.count("*").alias("all_rows"), F.sum(F.col("must").cast("int")).alias("must_rows")
    )
    for r in bounds.collect():
        assert r.must_rows <= got.get(r.h, 0) <= r.all_rows
    assert set(got) <= {r.h for r in bounds.collect()}


def test_results_do_not_depend_on_how_files_are_cut(spark, small, scratch):
    raw = read_table(spark, small, "source_records")
    raw.repartition(4).write.parquet(os.path.join(scratch, "source_records.parquet"))
    kept = sj.stream_dedupe_records(spark, scratch).filter(F.col("rec_id").isNotNull())
    earliest = raw.filter(F.col("rec_id").isNotNull()).groupBy("rec_id").agg(F.min("ingested_at").alias("ingested_at"))
    assert sorted_rows(kept.select("rec_id", "ingested_at")) == sorted_rows(earliest)
    counts = {r.hour_start: r.rows for r in sj.stream_hourly_counts(spark, scratch).collect()}
    hours = raw.filter(F.col("started_at").isNotNull()).groupBy(F.window("started_at", "1 hour").start.alias("h")).count()
    assert counts == {r.h: r["count"] for r in hours.collect()}


def test_download_status_and_commits_match_batch(spark, small, scratch):
    chunks = read_table(spark, small, "payload_chunks")
    paths = stage_in_parts(chunks, "received_at", scratch, "payload_chunks")
    out = f"{scratch}/status"
    run_in_two_goes(spark, paths, f"{scratch}/src", "payload_chunks",
                    lambda s: sj.download_status_stream(s, out, f"{out}-cp"))
    got = sj.download_status(spark, out)
    assert sorted_rows(got) == sorted_rows(payload_jobs.filter_payloads(spark, small))

    listing = read_table(spark, small, "object_listing")
    paths = stage_in_parts(listing, "modified_at", scratch + "/l", "object_listing")
    folder = f"{scratch}/commits"
    run_in_two_goes(spark, paths, f"{scratch}/lsrc", "object_listing",
                    lambda s: sj.commit_watch_stream(s, folder, f"{folder}/cp"))
    announced = sj.read_batches(spark, f"{folder}/announced", sj._ANNOUNCED)
    assert announced.count() == announced.select("snapshot_path").distinct().count()
    final = store_jobs.committed_snapshots(spark, small)
    assert sorted_rows(announced.drop("batch")) == sorted_rows(final)


def test_stream_reads_spark_written_table(spark, small, scratch):
    copy = os.path.join(scratch, "payload_chunks.parquet")
    read_table(spark, small, "payload_chunks").repartition(3).write.parquet(copy)
    out = f"{scratch}/status"
    sj.download_status_stream(sj.table_stream(spark, scratch, "payload_chunks"), out, f"{out}-cp")
    assert sorted_rows(sj.download_status(spark, out)) == sorted_rows(payload_jobs.filter_payloads(spark, small))
