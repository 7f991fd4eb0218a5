"""The object store as a table: listing records, commit markers, snapshot folders and queues.

A listing has ``object_key, etag, modified_at, size_bytes``; a key may be listed more than
once. A snapshot is committed when its ``<snapshot>/_SUCCESS`` marker has a non-empty etag.
Everything here is aggregation and equi-joins, so a queue or folder holding a large share of
the keys is pre-aggregated on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MARKER_SUFFIX = "/_SUCCESS"
TEMPORARY_PART = "/_temporary/"


def queue_of_target(queue_folder: Column) -> Column:
    """A configured queue folder without its trailing '/'."""
    return F.regexp_replace(queue_folder, "/$", "")


def parent_folder(path: Column) -> Column:
    """``path`` up to, not including, its last '/'; '' when it has none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def snapshot_folder(key: Column) -> Column:
    """The key's prefix up to and including its first segment ending in '.parquet' and followed
    by '/'; NULL when there is none."""
    folder = F.regexp_extract(key, r"^((?:[^/]*/)*?[^/]*\.parquet)/", 1)
    return F.when(folder != "", folder)


def ancestor_folders(key: Column, trailing_slash: bool) -> Column:
    """Every folder above ``key`` ('a/b/c' gives 'a', 'a/b'), as an array, so that prefix
    tests become equi-joins on an exploded column. With ``trailing_slash`` each ends in '/'."""
    parts = F.split(key, "/")
    suffix = "/" if trailing_slash else ""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.when(
            F.size(parts) > 1, F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit(suffix))
        ),
    )


def latest_records(listing: DataFrame) -> DataFrame:
    """One record per key: the latest ``modified_at``, then the greatest etag (NULL lowest)."""
    best = F.max(F.struct("modified_at", "etag", "size_bytes")).alias("r")
    return listing.groupBy("object_key").agg(best).select(
        "object_key", "r.etag", "r.modified_at", "r.size_bytes"
    )


def committed_snapshots(listing: DataFrame) -> DataFrame:
    """``snapshot_path, queue_folder, committed_at`` of every snapshot with a valid marker.

    A marker is a key ending exactly in '/_SUCCESS' judged on its latest records: it is valid
    if any of them has a non-empty etag.
    """
    markers = listing.filter(F.col("object_key").endswith(MARKER_SUFFIX))
    valid = F.coalesce(F.length("etag") > 0, F.lit(False))
    judged = markers.groupBy("object_key").agg(F.max(F.struct("modified_at", valid.alias("ok"))).alias("m"))
    path = F.expr(f"substring(object_key, 1, length(object_key) - {len(MARKER_SUFFIX)})")
    return (
        judged.filter(F.col("m.ok"))
        .withColumn("snapshot_path", path)
        .select(
            "snapshot_path",
            parent_folder(F.col("snapshot_path")).alias("queue_folder"),
            F.col("m.modified_at").alias("committed_at"),
        )
    )


def newest_committed_snapshot(committed: DataFrame) -> DataFrame:
    """Per queue, the snapshot committed last; on a tie the greatest path."""
    best = F.max(F.struct("committed_at", "snapshot_path")).alias("n")
    return committed.groupBy("queue_folder").agg(best).select(
        "queue_folder", "n.snapshot_path", "n.committed_at"
    )


def uncommitted_snapshots(listing: DataFrame, committed: DataFrame) -> DataFrame:
    """Snapshot folders holding objects but no valid marker: failed runs, runs still writing
    (a '/_temporary/' key) or markers with an empty etag."""
    keyed = listing.withColumn("snapshot_path", snapshot_folder(F.col("object_key"))).filter(
        F.col("snapshot_path").isNotNull()
    )
    keys = keyed.groupBy("snapshot_path", "object_key").agg(F.max("modified_at").alias("modified_at"))
    folders = keys.groupBy("snapshot_path").agg(
        F.count("*").alias("objects"),
        F.max("modified_at").alias("last_modified"),
        F.max(F.col("object_key").endswith(MARKER_SUFFIX)).alias("has_marker"),
        F.max(F.col("object_key").contains(TEMPORARY_PART)).alias("in_progress"),
    )
    open_folders = folders.join(committed.select("snapshot_path"), "snapshot_path", "left_anti")
    return open_folders.select(
        "snapshot_path",
        "objects",
        "last_modified",
        F.when(F.col("has_marker"), F.lit("empty_etag")).otherwise(F.lit("missing")).alias("marker_state"),
        "in_progress",
    )


def target_prefixes(targets: DataFrame) -> DataFrame:
    """Distinct listing prefixes ``<queue>/`` of the configured targets."""
    return targets.select(F.concat(queue_of_target(F.col("queue_folder")), F.lit("/")).alias("prefix")).distinct()


def objects_under_prefixes(listing: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefix`` plus the latest record of every distinct key beginning with it."""
    latest = latest_records(listing)
    exploded = latest.withColumn("prefix", F.explode(ancestor_folders(F.col("object_key"), True)))
    return exploded.join(prefixes, "prefix").select(
        "prefix", "object_key", "etag", "modified_at", "size_bytes"
    )


def queue_storage_report(
    listing: DataFrame, targets: DataFrame, committed: DataFrame, uncommitted: DataFrame
) -> DataFrame:
    """Per configured queue: objects and bytes under it, committed and uncommitted snapshots
    and the newest commit time."""
    queues = targets.select(queue_of_target(F.col("queue_folder")).alias("queue_folder")).distinct()
    prefixes = queues.select(F.concat("queue_folder", F.lit("/")).alias("prefix"))
    objects = (
        objects_under_prefixes(listing, prefixes)
        .groupBy("prefix")
        .agg(F.count("*").alias("objects"), F.sum("size_bytes").alias("total_bytes"))
        .select(F.expr("substring(prefix, 1, length(prefix) - 1)").alias("queue_folder"), "objects", "total_bytes")
    )
    commits = committed.groupBy("queue_folder").agg(
        F.count("*").alias("committed"), F.max("committed_at").alias("newest_committed_at")
    )
    pending = (
        uncommitted.select(parent_folder(F.col("snapshot_path")).alias("queue_folder"))
        .groupBy("queue_folder")
        .agg(F.count("*").alias("uncommitted"))
    )
    report = queues.join(objects, "queue_folder", "left").join(commits, "queue_folder", "left").join(
        pending, "queue_folder", "left"
    )
    return report.select(
        "queue_folder",
        F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce("committed", F.lit(0)).cast("long").alias("committed"),
        F.coalesce("uncommitted", F.lit(0)).cast("long").alias("uncommitted"),
        "newest_committed_at",
    )


def purge_report(listing: DataFrame, keys: DataFrame) -> DataFrame:
    """Dry run of deleting ``keys`` (column ``object_key``): one row per distinct key with
    ``found`` = the key is in the listing (exact, case-sensitive)."""
    listed = listing.select("object_key").distinct().withColumn("found", F.lit(True))
    wanted = keys.select("object_key").distinct()
    return wanted.join(listed, "object_key", "left").select(
        "object_key", F.coalesce("found", F.lit(False)).alias("found")
    )


def listing_after_purge(listing: DataFrame, keys: DataFrame) -> DataFrame:
    """The listing once the found keys are deleted: every other record unchanged."""
    return listing.join(keys.select("object_key").distinct(), "object_key", "left_anti")


def newest_markers(targets: DataFrame, committed: DataFrame) -> DataFrame:
    """``snapshot_path`` and marker ``object_key`` of the newest committed snapshot of each queue
    that a target reads."""
    queues = targets.select(queue_of_target(F.col("queue_folder")).alias("queue_folder")).distinct()
    newest = newest_committed_snapshot(committed).join(queues, "queue_folder", "left_semi")
    return newest.select("queue_folder", "snapshot_path", F.concat("snapshot_path", F.lit(MARKER_SUFFIX)).alias("object_key"))


def stale_snapshot_objects(
    listing: DataFrame, committed: DataFrame, uncommitted: DataFrame, keep: int = 3
) -> DataFrame:
    """Objects a retention run deletes: those of committed snapshots ranked below the newest
    ``keep`` of their queue ('superseded'), and of uncommitted folders last modified before
    their queue's newest commit ('abandoned'). Nothing else is touched."""
    newest_first = Window.partitionBy("queue_folder").orderBy(
        F.col("committed_at").desc(), F.col("snapshot_path").desc()
    )
    ranked = committed.withColumn("rank", F.row_number().over(newest_first))
    superseded = ranked.filter(F.col("rank") > keep).select(
        "snapshot_path", F.lit("superseded").alias("reason"), F.lit(0).alias("priority")
    )
    newest = committed.groupBy("queue_folder").agg(F.max("committed_at").alias("newest_at"))
    abandoned = (
        uncommitted.withColumn("queue_folder", parent_folder(F.col("snapshot_path")))
        .join(newest, "queue_folder")
        .filter(F.col("last_modified") < F.col("newest_at"))
        .select("snapshot_path", F.lit("abandoned").alias("reason"), F.lit(1).alias("priority"))
    )
    doomed = superseded.unionByName(abandoned)
    keys = listing.select("object_key").distinct()
    exploded = keys.withColumn("snapshot_path", F.explode(ancestor_folders(F.col("object_key"), False)))
    matched = exploded.join(doomed, "snapshot_path")
    pick = F.min(F.struct("priority", "snapshot_path", "reason")).alias("p")
    return matched.groupBy("object_key").agg(pick).select("object_key", "p.snapshot_path", "p.reason")
