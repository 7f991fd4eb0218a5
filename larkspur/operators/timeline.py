"""Features over time: what was known at a moment, how long a state lasted, how far values moved.

Committed snapshots are points in time. A key's versions are the snapshots that hold it, at most one
state each, so their number per key is bounded by the number of snapshots; windows over versions
are safe for any key. Events are not: one key may be in a large share of them, so they are placed
among the versions by ``ordered_scan``, which splits long keys across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordered import ordered_scan
from larkspur.operators.snapshots import collapse_by_key, key_order
from larkspur.schemas import FEATURE_VALUE_COLUMNS


def key_versions(feature_rows: DataFrame, committed: DataFrame) -> DataFrame:
    """One row per committed snapshot and key it holds: the columns of ``committed``, ``item_key``
    and its state, the greatest of the key's rows. Rows without a key are left out."""
    named = committed.withColumnRenamed("snapshot_path", "snapshot_key")
    states = collapse_by_key(feature_rows, ["snapshot_key"])
    return states.join(named, "snapshot_key").withColumnRenamed("snapshot_key", "snapshot_path")


def known_at(events: DataFrame, feature_rows: DataFrame, committed: DataFrame, at: str = "started_at") -> DataFrame:
    """Every row of ``events`` (``item_key`` and time ``at`` among its columns) with the newest
    snapshot committed by then that holds its key: ``snapshot_path``, ``committed_at`` and the
    features in it, all NULL where there is none or the key or time is missing.

    Of snapshots committed at one instant the greatest path counts. Versions and events of a key
    form one ordered sequence; the number of versions before an event names the one it sees, and an
    equality join, which can split a version seen by very many events, brings its features.
    """
    by_time = Window.partitionBy("item_key").orderBy("committed_at", "snapshot_path")
    versions = key_versions(feature_rows, committed).withColumn("_version", F.row_number().over(by_time).cast("long"))
    placeable = F.col("item_key").isNotNull() & F.col(at).isNotNull()
    marks = versions.select("item_key", F.col("committed_at").alias(at), F.lit(1).alias("_mark"))
    placed = events.filter(placeable).unionByName(marks, allowMissingColumns=True)
    # At one instant versions come before events, which see them.
    order = [F.col(at).asc(), F.col("_mark").asc_nulls_last()]
    seen = ordered_scan(placed, ["item_key"], order, counted="_mark").filter(F.col("_mark").isNull())
    found = seen.select(*events.columns, F.col("counted_before").alias("_version")).unionByName(
        events.filter(~placeable), allowMissingColumns=True
    )
    columns = ["snapshot_path", "committed_at", *FEATURE_VALUE_COLUMNS]
    return found.join(versions.select("item_key", "_version", *columns), ["item_key", "_version"], "left").select(
        *events.columns, *columns
    )


def state_periods(feature_rows: DataFrame, committed: DataFrame) -> DataFrame:
    """Per queue and key, each longest run of consecutive committed snapshots that hold the key in
    the same state: the state, first_snapshot, valid_from, valid_to (commit of the next snapshot
    after the run, NULL if it is the last) and the number of snapshots.

    Snapshots count in commit order, also those without any rows, so a key that is missing from one
    starts a new period when it returns. NaN equals NaN, and 0.0 equals -0.0.
    """
    in_queue = Window.partitionBy("queue_folder").orderBy("committed_at", "snapshot_path")
    numbered = committed.select(
        "queue_folder", "snapshot_path", "committed_at", F.row_number().over(in_queue).alias("place"),
        F.lead("committed_at").over(in_queue).alias("next_at"),
    )
    versions = key_versions(feature_rows, numbered)
    by_place = Window.partitionBy("queue_folder", "item_key").orderBy("place")
    same = F.lag("place").over(by_place) == F.col("place") - 1
    for c in FEATURE_VALUE_COLUMNS:
        same = same & F.lag(c).over(by_place).eqNullSafe(F.col(c))
    run = F.sum(F.when(same, 0).otherwise(1)).over(by_place)
    first = F.min_by(F.struct("snapshot_path", "committed_at", *FEATURE_VALUE_COLUMNS), "place").alias("first")
    periods = versions.withColumn("run", run).groupBy("queue_folder", "item_key", "run").agg(
        first, F.max_by("next_at", "place").alias("valid_to"), F.count("*").alias("snapshots")
    )
    return periods.select(
        "queue_folder", "item_key", *(F.col(f"first.{c}").alias(c) for c in FEATURE_VALUE_COLUMNS),
        F.col("first.snapshot_path").alias("first_snapshot"), F.col("first.committed_at").alias("valid_from"),
        "valid_to", "snapshots",
    )


def drift(feature_rows: DataFrame, committed: DataFrame) -> DataFrame:
    """Per committed snapshot with rows but its queue's first, and per feature: ``previous_path``, the
    snapshot with rows before it, and ``distance``, the largest difference between their shares of
    rows with a value of at most x, over all x.

    All rows count, repeats and those without a key too. Both snapshots' values lie in one ordered
    sequence that is split across tasks, so a snapshot of any size can be compared.
    """
    sizes = feature_rows.groupBy(F.col("snapshot_key").alias("snapshot_path")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("queue_folder").orderBy("committed_at", "snapshot_path")
    pairs = committed.join(sizes, "snapshot_path").select(
        "queue_folder", "snapshot_path", "rows",
        F.lag("snapshot_path").over(before).alias("previous_path"), F.lag("rows").over(before).alias("previous_rows"),
    ).filter(F.col("previous_path").isNotNull()).withColumn("pair", F.xxhash64("snapshot_path"))
    sides = pairs.select("pair", F.col("snapshot_path").alias("snapshot_key"), F.lit(1).alias("newer")).unionByName(
        pairs.select("pair", F.col("previous_path").alias("snapshot_key"), F.lit(None).cast("int").alias("newer"))
    )
    values = [
        F.struct(F.lit(i).alias("feature"), key_order(F.array(F.lit(c)))[0].alias("value")) for i, c in enumerate(FEATURE_VALUE_COLUMNS)
    ]
    long_form = feature_rows.join(sides, "snapshot_key").select("pair", "newer", F.inline(F.array(*values)))
    scanned = ordered_scan(long_form, ["pair", "feature"], [F.col("value").asc()], counted="newer")
    # Rows up to and including each value, of both snapshots and of the newer one.
    both = F.max(F.col("rows_before") + 1).alias("both")
    newer = F.max(F.col("counted_before") + F.coalesce("newer", F.lit(0))).alias("newer")
    reached = scanned.groupBy("pair", "feature", "value").agg(both, newer).join(pairs, "pair")
    apart = F.abs(F.col("newer") / F.col("rows") - (F.col("both") - F.col("newer")) / F.col("previous_rows"))
    names = F.array(*map(F.lit, FEATURE_VALUE_COLUMNS))
    return reached.groupBy("queue_folder", "snapshot_path", "previous_path", F.get(names, F.col("feature")).alias("feature")).agg(
        F.max(apart).alias("distance")
    )
