"""Feature snapshots as rows tagged with ``snapshot_key``: checks, summaries and diffs.

Reading a snapshot folder with Spark gives its rows; tagging them with the folder path lets
many snapshots be handled in one plan. All per-snapshot and per-key work is aggregation, so a
snapshot or key holding a large share of the rows is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.manifest import newest_committed_snapshot, queue_of_target
from larkspur.operators.ordered import ordered_scan
from larkspur.schemas import FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS, FEATURES


#: Chosen snapshots that are filtered by name and broadcast, at most.
MANY_SNAPSHOTS = 10_000


def targets_with_snapshot(targets: DataFrame, committed: DataFrame) -> DataFrame:
    """Targets with ``queue`` and the ``snapshot_path`` of its newest committed snapshot (NULL
    if none)."""
    newest = newest_committed_snapshot(committed).select(
        F.col("queue_folder").alias("queue"), "snapshot_path", "committed_at"
    )
    with_queue = targets.withColumn("queue", queue_of_target(F.col("queue_folder")))
    return with_queue.join(newest, "queue", "left")


def rows_of_snapshots(feature_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Feature rows of the snapshots named in ``chosen.snapshot_path`` (other columns of
    ``chosen`` are carried along).

    ``chosen`` has a row or two per configured alias. Up to MANY_SNAPSHOTS rows are brought to the driver:
    the scan then filters on the paths themselves, and rows of other snapshots are never shuffled. More
    than that are joined as a table."""
    wanted = chosen.filter(F.col("snapshot_path").isNotNull())
    named = F.col("snapshot_key") == F.col("snapshot_path")
    rows = wanted.limit(MANY_SNAPSHOTS + 1).collect()
    if len(rows) > MANY_SNAPSHOTS:
        return feature_rows.join(wanted, named)
    picked = F.broadcast(wanted.sparkSession.createDataFrame(rows, wanted.schema))
    own = feature_rows.filter(F.col("snapshot_key").isin(sorted({r["snapshot_path"] for r in rows})))
    return own.join(picked, named)


def scan_latest_snapshot(feature_rows: DataFrame, targets: DataFrame, committed: DataFrame) -> DataFrame:
    """``main_alias`` and the feature rows of its queue's newest committed snapshot."""
    chosen = targets_with_snapshot(targets, committed).select("main_alias", "snapshot_path")
    return rows_of_snapshots(feature_rows, chosen).select("main_alias", *FEATURE_COLUMNS)


def key_tuple(key_columns: Column) -> Column:
    """The values of the named feature columns as an array of text, in the configured order;
    a name that is not a feature column gives no entry."""
    values = F.create_map(
        *[x for c in FEATURE_COLUMNS for x in (F.lit(c), F.col(c).cast("string"))]
    )
    present = F.filter(key_columns, lambda k: F.array_contains(F.array(*map(F.lit, FEATURE_COLUMNS)), k))
    return F.transform(present, lambda k: F.element_at(values, k))


def key_order(key_columns: Column) -> Column:
    """The values of the named feature columns, in the configured order, as an array that sorts as
    they do: numbers by value with NaN last, text by bytes. Each value fills one of three fields."""
    kinds = {"whole": ("bigint", "int"), "number": ("double",), "text": ("string",)}

    def value(key: Column, types: tuple[str, ...]) -> Column:
        own = [f.name for f in FEATURES.fields if f.dataType.simpleString() in types]
        return F.coalesce(*(F.when(key == c, F.col(c).cast(types[0])) for c in own))

    return F.transform(key_columns, lambda k: F.struct(*(value(k, types).alias(kind) for kind, types in kinds.items())))


def missing_key_columns(key_columns: Column) -> Column:
    """Configured key columns that are not feature columns, in configured order."""
    return F.filter(key_columns, lambda k: ~F.array_contains(F.array(*map(F.lit, FEATURE_COLUMNS)), k))


def snapshot_key_check(feature_rows: DataFrame, targets: DataFrame, committed: DataFrame) -> DataFrame:
    """Per target with a committed snapshot: rows, missing key columns, rows with a NULL key
    part and the number of complete key tuples occurring more than once."""
    chosen = targets_with_snapshot(targets, committed).filter(F.col("snapshot_path").isNotNull())
    rows = rows_of_snapshots(feature_rows, chosen.select("main_alias", "snapshot_path", "key_columns"))
    tupled = rows.withColumn("kt", key_tuple(F.col("key_columns")))
    has_null = F.exists(F.col("kt"), lambda x: x.isNull())
    per_key = tupled.groupBy("main_alias", "kt").agg(
        F.count("*").alias("n"), F.max(has_null).alias("has_null")
    )
    per_alias = per_key.groupBy("main_alias").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(~F.col("has_null") & (F.col("n") > 1), 1).otherwise(0)).alias("duplicate_keys"),
    )
    report = chosen.join(per_alias, "main_alias", "left")
    missing = missing_key_columns(F.col("key_columns"))
    return report.select(
        "main_alias",
        "snapshot_path",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        missing.alias("missing_keys"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("duplicate_keys", F.lit(0)).cast("long").alias("duplicate_keys"),
        (F.size(missing) == 0).alias("ok"),
    )


def collapse_by_key(rows: DataFrame, group_cols: Sequence[str], key_col: str = "item_key") -> DataFrame:
    """One row per ``group_cols`` and non-NULL key, as a keyed store keeps it. The row kept is
    the greatest by value, so reruns pick the same one; it is an aggregate, combined map-side."""
    values = [c for c in FEATURE_COLUMNS if c != key_col]
    best = F.max(F.struct(*values)).alias("b")
    return (
        rows.filter(F.col(key_col).isNotNull())
        .groupBy(*group_cols, key_col)
        .agg(best)
        .select(*group_cols, key_col, *[F.col(f"b.{c}").alias(c) for c in values])
        .select(*group_cols, *FEATURE_COLUMNS)
    )


def sort_by_keys(rows: DataFrame, keys: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Every row with ``position``, its 1-based place in the global order of ``keys``.

    A global sort ranges rows over all tasks; positions come from each partition's row count
    carried forward, not from a single-task window.
    """
    scanned = ordered_scan(rows, groups=[], order=list(keys), num_partitions=num_partitions)
    return scanned.select((F.col("rows_before") + 1).alias("position"), *rows.columns)


def feature_summary(feature_rows: DataFrame, committed: DataFrame) -> DataFrame:
    """Per snapshot: committed or not, rows, NULL and distinct keys, duration range and mean,
    the largest prior count and the share of rows with ``kind_present = '1'``."""
    stats = feature_rows.groupBy("snapshot_key").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(F.col("item_key").isNull(), 1).otherwise(0)).cast("long").alias("null_keys"),
        F.count_distinct("item_key").alias("distinct_keys"),
        F.min("duration_hours").alias("min_duration"),
        F.max("duration_hours").alias("max_duration"),
        F.avg("duration_hours").alias("mean_duration"),
        F.max("prior_count").alias("max_prior_count"),
        F.avg(F.when(F.col("kind_present") == "1", 1.0).otherwise(0.0)).alias("present_share"),
    )
    flags = committed.select(F.col("snapshot_path").alias("snapshot_key"), F.lit(True).alias("c")).distinct()
    return stats.join(flags, "snapshot_key", "left").select(
        "snapshot_key",
        F.coalesce("c", F.lit(False)).alias("committed"),
        "rows", "null_keys", "distinct_keys", "min_duration", "max_duration",
        "mean_duration", "max_prior_count", "present_share",
    )


QUANTILE_FEATURES = ("duration_hours", "running_min", "prior_count")


def approx_feature_quantiles(feature_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of the main features per snapshot, from mergeable quantile sketches
    (rank error at most 1/accuracy of the rows)."""
    long_form = feature_rows.select(
        "snapshot_key",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in QUANTILE_FEATURES
                ]
            )
        ).alias("f"),
    ).select("snapshot_key", "f.feature", "f.value")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        long_form.groupBy("snapshot_key", "feature")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "snapshot_key", "feature", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def snapshot_diff(feature_rows: DataFrame, committed: DataFrame) -> DataFrame:
    """Per queue with two committed snapshots, keys the newest adds, removes or changes
    relative to the one before it (by commit time, then path). A key changes when the
    multisets of its rows' other feature values differ."""
    newest_first = Window.partitionBy("queue_folder").orderBy(
        F.col("committed_at").desc(), F.col("snapshot_path").desc()
    )
    pair = (
        committed.withColumn("rank", F.row_number().over(newest_first))
        .filter(F.col("rank") <= 2)
        .select("queue_folder", "snapshot_path", F.when(F.col("rank") == 1, 1).otherwise(-1).alias("side"))
    )
    queues = pair.groupBy("queue_folder").agg(F.count("*").alias("n")).filter("n = 2").select("queue_folder")
    sides = pair.join(queues, "queue_folder")
    rows = rows_of_snapshots(feature_rows.filter(F.col("item_key").isNotNull()), sides)
    per_value = rows.groupBy("queue_folder", "item_key", *FEATURE_VALUE_COLUMNS).agg(
        F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).alias("n_new"),
        F.sum(F.when(F.col("side") == -1, 1).otherwise(0)).alias("n_old"),
    )
    per_key = per_value.groupBy("queue_folder", "item_key").agg(
        F.sum("n_new").alias("n_new"),
        F.sum("n_old").alias("n_old"),
        F.max(F.col("n_new") != F.col("n_old")).alias("differs"),
    )
    change = (
        F.when(F.col("n_old") == 0, F.lit("added"))
        .when(F.col("n_new") == 0, F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return per_key.select("queue_folder", "item_key", change.alias("change")).filter(F.col("change").isNotNull())


def snapshot_size_check(listing: DataFrame, feature_rows: DataFrame, committed: DataFrame) -> DataFrame:
    """Per committed snapshot: its data objects (not hidden '.'/'_' names) and their bytes,
    against the feature rows it holds; ``ok`` when both are non-zero."""
    from larkspur.operators.manifest import ancestor_folders, latest_records

    latest = latest_records(listing)
    name = F.regexp_extract("object_key", r"([^/]*)$", 1)
    data = latest.filter(~name.startswith(".") & ~name.startswith("_")).withColumn(
        "snapshot_path", F.explode(ancestor_folders(F.col("object_key"), False))
    )
    snaps = committed.select("snapshot_path", "queue_folder", "committed_at")
    objects = (
        data.join(snaps.select("snapshot_path"), "snapshot_path")
        .groupBy("snapshot_path")
        .agg(F.count("*").alias("data_objects"), F.sum("size_bytes").alias("data_bytes"))
    )
    rows = feature_rows.groupBy(F.col("snapshot_key").alias("snapshot_path")).agg(F.count("*").alias("feature_rows"))
    out = snaps.join(objects, "snapshot_path", "left").join(rows, "snapshot_path", "left").select(
        "snapshot_path",
        "queue_folder",
        "committed_at",
        F.coalesce("data_objects", F.lit(0)).cast("long").alias("data_objects"),
        F.coalesce("data_bytes", F.lit(0)).cast("long").alias("data_bytes"),
        F.coalesce("feature_rows", F.lit(0)).cast("long").alias("feature_rows"),
    )
    return out.withColumn("ok", (F.col("data_objects") > 0) & (F.col("feature_rows") > 0))
