"""Blue/green publishing of feature snapshots into serving tables.

For each configured alias: find its queue's newest committed snapshot, check it and the
alias's key columns, resolve the standby table from the registry, replace the standby's
content with the snapshot's rows collapsed by key, and only then append a registry version
that swaps working and standby. Every step is one set-based Spark job over all aliases at
once; nothing is looped per alias on the driver.

Run states (registry before -> after):
  (A, B) load succeeds -> (B, A), 'flipped'; load fails -> unchanged, readers still see A;
  (A, A) -> loaded in place, 'loaded'; no registry row -> the table named as the alias is
  loaded in place, 'loaded'; no committed snapshot or a bad key column -> nothing changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import workspace
from larkspur.operators.manifest import (
    committed_snapshots,
    listing_after_purge,
    newest_committed_snapshot,
    newest_markers,
    queue_of_target,
)
from larkspur.operators.registry import flip_rows, live_tables, resolve_alias
from larkspur.operators.snapshots import key_order, key_tuple, missing_key_columns, rows_of_snapshots, targets_with_snapshot
from larkspur.schemas import FEATURE_COLUMNS, SERVING_COLUMNS
from larkspur.sinks.serving import KEY_ORDER, RegistryStore, ServingStore

LOADING_STATUSES = ("loaded", "flipped")


def publish_plan(
    listing: DataFrame, targets: DataFrame, registry: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Per target: snapshot to load, load table, standby afterwards, key columns and status
    ('no_snapshot', 'bad_keys', 'unresolved', 'flipped' or 'loaded'). Changes nothing.

    ``snapshots`` (``main_alias, snapshot_path``) names the snapshot of each alias to publish
    instead of its queue's newest committed one."""
    if snapshots is None:
        committed = committed_snapshots(listing)
        chosen = targets_with_snapshot(targets, committed).select("main_alias", "snapshot_path", "key_columns")
    else:
        chosen = targets.select("main_alias", "key_columns").join(
            snapshots.select("main_alias", "snapshot_path"), "main_alias", "left"
        )
    resolved = resolve_alias(targets, registry)
    status = (
        F.when(F.col("snapshot_path").isNull(), F.lit("no_snapshot"))
        .when(F.size(missing_key_columns(F.col("key_columns"))) > 0, F.lit("bad_keys"))
        .when(F.col("load_table").isNull(), F.lit("unresolved"))
        .when(F.col("flips"), F.lit("flipped"))
        .otherwise(F.lit("loaded"))
    )
    return chosen.join(resolved, "main_alias").withColumn("status", status)


def collapsed_load_rows(feature_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``table_name`` plus one row per complete key tuple of each loading target's snapshot
    (the greatest row of a key, so reruns load the same rows), and the order of that target's keys."""
    loading = plan.filter(F.col("status").isin(*LOADING_STATUSES)).select(
        "main_alias", "snapshot_path", "key_columns", "load_table"
    )
    rows = rows_of_snapshots(feature_rows, loading).withColumn("kt", key_tuple(F.col("key_columns")))
    complete = rows.filter(~F.exists(F.col("kt"), lambda x: x.isNull()))
    best = F.max(F.struct(*FEATURE_COLUMNS)).alias("b")
    return (
        complete.groupBy("main_alias", "load_table", "key_columns", "kt")
        .agg(best)
        .select(
            "main_alias",
            F.col("load_table").alias("table_name"),
            "key_columns",
            *[F.col(f"b.{c}").alias(c) for c in FEATURE_COLUMNS],
        )
        .withColumn(KEY_ORDER, key_order(F.col("key_columns")))
    )


def run_publish(
    spark: SparkSession,
    store: ServingStore,
    registry: RegistryStore,
    listing: DataFrame,
    feature_rows: DataFrame,
    targets: DataFrame,
    run_time: datetime,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Publish every target in ``targets``; returns the per-alias report
    ``main_alias, snapshot_path, load_table, rows_loaded, status``.

    The plan is fixed (checkpointed) before anything is written, so the report and the flips
    describe the state the run started from. Failing targets change nothing; the others are
    loaded in one job; flips are appended only after that job has committed.

    A run is known by ``run_time``. Running it again starts from the registry as it was before
    the run. Aliases that the run has flipped are finished: readers use their tables, which stay as
    they are. All others are loaded again, and get the versions that are still missing.
    """
    workspace.shared_folder(spark)
    own = F.col("updated_at") == F.lit(run_time).cast("timestamp")
    flipped = registry.read().filter(own).select("main_alias", F.lit(True).alias("finished")).distinct()
    plan = publish_plan(listing, targets, registry.read().filter(~own), snapshots)
    plan = plan.join(flipped, "main_alias", "left").checkpoint(eager=True)
    due = plan.filter(F.col("finished").isNull())
    store.replace_tables(collapsed_load_rows(feature_rows, due).drop("main_alias"), run_time)
    loaded = plan.filter(F.col("status").isin(*LOADING_STATUSES)).select("main_alias", F.col("load_table").alias("table_name"))
    # Counted from what was written; a table that got no partition still has an older load.
    written = store.read().filter(F.col("loaded_at") == F.lit(run_time).cast("timestamp"))
    sizes = written.groupBy("table_name").agg(F.count("*").alias("rows_loaded"))
    counts = loaded.join(sizes, "table_name").select("main_alias", "rows_loaded").checkpoint(eager=True)
    # A table whose snapshot has no complete key gets no partition from the load above.
    empty = (
        due.filter(F.col("status").isin(*LOADING_STATUSES))
        .join(counts, "main_alias", "left_anti")
        .select("load_table")
        .distinct()
    )
    for row in empty.toLocalIterator():
        store.truncate(row.load_table)

    flipping = plan.filter(F.col("status") == "flipped").select(
        "main_alias", "load_table", "standby_after", F.lit(True).alias("flips"), "current_version"
    )
    versions = flip_rows(flipping, run_time)
    registry.append(versions.join(registry.read(), ["main_alias", "version"], "left_anti"))

    loading = F.col("status").isin(*LOADING_STATUSES)
    return plan.join(counts, "main_alias", "left").select(
        "main_alias",
        "snapshot_path",
        F.when(loading, F.col("load_table")).alias("load_table"),
        F.when(loading, F.coalesce(F.col("rows_loaded"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("rows_loaded"),
        "status",
    )


def roll_back(
    spark: SparkSession,
    store: ServingStore,
    registry: RegistryStore,
    listing: DataFrame,
    feature_rows: DataFrame,
    targets: DataFrame,
    run_time: datetime,
    remaining: str,
) -> DataFrame:
    """Withdraw the newest committed snapshot of every queue with a target, and publish the one
    before it. Returns ``main_alias, withdrawn_snapshot, restored_snapshot, load_table, rows_loaded,
    status``.

    The listing without the withdrawn commit markers is written to the new folder ``remaining``
    before anything is published; every later publish works from it, so none can choose a withdrawn
    snapshot again. Only markers go, data objects stay. A queue loses one snapshot however many
    targets share it, and also where a target then fails a check. Readers of a queue without another
    committed snapshot keep the table they have.
    """
    markers = newest_markers(targets, committed_snapshots(listing)).checkpoint(eager=True)
    listing_after_purge(listing, markers).write.parquet(remaining)
    left = spark.read.schema(listing.schema).parquet(remaining)
    report = run_publish(spark, store, registry, left, feature_rows, targets, run_time)
    withdrawn = targets.select("main_alias", queue_of_target(F.col("queue_folder")).alias("queue_folder")).join(
        markers.select("queue_folder", F.col("snapshot_path").alias("withdrawn_snapshot")), "queue_folder", "left"
    )
    return withdrawn.join(report, "main_alias").select(
        "main_alias", "withdrawn_snapshot", F.col("snapshot_path").alias("restored_snapshot"), "load_table", "rows_loaded", "status"
    )


def read_through_alias(store: ServingStore, targets: DataFrame, registry: RegistryStore) -> DataFrame:
    """What readers see: ``main_alias`` plus every row of its current working table."""
    return read_live(store.read(), targets, registry.read())


def read_live(serving_rows: DataFrame, targets: DataFrame, registry: DataFrame) -> DataFrame:
    """Every serving row of each alias's current working table, with the alias prepended."""
    live = live_tables(targets, registry)
    return serving_rows.join(live, "table_name").select("main_alias", *SERVING_COLUMNS)


def reader_view(spark: SparkSession, store: ServingStore, registry: RegistryStore, alias: str) -> str:
    """Point a temporary view named after ``alias`` at its current working table, so SQL
    readers query the alias and follow each flip. Returns the table it now reads."""
    live = live_tables(registry.read().select("main_alias").filter(F.col("main_alias") == alias), registry.read())
    found = live.filter(F.col("main_alias") == alias).select("table_name").first()
    table = found.table_name if found else alias
    store.read_table(table).createOrReplaceTempView(alias)
    return table


def publish_alias(
    spark: SparkSession,
    store: ServingStore,
    registry: RegistryStore,
    listing: DataFrame,
    feature_rows: DataFrame,
    targets: DataFrame,
    alias: str,
    run_time: datetime,
) -> DataFrame:
    """Publish one alias and return its report row; raises, before any change, when it has no
    committed snapshot or a key column the snapshot lacks."""
    one = targets.filter(F.col("main_alias") == alias)
    plan = publish_plan(listing, one, registry.read()).select("status").collect()
    if not plan:
        raise ValueError(f"alias {alias!r} is not configured")
    if plan[0].status not in LOADING_STATUSES:
        raise ValueError(f"alias {alias!r} cannot be published: {plan[0].status}")
    return run_publish(spark, store, registry, listing, feature_rows, one, run_time)


def load_latest_snapshot(
    store: ServingStore,
    listing: DataFrame,
    feature_rows: DataFrame,
    queue_folder: str,
    table: str,
    run_time: datetime,
    key_col: str = "item_key",
) -> None:
    """Replace ``table`` in place with the newest committed snapshot of ``queue_folder``,
    collapsed by ``key_col``; the registry is not touched. Fails before truncating when the
    queue has no committed snapshot."""
    queue = queue_folder.rstrip("/")
    newest = newest_committed_snapshot(committed_snapshots(listing)).filter(F.col("queue_folder") == queue)
    found = newest.select("snapshot_path").collect()
    if not found:
        raise ValueError(f"queue {queue!r} has no committed snapshot")
    from larkspur.operators.snapshots import collapse_by_key

    rows = feature_rows.filter(F.col("snapshot_key") == found[0].snapshot_path)
    collapsed = collapse_by_key(rows, [], key_col)
    store.truncate(table)
    store.append(table, collapsed, run_time)


def checked_feature_rows(rows: DataFrame) -> DataFrame:
    """Rows to load, checked to carry the feature columns; NULL keys are rejected."""
    missing = [c for c in FEATURE_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"rows to load lack feature columns {missing}")
    return rows.filter(F.col("item_key").isNotNull()).select(*FEATURE_COLUMNS)


def refresh_truncate_append(store: ServingStore, table: str, rows: DataFrame, run_time: datetime) -> None:
    """Full refresh: check the input, empty the table, then append every row with a key."""
    checked = checked_feature_rows(rows)
    store.truncate(table)
    store.append(table, checked, run_time)


def refresh_overwrite(
    store: ServingStore, table: str, rows: DataFrame, run_time: datetime, confirm: bool = False
) -> None:
    """Full refresh through one overwrite of the table, which must be confirmed. If the load
    fails, the table keeps its rows."""
    if not confirm:
        raise ValueError(f"overwriting {table!r} must be confirmed")
    store.overwrite(table, checked_feature_rows(rows), run_time)
