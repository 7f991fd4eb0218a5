"""Publishing jobs over a folder of tables.

The serving tables and the registry given as tables are first written into a serving store
in a fresh run folder (the state a publisher would find); the job then publishes into that
store and returns what it reads back. The run time is the latest listing record's time, so
reruns over the same tables give the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import workspace
from larkspur.operators import manifest, registry
from larkspur.operators.snapshots import rows_of_snapshots, targets_with_snapshot
from larkspur.plans import publish
from larkspur.plans.store_jobs import _COMMITTED_CTE, _CURRENT_CTE, _NEWEST_CTE
from larkspur.schemas import FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS, REGISTRY_COLUMNS
from larkspur.sinks.serving import RegistryStore, ServingStore
from larkspur.sources import read_table


class PublishInputs:
    """The tables a publish run reads, from one folder."""

    def __init__(self, spark: SparkSession, tables: str):
        self.spark = spark
        self.listing = read_table(spark, tables, "object_listing")
        self.feature_rows = read_table(spark, tables, "feature_rows")
        self.targets = read_table(spark, tables, "publish_targets")
        self.registry = read_table(spark, tables, "alias_registry")
        self.serving_rows = read_table(spark, tables, "serving_rows")

    def run_time(self) -> datetime:
        latest = self.listing.agg(F.max("modified_at")).first()[0]
        return (latest or datetime(1970, 1, 1, tzinfo=timezone.utc)).replace(microsecond=0)

    def stores(self, job: str) -> tuple[ServingStore, RegistryStore]:
        folder = workspace.new_run_folder(self.spark, job)
        store = ServingStore(self.spark, f"{folder}/serving").create(self.serving_rows)
        reg = RegistryStore(self.spark, f"{folder}/registry").create(self.registry)
        return store, reg

    def single_key_alias(self) -> str:
        """The first alias keyed on ``item_key`` alone whose queue has a committed snapshot and
        whose load table resolves."""
        committed = manifest.committed_snapshots(self.listing)
        resolved = registry.resolve_alias(self.targets, self.registry).select("main_alias", "load_table")
        chosen = (
            targets_with_snapshot(self.targets, committed)
            .join(resolved, "main_alias")
            .filter(
                (F.col("key_columns") == F.array(F.lit("item_key")))
                & F.col("snapshot_path").isNotNull()
                & F.col("load_table").isNotNull()
            )
            .agg(F.min("main_alias"))
            .first()[0]
        )
        if chosen is None:
            raise ValueError("no alias keyed on item_key has a committed snapshot and a load table")
        return chosen

    def alias_row(self, alias: str):
        committed = manifest.committed_snapshots(self.listing)
        plan = publish.publish_plan(self.listing, self.targets.filter(F.col("main_alias") == alias), self.registry)
        tws = targets_with_snapshot(self.targets.filter(F.col("main_alias") == alias), committed)
        return plan.join(tws.select("main_alias", "queue"), "main_alias").first()


def publish_features(spark: SparkSession, tables: str) -> DataFrame:
    """Blue/green publish of one alias; returns the rows readers then see through it."""
    inputs = PublishInputs(spark, tables)
    alias = inputs.single_key_alias()
    store, reg = inputs.stores("publish")
    publish.publish_alias(
        spark, store, reg, inputs.listing, inputs.feature_rows, inputs.targets, alias, inputs.run_time()
    )
    seen = publish.read_through_alias(store, inputs.targets, reg)
    return seen.filter(F.col("main_alias") == alias).select(*FEATURE_COLUMNS)


def publish_all_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every configured alias; returns the per-alias report."""
    inputs = PublishInputs(spark, tables)
    store, reg = inputs.stores("publish-all")
    report = publish.run_publish(
        spark, store, reg, inputs.listing, inputs.feature_rows, inputs.targets, inputs.run_time()
    )
    return report.checkpoint(eager=True)


def load_tables_in_key_order(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every configured alias and return each loaded table in its stored order: position and
    the values of the target's key columns, NULL for the others. Rows near each other in key order
    share a file, so a lookup by key reads few."""
    inputs = PublishInputs(spark, tables)
    store, reg = inputs.stores("key-order")
    report = publish.run_publish(
        spark, store, reg, inputs.listing, inputs.feature_rows, inputs.targets, inputs.run_time()
    )
    loaded = report.join(inputs.targets.select("main_alias", "key_columns"), "main_alias").select(
        "main_alias", F.col("load_table").alias("table_name"), "key_columns"
    )
    rows = store.read_in_order().join(loaded, "table_name")
    shown = [F.when(F.array_contains("key_columns", c), F.col(c)).alias(c) for c in FEATURE_COLUMNS]
    return rows.select("main_alias", "position", *shown)


def roll_back_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Withdraw the newest snapshot of every configured queue and put readers back on the one
    before it; returns the per-alias report."""
    inputs = PublishInputs(spark, tables)
    store, reg = inputs.stores("roll-back")
    remaining = f"{workspace.new_run_folder(spark, 'roll-back-listing')}/object_listing.parquet"
    report = publish.roll_back(
        spark, store, reg, inputs.listing, inputs.feature_rows, inputs.targets, inputs.run_time(), remaining
    )
    return report.checkpoint(eager=True)


def load_latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Reload one alias's standby table in place from its queue's newest committed snapshot;
    returns every serving row afterwards."""
    inputs = PublishInputs(spark, tables)
    row = inputs.alias_row(inputs.single_key_alias())
    store, _ = inputs.stores("load")
    publish.load_latest_snapshot(
        store, inputs.listing, inputs.feature_rows, row.queue, row.load_table, inputs.run_time()
    )
    return store.read()


def _refresh(spark: SparkSession, tables: str, job: str, overwrite: bool) -> DataFrame:
    inputs = PublishInputs(spark, tables)
    row = inputs.alias_row(inputs.single_key_alias())
    rows = inputs.feature_rows.filter(F.col("snapshot_key") == row.snapshot_path).drop("snapshot_key")
    store, _ = inputs.stores(job)
    if overwrite:
        publish.refresh_overwrite(store, row.load_table, rows, inputs.run_time(), confirm=True)
    else:
        publish.refresh_truncate_append(store, row.load_table, rows, inputs.run_time())
    return store.read()


def refresh_truncate_append(spark: SparkSession, tables: str) -> DataFrame:
    """Empty one serving table and append a committed snapshot's keyed rows into it."""
    return _refresh(spark, tables, "refresh", overwrite=False)


def refresh_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Replace one serving table with a committed snapshot's keyed rows in one overwrite."""
    return _refresh(spark, tables, "overwrite", overwrite=True)


def flip_alias(spark: SparkSession, tables: str) -> DataFrame:
    """Append a swapping version for every alias due for a flip; returns the whole registry."""
    inputs = PublishInputs(spark, tables)
    reg = RegistryStore(spark, workspace.new_run_folder(spark, "flip")).create(inputs.registry)
    resolved = registry.resolve_alias(inputs.targets, reg.read()).checkpoint(eager=True)
    reg.append(registry.flip_rows(resolved, inputs.run_time()))
    return reg.read().distinct()


def read_through_alias(spark: SparkSession, tables: str) -> DataFrame:
    """What serving readers see: the rows of every alias's current working table."""
    inputs = PublishInputs(spark, tables)
    return publish.read_live(inputs.serving_rows, inputs.targets, inputs.registry)


def publish_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run of publishing every alias: snapshot, load table, standby afterwards and status; nothing is written."""
    inputs = PublishInputs(spark, tables)
    plan = publish.publish_plan(inputs.listing, inputs.targets, inputs.registry)
    return plan.select("main_alias", "snapshot_path", "load_table", "standby_after", "status")


def serving_vs_snapshot(serving_rows: DataFrame, feature_rows: DataFrame, listing: DataFrame,
                        targets: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Per alias with a committed snapshot: keys missing from its live table, stale keys,
    keys on more than one live row and keys whose live rows match none of the snapshot's."""
    committed = manifest.committed_snapshots(listing)
    chosen = targets_with_snapshot(targets, committed).filter(F.col("snapshot_path").isNotNull())
    live = registry.live_tables(targets, registry_rows).join(chosen.select("main_alias"), "main_alias")
    snap = (
        rows_of_snapshots(feature_rows, chosen.select("main_alias", "snapshot_path"))
        .filter(F.col("item_key").isNotNull())
        .select("main_alias", "item_key", *FEATURE_VALUE_COLUMNS, F.lit(1).alias("s"), F.lit(0).alias("l"))
    )
    served = (
        serving_rows.filter(F.col("item_key").isNotNull())
        .join(live, "table_name")
        .select("main_alias", "item_key", *FEATURE_VALUE_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    per_value = snap.unionByName(served).groupBy("main_alias", "item_key", *FEATURE_VALUE_COLUMNS).agg(
        F.sum("s").alias("s"), F.sum("l").alias("l")
    )
    per_key = per_value.groupBy("main_alias", "item_key").agg(
        F.sum("s").alias("s"), F.sum("l").alias("l"), F.max((F.col("l") > 0) & (F.col("s") == 0)).alias("bad")
    )
    per_alias = per_key.groupBy("main_alias").agg(
        F.sum(F.when((F.col("s") > 0) & (F.col("l") == 0), 1).otherwise(0)).alias("missing"),
        F.sum(F.when((F.col("s") == 0) & (F.col("l") > 0), 1).otherwise(0)).alias("stale"),
        F.sum(F.when(F.col("l") > 1, 1).otherwise(0)).alias("repeated"),
        F.sum(F.when((F.col("s") > 0) & (F.col("l") > 0) & F.col("bad"), 1).otherwise(0)).alias("mismatched"),
    )
    out = live.join(per_alias, "main_alias", "left").select(
        "main_alias",
        F.col("table_name").alias("live_table"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("missing", "stale", "repeated", "mismatched")],
    )
    return out.withColumn(
        "ok", (F.col("missing") + F.col("stale") + F.col("repeated") + F.col("mismatched")) == 0
    )


def serving_vs_snapshot_check(spark: SparkSession, tables: str) -> DataFrame:
    """After a publish: does each alias's live table match its newest committed snapshot key by key?"""
    inputs = PublishInputs(spark, tables)
    return serving_vs_snapshot(
        inputs.serving_rows, inputs.feature_rows, inputs.listing, inputs.targets, inputs.registry
    )


def registry_of(reg: RegistryStore, alias: str) -> DataFrame:
    """The distinct registry versions of ``alias`` (alias, working, next, version)."""
    return reg.read().filter(F.col("main_alias") == alias).select(*REGISTRY_COLUMNS[:4]).distinct()


# SQL stating what the publishing jobs return where the result is fully determined (DuckDB).

_PLAN_CTE = """
plan AS (
  SELECT r.main_alias, t.snapshot_path, r.load_table, r.standby_after, r.current_version, t.key_columns,
    CASE WHEN t.snapshot_path IS NULL THEN 'no_snapshot'
      WHEN len(list_filter(t.key_columns, lambda k: NOT list_contains(['item_key', 'end_month', 'duration_hours',
        'prior_count', 'running_min', 'kind_present'], k))) > 0 THEN 'bad_keys'
      WHEN r.load_table IS NULL THEN 'unresolved'
      WHEN r.load_table <> r.standby_after THEN 'flipped' ELSE 'loaded' END AS status
  FROM resolved r JOIN targeted t USING (main_alias)
)"""
PUBLISH_PLAN_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + "," + _CURRENT_CTE + "," + _PLAN_CTE
    + " SELECT main_alias, snapshot_path, load_table, standby_after, status FROM plan"
)
_REPORT_CTE = """
tuples AS (
  SELECT p.main_alias, count(DISTINCT list_transform(p.key_columns, lambda k:
      CASE k WHEN 'item_key' THEN f.item_key::VARCHAR WHEN 'end_month' THEN f.end_month::VARCHAR
        WHEN 'duration_hours' THEN f.duration_hours::VARCHAR WHEN 'prior_count' THEN f.prior_count::VARCHAR
        WHEN 'running_min' THEN f.running_min::VARCHAR ELSE f.kind_present END)) AS n
  FROM plan p JOIN feature_rows f ON f.snapshot_key = p.snapshot_path
  WHERE p.status IN ('loaded', 'flipped')
    AND NOT list_contains(list_transform(p.key_columns, lambda k:
      CASE k WHEN 'item_key' THEN f.item_key IS NULL WHEN 'end_month' THEN f.end_month IS NULL
        WHEN 'duration_hours' THEN f.duration_hours IS NULL WHEN 'prior_count' THEN f.prior_count IS NULL
        WHEN 'running_min' THEN f.running_min IS NULL ELSE f.kind_present IS NULL END), true)
  GROUP BY p.main_alias
), report AS (
  SELECT p.main_alias, p.snapshot_path,
    CASE WHEN p.status IN ('loaded', 'flipped') THEN p.load_table END AS load_table,
    CASE WHEN p.status IN ('loaded', 'flipped') THEN coalesce(t.n, 0) ELSE 0 END::BIGINT AS rows_loaded,
    p.status
  FROM plan p LEFT JOIN tuples t USING (main_alias)
)"""
PUBLISH_ALL_TARGETS_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + "," + _CURRENT_CTE + "," + _PLAN_CTE + "," + _REPORT_CTE
    + " SELECT * FROM report"
)
# One row per complete key tuple of each loaded snapshot, in the order of the target's key columns.
KEY_ORDER_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + "," + _CURRENT_CTE + "," + _PLAN_CTE + """,
keyed AS (
  SELECT p.main_alias, list_transform(p.key_columns, lambda k: {
      'whole': CASE k WHEN 'item_key' THEN f.item_key WHEN 'end_month' THEN f.end_month WHEN 'prior_count' THEN f.prior_count END,
      'number': CASE k WHEN 'duration_hours' THEN f.duration_hours WHEN 'running_min' THEN f.running_min END,
      'text': CASE k WHEN 'kind_present' THEN f.kind_present END}) AS keys,
    CASE WHEN list_contains(p.key_columns, 'item_key') THEN f.item_key END AS item_key,
    CASE WHEN list_contains(p.key_columns, 'end_month') THEN f.end_month END AS end_month,
    CASE WHEN list_contains(p.key_columns, 'duration_hours') THEN f.duration_hours END AS duration_hours,
    CASE WHEN list_contains(p.key_columns, 'prior_count') THEN f.prior_count END AS prior_count,
    CASE WHEN list_contains(p.key_columns, 'running_min') THEN f.running_min END AS running_min,
    CASE WHEN list_contains(p.key_columns, 'kind_present') THEN f.kind_present END AS kind_present
  FROM plan p JOIN feature_rows f ON f.snapshot_key = p.snapshot_path WHERE p.status IN ('loaded', 'flipped')
), complete AS (
  SELECT DISTINCT * FROM keyed
  WHERE len(list_filter(keys, lambda k: k.whole IS NULL AND k.number IS NULL AND k.text IS NULL)) = 0
)
SELECT main_alias, row_number() OVER (PARTITION BY main_alias ORDER BY keys) AS position,
  item_key, end_month, duration_hours, prior_count, running_min, kind_present
FROM complete"""
)
# The same over the snapshots that remain when the newest of each target's queue is withdrawn.
ROLL_BACK_SQL = (
    "WITH " + _COMMITTED_CTE.replace("committed AS", "ever_committed AS", 1) + """,
withdrawn AS (
  SELECT t.main_alias, arg_max(c.snapshot_path, (c.committed_at, c.snapshot_path)) AS withdrawn_snapshot
  FROM publish_targets t LEFT JOIN ever_committed c ON c.queue_folder = regexp_replace(t.queue_folder, '/$', '')
  GROUP BY t.main_alias
), committed AS (
  SELECT * FROM ever_committed
  WHERE snapshot_path NOT IN (SELECT withdrawn_snapshot FROM withdrawn WHERE withdrawn_snapshot IS NOT NULL)
),""" + _NEWEST_CTE + "," + _CURRENT_CTE + "," + _PLAN_CTE + "," + _REPORT_CTE + """
SELECT main_alias, withdrawn_snapshot, snapshot_path AS restored_snapshot, load_table, rows_loaded, status
FROM report JOIN withdrawn USING (main_alias)"""
)
_LIVE_CTE = """
live AS (
  SELECT a.main_alias, coalesce(c.working_table_name, a.main_alias) AS table_name
  FROM (SELECT main_alias FROM publish_targets UNION SELECT main_alias FROM alias_registry) a
  LEFT JOIN (SELECT main_alias, arg_max(working_table_name, version) AS working_table_name
             FROM alias_registry GROUP BY main_alias) c USING (main_alias)
)"""
READ_THROUGH_ALIAS_SQL = "WITH " + _LIVE_CTE + " SELECT l.main_alias, s.* FROM live l JOIN serving_rows s USING (table_name)"
FLIP_ALIAS_SQL = (
    "WITH " + _CURRENT_CTE + """
SELECT DISTINCT * FROM alias_registry
UNION ALL
SELECT main_alias, load_table, standby_after, coalesce(current_version, 0) + 1,
  date_trunc('second', (SELECT max(modified_at) FROM object_listing))
FROM resolved WHERE load_table IS NOT NULL AND standby_after IS NOT NULL AND load_table <> standby_after"""
)
SERVING_CHECK_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + "," + _LIVE_CTE + """,
chosen AS (SELECT t.main_alias, t.snapshot_path, l.table_name FROM targeted t JOIN live l USING (main_alias)
  WHERE t.snapshot_path IS NOT NULL),
both_sides AS (
  SELECT c.main_alias, f.item_key, f.end_month, f.duration_hours, f.prior_count, f.running_min, f.kind_present,
    1 AS s, 0 AS l FROM chosen c JOIN feature_rows f ON f.snapshot_key = c.snapshot_path WHERE f.item_key IS NOT NULL
  UNION ALL
  SELECT c.main_alias, r.item_key, r.end_month, r.duration_hours, r.prior_count, r.running_min, r.kind_present,
    0, 1 FROM chosen c JOIN serving_rows r ON r.table_name = c.table_name WHERE r.item_key IS NOT NULL),
per_value AS (SELECT main_alias, item_key, end_month, duration_hours, prior_count, running_min, kind_present,
  sum(s) AS s, sum(l) AS l FROM both_sides GROUP BY ALL),
per_key AS (SELECT main_alias, item_key, sum(s) AS s, sum(l) AS l, bool_or(l > 0 AND s = 0) AS bad
  FROM per_value GROUP BY ALL),
per_alias AS (SELECT main_alias,
  count(*) FILTER (WHERE s > 0 AND l = 0) AS missing, count(*) FILTER (WHERE s = 0 AND l > 0) AS stale,
  count(*) FILTER (WHERE l > 1) AS repeated, count(*) FILTER (WHERE s > 0 AND l > 0 AND bad) AS mismatched
  FROM per_key GROUP BY main_alias)
SELECT c.main_alias, c.table_name AS live_table, coalesce(missing, 0) AS missing, coalesce(stale, 0) AS stale,
  coalesce(repeated, 0) AS repeated, coalesce(mismatched, 0) AS mismatched,
  coalesce(missing, 0) + coalesce(stale, 0) + coalesce(repeated, 0) + coalesce(mismatched, 0) = 0 AS ok
FROM chosen c LEFT JOIN per_alias p USING (main_alias)"""
)
# The refresh jobs load the standby table of the first alias keyed on item_key alone that has
# a committed snapshot and a load table, from that snapshot, stamped with the listing's
# latest time.
_REFRESH_CTE = """
chosen AS (
  SELECT t.main_alias, t.snapshot_path, r.load_table
  FROM targeted t JOIN resolved r USING (main_alias)
  WHERE t.key_columns = ['item_key'] AND t.snapshot_path IS NOT NULL AND r.load_table IS NOT NULL
  ORDER BY t.main_alias LIMIT 1
)"""
REFRESH_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + "," + _CURRENT_CTE + "," + _REFRESH_CTE + """
SELECT * FROM serving_rows WHERE table_name IS DISTINCT FROM (SELECT load_table FROM chosen)
UNION ALL
SELECT c.load_table, f.item_key, f.end_month, f.duration_hours, f.prior_count, f.running_min, f.kind_present,
  date_trunc('second', (SELECT max(modified_at) FROM object_listing))
FROM chosen c JOIN feature_rows f ON f.snapshot_key = c.snapshot_path WHERE f.item_key IS NOT NULL"""
)
