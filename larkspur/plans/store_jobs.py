"""Jobs over the object store's listing, the feature snapshots and the alias registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import manifest, registry, snapshots
from larkspur.sources import read_table


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "object_listing")


def committed_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Every snapshot with a valid commit marker, and its commit time."""
    return manifest.committed_snapshots(_listing(spark, tables))


def newest_committed_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Per queue, the snapshot whose commit happened last."""
    return manifest.newest_committed_snapshot(manifest.committed_snapshots(_listing(spark, tables)))


def uncommitted_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot folders that hold objects but no valid commit marker."""
    listing = _listing(spark, tables)
    return manifest.uncommitted_snapshots(listing, manifest.committed_snapshots(listing))


def list_objects_under_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """The object manifest under each configured queue: each key once, with its latest record."""
    targets = read_table(spark, tables, "publish_targets")
    return manifest.objects_under_prefixes(_listing(spark, tables), manifest.target_prefixes(targets))


def queue_storage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per configured queue: objects, bytes, committed and uncommitted snapshots, newest commit."""
    listing = _listing(spark, tables)
    committed = manifest.committed_snapshots(listing)
    return manifest.queue_storage_report(
        listing, read_table(spark, tables, "publish_targets"), committed,
        manifest.uncommitted_snapshots(listing, committed),
    )


def purge_temporary_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run of deleting every object left under a '/_temporary/' folder."""
    listing = _listing(spark, tables)
    keys = listing.filter(F.col("object_key").contains(manifest.TEMPORARY_PART)).select("object_key")
    return manifest.purge_report(listing, keys)


def purge_stale_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run of the retention rule keeping the newest three committed snapshots per queue."""
    listing = _listing(spark, tables)
    committed = manifest.committed_snapshots(listing)
    return manifest.stale_snapshot_objects(
        listing, committed, manifest.uncommitted_snapshots(listing, committed), keep=3
    )


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feature_rows")


def scan_latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The feature rows of each configured queue's newest committed snapshot."""
    return snapshots.scan_latest_snapshot(
        _features(spark, tables), read_table(spark, tables, "publish_targets"),
        manifest.committed_snapshots(_listing(spark, tables)),
    )


def snapshot_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per target: its newest snapshot checked against the configured key columns."""
    return snapshots.snapshot_key_check(
        _features(spark, tables), read_table(spark, tables, "publish_targets"),
        manifest.committed_snapshots(_listing(spark, tables)),
    )


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Keys each queue's newest snapshot adds, removes or changes against the one before."""
    return snapshots.snapshot_diff(_features(spark, tables), manifest.committed_snapshots(_listing(spark, tables)))


def feature_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per snapshot: size, key coverage and the range of its main features."""
    return snapshots.feature_summary(_features(spark, tables), manifest.committed_snapshots(_listing(spark, tables)))


def feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the main features per snapshot."""
    return snapshots.approx_feature_quantiles(_features(spark, tables))


def collapse_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """One row per snapshot and item key, as a keyed store keeps it."""
    return snapshots.collapse_by_key(_features(spark, tables), ["snapshot_key"])


def sort_by_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature row with its global position in (snapshot, item key) order."""
    keys = [F.col("snapshot_key").asc(), F.col("item_key").asc_nulls_first()]
    return snapshots.sort_by_keys(_features(spark, tables), keys)


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "alias_registry")


def current_registry(spark: SparkSession, tables: str) -> DataFrame:
    """The highest registry version of each alias."""
    return registry.current_registry(_registry(spark, tables))


def resolve_alias(spark: SparkSession, tables: str) -> DataFrame:
    """Per target: the table the next load writes, the standby afterwards and whether it flips."""
    resolved = registry.resolve_alias(read_table(spark, tables, "publish_targets"), _registry(spark, tables))
    return resolved.select("main_alias", "load_table", "standby_after", "flips")


def alias_flip_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per alias: versions, flips, whether it is loaded in place, first and last update."""
    return registry.alias_flip_history(_registry(spark, tables))


# Target shape of a conformed feature row: (name, type, default), in order.
CONFORMED_SHAPE = (
    ("item_key", "bigint", 0),
    ("end_month", "int", 0),
    ("duration_hours", "double", 0.0),
    ("kind_present", "string", "0"),
    ("source_tag", "string", "queue"),
)


def conform_features(spark: SparkSession, tables: str) -> DataFrame:
    """Fit feature rows to the conformed shape: other columns dropped, gaps defaulted."""
    from larkspur.operators.cleaning import conform_to_schema

    return conform_to_schema(_features(spark, tables), CONFORMED_SHAPE)


# SQL stating what the store jobs return (DuckDB dialect); tests compare the jobs with it.
_COMMITTED_CTE = """
committed AS (
  SELECT left(object_key, length(object_key) - 9) AS snapshot_path,
    regexp_extract(left(object_key, length(object_key) - 9), '^(.*)/[^/]*$', 1) AS queue_folder,
    max(modified_at) AS committed_at
  FROM object_listing o
  WHERE ends_with(object_key, '/_SUCCESS')
    AND modified_at = (SELECT max(modified_at) FROM object_listing i WHERE i.object_key = o.object_key)
  GROUP BY object_key
  HAVING bool_or(coalesce(length(etag) > 0, false))
)"""
_LATEST_CTE = """
latest AS (
  SELECT object_key, etag, modified_at, size_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key
      ORDER BY modified_at DESC, etag DESC NULLS LAST, size_bytes DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1
)"""
_UNCOMMITTED_CTE = r"""
foldered AS (
  SELECT *, nullif(regexp_extract(object_key, '^((?:[^/]*/)*?[^/]*\.parquet)/', 1), '') AS snapshot_path
  FROM object_listing
), uncommitted AS (
  SELECT snapshot_path, count(DISTINCT object_key) AS objects, max(modified_at) AS last_modified,
    CASE WHEN bool_or(ends_with(object_key, '/_SUCCESS')) THEN 'empty_etag' ELSE 'missing' END AS marker_state,
    bool_or(contains(object_key, '/_temporary/')) AS in_progress
  FROM foldered WHERE snapshot_path IS NOT NULL
    AND snapshot_path NOT IN (SELECT snapshot_path FROM committed)
  GROUP BY snapshot_path
)"""
_NEWEST_CTE = """
newest AS (
  SELECT queue_folder, arg_max(snapshot_path, (committed_at, snapshot_path)) AS snapshot_path,
    max(committed_at) AS committed_at
  FROM committed GROUP BY queue_folder
), targeted AS (
  SELECT t.*, regexp_replace(t.queue_folder, '/$', '') AS queue, n.snapshot_path
  FROM publish_targets t LEFT JOIN newest n ON n.queue_folder = regexp_replace(t.queue_folder, '/$', '')
)"""

COMMITTED_SNAPSHOTS_SQL = "WITH " + _COMMITTED_CTE + " SELECT * FROM committed"
NEWEST_COMMITTED_SQL = "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + " SELECT * FROM newest"
UNCOMMITTED_SQL = "WITH " + _COMMITTED_CTE + "," + _UNCOMMITTED_CTE + " SELECT * FROM uncommitted"
LIST_OBJECTS_SQL = (
    "WITH " + _LATEST_CTE + """, prefixes AS (
  SELECT DISTINCT regexp_replace(queue_folder, '/$', '') || '/' AS prefix FROM publish_targets)
SELECT p.prefix, l.object_key, l.etag, l.modified_at, l.size_bytes
FROM prefixes p JOIN latest l ON starts_with(l.object_key, p.prefix)"""
)
QUEUE_STORAGE_SQL = (
    "WITH " + _LATEST_CTE + "," + _COMMITTED_CTE + "," + _UNCOMMITTED_CTE + """,
queues AS (SELECT DISTINCT regexp_replace(queue_folder, '/$', '') AS queue_folder FROM publish_targets)
SELECT q.queue_folder,
  (SELECT count(*) FROM latest l WHERE starts_with(l.object_key, q.queue_folder || '/')) AS objects,
  (SELECT coalesce(sum(size_bytes), 0) FROM latest l WHERE starts_with(l.object_key, q.queue_folder || '/'))::BIGINT AS total_bytes,
  (SELECT count(*) FROM committed c WHERE c.queue_folder = q.queue_folder) AS committed,
  (SELECT count(*) FROM uncommitted u
     WHERE regexp_extract(u.snapshot_path, '^(.*)/[^/]*$', 1) = q.queue_folder) AS uncommitted,
  (SELECT max(committed_at) FROM committed c WHERE c.queue_folder = q.queue_folder) AS newest_committed_at
FROM queues q"""
)
PURGE_OBJECTS_SQL = """
SELECT DISTINCT object_key, true AS found FROM object_listing WHERE contains(object_key, '/_temporary/')
"""
PURGE_STALE_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _UNCOMMITTED_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY queue_folder
  ORDER BY committed_at DESC, snapshot_path DESC) AS rk FROM committed),
doomed AS (
  SELECT snapshot_path, 'superseded' AS reason, 0 AS priority FROM ranked WHERE rk > 3
  UNION ALL
  SELECT u.snapshot_path, 'abandoned', 1 FROM uncommitted u
  JOIN (SELECT queue_folder, max(committed_at) AS newest_at FROM committed GROUP BY queue_folder) n
    ON n.queue_folder = regexp_extract(u.snapshot_path, '^(.*)/[^/]*$', 1)
  WHERE u.last_modified < n.newest_at
), keys AS (SELECT DISTINCT object_key FROM object_listing)
SELECT object_key, arg_min(snapshot_path, (priority, snapshot_path)) AS snapshot_path,
  arg_min(reason, (priority, snapshot_path)) AS reason
FROM keys JOIN doomed d ON starts_with(object_key, d.snapshot_path || '/')
GROUP BY object_key"""
)
SCAN_LATEST_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + """
SELECT t.main_alias, f.item_key, f.end_month, f.duration_hours, f.prior_count, f.running_min, f.kind_present
FROM targeted t JOIN feature_rows f ON f.snapshot_key = t.snapshot_path"""
)
SNAPSHOT_DIFF_SQL = (
    "WITH " + _COMMITTED_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY queue_folder
  ORDER BY committed_at DESC, snapshot_path DESC) AS rk FROM committed),
pairs AS (SELECT queue_folder, snapshot_path, CASE WHEN rk = 1 THEN 1 ELSE -1 END AS side FROM ranked
  WHERE rk <= 2 AND queue_folder IN (SELECT queue_folder FROM ranked WHERE rk = 2)),
per_value AS (
  SELECT p.queue_folder, f.item_key, f.end_month, f.duration_hours, f.prior_count, f.running_min, f.kind_present,
    sum(CASE WHEN side = 1 THEN 1 ELSE 0 END) AS n_new, sum(CASE WHEN side = -1 THEN 1 ELSE 0 END) AS n_old
  FROM pairs p JOIN feature_rows f ON f.snapshot_key = p.snapshot_path
  WHERE f.item_key IS NOT NULL GROUP BY ALL),
per_key AS (SELECT queue_folder, item_key, sum(n_new) AS n_new, sum(n_old) AS n_old,
  bool_or(n_new <> n_old) AS differs FROM per_value GROUP BY ALL)
SELECT queue_folder, item_key, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed'
  ELSE 'changed' END AS change
FROM per_key WHERE n_old = 0 OR n_new = 0 OR differs"""
)
FEATURE_SUMMARY_SQL = (
    "WITH " + _COMMITTED_CTE + """
SELECT snapshot_key, snapshot_key IN (SELECT snapshot_path FROM committed) AS committed,
  count(*) AS rows, count(*) - count(item_key) AS null_keys, count(DISTINCT item_key) AS distinct_keys,
  min(duration_hours) AS min_duration, max(duration_hours) AS max_duration,
  avg(duration_hours) AS mean_duration, max(prior_count) AS max_prior_count,
  avg(CASE WHEN kind_present = '1' THEN 1.0 ELSE 0.0 END) AS present_share
FROM feature_rows GROUP BY snapshot_key"""
)
CONFORM_SQL = """
SELECT coalesce(item_key, 0)::BIGINT AS item_key, coalesce(end_month, 0)::INT AS end_month,
  coalesce(duration_hours, 0.0) AS duration_hours, coalesce(kind_present, '0') AS kind_present,
  'queue' AS source_tag FROM feature_rows
"""
_CURRENT_CTE = """
current AS (
  SELECT main_alias, arg_max(working_table_name, version) AS working_table_name,
    arg_max(next_table_name, version) AS next_table_name, max(version) AS version,
    arg_max(updated_at, version) AS updated_at
  FROM alias_registry GROUP BY main_alias
), resolved AS (
  SELECT t.main_alias,
    CASE WHEN c.main_alias IS NULL THEN t.main_alias ELSE c.next_table_name END AS load_table,
    CASE WHEN c.main_alias IS NULL THEN t.main_alias ELSE c.working_table_name END AS standby_after,
    c.version AS current_version
  FROM publish_targets t LEFT JOIN current c USING (main_alias)
)"""
CURRENT_REGISTRY_SQL = "WITH " + _CURRENT_CTE + " SELECT * FROM current"
RESOLVE_ALIAS_SQL = (
    "WITH " + _CURRENT_CTE + """
SELECT main_alias, load_table, standby_after,
  coalesce(load_table IS NOT NULL AND standby_after IS NOT NULL AND load_table <> standby_after, false) AS flips
FROM resolved"""
)
ALIAS_FLIP_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM alias_registry),
marked AS (SELECT *, lag(working_table_name) OVER (PARTITION BY main_alias ORDER BY version) AS prev,
  row_number() OVER (PARTITION BY main_alias ORDER BY version) AS rn FROM v)
SELECT main_alias, count(*) AS versions,
  sum(CASE WHEN rn > 1 AND working_table_name IS DISTINCT FROM prev THEN 1 ELSE 0 END)::BIGINT AS flips,
  bool_and(coalesce(next_table_name = working_table_name, false)) AS in_place,
  min(updated_at) AS first_update, max(updated_at) AS last_update
FROM marked GROUP BY main_alias
"""


def snapshot_size_check(spark: SparkSession, tables: str) -> DataFrame:
    """Flag committed snapshots whose data objects or feature rows are missing."""
    listing = _listing(spark, tables)
    return snapshots.snapshot_size_check(listing, _features(spark, tables), manifest.committed_snapshots(listing))


def serving_table_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Size, key repeats, freshness and role of every serving table."""
    return registry.serving_table_sizes(
        read_table(spark, tables, "serving_rows"),
        read_table(spark, tables, "publish_targets"),
        _registry(spark, tables),
    )


def stale_standby_report(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each alias's standby table holds rows older than the working table's newest load."""
    return registry.stale_standby(
        read_table(spark, tables, "serving_rows"),
        read_table(spark, tables, "publish_targets"),
        _registry(spark, tables),
    )


STALE_STANDBY_SQL = """
WITH cur AS (SELECT main_alias, working_table_name AS w, next_table_name AS n FROM alias_registry
             QUALIFY row_number() OVER (PARTITION BY main_alias ORDER BY version DESC) = 1),
tables AS (SELECT main_alias, coalesce(w, main_alias) AS working_table, CASE WHEN n <> w THEN n END AS standby_table
           FROM (SELECT main_alias FROM publish_targets UNION SELECT main_alias FROM alias_registry) LEFT JOIN cur USING (main_alias)),
timed AS (SELECT *, (SELECT max(loaded_at) FROM serving_rows WHERE table_name = working_table) AS working_loaded_at FROM tables),
counted AS (SELECT *, (SELECT count(*) FROM serving_rows WHERE table_name = standby_table) AS standby_rows,
  (SELECT count(*) FROM serving_rows WHERE table_name = standby_table AND loaded_at < working_loaded_at) AS stale_rows FROM timed)
SELECT *, stale_rows > 0 AS stale FROM counted
"""

SNAPSHOT_SIZE_SQL = (
    "WITH " + _LATEST_CTE + "," + _COMMITTED_CTE + """,
data AS (SELECT * FROM latest WHERE NOT starts_with(regexp_extract(object_key, '([^/]*)$', 1), '.')
  AND NOT starts_with(regexp_extract(object_key, '([^/]*)$', 1), '_')),
sized AS (SELECT c.snapshot_path, c.queue_folder, c.committed_at,
  (SELECT count(*) FROM data d WHERE starts_with(d.object_key, c.snapshot_path || '/')) AS data_objects,
  (SELECT coalesce(sum(size_bytes), 0) FROM data d WHERE starts_with(d.object_key, c.snapshot_path || '/'))::BIGINT AS data_bytes,
  (SELECT count(*) FROM feature_rows f WHERE f.snapshot_key = c.snapshot_path) AS feature_rows
FROM committed c)
SELECT *, data_objects > 0 AND feature_rows > 0 AS ok FROM sized"""
)
SERVING_TABLE_SIZES_SQL = """
WITH cur AS (SELECT main_alias, arg_max(working_table_name, version) AS w, arg_max(next_table_name, version) AS n
             FROM alias_registry GROUP BY main_alias),
live AS (SELECT coalesce(c.w, a.main_alias) AS table_name
         FROM (SELECT main_alias FROM publish_targets UNION SELECT main_alias FROM alias_registry) a
         LEFT JOIN cur c USING (main_alias)),
keys AS (SELECT table_name, item_key, count(*) AS n FROM serving_rows WHERE item_key IS NOT NULL GROUP BY ALL)
SELECT s.table_name, count(*) AS rows,
  coalesce((SELECT count(*) FROM keys k WHERE k.table_name = s.table_name), 0) AS distinct_keys,
  coalesce((SELECT count(*) FROM keys k WHERE k.table_name = s.table_name AND k.n > 1), 0) AS repeated_keys,
  max(loaded_at) AS newest_loaded_at,
  CASE WHEN s.table_name IN (SELECT table_name FROM live) THEN 'working'
    WHEN s.table_name IN (SELECT n FROM cur WHERE n IS NOT NULL) THEN 'standby' ELSE 'unregistered' END AS role
FROM serving_rows s GROUP BY s.table_name
"""


def publish_latency_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per alias: publishes, mean and largest delay from a snapshot's commit to the registry
    version that made it live, and the snapshot behind the newest version."""
    return registry.publish_latency(
        _registry(spark, tables), read_table(spark, tables, "publish_targets"),
        manifest.committed_snapshots(_listing(spark, tables)),
    )


PUBLISH_LATENCY_SQL = (
    "WITH " + _COMMITTED_CTE + """,
versions AS (
  SELECT DISTINCT r.main_alias, r.version, r.updated_at, regexp_replace(t.queue_folder, '/$', '') AS queue
  FROM alias_registry r JOIN publish_targets t USING (main_alias)
),
matched AS (
  SELECT v.main_alias, v.version, v.updated_at,
    (SELECT arg_max(c.snapshot_path, (c.committed_at, c.snapshot_path)) FROM committed c
      WHERE c.queue_folder = v.queue AND c.committed_at <= v.updated_at) AS snap,
    (SELECT max(c.committed_at) FROM committed c
      WHERE c.queue_folder = v.queue AND c.committed_at <= v.updated_at) AS committed_at
  FROM versions v
),
per_alias AS (
  SELECT main_alias, count(*) AS publishes,
    avg(epoch_us(updated_at) - epoch_us(committed_at)) / 1e6 AS mean_latency_seconds,
    max(epoch_us(updated_at) - epoch_us(committed_at)) / 1e6 AS max_latency_seconds,
    arg_max(snap, version) AS last_snapshot_path
  FROM matched WHERE snap IS NOT NULL GROUP BY main_alias
)
SELECT t.main_alias, coalesce(p.publishes, 0) AS publishes, p.mean_latency_seconds, p.max_latency_seconds,
  p.last_snapshot_path
FROM publish_targets t LEFT JOIN per_alias p USING (main_alias)"""
)
_KEY_TEXT = """list_transform(list_filter(t.key_columns, lambda k: list_contains(['item_key', 'end_month',
    'duration_hours', 'prior_count', 'running_min', 'kind_present'], k)), lambda k:
    CASE k WHEN 'item_key' THEN f.item_key::VARCHAR WHEN 'end_month' THEN f.end_month::VARCHAR
      WHEN 'duration_hours' THEN f.duration_hours::VARCHAR WHEN 'prior_count' THEN f.prior_count::VARCHAR
      WHEN 'running_min' THEN f.running_min::VARCHAR ELSE f.kind_present END)"""
SNAPSHOT_KEY_CHECK_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _NEWEST_CTE + f""",
tupled AS (
  SELECT t.main_alias, {_KEY_TEXT} AS kt
  FROM targeted t JOIN feature_rows f ON f.snapshot_key = t.snapshot_path
),
per_key AS (
  SELECT main_alias, kt, count(*) AS n, list_contains(list_transform(kt, lambda x: x IS NULL), true) AS has_null
  FROM tupled GROUP BY ALL
),
per_alias AS (
  SELECT main_alias, sum(n) AS rows, sum(CASE WHEN has_null THEN n ELSE 0 END) AS null_keys,
    count(*) FILTER (WHERE NOT has_null AND n > 1) AS duplicate_keys
  FROM per_key GROUP BY main_alias
)
SELECT t.main_alias, t.snapshot_path, coalesce(p.rows, 0)::BIGINT AS rows,
  list_filter(t.key_columns, lambda k: NOT list_contains(['item_key', 'end_month', 'duration_hours',
    'prior_count', 'running_min', 'kind_present'], k)) AS missing_keys,
  coalesce(p.null_keys, 0)::BIGINT AS null_keys, coalesce(p.duplicate_keys, 0)::BIGINT AS duplicate_keys,
  len(list_filter(t.key_columns, lambda k: NOT list_contains(['item_key', 'end_month', 'duration_hours',
    'prior_count', 'running_min', 'kind_present'], k))) = 0 AS ok
FROM targeted t LEFT JOIN per_alias p USING (main_alias)
WHERE t.snapshot_path IS NOT NULL"""
)
