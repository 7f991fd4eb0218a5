"""Jobs over the features of all committed snapshots, in the order of their commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators import manifest, timeline
from larkspur.plans.store_jobs import _COMMITTED_CTE
from larkspur.sources import read_table


def _committed(spark: SparkSession, tables: str) -> DataFrame:
    return manifest.committed_snapshots(read_table(spark, tables, "object_listing"))


def features_known_at_event(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw record with the features of its item that were committed when it started, so that
    a past decision is judged by what was known then."""
    events = read_table(spark, tables, "source_records").select("rec_id", "item_key", "started_at")
    return timeline.known_at(events, read_table(spark, tables, "feature_rows"), _committed(spark, tables))


def feature_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each queue's snapshots condensed into the periods in which a key's features stayed the same;
    with them, old snapshots can go without losing what they said."""
    return timeline.state_periods(read_table(spark, tables, "feature_rows"), _committed(spark, tables))


def snapshot_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feature's distribution moved from one committed snapshot to the next, to find
    the run in which the data or the job changed."""
    return timeline.drift(read_table(spark, tables, "feature_rows"), _committed(spark, tables))


# SQL stating what these jobs return (DuckDB dialect).
_VERSIONS_CTE = """
versions AS (
  SELECT c.queue_folder, c.snapshot_path, c.committed_at, f.item_key,
    max({'end_month': f.end_month, 'duration_hours': f.duration_hours, 'prior_count': f.prior_count,
      'running_min': f.running_min, 'kind_present': f.kind_present}) AS state
  FROM committed c JOIN feature_rows f ON f.snapshot_key = c.snapshot_path
  WHERE f.item_key IS NOT NULL GROUP BY ALL
)"""
FEATURES_KNOWN_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _VERSIONS_CTE + """,
events AS (SELECT rec_id, item_key, started_at, row_number() OVER () AS place FROM source_records),
known AS (
  SELECT e.place, max({'committed_at': v.committed_at, 'snapshot_path': v.snapshot_path, 'state': v.state}) AS seen
  FROM events e JOIN versions v ON v.item_key = e.item_key AND v.committed_at <= e.started_at GROUP BY e.place
)
SELECT e.rec_id, e.item_key, e.started_at, k.seen.snapshot_path, k.seen.committed_at, k.seen.state.end_month,
  k.seen.state.duration_hours, k.seen.state.prior_count, k.seen.state.running_min, k.seen.state.kind_present
FROM events e LEFT JOIN known k USING (place)"""
)
FEATURE_HISTORY_SQL = (
    "WITH " + _COMMITTED_CTE + "," + _VERSIONS_CTE + """,
numbered AS (
  SELECT snapshot_path, row_number() OVER o AS place, lead(committed_at) OVER o AS next_at
  FROM committed WINDOW o AS (PARTITION BY queue_folder ORDER BY committed_at, snapshot_path)
), marked AS (
  SELECT v.*, n.place, n.next_at,
    CASE WHEN lag(n.place) OVER k = n.place - 1 AND lag(v.state) OVER k = v.state THEN 0 ELSE 1 END AS begins
  FROM versions v JOIN numbered n USING (snapshot_path)
  WINDOW k AS (PARTITION BY v.queue_folder, v.item_key ORDER BY n.place)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY queue_folder, item_key ORDER BY place) AS run FROM marked
)
SELECT queue_folder, item_key, min(state).end_month, min(state).duration_hours, min(state).prior_count,
  min(state).running_min, min(state).kind_present, arg_min(snapshot_path, place) AS first_snapshot,
  min(committed_at) AS valid_from,
  CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS valid_to, count(*) AS snapshots
FROM runs GROUP BY queue_folder, item_key, run"""
)
SNAPSHOT_DRIFT_SQL = (
    "WITH " + _COMMITTED_CTE + """,
sized AS (SELECT snapshot_key AS snapshot_path, count(*) AS n FROM feature_rows GROUP BY ALL),
pairs AS (
  SELECT queue_folder, snapshot_path, n, lag(snapshot_path) OVER o AS previous_path, lag(n) OVER o AS previous_n
  FROM committed JOIN sized USING (snapshot_path)
  WINDOW o AS (PARTITION BY queue_folder ORDER BY committed_at, snapshot_path)
), long AS (
  SELECT snapshot_key, unnest(['end_month', 'duration_hours', 'prior_count', 'running_min', 'kind_present']) AS feature,
    unnest([{'number': end_month::DOUBLE, 'text': NULL}, {'number': duration_hours, 'text': NULL},
      {'number': prior_count::DOUBLE, 'text': NULL}, {'number': running_min, 'text': NULL},
      {'number': NULL, 'text': kind_present}]) AS value
  FROM feature_rows
), weighed AS (
  SELECT p.snapshot_path, l.feature, l.value,
    sum(CASE WHEN l.snapshot_key = p.snapshot_path THEN 1 ELSE 0 END) AS a,
    sum(CASE WHEN l.snapshot_key = p.previous_path THEN 1 ELSE 0 END) AS b
  FROM pairs p JOIN long l ON l.snapshot_key IN (p.snapshot_path, p.previous_path)
  WHERE p.previous_path IS NOT NULL GROUP BY ALL
), summed AS (
  SELECT snapshot_path, feature, sum(a) OVER v AS a, sum(b) OVER v AS b FROM weighed
  WINDOW v AS (PARTITION BY snapshot_path, feature ORDER BY value)
)
SELECT p.queue_folder, p.snapshot_path, p.previous_path, s.feature, max(abs(s.a / p.n - s.b / p.previous_n)) AS distance
FROM summed s JOIN pairs p USING (snapshot_path) GROUP BY ALL"""
)
