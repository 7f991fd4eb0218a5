"""Jobs of the hourly feature run and its building blocks, over a folder of tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import workspace
from larkspur.operators.history import with_history
from larkspur.plans.features import (
    clean_source,
    feature_frame,
    labelled_cohort,
    read_snapshot,
    run_prepare,
    write_source_cache,
)
from larkspur.schemas import FEATURE_COLUMNS
from larkspur.sinks.snapshots import write_snapshot
from larkspur.sources import read_source_records

# Default backfill: 00:30 UTC of every day of the source's four weeks.
BACKFILL_FIRST_DAY = date(2025, 3, 3)
BACKFILL_DAYS = 28
BACKFILL_TIME = time(0, 30)
# Snapshot folders written at the same time by a backfill.
SNAPSHOT_WRITERS = 8


def refresh_source_cache(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw source and store it as the cache feature runs read; returns the cache."""
    cache = f"{workspace.new_run_folder(spark, 'cache')}/source_cache.parquet"
    return write_source_cache(clean_source(read_source_records(spark, tables)), cache)


def cohort(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned source restricted to allowed segments with a record id, labelled by kind."""
    return labelled_cohort(clean_source(read_source_records(spark, tables)))


def prepare_features(spark: SparkSession, tables: str, run_time: datetime | None = None) -> DataFrame:
    """Run the feature job into a fresh queue folder and read back the committed snapshot."""
    queue = f"{workspace.new_run_folder(spark, 'prepare')}/feature-queue"
    path = run_prepare(spark, read_source_records(spark, tables), queue, run_time)
    return read_snapshot(spark, path)


def prior_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, in amount order, the number of earlier rows that carry an item key."""
    src = read_source_records(spark, tables).select("rec_id", "user_id", "item_key", "amount", "ingested_at")
    history = with_history(src, extra_tie_breakers=("item_key",))
    return history.select("rec_id", "user_id", "item_key", "amount", "ingested_at", "prior_count")


def running_minimums(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, in amount order, the lowest amount so far (0.0 while all are NULL)."""
    src = read_source_records(spark, tables).select("rec_id", "user_id", "item_key", "amount", "ingested_at")
    return with_history(src).select("rec_id", "user_id", "amount", "running_min")


def default_backfill_times() -> list[datetime]:
    """00:30 UTC of every day of the four source weeks."""
    first = datetime.combine(BACKFILL_FIRST_DAY, BACKFILL_TIME, tzinfo=timezone.utc)
    return [first + timedelta(days=i) for i in range(BACKFILL_DAYS)]


def backfill_frame(raw: DataFrame, run_times: list[datetime]) -> DataFrame:
    """Features of every run time at once: each cohort row joins the runs it had arrived by,
    and the per-user history is computed per (run, user). One plan for all runs, split like
    the hourly job, instead of one job per run. The row filters do not depend on the run, so
    they apply before the rows are repeated per run."""
    runs = F.array(*[F.lit(t).cast("timestamp") for t in run_times])
    cohort_rows = labelled_cohort(clean_source(raw))
    visible = cohort_rows.withColumn("run_time", F.explode(F.filter(runs, lambda t: F.col("ingested_at") <= t)))
    keyed = visible.withColumn("run_key", F.unix_micros("run_time"))
    return feature_frame(keyed, keep=("run_time",), entity_cols=("run_key", "user_id"))


def write_backfill(
    spark: SparkSession, raw: DataFrame, folder: str, run_times: list[datetime]
) -> tuple[DataFrame, list[str]]:
    """Compute every run's features in one job into a staging table partitioned by run, then
    write each run's committed snapshot folder under ``<folder>/feature-queue`` from its
    partition alone. Returns the staged rows (``run_time`` plus features) and the folders."""
    queue = f"{folder}/feature-queue"
    staged = f"{folder}/stage"
    all_runs = backfill_frame(raw, run_times).withColumn("run_key", F.unix_micros("run_time")).drop("run_time")
    all_runs.write.mode("overwrite").partitionBy("run_key").parquet(staged)
    # Declared schema: partition values are not left to type inference.
    stage = spark.read.schema(all_runs.schema).option("basePath", staged).parquet(staged)
    stage = stage.withColumn("run_time", F.timestamp_micros("run_key"))

    def write_run(t: datetime) -> str:
        return write_snapshot(stage.filter(F.col("run_key") == int(t.timestamp() * 1_000_000)), queue, t)

    # The per-run writes are independent jobs over disjoint partitions; submit them together.
    with ThreadPoolExecutor(max_workers=SNAPSHOT_WRITERS) as pool:
        paths = list(pool.map(write_run, run_times))
    return stage.select("run_time", *FEATURE_COLUMNS), paths


def backfill_snapshots(spark: SparkSession, tables: str, run_times: list[datetime] | None = None) -> DataFrame:
    """Rebuild past snapshots, one committed folder per run time, each seeing only rows that
    had arrived by then. Returns ``run_time`` plus the features of every run."""
    folder = workspace.new_run_folder(spark, "backfill")
    rows, _ = write_backfill(spark, read_source_records(spark, tables), folder, run_times or default_backfill_times())
    return rows


# SQL stating what the feature jobs return (DuckDB dialect); tests compare the jobs with it.
_CLEAN_CTE = """
clean AS (
  SELECT * EXCLUDE (props), CASE WHEN amount IS NOT NULL AND amount <> 0 THEN 1 ELSE 0 END AS field_exists_1
  FROM {source}
  WHERE tags IS NOT NULL AND NOT list_contains(tags, 'blocked') AND len(tags) = list_count(tags) AND deleted = 0
), cohort AS (
  SELECT *, CASE WHEN kind IN ('click', 'view') THEN 'browse' WHEN kind = 'error' THEN 'failure'
    ELSE 'none' END AS "group"
  FROM clean WHERE segment IN ('A', 'B', 'C') AND rec_id IS NOT NULL
)"""
_ORDER = (
    "amount ASC NULLS FIRST, rec_id ASC NULLS FIRST, ingested_at ASC NULLS FIRST, item_key ASC NULLS FIRST, "
    "started_at ASC NULLS FIRST, ended_at ASC NULLS FIRST, kind ASC NULLS FIRST, score_text ASC NULLS FIRST"
)
_NUMBER_TEXT = r"regexp_replace(score_text, '^\s+|\s+$', '', 'g')"
_FEATURES_SELECT = rf"""
SELECT {{extra}} item_key, coalesce(month(ended_at AT TIME ZONE 'UTC'), 0)::INT AS end_month,
  coalesce((floor(epoch(ended_at)) - floor(epoch(started_at))) / 3600.0, 0.0) AS duration_hours,
  (count(item_key) OVER (PARTITION BY {{part}} user_id ORDER BY {_ORDER}
     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT AS prior_count,
  coalesce(min(amount) OVER (PARTITION BY {{part}} user_id ORDER BY {_ORDER}
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS running_min,
  CASE WHEN length(kind) > 0 THEN '1' ELSE '0' END AS kind_present,
  score_text = 'priority' OR (kind IS NOT NULL AND kind <> 'error'
    AND regexp_full_match({_NUMBER_TEXT}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST({_NUMBER_TEXT} AS DOUBLE) > 100.0) AS keep
FROM cohort"""

REFRESH_SOURCE_CACHE_SQL = "WITH " + _CLEAN_CTE.format(source="source_records") + " SELECT * FROM clean"
LABELLED_COHORT_SQL = "WITH " + _CLEAN_CTE.format(source="source_records") + " SELECT * FROM cohort"
PREPARE_FEATURES_SQL = (
    "WITH " + _CLEAN_CTE.format(source="source_records")
    + ", f AS (" + _FEATURES_SELECT.format(extra="", part="") + ")"
    + " SELECT * EXCLUDE (keep) FROM f WHERE keep"
)
PRIOR_COUNT_SQL = """
SELECT rec_id, user_id, item_key, amount, ingested_at,
  (count(item_key) OVER (PARTITION BY user_id ORDER BY amount ASC NULLS FIRST, rec_id ASC NULLS FIRST,
   ingested_at ASC NULLS FIRST, item_key ASC NULLS FIRST
   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT AS prior_count
FROM source_records
"""
RUNNING_MIN_SQL = """
SELECT rec_id, user_id, amount, coalesce(min(amount) OVER (PARTITION BY user_id ORDER BY amount ASC NULLS FIRST
   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS running_min
FROM source_records
"""
BACKFILL_SQL = (
    "WITH runs AS (SELECT (TIMESTAMPTZ '2025-03-03 00:30:00+00' + INTERVAL (i) DAY) AS run_time "
    "FROM range(28) t(i)), visible AS (SELECT s.*, r.run_time FROM source_records s JOIN runs r "
    "ON s.ingested_at <= r.run_time), "
    + _CLEAN_CTE.format(source="visible")
    + ", f AS (" + _FEATURES_SELECT.format(extra="run_time,", part="run_time,") + ")"
    + " SELECT * EXCLUDE (keep) FROM f WHERE keep"
)
