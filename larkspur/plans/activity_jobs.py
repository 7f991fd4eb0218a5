"""Jobs over what users did lately and what was done with each item."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import schemas, workspace
from larkspur.operators import activity
from larkspur.operators.manifest import committed_snapshots, newest_committed_snapshot
from larkspur.operators.registry import flip_rows, live_tables, resolve_alias
from larkspur.plans.feature_jobs import _CLEAN_CTE
from larkspur.plans.features import clean_source
from larkspur.sinks.serving import RegistryStore
from larkspur.sinks.snapshots import write_snapshot
from larkspur.sources import read_source_records
from larkspur.sources.object_store import list_objects, marker_listing


def recent_activity_features(spark: SparkSession, tables: str) -> DataFrame:
    """How active each record's user was in the day and the week before it, for decisions that need
    recent behaviour, not lifetime counts."""
    return activity.recent_activity(clean_source(read_source_records(spark, tables)))


class ItemProfileStore:
    """Item profiles and their readers' alias under ``root``: snapshots in ``queue/<alias>``, two tables
    that take turns, and the registry that says which of them readers use."""

    def __init__(self, spark: SparkSession, root: str, alias: str = "item_profiles"):
        self.spark, self.root, self.alias = spark, root.rstrip("/"), alias
        self.queue = f"queue/{alias}"
        self.versions = RegistryStore(spark, f"{self.root}/registry")
        self.target = spark.createDataFrame([(alias,)], "main_alias string")

    def create(self) -> "ItemProfileStore":
        """Start with an empty table for readers."""
        blue, green = f"{self.alias}_blue", f"{self.alias}_green"
        self.spark.createDataFrame([], schemas.ITEM_PROFILES).write.parquet(self._folder(blue))
        start = datetime(1970, 1, 1, tzinfo=timezone.utc)
        self.versions.create(self.spark.createDataFrame([(self.alias, blue, green, 1, start)], schemas.ALIAS_REGISTRY))
        return self

    def _folder(self, table: str) -> str:
        return f"{self.root}/serving/{table}"

    def publish(self, profiles: DataFrame, run_time: datetime) -> None:
        """Commit ``profiles`` as the snapshot of ``run_time``, load the queue's newest committed snapshot
        into the table that readers do not use, then swap. Whatever fails before the swap leaves readers
        with the profiles they have; a run that has swapped is finished, and repeating it changes nothing."""
        if not self.versions.read().filter(F.col("updated_at") == F.lit(run_time).cast("timestamp")).isEmpty():
            return
        write_snapshot(profiles, f"{self.root}/{self.queue}", run_time, schemas.ITEM_PROFILES.fieldNames())
        self.publish_newest(run_time)

    def publish_newest(self, run_time: datetime) -> None:
        """Load and swap in the newest snapshot that has a commit marker."""
        listing = marker_listing(list_objects(self.spark, self.root, [self.queue]))
        newest = newest_committed_snapshot(committed_snapshots(listing)).first()
        if newest is None:
            raise ValueError(f"{self.queue} has no committed snapshot")
        resolved = resolve_alias(self.target, self.versions.read()).checkpoint(eager=True)
        rows = self.spark.read.schema(schemas.ITEM_PROFILES).parquet(f"{self.root}/{newest.snapshot_path}")
        # Sorted by key, so that a lookup reads few row groups.
        loaded = rows.repartitionByRange("item_key").sortWithinPartitions("item_key")
        loaded.write.mode("overwrite").parquet(self._folder(resolved.first().load_table))
        self.versions.append(flip_rows(resolved, run_time))

    def read(self) -> DataFrame:
        """The profiles that readers see."""
        table = live_tables(self.target, self.versions.read()).first().table_name
        return self.spark.read.schema(schemas.ITEM_PROFILES).parquet(self._folder(table))


def publish_item_profiles(spark: SparkSession, tables: str, run_time: datetime | None = None) -> DataFrame:
    """Sum up all activity of each item, commit the result as a snapshot and publish it; returns what
    readers see."""
    run_time = run_time or datetime.now(timezone.utc).replace(microsecond=0)
    store = ItemProfileStore(spark, workspace.new_run_folder(spark, "item-profiles")).create()
    store.publish(activity.item_profiles(clean_source(read_source_records(spark, tables))), run_time)
    return store.read()


# SQL stating what these jobs return (DuckDB dialect).
RECENT_ACTIVITY_SQL = (
    "WITH " + _CLEAN_CTE.format(source="source_records") + """,
events AS (
  SELECT row_number() OVER () AS place, rec_id, user_id, item_key, started_at
  FROM clean WHERE user_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT e.rec_id, e.user_id, e.started_at,
  count(h.place) FILTER (h.started_at >= e.started_at - INTERVAL 24 HOUR) AS records_1d,
  count(h.place) FILTER (h.started_at >= e.started_at - INTERVAL 168 HOUR) AS records_7d,
  count(DISTINCT h.item_key) FILTER (h.started_at >= e.started_at - INTERVAL 168 HOUR) AS items_7d,
  max(h.started_at) AS previous_started_at
FROM events e LEFT JOIN events h ON h.user_id = e.user_id AND h.started_at < e.started_at
GROUP BY e.place, e.rec_id, e.user_id, e.started_at"""
)
ITEM_PROFILES_SQL = (
    "WITH " + _CLEAN_CTE.format(source="source_records") + """
SELECT item_key, count(*) AS records, count(DISTINCT user_id) AS users,
  median(amount) FILTER (NOT isnan(amount)) AS median_amount, max(started_at) AS last_started_at
FROM clean WHERE item_key IS NOT NULL GROUP BY item_key"""
)
