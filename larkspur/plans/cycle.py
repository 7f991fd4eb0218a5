"""One hourly cycle: refresh the source cache, prepare features from it, publish what was written."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import workspace
from larkspur.operators import registry
from larkspur.operators.manifest import committed_snapshots, newest_committed_snapshot, queue_of_target
from larkspur.plans import publish
from larkspur.plans.features import clean_source, run_prepare, write_source_cache
from larkspur.plans.publish_jobs import PublishInputs
from larkspur.schemas import FEATURE_COLUMNS
from larkspur.sinks.serving import RegistryStore, ServingStore
from larkspur.sources import read_source_records
from larkspur.sources.object_store import list_objects, marker_listing, read_snapshots


def publish_queue(
    spark: SparkSession, store_root: str, targets: DataFrame, alias: str, run_time: datetime,
    store: ServingStore, versions: RegistryStore,
) -> DataFrame:
    """Publish the newest committed snapshot found in the alias's queue under ``store_root``,
    with its rows read from its own folder; returns the report row. Folders without a commit
    marker are ignored, and without any committed snapshot it fails before any change."""
    queue = targets.filter(F.col("main_alias") == alias).select(queue_of_target(F.col("queue_folder"))).first()[0]
    listing = marker_listing(list_objects(spark, store_root, [queue])).checkpoint()
    newest = newest_committed_snapshot(committed_snapshots(listing)).filter(F.col("queue_folder") == queue)
    rows = read_snapshots(spark, store_root, [r.snapshot_path for r in newest.collect()])
    return publish.publish_alias(spark, store, versions, listing, rows, targets, alias, run_time)


def first_loadable(inputs: PublishInputs) -> tuple[str, str]:
    """The first alias keyed on ``item_key`` alone that has a table to load, and its queue."""
    single = inputs.targets.filter(F.col("key_columns") == F.array(F.lit("item_key")))
    alias = registry.resolve_alias(single, inputs.registry).filter("load_table IS NOT NULL").agg(F.min("main_alias")).first()[0]
    if alias is None:
        raise ValueError("no alias keyed on item_key has a table to load")
    return alias, single.filter(F.col("main_alias") == alias).select(queue_of_target(F.col("queue_folder"))).first()[0]


def refresh_and_publish(
    spark: SparkSession, source: DataFrame, folder: str, targets: DataFrame, alias: str, queue: str, run_time: datetime,
    store: ServingStore, versions: RegistryStore,
) -> str:
    """Replace the source cache in ``folder``, prepare a snapshot from it into ``queue`` and publish the
    queue's newest; returns the path of the new snapshot."""
    cache = write_source_cache(clean_source(source), f"{folder}/source_cache.parquet")
    snapshot = run_prepare(spark, cache, f"{folder}/store/{queue}", run_time)
    publish_queue(spark, f"{folder}/store", targets, alias, run_time, store, versions)
    return snapshot


def run_hourly_cycle(spark: SparkSession, tables: str, run_time: datetime | None = None) -> DataFrame:
    """Run the whole cycle for the first alias keyed on ``item_key`` alone that has a table to
    load; returns the rows its readers see afterwards. If preparing fails, nothing is published."""
    run_time = run_time or datetime.now(timezone.utc).replace(microsecond=0)
    inputs, folder = PublishInputs(spark, tables), workspace.new_run_folder(spark, "cycle")
    alias, queue = first_loadable(inputs)
    store, versions = inputs.stores("cycle-serving")
    source = read_source_records(spark, tables)
    refresh_and_publish(spark, source, folder, inputs.targets, alias, queue, run_time, store, versions)
    seen = publish.read_through_alias(store, inputs.targets, versions)
    return seen.filter(F.col("main_alias") == alias).select(*FEATURE_COLUMNS)
