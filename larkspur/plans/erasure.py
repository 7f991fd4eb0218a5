"""Erasing users: from the raw source, the cache, the features and what readers see."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import schemas, workspace
from larkspur.operators.quality import hot_users
from larkspur.operators.registry import current_registry, live_tables
from larkspur.plans.cycle import first_loadable, refresh_and_publish
from larkspur.plans.feature_jobs import _CLEAN_CTE, _FEATURES_SELECT
from larkspur.plans.features import read_snapshot
from larkspur.plans.publish_jobs import PublishInputs
from larkspur.plans.source_jobs import HOT_USERS_SQL
from larkspur.sinks.serving import RegistryStore, ServingStore
from larkspur.sources import read_source_records
from larkspur.sources.object_store import list_objects


def without_users(raw: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``raw`` whose ``user_id`` is not in ``users``; rows without a user stay."""
    return raw.join(users.select("user_id"), "user_id", "left_anti").select(*raw.columns)


def erase(
    spark: SparkSession, raw: DataFrame, users: DataFrame, folder: str, targets: DataFrame, alias: str, queue: str,
    run_time: datetime, store: ServingStore, versions: RegistryStore,
) -> tuple[str, DataFrame]:
    """Write ``raw`` anew without ``users``, run a whole cycle over what is left and empty the table that
    readers of ``alias`` have left.

    Returns the path of the new snapshot, and the objects of the queue's older ones (``object_key``), which
    still hold the users and are now to be deleted with the store's own tool; the list is also written to
    ``<folder>/to_delete``. If the cycle fails, readers keep the table they have and no list is written.
    Other aliases' tables and queues are not touched."""
    kept = f"{folder}/source_records.parquet"
    without_users(raw, users).write.mode("overwrite").parquet(kept)
    source = spark.read.schema(schemas.SOURCE_RECORDS).parquet(kept)
    snapshot = refresh_and_publish(spark, source, folder, targets, alias, queue, run_time, store, versions)

    # Readers may have left it for the other table, unless the alias is loaded in place. A table that
    # any alias reads is never emptied.
    left = current_registry(versions.read()).filter(F.col("main_alias") == alias).select(F.col("next_table_name").alias("table_name"))
    unread = left.filter("table_name IS NOT NULL").join(live_tables(targets, versions.read()), "table_name", "left_anti")
    for row in unread.collect():  # one row at most
        store.truncate(row.table_name)

    newest = f"{queue}/{snapshot.rpartition('/')[2]}/"
    older = list_objects(spark, f"{folder}/store", [queue]).filter(~F.col("object_key").startswith(newest))
    older.select("object_key").write.mode("overwrite").parquet(f"{folder}/to_delete")
    return snapshot, spark.read.schema("object_key string").parquet(f"{folder}/to_delete")


def erase_users(spark: SparkSession, tables: str, run_time: datetime | None = None) -> DataFrame:
    """Erase the users with the most rows, whom the features of all others must not depend on; returns the
    features committed and published without them."""
    run_time = run_time or datetime.now(timezone.utc).replace(microsecond=0)
    inputs, folder = PublishInputs(spark, tables), workspace.new_run_folder(spark, "erase")
    alias, queue = first_loadable(inputs)
    store, versions = inputs.stores("erase-serving")
    raw = read_source_records(spark, tables)
    snapshot, _ = erase(spark, raw, hot_users(raw), folder, inputs.targets, alias, queue, run_time, store, versions)
    return read_snapshot(spark, snapshot)


# SQL stating the remaining features (DuckDB dialect).
ERASE_USERS_SQL = (
    "WITH remaining AS (SELECT * FROM source_records WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM ("
    + HOT_USERS_SQL + "))), " + _CLEAN_CTE.format(source="remaining")
    + ", f AS (" + _FEATURES_SELECT.format(extra="", part="") + ") SELECT * EXCLUDE (keep) FROM f WHERE keep"
)
