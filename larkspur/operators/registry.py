"""The alias registry: an append-only table of versions of each alias's pointer.

Each version names the table readers use (``working_table_name``) and the standby table the
next load writes (``next_table_name``); the highest version of an alias is its current state.
A flip appends a version, so readers resolving an alias see the old or the new version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.schemas import REGISTRY_COLUMNS


def current_registry(registry: DataFrame) -> DataFrame:
    """The highest version of each alias (rows equal in alias and version are copies)."""
    best = F.max(F.struct("version", "working_table_name", "next_table_name", "updated_at")).alias("c")
    return registry.groupBy("main_alias").agg(best).select(
        "main_alias", "c.working_table_name", "c.next_table_name", "c.version", "c.updated_at"
    )


def resolve_alias(targets: DataFrame, registry: DataFrame) -> DataFrame:
    """Per target alias: ``load_table`` (the standby, which the next load writes),
    ``standby_after`` (the current working table), ``flips`` and the current ``version``.

    Without a registry row both tables are the alias itself, loaded in place. A NULL
    ``next_table_name`` gives a NULL ``load_table``.
    """
    current = current_registry(registry).withColumn("has_row", F.lit(True))
    joined = targets.select("main_alias").join(current, "main_alias", "left")
    has_row = F.coalesce(F.col("has_row"), F.lit(False))
    load_table = F.when(has_row, F.col("next_table_name")).otherwise(F.col("main_alias"))
    standby = F.when(has_row, F.col("working_table_name")).otherwise(F.col("main_alias"))
    return joined.select(
        "main_alias",
        load_table.alias("load_table"),
        standby.alias("standby_after"),
        F.coalesce(
            load_table.isNotNull() & standby.isNotNull() & (load_table != standby), F.lit(False)
        ).alias("flips"),
        F.col("version").alias("current_version"),
    )


def flip_rows(resolved: DataFrame, run_time: datetime) -> DataFrame:
    """New registry versions swapping working and standby, for the aliases that flip."""
    return resolved.filter("flips").select(
        "main_alias",
        F.col("load_table").alias("working_table_name"),
        F.col("standby_after").alias("next_table_name"),
        (F.coalesce(F.col("current_version"), F.lit(0)) + 1).cast("long").alias("version"),
        F.lit(run_time).cast("timestamp").alias("updated_at"),
    )


def alias_flip_history(registry: DataFrame) -> DataFrame:
    """Per alias: versions, flips (versions whose working table differs from the previous
    version's), whether every version is in place, and the first and last update."""
    versions = registry.select(*REGISTRY_COLUMNS).dropDuplicates(["main_alias", "version"])
    previous = F.lag("working_table_name").over(Window.partitionBy("main_alias").orderBy("version"))
    first_version = F.row_number().over(Window.partitionBy("main_alias").orderBy("version")) == 1
    marked = versions.select(
        "main_alias",
        "updated_at",
        F.when(first_version, F.lit(0))
        .when(~F.col("working_table_name").eqNullSafe(previous), F.lit(1))
        .otherwise(F.lit(0))
        .alias("flip"),
        F.coalesce(F.col("next_table_name") == F.col("working_table_name"), F.lit(False)).alias("same"),
    )
    return marked.groupBy("main_alias").agg(
        F.count("*").alias("versions"),
        F.sum("flip").cast("long").alias("flips"),
        F.bool_and("same").alias("in_place"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )


def live_tables(targets: DataFrame, registry: DataFrame) -> DataFrame:
    """``main_alias, table_name``: the table readers see behind every known alias (configured
    or registered), or the alias itself when it has no registry row."""
    aliases = targets.select("main_alias").unionByName(registry.select("main_alias")).distinct()
    current = current_registry(registry).select("main_alias", "working_table_name", F.lit(True).alias("has_row"))
    joined = aliases.join(current, "main_alias", "left")
    table = F.when(F.col("has_row"), F.col("working_table_name")).otherwise(F.col("main_alias"))
    return joined.select("main_alias", table.alias("table_name"))


def serving_table_sizes(serving_rows: DataFrame, targets: DataFrame, registry: DataFrame) -> DataFrame:
    """Per serving table: rows, distinct and repeated keys, newest load time and its role:
    'working' (readers see it), 'standby' (the next load writes it) or 'unregistered'."""
    per_key = (
        serving_rows.filter(F.col("item_key").isNotNull())
        .groupBy("table_name", "item_key")
        .agg(F.count("*").alias("n"))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("distinct_keys"),
            F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeated_keys"),
        )
    )
    sizes = serving_rows.groupBy("table_name").agg(
        F.count("*").alias("rows"), F.max("loaded_at").alias("newest_loaded_at")
    )
    working = live_tables(targets, registry).select("table_name", F.lit(1).alias("w")).distinct()
    standby = (
        current_registry(registry)
        .select(F.col("next_table_name").alias("table_name"), F.lit(1).alias("s"))
        .filter(F.col("table_name").isNotNull())
        .distinct()
    )
    role = (
        F.when(F.col("w").isNotNull(), F.lit("working"))
        .when(F.col("s").isNotNull(), F.lit("standby"))
        .otherwise(F.lit("unregistered"))
    )
    joined = (
        sizes.join(per_key, "table_name", "left")
        .join(working, "table_name", "left")
        .join(standby, "table_name", "left")
    )
    return joined.select(
        "table_name",
        "rows",
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        "newest_loaded_at",
        role.alias("role"),
    )


def stale_standby(serving_rows: DataFrame, targets: DataFrame, registry: DataFrame) -> DataFrame:
    """Per alias, configured or registered: its tables, the working one's newest load, and how
    many rows of the standby are older than that. Old rows in a standby that should have been
    reloaded point to a load that failed after a flip."""
    current = current_registry(registry).select(
        "main_alias",
        "working_table_name",
        F.when(F.col("next_table_name") != F.col("working_table_name"), F.col("next_table_name")).alias("standby_table"),
    )
    aliases = targets.select("main_alias").union(registry.select("main_alias")).distinct()
    tables = aliases.join(current, "main_alias", "left").select(
        "main_alias", F.coalesce("working_table_name", "main_alias").alias("working_table"), "standby_table"
    )
    # Load times per table are few: a load stamps all its rows alike.
    loads = serving_rows.groupBy("table_name", "loaded_at").agg(F.count("*").alias("n"))
    newest = loads.groupBy("table_name").agg(F.max("loaded_at").alias("working_loaded_at"))
    joined = tables.join(newest, tables["working_table"] == newest["table_name"], "left").drop("table_name")
    rows = joined.join(loads, joined["standby_table"] == loads["table_name"], "left")
    older = F.when(F.col("loaded_at") < F.col("working_loaded_at"), F.col("n")).otherwise(0)
    report = rows.groupBy("main_alias", "working_table", "standby_table", "working_loaded_at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("standby_rows"), F.sum(older).alias("stale_rows")
    )
    return report.withColumn("stale", F.col("stale_rows") > 0)


def publish_latency(registry: DataFrame, targets: DataFrame, committed: DataFrame) -> DataFrame:
    """Per configured alias: how long its commits took to go live.

    Each registry version of an alias is matched with the snapshot a publisher would have
    picked then: the newest commit of the alias's queue at or before the version's time (as
    of join, ties to the greater path). One ordered pass per queue over the union of its
    commits and versions does the match. Output: publishes (versions with a match), mean and
    largest delay in seconds, and the snapshot behind the newest version.
    """
    from larkspur.operators.manifest import queue_of_target

    queues = targets.select("main_alias", queue_of_target(F.col("queue_folder")).alias("queue_folder"))
    versions = (
        registry.select("main_alias", "version", "updated_at")
        .distinct()
        .join(queues, "main_alias")
        .select(
            "queue_folder", "main_alias", "version",
            F.col("updated_at").alias("at"), F.lit(1).alias("kind"),
            F.lit(None).cast("string").alias("snapshot_path"),
        )
    )
    commits = committed.select(
        "queue_folder", F.lit(None).cast("string").alias("main_alias"), F.lit(None).cast("long").alias("version"),
        F.col("committed_at").alias("at"), F.lit(0).alias("kind"), "snapshot_path",
    )
    # Commits sort before versions at the same instant; among equal commit times the greater
    # path comes last, so it is the one carried forward.
    so_far = Window.partitionBy("queue_folder").orderBy("at", "kind", "snapshot_path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = commits.unionByName(versions).select(
        "*",
        F.last("snapshot_path", ignorenulls=True).over(so_far).alias("live_snapshot"),
        F.last(F.when(F.col("kind") == 0, F.col("at")), ignorenulls=True).over(so_far).alias("live_committed_at"),
    )
    matched = carried.filter((F.col("kind") == 1) & F.col("live_snapshot").isNotNull()).withColumn(
        "delay", F.unix_micros("at") - F.unix_micros("live_committed_at")
    )
    newest = F.max(F.struct("version", "live_snapshot")).alias("newest")
    per_alias = matched.groupBy("main_alias").agg(
        F.count("*").alias("publishes"),
        (F.avg("delay") / 1e6).alias("mean_latency_seconds"),
        (F.max("delay") / 1e6).alias("max_latency_seconds"),
        newest,
    )
    return targets.select("main_alias").join(per_alias, "main_alias", "left").select(
        "main_alias",
        F.coalesce("publishes", F.lit(0)).cast("long").alias("publishes"),
        "mean_latency_seconds",
        "max_latency_seconds",
        F.col("newest.live_snapshot").alias("last_snapshot_path"),
    )
