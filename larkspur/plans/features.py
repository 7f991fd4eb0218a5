"""The hourly feature job: clean, select and label the source, then compute per-user features.

``clean_source`` -> ``labelled_cohort`` -> ``feature_frame`` are lazy DataFrame functions;
``run_prepare`` writes the result as a committed, time-named snapshot.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions import duration_hours, month_of_year, presence_flag
from larkspur.operators.cleaning import (
    compound_condition,
    derive_and_drop,
    exclude_soft_deleted,
    exclude_tagged,
    filter_in_list,
    filter_not_null,
    label_by_value_sets,
)
from larkspur.operators.history import with_history
from larkspur.schemas import FEATURE_COLUMNS, FEATURES, SOURCE_RECORDS
from larkspur.sinks.snapshots import write_snapshot
from larkspur.sources import read_source_records, read_strict

EXCLUDED_TAG = "blocked"
ALLOWED_SEGMENTS = ("A", "B", "C")
# Labels of the kind column, first matching set wins.
KIND_GROUPS = (("browse", ("click", "view")), ("failure", ("error",)))


def clean_source(raw: DataFrame) -> DataFrame:
    """Drop tagged and soft-deleted rows, add ``field_exists_1`` and drop ``props``."""
    kept = exclude_soft_deleted(exclude_tagged(raw, "tags", EXCLUDED_TAG), "deleted")
    return derive_and_drop(kept, "field_exists_1", "amount", "props")


def labelled_cohort(clean: DataFrame) -> DataFrame:
    """Allowed segments with a record id, labelled by kind into ``group``."""
    cohort = filter_not_null(filter_in_list(clean, "segment", ALLOWED_SEGMENTS), "rec_id")
    return cohort.withColumn("group", label_by_value_sets(F.col("kind"), KIND_GROUPS))


def feature_frame(
    cohort: DataFrame,
    num_partitions: int | None = None,
    keep: tuple[str, ...] = (),
    entity_cols: tuple[str, ...] = ("user_id",),
) -> DataFrame:
    """The six snapshot columns (after the ``keep`` columns) for cohort rows that pass the
    compound filter.

    The history features see every cohort row of the entity (``entity_cols``), including rows
    the filter then removes.
    """
    base = ["amount", "item_key", "rec_id", "ingested_at", "started_at", "ended_at", "kind", "score_text"]
    needed = cohort.select(*dict.fromkeys([*entity_cols, *base, *keep]))
    # Rows tied on (amount, rec_id, ingested_at) may come in any order; ordering them by the
    # remaining columns that feed the output makes every rerun produce the same snapshot.
    history = with_history(
        needed,
        entity_cols=entity_cols,
        extra_tie_breakers=("item_key", "started_at", "ended_at", "kind", "score_text"),
        num_partitions=num_partitions,
    )
    kept = history.filter(compound_condition("score_text", "priority", "kind", "error", 100.0))
    return kept.select(
        *keep,
        "item_key",
        month_of_year(F.col("ended_at")).alias("end_month"),
        duration_hours(F.col("started_at"), F.col("ended_at")).alias("duration_hours"),
        "prior_count",
        "running_min",
        F.when(presence_flag(F.col("kind"), needed.schema["kind"].dataType) == 1, F.lit("1"))
        .otherwise(F.lit("0"))
        .alias("kind_present"),
    )


def write_source_cache(clean: DataFrame, cache_path: str) -> DataFrame:
    """Materialise the cleaned source at ``cache_path`` (replacing it) and return a reader."""
    clean.write.mode("overwrite").parquet(cache_path)
    return clean.sparkSession.read.schema(clean.schema).parquet(cache_path)


def source_or_cache(spark: SparkSession, tables: str, cache_path: str | None, use_cache: bool) -> DataFrame:
    """The cleaned source: the materialised cache as it is when ``use_cache``, otherwise the
    raw table cleaned afresh. Both give the same rows."""
    if use_cache:
        if cache_path is None:
            raise ValueError("use_cache needs a cache path")
        declared = clean_source(spark.createDataFrame([], SOURCE_RECORDS)).schema
        return read_strict(spark, cache_path, declared)
    return clean_source(read_source_records(spark, tables))


def run_prepare(
    spark: SparkSession,
    source: DataFrame,
    queue_folder: str,
    run_time: datetime | None = None,
) -> str:
    """Compute features from ``source`` (raw rows, or an already cleaned cache) and write the
    snapshot of ``run_time`` (default: now, UTC) into ``queue_folder``. Returns its path."""
    run_time = run_time or datetime.now(timezone.utc).replace(microsecond=0)
    clean = source if "field_exists_1" in source.columns else clean_source(source)
    return write_snapshot(feature_frame(labelled_cohort(clean)), queue_folder, run_time)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The six feature columns of the snapshot folder at ``path``."""
    return spark.read.schema(FEATURES).parquet(path).select(*FEATURE_COLUMNS)
