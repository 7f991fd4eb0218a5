"""Structured Streaming jobs: the same work as the batch jobs, kept current as input arrives.

Every job is checkpointed (``checkpointLocation``) and writes each micro-batch's output into
its own ``batch=<id>`` partition with an overwrite, so a batch replayed after a restart
replaces what it wrote before instead of adding to it: no input is lost or counted twice.
Readers take the newest batch's value per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import schemas, workspace
from larkspur.operators import manifest
from larkspur.operators.payloads import chunk_kept
from larkspur.plans.features import clean_source, feature_frame, labelled_cohort
from larkspur.schemas import FEATURE_COLUMNS


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream table ``name`` of ``folder``: the parts of a ``<name>.parquet`` folder, or
    ``<name>*.parquet`` files lying in ``folder`` itself.

    All files present when a run starts form one micro-batch. Their order says nothing about the
    order of the rows in them, so results must not depend on how a table is cut into files."""
    import pyarrow.fs as pafs

    from larkspur._executor import arrow_filesystem

    table = f"{folder.rstrip('/')}/{name}.parquet"
    fs, path = arrow_filesystem(table)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now through ``handle``, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch=<id>``, replacing a replay's."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``folder``, with their ``batch`` number."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).option("basePath", folder).parquet(folder)


def earlier_batches(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Outputs of batches before ``batch_id`` (a replayed batch must not see its own)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if batch_id == 0:
        return spark.createDataFrame([], full)
    return read_batches(spark, folder, schema).filter(F.col("batch") < batch_id)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch for each key (any number of rows per key and batch)."""
    newest = df.groupBy(*keys).agg(F.max("batch").alias("_newest")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], "_newest"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys] + [F.col("batch") == F.col("_newest")]
    return df.join(newest, cond).select(*[c for c in df.columns if c != "batch"])


# --- record dedupe -------------------------------------------------------------------------


def dedupe_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Let each record id through once: the earliest-ingested row of the first batch that has the
    id. Rows without an id all pass.

    The first row per id is kept in Spark's state store by a streaming aggregation
    (``min`` of the row ordered by arrival, then ingestion time), so no history is rescanned and
    a row that arrives later never replaces one let through, however early it was ingested.
    Every row is stamped with its micro-batch's timestamp (``current_timestamp()`` is fixed per
    batch and kept in the offset log, so a replay sees the same value); an updated id is
    emitted only when its winning row arrived in the batch being written. Batch timestamps are
    in milliseconds and a micro-batch takes far longer than one, so batches never share one.
    """
    cols = schemas.SOURCE_COLUMNS
    others = [c for c in cols if c not in ("rec_id", "ingested_at")]
    stamped = stream.withColumn("_arrival", F.current_timestamp())
    first = (
        stamped.filter(F.col("rec_id").isNotNull())
        .groupBy("rec_id")
        .agg(
            F.min(F.struct("_arrival", "ingested_at", *others)).alias("r"),
            F.max("_arrival").alias("_batch_time"),
        )
    )

    def emit_new(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("r._arrival") == F.col("_batch_time")).select("rec_id", "r.*").select(*cols)
        write_batch(fresh, f"{out}/keyed", batch_id)

    run_to_end(first, emit_new, f"{checkpoint}/keyed", output_mode="update")
    unkeyed = stream.filter(F.col("rec_id").isNull()).select(*cols)
    run_to_end(unkeyed, lambda df, bid: write_batch(df, f"{out}/unkeyed", bid), f"{checkpoint}/unkeyed")


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    """The rows the dedupe stream let through so far."""
    parts = []
    for side in ("keyed", "unkeyed"):
        path = f"{out}/{side}"
        if _exists(spark, path):
            parts.append(read_batches(spark, path, schemas.SOURCE_RECORDS).drop("batch"))
    if not parts:
        return spark.createDataFrame([], schemas.SOURCE_RECORDS)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _exists(spark: SparkSession, path: str) -> bool:
    import pyarrow.fs as pafs

    from larkspur._executor import arrow_filesystem

    fs, local = arrow_filesystem(path)
    return fs.get_file_info(local).type != pafs.FileType.NotFound


def _mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    from larkspur._executor import arrow_filesystem

    fs, local = arrow_filesystem(path)
    fs.create_dir(local.rpartition("/")[0], recursive=True)
    fs.open_output_stream(local).close()


def stream_dedupe_records(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the raw source, letting each record id through once."""
    folder = workspace.new_run_folder(spark, "stream-dedupe")
    dedupe_stream(table_stream(spark, tables, "source_records"), f"{folder}/out", f"{folder}/checkpoint")
    return read_deduped(spark, f"{folder}/out")


# --- hourly counts -------------------------------------------------------------------------

_HOURLY = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("rows", T.LongType())])


def hourly_counts_stream(stream: DataFrame, out: str, checkpoint: str, allowance: str = "2 hours") -> None:
    """Rows per UTC hour of ``started_at`` with a watermark: rows more than ``allowance``
    behind the newest event time may be dropped, and an hour's state is dropped once the
    watermark passes its end. Updated counts are written per batch; the newest wins."""
    counts = (
        stream.filter(F.col("started_at").isNotNull())
        .withWatermark("started_at", allowance)
        .groupBy(F.window("started_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("rows"))
        .select(F.col("w.start").alias("hour_start"), "rows")
    )
    run_to_end(counts, lambda df, bid: write_batch(df, out, bid), checkpoint, output_mode="update")


def stream_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the raw source, counting rows per event hour behind a 2-hour watermark."""
    folder = workspace.new_run_folder(spark, "stream-hourly")
    hourly_counts_stream(table_stream(spark, tables, "source_records"), f"{folder}/out", f"{folder}/checkpoint")
    return latest_per_key(read_batches(spark, f"{folder}/out", _HOURLY), ["hour_start"])


# --- download status -----------------------------------------------------------------------

_CHUNK_STATE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def download_status_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running chunk verdicts: the state holds one flag per (request, chunk), true once any
    listing of the chunk is kept, so a chunk listed twice counts once and no request's chunks
    are gathered into one value. Each batch writes the chunks it changed."""
    verdicts = stream.groupBy("request_id", "chunk_no").agg(
        F.max(chunk_kept(F.col("payload"))).alias("kept")
    )
    run_to_end(verdicts, lambda df, bid: write_batch(df, out, bid), checkpoint, output_mode="update")


def download_status(spark: SparkSession, out: str) -> DataFrame:
    """Per request: distinct kept chunks and whether anything was kept, from the newest
    verdict of every chunk."""
    chunks = latest_per_key(read_batches(spark, out, _CHUNK_STATE), ["request_id", "chunk_no"])
    return chunks.groupBy("request_id").agg(
        F.sum(F.when(F.col("kept"), 1).otherwise(0)).cast("long").alias("kept_chunks")
    ).select("request_id", "kept_chunks", (F.col("kept_chunks") > 0).alias("downloaded"))


def stream_download_status(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the download chunks, keeping each request's status current."""
    folder = workspace.new_run_folder(spark, "stream-downloads")
    download_status_stream(table_stream(spark, tables, "payload_chunks"), f"{folder}/out", f"{folder}/checkpoint")
    return download_status(spark, f"{folder}/out")


# --- committed snapshots -------------------------------------------------------------------

_ANNOUNCED = T.StructType(
    [
        T.StructField("snapshot_path", T.StringType()),
        T.StructField("queue_folder", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def commit_watch_stream(stream: DataFrame, folder: str, checkpoint: str,
                        on_commits: Callable[[DataFrame, int], None] | None = None) -> None:
    """Announce each newly committed snapshot once. Marker records seen so far are kept (only
    keys ending in '/_SUCCESS'); a batch judges them afresh and announces the commits not
    announced by earlier batches, then hands them to ``on_commits``."""
    spark = stream.sparkSession
    markers_dir, announced_dir = f"{folder}/markers", f"{folder}/announced"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(F.col("object_key").endswith(manifest.MARKER_SUFFIX)), markers_dir, batch_id)
        markers = read_batches(spark, markers_dir, schemas.OBJECT_LISTING).filter(F.col("batch") <= batch_id)
        committed = manifest.committed_snapshots(markers.drop("batch"))
        before = earlier_batches(spark, announced_dir, _ANNOUNCED, batch_id).select("snapshot_path")
        fresh = committed.join(before, "snapshot_path", "left_anti")
        write_batch(fresh, announced_dir, batch_id)
        if on_commits is not None:
            on_commits(read_batches(spark, announced_dir, _ANNOUNCED).filter(F.col("batch") == batch_id), batch_id)

    run_to_end(stream, handle, checkpoint)


def stream_committed_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the object listing, announcing each committed snapshot once."""
    folder = workspace.new_run_folder(spark, "stream-commits")
    commit_watch_stream(table_stream(spark, tables, "object_listing"), folder, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/announced", _ANNOUNCED).drop("batch")


# --- features ------------------------------------------------------------------------------

_USER_FEATURES = T.StructType([T.StructField("user_id", T.LongType())] + schemas.FEATURES.fields)
_DONE = T.StructType([T.StructField("slot", T.LongType())])


def feature_stream(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Keep per-user features current: each batch adds its cleaned cohort rows to the cohort
    kept so far and recomputes the features of the users it touched, over all their rows.

    Features lie in two slots, the current ones and those before the last batch. A batch replaces
    the older slot with all features as they stand after it, and then records that slot as the
    current one. So users who come again add nothing to what is stored, and readers never see
    half a batch."""
    spark = stream.sparkSession
    cohort_dir = f"{folder}/cohort"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = labelled_cohort(clean_source(batch))
        write_batch(rows, cohort_dir, batch_id)
        stored = read_batches(spark, cohort_dir, rows.schema)
        touched = stored.filter(F.col("batch") == batch_id).select(F.col("user_id").alias("_touched")).distinct()
        so_far = stored.filter(F.col("batch") <= batch_id).drop("batch")
        is_touched = F.col("user_id").eqNullSafe(F.col("_touched"))
        fresh = feature_frame(so_far.join(touched, is_touched, "left_semi"), keep=("user_id",))
        slot = _current_slot(earlier_batches(spark, f"{folder}/done", _DONE, batch_id))
        others = _read_slot(spark, folder, slot).join(touched, is_touched, "left_anti")
        following = 0 if slot is None else 1 - slot
        fresh.unionByName(others).write.mode("overwrite").parquet(f"{folder}/features/slot={following}")
        write_batch(spark.createDataFrame([(following,)], _DONE), f"{folder}/done", batch_id)

    run_to_end(stream, handle, checkpoint)


def _current_slot(done: DataFrame) -> int | None:
    """The slot that the newest of the batches in ``done`` wrote; None before the first."""
    return done.agg(F.max_by("slot", "batch")).first()[0]


def _read_slot(spark: SparkSession, folder: str, slot: int | None) -> DataFrame:
    if slot is None:
        return spark.createDataFrame([], _USER_FEATURES)
    return spark.read.schema(_USER_FEATURES).parquet(f"{folder}/features/slot={slot}")


def current_features(spark: SparkSession, folder: str) -> DataFrame:
    """The features as they stand after the newest finished batch."""
    slot = _current_slot(read_batches(spark, f"{folder}/done", _DONE))
    return _read_slot(spark, folder, slot).select(*FEATURE_COLUMNS)


def stream_prepare_features(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the raw source, keeping the per-user features current."""
    folder = workspace.new_run_folder(spark, "stream-features")
    feature_stream(table_stream(spark, tables, "source_records"), folder, f"{folder}/checkpoint")
    return current_features(spark, folder)


# --- publish on commit ---------------------------------------------------------------------


def publish_on_commit_stream(stream: DataFrame, folder: str, checkpoint: str, store, registry,
                             feature_rows: DataFrame, targets: DataFrame) -> None:
    """Publish an alias (keyed on ``item_key`` alone) for each new commit of its queue.

    The commits of a micro-batch are numbered per alias in commit order (time, then path), and
    written down with the tables they load before anything changes. Then they are applied one step
    at a time, each for all aliases together: load the table readers do not use, append a registry
    version where the tables swap, mark the step as finished. A replayed batch follows the record
    from its first unfinished step on, and appends only versions that are still missing.
    """
    from larkspur.operators.manifest import queue_of_target
    from larkspur.operators.registry import resolve_alias
    from larkspur.operators.snapshots import collapse_by_key, rows_of_snapshots
    from larkspur.sinks.serving import writing_tasks

    spark = stream.sparkSession
    workspace.shared_folder(spark)
    single_key = targets.filter(F.col("key_columns") == F.array(F.lit("item_key"))).withColumn(
        "queue", queue_of_target(F.col("queue_folder"))
    )

    def on_commits(commits: DataFrame, batch_id: int) -> None:
        record = f"{folder}/steps/batch={batch_id}"
        if not _exists(spark, f"{record}/_SUCCESS"):
            planned_steps(commits).write.mode("overwrite").parquet(record)
        apply_steps(spark.read.parquet(record), f"{folder}/loads/batch={batch_id}", f"{folder}/finished/{batch_id}")

    def planned_steps(commits: DataFrame) -> DataFrame:
        resolved = resolve_alias(single_key, registry.read())
        due = (
            commits.join(single_key.select("main_alias", "queue"), commits["queue_folder"] == single_key["queue"])
            .select("main_alias", "snapshot_path", "committed_at")
            .join(resolved, "main_alias")
            .filter(F.col("load_table").isNotNull())
        )
        order = Window.partitionBy("main_alias").orderBy("committed_at", "snapshot_path")
        ranked = due.withColumn("step", F.row_number().over(order))
        odd = F.col("step") % 2 == 1
        table = F.when(~F.col("flips") | odd, F.col("load_table")).otherwise(F.col("standby_after"))
        other = F.when(odd, F.col("standby_after")).otherwise(F.col("load_table"))
        return ranked.withColumns({"table_name": table, "other_table": other})

    def apply_steps(steps: DataFrame, loads: str, finished: str) -> None:
        loading = steps.select("step", "snapshot_path", "table_name", F.col("committed_at").alias("loaded_at"))
        rows = collapse_by_key(rows_of_snapshots(feature_rows, loading), ["step", "table_name", "loaded_at"])
        rows.repartition("step").write.mode("overwrite").partitionBy("step").parquet(loads)
        declared = T.StructType([T.StructField("step", T.IntegerType()), *schemas.SERVING_ROWS.fields])
        rows_to_load = spark.read.schema(declared).parquet(loads)
        # A row for each commit of the batch and alias.
        by_step: dict[int, list] = {}
        for row in steps.orderBy("step").toLocalIterator():
            by_step.setdefault(row.step, []).append(row)
        known = {(r.main_alias, r.version) for r in registry.read().join(steps.select("main_alias").distinct(), "main_alias").collect()}
        sizes = {(r.step, r.table_name): r["count"] for r in rows_to_load.groupBy("step", "table_name").count().collect()}
        for step, commits in by_step.items():
            if _exists(spark, f"{finished}/{step}"):
                continue
            tables = {c.table_name for c in commits}
            if filled := [sizes[step, table] for table in tables if (step, table) in sizes]:
                tasks = writing_tasks(sum(filled), len(filled))
                store.replace_tables(rows_to_load.filter(F.col("step") == step), None, tasks)
            for table in tables:
                if (step, table) not in sizes:  # its snapshot has no row with a key
                    store.truncate(table)
            versions = [
                (c.main_alias, c.table_name, c.other_table, (c.current_version or 0) + step, c.committed_at)
                for c in commits if c.flips and (c.main_alias, (c.current_version or 0) + step) not in known
            ]
            if versions:
                registry.append(spark.createDataFrame(spark.sparkContext.parallelize(versions, 1), schemas.ALIAS_REGISTRY))
            _mark(spark, f"{finished}/{step}")

    commit_watch_stream(stream, folder, checkpoint, on_commits)


def stream_publish_on_commit(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the object listing, publishing each alias on every new commit of its queue."""
    from larkspur.plans.publish import read_through_alias
    from larkspur.plans.publish_jobs import PublishInputs

    inputs = PublishInputs(spark, tables)
    store, reg = inputs.stores("stream-publish")
    folder = workspace.new_run_folder(spark, "stream-publish-watch")
    publish_on_commit_stream(
        table_stream(spark, tables, "object_listing"), folder, f"{folder}/checkpoint", store, reg,
        inputs.feature_rows, inputs.targets,
    )
    committed = manifest.committed_snapshots(inputs.listing)
    published = (
        inputs.targets.filter(F.col("key_columns") == F.array(F.lit("item_key")))
        .withColumn("queue_folder", manifest.queue_of_target(F.col("queue_folder")))
        .join(committed.select("queue_folder").distinct(), "queue_folder", "left_semi")
        .select("main_alias")
    )
    seen = read_through_alias(store, inputs.targets, reg).join(published, "main_alias", "left_semi")
    return seen.select("main_alias", *FEATURE_COLUMNS)
