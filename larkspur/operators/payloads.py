"""Downloaded export chunks: which to keep, per-request status, and reassembled files.

A chunk is dropped when it is empty or one of the sentinel bodies a failed download returns;
undecodable bytes are kept. Sentinels are compared as bytes: a payload decodes to exactly one
of these texts if and only if its bytes are their UTF-8 encoding.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import workspace
from larkspur._executor import arrow_filesystem, ship_with_tasks
from larkspur.functions import is_utf8

ship_with_tasks(__name__)

# Bodies that mean "no content": a JSON null and the not-found reply.
SENTINEL_PAYLOADS = (b"null", b'{"detail":"Not Found"}')


def chunk_kept(payload: Column) -> Column:
    """True for a non-empty payload that is not a sentinel body."""
    sentinels = [F.lit(bytearray(s)) for s in SENTINEL_PAYLOADS]
    return F.coalesce((F.length(payload) > 0) & ~payload.isin(*sentinels), F.lit(False))


def request_status(chunks: DataFrame) -> DataFrame:
    """One row per request: distinct kept chunk numbers and whether anything was kept."""
    kept_numbers = chunks.select("request_id", F.when(chunk_kept(F.col("payload")), F.col("chunk_no")).alias("k"))
    per_chunk = kept_numbers.groupBy("request_id", "k").agg(F.count("*").alias("_n"))
    return per_chunk.groupBy("request_id").agg(F.count("k").alias("kept_chunks")).select(
        "request_id", "kept_chunks", (F.col("kept_chunks") > 0).alias("downloaded")
    )


_WRITTEN = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("file", T.StringType()),
    ]
)


def _file_writer(folder: str):
    def write_files(batches):
        import uuid

        from pyspark import TaskContext

        fs, base = arrow_filesystem(folder)
        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}"
        fs.create_dir(f"{base}/_attempts", recursive=True)
        current, handle, tmp = None, None, None
        done_ids, done_files = [], []

        def finish():
            if handle is None:
                return
            handle.close()
            final = f"{base}/request-{current}.bin"
            fs.move(tmp, final)
            done_ids.append(current)
            done_files.append(final)

        for batch in batches:
            ids = batch.column("request_id").to_pylist()
            payloads = batch.column("payload").to_pylist()
            for rid, body in zip(ids, payloads):
                if rid != current:
                    finish()
                    current = rid
                    tmp = f"{base}/_attempts/{attempt}-{rid}.part"
                    handle = fs.open_output_stream(tmp)
                handle.write(body)
        finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array(done_ids, pa.int64()), pa.array(done_files, pa.string())], names=["request_id", "file"]
        )

    return write_files


def write_request_files(chunks: DataFrame, folder: str) -> DataFrame:
    """Write one file per request with a kept chunk: its distinct kept chunks in chunk order,
    streamed to ``<folder>/request-<id>.bin`` without holding a request in memory. Returns
    ``request_id, file`` (eagerly written). A retried task writes its own attempt file and
    moves it into place, so a lost executor leaves no partial file under the final name.
    """
    workspace.shared_folder(chunks.sparkSession)
    kept = (
        chunks.filter(chunk_kept(F.col("payload")))
        .select("request_id", "chunk_no", "payload")
        .dropDuplicates(["request_id", "chunk_no", "payload"])
    )
    n = workspace.partitions(chunks.sparkSession)
    ordered = kept.repartition(n, "request_id").sortWithinPartitions("request_id", "chunk_no", "payload")
    written = ordered.mapInArrow(_file_writer(folder), _WRITTEN)
    return written.checkpoint(eager=True)


def request_files(spark, folder: str, chunks: DataFrame) -> DataFrame:
    """The downloaded files read back: ``request_id, url, content, size, valid_utf8``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "request-*.bin").load(folder)
    parsed = files.select(
        F.regexp_extract("path", r"request-(-?[0-9]+)\.bin$", 1).cast("long").alias("request_id"),
        "content",
        F.col("length").alias("size"),
    )
    urls = chunks.groupBy("request_id").agg(F.min("url").alias("url"))
    return parsed.join(urls, "request_id", "left").select(
        "request_id", "url", "content", "size", is_utf8(F.col("content")).alias("valid_utf8")
    )
