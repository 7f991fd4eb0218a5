"""Exact deduplication of whole texts with an extendible-hash index on shared files.

Each task first brings the copies among its own rows together, so that a text copied into a third
of all rows travels once per task. What remains are entries, each with a hash key. A directory maps
the first bits of a key to a bucket: it starts with one bucket and doubles while any is overfull,
splitting those. Every bucket, and with it a range of keys, belongs to one task, which chains
entries whose keys are equal and compares their bytes. The finished buckets are written out, and
each row finds its group through its entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.text import read_table
from larkspur.workspace import new_run_folder, partitions

ship_with_tasks(__name__)

#: Entries that a bucket should hold at most.
ROOM = 10_000
#: Bytes of text that a task keeps to recognise copies among its own rows.
HELD = 1 << 26

_ROWS = "id long, row long, entry long, key long, digest binary, text binary"
_GROUPS = "entry long, chain int, keep_id long, keep_row long, group_size long"


def _entries(bits: int):
    """Every row with the number of the first row of this task that has the same text, its entry;
    that row alone carries the text."""

    def run(batches):
        import hashlib

        import xxhash
        from pyspark import TaskContext

        number, held = TaskContext.get().partitionId() << 33, 0
        known: dict[bytes, tuple[int, int, bytes]] = {}
        for batch in batches:
            rows = []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                text = (text.as_py() or b"").lower()  # of bytes: A-Z only
                seen = known.get(text)
                if seen is None:
                    key = xxhash.xxh64_intdigest(text) >> (64 - bits) << (64 - bits)
                    seen = number, key - (key >> 63 << 64), hashlib.sha256(text).digest()
                    held += len(text)
                    if held > HELD:  # copies further on become an entry of their own
                        known, held = {}, len(text)
                    known[text] = seen
                rows.append((id_, number, *seen, text if seen[0] == number else None))
                number += 1
            types = [pa.int64()] * 4 + [pa.binary(), pa.binary()]
            columns = list(zip(*rows)) if rows else [()] * len(types)
            names = [f.split()[0] for f in _ROWS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def grow_directory(counts: np.ndarray, room: int) -> np.ndarray:
    """The bucket of each key prefix. ``counts`` has the entries of every prefix at the deepest
    level allowed, a power of two of them; a bucket that is overfull even there stays so."""
    directory, buckets = np.zeros(1, np.int64), 1
    while len(directory) < len(counts):
        held = np.bincount(directory, counts.reshape(len(directory), -1).sum(axis=1), buckets)
        full = held[directory] > room
        if not full.any():
            break
        directory, upper = np.repeat(directory, 2), 2 * np.flatnonzero(full) + 1
        directory[upper] = buckets + np.arange(len(upper))
        buckets += len(upper)
    return directory


def _prefix(bits: int):
    return F.shiftrightunsigned("key", 64 - bits)


def in_buckets(entries: DataFrame, room: int) -> DataFrame:
    """``entries`` with the bucket of each key."""
    total = entries.count()
    deepest = max(1, (total // room).bit_length() + 3)
    found = entries.groupBy(_prefix(deepest).alias("prefix")).count().toArrow()
    counts = np.zeros(1 << deepest, np.int64)
    counts[found["prefix"].to_numpy()] = found["count"].to_numpy()
    directory = grow_directory(counts, room)
    depth = len(directory).bit_length() - 1
    if not depth:
        return entries.withColumn("bucket", F.lit(0).cast("long"))
    # As long as the directory, thus some 16 entries for each full bucket at most.
    table = pa.table({"prefix": np.arange(len(directory)), "bucket": directory})
    slots = entries.sparkSession.createDataFrame(table)
    return entries.withColumn("prefix", _prefix(depth)).join(F.broadcast(slots), "prefix").drop("prefix")


def _chained(batches):
    """Joins entries with equal keys and equal bytes into groups; equal keys arrive together."""

    def finished(chains):
        for place, (_, members, size, top) in enumerate(chains):
            for entry in members:
                yield entry, place, top[1], top[2], size

    def written(rows):
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) if rows else [()] * len(types)
        names = [f.split()[0] for f in _GROUPS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    current, chains = None, []
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("key", "entry", "size", "keep_id", "keep_row"))
        for i, (key, entry, size, keep_id, keep_row) in enumerate(zip(*columns)):
            if key != current:
                rows += finished(chains)
                current, chains = key, []
            text, top = batch.column("text")[i].as_py(), (keep_id is not None, keep_id, keep_row)
            for link in chains:
                if link[0] == text:
                    link[1].append(entry)
                    link[2] += size
                    link[3] = max(link[3], top)
                    break
            else:
                chains.append([text, [entry], size, top])
        yield written(rows)
    yield written(list(finished(chains)))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = 64, room: int = ROOM) -> DataFrame:
    """A row per document: id, keep_id (largest id among the equal texts), group_size, kept and
    digest (SHA-256 of the text in lower case).

    Texts are equal when they are the same but for the case of A-Z; a null text counts as empty.
    Exactly one row of each group is kept, also among repeated rows: the one with the largest id,
    and of several such rows any. Rows without an id go before those that have one; in a group
    without any, keep_id is null. An empty table gives an empty result. Only the named columns are
    read, so others cannot clash. ``bits`` is the length of the hash keys.
    """
    spark = docs.sparkSession
    at = new_run_folder(spark, "exact-dedup")
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    own.mapInArrow(_entries(bits), _ROWS).write.option("compression", "zstd").parquet(f"{at}/rows")
    rows = spark.read.parquet(f"{at}/rows")
    top = F.max(F.struct(F.col("id").isNotNull().alias("has"), "id", "row")).alias("top")
    entries = rows.groupBy("entry", "key").agg(F.count(F.lit(1)).alias("size"), top)
    entries = entries.select("entry", "key", "size", F.col("top.id").alias("keep_id"), F.col("top.row").alias("keep_row"))
    entries.write.parquet(f"{at}/entries")
    entries = spark.read.parquet(f"{at}/entries")
    # Bytes are needed only where several entries share a key.
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    texts = rows.filter("row = entry").select("entry", "key", "text").join(shared, "key", "left_semi").drop("key")
    placed = in_buckets(entries, room).join(texts, "entry", "left")
    owned = placed.repartition(partitions(spark), "bucket").sortWithinPartitions("bucket", "key")
    owned.mapInArrow(_chained, _GROUPS).write.parquet(f"{at}/buckets")
    groups = spark.read.parquet(f"{at}/buckets")
    return rows.select("id", "row", "entry", "digest").join(groups, "entry").select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every row of the ``documents`` table, and whether the row stays."""
    found = find_copies(read_table(spark, folder, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", digest)
