"""Substring deduplication: removes passages of many words that occur anywhere else.

A passage is judged by windows of a fixed number of words. Windows that are equal have the same
rarest-looking word group inside (the one with the smallest hash, their anchor), so runs of windows
are sorted into shards by anchor and only anchors that occur twice are looked at further.

Each shard builds a compressed FM-index over its distinct runs: the Burrows-Wheeler transform of
their words in a wavelet structure of packed bits. All runs are streamed through it by backward
search; a window keeps being extended only while it matches somewhere else, and those that reach
full length are reported as intervals.

An anchor inside very many different passages would make an index that grows with the corpus. The
windows of such an anchor are counted by a hash of all their words instead, spread over all tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.text import read_table
from larkspur.workspace import new_run_folder, partitions

ship_with_tasks(__name__)

WINDOW = 35
#: Words of an anchor.
ANCHOR = 8
#: Words after which an index takes no further anchor.
SHARD = 300_000
#: Most distinct runs of one anchor in an index.
CROWD = 1_000

_RUNS = "owner long, row long, anchor long, first int, last int, times int"
_SEGMENTS = "owner long, row long, first int, anchor long, segment long, words string"
_REPEATED = "anchor long, segment long, spans array<int>"
_WINDOWS = "anchor long, segment long, copies long, at int, hash binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def anchor_runs(words: list[bytes], window: int = WINDOW):
    """Anchor, first and last window of each run of windows with the same anchor, and 2 where the
    text holds that anchor more than once, else 1."""
    import numpy as np
    import xxhash

    if len(words) < window:
        return np.zeros((4, 0), np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    for length in (1, 2, 4):  # doubles up to ANCHOR words
        hashes = hashes[:-length] * np.uint64(pow(0x9E3779B97F4A7C15, length, 1 << 64)) + hashes[length:]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least, reach, groups = hashes, 1, window - ANCHOR + 1
    while 2 * reach <= groups:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < groups:
        least = np.minimum(least[: reach - groups], least[groups - reach :])
    begins = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    ordered = np.sort(hashes)
    times = 1 + np.isin(least[begins], ordered[1:][ordered[1:] == ordered[:-1]])
    return np.stack([least[begins].view(np.int64), begins, np.append(begins[1:], len(least)) - 1, times])


def _find_runs(window: int):
    def run(batches):
        import numpy as np

        for batch in batches:
            owners, rows = batch.column("owner").to_numpy(), batch.column("row").to_numpy()
            found = [anchor_runs((t.as_py() or "").encode("utf-8", "surrogatepass").split(), window) for t in batch.column("text")]
            counts = [f.shape[1] for f in found]
            anchor, first, last, times = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
            columns = [np.repeat(owners, counts), np.repeat(rows, counts), anchor, *(c.astype(np.int32) for c in (first, last, times))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _RUNS.split(", ")])

    return run


def _cut_segments(window: int):
    def run(batches):
        import xxhash

        for batch in batches:
            for i in range(batch.num_rows):
                owner, row, text, runs = (batch.column(c)[i].as_py() for c in ("owner", "row", "text", "runs"))
                words, out = text.encode("utf-8", "surrogatepass").split(), []
                for found in runs:
                    part = b" ".join(words[found["first"] : found["last"] + window])
                    key = xxhash.xxh64_intdigest(part, 7)
                    out.append((owner, row, found["first"], found["anchor"], key - (key >> 63 << 64), part.decode("utf-8", "surrogatepass")))
                yield _batch(out, _SEGMENTS)

    return run


class FMIndex:
    """Occurrences of word sequences in ``codes`` (small positive numbers; 0 separates texts),
    for sequences of up to ``depth`` words."""

    def __init__(self, codes, depth: int):
        import numpy as np

        n, order, ranks, known = len(codes), None, codes.astype(np.int64), 1
        while True:  # ranks of suffixes by their first 1, 2, 4 ... words
            further = np.zeros(n, np.int64)
            further[: n - known] = ranks[known:] + 1 if known < n else 0
            keys = ranks * (n + int(codes.max()) + 2) + further
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(np.concatenate(([0], keys[order][1:] != keys[order][:-1])))
            known *= 2
            if known >= depth:
                break
        symbols = codes[order - 1]  # the transform: what comes before each suffix
        self.before = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=int(codes.max()) + 1))))
        self.levels = []
        for bit in range(int(codes.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            packed = np.zeros(n // 64 + 1, np.uint64)
            bits = np.packbits(ones.astype(np.uint8), bitorder="little")
            packed.view(np.uint8)[: len(bits)] = bits
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.levels.append((bit, packed, counts.astype(np.int32), n - int(ones.sum())))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))
        self.starts = np.zeros(int(codes.max()) + 1, np.int64)
        here, first = np.unique(symbols, return_index=True)
        self.starts[here] = first

    def _rank(self, symbols, at):
        """How often each symbol occurs in the transform before each place."""
        import numpy as np

        for bit, packed, counts, zeros in self.levels:
            block, within = at >> 6, (at & 63).astype(np.uint64)
            below = packed[block] & ((np.uint64(1) << within) - np.uint64(1))
            ones = counts[block] + np.bitwise_count(below)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at - self.starts[symbols]

    def extend(self, symbols, low, high):
        """Intervals of suffixes that begin with each symbol and then match low .. high."""
        base = self.before[symbols]
        return base + self._rank(symbols, low), base + self._rank(symbols, high)


def repeated_windows(codes, starts, copies, window: int):
    """Of the windows that begin at ``starts`` in ``codes``, those that occur again; ``copies``
    is how often the text of each window stands for others equal to it."""
    import numpy as np

    index = FMIndex(codes, window)
    repeated = copies > 1
    open_ = np.flatnonzero(~repeated)
    low, high = np.zeros(len(open_), np.int64), np.full(len(open_), len(codes), np.int64)
    for back in range(window - 1, -1, -1):
        low, high = index.extend(codes[starts[open_] + back], low, high)
        elsewhere = high - low > 1
        open_, low, high = open_[elsewhere], low[elsewhere], high[elsewhere]
    repeated[open_] = True
    return repeated


def _match(window: int):
    def judge(shard: list[tuple[int, int, str, int]]) -> pa.RecordBatch:
        import numpy as np

        known: dict[str, int] = {}
        codes, places, lengths = [0], [], []
        for _, _, words, _ in shard:
            places.append(len(codes))
            # Segments were joined by single spaces.
            codes += [known.setdefault(word, len(known) + 1) for word in words.split(" ")]
            lengths.append(len(codes) - places[-1] - window + 1)
            codes.append(0)
        lengths = np.array(lengths)
        offsets = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        starts = np.repeat(places, lengths) + offsets
        found = repeated_windows(np.array(codes), starts, np.repeat([n for *_, n in shard], lengths), window)
        out = []
        for (anchor, segment, _, _), end, length in zip(shard, np.cumsum(lengths), lengths):
            hits = found[end - length : end].astype(np.int8)
            if hits.any():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hits, [0]))))
                edges[1::2] += window - 1  # from the first word of the first window to the last of the last
                out.append((anchor, segment, edges.tolist()))
        return _batch(out, _REPEATED)

    def run(batches):
        shard, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "words", "copies"))):
                if size >= SHARD and row[0] != shard[-1][0]:
                    yield judge(shard)
                    shard, size = [], 0
                shard.append(row)
                size += row[2].count(" ") + 2
        if shard:
            yield judge(shard)

    return run


def _hash_windows(window: int):
    def run(batches):
        import xxhash

        for batch in batches:
            out = []
            for anchor, segment, text, copies in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "words", "copies"))):
                words = text.encode("utf-8", "surrogatepass").split(b" ")
                for i in range(len(words) - window + 1):
                    out.append((anchor, segment, copies, i, xxhash.xxh3_128_digest(b" ".join(words[i : i + window]))))
            yield _batch(out, _WINDOWS)

    return run


def _repeated_in_crowds(distinct: DataFrame, window: int) -> DataFrame:
    """What ``_match`` finds, from counts of each window's hash."""
    windows = distinct.mapInArrow(_hash_windows(window), _WINDOWS)
    again = windows.groupBy("hash").agg(F.sum("copies").alias("n")).filter("n > 1").select("hash")
    spans = F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + window)))
    return windows.join(again, "hash", "left_semi").groupBy("anchor", "segment").agg(spans.alias("spans"))


def _remove(batches):
    import hashlib

    import numpy as np

    for batch in batches:
        rows = []
        for key, text, found in zip(*(batch.column(c) for c in ("id", "text", "found"))):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            n, kept = len(words), words
            if spans := found.as_py():
                edges = np.zeros(n + 1, np.int64)
                for span in spans:
                    at = np.array(span["spans"]) + span["first"]
                    np.add.at(edges, at[::2], 1)
                    np.add.at(edges, at[1::2], -1)
                keep = np.cumsum(edges[:-1]) == 0
                kept = [word for word, stays in zip(words, keep.tolist()) if stays]
            whole = b" ".join(kept)
            rows.append((key.as_py(), n, n - len(kept), whole.decode("utf-8", "surrogatepass"), hashlib.sha256(whole).hexdigest()))
        yield _batch(rows, "id long, n_words long, n_removed long, kept string, kept_sha256 string")


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row: id, n_words, n_removed, kept (what is left, words joined by one space) and its
    SHA-256.

    Every word is removed that lies in a run of ``window`` words which also begins anywhere else,
    in another row or the same one; all copies go, and windows are judged on the texts as given.
    Null texts and those shorter than a window lose nothing. Repeated rows count as copies of each
    other, with or without an id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    at = new_run_folder(spark, "substrings")
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).select(
        "id", "text", F.coalesce("id", F.lit(0)).alias("owner"), F.xxhash64("text", "id").alias("row")
    )
    own.select("owner", "row", "text").mapInArrow(_find_runs(window), _RUNS).write.parquet(f"{at}/runs")
    runs = spark.read.parquet(f"{at}/runs")
    again = runs.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1").select("anchor")
    by_row = runs.join(again, "anchor").groupBy("owner", "row").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    texts = own.select("owner", "row", "text").join(by_row, ["owner", "row"])
    texts.mapInArrow(_cut_segments(window), _SEGMENTS).write.parquet(f"{at}/segments")
    segments = spark.read.parquet(f"{at}/segments")
    sizes = segments.groupBy("anchor").agg(F.count_distinct("segment").alias("n"))
    sizes.filter(F.col("n") > CROWD).select("anchor").write.parquet(f"{at}/crowded")
    crowded = spark.read.parquet(f"{at}/crowded")
    distinct = lambda rows: rows.groupBy("anchor", "segment").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("copies"))
    crowds = not crowded.isEmpty()
    few = distinct(segments.join(crowded, "anchor", "left_anti") if crowds else segments)
    sorted_ = few.repartition(partitions(spark), "anchor").sortWithinPartitions("anchor")
    repeated = sorted_.mapInArrow(_match(window), _REPEATED)
    if crowds:
        repeated = repeated.union(_repeated_in_crowds(distinct(segments.join(crowded, "anchor", "left_semi")), window))
    found = segments.select("owner", "row", "first", "anchor", "segment").join(repeated, ["anchor", "segment"])
    spans = found.groupBy("owner", "row").agg(F.collect_list(F.struct("first", "spans")).alias("found"))
    joined = own.join(spans, ["owner", "row"], "left").select("id", "text", "found")
    return joined.mapInArrow(_remove, "id long, n_words long, n_removed long, kept string, kept_sha256 string")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of the ``documents`` table, as counts and a digest."""
    left = remove_repeated(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
