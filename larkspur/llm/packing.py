"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents become pieces of at most one sequence each. How pieces combine depends only on their
lengths, so the plan is made from the histogram of lengths, which never has more entries than a
sequence has tokens: first lengths that fill the gap of a longer piece exactly (one, two or three
of them, looked up by their sum), as often as all of them last, then best fit for what remains.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.text import read_table

ship_with_tasks(__name__)

ROOM = 1024
#: Id that ends a document.
END = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Characters encoded at once.
AT_ONCE = 1 << 20

_PIECES = "id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


def plan(counts: dict[int, int], room: int = ROOM) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths that share a sequence, number of such sequences) for pieces with these
    counts by length. Every pattern uses up a length, so there are few however large the counts.

    Exact fills can use up the short pieces that best fit would need at the end, which matters
    for small tables, so the plan with the fewest sequences is taken of those that fill gaps with
    up to three, two, one or no lengths exactly.
    """
    return min((_plan(counts, room, most) for most in (3, 2, 1, 0)), key=lambda p: sum(n for _, n in p))


def _plan(counts: dict[int, int], room: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    import numpy as np

    left = np.zeros(room + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[tuple[tuple[int, ...], int]] = []

    def take(*lengths: int) -> None:
        n = min(int(left[x]) // k for x, k in Counter(lengths).items())
        for x in lengths:
            left[x] -= n
        patterns.append((lengths, n))

    def fills(gap: int, size: int, others: tuple[int, ...]) -> tuple[int, ...] | None:
        """``size`` available lengths with the sum ``gap``, as even as can be, beside ``others``."""
        if size == 1:
            enough = all(left[x] >= k for x, k in Counter((*others, gap)).items())
            return (gap,) if enough else None
        there = left[: gap + 1] > 0
        there[0] = False
        if size == 2:
            there &= there[::-1]  # both a length and what it leaves
        for a in map(int, np.flatnonzero(there)):
            if a * size >= gap and (rest := fills(gap - a, size - 1, (*others, a))):
                return a, *rest
        return None

    if left[room]:
        take(room)
    for size in range(1, most + 1):
        for length in range(room - 1, 0, -1):
            while left[length] and (fill := fills(room - length, size, (length,))):
                take(length, *fill)
    for length in range(room - 1, 0, -1):
        while left[length]:
            chosen, gap = [length], room - length
            left[length] -= 1
            while gap and (fits := np.flatnonzero(left[1 : gap + 1])).size:
                chosen.append(int(fits[-1]) + 1)
                left[chosen[-1]] -= 1
                gap -= chosen[-1]
            for x in chosen:
                left[x] += 1
            take(*chosen)
    return patterns


def encoder(vocabulary: bytes):
    """A function from a text to its token ids as bytes, four little-endian bytes an id."""
    import base64
    import re
    from array import array

    import tiktoken

    ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, vocabulary.splitlines())}
    tokens = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    # No token joins a character before a single space to what follows it.
    apart = re.compile(r"(?<=\S)(?= \S)")

    def encode(text: str) -> bytes:
        out, at = [], 0
        while at < len(text):
            cut = apart.search(text, at + AT_ONCE)
            part = text[at : cut.start() if cut else len(text)]
            special = any(s in part for s in SPECIAL)
            ids = tokens.encode(part, allowed_special="all") if special else tokens.encode_ordinary(part)
            out.append(array("I", ids).tobytes())
            at += len(part)
        return b"".join(out)

    return encode


def _cut(vocabulary: bytes, room: int):
    def run(batches):
        import zlib

        from pyspark import TaskContext

        encode, ranks, task = encoder(vocabulary), Counter(), TaskContext.get().partitionId()
        last = END.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + last
                n = len(ids) // 4
                first = (n - 1) % room + 1  # only the first piece may be short
                for piece, end in enumerate(range(first, n + 1, room)):
                    start = end - room if piece else 0
                    crc = zlib.crc32(ids[4 * start : 4 * end])
                    rows.append((key, piece, start, end - start, crc, task, ranks[end - start]))
                    ranks[end - start] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = [f.split()[0] for f in _PIECES.split(", ")]
            columns = list(zip(*rows)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def _place(patterns: list[tuple[tuple[int, ...], int]], room: int):
    """Maps a piece's length and rank to its sequence and offset."""
    import numpy as np

    slots, used, sequence = [], Counter(), 0
    for lengths, n in patterns:
        offset = 0
        for x in lengths:
            slots.append((x, used[x], sequence, offset))
            used[x] += n
            offset += x
        sequence += n
    length, rank, first, offset = (np.array(c, np.int64) for c in zip(*sorted(slots))) if slots else [np.zeros(0, np.int64)] * 4
    bounds = np.searchsorted(length, np.arange(room + 2))

    def run(batches):
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.empty(len(lengths), np.int64)
            for x in np.unique(lengths):
                a, b = bounds[x], bounds[x + 1]
                own = lengths == x
                slot[own] = a + np.searchsorted(rank[a:b], ranks[own], "right") - 1
            columns = [batch.column(i) for i in range(5)]
            columns += [pa.array(first[slot] + ranks - rank[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", room: int = ROOM) -> DataFrame:
    """One row per piece: id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset in it.

    ``vocabulary`` holds the ranks of a byte-level vocabulary, a base64 token and its id a line. Each document ends with the id END; a null
    or empty text is that id alone. Only documents longer than a sequence are cut, into full
    pieces after a first that may be shorter. Repeated rows are packed as often as they occur, and
    a missing id stays missing. An empty table gives an empty result.
    """
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = own.mapInArrow(_cut(vocabulary, room), _PIECES).checkpoint()
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    )
    schema = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(_place(plan(histogram, room), room), schema)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the ``documents`` table, packed into sequences."""
    return pack(read_table(spark, folder, "documents"), read_vocabulary()).withColumnRenamed("id", "doc_id")
