"""Near-duplicate documents by SimHash, linked through Golay-code keys.

A fingerprint takes the majority of each bit over the hashes of a text's shingles. Two documents
are linked when their fingerprints differ in at most two of 64 bits.

To find such pairs by equality, a fingerprint is cut into three segments. With two errors at most,
one segment is free of errors, and in any other the two fingerprints lie at most two bits apart.
The binary Golay code decodes every 23-bit word to the one codeword within three bits; two words at
most two bits apart share a neighbour, so the codewords of a word and of all its neighbours (one or
six in all) are keys of which such words have one in common. An exact segment together with the
codeword of the next one makes the join key, and pairs that meet are verified.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.components import connected_components
from larkspur.llm.text import read_table

ship_with_tasks(__name__)

SHINGLE = 3
SEED = 42
DISTANCE = 2
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Fingerprints that meet under a key are paired up to this number; larger groups are linked
#: through the points between them instead.
PAIRED = 24


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the whole text, ASCII letters in lower case; 0 without words."""
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    whole = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    ends = (ends[shingle - 1 :] - 1).tolist()
    for at in range(0, len(starts), 1 << 16):  # bounds the memory of a very long text
        hashes = [digest(whole[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches):
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            signed = pa.array([x - (x >> 63 << 64) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), signed], names=["id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the long with the same 64 bits."""
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return own.mapInArrow(_fingerprints(shingle), "id long, fingerprint long")


def _syndromes(words, np):
    """Remainder of each 23-bit word by the generator."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out ^= (out >> bit & 1) * (GENERATOR << (bit - 11))
    return out


def _error_table(np):
    """The error of at most three bits behind each of the 2048 remainders: the code is perfect."""
    ones = [0, *(1 << i for i in range(23))]
    patterns = np.unique([a | b | c for a in ones for b in ones for c in ones])
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns, np)] = patterns
    return table


def codeword_keys(words, bits: int):
    """Codeword indices of each word and of its neighbours within the lowest ``bits`` bits, as a
    matrix with -1 in place of repeats."""
    import numpy as np

    errors = _error_table(np)
    near = words[:, None] ^ np.array([0, *(1 << i for i in range(bits))], np.int64)
    keys = np.sort((near ^ errors[_syndromes(near, np)]) >> 11, axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def _join_keys(batches):
    import numpy as np

    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        segments = [((prints >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
        for i, exact in enumerate(segments):
            other = (i + 1) % len(SEGMENTS)
            found = codeword_keys(segments[other], SEGMENTS[other][1])
            rows, at = np.nonzero(found >= 0)
            keys = (exact[rows] << 14) | (found[rows, at] << 2) | i
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(prints[rows].view(np.int64))], names=["key", "fingerprint"]
            )


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` that join all those at most
    DISTANCE bits apart, directly or through others at such a distance."""
    keyed = prints.select("fingerprint").mapInArrow(_join_keys, "key long, fingerprint long")
    met = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("least"))
    keyed = keyed.join(met.filter("n > 1"), "key").checkpoint()
    few = keyed.filter(F.col("n") <= PAIRED).select("key", "fingerprint")
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), "key")
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE))
        .select("a", "b")
    )
    # Two fingerprints are at most two bits apart just when some point is at most one bit from
    # both, so those that share a point are linked to its smallest without any pairs.
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    many = keyed.filter(F.col("n") > PAIRED).select("fingerprint").distinct()
    points = many.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    least = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = points.join(least, "point").filter("fingerprint != a").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(shared)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: id, fingerprint (long) and component_id, the smallest id reachable
    over links, the document's own included.

    Exact copies meet in one fingerprint before anything is joined. Texts without words share
    fingerprint 0 and are linked like any others. Rows without an id stay on their own, with a
    null component; repeated rows come back as often as they were given. An empty table gives an
    empty result. Only ``key`` and ``text`` are read, so other columns cannot clash.
    """
    marked = fingerprints(docs, key, text, shingle).checkpoint()
    prints = marked.filter("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(links(prints))
    grouped = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    components = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = grouped.join(components, "root").select("fingerprint", "component_id")
    return marked.join(of_print, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The row of ``docs`` with the smallest id of each group, all columns unchanged. Rows without
    an id stay; rows that share an id count as one document and stay or go together."""
    found = near_duplicates(docs, key, text, shingle)
    copies = found.filter("id != component_id").select(F.col("id").alias(key)).distinct()
    return docs.join(copies, key, "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every row of the ``documents`` table."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
