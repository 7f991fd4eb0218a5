"""Sparse features of texts for the classifiers: hashed words, and statistics of structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks

ship_with_tasks(__name__)

#: Words hash to this many buckets.
BUCKETS = 1 << 18
STATISTICS = (
    "words", "word_length", "distinct_words", "capitals", "digits", "marks", "other_signs", "repeated_lines",
    "words_a_line", "sentences",
)


#: Bytes that count as part of a word: letters, and everything beyond ASCII.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def word_buckets(text: str | None, stem: int = 0) -> list[int]:
    """Sorted buckets of the distinct words of a text, case and signs ignored. With ``stem``, also
    those of the first so many bytes of longer words, which inflected and compound forms share."""
    from zlib import crc32

    words = set((text or "").encode("utf-8", "replace").lower().translate(_LETTERS).split())
    if stem:
        words |= {word[:stem] + b"-" for word in words if len(word) >= stem}
    return sorted({crc32(word) % BUCKETS for word in words})


def statistics(text: str | None) -> list[float]:
    """STATISTICS of a text, each a number of moderate size; all defined for an empty text."""
    from math import log1p

    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    kept = lambda drop: len(raw.translate(None, drop))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        log1p(len(words)),
        log1p(sum(map(len, words)) / n),
        len(set(words)) / n,
        4 * (len(raw) - kept(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / size,
        10 * (len(raw) - kept(b"0123456789")) / size,
        log1p(100 * (len(raw) - kept(b"#*$%&|<>!=_~^{}[]@/\\+")) / size),
        log1p(100 * (len(raw) - kept(b".,;:'\"()-?")) / size),
        1 - len(set(lines)) / max(1, len(lines)),
        log1p(len(words) / max(1, len(lines))),
        log1p(100 * raw.count(b".") / n),
    ]


def held_out(key: Column) -> Column:
    """True for the fifth of all rows that no classifier learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(label, text) of up to ``rows`` labelled documents that are not held out: those with the
    smallest hashes of their ids, so the choice is random but fixed. Missing labels are left out."""
    usable = labels.select(F.col(key), F.col(target).cast("double").alias("label"))
    usable = usable.filter(F.col("label").isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    chosen = usable.orderBy(F.xxhash64(key), key, "label").limit(rows)
    return docs.select(key, F.col(text).alias("text")).join(chosen, key).select("label", "text")
