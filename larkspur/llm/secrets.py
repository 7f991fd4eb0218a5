"""Secret scans: credential patterns and strings of high entropy, found as spans and masked.

Three patterns find assignments (``password = ...``), access keys and long hex strings. Beside
them, long unbroken strings are scanned with a sliding window whose character counts are updated
one character in, one out; a window whose Shannon entropy is near that of random characters of
its class marks the whole string as a secret. Well-known harmless forms (an allow list) are left alone.

Everything is a column expression, so a scan is part of whatever query reads the text.
Positions are code points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.text import bind, read_table, unused_name

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Shortest value of an assignment.
LEAST_VALUE = 6

#: Matches of a text that are handled together.
BLOCK = 64

WINDOW = 20
#: A string that may be a secret: unbroken, with a letter and a digit.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}" % WINDOW
)
#: Character classes, narrowest first, each with the least entropy (bits a character) of a window
#: that counts as random. Random windows of 20 characters average 3.5, 3.8, 3.8 and 4.1 bits. Lower
#: case may come with separators if a whole window lies between them; paths made of words do not.
CLASSES = (
    ("[0-9a-f]+|[0-9A-F]+", 3.1),
    ("[A-Z0-9]+", 3.5),
    ("(?=.*[a-z0-9]{%d})[a-z0-9+/_=-]+" % WINDOW, 3.4),
    ("[A-Za-z0-9+/_=-]+", 3.8),
)
#: Harmless strings: UUIDs, dated or numbered file paths and slugs, and alphabets.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[a-z0-9]{0,12}([/_-][a-z0-9]{0,12})+",
    r".*(?i:abcdefghijkl|0123456789).*",
)


SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _scan(items: Column, state: Column, kind: str, step) -> Column:
    """Goes through ``items`` with ``step(state, item)``, which gives the next state and an array of
    type ``kind``; returns the last state and all arrays in one, as ``state`` and ``out``.

    Items are taken in blocks: an array that grew item by item would be copied as often."""
    # coalesce makes the type nullable inside, as that of a concatenation is
    none = F.coalesce(F.lit(None).cast(kind), F.array().cast(kind))
    both = lambda state, out: F.struct(state.alias("state"), out.alias("out"))

    def one(acc: Column, item: Column) -> Column:
        state, more = step(acc["state"], item)
        return both(state, F.concat(acc["out"], more))

    def block(acc: Column, at: Column) -> Column:
        found = F.aggregate(F.slice(items, at, BLOCK), both(acc["state"], none), one)
        return bind(found, lambda f: both(f["state"], F.concat(acc["out"], f["out"])))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), both(state, none), block)


def _spans(text: Column, pattern: str, kind: str, needs: Column | None = None, valid=None) -> Column:
    """Spans of all matches of ``pattern``, leftmost first; ``valid`` judges a match. ``needs`` is
    true for every text with a match and cheaper to test."""
    empty = F.array().cast(SPANS)

    def located(found: Column) -> Column:
        # What lies between matches gives their places.
        def located_between(between: Column) -> Column:
            def step(last: Column, i: Column) -> tuple[Column, Column]:
                start = last + F.length(F.get(between, i))
                end = start + F.length(F.get(found, i))
                span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.get(found, i).alias("value"))
                return end, F.array(span)

            return _scan(F.sequence(F.lit(0), F.size(found) - 1), F.lit(0), SPANS, step)["out"]

        return F.when(F.size(found) == 0, empty).otherwise(bind(F.split(text, pattern), located_between))

    needs = F.lit(True) if needs is None else needs
    spans = F.when(needs, bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)).otherwise(empty)
    return F.filter(spans, lambda s: valid(s["value"])) if valid else spans


def _is_random(value: Column, limit: Column) -> Column:
    """True where any window of ``value`` has at least ``limit`` bits of entropy."""
    characters = F.split(value, "")

    def slide(chars: Column) -> Column:
        letters = F.array_distinct(chars)
        weight = lambda c: F.when(c > 0, c * F.log2(F.greatest(c, F.lit(1)))).otherwise(0.0)

        def step(acc: Column, i: Column) -> Column:
            enters = F.array_position(acc["letters"], F.get(chars, i)).cast("int") - 1
            leaves = F.when(i >= WINDOW, F.array_position(acc["letters"], F.get(chars, i - WINDOW)).cast("int") - 1).otherwise(-1)
            more, less = F.get(acc["counts"], enters), F.get(acc["counts"], leaves)
            # Sum of c * log2(c) over the window: only two counts change, or none.
            change = F.when(enters == leaves, 0.0).otherwise(
                weight(more + 1) - weight(more) + F.when(leaves >= 0, weight(less - 1) - weight(less)).otherwise(0.0)
            )
            total = acc["total"] + change
            hot = (i >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= limit)
            counts = F.transform(
                acc["counts"], lambda c, k: c + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0)
            )
            return F.struct(
                acc["letters"].alias("letters"), counts.alias("counts"), total.alias("total"), (acc["hot"] | hot).alias("hot")
            )

        zero = F.struct(
            letters.alias("letters"), F.transform(letters, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"),
            F.lit(False).alias("hot"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), zero, step, lambda acc: acc["hot"])

    return bind(characters, slide)


def _entropy_spans(text: Column) -> Column:
    allowed = "|".join(f"(?:{p})" for p in ALLOWED)
    limit = lambda value: F.coalesce(*(F.when(value.rlike(f"^(?:{p})$"), F.lit(bits)) for p, bits in CLASSES))
    spans = _spans(text, CANDIDATE, "entropy", text.rlike("[0-9]"), lambda value: ~value.rlike(f"^(?:{allowed})$"))
    return F.filter(spans, lambda s: _is_random(s["value"], limit(s["value"])))


def _replaced(text: Column, spans: Column, fill) -> Column:
    """``text`` with ``fill(length)`` in place of every span, in order of place; what lies in several
    spans counts to the first. The text is cut into characters once and put together once, so very
    many spans in a long text do no harm."""

    def put_together(chars: Column) -> Column:
        piece = lambda start, end: F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), "")

        def step(last: Column, s: Column) -> tuple[Column, Column]:
            more = F.array(piece(last, F.greatest(s["start"], last)), fill(s["end"] - F.greatest(s["start"], last), s["start"] >= last))
            return F.greatest(last, s["end"]), F.when(s["end"] > last, more).otherwise(F.array().cast("array<string>"))

        finished = lambda found: F.concat(F.array_join(found["out"], ""), piece(found["state"], F.size(chars)))
        return bind(_scan(spans, F.lit(0), "array<string>", step), finished)

    return F.when(F.size(spans) == 0, text).otherwise(bind(F.split(text, ""), put_together))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with one more column: the spans of all secrets, an array of structs (start, rank,
    end) in order of place and then of kind; ``rank`` is the place of the kind in KINDS.

    Spans of one kind never overlap. Entropy is judged on what the patterns leave, so a random
    string right after an access key, say, has its own span.
    A null or empty text has none.
    """
    whole = unused_name(docs, "whole_text")
    base, left = unused_name(docs, "pattern_spans"), unused_name(docs, "text_left")
    text_at = F.col(whole)
    value_of = lambda match: F.regexp_extract(match, ASSIGN, 2)
    patterns = F.concat(
        _spans(
            text_at, ASSIGN, "assign", text_at.contains("=") | text_at.contains(":"),
            lambda match: F.length(value_of(match)) >= LEAST_VALUE,
        ),
        _spans(text_at, ACCESS, "access", text_at.contains("AKIA")),
        _spans(text_at, HEX, "hex"),
    )
    bare = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))
    return (
        docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
        .withColumn(base, patterns)
        .withColumn(left, _replaced(text_at, F.array_sort(F.col(base)), lambda length, _: F.repeat(F.lit(" "), length)))
        .withColumn(into, F.sort_array(F.transform(F.concat(F.col(base), _entropy_spans(F.col(left))), bare)))
        .drop(whole, base, left)
    )


def mask(text: Column, spans: Column, replacement: str = "[secret]") -> Column:
    """``text`` with every span replaced; overlapping spans become one replacement."""
    return _replaced(text, spans, lambda _, apart: F.when(apart, F.lit(replacement)).otherwise(""))


def without_secrets(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with every secret masked. Where the column named by ``length`` exists, it follows
    the new length of the texts that changed. A null text stays null."""
    into = unused_name(docs, "secrets")
    found = find_secrets(docs, text, into)
    changed = F.size(into) > 0
    masked = found.withColumn(text, F.when(changed, mask(F.col(text), F.col(into))).otherwise(F.col(text)))
    if length in docs.columns:
        kind = docs.schema[length].dataType
        masked = masked.withColumn(length, F.when(changed, F.length(text).cast(kind)).otherwise(F.col(length)))
    return masked.select(*docs.columns)


def listing(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table: how many of each pattern, a digest of the
    patterns' spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    number = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    patterns = F.filter("secrets", lambda s: s["rank"] < KINDS.index("entropy"))
    return found.select(
        "doc_id",
        *(number(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)),
        F.sha2(listing(patterns), 256).alias("base_sha256"),
        listing(F.col("secrets")).alias("spans"),
    )
