"""Quotation linking: conversations in reply order, without the quotes in their messages.

Quoted lines start with one ``>`` per level; neighbouring lines of one level are a passage. Each
passage is normalised, hashed and linked to the latest earlier message of the conversation that said
it. Deeper levels count where the first finds nothing, and single lines where the whole passage does
not. Following these links to their end gives each message its thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTED = r"^\s*((?:>\s?)+)"


def _lines(text: Column) -> Column:
    """The lines of a text as structs of quote level and content."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTED, 1), r"[^>]", ""))
    split = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    return F.transform(split, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, QUOTED, "").alias("line")))


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def _unquoted(text: Column) -> Column:
    """``text`` without its quoted lines and the blank space they leave at its ends."""
    own = F.transform(F.filter(_lines(text), lambda x: x["level"] == 0), lambda x: x["line"])
    return F.when(text.isNotNull(), F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))


def _quoted_passages(spoken: DataFrame) -> DataFrame:
    """Number of lines and hash of each quoted passage (part 0) and of each line in it (part 1)."""
    level = lambda i: F.get("lines", i)["level"]
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (level(i) != level(i - 1)))
    end = lambda k: F.coalesce(F.get("begins", k + 1), F.size("lines"))
    passages = F.transform("begins", lambda at, k: F.slice("lines", at + 1, end(k) - at))
    one = lambda part, n, words: F.struct(F.lit(part).alias("part"), n.alias("n"), F.xxhash64(words).alias("hash"))
    texts = F.transform("passage", lambda x: x["line"])
    parts = F.concat(F.array(one(0, F.size("passage"), F.array_join(texts, "\n"))), F.transform(texts, lambda x: one(1, F.lit(1), x)))
    quoted = spoken.withColumn("begins", begins).select("c", "o", F.explode(passages).alias("passage"))
    quoted = quoted.withColumn("level", F.get("passage", F.lit(0))["level"]).filter("level > 0")
    return quoted.select("c", "o", "level", F.inline(parts))


def _said_passages(spoken: DataFrame, lengths: DataFrame) -> DataFrame:
    """Hash of every run of own lines that is as long as a passage quoted in the conversation."""
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"])
    runs = F.transform(
        F.sequence(F.lit(1), F.size("own") - F.col("n") + 1), lambda i: F.xxhash64(F.array_join(F.slice("own", i, F.col("n")), "\n"))
    )
    long_enough = spoken.select("c", "o", own.alias("own")).join(lengths, "c").filter(F.size("own") >= F.col("n"))
    return long_enough.select("c", "o", "n", F.col("o").alias("origin"), F.explode(F.array_distinct(runs)).alias("hash"))


def link_quotes(messages: DataFrame, conversation: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` with quotes removed from the text, and three more columns.

    answers: the place (``order``) of the message that this one answers, null if it quotes none;
    thread: the place of the message that the chain of answers begins with, its own if it answers
    none; quotes: how many lines were quoted, at any level. Sorted by conversation, thread and
    order, every message follows the one it answers.

    A passage said more than once belongs to the latest message before the quote that said it, and
    quotes of later or unknown messages link nothing. Null texts stay null. Messages without a conversation or place
    link nothing and have a null thread. Repeated rows are kept and treated alike. An empty table
    gives an empty result. Columns of these names in ``messages`` are replaced.
    """
    added = ("answers", "thread", "quotes")
    kept = messages.select(*(c for c in messages.columns if c.lower() not in added))
    normal = F.transform(_lines(F.col(text)), lambda x: F.struct(x["level"], _normal(x["line"]).alias("line")))
    spoken = messages.select(
        F.col(conversation).alias("c"), F.col(order).alias("o"), F.filter(normal, lambda x: x["line"] != "").alias("lines")
    ).filter("c IS NOT NULL AND o IS NOT NULL AND size(lines) > 0")
    asked = _quoted_passages(spoken)
    events = asked.unionByName(_said_passages(spoken, asked.select("c", "n").distinct()), allowMissingColumns=True)
    # At the same place quotes come first, so that no message answers itself.
    before = Window.partitionBy("c", "n", "hash").orderBy("o", F.col("level").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("found", F.last("origin", ignorenulls=True).over(before)).filter("level IS NOT NULL AND found IS NOT NULL")
    links = (
        found.groupBy("c", "o").agg(F.max(F.struct(-F.col("level"), -F.col("part"), "found")).alias("best"))
        .select("c", "o", F.col("best.found").alias("answers"))
        .withColumn("thread", F.col("answers")).checkpoint()
    )
    while True:
        # Each round doubles the length of the chain that a link spans.
        further = links.select("c", F.col("o").alias("thread"), F.col("thread").alias("next"))
        joined = links.join(further, ["c", "thread"], "left").checkpoint()
        links = joined.select("c", "o", "answers", F.coalesce("next", "thread").alias("thread"))
        if joined.filter("next IS NOT NULL").isEmpty():
            break
    links = links.select(F.col("c").alias("link_c"), F.col("o").alias("link_o"), F.col("answers").alias("link_a"), F.col("thread").alias("link_t"))
    there = F.col(f"m.{conversation}").isNotNull()
    return (
        kept.alias("m")
        .join(links.alias("l"), (F.col(f"m.{conversation}") == F.col("l.link_c")) & (F.col(f"m.{order}") == F.col("l.link_o")), "left")
        .select(
            *(_unquoted(F.col(f"m.{c}")).alias(c) if c == text else F.col(f"m.{c}") for c in kept.columns),
            F.col("l.link_a").alias("answers"),
            F.when(there, F.coalesce(F.col("l.link_t"), F.col(f"m.{order}"))).alias("thread"),
            F.size(F.filter(_lines(F.col(f"m.{text}")), lambda x: x["level"] > 0)).alias("quotes"),
        )
    )
