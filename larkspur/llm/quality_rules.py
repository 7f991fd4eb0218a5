"""Quality rules for documents: fixed limits on length and repetition, then robust outliers.

Every document gets a few counts (words, symbols, repeated lines, repeated phrases). Texts that
are too short or mostly repeat themselves fail at once. For the rest, transformed counts form a
vector, and each language and source gets a minimum-covariance-determinant estimate of where its
vectors lie; a document too far from its group by Mahalanobis distance is rejected. Groups too
small for an estimate are held to that of their language, or else to that of all documents.

The estimate comes from concentration steps: take the rows nearest to the current centre, compute
their mean and covariance, repeat. All steps are grouped sums and quantile sketches, so no group
of rows ever has to fit one task.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.text import bind, read_table, unused_name, words

#: Characters that mark markup or table debris rather than prose.
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Failing share of words in repeated three-word phrases, in percent.
MOST_REPEATED = 50

#: The vector: name, and the smallest standard deviation taken for it. Without that floor a group
#: in which nearly every text has, say, no symbols would reject the first one that has any.
VECTOR = {"word_length": 0.35, "symbol_share": 0.5, "dup_line_share": 0.1, "repeat_share": 0.1}
#: Share of a group's rows that an estimate rests on.
CORE = 0.75
#: Chance of a well-behaved row to be rejected.
TAIL = 1e-6
#: Rows that a covariance needs: five for each value of the vector.
LEAST_ROWS = 5 * len(VECTOR)
STEPS = 3


def _repeat_words(ws: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in ``ws``."""

    def covered(windows: Column) -> Column:
        # Equal windows lie side by side once sorted.
        repeated = F.filter(
            windows,
            lambda x, i: (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"]),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        step = lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"))
        return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), step, lambda acc: acc["n"])

    def counted(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        # Most texts repeat no window and need no sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(windows, covered))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
    )
    return F.when(F.size(ws) >= 4, bind(hashes, counted)).otherwise(0)


def text_counts(docs: DataFrame, text: str = "text", into: str = "counts") -> DataFrame:
    """``docs`` with one more column, a struct of whole-text counts.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with a word that
    equal an earlier line); n_repeat_words (words in three-word windows found twice or more).
    A null or empty text has zeros throughout.
    """
    words_at = unused_name(docs, "text_words")
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    joined = F.array_join(F.col(words_at), "")
    counts = F.struct(
        F.size(words_at).cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col(words_at)).cast("long").alias("n_repeat_words"),
    )
    return docs.withColumn(words_at, words(F.col(text))).withColumn(into, counts).drop(words_at)


def base_failed(counts: Column) -> Column:
    """True where a text is too short or mostly repeats its own phrases."""
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def _vector(counts: Column) -> list[Column]:
    n = F.greatest(counts["n_words"], F.lit(1)).cast("double")
    return [
        counts["word_chars"] / n,
        F.log1p(100 * counts["n_symbols"] / n),
        counts["n_dup_lines"] / F.sqrt(n),
        F.sqrt(counts["n_repeat_words"] / n),
    ]


def distance_limit(dimensions: int, tail: float = TAIL) -> float:
    """Squared Mahalanobis distance that a normal vector exceeds with chance ``tail``
    (chi-squared quantile by the Wilson-Hilferty formula)."""
    c = 2 / (9 * dimensions)
    return dimensions * (1 - c + NormalDist().inv_cdf(1 - tail) * math.sqrt(c)) ** 3


def _with_distance(rows: DataFrame, p: int) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance of x0.. to centre m0.. with factor l00.."""
    for i in range(p):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    total = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, p)), F.col("z0") * F.col("z0"))
    return rows.withColumn("d2", total).drop(*(f"z{i}" for i in range(p)))


def _estimates(rows: DataFrame, keys: list[str], floors: list[float], widen: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of x0.., per key; ``det`` is the determinant."""
    p = len(floors)
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]
    sums += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)]
    model = rows.groupBy(*keys).agg(*sums)
    for i in range(p):
        for j in range(i + 1):
            left = widen * F.col(f"c{i}{j}")
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            factor = F.sqrt(F.greatest(left, F.lit(floors[i] ** 2))) if i == j else left / F.col(f"l{j}{j}")
            model = model.withColumn(f"l{i}{j}", factor)
    det = F.lit(1.0)
    for i in range(p):
        det = det * F.col(f"l{i}{i}")
    return model.withColumn("det", det).drop(*(f"c{i}{j}" for i in range(p) for j in range(i + 1)))


def covariance_core(rows: DataFrame, group: str, floors: list[float]) -> DataFrame:
    """Minimum-covariance-determinant estimate of x0.. per value of ``group``.

    Two starts (coordinate medians with the spread of the middle half, and the plain mean and
    covariance) go through the same concentration steps; the one that ends with the smaller
    determinant wins. Returns group, m0.. (centre) and l00.. (Cholesky factor).
    """
    p = len(floors)
    # Quantiles of the core's distances would shrink its covariance; this restores the scale.
    widen = CORE / _chi2_cdf(p + 2, distance_limit(p, 1 - CORE))
    quartiles = (F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p))
    spread = rows.groupBy(group).agg(*quartiles)
    spread = spread.select(
        group,
        *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(p)),
        *((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]).alias(f"s{i}") for i in range(p)),
    )
    columns = [f"m{i}" for i in range(p)] + [f"l{i}{j}" for i in range(p) for j in range(i + 1)]
    for i in range(p):
        for j in range(i + 1):
            wide = F.greatest(F.col(f"s{i}") / 1.349, F.lit(floors[i])) if i == j else F.lit(0.0)
            spread = spread.withColumn(f"l{i}{j}", wide)
    plain = _estimates(rows, [group], floors, 1.0)
    model = (
        spread.select(group, F.lit(0).alias("start"), *columns)
        .unionByName(plain.select(group, F.lit(1).alias("start"), *columns))
        .checkpoint()
    )
    for _ in range(STEPS):
        near = _with_distance(rows.join(model, group), p).select(group, "start", "d2", *(f"x{i}" for i in range(p)))
        limits = near.groupBy(group, "start").agg(F.percentile_approx("d2", CORE, 1000).alias("limit"))
        core = near.join(limits, [group, "start"]).filter(F.col("d2") <= F.col("limit"))
        model = _estimates(core, [group, "start"], floors, widen).checkpoint()
    best = model.groupBy(group).agg(F.min_by(F.struct(*columns), F.struct("det", "start")).alias("best"))
    return best.select(group, "best.*")


def _chi2_cdf(dimensions: int, x: float) -> float:
    c = 2 / (9 * dimensions)
    return NormalDist().cdf(((x / dimensions) ** (1 / 3) - (1 - c)) / math.sqrt(c))


def judge(docs: DataFrame, keys: list[str], text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts and verdict per document: ``keys``, the counts, base_failed, distance and kept.

    ``by`` names the columns whose groups are estimated apart; a missing value counts as the
    empty one. A group with fewer than LEAST_ROWS rows that pass the base rules is held to the
    estimate of all rows that share its columns but the last, and so on up to all rows; where even
    these are too few, the base rules alone decide (distance is null then).
    Repeated rows are judged alike, one result row each. An empty table gives an empty result.
    Columns of ``docs`` other than those named are not read, so their names cannot clash.
    """
    p = len(VECTOR)
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in by]
    # From the group of all columns to that of none; the number keeps the names of levels apart.
    levels = [F.concat_ws("\x00", F.lit(str(n)), *values[:n]) for n in range(len(by), -1, -1)]
    own = docs.select(F.struct(*keys).alias("key"), F.array(*levels).alias("levels"), F.col(text).alias("text"))
    counted = text_counts(own).select("key", "levels", "counts", base_failed(F.col("counts")).alias("base_failed"))
    counted = counted.select("*", *(x.alias(f"x{i}") for i, x in enumerate(_vector(F.col("counts"))))).checkpoint()
    vectors = [f"x{i}" for i in range(p)]
    cells = counted.groupBy("levels").agg(F.count_if(~F.col("base_failed")).alias("rows"))
    ranked = cells.select("levels", "rows", F.posexplode("levels").alias("level", "group"))
    enough = ranked.groupBy("group").agg(F.sum("rows").alias("rows")).filter(F.col("rows") >= LEAST_ROWS).select("group")
    nearest = ranked.join(enough, "group").groupBy("levels").agg(F.min_by("group", "level").alias("group")).checkpoint()
    fitted = counted.filter(~F.col("base_failed")).select(F.explode("levels").alias("group"), *vectors)
    # Written out, so that the join can split a large group and sums start before the next exchange.
    fitted = fitted.join(nearest.select("group").distinct(), "group", "left_semi").checkpoint()
    model = covariance_core(fitted, "group", list(VECTOR.values()))
    judged = _with_distance(counted.join(nearest, "levels", "left").join(model, "group", "left"), p)
    return judged.select(
        "key.*", "counts.*", "base_failed", F.sqrt("d2").alias("distance"),
        (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= distance_limit(p))).alias("kept"),
    )


def passing(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns unchanged. The verdict depends on
    text and group only, so rows equal in these stay or go together, with or without an id."""
    mark = unused_name(docs, "mark")
    marked = docs.withColumn(mark, F.xxhash64(text, *by))
    verdicts = judge(marked, [mark], text, by)
    rejected = verdicts.filter(~F.col("kept")).select(mark).distinct()
    return marked.join(rejected, mark, "left_anti").select(*docs.columns)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every row of the ``documents`` table."""
    return judge(read_table(spark, folder, "documents"), ["doc_id"])
