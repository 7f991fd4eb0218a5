"""What users did shortly before each record, and what was done with each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.earlier import with_earlier

#: Times are whole microseconds since 1970.
DAY = 24 * 3600 * 1_000_000
WEEK = 7 * DAY


def recent_activity(records: DataFrame) -> DataFrame:
    """Each record that has a user and a start, with its user's activity before it:
    ``records_1d`` and ``records_7d`` (records started in the 24 and 168 hours before), ``items_7d``
    (different items among the latter) and ``previous_started_at``. Records started at the same
    microsecond, such as its own repeats, do not count.

    Every count is a difference of running totals along the user's time line: the records before the
    start, less those before the start of the window. The totals at both are looked up through marks
    on the line, so no record is compared with others and a busy user spans many tasks.
    """
    events = (
        records.filter("user_id IS NOT NULL AND started_at IS NOT NULL")
        .select("rec_id", "user_id", "item_key", "started_at", F.unix_micros("started_at").alias("at"))
    )
    zero, no, yes = F.lit(0).cast("long"), F.lit(False), F.lit(True)

    def mark(at, records=zero, items=zero, day=no, week=no):
        return F.struct(at.alias("at"), records.alias("records"), items.alias("items"), day.alias("day"), week.alias("week"))

    at = F.col("at")
    of_records = events.groupBy("user_id", "at").agg(F.count("*").alias("records")).select(
        "user_id", F.inline(F.array(mark(at, F.col("records")), mark(at - DAY, day=yes), mark(at - WEEK, week=yes)))
    )
    one = F.lit(1).cast("long")
    of_items = item_periods(events).select(
        "user_id", F.inline(F.array(mark(F.col("first"), items=one), mark(F.col("last") + WEEK, items=-one)))
    )
    line = of_records.unionByName(of_items).groupBy("user_id", "at").agg(
        F.sum("records").alias("records"), F.sum("items").alias("items"), F.max("day").alias("day"), F.max("week").alias("week"),
        F.max(F.when(F.col("records") > 0, F.col("at"))).alias("started"),
    )
    totals = with_earlier(line, "user_id", "at", sums=["records", "items"], maxima=["started"])

    before, unknown = F.col("records_before"), F.lit(None).cast("long")

    def answer(at, total=unknown, items=unknown, started=unknown, day=unknown, week=unknown):
        return F.struct(
            at.alias("at"), total.alias("total"), items.alias("items"), started.alias("started"), day.alias("day"), week.alias("week")
        )

    own = answer(at, before, F.col("items_before"), F.col("started_before"))
    answers = F.array(
        F.when(F.col("records") > 0, own),
        F.when(F.col("day"), answer(at + DAY, day=before)),
        F.when(F.col("week"), answer(at + WEEK, week=before)),
    )
    known = (
        totals.select("user_id", F.explode(F.array_compact(answers)).alias("a")).select("user_id", "a.*")
        .groupBy("user_id", "at")
        .agg(*[F.max(c).alias(c) for c in ("total", "items", "started", "day", "week")])
    )
    return events.join(known, ["user_id", "at"]).select(
        "rec_id",
        "user_id",
        "started_at",
        (F.col("total") - F.col("day")).alias("records_1d"),
        (F.col("total") - F.col("week")).alias("records_7d"),
        F.col("items").alias("items_7d"),
        F.timestamp_micros("started").alias("previous_started_at"),
    )


def item_periods(events: DataFrame) -> DataFrame:
    """``user_id, first, last``: for each user and item, the longest runs of records without a gap of
    more than a week. The item is among the user's last week from just after ``first`` until a week after
    ``last``, and the periods of one item never overlap.

    Records of the same calendar week are always in one run, so each week comes down to its first and
    last record, and only those of neighbouring weeks have to be compared."""
    weeks = (
        events.filter("item_key IS NOT NULL")
        .groupBy("user_id", "item_key", F.expr(f"at - pmod(at, {WEEK})").alias("week"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    line = Window.partitionBy("user_id", "item_key").orderBy("week")
    begins = F.coalesce(F.col("first") - F.lag("last").over(line) > WEEK, F.lit(True))
    runs = weeks.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(line))
    return runs.groupBy("user_id", "item_key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "item_key", "run"
    )


def item_profiles(records: DataFrame) -> DataFrame:
    """One row for each item: its ``records``, different ``users``, the exact ``median_amount`` (NULL and NaN
    left out) and ``last_started_at``. Records without an item are left out; repeats count.

    Equal amounts are counted first and the middle is found from running counts, so an item with most of
    all records spans many tasks."""
    keyed = records.filter("item_key IS NOT NULL").select("item_key", "user_id", "amount", "started_at")
    summed = keyed.groupBy("item_key").agg(
        F.count("*").alias("records"),
        F.count_distinct("user_id").alias("users"),
        F.max("started_at").alias("last_started_at"),
    )
    amounts = keyed.filter("amount IS NOT NULL AND NOT isnan(amount)").groupBy("item_key", "amount").agg(F.count("*").alias("n"))
    placed = with_earlier(amounts, "item_key", "amount", sums=["n"])
    # Places from 0; for an odd number both middles are the same.
    holds_middle = "n_before <= {0} AND {0} < n_before + n"
    lower, upper = holds_middle.format("(n_total - 1) DIV 2"), holds_middle.format("n_total DIV 2")
    medians = (
        placed.filter(f"({lower}) OR ({upper})")
        .groupBy("item_key")
        .agg(((F.min("amount") + F.max("amount")) / 2).alias("median_amount"))
    )
    return summed.join(medians, "item_key", "left").select("item_key", "records", "users", "median_amount", "last_started_at")
