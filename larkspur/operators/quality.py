"""Checks and reports over the raw source: profiles, repeats, late rows and dominant users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions import utc_date

def quarantine_checks() -> list[tuple[str, Column]]:
    """Validation checks of raw rows, in the order they are reported."""
    return [
        ("no_user", F.col("user_id").isNull()),
        ("no_start", F.col("started_at").isNull()),
        ("ends_before_start", F.col("ended_at") < F.col("started_at")),
        ("bad_deleted", F.col("deleted").isNotNull() & ~F.col("deleted").isin(0, 1)),
        ("nan_amount", F.isnan(F.col("amount"))),
        ("bad_tags", F.col("tags").isNull() | F.exists(F.col("tags"), lambda x: x.isNull())),
    ]


def quarantine_reason(checks: list[tuple[str, Column]] | None = None) -> Column:
    """The first failing check's name, or NULL for a row passing all of them."""
    expr = None
    for name, failed in checks or quarantine_checks():
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with ``reason``); together they are the input."""
    judged = raw.withColumn("reason", quarantine_reason())
    clean = judged.filter(F.col("reason").isNull()).drop("reason")
    held = judged.filter(F.col("reason").isNotNull())
    return clean, held


def _canonical_text(col: Column, data_type: T.DataType) -> Column:
    """Text that is equal for two values exactly when Spark's grouping treats them as equal
    (NaN is one value, -0.0 equals 0.0); NULL stays NULL."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    if isinstance(data_type, T.TimestampType):
        # The instant itself: local text would merge the two readings of a repeated DST hour.
        return F.unix_micros(col).cast("string")
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(data_type, T.BinaryType):
        return F.base64(col)
    return col.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and exact distinct non-NULL values (NaN counts as one value).

    Each row is unpivoted into narrow ``(column, value)`` pairs; distinct pairs are combined on
    the map side before the shuffle, so a column with few values costs almost nothing and
    the work spreads over every column's values instead of one wide expansion per row.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("c"), _canonical_text(F.col(f.name), f.dataType).alias("v"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    per_value = df.select(pairs.alias("p")).groupBy("p.c", "p.v").agg(F.count("*").alias("n"))
    per_column = per_value.groupBy("c").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"),
    )
    names = F.array(*[F.lit(f.name) for f in df.schema.fields])
    return per_column.select(
        F.element_at(names, F.col("c") + 1).alias("column_name"),
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        "distinct_values",
    )


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Record ids on more than one row: copies, distinct versions and ingestion range."""
    rows = raw.filter(F.col("rec_id").isNotNull())
    versions = rows.groupBy(*raw.columns).agg(F.count("*").alias("n"), F.min("ingested_at").alias("t"))
    return (
        versions.groupBy("rec_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count("*").alias("versions"),
            F.min("t").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .filter(F.col("copies") > 1)
        .select("rec_id", F.col("copies").cast("long"), "versions", "first_ingested", "last_ingested")
    )


def dedupe_records(raw: DataFrame) -> DataFrame:
    """Exact repeats kept once; per non-NULL record id only a row with the latest
    ``ingested_at`` (the greatest such row, so reruns agree). NULL ids all stay, once each.

    Both steps are aggregations, combined map-side, so no id or NULL group lands whole in one
    window task.
    """
    cols = raw.columns
    others = [c for c in cols if c not in ("rec_id", "ingested_at")]
    keyed = (
        raw.filter(F.col("rec_id").isNotNull())
        .groupBy("rec_id")
        .agg(F.max(F.struct("ingested_at", *others)).alias("r"))
        .select("rec_id", "r.*")
        .select(*cols)
    )
    unkeyed = raw.filter(F.col("rec_id").isNull()).distinct()
    return keyed.unionByName(unkeyed)


def hot_users(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` users by row count, with their share of all rows (NULL users included)."""
    per_user = raw.groupBy("user_id").agg(F.count("*").alias("rows"))
    total = raw.select(F.count("*")).scalar()
    leaders = per_user.filter(F.col("user_id").isNotNull()).orderBy(F.col("rows").desc(), F.col("user_id")).limit(top)
    # The window orders only the ``top`` leaders, so its single partition is bounded.
    by_rows = Window.orderBy(F.col("rows").desc(), F.col("user_id"))
    ranked = leaders.withColumn("rank", F.row_number().over(by_rows).cast("int"))
    return ranked.select("rank", "user_id", "rows", (F.col("rows") / total.cast("double")).alias("share"))


def late_arrivals(raw: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Per UTC day of the start: rows, rows ingested more than the allowance after their event
    time (end, else start) and the largest delay in whole seconds."""
    event = F.coalesce(F.col("ended_at"), F.col("started_at"))
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros(event)) / F.lit(1_000_000)).cast("long")
    late = (F.unix_micros("ingested_at") - F.unix_micros(event)) > F.lit(allowance_seconds * 1_000_000)
    return (
        raw.filter(F.col("started_at").isNotNull())
        .groupBy(utc_date(F.col("started_at")).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def distinct_users_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of the start: exact rows and a HyperLogLog estimate of distinct users."""
    return (
        raw.filter(F.col("started_at").isNotNull())
        .groupBy(utc_date(F.col("started_at")).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        )
    )
