"""Row filters and derived columns used to clean and label the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions import parse_decimal, presence_flag_of


def exclude_tagged(df: DataFrame, tags_col: str, tag: str) -> DataFrame:
    """Drop rows whose list holds ``tag``. Membership is three-valued: a NULL list, or a list
    with a NULL element and no match, is unknown and dropped; an empty list is kept."""
    return df.filter(~F.array_contains(F.col(tags_col), tag))


def exclude_soft_deleted(df: DataFrame, flag_col: str = "deleted") -> DataFrame:
    """Keep rows whose delete flag is exactly 0; NULL and any other value are dropped."""
    return df.filter(F.col(flag_col) == 0)


def filter_in_list(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Keep rows whose value equals an allowed one exactly (case and white space matter)."""
    return df.filter(F.col(col).isin(list(allowed)))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is non-NULL (repeats stay)."""
    return df.filter(F.col(col).isNotNull())


def compound_condition(
    flag_col: str, flag_value: str, kind_col: str, excluded_kind: str, threshold: float
) -> Column:
    """``flag_col = flag_value OR (kind_col <> excluded_kind AND number(flag_col) > threshold)``.

    The text column is compared with a number only through ``parse_decimal``, so nothing
    raises, with ANSI mode on or off. A NULL kind fails the numeric branch.
    """
    text = F.col(flag_col)
    kind = F.col(kind_col)
    numeric = kind.isNotNull() & (kind != excluded_kind) & (parse_decimal(text) > threshold)
    return F.coalesce((text == flag_value) | numeric, F.lit(False))


def filter_compound(
    df: DataFrame,
    flag_col: str = "score_text",
    flag_value: str = "priority",
    kind_col: str = "kind",
    excluded_kind: str = "error",
    threshold: float = 100.0,
) -> DataFrame:
    """Keep rows flagged with ``flag_value``, or whose text is a number above ``threshold``
    for a kind other than ``excluded_kind``."""
    return df.filter(compound_condition(flag_col, flag_value, kind_col, excluded_kind, threshold))


def label_by_value_sets(
    col: Column, value_sets: Sequence[tuple[str, Sequence[str]]], default: str = "none"
) -> Column:
    """The label of the first value set holding the value exactly, else ``default`` (also for NULL)."""
    expr = None
    for label, values in value_sets:
        cond = col.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def derive_and_drop(df: DataFrame, new_col: str, source_col: str, dropped_col: str) -> DataFrame:
    """Add ``new_col`` as the presence flag of ``source_col`` and remove ``dropped_col``."""
    return df.withColumn(new_col, presence_flag_of(df, source_col)).drop(dropped_col)


def conform_to_schema(df: DataFrame, shape: Sequence[tuple[str, T.DataType, object]]) -> DataFrame:
    """Fit ``df`` to ``shape`` (name, type, default): other columns are dropped, and a NULL or
    absent field takes its default."""
    present = set(df.columns)
    out = []
    for name, data_type, default in shape:
        fallback = F.lit(default).cast(data_type)
        value = F.coalesce(F.col(name).cast(data_type), fallback) if name in present else fallback
        out.append(value.alias(name))
    return df.select(*out)
