"""Per-entity history features: keyed rows seen before, and the lowest value so far."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ordered import ordered_scan


def entity_order(value_col: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Order of an entity's rows: the value ascending with NULL first and NaN after every
    number (Spark's own double order), then the tie-breakers ascending with NULL first."""
    return [F.col(value_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_breakers]


def with_history(
    df: DataFrame,
    entity_cols: Sequence[str] = ("user_id",),
    value_col: str = "amount",
    counted_col: str = "item_key",
    tie_breakers: Sequence[str] = ("rec_id", "ingested_at"),
    extra_tie_breakers: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prior_count`` and ``running_min`` along each entity's rows in value order.

    ``prior_count`` counts earlier rows whose ``counted_col`` is non-NULL (not the position
    minus one: unkeyed rows are skipped); it is 0 on the first row. ``running_min`` is the
    smallest non-NULL value up to and including the row, NaN above every number, 0.0 while
    every value so far is NULL. Because rows are ordered by the value itself, that is the
    first non-NULL value of the entity. Long entities are split across tasks (``ordered_scan``).
    ``extra_tie_breakers`` order rows the required order leaves tied, so that reruns agree.
    """
    scanned = ordered_scan(
        df,
        groups=list(entity_cols),
        order=entity_order(value_col, list(tie_breakers) + list(extra_tie_breakers)),
        counted=counted_col,
        value=value_col,
        num_partitions=num_partitions,
    )
    return scanned.withColumns(
        {
            "prior_count": F.col("counted_before"),
            "running_min": F.coalesce(F.col("first_value"), F.lit(0.0)),
        }
    ).drop("rows_before", "counted_before", "first_value")
