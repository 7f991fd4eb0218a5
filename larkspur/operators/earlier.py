"""Sums and maxima over the earlier rows of a group, with long groups split across tasks.

A window over a whole group puts all of its rows in one task. Here rows are dealt by range of
(group, order), so that a long group lies in many slices. Windows run within one slice of one group,
and what the earlier slices of a group add up to is joined to its later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur import workspace

_SLICE = "_slice"


def with_earlier(df: DataFrame, group: str, order: str, sums: Sequence[str] = (), maxima: Sequence[str] = ()) -> DataFrame:
    """Add ``<column>_before`` for each column: its sum (0 at first) or maximum (NULL at first) over
    the rows of the same ``group`` with a lower ``order``; for sums also ``<column>_total``, over the
    whole group. No column of ``sums``, ``group`` or ``order`` may be NULL, and no two rows may share both
    group and order: add such rows up first, which also keeps any number of ties out of one task."""
    spark = df.sparkSession
    workspace.shared_folder(spark)
    ranged = df.repartitionByRange(workspace.partitions(spark), group, order)
    # Written out, since the slice of a row must be the same in both of its uses below.
    sliced = ranged.withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)

    folds = {**{c: F.sum for c in sums}, **{c: F.max for c in maxima}}
    slices = sliced.groupBy(group, _SLICE).agg(*[fold(c).alias(c) for c, fold in folds.items()])
    all_slices = Window.partitionBy(group)
    earlier_slices = all_slices.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        group,
        _SLICE,
        F.count("*").over(all_slices).alias("_slices"),
        *[fold(c).over(earlier_slices).alias(f"_{c}_carried") for c, fold in folds.items()],
        *[F.sum(c).over(all_slices).alias(f"_{c}_all") for c in sums],
    ).filter("_slices > 1").drop("_slices")

    here = Window.partitionBy(group, _SLICE)
    earlier = here.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.select(
        "*",
        *[fold(c).over(earlier).alias(f"_{c}_here") for c, fold in folds.items()],
        *[F.sum(c).over(here).alias(f"_{c}_slice") for c in sums],
    )
    # A slice holds at most two groups that go on in another one, so this broadcast has at most two
    # rows for each partition.
    joined = placed.join(F.broadcast(carried), [group, _SLICE], "left")
    zero = F.lit(0)
    return joined.select(
        *df.columns,
        *[(F.coalesce(f"_{c}_carried", zero) + F.coalesce(f"_{c}_here", zero)).alias(f"{c}_before") for c in sums],
        *[F.coalesce(f"_{c}_all", f"_{c}_slice").alias(f"{c}_total") for c in sums],
        *[F.greatest(f"_{c}_carried", f"_{c}_here").alias(f"{c}_before") for c in maxima],
    )
