"""Running counts and minima along an ordered group, with long groups split across tasks.

A window ``PARTITION BY g ORDER BY o`` sends every row of a group to one task, so one entity
holding a large share of the rows stalls the whole stage. Here the rows are instead
range-partitioned on ``(g, o)``: a long group spans many contiguous partitions. Each
partition is scanned in order by a vectorised Arrow function that computes the running
values within its own slice; a second scan of the same exchange reports the group that opens
and the group that closes each partition. From those edge rows (at most two per partition) a
small table of offsets is built: for a group continuing from earlier partitions, the count
and first value carried in. Joining that table back (its size is bounded by the number of
partitions, so it is broadcast) gives the exact values a single window would give.

Both scans read the same range exchange, which Spark plans once and reuses; that also keeps
partition ids consistent between the two (a session with exchange reuse turned off keeps one
copy on disk instead). The scans read the group, counted and value columns by name, so the
exchange carries no extra columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import workspace
from larkspur._executor import ship_with_tasks

ship_with_tasks(__name__)

PID = "_scan_pid"
ROWS_BEFORE = "_scan_rows_before"
COUNTED_BEFORE = "_scan_counted_before"
FIRST_VALUE = "_scan_first_value"


class _Carry:
    """State of the run that ended the previous batch of a partition."""

    def __init__(self):
        self.active = False
        self.groups = ()  # (valid, value) per group column
        self.rows = 0
        self.counted = 0
        self.first_valid = False
        self.first = 0.0


def _validity_and_values(arr: pa.Array, fill, dtype):
    valid = np.asarray(arr.is_valid(), dtype=bool)
    values = np.asarray(arr.fill_null(fill).to_numpy(zero_copy_only=False), dtype=dtype)
    return valid, values


def _scan_batch(batch: pa.RecordBatch, carry: _Carry, groups: Sequence[str], counted: str | None, value: str | None):
    """Running values of one batch, continuing the carried run; updates ``carry``."""
    n = batch.num_rows
    keys = [_validity_and_values(batch.column(g), 0, np.int64) for g in groups]
    k = (
        np.asarray(batch.column(counted).is_valid(), dtype=np.int64)
        if counted is not None
        else np.zeros(n, dtype=np.int64)
    )
    if value is not None:
        v_valid, v = _validity_and_values(batch.column(value), 0.0, np.float64)
    else:
        v_valid, v = np.zeros(n, dtype=bool), np.zeros(n, dtype=np.float64)

    idx = np.arange(n)
    change = np.zeros(n, dtype=bool)
    firsts = tuple((bool(valid[0]), int(values[0]) if valid[0] else 0) for valid, values in keys)
    change[0] = not (carry.active and carry.groups == firsts)
    for valid, values in keys:
        if n > 1:
            change[1:] |= (values[1:] != values[:-1]) | (valid[1:] != valid[:-1])
    start = np.maximum.accumulate(np.where(change, idx, 0))
    continues = (start == 0) & (not change[0])

    rows_before = idx - start + np.where(continues, carry.rows, 0)
    excl = np.cumsum(k) - k
    counted_before = excl - excl[start] + np.where(continues, carry.counted, 0)

    cnn = np.cumsum(v_valid)
    seen = cnn - (cnn[start] - v_valid[start])
    first_mark = v_valid & (seen == 1)
    fidx = np.maximum.accumulate(np.where(first_mark, idx, 0))
    first = np.where(seen > 0, v[fidx], 0.0)
    first_valid = seen > 0
    if carry.active and carry.first_valid:
        first = np.where(continues, carry.first, first)
        first_valid = first_valid | continues

    carry.active = True
    carry.groups = tuple((bool(valid[-1]), int(values[-1]) if valid[-1] else 0) for valid, values in keys)
    carry.rows = int(rows_before[-1]) + 1
    carry.counted = int(counted_before[-1] + k[-1])
    carry.first_valid = bool(first_valid[-1])
    carry.first = float(first[-1])
    return rows_before, counted_before, first, first_valid, firsts


def _row_scan_for(groups, counted, value):
    def row_scan(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry = _Carry()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows_before, counted_before, first, first_valid, _ = _scan_batch(batch, carry, groups, counted, value)
            n = batch.num_rows
            cols = batch.columns + [
                pa.array(np.full(n, pid, dtype=np.int32)),
                pa.array(rows_before.astype(np.int64)),
                pa.array(counted_before.astype(np.int64)),
                pa.array(first, mask=~first_valid, type=pa.float64()),
            ]
            names = batch.schema.names + [PID, ROWS_BEFORE, COUNTED_BEFORE, FIRST_VALUE]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return row_scan


def _edge_schema(group_count: int) -> T.StructType:
    return T.StructType(
        [
            T.StructField("pid", T.IntegerType()),
            T.StructField("edge", T.IntegerType()),  # 0 opens the partition, 1 closes it
        ]
        + [T.StructField(f"grp{i}", T.LongType()) for i in range(group_count)]
        + [
            T.StructField("rows", T.LongType()),
            T.StructField("counted", T.LongType()),
            T.StructField("first_value", T.DoubleType()),
        ]
    )


def _edge_scan_for(groups, counted, value):
    names = _edge_schema(len(groups)).fieldNames()

    def edge_scan(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry = _Carry()
        opening = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            firsts = _scan_batch(batch, carry, groups, counted, value)[4]
            if opening is None:
                opening = firsts
        if opening is None:
            return
        arrays = [pa.array([pid, pid], type=pa.int32()), pa.array([0, 1], type=pa.int32())]
        for (o_valid, o_value), (c_valid, c_value) in zip(opening, carry.groups):
            arrays.append(pa.array([o_value if o_valid else None, c_value if c_valid else None], type=pa.int64()))
        arrays += [
            pa.array([None, carry.rows], type=pa.int64()),
            pa.array([None, carry.counted], type=pa.int64()),
            pa.array([None, carry.first if carry.first_valid else None], type=pa.float64()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=names)

    return edge_scan


def ordered_scan(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    counted: str | None = None,
    value: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running values along ``order`` within each group of the integer columns ``groups``
    (NULL is a group of its own; no columns make the whole input one group).

    Adds ``rows_before`` (rows earlier in the group), ``counted_before`` (earlier rows whose
    ``counted`` column is non-NULL) and ``first_value`` (the first non-NULL ``value`` up to and
    including the row, NULL if none yet). Rows tied on every group and order column may come in
    any order among themselves.
    """
    spark = df.sparkSession
    n = num_partitions or workspace.partitions(spark)
    base_cols = df.columns
    groups = list(groups)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() == "false":
        # Without exchange reuse each scan would sample its own range bounds; keep one copy.
        ranged = ranged.persist(StorageLevel.DISK_ONLY)

    row_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in ranged.schema.fields]
        + [
            T.StructField(PID, T.IntegerType()),
            T.StructField(ROWS_BEFORE, T.LongType()),
            T.StructField(COUNTED_BEFORE, T.LongType()),
            T.StructField(FIRST_VALUE, T.DoubleType()),
        ]
    )
    scanned = ranged.mapInArrow(_row_scan_for(groups, counted, value), row_schema)
    edge_groups = [f"grp{i}" for i in range(len(groups))]
    edges = ranged.mapInArrow(_edge_scan_for(groups, counted, value), _edge_schema(len(groups)))

    # For the group opening partition p: totals of the closing runs of earlier partitions of
    # the same group. A closing row sorts after the opening row of its own partition.
    carried = Window.partitionBy(*edge_groups).orderBy("pid", "edge").rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("edge") == 1
    offsets = (
        edges.withColumns(
            {
                "off_rows": F.sum(F.when(closing, F.col("rows"))).over(carried),
                "off_counted": F.sum(F.when(closing, F.col("counted"))).over(carried),
                "off_first": F.first(F.when(closing, F.col("first_value")), ignorenulls=True).over(carried),
            }
        )
        .filter((F.col("edge") == 0) & F.col("off_rows").isNotNull())
        .select("pid", *edge_groups, "off_rows", "off_counted", "off_first")
    )
    # At most one offset row per range partition, so this broadcast is bounded by ``n``.
    cond = scanned[PID] == offsets["pid"]
    for g, e in zip(groups, edge_groups):
        cond = cond & scanned[g].cast("long").eqNullSafe(offsets[e])
    joined = scanned.join(F.broadcast(offsets), cond, "left")
    return joined.select(
        *[scanned[c] for c in base_cols],
        (scanned[ROWS_BEFORE] + F.coalesce(offsets["off_rows"], F.lit(0))).alias("rows_before"),
        (scanned[COUNTED_BEFORE] + F.coalesce(offsets["off_counted"], F.lit(0))).alias("counted_before"),
        F.coalesce(offsets["off_first"], scanned[FIRST_VALUE]).alias("first_value"),
    )
