"""The split per-entity scan gives exactly what a single window over each entity gives."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.operators.history import with_history
from larkspur.operators.ordered import ordered_scan
from larkspur.operators.snapshots import sort_by_keys


def skewed_rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One entity holds about half the rows; NULL entities, NULL and NaN values occur.
        user = 1 if rng.random() < 0.5 else rng.choice([None, 2, 3, 4, 5, 6, 7, 8])
        amount = rng.choice([None, float("nan"), 0.0, -1.5, 2.0, 2.0, rng.uniform(-5, 5)])
        key = None if rng.random() < 0.3 else rng.randint(1, 50)
        rows.append((i, user, amount, key))
    return rows


def brute_force(df):
    order = [F.col("amount").asc_nulls_first(), F.col("rec_id").asc_nulls_first()]
    before = Window.partitionBy("user_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("user_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        "rec_id",
        F.count("item_key").over(before).alias("prior_count"),
        F.coalesce(F.min("amount").over(upto), F.lit(0.0)).alias("running_min"),
    )


def as_map(rows):
    out = {}
    for r in rows:
        m = r.running_min
        out[r.rec_id] = (r.prior_count, "nan" if m != m else m)
    return out


def test_history_matches_single_window(spark):
    df = spark.createDataFrame(skewed_rows(), "rec_id long, user_id long, amount double, item_key long")
    expected = as_map(brute_force(df).collect())
    for parts in (1, 3, 8, 29):
        got = with_history(df, tie_breakers=("rec_id",), num_partitions=parts).select(
            "rec_id", "prior_count", "running_min"
        )
        assert as_map(got.collect()) == expected, parts


def test_hot_entity_is_split_across_partitions(spark):
    df = spark.createDataFrame(skewed_rows(), "rec_id long, user_id long, amount double, item_key long")
    scanned = ordered_scan(
        df, ["user_id"], [F.col("amount").asc_nulls_first(), F.col("rec_id")], num_partitions=8
    )
    per_task = scanned.filter(F.col("user_id") == 1).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1


def test_empty_input(spark):
    df = spark.createDataFrame([], "rec_id long, user_id long, amount double, item_key long")
    assert with_history(df, tie_breakers=("rec_id",)).count() == 0


def test_global_positions(spark):
    rows = [(k % 7, k) for k in range(500)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = sort_by_keys(df, [F.col("a"), F.col("b")], num_partitions=6).collect()
    positions = sorted(r.position for r in got)
    assert positions == list(range(1, 501))
    ordered = sorted(got, key=lambda r: r.position)
    assert [(r.a, r.b) for r in ordered] == sorted(rows)


def test_window_edge_table(spark):
    # (row_id, user_id, item_key, amount) -> (prior_count, running_min), ordered by amount
    # with NULL first, then row_id.
    rows = [(1, 1, 10, 5.0), (2, 1, None, None), (3, 1, 30, 2.0), (4, 1, 40, 2.0), (5, 2, 50, -1.0), (6, None, 60, 7.0)]
    df = spark.createDataFrame(rows, "row_id long, user_id long, item_key long, amount double")
    got = {
        r.row_id: (r.prior_count, r.running_min)
        for r in with_history(df, tie_breakers=("row_id",), num_partitions=3).collect()
    }
    assert got == {1: (2, 2.0), 2: (0, 0.0), 3: (0, 2.0), 4: (1, 2.0), 5: (0, -1.0), 6: (0, 7.0)}


def test_history_across_small_arrow_batches(spark):
    df = spark.createDataFrame(skewed_rows(1200, seed=11), "rec_id long, user_id long, amount double, item_key long")
    expected = as_map(brute_force(df).collect())
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in ("1", "7", "64"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            got = with_history(df, tie_breakers=("rec_id",), num_partitions=5).select(
                "rec_id", "prior_count", "running_min"
            )
            assert as_map(got.collect()) == expected, size
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
