"""Physical plans: pushed filters, pruned columns, one shared range exchange, no row UDFs."""

import os

from larkspur.plans import store_jobs
from larkspur.plans.features import clean_source, feature_frame, labelled_cohort
from larkspur.sources import read_source_records


def plan_text(df):
    """The final adaptive plan (without the initial plan printed after it)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_feature_job_plan(spark, tables):
    df = feature_frame(labelled_cohort(clean_source(read_source_records(spark, tables))))
    df.collect()
    text = plan_text(df)
    assert "BatchEvalPython" not in text
    range_exchanges = [
        line for line in text.splitlines() if "Exchange rangepartitioning" in line and "ReusedExchange" not in line
    ]
    assert len(range_exchanges) == 1
    assert "ReusedExchange" in text
    assert "PushedFilters: [IsNotNull(tags), IsNotNull(deleted), EqualTo(deleted,0), In(segment, [A,B,C]), IsNotNull(rec_id)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("props", "external_ref", "bits", "samples"):
        assert unused not in scan


def test_source_read_is_strict(spark, tables, scratch):
    bad = os.path.join(scratch, "source_records.parquet")
    read_source_records(spark, tables).drop("bits").write.parquet(bad)
    try:
        read_source_records(spark, scratch)
    except ValueError as err:
        assert "bits" in str(err)
    else:
        raise AssertionError("a file without a declared column was accepted")


def test_source_read_rejects_other_types(spark, tables, scratch):
    from pyspark.sql import functions as F

    bad = os.path.join(scratch, "source_records.parquet")
    read_source_records(spark, tables).withColumn("deleted", F.col("deleted").cast("long")).write.parquet(bad)
    try:
        read_source_records(spark, scratch)
    except ValueError as err:
        assert "deleted" in str(err)
    else:
        raise AssertionError("a file with another column type was accepted")


def test_source_read_accepts_spark_written_files(spark, tables, scratch):
    copy = os.path.join(scratch, "source_records.parquet")
    read_source_records(spark, tables).write.parquet(copy)
    assert read_source_records(spark, scratch).count() == read_source_records(spark, tables).count()


def test_source_read_rejects_local_time_stamps(spark, tables, scratch):
    from pyspark.sql import functions as F

    bad = os.path.join(scratch, "source_records.parquet")
    source = read_source_records(spark, tables)
    source.withColumn("ended_at", F.col("ended_at").cast("timestamp_ntz")).write.parquet(bad)
    try:
        read_source_records(spark, scratch)
    except ValueError as err:
        assert "ended_at" in str(err)
    else:
        raise AssertionError("a file with local date-times was accepted as instants")


def test_only_chosen_snapshots_are_read(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = store_jobs.scan_latest_snapshot(spark, tables)
        plan = plan_text(latest)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "In(snapshot_key, [" in plan.partition("PushedFilters")[2]
    assert "hashpartitioning(snapshot_key" not in plan
