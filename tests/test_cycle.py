"""The hourly cycle from raw rows to what readers see."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.plans import cycle, erasure, feature_jobs
from larkspur.plans.features import clean_source, feature_frame, labelled_cohort, read_snapshot
from larkspur.schemas import FEATURE_COLUMNS
from larkspur.sinks.serving import RegistryStore, ServingStore
from larkspur.sinks.snapshots import write_snapshot

RUN = datetime(2025, 4, 2, 5, tzinfo=timezone.utc)


def test_readers_see_the_prepared_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    seen = [tuple(r) for r in cycle.run_hourly_cycle(spark, tables, RUN).collect()]
    prepared = {tuple(r) for r in feature_jobs.prepare_features(spark, tables, RUN).select(*FEATURE_COLUMNS).collect()}
    assert set(seen) <= prepared
    assert sorted(r[0] for r in seen) == sorted({r[0] for r in prepared if r[0] is not None})


def test_a_newer_folder_without_marker_is_ignored(spark, scratch):
    rows = lambda key: spark.createDataFrame([(key, 1, 1.0, 1, 1.0, "1")], schemas.FEATURES)
    write_snapshot(rows(1), f"{scratch}/q/a", RUN)
    later = write_snapshot(rows(2), f"{scratch}/q/a", RUN + timedelta(hours=1))
    os.rename(f"{later}/_SUCCESS", f"{scratch}/marker")
    targets = spark.createDataFrame([("A", "ks", "q/a/", ["item_key"])], schemas.PUBLISH_TARGETS)
    store = ServingStore(spark, f"{scratch}/serving").create(
        spark.createDataFrame([("A_blue", 9, 9, 9.0, 9, 9.0, "1", RUN)], schemas.SERVING_ROWS)
    )
    versions = RegistryStore(spark, f"{scratch}/registry").create(
        spark.createDataFrame([("A", "A_blue", "A_green", 1, RUN)], schemas.ALIAS_REGISTRY)
    )
    cycle.publish_queue(spark, scratch, targets, "A", RUN + timedelta(hours=2), store, versions)
    assert [r.item_key for r in store.read_table("A_green").collect()] == [1]
    assert versions.read().agg(F.max("version")).first()[0] == 2


def test_erased_users_are_gone_from_all_that_readers_can_reach(spark, scratch, data_root):
    raw = spark.read.schema(schemas.SOURCE_RECORDS).parquet(os.path.join(data_root, "sf0.001", "source_records.parquet"))
    targets = spark.createDataFrame([(a, "ks", f"q/{a}", ["item_key"]) for a in "AB"], schemas.PUBLISH_TARGETS)
    old = [(t, 9, 9, 9.0, 9, 9.0, "1", RUN) for t in ("A_blue", "A_green", "B_blue", "B_green")]
    store = ServingStore(spark, f"{scratch}/serving").create(spark.createDataFrame(old, schemas.SERVING_ROWS))
    versions = RegistryStore(spark, f"{scratch}/registry").create(
        spark.createDataFrame([(a, f"{a}_blue", f"{a}_green", 1, RUN) for a in "AB"], schemas.ALIAS_REGISTRY)
    )
    shared = (f"{scratch}/run", targets, "A", "q/A")
    cycle.refresh_and_publish(spark, raw, *shared, RUN + timedelta(hours=1), store, versions)
    users = raw.filter("user_id IS NOT NULL").select("user_id").distinct().orderBy("user_id").limit(3)
    users = users.unionByName(spark.createDataFrame([(-5,), (None,)], "user_id long"))

    with pytest.raises(Exception, match="stopped"):
        broken = raw.withColumn("kind", F.raise_error(F.lit("stopped")).cast("string"))
        erasure.erase(spark, broken, users, *shared, RUN + timedelta(hours=2), store, versions)
    assert not os.path.exists(f"{scratch}/run/to_delete") and store.read_table("A_green").count() > 1

    path, to_delete = erasure.erase(spark, raw, users, *shared, RUN + timedelta(hours=3), store, versions)
    gone = {r.user_id for r in users.collect()} - {None}
    left = raw.filter(F.col("user_id").isNull() | ~F.col("user_id").isin(*gone))
    assert spark.read.parquet(f"{scratch}/run/source_records.parquet").count() == left.count() < raw.count()
    expected = feature_frame(labelled_cohort(clean_source(left)))
    assert sorted(map(repr, read_snapshot(spark, path).collect())) == sorted(map(repr, expected.collect()))
    sizes = {t: store.read_table(t).count() for t in ("A_blue", "A_green", "B_blue", "B_green")}
    assert sizes.pop("A_blue") == expected.filter("item_key IS NOT NULL").select("item_key").distinct().count()
    assert sizes == {"A_green": 0, "B_blue": 1, "B_green": 1}
    folders = {r.object_key.split("/")[2] for r in to_delete.collect()}
    assert folders == {"20250402-060000.parquet"}
