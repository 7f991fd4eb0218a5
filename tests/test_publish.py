"""The blue/green publish state machine over small tables built here."""

import glob
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.plans import publish
from larkspur.sinks.serving import RegistryStore, ServingStore
from larkspur.streaming.jobs import publish_on_commit_stream, table_stream

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
RUN = datetime(2025, 1, 3, tzinfo=timezone.utc)
GOOD = "q/a/20250101-000000.parquet"
NEWER_UNCOMMITTED = "q/a/20250102-000000.parquet"


def tables(spark):
    listing = spark.createDataFrame(
        [
            (f"{GOOD}/part-0.parquet", '"e1"', T0, 10),
            (f"{GOOD}/_SUCCESS", '"e2"', T0, 0),
            (f"{NEWER_UNCOMMITTED}/part-0.parquet", '"e3"', datetime(2025, 1, 2, tzinfo=timezone.utc), 10),
        ],
        schemas.OBJECT_LISTING,
    )
    feature_rows = spark.createDataFrame(
        [
            (GOOD, 1, 1, 1.0, 0, 1.0, "1"),
            (GOOD, 1, 1, 1.0, 0, 1.0, "1"),
            (GOOD, 2, 2, 2.0, 1, 1.0, "0"),
            (GOOD, None, 3, 3.0, 2, 1.0, "1"),
            (NEWER_UNCOMMITTED, 9, 9, 9.0, 9, 9.0, "1"),
        ],
        schemas.FEATURE_ROWS,
    )
    targets = spark.createDataFrame(
        [
            ("A", "ks", "q/a/", ["item_key"]),
            ("S", "ks", "q/a", ["item_key"]),
            ("N", "ks", "q/a", ["item_key"]),
            ("X", "ks", "q/b", ["item_key"]),
            ("K", "ks", "q/a", ["item_id"]),
            ("U", "ks", "q/a", ["item_key"]),
        ],
        schemas.PUBLISH_TARGETS,
    )
    registry = spark.createDataFrame(
        [
            ("A", "A_blue", "A_green", 1, T0),
            ("A", "A_blue", "A_green", 1, T0),
            ("S", "S_t", "S_t", 1, T0),
            ("U", "U_w", None, 1, T0),
        ],
        schemas.ALIAS_REGISTRY,
    )
    serving = spark.createDataFrame(
        [(t, 7, 7, 7.0, 7, 7.0, "1", T0) for t in ("A_blue", "A_green", "S_t", "N", "U_w", "X")],
        schemas.SERVING_ROWS,
    )
    return listing, feature_rows, targets, registry, serving


def stores(spark, scratch, registry, serving):
    return (
        ServingStore(spark, f"{scratch}/serving").create(serving),
        RegistryStore(spark, f"{scratch}/registry").create(registry),
    )


def table_keys(store, table):
    return sorted(r.item_key for r in store.read_table(table).collect())


def test_publish_every_state(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, reg = stores(spark, scratch, registry, serving)
    report = {r.main_alias: r for r in publish.run_publish(spark, store, reg, listing, feature_rows, targets, RUN).collect()}

    assert report["A"].status == "flipped" and report["A"].load_table == "A_green" and report["A"].rows_loaded == 2
    assert report["S"].status == "loaded" and report["S"].load_table == "S_t"
    assert report["N"].status == "loaded" and report["N"].load_table == "N"
    assert report["X"].status == "no_snapshot" and report["X"].load_table is None
    assert report["K"].status == "bad_keys" and report["K"].rows_loaded == 0
    assert report["U"].status == "unresolved"
    assert all(r.snapshot_path in (GOOD, None) for r in report.values())

    assert table_keys(store, "A_green") == [1, 2]
    assert table_keys(store, "A_blue") == [7]
    assert table_keys(store, "S_t") == [1, 2]
    assert table_keys(store, "N") == [1, 2]
    assert table_keys(store, "U_w") == [7] and table_keys(store, "X") == [7]

    versions = reg.read().filter(F.col("main_alias") == "A").orderBy("version").collect()
    assert [(v.working_table_name, v.next_table_name, v.version) for v in versions][-1] == ("A_green", "A_blue", 2)
    assert reg.read().filter(F.col("main_alias") != "A").count() == 2

    readers = publish.read_through_alias(store, targets, reg)
    assert sorted(r.item_key for r in readers.filter("main_alias = 'A'").collect()) == [1, 2]


def test_rerun_appends_one_version_and_a_later_run_flips(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, reg = stores(spark, scratch, registry, serving)
    one = targets.filter("main_alias = 'A'")
    publish.run_publish(spark, store, reg, listing, feature_rows, one, RUN).collect()
    publish.run_publish(spark, store, reg, listing, feature_rows, one, RUN).collect()
    versions = lambda: sorted(r.version for r in reg.read().filter("main_alias = 'A'").distinct().collect())
    assert versions() == [1, 2]
    publish.run_publish(spark, store, reg, listing, feature_rows, one, RUN + timedelta(hours=1)).collect()
    assert versions() == [1, 2, 3]
    assert table_keys(store, "A_blue") == [1, 2] and table_keys(store, "A_green") == [1, 2]


def test_a_finished_publish_leaves_the_live_table_alone(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, reg = stores(spark, scratch, registry, serving)
    files = lambda: sorted((p, os.stat(p).st_mtime_ns) for p in glob.glob(f"{store.table_folder('A_green')}/*"))
    first = publish.run_publish(spark, store, reg, listing, feature_rows, targets, RUN).collect()
    loaded = files()
    again = publish.run_publish(spark, store, reg, listing, feature_rows, targets, RUN).collect()
    assert files() == loaded
    assert sorted(first) == sorted(again)


def test_roll_back_withdraws_one_snapshot_per_queue(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    bad = "q/a/20250101-120000.parquet"
    commit = [(f"{bad}/_SUCCESS", '"b"', T0 + timedelta(hours=13), 0), (f"{bad}/_SUCCESS", "", T0, 0), (f"{bad}/part-0", '"c"', T0, 5)]
    listing = listing.unionByName(spark.createDataFrame(commit, schemas.OBJECT_LISTING))
    feature_rows = feature_rows.unionByName(spark.createDataFrame([(bad, 66, 6, 6.0, 6, 6.0, "1")], schemas.FEATURE_ROWS))
    store, reg = stores(spark, scratch, registry, serving)
    publish.run_publish(spark, store, reg, listing, feature_rows, targets, RUN).collect()
    seen = lambda alias: sorted(r.item_key for r in publish.read_through_alias(store, targets, reg).filter(F.col("main_alias") == alias).collect())
    assert seen("A") == [66]

    undo = lambda at, n: {
        r.main_alias: r for r in publish.roll_back(
            spark, store, reg, at, feature_rows, targets, RUN + timedelta(hours=n), f"{scratch}/remaining-{n}"
        ).collect()
    }
    report = undo(listing, 1)
    assert {r.withdrawn_snapshot for a, r in report.items() if a != "X"} == {bad}
    assert (report["A"].restored_snapshot, report["A"].status, report["A"].rows_loaded) == (GOOD, "flipped", 2)
    assert report["K"].status == "bad_keys" and report["X"].withdrawn_snapshot is None
    assert seen("A") == [1, 2]
    left = spark.read.parquet(f"{scratch}/remaining-1")
    assert sorted(r.object_key for r in listing.exceptAll(left).collect()) == [f"{bad}/_SUCCESS"] * 2
    # Without another committed snapshot, readers keep what they have.
    report = undo(left, 2)
    assert report["A"].withdrawn_snapshot == GOOD and report["A"].status == "no_snapshot"
    assert seen("A") == [1, 2]


def test_tables_are_stored_in_the_order_of_their_keys(spark, scratch):
    listing, _, targets, registry, serving = tables(spark)
    rows = [(GOOD, k, m, d, 0, 1.0, t) for k in (3, 1, 2**60, 2**60 + 1) for m in (2, 10) for d in (0.5, float("nan"), -1.0) for t in ("b", "B")]
    keys = [["end_month", "item_key"], ["duration_hours", "kind_present", "item_key"]]
    odd = spark.createDataFrame([("A", "ks", "q/a", keys[0]), ("S", "ks", "q/a", keys[1])], schemas.PUBLISH_TARGETS)
    store, reg = stores(spark, scratch, registry, serving)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files a table
    try:
        publish.run_publish(spark, store, reg, listing, spark.createDataFrame(rows, schemas.FEATURE_ROWS), odd, RUN).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    nan_last = lambda v: (v != v, v) if v == v else (True, 0)
    for table, columns in (("A_green", keys[0]), ("S_t", keys[1])):
        stored = store.read_in_order().filter(F.col("table_name") == table).orderBy("position").collect()
        found = [tuple(nan_last(r[c]) for c in columns) for r in stored]
        assert found == sorted({tuple(nan_last(dict(zip(schemas.FEATURE_COLUMNS, r[1:]))[c]) for c in columns) for r in rows})
        assert [r.position for r in stored] == list(range(1, len(stored) + 1))
        assert len(glob.glob(f"{store.table_folder(table)}/part-*")) > 1


def test_loads_of_many_tables_are_shared_by_tasks(spark, scratch):
    names = [f"T{n:02d}" for n in range(40)]
    spark.createDataFrame([(f"{GOOD}/_SUCCESS", '"m"', T0, 0)], schemas.OBJECT_LISTING).write.parquet(f"{scratch}/object_listing.parquet")
    features = spark.createDataFrame([(GOOD, k, k, 1.0, 0, 1.0, "1") for k in (1, 2)], schemas.FEATURE_ROWS)
    targets = spark.createDataFrame([(name, "ks", "q/a", ["item_key"]) for name in names], schemas.PUBLISH_TARGETS)
    registry = spark.createDataFrame([(name, f"{name}_blue", f"{name}_green", 1, T0) for name in names], schemas.ALIAS_REGISTRY)
    serving = spark.createDataFrame([(f"{name}_blue", 7, 7, 7.0, 7, 7.0, "1", T0) for name in names], schemas.SERVING_ROWS)
    store, reg = stores(spark, scratch, registry, serving)
    publish_on_commit_stream(
        table_stream(spark, scratch, "object_listing"), f"{scratch}/watch", f"{scratch}/cp", store, reg, features, targets
    )
    seen = publish.read_through_alias(store, targets, reg).select("main_alias", "item_key").collect()
    assert sorted(map(tuple, seen)) == [(name, k) for name in names for k in (1, 2)]
    for side in ("blue", "green"):  # the tables the store began with, and those of the load
        files = glob.glob(f"{scratch}/serving/table_name=*_{side}/part-*")
        assert len({os.path.basename(f).split("-")[1] for f in files}) == 3


def test_failed_load_leaves_registry(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, reg = stores(spark, scratch, registry, serving)
    broken = feature_rows.withColumn("end_month", F.when(F.assert_true(F.lit(False)).isNull(), F.col("end_month")))
    with pytest.raises(Exception):
        publish.run_publish(spark, store, reg, listing, broken, targets.filter("main_alias = 'A'"), RUN)
    assert reg.read().filter("main_alias = 'A'").distinct().count() == 1
    assert table_keys(store, "A_blue") == [7]


def test_no_snapshot_fails_before_any_change(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, reg = stores(spark, scratch, registry, serving)
    with pytest.raises(ValueError):
        publish.publish_alias(spark, store, reg, listing, feature_rows, targets, "X", RUN)
    with pytest.raises(ValueError):
        publish.publish_alias(spark, store, reg, listing, feature_rows, targets, "K", RUN)
    assert table_keys(store, "X") == [7]
    assert reg.read().count() == 4


def test_refreshes_replace_table(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, _ = stores(spark, scratch, registry, serving)
    rows = feature_rows.filter(F.col("snapshot_key") == GOOD).drop("snapshot_key")
    publish.refresh_truncate_append(store, "A_blue", rows, RUN)
    assert table_keys(store, "A_blue") == [1, 1, 2]
    with pytest.raises(ValueError, match="confirmed"):
        publish.refresh_overwrite(store, "A_green", rows, RUN)
    publish.refresh_overwrite(store, "A_green", rows, RUN, confirm=True)
    kept = table_keys(store, "A_green")
    broken = rows.withColumn("end_month", F.when(F.assert_true(F.lit(False)).isNull(), F.col("end_month")))
    with pytest.raises(Exception):
        publish.refresh_overwrite(store, "A_green", broken, RUN, confirm=True)
    assert table_keys(store, "A_green") == kept
    assert table_keys(store, "A_green") == [1, 1, 2]
    assert table_keys(store, "S_t") == [7]
    publish.refresh_truncate_append(store, "S_t", rows.filter("item_key IS NULL"), RUN)
    assert table_keys(store, "S_t") == []


def test_load_latest_snapshot_ignores_uncommitted(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, _ = stores(spark, scratch, registry, serving)
    publish.load_latest_snapshot(store, listing, feature_rows, "q/a/", "S_t", RUN)
    assert table_keys(store, "S_t") == [1, 2]
    with pytest.raises(ValueError):
        publish.load_latest_snapshot(store, listing, feature_rows, "q/b", "X", RUN)
    assert table_keys(store, "X") == [7]


def test_reader_view_follows_flip(spark, scratch):
    listing, feature_rows, targets, registry, serving = tables(spark)
    store, reg = stores(spark, scratch, registry, serving)
    assert publish.reader_view(spark, store, reg, "A") == "A_blue"
    assert [r.item_key for r in spark.sql("SELECT item_key FROM A").collect()] == [7]
    publish.run_publish(spark, store, reg, listing, feature_rows, targets.filter("main_alias = 'A'"), RUN).collect()
    assert publish.reader_view(spark, store, reg, "A") == "A_green"
    assert sorted(r.item_key for r in spark.sql("SELECT item_key FROM A").collect()) == [1, 2]


def test_cache_and_raw_give_same_rows(spark, tables, scratch):
    from larkspur.plans.features import clean_source, source_or_cache, write_source_cache
    from larkspur.sources import read_source_records

    cache = f"{scratch}/cache.parquet"
    write_source_cache(clean_source(read_source_records(spark, tables)), cache)
    cached = source_or_cache(spark, tables, cache, use_cache=True)
    fresh = source_or_cache(spark, tables, None, use_cache=False)
    assert cached.exceptAll(fresh).count() == 0 and fresh.exceptAll(cached).count() == 0


def test_table_names_with_special_characters(spark, scratch):
    # A made-up table name holding characters Spark escapes in partition folders.
    odd = "odd/name=1%"
    serving = spark.createDataFrame([(odd, 7, 7, 7.0, 7, 7.0, "1", T0)], schemas.SERVING_ROWS)
    store = ServingStore(spark, f"{scratch}/serving").create(serving)
    assert table_keys(store, odd) == [7]
    store.truncate(odd)
    assert table_keys(store, odd) == []
    rows = spark.createDataFrame([(1, 1, 1.0, 0, 1.0, "1")], "item_key long, end_month int, duration_hours double, prior_count long, running_min double, kind_present string")
    store.append(odd, rows, RUN)
    assert table_keys(store, odd) == [1]
    assert [r.table_name for r in store.read().collect()] == [odd]
