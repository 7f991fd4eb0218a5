"""Jobs without a SQL statement of their result, against brute force on rows built here."""

import json
import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.functions import rows_to_json, utc_text
from larkspur.operators.quality import dedupe_records
from larkspur.plans import publish
from larkspur.sinks.serving import RegistryStore, ServingStore
from larkspur.streaming import jobs as sj

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def source_row(rec_id, ingested_minutes, amount=1.0, kind="click", tags=("a",)):
    at = T0 + timedelta(minutes=ingested_minutes)
    return (rec_id, 7, 70, amount, None, kind, "1", "A", list(tags) if tags is not None else None, 0,
            at, at, at, "ref", "101", [1.0])


def test_dedupe_records_matches_brute_force(spark):
    rows = [
        source_row(1, 0), source_row(1, 0),                      # exact repeat
        source_row(1, 5, amount=2.0),                            # later re-send wins
        source_row(2, 3, kind="view"), source_row(2, 3, kind="error"),  # tie on the latest time
        source_row(None, 1), source_row(None, 1), source_row(None, 2, amount=float("nan")),
        source_row(3, 4, tags=None), source_row(4, 4, amount=None, kind=None, tags=[None]),
    ]
    df = spark.createDataFrame(rows, schemas.SOURCE_RECORDS)
    got = dedupe_records(df).collect()

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else (tuple(v) if isinstance(v, list) else v) for v in r)

    distinct = {key(r): r for r in df.collect()}
    by_id = {}
    for r in distinct.values():
        if r.rec_id is not None:
            by_id.setdefault(r.rec_id, []).append(r)
    latest = {i: max(rs, key=lambda r: r.ingested_at).ingested_at for i, rs in by_id.items()}
    assert sorted(r.rec_id for r in got if r.rec_id is not None) == sorted(by_id)
    for r in got:
        if r.rec_id is None:
            continue
        assert r.ingested_at == latest[r.rec_id]
        assert key(r) in {key(x) for x in by_id[r.rec_id]}
    nulls = [key(r) for r in got if r.rec_id is None]
    assert sorted(nulls, key=repr) == sorted({k for k in distinct if k[0] is None}, key=repr)


def test_rows_to_json_round_trips(spark, tables):
    src = spark.read.schema(schemas.SOURCE_RECORDS).parquet(os.path.join(tables, "source_records.parquet"))
    stamps = {c: utc_text(F.col(c)).alias(f"{c}_text") for c in ("started_at", "ended_at", "ingested_at")}
    rows = src.select(rows_to_json(src).alias("json"), "*", *stamps.values()).collect()
    for r in rows:
        parsed = json.loads(r.json)
        assert list(parsed) == schemas.SOURCE_COLUMNS
        for c in schemas.SOURCE_COLUMNS:
            value = r[c]
            if c in stamps:
                assert parsed[c] == r[f"{c}_text"]
            elif isinstance(value, float):
                assert parsed[c] is None if math.isnan(value) else parsed[c] == value
            elif isinstance(value, list):
                assert parsed[c] == [None if isinstance(x, float) and math.isnan(x) else x for x in value]
            else:
                assert parsed[c] == value


def test_publish_on_commit_applies_every_commit(spark, scratch):
    def commit(day, hour):
        path = f"q/a/202503{day:02d}-{hour:02d}0000.parquet"
        at = datetime(2025, 3, day, hour, 5, tzinfo=timezone.utc)
        return path, [(f"{path}/part-0.parquet", '"d"', at, 10), (f"{path}/_SUCCESS", '"m"', at, 0)]

    snaps = [commit(3, 1), commit(3, 2), commit(3, 3)]
    listing_rows = [r for _, records in snaps for r in records]
    features = [(path, k, i, float(i), i, float(i), "1") for i, (path, _) in enumerate(snaps) for k in (1, 2, 2)]
    targets = spark.createDataFrame([("A", "ks", "q/a", ["item_key"])], schemas.PUBLISH_TARGETS)
    newer = datetime(2025, 4, 1, tzinfo=timezone.utc)  # than every commit
    registry = spark.createDataFrame([("A", "A_blue", "A_green", 1, newer)], schemas.ALIAS_REGISTRY)
    serving = spark.createDataFrame([("A_blue", 9, 9, 9.0, 9, 9.0, "1", T0)], schemas.SERVING_ROWS)
    store = ServingStore(spark, f"{scratch}/serving").create(serving)
    reg = RegistryStore(spark, f"{scratch}/registry").create(registry)

    # The listing arrives as two files in one batch.
    src = os.path.join(scratch, "src")
    for name, part in (("object_listing-1", listing_rows[:2]), ("object_listing-2", listing_rows[2:])):
        folder = os.path.join(scratch, name)
        spark.createDataFrame(part, schemas.OBJECT_LISTING).coalesce(1).write.parquet(folder)
        (data_file,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.makedirs(src, exist_ok=True)
        os.symlink(os.path.join(folder, data_file), os.path.join(src, f"{name}.parquet"))
    feature_rows = spark.createDataFrame(features, schemas.FEATURE_ROWS)
    for checkpoint in ("cp", "replayed"):  # the second run has lost its progress and repeats the batch
        sj.publish_on_commit_stream(
            sj.table_stream(spark, src, "object_listing"), f"{scratch}/watch", f"{scratch}/{checkpoint}",
            store, reg, feature_rows, targets,
        )
    versions = sorted((r.version, r.working_table_name) for r in reg.read().distinct().collect())
    assert versions == [(1, "A_blue"), (2, "A_green"), (3, "A_blue"), (4, "A_green")]
    live = {r.item_key: r.end_month for r in store.read_table("A_green").collect()}
    assert live == {1: 2, 2: 2}
    standby = {r.item_key: r.end_month for r in store.read_table("A_blue").collect()}
    assert standby == {1: 1, 2: 1}


def test_each_commit_is_one_load_also_after_a_stop(spark, scratch):
    loads = []

    class Store(ServingStore):
        """Notes each load, and stops before the third one at first."""

        def replace_tables(self, rows, *more):
            self.note({r.table_name for r in rows.select("table_name").distinct().collect()})
            super().replace_tables(rows, *more)

        def truncate(self, table):
            self.note({table})
            super().truncate(table)

        def note(self, names):
            if len(loads) == 2 and "stopped" not in loads:
                loads.append("stopped")
                raise RuntimeError("stopped")
            loads.append(names)

    at = lambda hour: datetime(2025, 3, 3, hour, tzinfo=timezone.utc)
    paths = [f"q/a/20250303-{hour:02d}0000.parquet" for hour in range(4)]
    listing = [(f"{path}/_SUCCESS", '"m"', at(hour), 0) for hour, path in enumerate(paths)]
    # The newest snapshot has no row with a key, so readers must see an empty table.
    features = [(path, None if path == paths[3] else hour, 1, 1.0, 1, 1.0, "1") for hour, path in enumerate(paths)]
    targets = spark.createDataFrame([("A", "ks", "q/a", ["item_key"])], schemas.PUBLISH_TARGETS)
    store = Store(spark, f"{scratch}/serving").create(spark.createDataFrame([("A_blue", 9, 9, 9.0, 9, 9.0, "1", T0)], schemas.SERVING_ROWS))
    reg = RegistryStore(spark, f"{scratch}/registry").create(spark.createDataFrame([("A", "A_blue", "A_green", 1, T0)], schemas.ALIAS_REGISTRY))
    spark.createDataFrame(listing, schemas.OBJECT_LISTING).write.parquet(f"{scratch}/object_listing.parquet")

    run = lambda: sj.publish_on_commit_stream(
        sj.table_stream(spark, scratch, "object_listing"), f"{scratch}/watch", f"{scratch}/cp", store, reg,
        spark.createDataFrame(features, schemas.FEATURE_ROWS), targets,
    )
    with pytest.raises(Exception, match="stopped"):
        run()
    assert sorted(r.item_key for r in publish.read_through_alias(store, targets, reg).collect()) == [1]
    run()
    assert loads == [{"A_green"}, {"A_blue"}, "stopped", {"A_green"}, {"A_blue"}]
    assert sorted(r.version for r in reg.read().collect()) == [1, 2, 3, 4, 5]
    assert publish.read_through_alias(store, targets, reg).count() == 0


def test_purge_reports_and_keeps_other_keys(spark):
    from larkspur.operators.manifest import listing_after_purge, purge_report

    at = datetime(2025, 3, 3, tzinfo=timezone.utc)
    listing = spark.createDataFrame(
        [("q/a.parquet/_temporary/0/p", '"e"', at, 1), ("q/a.parquet/_temporary/0/p", '"e"', at, 1),
         ("q/a.parquet/part-0", '"f"', at, 2), ("q/b.parquet/_SUCCESS", "", at, 0)],
        schemas.OBJECT_LISTING,
    )
    keys = spark.createDataFrame([("q/a.parquet/_temporary/0/p",), ("q/missing",), ("q/missing",)], "object_key string")
    report = {r.object_key: r.found for r in purge_report(listing, keys).collect()}
    assert report == {"q/a.parquet/_temporary/0/p": True, "q/missing": False}
    left = sorted(tuple(r) for r in listing_after_purge(listing, keys).collect())
    assert left == sorted(tuple(r) for r in listing.collect() if r.object_key != "q/a.parquet/_temporary/0/p")
