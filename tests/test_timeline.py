"""Features over time against plain loops, on small tables built here."""

import math
import random
from datetime import datetime, timedelta, timezone

from larkspur import schemas
from larkspur.operators import snapshots as snapshot_operators
from larkspur.operators import timeline

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
COMMITTED = "snapshot_path string, queue_folder string, committed_at timestamp"


def made_tables(spark, snapshots=40, keys=12):
    """Snapshots of two queues, some committed at one instant and some without rows; keys vanish and
    return, repeat and change; key 0 is in every snapshot."""
    rng = random.Random(5)
    committed = [(f"q{i % 2}/{rng.random()}", f"q{i % 2}", T0 + timedelta(hours=rng.randint(0, 15))) for i in range(snapshots)]
    rows = [("never/committed", 0, 9, 9.0, 9, 9.0, "9"), (committed[3][0], None, 1, 1.0, 1, 1.0, "1")]
    for path, _, _ in committed[2:]:
        for key in [0] + [k for k in range(1, keys) if rng.random() < 0.6]:
            for _ in range(rng.choice([1, 1, 2])):
                rows.append((path, key, rng.choice([1, 1, 2]), rng.choice([0.0, -0.0, math.nan]), 1, 1.0, "1"))
    frames = spark.createDataFrame(rows, schemas.FEATURE_ROWS).repartition(3), spark.createDataFrame(committed, COMMITTED)
    return *frames, rows, committed


def state(row):
    """The features of a row such that equal states are equal in Python; greatest row wins."""
    return tuple((1, 0.0) if isinstance(v, float) and math.isnan(v) else (0, v + 0.0 if isinstance(v, float) else v) for v in row)


def states(rows, committed):
    found = {}
    for path, key, *values in rows:
        if key is not None and any(path == c[0] for c in committed):
            found[path, key] = max(found.get((path, key), ()), state(values))
    return found


def test_events_see_the_newest_snapshot_that_holds_their_key(spark):
    feature_rows, snapshots, rows, committed = made_tables(spark)
    rng = random.Random(6)
    events = [(i, rng.choice([0, 0, 0, 5, 7, 99, None]), T0 + timedelta(hours=rng.randint(-1, 16))) for i in range(600)]
    events += [events[0], events[0], (None, 0, None)]
    table = spark.createDataFrame(events, "rec_id long, item_key long, started_at timestamp").repartition(4)
    held = states(rows, committed)
    expected = []
    for id_, key, at in events:
        past = [(when, path) for path, _, when in committed if at is not None and when <= at and (path, key) in held]
        when, path = max(past, default=(None, None))
        expected.append((id_, key, path, held.get((path, key))))
    got = timeline.known_at(table, feature_rows, snapshots).collect()
    found = [(r.rec_id, r.item_key, r.snapshot_path, state(r[5:]) if r.snapshot_path else None) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all((r.snapshot_path is None) == (r.committed_at is None) for r in got)


def test_periods_are_the_longest_runs_of_one_state(spark):
    feature_rows, snapshots, rows, committed = made_tables(spark)
    held, expected = states(rows, committed), []
    for queue in ("q0", "q1"):
        line = sorted((when, path) for path, q, when in committed if q == queue)
        for key in range(12):
            run = None
            for when, path in [*line, (None, None)]:
                now = held.get((path, key))
                if run and run[0] == now:
                    run[2] += 1
                    continue
                if run:
                    expected.append((queue, key, *run, when))
                run = [now, path, 1] if now else None
    got = timeline.state_periods(feature_rows, snapshots).collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    found = [(r[0], r[1], state(r[2:7]), r.first_snapshot, r.snapshots, utc(r.valid_to)) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    started = {path: when for path, _, when in committed}
    assert all(utc(r.valid_from) == started[r.first_snapshot] for r in got)


def test_rows_of_many_snapshots_are_joined_instead(spark, monkeypatch):
    feature_rows, snapshots, rows, committed = made_tables(spark)
    chosen = snapshots.selectExpr("queue_folder AS main_alias", "snapshot_path").unionByName(
        spark.createDataFrame([("none", None)], "main_alias string, snapshot_path string")
    )
    by_name = snapshot_operators.rows_of_snapshots(feature_rows, chosen)
    monkeypatch.setattr(snapshot_operators, "MANY_SNAPSHOTS", 5)
    joined = snapshot_operators.rows_of_snapshots(feature_rows, chosen)
    assert joined.columns == by_name.columns
    expected = sum(r[0] in {c[0] for c in committed} for r in rows)
    found = [sorted(map(repr, df.collect())) for df in (joined, by_name)]
    assert found[0] == found[1] and len(found[0]) == expected
