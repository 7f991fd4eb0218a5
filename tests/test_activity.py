"""Recent activity and item profiles against plain loops, on small tables built here."""

import math
import random
import statistics
from datetime import datetime, timedelta, timezone

import pytest

from larkspur import schemas
from larkspur.operators import activity, earlier
from larkspur.plans.activity_jobs import ItemProfileStore

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
RECORDS = "rec_id long, user_id long, item_key long, amount double, started_at timestamp"
RUN = datetime(2025, 4, 2, 5, tzinfo=timezone.utc)


def utc(time):
    return time and time.astimezone(timezone.utc)


def made_records(count=700):
    """User 0 and item 0 hold most rows; many starts fall exactly a day or a week apart, or a microsecond off."""
    rng, rows = random.Random(3), []
    for i in range(count):
        start = T0 + timedelta(hours=12 * rng.randint(-20, 60), microseconds=rng.choice([0, 0, 1, -1]))
        amount = rng.choice([None, math.nan, 0.0, 1.5, float(rng.randint(-50, 50))])
        rows.append((i, rng.choice([0, 0, 0, 1, 2, None]), rng.choice([0, 0, 0, 1, 2, 3, 4, 5, None]), amount, rng.choice([start] * 20 + [None])))
    return rows + rows[:30]


def test_recent_activity_counts_what_came_before(spark):
    rows = made_records()
    events = [r for r in rows if r[1] is not None and r[4] is not None]
    expected = []
    for rec, user, _, _, at in events:
        past = [r for r in events if r[1] == user and r[4] < at]
        week = [r for r in past if r[4] >= at - timedelta(hours=168)]
        day = [r for r in week if r[4] >= at - timedelta(hours=24)]
        items = {r[2] for r in week} - {None}
        expected.append((rec, user, at, len(day), len(week), len(items), max((r[4] for r in past), default=None)))
    got = activity.recent_activity(spark.createDataFrame(rows, RECORDS).repartition(5)).collect()
    found = [(r[0], r[1], utc(r[2]), *r[3:6], utc(r[6])) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_item_profiles_have_exact_medians(spark):
    rows, expected = made_records() + [(1, None, 77, None, None), (2, None, 78, math.nan, None)], {}
    for key in {r[2] for r in rows} - {None}:
        own = [r for r in rows if r[2] == key]
        amounts = [r[3] for r in own if r[3] is not None and not math.isnan(r[3])]
        expected[key] = (
            len(own), len({r[1] for r in own} - {None}), statistics.median(amounts) if amounts else None,
            max((r[4] for r in own if r[4]), default=None),
        )
    got = activity.item_profiles(spark.createDataFrame(rows, RECORDS).repartition(5)).collect()
    assert {r[0]: (*r[1:4], utc(r[4])) for r in got} == expected and len(got) == len(expected)


def test_a_long_group_lies_in_many_slices_and_adds_up(spark):
    rows = [(g, float(i), i % 7) for g, n in ((1, 3), (2, 900), (3, 40)) for i in range(n)]
    table = spark.createDataFrame(rows, "g long, o double, v long").repartition(4)
    got = earlier.with_earlier(table, "g", "o", sums=["v"]).collect()
    assert len(got) == len(rows)
    for r in got:
        group = [row for row in rows if row[0] == r.g]
        assert (r.v_before, r.v_total) == (sum(v for _, o, v in group if o < r.o), sum(v for _, _, v in group))
    empty = earlier.with_earlier(table.limit(0), "g", "o", sums=["v"], maxima=["o"])
    assert empty.columns == ["g", "o", "v", "v_before", "v_total", "o_before"] and empty.isEmpty()


def test_readers_see_the_profiles_of_the_last_finished_run(spark, scratch):
    profiles = lambda *keys: spark.createDataFrame([(k, 1, 1, 1.0, T0) for k in keys], schemas.ITEM_PROFILES)
    seen = lambda: sorted(r.item_key for r in store.read().collect())
    store = ItemProfileStore(spark, f"{scratch}/profiles").create()
    assert seen() == []
    store.publish(profiles(1, 2), RUN)
    assert seen() == [1, 2]
    store.publish(profiles(2, 3), RUN + timedelta(hours=1))
    assert seen() == [2, 3]
    store.publish(profiles(9), RUN)  # that run is finished
    assert seen() == [2, 3]
    broken = profiles(4).selectExpr("item_key", "records", "users", "raise_error('stopped') AS median_amount", "last_started_at")
    with pytest.raises(Exception, match="stopped"):
        store.publish(broken, RUN + timedelta(hours=2))
    assert seen() == [2, 3]
    assert store.versions.read().count() == 3
