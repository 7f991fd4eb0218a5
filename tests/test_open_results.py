"""Jobs whose result leaves a choice open or is approximate, checked by what must hold."""

import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from larkspur.plans import payload_jobs, publish_jobs, source_jobs, store_jobs


def duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("TABLE", f"'{path}'")).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def features_of(folder):
    rows = duck(f"{folder}/feature_rows.parquet", "SELECT * FROM TABLE")
    by_key = defaultdict(set)
    for r in rows:
        by_key[(r[0], r[1])].add(tuple(r[1:]))
    return rows, by_key


def test_collapse_by_key_picks_one_real_row(spark, folder):
    rows, by_key = features_of(folder)
    got = [tuple(r) for r in store_jobs.collapse_by_key(spark, folder).collect()]
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys)) == len({k for k in by_key if k[1] is not None})
    assert all(r[1:] in by_key[(r[0], r[1])] for r in got)
    again = [tuple(r) for r in store_jobs.collapse_by_key(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(again, key=repr)


def test_sort_by_keys_positions(spark, folder):
    rows, _ = features_of(folder)
    got = store_jobs.sort_by_keys(spark, folder).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.position)
    keys = [(r.snapshot_key.encode(), (r.item_key is not None, r.item_key or 0)) for r in ordered]
    assert keys == sorted(keys)


def test_publish_features_loads_snapshot_rows(spark, folder):
    got = publish_jobs.publish_features(spark, folder).collect()
    _, by_key = features_of(folder)
    keys = [r.item_key for r in got]
    assert len(keys) == len(set(keys)) and None not in keys
    snapshots = {s for (s, k) in by_key}
    assert all(any(tuple(r) in by_key[(s, r.item_key)] for s in snapshots) for r in got)


def test_approximate_reports_within_bounds(spark, folder):
    exact = dict(duck(f"{folder}/source_records.parquet",
                      "SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) FROM TABLE "
                      "WHERE started_at IS NOT NULL GROUP BY 1"))
    for r in source_jobs.distinct_users_per_day(spark, folder).collect():
        assert abs(r.users - exact[r.day]) <= 0.05 * exact[r.day]

    values = defaultdict(list)
    for s, d, m, p in duck(f"{folder}/feature_rows.parquet",
                           "SELECT snapshot_key, duration_hours, running_min, prior_count::DOUBLE FROM TABLE"):
        values[(s, "duration_hours")].append(d)
        values[(s, "running_min")].append(m)
        values[(s, "prior_count")].append(p)
    for r in store_jobs.feature_quantiles(spark, folder).collect():
        column = sorted(values[(r.snapshot_key, r.feature)])
        n = len(column)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(column) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_bits_json_and_utf8_match_python(spark, folder):
    for r in source_jobs.parse_bits(spark, folder).collect():
        try:
            value = int(r.bits, 2)
            expected = str(value) if abs(value).bit_length() <= 63 else None
        except (TypeError, ValueError):
            expected = None
        assert r.value == expected, r.bits
    objects = [json.loads(r.json) for r in source_jobs.records_as_json(spark, folder).collect()]
    assert all(len(o) == 16 for o in objects)
    assert any(o["ended_at"] is None for o in objects)

    for r in payload_jobs.decode_chunks(spark, folder).collect():
        assert isinstance(r.is_utf8, bool) and (r.is_utf8 or r.text == "")
    decoded = {(r.request_id, r.chunk_no, r.is_utf8, r.text) for r in payload_jobs.decode_chunks(spark, folder).collect()}
    for request_id, chunk_no, payload in duck(f"{folder}/payload_chunks.parquet", "SELECT request_id, chunk_no, payload FROM TABLE"):
        try:
            expected = (True, payload.decode("utf-8"))
        except UnicodeDecodeError:
            expected = (False, "")
        assert (request_id, chunk_no) + expected in decoded


def test_request_files_hold_kept_chunks_in_order(spark, folder):
    chunks = duck(f"{folder}/payload_chunks.parquet", "SELECT DISTINCT request_id, chunk_no, payload FROM TABLE")
    sentinels = {b"", b"null", b'{"detail":"Not Found"}'}
    expected = defaultdict(list)
    for request_id, chunk_no, payload in sorted(chunks, key=lambda c: (c[0], c[1], c[2])):
        if payload not in sentinels:
            expected[request_id].append(payload)
    got = {r.request_id: r for r in payload_jobs.decode_request_payloads(spark, folder).collect()}
    assert set(got) == set(expected)
    for request_id, parts in expected.items():
        content = b"".join(parts)
        row = got[request_id]
        assert bytes(row.content) == content and row.size == len(content)
        try:
            content.decode("utf-8")
            assert row.valid_utf8
        except UnicodeDecodeError:
            assert not row.valid_utf8
