"""Records of downloads against plain Python, on made-up exports cut at every place."""

import random

import pytest

from larkspur import schemas
from larkspur.operators.download_lines import parse_record
from larkspur.operators.payloads import SENTINEL_PAYLOADS
from larkspur.plans.payload_jobs import load_records

LINES = [
    b'{"id": 1, "ok": true, "name": "a\\u00e9\\n", "blob": ""}', b"  \t\r", b"", b"null", b"[1]", b'{"id": 1} {"id": 2}',
    b' {"id": 9223372036854775808, "ok": 1, "name": null}\r', b'{"id": 2.0, "blob": {"a": [1, 2]}}', b'{"id": NaN}', b"\xff{}",
    b"{'id': 3}", b'{"id": 01}', "{\"name\": \"é€\U0001f600\"}".encode(), b'{"name": "\\ud800"}', b"{}", b'{"ID": 5, "id": -7}',
    b'{"x": ' + b"9" * 5000 + b', "id": 4}', b'{"blob": "' + b"y" * 3000 + b'"}',
]


@pytest.mark.parametrize("line, record", [
    (LINES[0], (1, True, "aé\n", "")), (LINES[6], (None, None, None, None)), (LINES[7], (None, None, None, None)),
    (LINES[12], (None, None, "é€\U0001f600", None)), (LINES[15], (-7, None, None, None)), (LINES[16], (4, None, None, None)),
    *((line, None) for line in LINES[3:6] + LINES[8:12]), (b'{"a":' * 200_000, None), (b'{"a": "\t"}', None), (b"\xc2\xa0{}", None),
])
def test_strict_records(line, record):
    assert parse_record(line) == record


def test_lines_survive_any_cut(spark, scratch):
    rng = random.Random(8)
    rows, expected, rejected = [], [], []
    for request in range(12):
        # The last request has very many chunks, over several blocks.
        lines = rng.choices(LINES, k=rng.randint(1, 12) if request < 11 else 400)
        content = b"\n".join(lines) + rng.choice([b"", b"\n"])
        cuts = sorted(rng.sample(range(1, len(content)), min(len(content) - 1, 700 if request == 11 else rng.randint(0, 9))))
        parts = [content[a:b] for a, b in zip([0, *cuts], [*cuts, len(content)])]
        if any(part in SENTINEL_PAYLOADS for part in parts):
            parts = [content + b"\n"]
        rows += [(request, i, "u", part, None) for i, part in enumerate(parts)]
        rows += [(request, len(parts), "u", b"null", None), (request, 0, "u", parts[0], None)]
        for number, line in enumerate(content.split(b"\n"), 1):
            if line.strip(b" \t\r"):
                record = parse_record(line)
                (rejected if record is None else expected).append((request, number, *(record or (line,))))
    chunks = spark.createDataFrame(rows, schemas.PAYLOAD_CHUNKS).repartition(5)
    valid, invalid = load_records(chunks, f"{scratch}/out")
    assert sorted(map(tuple, valid.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted((r[0], r[1], bytes(r[2])) for r in invalid.collect()) == sorted(rejected)
    assert valid.columns == ["request_id", "line_no", "id", "ok", "name", "blob"]
    assert invalid.columns == ["request_id", "line_no", "line"]


def test_no_chunks_give_no_records(spark, scratch):
    empty = spark.createDataFrame([], schemas.PAYLOAD_CHUNKS)
    assert [t.count() for t in load_records(empty, f"{scratch}/none")] == [0, 0]
