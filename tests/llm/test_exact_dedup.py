"""Exact deduplication against a plain dictionary, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from larkspur.llm.exact_dedup import find_copies, grow_directory

# Columns named like those of the result.
SCHEMA = "doc_id long, text string, entry string, key int, id string"


def made_rows():
    rng = random.Random(3)
    texts = ["", None, "  ", "É", "é", "a", "A", "b" * 100_000, "B" * 100_000]
    texts += ["".join(rng.choices("abAB", k=rng.randint(1, 6))) for _ in range(300)]
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)] + [(1000 + i, "hot copy", None, None, "y") for i in range(150)]
    return rows + [rows[20], rows[20], (None, "a", None, None, None), (None, "alone", None, None, None), (None, None, None, None, None)]


# Short keys make different texts share one, and small buckets make the directory double.
@pytest.mark.parametrize("bits, room", [(64, 10_000), (64, 5), (3, 5), (1, 1)])
def test_groups_equal_those_of_a_dictionary(spark, bits, room):
    rows = made_rows()
    found = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), bits=bits, room=room).collect()
    groups = defaultdict(list)
    for id_, text, *_ in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(id_)
    expected = []
    for text, ids in groups.items():
        most = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, most, len(ids), digest) for i in ids]
    assert sorted(((r.id, r.keep_id, r.group_size, r.digest.hex()) for r in found), key=repr) == sorted(expected, key=repr)
    kept = [r for r in found if r.kept]
    assert sorted(r.digest.hex() for r in kept) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    assert all(r.id == r.keep_id for r in kept)


def test_an_empty_table_has_no_copies(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_overfull_buckets_are_split():
    counts = np.array([9, 0, 0, 1, 1, 1, 1, 1])
    directory = grow_directory(counts, 5)
    assert len(directory) == 8
    held = np.bincount(directory, counts)
    assert sorted(held.tolist()) == [0, 1, 4, 9]  # nine equal prefixes cannot be split further
    assert len(set(directory[4:].tolist())) == 1
    assert grow_directory(np.array([1, 1]), 5).tolist() == [0]
