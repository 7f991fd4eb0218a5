"""Secret scans against plain patterns, on made-up credentials."""

import random
import re
import string
import time

import pytest

from larkspur.llm import secrets

ALPHABETS = {
    "lower hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF", "capitals": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits, "mixed": string.ascii_letters + string.digits,
}


@pytest.mark.parametrize("name", ALPHABETS)
def test_nothing_of_a_random_secret_remains(spark, name):
    rng = random.Random(name)
    # Strings without any digit are taken for names, so each has one at least.
    made = [(i, "see " + "".join(rng.choices(ALPHABETS[name], k=39)) + "7 there") for i in range(500)]
    left = [r.text for r in secrets.without_secrets(spark.createDataFrame(made, "doc_id long, text string")).collect()]
    assert set(left) == {"see [secret] there"}


def test_pattern_spans_equal_those_of_plain_patterns(spark):
    rng = random.Random(4)
    bits = ["password", "Token", "apikey", "API_KEY", "=", ":", " = ", '"', "'", "AKIA", "AKIA" + "Q7" * 9, "deadbeef" * 4, "abc", "é", "\U0001f511", " ", "\n", "x1/y.z", "secret"]
    texts = [None, ""] + ["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(400)]
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {}
    for i, text in enumerate(texts):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected[i] = sorted(found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets if s["rank"] < 3] for r in secrets.find_secrets(docs).collect()}
    assert got == expected


def test_a_long_list_of_checksums_takes_seconds(spark):
    rng = random.Random(1)
    lines = [f"{rng.getrandbits(128):032x}  file-{i}.txt" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    began = time.time()
    (row,) = secrets.without_secrets(docs).collect()
    assert time.time() - began < 30
    assert row.text == "\n".join(f"[secret]  file-{i}.txt" for i in range(20_000))
