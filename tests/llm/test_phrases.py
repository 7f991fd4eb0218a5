"""Phrase mining against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from larkspur.llm import phrases

SCHEMA = "text string, lang string, phrase string, n int, rank string"


def mined(rows, least, covered, top):
    """The phrases of each language by direct counts."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in often.items():
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= covered * a for q, b in often.items()):
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_rows():
    rng = random.Random(2)
    words = ["a", "b", "c", "Da", "é", "É", "x\x1cy", "-", "new", "york", "city"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(["  ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "de", None, "und", ""]), "p", 1, None) for _ in range(120)]
    rows += [(None, "en", None, None, None), ("", "fr", None, None, None), (" .;\n", None, None, None, None), ("one", "es", None, 2, "r")]
    return rows + [("new york city " * 500, "en", None, None, None), ("b b b b b b b b b b b b b", "de", None, None, None)] + rows[:9]


def test_phrases_equal_those_counted_directly(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, covered, top in ((10, 50, 2000), (3, 90, 7)):
        found = phrases.collocations(docs, least=least, covered=covered, top=top).collect()
        assert sorted(map(tuple, found)) == mined(rows, least, covered, top)


def test_a_full_filter_changes_nothing(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    counts = lambda bits: sorted(map(tuple, phrases.phrase_counts(docs, bits=bits).collect()), key=repr)
    assert counts(6) == counts(27)  # 64 bits let nearly everything through


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_index_counts_what_comes_before():
    codes = np.array([0, 1, 2, 1, 2, 3, 0, 2, 1, 2, 0])
    index = phrases.Index(codes, 4)
    of, word, _, n, _ = index.extend(index.first[1:-1], np.diff(index.first)[1:])
    pairs = Counter((a, b) for a, b in zip(codes.tolist(), codes.tolist()[1:]) if a and b)
    assert {(a, b + 1): c for b, a, c in zip(of.tolist(), word.tolist(), n.tolist())} == pairs
