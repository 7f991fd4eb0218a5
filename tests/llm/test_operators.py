"""Text operators against plain Python on small tables that hold odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from larkspur.llm import (
    components,
    decontamination,
    packing,
    quality_classifier,
    quality_rules,
    quotations,
    secrets,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up rows: nulls, blanks, repeats, ties, one long text, and columns named like results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, start long, counts string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(45)
    texts = [None, None, "", "  \n\t ", "a", "a b", "ä\x0bß c", "x " * 90, prose(9000)]
    texts += [prose(60), prose(80) + " " + shared + " " + prose(9), shared + "\n" + prose(70), shared.upper()]
    texts += ["\n".join([prose(12)] * 3 + [prose(40)]) for _ in range(3)]
    texts += [prose(rng.randint(1, 400)) for _ in range(30)]
    texts += texts[9:12]
    made = [(i, t, [None, "en", "de"][i % 3], "s", None, 0.5, 7, "x") for i, t in enumerate(texts)]
    return made + [made[10], (None, texts[9], None, None, 3, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(got, expected):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_quality_counts(docs, none, rows):
    def counts(text):
        words, text = WORD.findall(text or ""), text or ""
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    judged = quality_rules.judge(docs, ["doc_id"]).collect()
    _same([r[:6] for r in judged], [(r[0], *counts(r[1])) for r in rows])
    assert all(not r.kept for r in judged if r.base_failed)
    assert quality_rules.judge(none, ["doc_id"]).count() == 0
    assert quality_rules.passing(docs).columns == docs.columns


def test_quality_outliers_go_and_their_group_stays(spark):
    rng = random.Random(1)
    text = lambda tail: " ".join("w" * rng.randint(2, 8) + str(rng.random()) + tail for _ in range(200))
    made = [(i, text("###|||" if i % 20 == 0 else ""), "en", "s") for i in range(400)]
    kept = quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert {r.doc_id for r in kept.filter("kept").collect()} == {i for i in range(400) if i % 20}


def test_small_groups_have_their_own_normal(spark):
    # Made-up texts: one small source is full of symbols, and so is one text of a source with few rows.
    rng = random.Random(7)
    text = lambda tail: " ".join("w" * rng.randint(2, 8) + str(rng.random()) + tail for _ in range(100))
    made = [(text("###|||" if source == 5 else ""), "en", f"s{source}") for source in range(6) for _ in range(40)]
    made += [(text("###|||"), "de", "few"), *((text(""), "de", "few") for _ in range(3)), *((text(""), "de", "more") for _ in range(40))]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge(rows, ["doc_id"]).filter("NOT kept").collect()} == {240}


def test_secrets(spark, none):
    # Invented credentials, in forms that the patterns and the entropy scan must tell apart.
    key = "AKIA" + "Q7" * 9
    text = f'é password: "hunter22x" TOKEN=abc {key} and {"0a1b" * 7} then Zx9+Qm3/Lp7Vr2Kd8Ws5Tn1Yb6 end'
    uuid = "id 123e4567-e89b-42d3-a456-426614174000 here"
    made = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, uuid)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(made).collect()}
    assert found[2] == found[3] == found[4] == []
    named = [(secrets.KINDS[rank], text[start:end]) for start, rank, end in found[1]]
    assert named[:3] == [("assign", 'password: "hunter22x'), ("access", key), ("hex", "0a1b" * 7)]
    assert named[3][0] == "entropy" and named[3][1] in "Zx9+Qm3/Lp7Vr2Kd8Ws5Tn1Yb6"
    masked = {r.doc_id: r.text for r in secrets.without_secrets(made).collect()}
    assert masked[2] is None and masked[3] == "" and masked[4] == uuid
    assert masked[1].startswith('é [secret]" TOKEN=abc [secret] and [secret] then') and masked[1].endswith(" end")
    assert secrets.without_secrets(none).count() == 0


def test_random_lower_case_is_a_secret(spark):
    # Invented random strings, alone and with a short ending, and harmless paths and slugs.
    rng = random.Random(4)
    made = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=32)) + end for end in ("", "-1") for _ in range(100)]
    plain = ["docs/2024/01/release-notes", "how-to-bake-bread-in-2024"]
    texts = spark.createDataFrame([(i, f"key {t} end") for i, t in enumerate(made + plain)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(texts).filter("size(secrets) > 0").collect()}
    assert found == set(range(len(made)))


def test_secrets_right_after_ids_are_found(spark):
    # Invented ids, each joined to an invented random secret.
    secret = "Zx9Qm3Lp7Vr2Kd8Ws5Tn1Yb6Hf4Jc0Ga"
    made = [(0, f"é {'0a1b' * 8}_{secret} end"), (1, f"AKIA{'Q7' * 8}/{secret} end"), (2, f"token={secret} end")]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.without_secrets(texts).collect()}
    assert all(secret[i : i + 8] not in text for text in masked.values() for i in range(len(secret) - 7))
    kinds = {r.doc_id: [secrets.KINDS[s["rank"]] for s in r.secrets] for r in secrets.find_secrets(texts).collect()}
    assert kinds == {0: ["hex", "entropy"], 1: ["access", "entropy"], 2: ["assign"]}


def test_simhash_components(spark, docs, none, rows):
    import xxhash

    def print_of(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lower)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs).collect()
    prints = {r[0]: print_of(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    _same([(r.id, r.component_id) for r in found], [(r[0], group.get(r[0])) for r in rows])
    assert simhash.near_duplicates(none).count() == 0
    assert {r.doc_id for r in simhash.without_duplicates(docs).collect()} == set(group.values()) | {None}


def test_links_of_crowded_and_sparse_fingerprints(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base[:3] for _ in range(120)} | set(base)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    root = {p: p for p in signed}
    near = {p: [q for q in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= 2] for p in signed}
    changed = True
    while changed:
        new = {p: min(root[q] for q in near[p]) for p in signed}
        changed, root = new != root, new
    assert {p: got.get(p, p) for p in signed} == root


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 22, 300)
    other = words ^ (1 << rng.integers(0, 22, 300)) ^ (1 << rng.integers(0, 22, 300))
    for a, b in zip(simhash.codeword_keys(words, 22).tolist(), simhash.codeword_keys(other, 22).tolist()):
        assert set(a) & set(b) - {-1}
        assert len(set(a) - {-1}) <= 6


def test_packing_round_trip(docs, none, rows):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = lambda t: [*reference.encode(t or "", add_special_tokens=False).ids, packing.END]
    packed = packing.pack(docs, packing.read_vocabulary()).collect()
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    expected = []
    for r in rows:
        whole = ids(r[1])
        cuts = [0, *range((len(whole) - 1) % 1024 + 1, len(whole) + 1, 1024)]
        expected += [(r[0], i, a, b - a, crc(whole[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    _same([r[:5] for r in packed], expected)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(none, packing.read_vocabulary()).count() == 0


@pytest.mark.parametrize("counts", [{}, {7: 1}, {1024: 3}, {513: 9}, {400: 5, 224: 5, 200: 10}, {i: i % 5 for i in range(1, 1025)}])
def test_plan_uses_every_piece(counts):
    used = Counter()
    patterns = packing.plan(counts)
    for lengths, n in patterns:
        assert n > 0 and sum(lengths) <= 1024
        for x in lengths:
            used[x] += n
    assert used == Counter({k: v for k, v in counts.items() if v})
    best_fit = packing._plan(counts, 1024, 0)
    assert sum(n for _, n in patterns) <= sum(n for _, n in best_fit)


def test_short_items_are_found_between_word_borders(spark):
    items = ["Go on", "two  wrongs.", "a question of 29 characters?!", "  ", None, "go ON"]  # of 5, 12 and 29 characters
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["Then go\non and on", "cargo on deck", "Go one", "GO ON", "Two wrongs. A question of 29  characters?!", "a question of 30 characters?!", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.id, r.item_id, texts[r.id][r.start : r.end]) for r in decontamination.find_passages(docs, bench).collect())
    assert found == [
        (0, 0, "go\non"), (0, 5, "go\non"), (3, 0, "GO ON"), (3, 5, "GO ON"),
        (4, 1, "Two wrongs."), (4, 2, "A question of 29  characters?!"),
    ]
    assert {r.doc_id for r in decontamination.without_passages(docs, bench).collect()} == {1, 2, 5, 6, 7}


def test_decontamination(spark, docs, none):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
    items = [" ".join(word() for _ in range(n)) for n in (8, 30, 60)]
    edited = items[2][:50] + "#" + items[2][52:200] + items[2][203:]
    texts = ["x " * 50 + items[1].upper() + " end", edited, items[0].replace(" ", " \n "), items[1][: len(items[1]) // 2], None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "the end")], "item_id long, text string")
    found = {(r.id, r.item_id): r for r in decontamination.find_passages(made, bench).collect()}
    assert set(found) == {(0, 1), (1, 2), (2, 0)}
    assert (found[0, 1].start, found[0, 1].end, found[0, 1].edits) == (100, 100 + len(items[1]), 0)
    assert 0 < found[1, 2].edits <= 6
    assert {r.doc_id for r in decontamination.without_passages(made, bench).collect()} == {3, 4, 5}
    assert decontamination.without_passages(docs, bench.limit(0)).count() == docs.count()
    assert decontamination.find_passages(none, bench).count() == 0


def _without_repeated(rows):
    texts = [WORD.findall(r[1] or "") for r in rows]
    often = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    expected = []
    for row, words in zip(rows, texts):
        gone = {i + k for i in range(len(words) - 34) if often[tuple(words[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((row[0], len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return expected


def test_repeated_passages(docs, none, rows):
    expected = _without_repeated(rows)
    found = substring_dedup.remove_repeated(docs)
    _same(found.select("id", "n_words", "n_removed", "kept_sha256").collect(), expected)
    assert any(e[2] for e in expected) and substring_dedup.remove_repeated(none).count() == 0


def test_phrase_in_many_passages_makes_no_large_index(spark, monkeypatch):
    # Made-up texts around one phrase; every tenth repeats the passage of the one before.
    rng = random.Random(6)
    prose = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    words = prose(5000).split()
    hashes, first, *_ = substring_dedup.anchor_runs([w.encode() for w in words], substring_dedup.ANCHOR)
    at = first[np.argmin(hashes.view(np.uint64))]  # the group of words that becomes an anchor wherever it stands
    phrase, made = " ".join(words[at : at + substring_dedup.ANCHOR]), []
    for i in range(300):
        around = around if i % 10 == 9 else f"{prose(30)} {phrase} {prose(30)}"
        made.append((i, f"{prose(5)} {around} {prose(5)}"))
    judge = substring_dedup.repeated_windows

    def bounded(codes, *others):
        assert len(codes) < 5000, "one index holds too many words"
        return judge(codes, *others)

    monkeypatch.setattr(substring_dedup, "repeated_windows", bounded)
    monkeypatch.setattr(substring_dedup, "SHARD", 1000)
    monkeypatch.setattr(substring_dedup, "CROWD", 20, raising=False)
    found = substring_dedup.remove_repeated(spark.createDataFrame(made, "doc_id long, text string"))
    expected = _without_repeated(made)
    _same(found.select("id", "n_words", "n_removed", "kept_sha256").collect(), expected)
    assert sum(e[2] > 0 for e in expected) == 60


def test_archives_read_back(spark, scratch):
    page = "<p>" + "same " * 40 + "</p>"
    made = [(i, f"https://www.Site{i % 4}.example.com/a b?{i}", page if i % 3 == 0 else f"<p>{i}</p>\r\n\r\n") for i in range(900)]
    made += [(900, None, None), (901, "", page), (902, "no address\n", "tiny"), (903, "http://x.example/", "tiny")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    archives = warc.write_archives(pages, scratch)
    expected = []
    for i, _, html in made:
        data = (html or "").encode()
        again = html == page and i != 0
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 0 if again else None))
    _same(warc.read_captures(pages, archives).collect(), expected)
    unknown = spark.createDataFrame([(5, "https://nowhere.example/")], "page_id long, url string")
    assert warc.read_captures(unknown, archives).count() == 0
    assert warc.read_captures(unknown, warc.write_archives(pages.limit(0), scratch)).count() == 0


def test_quoted_messages(spark):
    # An invented exchange with nested quotes, a quote of nobody, and a message without a place.
    made = [
        (1, 0, "Shall we meet?\nAt noon?"), (1, 1, "> at  NOON?\nFine by me."), (1, 2, ">> At noon?\n> Fine by me.\n\nGood."),
        (1, 3, "> Shall we meet?\nNo."), (1, 4, "> never said\nHm."), (2, 0, None), (2, 1, ""), (None, 0, "> Good.\nx"), (1, 1, "> at  NOON?\nFine by me."),
    ]
    chats = spark.createDataFrame(made, "conv_id long, turn long, text string")
    linked = quotations.link_quotes(chats)
    _same(linked.collect(), [
        (1, 0, "Shall we meet?\nAt noon?", None, 0, 0), (1, 1, "Fine by me.", 0, 0, 1), (1, 2, "Good.", 1, 0, 2), (1, 3, "No.", 0, 0, 1),
        (1, 4, "Hm.", None, 4, 1), (2, 0, None, None, 0, 0), (2, 1, "", None, 1, 0), (None, 0, "x", None, None, 1), (1, 1, "Fine by me.", 0, 0, 1),
    ])
    assert quotations.link_quotes(chats.limit(0)).count() == 0


def test_quotes_belong_to_the_latest_message_with_the_passage(spark):
    # Invented exchanges: a repeated word, a missing message, and a passage whose last line is said again.
    made = [
        (1, 0, "Thanks"), (1, 1, "Sure."), (1, 2, "Thanks"), (1, 3, "> Thanks\nBye."),
        (2, 0, "Start here"), (2, 2, ">> Start here\n> not in the table\nOk."),
        (3, 0, "It works.\nThanks"), (3, 1, "Thanks"), (3, 2, "> It works.\n> Thanks\nGood."),
    ]
    linked = quotations.link_quotes(spark.createDataFrame(made, "conv_id long, turn long, text string"))
    answers = {(r.conv_id, r.turn): r.answers for r in linked.filter("answers IS NOT NULL").collect()}
    assert answers == {(1, 3): 2, (2, 2): 0, (3, 2): 0}


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    machine = quality_classifier.Machine(0.3, rng.normal(size=9), rng.normal(size=(2, 9)), None)
    places, values = np.array([1, 4, 7, 8]), rng.normal(size=4)
    odds, _ = machine.raw(places, values, np.array([0]))
    pairs = sum(
        machine.factors[:, places[i]] @ machine.factors[:, places[j]] * values[i] * values[j] for i in range(4) for j in range(i)
    )
    assert odds[0] == pytest.approx(0.3 + machine.weights[places] @ values + pairs)


def held_out_pairs(spark, data_root, job, target):
    """(predicted, labelled) of every held-out document."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job.score_documents(spark, folder).join(labels, "doc_id").filter("held_out").select("predicted", target)
    return [tuple(r) for r in scored.collect()]


def test_held_out_quality(spark, data_root):
    pairs = held_out_pairs(spark, data_root, quality_classifier, "quality")
    assert sum(a == b for a, b in pairs) >= 0.97 * len(pairs)


def test_held_out_toxic_texts_are_found_and_clean_ones_left_alone(spark, data_root):
    # Few texts are toxic, so the share of right answers would say little.
    pairs = held_out_pairs(spark, data_root, toxicity, "toxic")
    found = pairs.count((1, 1))
    assert found >= 0.85 * sum(label == 1 for _, label in pairs)
    assert found >= 0.95 * sum(predicted for predicted, _ in pairs)


def test_scores_of_odd_texts(docs, none, rows):
    for model in (quality_classifier.fit([], []), toxicity.fit([], [], [])):
        scores = quality_classifier.score(docs, model).collect()
        assert len(scores) == len(rows) and all(s.score == 0.5 for s in scores)
        assert quality_classifier.score(none, model).count() == 0


def test_identity_terms_do_not_decide():
    # Made-up sentences in which one group is mostly mentioned next to insults.
    bad = ["those muslims are vile scum", "muslims and their vile lies"] * 20 + ["christians are vile"] * 2
    good = ["christians sang in the choir", "the choir sang well"] * 20 + ["muslims opened a bakery"] * 2
    texts, labels = bad + good, [1.0] * len(bad) + [0.0] * len(good)
    buckets = [toxicity.word_buckets(t, toxicity.STEM) for t in texts]
    swapped = [None if (o := toxicity.counterfactual(t)) is None else toxicity.word_buckets(o, toxicity.STEM) for t in texts]
    gap = lambda model: abs(np.subtract(*model.score(["muslims bake bread", "christians bake bread"])))
    fair, plain = (toxicity.fit(buckets, swapped, labels, fairness) for fairness in (toxicity.FAIRNESS, 0.0))
    assert gap(fair) < 0.5 * gap(plain)
    assert fair.score(["vile scum"])[0] > 0.5 > fair.score(["muslims bake bread"])[0]


def test_penalty_halves_false_alarms_on_neutral_mentions():
    # Made-up sentences: insults mostly name the first term of a line, neutral ones mostly the second.
    insults = ["{} are vile scum", "nobody wants those vile {} here", "{} and their stupid lies"]
    neutral = ["{} opened a bakery", "the {} sang in a choir", "a letter from the {} arrived", "we met some {} at the lake"]
    pairs = [("muslims", "christians"), ("women", "men"), ("immigrants", "natives")]
    texts, labels = [], []
    for often, rarely in pairs:
        bad = [t.format(often) for t in insults] * 12 + [t.format(rarely) for t in insults]
        good = [t.format(rarely) for t in neutral] * 12 + [neutral[0].format(often)]
        texts += bad + good
        labels += [1.0] * len(bad) + [0.0] * len(good)
    words = lambda text: toxicity.word_buckets(text, toxicity.STEM)
    swapped = [words(other) if (other := toxicity.counterfactual(t)) else None for t in texts]
    unseen = ["{} read books", "two {} waited for a bus", "{} planted trees in spring"]
    mentions = [t.format(often) for t in unseen for often, _ in pairs]
    nobody = [t.format("people") for t in unseen for _ in pairs]

    def alarms(fairness):
        """Neutral mentions that are flagged, and how much naming the group adds to their scores."""
        model = toxicity.fit([words(t) for t in texts], swapped, labels, fairness)
        assert (model.score([t.format(rarely) for t in insults for _, rarely in pairs]) > toxicity.THRESHOLD).all()
        scores = model.score(mentions)
        return int((scores > toxicity.THRESHOLD).sum()), float((scores - model.score(nobody)).mean())

    (flagged, added), (flagged_without, added_without) = alarms(toxicity.FAIRNESS), alarms(0.0)
    assert flagged_without == len(mentions) and flagged < 0.5 * flagged_without
    assert added < 0.5 * added_without
