"""Phrase collocation mining: short phrases whose words keep company more than chance would have it.

Texts are cut into pieces at punctuation and gathered into shards of one language. A shard is held
as numbers of its words, with an FM-index of the numbers read forwards and one of them backwards.
An interval of places in both stands for a phrase; one extension gives all words that may follow or
precede it, with their counts. That enumerates all phrases up to a length without looking at texts
again, and the counts of all shards add up.

Most phrases of a corpus are rare, and a frequent phrase consists of frequent ones. So a first pass
only counts hashes of words and word pairs, and a filter of fixed size made from the frequent ones
tells the second pass which phrases to extend and to spell out. What the filter lets through by
chance is dropped by the exact counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.text import read_table
from larkspur.workspace import new_run_folder

ship_with_tasks(__name__)

#: Characters that end a piece of text.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Least occurrences of a phrase.
LEAST = 10
#: A phrase goes where a longer one that holds it has at least this share of its occurrences, in percent.
COVERED = 50
#: Phrases reported for each language.
TOP = 2_000
SCORE = 1_000_000
#: Parts of a language that are ranked apart at first.
PARTS = 64
#: Bytes of text after which a task closes its largest shard.
SHARD = 6 << 20
#: Size of the filter, in bits.
FILTER_BITS = 27

# Never part of UTF-8 text, so it can stand for the end of a piece.
_BREAK = b"\xff"
_ONE = np.uint64(1)
_CLEAN = bytes(0xFF if c in BREAKS else 32 if c == 9 else c for c in range(256))


def numbered(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts``, and the texts as one row of their numbers; 0 stands between
    pieces and at both ends."""
    whole = _BREAK.join((b"", *texts, b"")).lower().translate(_CLEAN).replace(_BREAK, b" \xff ").strip()
    tokens = pc.ascii_split_whitespace(pa.array([whole], pa.binary()).view(pa.string())).values
    found = tokens.view(pa.binary()).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64)


class Index:
    """FM-index for phrases of up to three words: the transform of the text (what comes before each
    suffix, in their order), in a wavelet structure of packed bits."""

    def __init__(self, codes: np.ndarray, symbols: int):
        bits, n = max(1, (symbols - 1).bit_length()), len(codes)
        padded = np.concatenate((codes, np.zeros(2, np.int64)))
        one, two, three = padded[:n], padded[1 : n + 1], padded[2:]
        order = np.argsort((one << 2 * bits) | (two << bits) | three) if bits <= 21 else np.lexsort((three, two, one))
        before = codes[order - 1]
        #: Where the suffixes that begin with each word start.
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=symbols))))
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            packed = np.zeros(n // 64 + 1, np.uint64)
            filled = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(filled)] = filled
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.levels.append((packed, counts, n - int(counts[-1]) - int(np.bitwise_count(packed[-1]))))
            before = np.concatenate((before[~ones], before[ones]))
        # Below the last level equal words lie together.
        begins = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        self.grouped = np.zeros(symbols, np.int64)
        self.grouped[before[begins]] = begins

    def extend(self, low: np.ndarray, size: np.ndarray):
        """Every word that comes before the phrases with the intervals ``low`` .. ``low + size``:
        number of the phrase, word, start and size of the interval of both together, and how often
        smaller words come before that phrase."""
        source, high = np.arange(len(low)), low + size
        word, smaller = np.zeros((2, len(low)), np.int64)
        for packed, counts, zeros in self.levels:
            a, b = (
                counts[at >> 6] + np.bitwise_count(packed[at >> 6] & ((_ONE << (at & 63).astype(np.uint64)) - _ONE))
                for at in (low, high)
            )
            ones = b - a
            rest = high - low - ones
            with_0, with_1 = np.flatnonzero(rest), np.flatnonzero(ones)
            join = lambda x, y: np.concatenate((x[with_0], y[with_1]))
            source, word = join(source, source), join(word << 1, word << 1 | 1)
            low, high, smaller = join(low - a, zeros + a), join(high - b, zeros + b), join(smaller, smaller + rest)
        real = np.flatnonzero(word)  # no phrase reaches beyond its piece
        source, word, low, high, smaller = (x[real] for x in (source, word, low, high, smaller))
        return source, word, self.first[word] + low - self.grouped[word], high - low, smaller


def _shards(batches):
    """The texts of a task as (language, words, numbers), none much longer than SHARD bytes."""
    texts: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts.setdefault(lang, []).append(text.as_py() or b"")
            sizes[lang] = sizes.get(lang, 0) + len(texts[lang][-1])
            if sum(sizes.values()) >= SHARD:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield largest, *numbered(texts.pop(largest))
    for lang, some in texts.items():
        yield lang, *numbered(some)


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    import xxhash

    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (second >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _count_hashes(batches):
    """Counts of the words and pairs of each shard, under their hashes."""
    for lang, words, codes in _shards(batches):
        hashes, backwards = _word_hashes(lang, words), Index(codes[::-1], len(words))
        sizes = np.diff(backwards.first)
        first, second, _, n, _ = backwards.extend(backwards.first[1:-1], sizes[1:])
        found = np.concatenate((hashes[1:], _pair_hashes(hashes[first + 1], hashes[second])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.concatenate((sizes[1:], n)))], names=["hash", "n"]
        )


def _runs(codes: np.ndarray, frequent_pair: np.ndarray) -> np.ndarray:
    """``codes`` without the words that are in no frequent pair, and with a break inside every other
    pair; ``frequent_pair`` tells it of each place and the next."""
    kept = np.flatnonzero(frequent_pair | np.concatenate(([False], frequent_pair[:-1])))
    ends = ~frequent_pair[kept]
    runs = np.zeros(1 + len(kept) + int(ends.sum()), np.int64)
    runs[1 + np.arange(len(kept)) + np.cumsum(ends) - ends] = codes[kept]
    return runs


def _spell_out(often, bits: int):
    """Counts of the phrases of each shard whose words and pairs all pass the filter, and a row
    without a phrase that counts all words."""

    def run(batches):
        marks = np.frombuffer(often.value, np.uint64)

        def frequent(hashes):
            at = (hashes >> np.uint64(64 - bits)).astype(np.int64)
            return (marks[at >> 6] >> (at & 63).astype(np.uint64) & _ONE).astype(bool)

        for lang, words, codes in _shards(batches):
            total, hashes = np.count_nonzero(codes), _word_hashes(lang, words)
            common = frequent(hashes)
            common[0] = True
            codes = np.where(common, np.cumsum(common) - 1, 0)[codes]
            words, hashes = words.filter(pa.array(common)), hashes[common]
            pairs = (codes[:-1] > 0) & (codes[1:] > 0)
            pairs[pairs] = frequent(_pair_hashes(hashes[codes[:-1][pairs]], hashes[codes[1:][pairs]]))
            runs = _runs(codes, np.append(pairs, False))
            forwards, backwards = Index(runs, len(words)), Index(runs[::-1], len(words))
            # To the right, through the text read backwards. Pairs lie in the order of their second
            # word among what begins with the first, so the other index knows their interval too.
            first, second, _, n, smaller = backwards.extend(backwards.first[1:-1], np.diff(backwards.first)[1:])
            first += 1
            # To the left, through the text read forwards.
            pair, before, _, m, _ = forwards.extend(forwards.first[first] + smaller, n)
            phrase = lambda *numbers: pc.binary_join_element_wise(*(words.take(pa.array(x)) for x in numbers), b" ")
            for phrases, counts in (
                (pa.array([None], pa.binary()), np.array([total])),
                (words[1:], np.bincount(codes, minlength=len(words))[1:]),
                (phrase(first, second), n),
                (phrase(before, first[pair], second[pair]), m),
            ):
                columns = [pa.array([lang] * len(counts), pa.string()), phrases.cast(pa.string()), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    return run


def _filter_of(hashes: DataFrame, bits: int) -> bytes:
    """A bit for each of the 2^bits prefixes of a hash, set where ``hashes`` has one."""
    slot = F.shiftrightunsigned("hash", 64 - bits)
    mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))")
    found = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(mask).alias("mask")).toArrow()
    marks = np.zeros(1 << (bits - 6), np.int64)
    marks[found["at"].to_numpy()] = found["mask"].to_numpy()
    return marks.tobytes()


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, n) of every phrase of one to three words that occurs ``least`` times or more in
    the texts of a language, and of all its words together, with a null phrase."""
    own = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    hashes = own.mapInArrow(_count_hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    often = docs.sparkSession.sparkContext.broadcast(_filter_of(hashes.filter(F.col("n") >= least), bits))
    found = own.mapInArrow(_spell_out(often, bits), "lang string, phrase string, n long")
    found = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.filter(F.col("phrase").isNull() | (F.col("n") >= least))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The phrases of two or three words that say most about each language: lang, rank, phrase, a
    (occurrences), l and r (those of its two parts), n (all words of the language) and score.

    The score is a * a / (l * r) in millionths, rounded down, for the cut into two parts where it is
    least (of equal ones the first). A phrase is left out where a longer one that occurs ``least``
    times holds it and has ``covered`` percent of its occurrences or more. Phrases lie within a
    piece of text between the marks . , ; : ! ? and line ends; case of A-Z does not count.

    Rows without a language belong to 'und'; null and empty texts have no words; repeated rows count
    as often as they occur. Ties in score go by occurrences, then by phrase. An empty table gives an
    empty result. Only the named columns are read, so others cannot clash.
    """
    spark = docs.sparkSession
    at = f"{new_run_folder(spark, 'phrases')}/counts"
    phrase_counts(docs, text, lang, least).write.parquet(at)
    every = spark.read.parquet(at)
    totals = every.filter("phrase IS NULL").select("lang", F.col("n").alias("total"))
    known = every.filter("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cut = lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("left"), joined(k + 1, F.size(words)).alias("right"))
    candidates = known.filter(F.size(words) > 1)
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)).alias("cut"))
    part = lambda side, count: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    cuts = cuts.select("lang", "phrase", "a", "cut.*").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    big = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({big(SCORE)} * {big('a')} * {big('a')}) div ({big('l')} * {big('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
    inside = F.explode(F.array(joined(F.lit(1), F.lit(2)), joined(F.lit(2), F.lit(2)))).alias("phrase")
    longer = candidates.filter(F.size(words) == 3).select("lang", "n", inside).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )
    order = [F.col("least.score").desc(), F.col("a").desc(), "phrase"]
    # The first of each of many parts, then the first of these, so that no task sorts a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    last = Window.partitionBy("lang").orderBy(*order)
    ranked = first.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", F.col("total").alias("n"), "least.score"
    )


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The main phrases of each language of the ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
