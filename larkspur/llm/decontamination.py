"""Benchmark decontamination: documents that hold a benchmark item, also with small changes.

An item of m characters may differ from a passage by a budget of e edits. By the q-gram lemma the
two then share at least m - q + 1 - q * e strings of q characters, and these lie on neighbouring
diagonals (place in the document less place in the item). So shared q-grams are counted in
overlapping bands of diagonals, and only regions that reach the bound are aligned, within the band.

Benchmarks are small beside a corpus. They are sent to the tasks in blocks of bounded size, one
pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.text import read_table

ship_with_tasks(__name__)

GRAM = 10
#: Edits allowed per character of an item.
EDITS = 0.08
#: Items with fewer characters allow no edits and must stand between word borders.
SHORT = 30
#: Characters of benchmark text in one pass, and of document text searched at once.
BLOCK, AT_ONCE = 1_000_000, 1 << 20

_FOUND = "id long, item_id long, start long, end long, edits int"


def _letters(text: str):
    """Code points of ``text`` in lower case with white space runs as one space, and the place of
    each in the text."""
    import numpy as np

    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 0) | (codes == 0xA0)
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    places = np.flatnonzero(keep)
    return np.where(space, 32, codes)[places], places


def _grams(codes):
    """A hash of the GRAM characters from each place on."""
    import numpy as np

    base, length, out = 0x9E3779B97F4A7C15, 1, codes.view(np.uint64)
    for bit in bin(GRAM)[3:]:  # twice the length, and one more where the next binary digit is set
        out = out[:-length] * np.uint64(pow(base, length, 1 << 64)) + out[length:] if len(out) > length else out[:0]
        length *= 2
        if bit == "1":
            out = out[:-1] * np.uint64(base) + codes[length : length + len(out) - 1].view(np.uint64) if len(out) else out
            length += 1
    return out ^ (out >> np.uint64(29))


def align(item, codes, first: int, width: int, anchored: bool = False) -> tuple[int, int]:
    """Least edits between the whole item and a passage of ``codes`` whose diagonals lie in
    first .. first + width - 1, and where that passage ends. ``anchored``: it starts at first."""
    import numpy as np

    at = np.arange(width)
    padded = np.full(len(item) + width, -1, np.int64)
    low, high = max(0, first), min(len(codes), first + len(padded))
    padded[low - first : max(low, high) - first] = codes[low:high]
    row = at.copy() if anchored else np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        new = row + (padded[i : i + width] != letter)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - at) + at
    best = int(np.argmin(row))
    return int(row[best]), first + best + len(item)


def _text(codes) -> str:
    return codes.astype("uint32").tobytes().decode("utf-32-le", "surrogatepass")


def _words_of(items: list[tuple[int, object]]):
    """An automaton that finds all of ``items`` in one pass, each text with the ids that have it."""
    import ahocorasick

    ids: dict[str, list[int]] = {}
    for key, letters in items:
        ids.setdefault(_text(letters), []).append(key)
    found = ahocorasick.Automaton()
    for text, keys in ids.items():
        found.add_word(text, (len(text), keys))
    found.make_automaton()
    return found if ids else None


class _Index:
    """The q-grams of a block of items, with the item and place of each."""

    def __init__(self, items: list[tuple[int, str]]):
        import numpy as np

        own = [(key, letters) for key, text in items for letters in [_letters(text.strip())[0]]]
        self.items = [item for item in own if len(item[1]) >= SHORT]
        self.short = _words_of([item for item in own if 0 < len(item[1]) < SHORT])
        # An index needs an item at least; this one matches no text.
        self.items = self.items or [(None, np.full(SHORT, -2, np.int64))]
        lengths = np.array([len(x) for _, x in self.items], np.int64)
        # The budget shrinks where so many edits could leave no shared q-gram.
        self.edits = np.minimum((EDITS * lengths).astype(np.int64), (lengths - GRAM) // GRAM)
        self.least = lengths - GRAM + 1 - GRAM * self.edits
        self.longest = int(lengths.max() + self.edits.max())
        grams = [_grams(x) for _, x in self.items]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.counts = np.unique(every[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def regions(self, codes) -> list[tuple[int, int]]:
        """(item, first diagonal) of each band that shares enough q-grams with an item."""
        import numpy as np

        grams = _grams(codes)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        own = self.grams[known] == grams[at]
        at, known = at[own], known[own]
        n = self.counts[known]
        one = np.repeat(self.first[known] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.item[one]
        band = (np.repeat(at, n) - self.place[one] + self.longest) // (self.edits[item] + 1)
        # A band and the next overlap by half, so that one of them holds all diagonals of a match.
        keys = item * (1 << 40) + band
        found, shared = np.unique(np.concatenate((keys, keys - 1)), return_counts=True)
        found = found[shared >= self.least[found >> 40]]
        item = found >> 40
        first = (found & ((1 << 40) - 1)) * (self.edits[item] + 1) - self.longest
        return list(zip(item.tolist(), first.tolist()))

    def match(self, codes, item: int, first: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the item on the diagonals from ``first`` on, if within budget."""
        letters, edits = self.items[item][1], int(self.edits[item])
        low = max(0, first)
        same = codes[low : first + 2 * edits + 2 + len(letters)].tobytes().find(letters.tobytes())
        if same >= 0 and same % codes.itemsize == 0:
            start = low + same // codes.itemsize
            return 0, start, start + len(letters)
        cost, end = align(letters, codes, first, 2 * edits + 2)
        if cost > edits or end > len(codes):
            return None
        _, length = align(letters[::-1], codes[max(0, end - 2 * len(letters)) : end][::-1], 0, edits + 1, anchored=True)
        return cost, max(0, end - length), end

    def short_matches(self, codes):
        """(item id, start, end) of the short items between word borders."""
        if self.short is None:
            return
        text = _text(codes)
        for last, (length, keys) in self.short.iter(text):
            start, end = last + 1 - length, last + 1
            if not (text[start - 1 : start].isalnum() and text[start].isalnum() or text[last].isalnum() and text[end : end + 1].isalnum()):
                yield from ((key, start, end) for key in keys)

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(number of the text, item id, start, end, edits) of every passage within budget."""
        import numpy as np

        # More marks than any budget keep matches from reaching into the next text.
        gap = "\x01" * (int(self.edits.max()) + 1)
        codes, places = _letters(gap.join(texts))
        begins = np.cumsum([0, *(len(t) + len(gap) for t in texts)])
        found: dict[int, set[tuple[int, int, int]]] = {}
        for low in range(0, max(1, len(codes)), AT_ONCE):
            part = codes[low : low + AT_ONCE + 2 * self.longest]
            for item, first in self.regions(part):
                if match := self.match(part, item, first):
                    found.setdefault(item, set()).add((match[0], low + match[1], low + match[2]))
        out = []
        for key, start, end in self.short_matches(codes):
            a, b = int(places[start]), int(places[end - 1]) + 1
            row = int(np.searchsorted(begins, a, "right")) - 1
            out.append((row, key, a - int(begins[row]), b - int(begins[row]), 0))
        for item, spans in found.items():
            taken: dict[int, list[tuple[int, int]]] = {}
            for cost, start, end in sorted(spans):
                a, b = int(places[start]), int(places[end - 1]) + 1
                row = int(np.searchsorted(begins, a, "right")) - 1
                if all(b <= x or y <= a for x, y in taken.setdefault(row, [])):
                    taken[row].append((a, b))
                    at = int(begins[row])
                    out.append((row, self.items[item][0], a - at, b - at, cost))
        return out


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items that have any text, in blocks of about BLOCK characters."""
    block, size = [], 0
    items = benchmark.select(F.col(key).cast("long"), F.col(text)).filter(F.length(F.trim(F.col(text))) > 0)
    for item, words in items.toLocalIterator():
        block.append((item, words))
        size += len(words)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in portions of about AT_ONCE characters, each with the number of its first."""
    first, some, size = 0, [], 0
    for i, text in enumerate(texts):
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= AT_ONCE or i == len(texts) - 1:
            yield first, some
            first, some, size = i + 1, [], 0


def _finder(items: list[tuple[int, str]]):
    def run(batches):
        index = _Index(items)
        for batch in batches:
            keys = batch.column("id")
            for first, texts in _portions(batch.column("text")):
                rows = [(keys[first + row].as_py(), *found) for row, *found in index.search(texts)]
                columns = list(zip(*rows)) if rows else [()] * 5
                types = [pa.int64()] * 4 + [pa.int32()]
                names = [f.split()[0] for f in _FOUND.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def _cleaner(items: list[tuple[int, str]], text: str):
    def run(batches):
        index = _Index(items)
        for batch in batches:
            held = {first + row for first, texts in _portions(batch.column(text)) for row, *_ in index.search(texts)}
            yield batch.filter(pa.array([i not in held for i in range(batch.num_rows)], pa.bool_()))

    return run


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per benchmark item found in a document: id, item_id, start and end (code points of
    the document, end exclusive) and edits.

    Case and the length of white space do not count. Items under SHORT characters, which differ from
    common phrases by few edits, are found only as they are and between word borders. Null and empty texts hold nothing; repeated
    documents and items are each reported; an empty table on either side gives an empty result.
    Only the named columns are read.
    """
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = own.sparkSession.createDataFrame([], _FOUND)
    for items in _blocks(benchmark, item_key, item_text):
        found = found.union(own.mapInArrow(_finder(items), _FOUND))
    return found


def without_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no benchmark item."""
    for items in _blocks(benchmark, item_key, item_text):
        docs = docs.mapInArrow(_cleaner(items, text), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the rows of the ``documents`` table hold items of the ``benchmark`` table."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
