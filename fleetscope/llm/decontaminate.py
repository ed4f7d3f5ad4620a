"""Find benchmark passages in documents, also when they were edited a little.

A passage that is at most e edits away from an item of length m still shares at least m - q + 1 - q * e of its character
q-grams, and these lie within a narrow band of diagonals (position in the text minus position in the item).  Shared q-grams
are counted in overlapping bands; only the regions that reach the bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.bpe import spans
from fleetscope.llm.words import groups
from fleetscope.session import stage

#: Most bytes in a q-gram.  Short items are sought by shorter ones, so that their edits leave at least one whole.
Q = 12
#: Bytes from which an item is sought.  Shorter ones, such as a single word, stand in texts by chance.
SHORTEST = 8
#: Benchmark text that is indexed and broadcast at once.  A larger benchmark is searched in several passes.
BLOCK_BYTES = 16_000_000
TABLE_BITS = 22


def plain(text: str | None) -> bytes:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def grams(raw: bytes, q: int) -> np.ndarray:
    """A code for the ``q`` bytes from each position on."""
    n, raw = max(0, len(raw) - q + 1), raw + bytes(Q)
    first = np.ndarray((n,), "<u8", raw, strides=(1,)) & np.uint64(2 ** (8 * min(q, 8)) - 1)
    rest = np.ndarray((n,), "<u4", raw, 8, strides=(1,)) & np.uint32(2 ** (8 * max(q - 8, 0)) - 1)
    codes = first * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    return (codes + rest) * np.uint64(0xBF58476D1CE4E5B9)


def indexes(items: list[tuple[int, bytes]], edit_rate: float) -> list[PassageIndex]:
    """The benchmark items by the length of q-gram that suits them."""
    by_q: dict[int, list[tuple[int, bytes]]] = {}
    for i, text in items:
        if len(text) >= SHORTEST:
            by_q.setdefault(min(Q, len(text) // (int(len(text) * edit_rate) + 1)), []).append((i, text))
    return [PassageIndex(own, edit_rate, q) for q, own in by_q.items()]


class PassageIndex:
    """The q-grams of some benchmark items, each so long that its edits leave a q-gram whole."""

    def __init__(self, items: list[tuple[int, bytes]], edit_rate: float, q: int):
        self.items, self.q = items, q
        lengths = np.array([len(t) for _, t in self.items], np.int64)
        self.edits = (lengths * edit_rate).astype(np.int64)
        self.least = lengths - q + 1 - q * self.edits
        self.lengths, self.step = lengths, 2 * int(self.edits.max(initial=0)) + 1
        codes = [grams(t, q) for _, t in self.items]
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        at = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, np.int64)])
        codes = np.concatenate(codes or [np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.owner, self.at = owner[order], at[order]
        self.codes, self.first, self.times = np.unique(codes[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.codes >> np.uint64(64 - TABLE_BITS)] = True

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text number, item id, edits) for every item that occurs in one of the ``texts``."""
        joined = b"\0".join(texts) + b"\0"  # no normalised item holds a zero byte next to text of another document
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        codes = grams(joined, self.q)
        hits = np.flatnonzero(self.table[codes >> np.uint64(64 - TABLE_BITS)])
        found = np.minimum(np.searchsorted(self.codes, codes[hits]), len(self.codes) - 1)
        same = self.codes[found] == codes[hits]
        hits, found = hits[same], found[same]
        # A region needs at least this many hits, no further apart than the longest item with its edits.
        need, reach = int(self.least.min()), int((self.lengths + self.edits).max())
        if len(hits) < need:
            return
        dense = np.flatnonzero(hits[need - 1:] - hits[: len(hits) - need + 1] <= reach)
        marks = np.zeros(len(hits) + 1, np.int64)
        np.add.at(marks, dense, 1)
        np.add.at(marks, dense + need, -1)
        inside = np.cumsum(marks[:-1]) > 0
        hits, found = hits[inside], found[inside]
        each = spans(self.first[found], self.times[found])
        item, diagonal = self.owner[each], np.repeat(hits, self.times[found]) - self.at[each] + reach
        bands = (len(joined) + 2 * reach) // self.step + 2
        cells, counts = np.unique(item * bands + diagonal // self.step, return_counts=True)
        # Bands of two cells overlap by one, so a passage's diagonals lie within one of them.
        after = np.where(np.r_[cells[1:] == cells[:-1] + 1, False], np.r_[counts[1:], 0], 0)
        before = np.where(np.r_[False, cells[1:] == cells[:-1] + 1], np.r_[0, counts[:-1]], 0)
        item = cells // bands
        good = np.flatnonzero(counts + np.maximum(after, before) >= self.least[item])
        best: dict[tuple[int, int], int] = {}
        for k in good.tolist():
            i, low = int(item[k]), int(cells[k] % bands - 1) * self.step - reach
            budget = int(self.edits[i])
            high = low + 3 * self.step + len(self.items[i][1]) + budget
            # The bands are as wide as the longest item needs, so a short item's region can touch many short texts.
            first, last = np.searchsorted(starts, [max(0, low), min(high, len(joined)) - 1], "right") - 1
            for t in range(int(first), int(last) + 1):
                key, begin, end = (t, i), max(low, int(starts[t])), min(high, int(starts[t + 1]) - 1)
                if best.get(key) == 0 or end - begin < len(self.items[i][1]) - budget:
                    continue
                edits = distance_within(self.items[i][1], joined[begin:end], budget)
                if edits is not None:
                    best[key] = min(edits, best.get(key, edits))
        for (t, i), edits in sorted(best.items()):
            yield t, self.items[i][0], edits


def distance_within(item: bytes, region: bytes, budget: int) -> int | None:
    """Fewest edits between ``item`` and any part of ``region``; None if over the budget.

    ``region`` is a passage's band of diagonals cut from a text, so it is only a few edits longer than the item.
    """
    if item in region:
        return 0
    if not budget:
        return None
    text = np.frombuffer(region, np.uint8)
    along = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)  # the match may start anywhere
    for k, sign in enumerate(item):
        step = np.minimum(np.r_[k + 1, row[:-1] + (text != sign)], np.r_[k + 1, row[1:] + 1])
        row = np.minimum.accumulate(step - along) + along
        if row.min() > budget:
            return None
    return int(row.min())


def blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, bytes]]]:
    own, size = [], 0
    for row in benchmark.where(f"{key} IS NOT NULL").select(key, text).toLocalIterator():
        item = plain(row[1])
        if own and size + len(item) > BLOCK_BYTES:
            yield own
            own, size = [], 0
        own.append((row[0], item))
        size += len(item)
    yield own


def leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, key: str = "doc_id", text: str = "text",
          item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows (``doc_id``, ``item_id``, ``edits``) for every benchmark item that a document holds with at most ``edit_rate``
    edits per character, ignoring case and white space.

    The benchmark is indexed in blocks of bounded size, each searched in all documents; nothing is shuffled.  NULL and
    empty texts hold nothing.  Items shorter than ``SHORTEST`` bytes are not sought.  Repeated documents are each reported, and
    those without an id with NULL.
    """
    found = []
    for own in blocks(benchmark, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(indexes(own, edit_rate))

        # Arrow keeps ids whole where some are NULL.
        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                rows = [(ids[t], item, edits) for t, item, edits in occurrences(batch["text"].to_pylist(), shared.value)]
                yield pa.RecordBatch.from_arrays([pa.array(list(column), pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                                                 ["doc_id", "item_id", "edits"])

        one = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            search, "doc_id long, item_id long, edits long")
        found.append(one)
    # With several passes each one's few rows are stored, so that no two indexes are needed at a time.
    return found[0] if len(found) == 1 else reduce(DataFrame.unionByName, [stage(f) for f in found])


def occurrences(texts: list[str | None], searched: list[PassageIndex]) -> Iterator[tuple[int, int, int]]:
    """(text number, item id, edits) for every item in each of the ``texts``."""
    at = 0
    for own in groups(map(plain, texts)):
        for index in searched:
            yield from ((at + t, item, edits) for t, item, edits in index.search(own))
        at += len(own)


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item.  Each row is judged by its own text, whatever its id."""
    for own in blocks(benchmark, "item_id", "text"):
        docs = docs.where(_free_of(docs.sparkSession.sparkContext.broadcast(indexes(own, edit_rate)), text))
    return docs


def _free_of(shared: Broadcast, text: str) -> Column:
    """Whether a text holds none of the items in the broadcast indexes."""
    @F.pandas_udf("boolean")
    def free(texts: pd.Series) -> pd.Series:
        kept = np.ones(len(texts), bool)
        kept[[t for t, _, _ in occurrences(texts.tolist(), shared.value)]] = False
        return pd.Series(kept)

    return free(text)
