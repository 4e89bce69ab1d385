"""Benchmark items that leaked into documents, also with edited words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_workers

SIMILARITY = 0.8
#: Items that are looked for in one pass over the documents; their index stays at a few MB.
BLOCK_ITEMS = 5000
#: Shorter items are compared wherever a run of their words stands; they are too short for random walks.
WALKED_WORDS = 8
#: Places of short items that are compared at a time.
BLOCK_PLACES = 1 << 16
#: Words in windows that are embedded at a time.
BLOCK_WORDS = 1 << 17
#: Random walks, samples taken from each, and positions in a sample. A window at
#: the least similarity shares some sample with its item in over 95 % of cases.
WALKS, SAMPLES, POSITIONS = 8, 6, 3
ANCHOR = 3
_TOP = np.uint64(63)  # shifts the highest bit down


def _edits(words: int) -> int:
    """Most edits that leave an item of so many words similar enough."""
    return int(words * (1 - SIMILARITY) + 1e-9)


def _intact(words: int) -> int:
    """Words in a row, ANCHOR at most, that stay intact in every similar enough copy of an item of so many words."""
    edits = _edits(words)
    return min(ANCHOR, math.ceil((words - edits) / (edits + 1)))


class _Codes(dict):
    """Codes of the items' words; every other word is 0."""

    def __missing__(self, word: str) -> int:
        return 0


class LeakIndex:
    """Benchmark items, embedded and hashed, to be looked up from the windows of a text."""

    def __init__(self, items: list[tuple[int | None, str | None]], seed: int = 1):
        self.codes = _Codes()
        self.items: list[tuple[int | None, np.ndarray]] = []
        for item_id, text in items:
            words = (text or "").lower().split()
            if words:
                self.items.append((item_id, np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words])))
        random = np.random.default_rng(seed)
        self.mixed = random.integers(0, 2**64, (WALKS, len(self.codes) + 1), np.uint64)
        # Positions are sampled as shares of the walk, whose length follows the window's.
        self.sampled = np.sort(random.random((WALKS, SAMPLES, POSITIONS)), axis=2)
        places, short = defaultdict(list), defaultdict(list)
        self.buckets: dict[tuple, set[int]] = defaultdict(set)
        for i, (_, words) in enumerate(self.items):
            if len(words) < WALKED_WORDS:
                run = _intact(len(words))
                short[len(words)] += [(anchor, i, at) for at, anchor in enumerate(self._anchors(words, run).tolist())]
                continue
            for at, anchor in enumerate(self._anchors(words).tolist()):
                places[anchor].append((len(words), at))
            for key in self._hashes(words[None, :])[0]:
                self.buckets[key].add(i)
        self.anchors = np.array(sorted(places), np.int64)
        self.places = [sorted(set(places[a])) for a in self.anchors.tolist()]
        #: By number of words: anchors in order, and for each its item, the place in it, and the item's words.
        self.short = {}
        for size, found in short.items():
            anchors, items, offsets = np.array(sorted(found), np.int64).T
            self.short[size] = anchors, items, offsets, np.array([self.items[i][1] for i in items.tolist()])

    def _anchors(self, codes: np.ndarray, length: int = ANCHOR) -> np.ndarray:
        """One number for every run of ``length`` words; 0 if one of them is in no item."""
        base = len(self.codes) + 1
        runs = [codes[i : max(0, len(codes) - length + 1) + i].astype(np.int64) for i in range(length)]
        return reduce(lambda a, b: a * base + b, runs) * reduce(np.logical_and, [r > 0 for r in runs])

    def _hashes(self, windows: np.ndarray) -> list[list[tuple]]:
        """Bucket keys of windows of equal length.

        Each random walk copies the word it stands on and steps on or stays, by
        a coin that depends on the step and the word. Texts a few edits apart
        soon walk in step again, so their copies agree in most positions. Coins
        are hashed from one number per walk and word; a table of them would grow
        with the longest item times all words.
        """
        count, size = windows.shape
        length = 2 * size  # most walks have covered their window by then
        padded = np.concatenate((windows, np.zeros((count, length), windows.dtype)), axis=1)
        numbers = self.mixed.take(padded, axis=1).ravel()
        own = np.arange(WALKS)[:, None] * padded.size
        at, visited = own + np.arange(count) * padded.shape[1], np.empty((length, WALKS, count), np.int64)
        factors = np.arange(1, 2 * length, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for step, factor in enumerate(factors):
            visited[step] = at
            at += (numbers.take(at) * factor >> _TOP).view(np.int64)
        copied = padded.ravel().take(visited[(self.sampled * length).astype(int), np.arange(WALKS)[:, None, None]] - own[:, :, None, None])
        keys: list[list[tuple]] = [[] for _ in range(count)]
        for walk in range(WALKS):
            for s in range(SAMPLES):
                for key, found in zip(keys, copied[walk, s].T.tolist()):
                    key.append((walk, s, size, *found))
        return keys

    def _short_leaks(self, codes: np.ndarray) -> dict[int, int]:
        """Fewest edits of every short item that the text contains."""
        best: dict[int, int] = {}
        for size, (anchors, items, offsets, wanted) in self.short.items():
            slack = _edits(size)
            runs = self._anchors(codes, _intact(size))
            low, high = np.searchsorted(anchors, runs, "left"), np.searchsorted(anchors, runs, "right")
            hits = np.flatnonzero(high > low)
            words = np.concatenate((np.zeros(size + slack, np.int64), codes, np.zeros(size + slack, np.int64)))
            for part in np.array_split(hits, (high - low).sum() // BLOCK_PLACES + 1):
                counts = high[part] - low[part]
                own = np.arange(counts.sum()) + np.repeat(low[part] - np.cumsum(counts) + counts, counts)
                start = np.repeat(part, counts) - offsets[own] + size
                edits = _distance(wanted[own], words[start[:, None] + np.arange(size + 2 * slack)])
                close = edits <= slack
                for i, least in np.unique(np.column_stack((items[own][close], edits[close])), axis=0).tolist():
                    best[i] = min(least, best.get(i, least))
        return best

    def leaks(self, text: str | None) -> list[tuple[int | None, int, int]]:
        """Every item that the text contains: its id, the edits at the best place, and its number of words."""
        codes = np.fromiter(map(self.codes.__getitem__, (text or "").lower().split()), np.int64)
        best = self._short_leaks(codes)
        if len(self.anchors):
            self._walked_leaks(codes, best)
        return [(self.items[i][0], edits, len(self.items[i][1])) for i, edits in sorted(best.items())]

    def _walked_leaks(self, codes: np.ndarray, best: dict[int, int]) -> None:
        """Add the fewest edits of every longer item that the text contains."""
        runs = self._anchors(codes)
        at = np.flatnonzero(runs)
        slot = np.searchsorted(self.anchors, runs[at]).clip(max=len(self.anchors) - 1)
        hit = self.anchors[slot] == runs[at]
        # An item with a fifth of its words edited still has three in a row intact, so no window is missed.
        windows: dict[int, set[int]] = defaultdict(set)
        for place, k in zip(at[hit].tolist(), slot[hit].tolist()):
            for size, offset in self.places[k]:
                windows[size].add(place - offset)
        for size, starts in windows.items():
            slack = _edits(size)
            known = np.concatenate(([0], np.cumsum(codes > 0)))
            first = np.array(sorted(starts))
            low, high = (first - slack).clip(0), (first + size + slack).clip(0, len(codes))
            first = first[known[high] - known[low] >= size - slack]  # else too few of its words are any item's
            padded = np.concatenate((np.zeros(size, np.int64), codes, np.zeros(size, np.int64)))
            for part in np.array_split(first, len(first) * size // BLOCK_WORDS + 1):
                keys = self._hashes(padded[part[:, None] + size + np.arange(size)]) if len(part) else []
                for start, own in zip(part.tolist(), keys):
                    for i in set().union(*(self.buckets.get(key, ()) for key in own)):
                        if best.get(i) != 0:
                            edits = int(_distance(self.items[i][1], codes[max(0, start - slack) : start + size + slack]))
                            if edits <= slack:
                                best[i] = min(edits, best.get(i, edits))


def _distance(item: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn the item into some part of the stretch; or of each row's item and stretch."""
    row = np.zeros((*stretch.shape[:-1], stretch.shape[-1] + 1), np.int64)
    steps = np.arange(row.shape[-1])
    for i in range(item.shape[-1]):
        new = np.empty_like(row)
        new[..., 0] = i + 1
        new[..., 1:] = np.minimum(row[..., :-1] + (stretch != item[..., i, None]), row[..., 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=-1) + steps  # insertions, all at once
    return row.min(axis=-1)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``edits``, ``item_words``, ``similarity``.

    An item counts as leaked if at most a fifth of its words, in lower case,
    have to be edited to find it in the document's whole text. The items are a
    query set: every block of at most about BLOCK_ITEMS is looked for in one
    pass over all documents. An item of under five words has to stand there as it
    is. Null texts and items count as empty; an empty item is in no document.
    Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    schema = "doc_id long, item_id long, edits int, item_words int, similarity double"
    blocks = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))
    passes = []
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = own.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(LeakIndex([(r["item_id"], r["text"]) for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (doc_id, item_id, edits, words, 1 - edits / words)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item_id, edits, words in index.value.leaks(text.as_py())
                ]
                columns = list(zip(*found)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "edits", "item_words", "similarity"]
                )

        passes.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return reduce(DataFrame.unionByName, passes)


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")
