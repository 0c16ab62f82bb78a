"""Benchmark passages that leaked into documents.

Every window of a document that is as long as a benchmark item gets a SimHash fingerprint. An
index over bit blocks finds the items within a Hamming radius of it, and the exact similarity of
the two multisets of word shingles decides. No radius covers every similar pair where shingles repeat,
so items that share enough shingles with a window are compared whatever their fingerprints. Items
longer than a document are compared with the whole of it; those are found by its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.simhash import BITS
from salesflow.llm.words import joined_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Windows of equal length that share 80 % of their shingles differ in 7 bits on average and in 21
# at most among 19,000 randomly edited passages; unrelated ones in 32.
RADIUS = 24
# Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000


def _shingles(text: str | None) -> np.ndarray:
    return joined_hashes(word_hashes((text or "").encode("utf-8", "replace"))[0], SHINGLE_WORDS)


def _counts(hashes: np.ndarray) -> dict[int, int]:
    return dict(zip(*(x.tolist() for x in np.unique(hashes, return_counts=True))))


def _window_prints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the windows of ``length`` shingles that begin at ``starts``."""
    out = np.empty(len(starts), np.uint64)
    # Windows far apart are counted separately, so that the text between them takes no memory.
    cuts = np.union1d(np.arange(0, len(starts), 4096), np.flatnonzero(np.diff(starts) > 4096) + 1)
    for at, end in zip(cuts, np.r_[cuts[1:], len(starts)]):
        some = starts[at:end]
        low = int(some[0])
        part = np.ascontiguousarray(hashes[low:int(some[-1]) + length])
        votes = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").cumsum(axis=0, dtype=np.int32)
        votes = np.vstack([np.zeros((1, BITS), np.int32), votes])
        ones = votes[some - low + length] - votes[some - low]
        out[at:end] = np.packbits(2 * ones > length, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


class ItemIndex:
    """Benchmark items by length, each length with an index of its fingerprints' bit blocks."""

    def __init__(self, ids: list, texts: list[str | None], radius: int = RADIUS):
        self.radius = radius
        edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
        self.low = np.array(edges[:-1], np.uint64)
        self.mask = np.array([(1 << (b - a)) - 1 for a, b in zip(edges, edges[1:])], np.uint64)
        hashed = [(i, _shingles(t)) for i, t in zip(ids, texts)]
        self.items = [(i, h, _counts(h)) for i, h in hashed if len(h)]
        self.length = np.array([len(h) for _, h, _ in self.items], np.int64)
        shingles = np.concatenate([h for _, h, _ in self.items] or [np.empty(0, np.uint64)])
        order = np.argsort(shingles, kind="stable")
        self.holders = np.repeat(np.arange(len(self.items)), self.length)[order]
        self.known, first = np.unique(shingles[order], return_index=True)
        self.first = np.r_[first, len(order)]
        self.by_length = {}
        for length in sorted({len(h) for _, h, _ in self.items}):
            own = np.array([k for k, (_, h, _) in enumerate(self.items) if len(h) == length])
            prints = np.array([_window_prints(self.items[k][1], np.array([0]), length)[0] for k in own], np.uint64)
            code = self._blocks(prints).ravel()
            order = np.argsort(code, kind="stable")
            self.by_length[length] = own, prints, code[order], order // (radius + 1)

    def _blocks(self, prints: np.ndarray) -> np.ndarray:
        value = (prints[:, None] >> self.low) & self.mask
        return value.astype(np.int64) * (self.radius + 1) + np.arange(self.radius + 1)

    def _near(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """(window, item) for all fingerprints within the radius: they agree in a block at least."""
        own, of_items, code, item = self.by_length[length]
        blocks = self._blocks(prints)
        low, high = np.searchsorted(code, blocks).ravel(), np.searchsorted(code, blocks, "right").ravel()
        n = high - low
        met = item[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        pairs = np.unique(np.repeat(np.repeat(np.arange(len(prints)), blocks.shape[1]), n) * len(own) + met)
        window, met = pairs // len(own), pairs % len(own)
        close = np.bitwise_count(of_items[met] ^ prints[window]) <= self.radius
        return zip(window[close].tolist(), own[met[close]].tolist())

    def _longer(self, place: np.ndarray, known: np.ndarray, least: float) -> np.ndarray:
        """Items with more shingles than a text that may still be as similar as ``least`` to it.

        ``place`` is where its shingles are among those of the items, if ``known``. Such an item
        lacks few of them, so that it holds one at least of any few more: the rarest are looked up.
        """
        size = len(place)
        lacking = int(size - 2 * size * least / (1 + least) + 1e-9)
        held = np.where(known, self.first[place + 1] - self.first[place], 0)
        rare = np.unique(place[np.argsort(held, kind="stable")[:lacking + 1]][np.sort(held)[:lacking + 1] > 0])
        met = np.unique(np.concatenate([self.holders[self.first[p]:self.first[p + 1]] for p in rare] or [self.holders[:0]]))
        return met[(self.length[met] > size) & (self.length[met] * least <= size + 1e-9)]

    def _sharing(self, place: np.ndarray, known: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
        """(item, starts of windows) where a window shares enough shingles to be as similar as ``least``."""
        at = np.flatnonzero(known)
        low, n = self.first[place[at]], self.first[place[at] + 1] - self.first[place[at]]
        met = self.holders[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        pairs = np.unique(met * len(place) + np.repeat(at, n))
        items, first = np.unique(pairs // len(place), return_index=True)
        for k, own in zip(items.tolist(), np.split(pairs % len(place), first[1:])):
            length = int(self.length[k])
            enough = int(np.ceil(2 * length * least / (1 + least) - 1e-9))
            if length > len(place) or len(own) < enough:
                continue
            dense = np.flatnonzero(own[enough - 1:] - own[:len(own) - enough + 1] < length)
            begins, ends = np.maximum(own[dense + enough - 1] - length + 1, 0), np.minimum(own[dense], len(place) - length) + 1
            if len(dense):
                yield k, np.unique(np.concatenate([np.arange(a, b) for a, b in zip(begins, ends)]))

    def search(self, text: str | None, least: float = SIMILARITY) -> dict[int, tuple[float, int]]:
        """Items found in a text: position in ``items`` to (similarity, first word)."""
        hashes = _shingles(text)
        found: dict[int, tuple[float, int]] = {}
        if not len(hashes) or not len(self.known):
            return found
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[place] == hashes
        shared = np.r_[0, np.cumsum(known)]
        if not shared[-1]:
            return found
        dense = False
        for length in self.by_length:
            if length > len(hashes):
                break
            # Sharing s of n shingles on both sides gives a similarity of s / (2n - s) at most.
            enough = 2 * length * least / (1 + least) - 1e-9
            starts = np.flatnonzero(shared[length:] - shared[:-length] >= enough)
            if not len(starts):
                continue
            dense = True
            for w, k in self._near(_window_prints(hashes, starts, length), length):
                start = int(starts[w])
                alike = self._similarity(hashes[start:start + length], k)
                if alike >= least and (k not in found or alike > found[k][0]):
                    found[k] = alike, start
        for k, starts in self._sharing(place, known, least) if dense else ():
            for start in starts.tolist() if k not in found else ():
                if (alike := self._similarity(hashes[start:start + int(self.length[k])], k)) >= max(least, found.get(k, (0.0,))[0] + 1e-12):
                    found[k] = alike, start
        for k in self._longer(place, known, least).tolist() if len(hashes) < self.length.max() else ():
            if (alike := self._similarity(hashes, k)) >= least:
                found[k] = alike, 0
        return found

    def _similarity(self, hashes: np.ndarray, k: int) -> float:
        theirs = self.items[k][2]
        both = sum(min(n, theirs.get(h, 0)) for h, n in _counts(hashes).items())
        return both / (len(hashes) + int(self.length[k]) - both)


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of about ``ITEMS_PER_PASS`` items each, so that none grows with the benchmark."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        yield ItemIndex([r["item_id"] for r in part], [r["text"] for r in part])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word)`` for every benchmark item found in a document.

    Reports the best window of each item, the first of equal ones; a document shorter than the item
    is one window. Texts that are null or blank,
    on either side, match nothing. Items of fewer than five words match as one shingle. Items
    with equal texts are all reported; repeated documents repeat their rows. Only doc_id and text,
    item_id and text are read.
    """
    columns = {"doc_id": "Int64", "item_id": "Int64", "similarity": "float64", "first_word": "int64"}
    schema = "doc_id long, item_id long, similarity double, first_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        def search(frames: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = [(d, index.items[k][0], alike, at) for d, t in zip(frame["doc_id"].astype("Int64"), frame["text"])
                        for k, (alike, at) in index.search(t).items()]
                yield pd.DataFrame(rows, columns=list(columns)).astype(columns)
        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, schema))
    return found


def holds_item(text: Column, index: ItemIndex) -> Column:
    """Whether a text holds any item of the index."""
    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(index.search(t)) for t in texts])
    return search(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    for index in _indexes(benchmark):
        docs = docs.where(~holds_item(F.col("text"), index))
    return docs
