"""Passages that repeat between documents: later copies are removed, the first one stays.

A byte goes if a string of ``WINDOW`` bytes around it also starts in a document with a smaller id.
To find such strings without sorting every suffix of the corpus, each window is looked up by its
anchor, the run of ``GRAM`` bytes in it with the smallest hash: equal windows have equal anchors.
The suffixes at anchors form a sparse suffix array that is spread over buckets. Documents stay in
chunks, which ask the buckets three times, each time about less:

1. which anchors occur in another chunk or document at all;
2. of those, which have a smaller document with the same surroundings (all windows around them are
   copies), and which occur with several surroundings;
3. for windows around the latter, which have a smaller document with the same window.

A bucket sorts what it is asked and answers from neighbours in that order: within equal strings,
the previous or next smaller document is an earlier copy. Answers are one bit each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import mixed

WINDOW, GRAM = 50, 24
_REACH = WINDOW - GRAM  # how far a window may start before its anchor
_SEGMENT = 1 << 15  # small enough for the processor's cache
_CHUNK_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).min


def _times(h: np.ndarray, places: int) -> np.ndarray:
    return h * np.uint64(pow(_STEP, places, 2**64))


def _rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM and of the WINDOW bytes that start at each byte (zeros follow the end)."""
    one = _BYTES[np.r_[data, np.zeros(WINDOW, np.uint8)]]
    by_size, size = {1: one}, 1
    while size < 32:
        h = by_size[size]
        by_size[2 * size] = _times(h[:-size], size) + h[size:]
        size *= 2
    n = len(data)
    gram = _times(by_size[16][:n], 8) + by_size[8][16:16 + n]
    window = _times(by_size[32][:n], 18) + _times(by_size[16][32:32 + n], 2) + by_size[2][48:48 + n]
    return mixed(gram), window


class Chunk:
    """Documents end to end, and the anchors of all their windows."""

    def __init__(self, frame: pd.DataFrame):
        ids = frame["doc_id"].astype("Int64").fillna(_NO_ID).tolist()
        # Rows come in another order each time they are read, and answers go by position.
        rows = sorted(zip(ids, ((t or "") for t in frame["text"])))
        texts = [t.encode("utf-8", "replace") for _, t in rows]
        self.ids = np.array([i for i, _ in rows], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.edges = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
        parts = [anchors for _, _, anchors in self.segments()]
        gram, around, at, doc, left, right = map(np.concatenate, zip(*parts)) if parts else (
            np.empty(0, kind) for kind in (np.uint64,) * 2 + (np.int64,) * 4)
        self.at, first = np.unique(at, return_index=True)
        self.gram, self.around, self.id = gram[first], around[first], self.ids[doc[first]]
        self.left, self.right = left[first], right[first]

    def segments(self) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
        """For a short stretch at a time: the starts of all windows, their anchors' positions, and
        the hash, surroundings, position, document and first and last window of each anchor."""
        total = len(self.data)
        for begin in range(0, total, _SEGMENT):
            low, high = max(0, begin - 2 * WINDOW), min(total, begin + _SEGMENT + 3 * WINDOW)
            first, last = np.searchsorted(self.edges, [low, high - 1], "right") - 1
            inner = np.clip(self.edges[first:last + 2], low, high)
            doc = np.repeat(np.arange(first, last + 1), np.diff(inner))
            start, end = self.edges[doc] - low, self.edges[doc + 1] - low
            gram, window = _rolling(self.data[low:high])
            place = np.arange(high - low)
            # The low bits tell where in the window the smallest hash is.
            least = (gram & ~np.uint64(31)) | (place & 31).astype(np.uint64)
            size = 1
            while size <= _REACH:
                more = min(size, _REACH + 1 - size)
                least = np.minimum(least[:len(least) - more], least[more:])
                size += more
            whole = (end - place >= WINDOW) & (self.ids[doc] != _NO_ID) & (place + low >= begin) & (place + low < begin + _SEGMENT)
            starts = np.flatnonzero(whole[:len(least)])
            if not len(starts):
                continue
            anchor = starts + (((least[starts] & np.uint64(31)).astype(np.int64) - starts) & 31)
            at = np.flatnonzero(np.bincount(anchor))
            left, right = np.maximum(at - _REACH, start[at]), np.minimum(at, end[at] - WINDOW)
            around = mixed(window[left] * np.uint64(_STEP) + window[right] + ((at - left) * 64 + right - left).astype(np.uint64))
            self._window, self._low = window, low
            yield starts + low, anchor + low, (gram[at], around, at + low, doc[at], left + low, right + low)

    def windows(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, hashes and document ids of the windows whose anchors are ``wanted``."""
        out = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        marked = np.zeros(len(self.data), bool)
        marked[self.at[wanted]] = True
        for starts, anchor, _ in self.segments() if wanted.any() else ():
            own = marked[anchor]
            out.append((starts[own], mixed(self._window[starts[own] - self._low])))
        starts, hashes = map(np.concatenate, zip(*out))
        return starts, hashes, self.ids[np.searchsorted(self.edges, starts, "right") - 1]


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest value of each, and where each key is among them."""
    found, where = np.unique(keys, return_inverse=True)
    least = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(least, where, values)
    return found, least, where


class Talk:
    """What one chunk asks the buckets in each round, and what it makes of the answers.

    Questions are of two kinds: is there a smaller value for this key (``smaller``), or any other
    value (``other``). Even bucket numbers answer the first kind, odd ones the second.
    """

    def __init__(self, frame: pd.DataFrame, answers: pd.DataFrame | None, buckets: int):
        self.chunk, self.buckets, self.sent = Chunk(frame), buckets, []
        self.bits = {} if answers is None else {
            (r, b): np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool)
            for r, b, x in zip(answers["round"], answers["bucket"], answers["bits"])}

    def _ask(self, turn: int, other: int, keys: np.ndarray, values: np.ndarray | None) -> np.ndarray | None:
        bucket = (keys >> np.uint64(33)).astype(np.int64) % self.buckets * 2 + other
        order = np.argsort(bucket, kind="stable")
        numbers, first = np.unique(bucket[order], return_index=True)
        groups = np.split(order, first[1:]) if len(order) else []
        if any(r == turn for r, _ in self.bits):
            out = np.zeros(len(keys), bool)
            for b, group in zip(numbers.tolist(), groups):
                out[group] = self.bits[turn, b][:len(group)]
            return out
        for b, group in zip(numbers.tolist(), groups):
            own = keys[group]
            self.sent.append((turn, b, (own if values is not None else own.astype(np.uint32)).tobytes(),
                              b"" if values is None else values[group].tobytes()))
        return None

    def removed(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Bounds of the windows that a smaller document has, or None while answers are awaited."""
        c = self.chunk
        keys, least, where = _least(c.gram, c.id)
        most = -_least(c.gram, -c.id)[1]
        elsewhere = self._ask(0, 1, keys, None)
        if elsewhere is None and len(keys):
            return None
        elsewhere = np.zeros(0, bool) if elsewhere is None else elsewhere
        shared = (elsewhere | (least != most))[where]
        at, around, ids = np.flatnonzero(shared), c.around[shared], c.id[shared]
        places, first, place = _least(around, ids)
        grams, low, gram = _least(c.gram[shared], around.view(np.int64))
        high = ~_least(c.gram[shared], ~around.view(np.int64))[1]
        copied = self._ask(1, 0, places, first)
        varied = self._ask(1, 1, np.r_[grams, grams[low != high]], np.r_[low, high[low != high]])
        if copied is None and varied is None and len(at):
            return None
        full, open_ = np.zeros(len(c.at), bool), np.zeros(len(c.at), bool)
        if len(at):
            full[at] = copied[place] | (first[place] < ids)
            open_[at] = ~full[at] & (varied[:len(grams)] | (low != high))[gram]
        starts, hashes, own = c.windows(open_)
        windows, first, window = _least(hashes, own)
        copied = self._ask(2, 0, windows, first)
        if copied is None and len(starts):
            return None
        gone = starts[copied[window] | (first[window] < own)] if len(starts) else starts
        return np.r_[gone, c.left[full]], np.r_[gone, c.right[full]] + WINDOW


def answer(group: pd.DataFrame) -> pd.DataFrame:
    """Sorts the strings that all chunks ask about, with the values asked for them. Within equal
    strings a smaller (or another) value stands before or after unless there is none."""
    turn, other = int(group["round"].iloc[0]), group["bucket"].iloc[0] % 2
    kind = np.uint32 if turn == 0 else np.uint64
    keys = [np.frombuffer(x, kind) for x in group["keys"]]
    if turn == 0:
        values = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    else:
        values = np.frombuffer(b"".join(group["values"]), np.int64)
    all_keys = np.concatenate(keys)
    order = np.lexsort((values, all_keys))
    sorted_keys, sorted_values = all_keys[order], values[order]
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    number, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    ends = np.r_[starts[1:], len(order)] - 1
    yes = np.empty(len(order), bool)
    yes[order] = (sorted_values[starts] != sorted_values[ends])[number] if other else sorted_values > sorted_values[starts][number]
    bits = [np.packbits(x).tobytes() for x in np.split(yes, np.cumsum([len(k) for k in keys])[:-1])]
    return pd.DataFrame({"chunk": group["chunk"], "round": turn, "bucket": group["bucket"], "bits": bits})


def _questions(frame: pd.DataFrame, answers: pd.DataFrame | None, buckets: int, turn: int) -> pd.DataFrame:
    talk = Talk(frame, answers, buckets)
    talk.removed()
    sent = [(int(frame["chunk"].iloc[0]), *s) for s in talk.sent if s[0] == turn] if len(frame) else []
    return pd.DataFrame(sent, columns=["chunk", "round", "bucket", "keys", "values"])


def _results(frame: pd.DataFrame, answers: pd.DataFrame, buckets: int) -> pd.DataFrame:
    talk = Talk(frame, answers, buckets)
    (begins, ends), chunk = talk.removed(), talk.chunk
    change = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    drop = np.cumsum(change[:-1]) > 0
    rows = []
    for i, (a, b) in enumerate(zip(chunk.edges, chunk.edges[1:])):
        own = drop[a:b]
        turns = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
        rows.append((None if chunk.ids[i] == _NO_ID else chunk.ids[i], b - a, int(own.sum()), len(turns) // 2,
                     hashlib.sha256(chunk.data[a:b][~own].tobytes()).hexdigest(), turns.astype(np.int64)))
    out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return out.astype({"doc_id": "Int64"})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans)`` for every row of ``docs``.

    ``spans`` holds the bounds of the removed runs in turn, in bytes of the UTF-8 text, start and
    end; ``kept_sha256`` is of the bytes that stay. Null texts are empty. Rows that repeat a doc_id
    do not count as earlier for each other; rows without one are neither cut nor compared.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = size // _CHUNK_BYTES + 1, size // _BUCKET_BYTES + 4
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    asked = "chunk long, round int, bucket long, keys binary, values binary"

    def answered(questions: DataFrame) -> DataFrame:
        return questions.groupBy("bucket").applyInPandas(answer, "chunk long, round int, bucket long, bits binary")

    def told(answers: DataFrame, say: Callable, schema: str) -> DataFrame:
        return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(say, schema)
    answers = answered(dealt.groupBy("chunk").applyInPandas(lambda docs: _questions(docs, None, buckets, 0), asked))

    def ask(turn: int) -> Callable:
        return lambda docs, known: _questions(docs, known, buckets, turn)
    for turn in (1, 2):
        questions = told(answers, ask(turn), asked)
        answers = answers.union(answered(questions))
    return told(answers, lambda docs, known: _results(docs, known, buckets),
                "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>")
