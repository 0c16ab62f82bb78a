"""Language-model scores of texts, from a log-bilinear neural model with word vectors.

Common words have vectors of their own, more of them the larger the corpus; the others share vectors by
their first letters. The model (``log_bilinear``) gives the probability of such a symbol after the last few.
Among the words that share a symbol, each has its smoothed frequency, so that the probabilities of all
words, unknown ones included, add up to one.

The model learns from all training texts: each task learns from its own, and the weights that the tasks
arrive at are averaged. This happens twice, first for a small part of the texts, so that all tasks start the
second time from vectors that agree.

Words are counted by 64-bit hashes. Texts go over Spark as packed arrays: one row holds the words
of many documents that belong to one bucket of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.log_bilinear import Learner, LogBilinear
from salesflow.llm.shared import cut
from salesflow.llm.words import is_word_byte, word_hashes

END = np.uint64(1)
# Words with a vector of their own: so many times the cube root of the number of distinct words.
OWN_WORDS = 20
# Vectors that all other words share.
KINDS = 112
# Words whose counts every task holds, so that no bucket gathers a word of most documents.
COMMON = 20_000
_BUCKET_BYTES = 16 << 20
_FLUSH = 2_000_000
# One text in so many is learned first. Weights travel in rows of so many numbers.
_FIRST = 8
_ROW = 4096
_NO_ID = np.iinfo(np.int64).min


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, kind and text number of all tokens, each text followed by an end."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b"\n".join(data) + b"\n"
    hashes, starts = word_hashes(joined)
    raw = np.frombuffer(joined, np.uint8)
    first, second = raw[starts].astype(np.int64) | 32, raw[starts + 1].astype(np.int64) | 32
    second[~is_word_byte(raw[starts + 1])] = 0
    ends = np.cumsum([len(d) + 1 for d in data])
    of = np.searchsorted(ends, starts, "right")
    last = np.cumsum(np.bincount(of, minlength=len(data)))
    return (np.insert(hashes, last, END), np.insert((first * 37 + second) % KINDS, last, 0),
            np.insert(of, last, np.arange(len(data))))


def _slices(frame: pd.DataFrame, most: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Runs of rows whose texts have about ``most`` characters together."""
    turn = frame["text"].str.len().fillna(0).cumsum() // most
    yield from (part for _, part in frame.groupby(turn.to_numpy()))


def _packed(buckets: int, words: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket of word hashes that has any, each column as bytes."""
    bucket = (words >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = {"words": words, **columns}
    full = np.flatnonzero(np.diff(edges))
    return pd.DataFrame({"bucket": full} | {
        name: [values[order[edges[b]:edges[b + 1]]].tobytes() for b in full] for name, values in columns.items()})


def _unpacked(group: pd.DataFrame, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(group[name]), kind) for name, kind in kinds.items()]


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, where they are first, and the sums of the values for each."""
    found, first, where = np.unique(keys, return_index=True, return_inverse=True)
    return found, first, *(np.bincount(where, v, len(found)) for v in values)


@dataclass
class Vocabulary:
    """What all training texts say about words: total, distinct, common words, class sizes
    (smoothed) and occurrences.

    A class is one word of ``own``, or all other words of one kind."""

    tokens: int
    distinct: int
    common: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_size: np.ndarray
    mass: np.ndarray

    def classes(self, words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, at, len(self.own) + kinds)

    @property
    def end(self) -> int:
        return int(self.classes(np.array([END]), np.array([0]))[0])

    def count(self, words: np.ndarray) -> np.ndarray:
        """Counts of common words, -1 for others."""
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[at] == words, self.counts[at], -1)


def buckets_for(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 8 + size // _BUCKET_BYTES


def count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """``(word, kind, n)``: the 64-bit hash, kind and count of every distinct word."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for frame in frames:
            for part in _slices(frame):
                words, kinds, _ = _tokens(part["text"].tolist())
                found, first, n = _summed(words, np.ones(len(words)))
                held.append((found, kinds[first], n))
                if sum(len(h[0]) for h in held) > _FLUSH:
                    yield flush(held)
                    held = []
        if held:
            yield flush(held)

    def flush(held: list[tuple]) -> pd.DataFrame:
        words, kinds, n = map(np.concatenate, zip(*held))
        found, first, total = _summed(words, n)
        return _packed(buckets, found, kinds=kinds[first].astype(np.uint8), n=total.astype(np.int64))

    def add(group: pd.DataFrame) -> pd.DataFrame:
        words, kinds, n = _unpacked(group, words=np.uint64, kinds=np.uint8, n=np.int64)
        found, first, total = _summed(words, n)
        return pd.DataFrame({"word": found.view(np.int64), "kind": kinds[first].astype(np.int64), "n": total.astype(np.int64)})
    packed = docs.select("text").mapInPandas(count, "bucket long, words binary, kinds binary, n binary")
    return packed.groupBy("bucket").applyInPandas(add, "word long, kind long, n long")


def learn_vocabulary(words: DataFrame) -> Vocabulary:
    """Totals of counted words; only these and the common words come to the driver."""
    summary = words.groupBy("kind").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toPandas()
    vectors = OWN_WORDS * int(np.ceil(np.cbrt(summary["words"].sum())))
    top = words.orderBy(F.desc("n"), "word").limit(max(COMMON, vectors)).toPandas()
    own = top.iloc[:vectors]
    size, rest = np.zeros(KINDS), np.zeros(KINDS)
    size[summary["kind"]], rest[summary["kind"]] = summary["tokens"] + summary["words"], summary["tokens"]
    np.subtract.at(size, own["kind"].to_numpy(np.int64), own["n"].to_numpy() + 1)
    np.subtract.at(rest, own["kind"].to_numpy(np.int64), own["n"].to_numpy())
    own = own.assign(word=own["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    top = top.assign(word=top["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    none = np.array([0], np.uint64)
    return Vocabulary(int(summary["tokens"].sum()), int(summary["words"].sum()),
                      top["word"].to_numpy(np.uint64) if len(top) else none, top["n"].to_numpy(np.int64) if len(top) else np.array([-1]),
                      own["word"].to_numpy(np.uint64) if len(own) else none, size + 1, np.r_[own["n"].to_numpy(float) if len(own) else 0.0, rest])


def learn_once(docs: DataFrame, words: Vocabulary, model: LogBilinear) -> LogBilinear:
    """The model after all texts of ``docs``: the average of what each task made of it."""
    sizes = [p.size for p in model.parts]

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = Learner(model, TaskContext.get().partitionId())
        for frame in frames:
            for part in _slices(frame):
                hashes, kinds, of = _tokens(part["text"].tolist())
                learner.learn(words.classes(hashes, kinds), of, words.end)
        if learner.seen:
            weights = np.concatenate([p.ravel() for p in learner.model.parts])
            rows = range(0, len(weights), _ROW)
            yield pd.DataFrame({"place": rows, "seen": learner.seen, "weights": [weights[at:at + _ROW].tobytes() for at in rows]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, list] = {}
        for frame in frames:
            for place, seen, weights in zip(frame["place"], frame["seen"], frame["weights"]):
                held = total.setdefault(place, [0, 0.0])
                held[0] += seen
                held[1] = held[1] + seen * np.frombuffer(weights, np.float32).astype(np.float64)
        yield pd.DataFrame({"place": list(total), "weights": [(w / n).astype(np.float32).tobytes() for n, w in total.values()]})
    learned = docs.select("text").mapInPandas(learn, "place long, seen long, weights binary")
    rows = learned.repartition("place").mapInPandas(add, "place long, weights binary").collect()
    if not rows:
        return model
    weights = np.frombuffer(b"".join(r["weights"] for r in sorted(rows, key=lambda r: r["place"])), np.float32)
    parts = [w.reshape(p.shape) for w, p in zip(np.split(weights, np.cumsum(sizes)[:-1]), model.parts)]
    return LogBilinear(model.place, model.shares, parts)


def learn_model(docs: DataFrame, words: Vocabulary) -> LogBilinear:
    """Word vectors from all texts of ``docs``."""
    first = F.pmod(F.xxhash64("text"), F.lit(_FIRST)) == 0
    return learn_once(docs.where(~first), words, learn_once(docs.where(first), words, LogBilinear.start(words.mass)))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model learns from all rows where ``training`` is true. ``score`` is its log10 probability
    of the text, end included; ``base_score`` that of smoothed word frequencies alone. A null or
    blank text is an end only. Repeated rows and rows without id are scored like others, and with
    no training texts every word is unknown.
    """
    buckets = buckets_for(docs)
    learned = docs.where(training)
    counts = cut(count_words(learned, buckets))
    words = learn_vocabulary(counts)
    model = learn_model(learned, words)
    within = np.concatenate([np.zeros(len(words.own)), np.log10(words.class_size)])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = TaskContext.get().partitionId() << 40
        for frame in frames:
            for part in _slices(frame):
                hashes, kinds, of = _tokens(part["text"].tolist())
                n, own, count = len(part), words.classes(hashes, kinds), words.count(hashes)
                local = model.log_probabilities(own, of, words.end) / np.log(10) - within[own]
                alone = own < len(words.own)  # the only word of its class
                known = np.where(count > 0, np.log10(np.maximum(count, 0) + 1.0), 0.0)
                rows = done + np.arange(n)
                done += n
                texts = {"row": rows, "doc": part["doc_id"].fillna(_NO_ID).to_numpy(np.int64), "tokens": np.bincount(of, minlength=n),
                         "known": np.bincount(of, count > 0, n), "base": np.bincount(of, known, n),
                         "model": np.bincount(of, local + np.where(alone, 0, known), n)}
                yield pd.DataFrame({"bucket": [int(rows[0]) % buckets], "words": [b""], "rows": [b""], "n": [b""],
                                    "texts": [np.column_stack(list(texts.values())[3:]).tobytes()],
                                    "ids": [np.column_stack(list(texts.values())[:3]).astype(np.int64).tobytes()]})
                rare = np.flatnonzero(count < 0)
                order = rare[np.lexsort((hashes[rare], of[rare]))]
                new = np.flatnonzero(np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])][:len(order)])
                times = np.diff(np.r_[new, len(order)])
                yield _packed(buckets, hashes[order][new], rows=rows[of[order][new]], n=times.astype(np.int32)).assign(texts=b"", ids=b"")

    def look_up(key: tuple, asked: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        ids, texts = (np.frombuffer(b"".join(asked[c]), k).reshape(-1, 3) for c, k in (("ids", np.int64), ("texts", np.float64)))
        parts = [pd.DataFrame({"row": ids[:, 0], "doc_id": pd.array(ids[:, 1], "Int64"), "n_tokens": ids[:, 2],
                               "n_known": texts[:, 0].astype(np.int64), "base": texts[:, 1], "model": texts[:, 2]})]
        parts[0].loc[ids[:, 1] == _NO_ID, "doc_id"] = pd.NA
        hashes, rows, times = _unpacked(asked, words=np.uint64, rows=np.int64, n=np.int32)
        if len(hashes) and len(counted):
            order = np.argsort(have := counted["word"].to_numpy().view(np.uint64))
            have, n = have[order], counted["n"].to_numpy()[order]
            at = np.minimum(np.searchsorted(have, hashes), len(have) - 1)
            hit = have[at] == hashes
            row, _, known, total = _summed(rows[hit], times[hit], times[hit] * np.log10(n[at[hit]] + 1.0))
            parts.append(pd.DataFrame({"row": row, "doc_id": pd.array([pd.NA] * len(row), "Int64"), "n_tokens": 0,
                                       "n_known": known.astype(np.int64), "base": total, "model": total}))
        return pd.concat(parts)
    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "bucket long, words binary, rows binary, n binary, texts binary, ids binary")
    counted = counts.select("word", "n", (F.shiftrightunsigned("word", 33) % buckets).alias("bucket"))
    parts = asked.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInPandas(
        look_up, "row long, doc_id long, n_tokens long, n_known long, base double, model double")
    sums = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "model")])
    unit = float(np.log10(words.tokens + words.distinct + 1))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * unit).alias("base_score"), F.col("model").alias("score"))
