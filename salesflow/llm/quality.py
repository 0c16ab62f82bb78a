"""Document quality scores from gradient-boosted trees over text statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays: all trees have the
same depth, so a batch of documents walks down all of them at once with array indexing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import words_of

# Labelled documents that a model is fitted on at most; they are picked by a hash of the id.
TRAINING_ROWS = 12_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r\n\x0b\x0c",
    "stop": b".!?",
    "pause": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = ("words", "word_length", "distinct", "most_common", "doubled", "lines", "repeated_lines",
              "words_per_line", "exclaimed", *_CLASSES, "other")
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _i, _chars in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_chars)] = _i


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text, in the order of ``STATISTICS``; all zero for no words."""
    words = words_of(text)
    if not words:
        return [0.0] * len(STATISTICS)
    data = text.encode("utf-8", "replace")
    n, size = len(words), len(data)
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    by_class = np.bincount(_CLASS_OF, by_byte, len(_CLASSES) + 1) / size
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x]
    return [np.log1p(n), (size - by_class[3] * size) / n, len(counts) / n, max(counts.values()) / n,
            sum(map(eq, words, words[1:])) / n, np.log1p(len(lines)), 1 - len(set(lines)) / max(len(lines), 1),
            n / max(len(lines), 1), by_byte[33] / n, *by_class]


@dataclass
class BoostedTrees:
    """Trees of equal depth: ``column`` and ``limit`` of inner nodes, ``leaf`` values, per tree."""

    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        trees, inner = self.column.shape
        node = np.zeros((len(x), trees), np.int64)
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.column[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-(self.start + self.leaf[tree, node - inner].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, smooth: float = 2.0) -> BoostedTrees:
    """Boost trees on logistic loss. Without both labels the score is constant: the share of
    label 1, or 0.5 with no rows at all."""
    inner, columns = 2 ** depth - 1, x.shape[1]
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(x[:, c], np.linspace(0, 1, bins + 1)[1:-1])) for c in range(columns)]
    binned = np.column_stack([np.searchsorted(e, x[:, c], "left") for c, e in enumerate(edges)])
    margin = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            cell = (((node - first)[:, None] * columns + np.arange(columns)) * bins + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, columns), width * columns * bins)
                    .reshape(width, columns, bins).cumsum(axis=2) for v in (slope, bend)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth)
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, (c, b) in enumerate(zip(best // bins, best % bins)):
                if gain[k, c, b] > 1e-9 and b < len(edges[c]):
                    model.column[t, first + k], model.limit[t, first + k] = c, edges[c][b]
            column = model.column[t, node]
            node = 2 * node + 1 + (x[np.arange(len(y)), column] > model.limit[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        margin += model.leaf[t, leaf]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on labelled documents: at most ``rows`` of them, chosen by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1); null labels and ids with both labels are left out.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(
        F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most")
    picked = known.orderBy(F.xxhash64("id"), "id").limit(rows).select("id", "label")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"],
                                "x": [statistics(t) for t in frame["text"]]})
    # Bounded by ``rows`` small rows, so it is safe to broadcast and its statistics to collect.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
    found = sample.select("id", F.col("label").cast("int").alias("label"), "text").mapInPandas(
        measure, "id long, label int, x array<double>").toPandas().sort_values("id").drop_duplicates("id")
    x = np.array(found["x"].tolist(), np.float64).reshape(-1, len(STATISTICS))
    return fit(x, found["label"].to_numpy(np.float64))


def quality_of(text: Column, model: BoostedTrees) -> Column:
    """Probability that ``text`` is of quality 1; null and blank texts have the statistics zero."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts], np.float64).reshape(-1, len(STATISTICS))))
    return score(text)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row, repeated ones and ones without id too;
    ``predicted`` is 1 from a score of 0.5 on. Only doc_id and text are read."""
    return docs.select("doc_id", quality_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
