"""Nearest vectors, searched along several shifted Hilbert curves.

Each curve orders the vectors by the Hilbert position of a random projection, shifted at random.
A curve is cut into ranges of about equal size, and a query is compared with its own range and
the two beside it. Vectors travel to the ranges in 8 bits a component, with a bound on the rounding
error; all that may be among the nearest within that error are ranked again by exact distance.

Equal vectors are searched as one, and their smallest ids take its place afterwards.

Where vectors have no structure, neighbours lie far apart on any curve. The defaults are set for
that case: 16 curves of 48 ranges find more than nine tenths of the 10 nearest among 50,000
random directions in 64 dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.hilbert import hilbert_keys
from salesflow.llm.shared import cut, whole_groups

CURVES = 16
RANGES = 48
# Ranges hold at least this many vectors, so that few vectors are all compared.
LEAST_IN_RANGE = 1_000
# Vectors the curves' scales and ranges are fitted on at most, picked by a hash of the id.
SAMPLE = 10_000
# Vectors of a range that one task compares, about; larger ranges are dealt to several.
BLOCK = 20_000
_AXES, _BITS = 8, 7


@dataclass
class Curves:
    """Projections, their scales and the range limits of every curve."""

    axes: np.ndarray
    shift: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    limits: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Hilbert position of every vector (rows) on every curve (columns)."""
        out = np.empty((len(vectors), len(self.axes)), np.int64)
        for c, axes in enumerate(self.axes):
            level = np.clip((vectors @ axes - self.middle[c]) / self.spread[c], -6, 6)
            cells = (1 / (1 + np.exp(-1.7 * level)) + self.shift[c]) * 2 ** (_BITS - 1)
            out[:, c] = hilbert_keys(np.minimum(cells.astype(np.int64), 2 ** _BITS - 1), _BITS)
        return out

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        keys = self.keys(vectors)
        return np.column_stack([np.searchsorted(limits, keys[:, c], "right") for c, limits in enumerate(self.limits)])


def fit_curves(sample: np.ndarray, curves: int, ranges: int, seed: int = 11) -> Curves:
    """Random projections, with scales and range limits taken from a sample of the vectors."""
    rng, size = np.random.default_rng(seed), sample.shape[1]
    axes = np.stack([np.linalg.qr(rng.normal(size=(size, min(_AXES, size))))[0] for _ in range(curves)])
    seen = np.einsum("nd,cdk->cnk", sample, axes)
    made = Curves(axes, rng.random((curves, axes.shape[2])), seen.mean(axis=1), seen.std(axis=1) + 1e-12, np.empty(0))
    keys = np.sort(made.keys(sample), axis=0)
    made.limits = keys[(np.arange(1, ranges) * len(sample)) // ranges].T
    return made


def _packed(vectors: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Vectors in 8 bits a component, their scales, and how far each is from its rounded form."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    # The small share of the length covers the rounding of the distances computed from these.
    off = np.linalg.norm(vectors - whole * scale[:, None], axis=1) + 1e-5 * np.linalg.norm(vectors, axis=1)
    return [x.tobytes() for x in whole.astype(np.int8)], scale, off


def _compare(group: pd.DataFrame, nearest: int) -> Iterator[pd.DataFrame]:
    """For each query sent to a block, the rows that may be among the ``nearest`` there, with the
    least and the largest distance that their rounded components allow."""
    near = np.frombuffer(b"".join(group["packed"]), np.int8).reshape(len(group), -1) * group["scale"].to_numpy()[:, None]
    ids, asks, off = group["vec_id"].to_numpy(), group["asks"].to_numpy(), group["off"].to_numpy()
    others, other_ids, other_off = near[~asks], ids[~asks], off[~asks]
    squares = (others ** 2).sum(axis=1)
    for at in range(0, int(asks.sum()) if len(others) else 0, 100):
        some, own, own_off = near[asks][at:at + 100], ids[asks][at:at + 100], off[asks][at:at + 100, None]
        away = np.sqrt(np.maximum(squares - 2 * some @ others.T + (some ** 2).sum(axis=1)[:, None], 0))
        away[own[:, None] == other_ids] = np.inf
        most = away + other_off + own_off
        limit = np.partition(most, nearest - 1, axis=1)[:, nearest - 1, None] if len(others) >= nearest else np.inf
        query, other = np.nonzero((away - other_off - own_off <= limit) & np.isfinite(away))
        yield pd.DataFrame({"query_id": own[query], "vec_id": other_ids[other], "most": most[query, other],
                            "least": (away - other_off - own_off)[query, other]})


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` with double components: vectors that are neither null, zero nor
    holding null or non-finite components, of the length that most vectors have; of rows that
    repeat an id the smallest vector stays."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
    once = sound.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usual = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return once.where(F.size("vector") == (usual["length"] if usual else 0))


def nearest_vectors(vectors: DataFrame, every: int = 100, nearest: int = 10, curves: int = CURVES,
                    ranges: int = RANGES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``nearest`` found by Euclidean distance to each
    vector whose id is divisible by ``every``, among all others; ties go to the smaller id.

    Reads vec_id and embedding. Vectors that ``usable`` leaves out take no part.
    """
    known = cut(usable(vectors))
    asks = F.col("vec_id") % every == 0
    distinct = cut(known.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.max(asks).alias("asked")))
    found = _nearest_distinct(distinct, nearest, curves, ranges)
    # One more than asked for, as a query is not its own neighbour.
    in_order = Window.partitionBy("vector").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, 0)
    copies = known.select("vec_id", F.min("vec_id").over(in_order).alias("first"), F.row_number().over(in_order).alias("place")).where(
        F.col("place") <= nearest + 1).select("first", "vec_id")
    itself = distinct.where("asked").select(F.col("vec_id").alias("asker"), F.col("vec_id").alias("first"), F.lit(0.0).alias("score"))
    closest = Window.partitionBy("asker").orderBy("score", "vec_id")
    likely = found.union(itself).join(copies, "first").withColumn("place", F.row_number().over(closest)).where(
        F.col("place") <= nearest + 1).select("asker", "vec_id", "score")
    askers = known.where(asks).select(F.col("vec_id").alias("query_id"), "vector").join(
        distinct.where("asked").select("vector", F.col("vec_id").alias("asker")), "vector").select("query_id", "asker")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return askers.join(likely, "asker").where("query_id <> vec_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)


def _nearest_distinct(known: DataFrame, nearest: int, curves: int, ranges: int) -> DataFrame:
    """``(asker, first, score)``: the ``nearest`` other vectors to each that is ``asked``, among
    distinct ones."""
    count = known.count()
    if count < 2:
        return known.sparkSession.createDataFrame([], "asker long, first long, score double")
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    ranges = max(1, min(ranges, count // LEAST_IN_RANGE))
    curve = fit_curves(np.array(sample.tolist()), curves if ranges > 3 else 1, ranges)
    blocks = -(-count // (ranges * BLOCK))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            data, ids = np.array(frame["vector"].tolist()), frame["vec_id"].to_numpy()
            packed, scale, off = _packed(data)
            place = curve.ranges(data) + np.arange(len(curve.axes)) * ranges
            rows = pd.DataFrame({"vec_id": ids, "packed": packed, "scale": scale, "off": off})
            asks = np.flatnonzero(frame["asked"])
            for c in range(len(curve.axes)):
                yield rows.assign(place=place[:, c] * blocks + ids % 1_000_003 % blocks, asks=False)
                for step in (-1, 0, 1):
                    there = place[asks, c] + step
                    inside = there // ranges == c
                    for block in range(blocks):
                        yield rows.iloc[asks[inside]].assign(place=there[inside] * blocks + block, asks=True)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "place", 5_000):
            for _, group in frame.groupby("place"):
                yield from _compare(group, nearest)
    dealt = known.mapInPandas(deal, "vec_id long, packed binary, scale double, off double, place long, asks boolean")
    met = dealt.repartition("place").sortWithinPartitions("place").mapInPandas(
        compare, "query_id long, vec_id long, most double, least double")
    # Null where fewer were met, so that all of them stay.
    limit = F.nth_value("most", nearest).over(Window.partitionBy("query_id").orderBy("most").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    likely = met.groupBy("query_id", "vec_id").agg(F.min("most").alias("most"), F.min("least").alias("least")).withColumn(
        "limit", limit).where("limit is null or least <= limit").select("query_id", "vec_id")
    asked = known.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("other"))
    squares = F.zip_with("other", "vector", lambda a, b: (a - b) * (a - b))
    exact = likely.join(known, "vec_id").join(asked, "query_id").select(
        F.col("query_id").alias("asker"), F.col("vec_id").alias("first"),
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("score"))
    place = F.row_number().over(Window.partitionBy("asker").orderBy("score", "first"))
    return exact.withColumn("place", place).where(F.col("place") <= nearest).drop("place")
