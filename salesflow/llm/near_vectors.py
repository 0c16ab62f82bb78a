"""Near-duplicate vectors by random-hyperplane hashing in several tables.

A table gives each vector one bit per random hyperplane: the side it lies on. Vectors that share all
bits of a table meet in one bucket, where their exact cosine decides. The number of tables follows
from the bits, so that a pair right at the least cosine is missed about once in ten thousand
times and closer pairs far less often. Bits grow with the number of vectors, so buckets do not.

Equal vectors are compared once. A large bucket is compared block by block in separate tasks, which
return link counts and a star for each group they connect, never all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.components import components, join_labels
from salesflow.llm.shared import attach, cut, whole_groups

LEAST_COSINE = 0.9
# Chance that a pair of exactly the least cosine shares no bucket.
MISSED = 0.0001
# Vectors of a bucket to aim for, and those of one block that a task compares with another.
BUCKET = 5_000
BLOCK = 10_000
_LEAST_BITS = 6
_PAIRS_AT_ONCE = 2_000_000
# Large buckets whose numbers of blocks may be broadcast; beyond it they are joined by a shuffle.
_MOST_BROADCAST = 100_000


def table_shape(vectors: int, least: float = LEAST_COSINE, missed: float = MISSED) -> tuple[int, int]:
    """(bits, tables) for so many vectors."""
    bits = max(_LEAST_BITS, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    same_side = 1 - math.acos(min(max(least, -1.0), 1.0)) / math.pi
    if same_side ** bits >= 1:
        return bits, 1
    return bits, math.ceil(math.log(missed) / math.log1p(-same_side ** bits))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bucket_codes(unit: np.ndarray, bits: int, tables: int, seed: int = 5) -> np.ndarray:
    """The bits of every vector (rows) in every table (columns), as one number each."""
    planes = np.random.default_rng([seed, unit.shape[1]]).normal(size=(unit.shape[1], tables * bits))
    sides = (unit @ planes > 0).reshape(len(unit), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def _compare(group: pd.DataFrame, least: float, table: int, kind: str) -> pd.DataFrame:
    """Links between the two blocks of a group, or within its only one.

    A pair that met in an earlier table is left to that one, so that every link counts once."""
    packed, codes = group["packed"].to_numpy(), np.stack([np.frombuffer(c, np.int64) for c in group["codes"]])
    size = np.fromiter(map(len, packed), np.int64, len(packed))
    links, label, copies = np.zeros(len(group), np.int64), np.arange(len(group)), group["copies"].to_numpy()
    side = group["side"].to_numpy()
    within = not side.any()
    for length in np.unique(size):  # vectors of different length have no cosine
        here = np.flatnonzero(size == length)
        unit = _unit(np.frombuffer(b"".join(packed[here]), kind).reshape(len(here), -1).astype(np.float64))
        first, other = (np.flatnonzero(within | (side[here] == k)) for k in (1, 2))
        step = max(1, _PAIRS_AT_ONCE // max(len(other), 1))
        for at in range(0, len(first), step):
            a, b = np.nonzero(unit[first[at:at + step]] @ unit[other].T >= least)
            a, b = here[first[a + at]], here[other[b]]
            fresh = (a < b) | (not within)
            for t in range(table):
                fresh &= codes[a, t] != codes[b, t]
            a, b = a[fresh], b[fresh]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            join_labels(label, a, b)
    while np.any(label[label] != label):
        label = label[label]
    linked, node = links > 0, group["node"].to_numpy()
    return pd.DataFrame({"node": node[linked], "links": links[linked], "other": node[label[linked]]})


def _links(distinct: DataFrame, kind: str, least: float, missed: float) -> DataFrame:
    """``(node, links, other)``: links found per vector, and one to connect its group."""
    bits, tables = table_shape(distinct.count(), least, missed)

    def deal(frames: Iterator[pd.DataFrame], whole: bool) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["vector"].map(len)):
                data = np.stack(part["vector"].to_numpy())
                codes = bucket_codes(_unit(data.astype(np.float64)), bits, tables)
                rows = part[["node", "copies"]].assign(
                    packed=[x.tobytes() for x in data.astype(kind)], codes=[x.tobytes() for x in codes]) if whole else part[[]]
                for t in range(tables):
                    yield rows.assign(bucket=codes[:, t] * tables + t)

    sizes = distinct.mapInPandas(lambda frames: deal(frames, False), "bucket long").groupBy("bucket").count()
    large = cut(sizes.where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    if large.count() <= _MOST_BROADCAST:
        large = F.broadcast(large)
    dealt = distinct.mapInPandas(lambda frames: deal(frames, True), "node long, copies long, packed binary, codes binary, bucket long")
    blocks = F.coalesce("blocks", F.lit(1))
    # Every two blocks of a bucket meet in a place of their own, and each block meets itself.
    met = dealt.join(large, "bucket", "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    high = F.greatest("block", "with")
    pair = F.floor(high * (high + 1) / 2) + F.least("block", "with")
    places = met.select("node", "copies", "packed", "codes", "bucket", F.when(F.col("block") == F.col("with"), 0)
                        .when(F.col("block") < F.col("with"), 1).otherwise(2).alias("side"), F.concat_ws("/", "bucket", pair).alias("place"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "place", BLOCK):
            for _, group in frame.groupby("place", sort=False):
                yield _compare(group, least, int(group["bucket"].iloc[0]) % tables, kind)
    return places.repartition("place").sortWithinPartitions("place").mapInPandas(compare, "node long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, missed: float = MISSED) -> DataFrame:
    """Group near copies: ``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Two vectors are linked when their cosine is ``least`` (above 0) or more; ``missed`` is the chance
    that a pair with just that cosine is not found. ``n_links`` counts the
    other vectors linked directly, copies included; ``component_id`` is the smallest vec_id reachable
    over links, itself included, and ``kept`` marks the row that has it. Vectors that are null, empty
    or zero or hold null or non-finite components are linked with nothing. Rows that repeat a vec_id
    are vectors of their own; one without vec_id is never kept. Reads vec_id and embedding.
    """
    single = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).withColumn(
        "key", F.when(sound, F.concat_ws("/", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    distinct = cut(named.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")).withColumn(
        "node", F.monotonically_increasing_id()))
    found = cut(_links(distinct.select("node", "copies", "vector"), "<f4" if single else "<f8", least, missed))
    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = cut(distinct.drop("vector").join(counts, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("holders"))
    facts = attach(placed, groups, "root").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("holders"))
    rows = named.select("vec_id", "key")
    alone = rows.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return attach(rows.where("key is not null"), cut(facts), "key").select("vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
