"""Connected components: of a graph given as a table of links, and of pairs within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import cut


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair one label, the smallest position among all it joins."""
    while a.size:
        for x in (a, b):
            while np.any(label[label[x]] != label[x]):
                label[x] = label[label[x]]
        one, two = label[a], label[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))


def _pull(links: DataFrame, both_sides: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest of them (a star around it)."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_sides:
        near = near.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if both_sides:  # larger neighbours move to the smallest one
        return moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    ends = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    return ends.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it reaches: (node, root).

    Alternates stars around smallest neighbours (Kiveris et al., "Connected Components in
    MapReduce and Beyond") until nothing changes; each pass is written to the checkpoint
    folder and only a count and a checksum come back. Nodes without links are not returned.
    """
    now = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = state
        larger = _pull(now, True).distinct()
        now = cut(_pull(larger, False).distinct())
