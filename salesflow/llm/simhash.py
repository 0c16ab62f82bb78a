"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``radius``
bits. With ``radius + 1`` bit blocks, two such fingerprints agree in one block at least, so the
distinct fingerprints are dealt to shards by the value of each block. Every shard builds a
BK-tree, whose children are keyed by their distance to the parent, and a search follows only the
edges that can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.components import components, join_labels
from salesflow.llm.shared import cut, text_key, whole_groups
from salesflow.llm.words import shingle_hashes, words_of

BITS = 64
# Fingerprints of one shard that one task looks up; larger shards are searched by several tasks.
SEARCHES_PER_TASK = 20_000
_PAIRS_AT_ONCE = 2_000_000


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes, as a signed number; zero for no hashes."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.ascontiguousarray(hashes[at:at + 65_536])
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, *also: str) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every whole text, and the string columns ``also``; null
    and blank texts have zero."""
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "fingerprint": [
                fingerprint(shingle_hashes(words_of(t), shingle_words)) for t in frame["text"]], **{c: frame[c] for c in also}})
    return docs.select(F.col("doc_id").cast("long"), "text", *also).mapInPandas(
        of, ", ".join(["doc_id long, fingerprint long", *(f"{c} string" for c in also)]))


class BkForest:
    """BK-trees over the fingerprints of many shards, held in arrays and searched together."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        """``shard`` is sorted; the first fingerprint of a shard is its tree's root."""
        self.value = value
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.size = np.repeat(np.diff(np.r_[starts, len(shard)]), np.diff(np.r_[starts, len(shard)]))
        self.root = np.repeat(starts, np.diff(np.r_[starts, len(shard)]))
        at, left = self.root.copy(), np.setdiff1d(np.arange(len(shard)), starts, assume_unique=True)
        codes, children = [], []
        while left.size:  # one level of every tree at a time
            away = np.bitwise_count(value[left] ^ value[at[left]]).astype(np.int64)
            code, first, where = np.unique(at[left] * (BITS + 1) + away, return_index=True, return_inverse=True)
            fresh = left[first]
            codes.append(code)
            children.append(fresh)
            at[left] = fresh[where]
            left = np.delete(left, first)
        self.code = np.concatenate(codes or [np.empty(0, np.int64)])
        order = np.argsort(self.code)
        self.code, self.child = self.code[order], np.concatenate(children or [np.empty(0, np.int64)])[order]

    def within(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asked, found) of positions at most ``radius`` bits apart, in batches."""
        turn = np.cumsum(self.size[asked]) // _PAIRS_AT_ONCE
        for block in np.split(asked, np.flatnonzero(np.diff(turn)) + 1) if asked.size else []:
            who, node = block, self.root[block]
            while who.size:
                away = np.bitwise_count(self.value[who] ^ self.value[node]).astype(np.int64)
                hit = (away <= radius) & (who != node)
                yield who[hit], node[hit]
                base = node * (BITS + 1)
                low = np.searchsorted(self.code, base + np.maximum(away - radius, 0))
                high = np.searchsorted(self.code, base + np.minimum(away + radius, BITS), "right")
                n = high - low
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                who, node = np.repeat(who, n), self.child[np.repeat(low, n) + step]


def _linked(frame: pd.DataFrame, radius: int) -> pd.DataFrame:
    value = frame["fingerprint"].to_numpy().view(np.uint64)
    forest, label = BkForest(frame["shard"].to_numpy(), value), np.arange(len(value))
    for a, b in forest.within(np.flatnonzero(frame["asks"].to_numpy()), radius):
        join_labels(label, a, b)
    while np.any(label[label] != label):
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pd.DataFrame({"a": value[moved].view(np.int64), "b": value[label[moved]].view(np.int64)})


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``radius``.

    Each shard returns a star per group it connects, never all pairs of a group.
    """
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * (radius + 1) + i
              for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    dealt = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("block"))
    large = dealt.groupBy("block").count().where(F.col("count") > SEARCHES_PER_TASK).select(
        "block", F.ceil(F.col("count") / SEARCHES_PER_TASK).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    split = dealt.join(large, "block", "left").select(
        "block", "fingerprint", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    rows = split.select(F.xxhash64("block", "part").alias("shard"), "fingerprint",
                        (F.pmod(F.xxhash64("fingerprint"), "parts") == F.col("part")).alias("asks"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "shard"):
            yield _linked(frame, radius)
    return rows.repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "a long, b long")


def _first_of_groups(prints: DataFrame, value: Column, radius: int) -> DataFrame:
    """``(fingerprint, first)``: the smallest ``value`` in the group that a fingerprint is in."""
    distinct = cut(prints.groupBy("fingerprint").agg(F.min(value).alias("least")))
    roots = components(links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("least").alias("first"))
    return placed.join(firsts, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group near copies: ``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits, ``component_id`` the smallest doc_id reachable over
    links, itself included. Texts that are null or blank have fingerprint zero and are linked
    like others. Repeated rows are kept; a row without doc_id gets the smallest id of its group,
    or null if there is none. Other columns of ``docs`` are ignored; an empty table gives none.
    """
    prints = cut(fingerprints(docs, shingle_words))
    return prints.join(_first_of_groups(prints, F.col("doc_id"), radius), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near copies: the one with the
    smallest doc_id, null last. Rows are told apart by doc_id and text, so different texts that
    share a doc_id or have none are documents of their own."""
    prints = cut(fingerprints(docs.withColumn("text_key", text_key()), shingle_words, "text_key"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    groups = prints.join(_first_of_groups(prints, row, radius), "fingerprint")
    later = groups.where(~row.eqNullSafe(F.col("first")))
    repeated = prints.groupBy("doc_id", "text_key").count().where("count > 1")
    key = "_" * max(len(c) for c in docs.columns) + "_text_key"  # longer than, so unlike, any column of docs
    keyed = docs.withColumn(key, text_key())

    def joined(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        named = others.select(F.col("doc_id").alias("_other_id"), F.col("text_key").alias("_other_key")).distinct()
        return rows.join(named, F.col("doc_id").cast("long").eqNullSafe(F.col("_other_id")) & F.col(key).eqNullSafe(
            F.col("_other_key")), how)
    kept = joined(keyed, later, "left_anti")
    return joined(kept, repeated, "left_anti").select(docs.columns).union(
        joined(kept, repeated, "left_semi").dropDuplicates(["doc_id", key]).select(docs.columns))
