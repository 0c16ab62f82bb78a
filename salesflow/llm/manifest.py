"""A Merkle manifest of the documents: digests, proofs, and their check.

The leaves of a source are ordered by doc_id. No leaf is sorted for that: a bitmap per source marks
its ids, 64 to a word and empty words left out, and a directory of running bit counts over the words
gives every id its rank. Slots are keyed by rank, and arrays of 729 of them are reduced by six
levels in one step; proofs are handed down the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.shared import cut
from salesflow.sources.positions import with_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3
# Levels that one array of slots is reduced by, and its slots.
LEVELS = 6
SLOTS = WIDTH ** LEVELS
# Bits by which the numbers of bitmap words are shortened on each level of the directory. Running
# counts go over at most 2 to the power of that many rows, whatever the ids are.
_DIRECTORY = (18, 20, 20)


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of all fields, each as byte count, colon and value, or a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in fields.values()]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _counts_before(words: DataFrame, levels: tuple[int, ...] = _DIRECTORY) -> DataFrame:
    """Add to (family, named, at, ones): ``n``, all ones of the family, and ``before``, the earlier ones."""
    def earlier(*keys: str) -> Column:
        return F.sum("ones").over(Window.partitionBy(*keys).orderBy("named", "at")) - F.col("ones")
    if len(levels) == 1:
        return words.withColumn("n", F.sum("ones").over(Window.partitionBy("family"))).withColumn("before", earlier("family"))
    inner = words.withColumn("above", F.shiftright("at", levels[0])).withColumn("inside", earlier("family", "named", "above"))
    above = _counts_before(inner.groupBy("family", "named", F.col("above").alias("at")).agg(F.sum("ones").alias("ones")), levels[1:])
    return inner.join(above.select("family", "named", F.col("at").alias("above"), "n", "before"), ["family", "named", "above"]).withColumn(
        "before", F.col("before") + F.col("inside")).drop("above", "inside")


def ranked(leaves: DataFrame) -> DataFrame:
    """Add to (family, named, id, ...) each id's ``rank`` in its family and ``n``, the family's ids.

    Ids that are not ``named`` come first."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    bitmaps = cut(leaves.groupBy("family", "named", word.alias("at")).agg(F.bit_or(one).alias("bits")).withColumn(
        "ones", F.bit_count("bits").cast("long")))
    return leaves.withColumn("at", word).join(_counts_before(bitmaps), ["family", "named", "at"]).withColumn(
        "rank", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).drop("at", "bits", "ones", "before")


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], n: int) -> Iterator[list[str]]:
    """The levels over one array of slots; ``n`` nodes of its family lie on the lowest one."""
    yield digests
    for _ in range(LEVELS):
        if n == 1:
            return
        digests, n = [joined(digests[at:at + WIDTH]) for at in range(0, len(digests), WIDTH)], -(-n // WIDTH)
        yield digests


def _slots(slots: list[int], digests: list[str]) -> list[list[str]]:
    """The digests of every slot. Only documents that share an id share a slot."""
    out: list[list[str]] = []
    for k, slot in enumerate(slots):
        if k and slot == slots[k - 1]:
            out[-1].append(digests[k])
        else:
            out.append([digests[k]])
    return out


def _nodes(shared: list[list[str]]) -> list[str]:
    return [own[0] if len(own) == 1 else joined(own) for own in shared]


def _siblings(run: list[str], at: int) -> str:
    return "".join(run[:at]) + "|" + "".join(run[at + 1:])


@F.pandas_udf(T.StringType())
def _top(slots: pd.Series, digests: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([list(_levels(_nodes(_slots(list(s), list(d))), int(k)))[-1][0] for s, d, k in zip(slots, digests, n)])


def _rise(nodes: DataFrame, *also: str) -> list[DataFrame]:
    """Arrays of slots, level by level, until every family has one ``top``.

    ``nodes`` has family, n (its nodes), rank and digest; ``also`` names columns to carry along."""
    made = []
    while True:
        slot = F.struct((F.col("rank") % SLOTS).cast("int").alias("slot"), "digest", *also)
        arrays = nodes.groupBy("family", "n", F.floor(F.col("rank") / SLOTS).alias("rank")).agg(
            F.array_sort(F.collect_set(slot)).alias("held"))
        made.append(cut(arrays.select("family", "n", "rank", *(F.col("held")[c].alias(c) for c in ("slot", "digest", *also))).withColumn(
            "top", _top("slot", "digest", "n"))))
        if made[-1].where(F.col("n") > SLOTS).isEmpty():
            return made
        also = ()
        nodes = made[-1].select("family", F.ceil(F.col("n") / SLOTS).alias("n"), "rank", F.col("top").alias("digest"))


def _descend(made: list[DataFrame], above: DataFrame, **also: str) -> DataFrame:
    """Hand proofs down: ``(family, rank, digest, subroot, root, path)`` and the columns ``also``, given
    with their types, per lowest node.

    ``above`` has (family, rank, subroot, root, path) for the highest arrays. A path lists the
    siblings of each step as ``left|right``, separated by commas."""
    for k, arrays in reversed(list(enumerate(made))):
        carried = tuple(also) if k == 0 else ()

        def hand_down(frames: Iterator[pd.DataFrame], carried: tuple[str, ...] = carried) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.to_dict("records"):
                    slots, digests = list(row["slot"]), list(row["digest"])
                    shared = _slots(slots, digests)
                    levels = list(_levels(_nodes(shared), int(row["n"])))
                    steps, place, seen = [], -1, 0
                    for i, slot in enumerate(slots):
                        place, seen = (place, seen + 1) if i and slot == slots[i - 1] else (place + 1, 0)
                        path = [_siblings(shared[place], seen)] if len(shared[place]) > 1 else []
                        at = place
                        for level in levels[:-1]:
                            start = at - at % WIDTH
                            path.append(_siblings(level[start:start + WIDTH], at - start))
                            at //= WIDTH
                        steps.append(",".join([*path, row["path"]] if row["path"] else path))
                    yield pd.DataFrame({
                        "family": row["family"], "rank": [row["rank"] * SLOTS + s for s in slots], "digest": digests,
                        "subroot": row["subroot"], "root": row["root"], "path": steps, **{c: list(row[c]) for c in carried}})
        schema = ", ".join(["family string, rank long, digest string, subroot string, root string, path string",
                            *(f"{c} {also[c]}" for c in carried)])
        higher = above.select("family", "rank", "subroot", "root", "path")
        above = arrays.join(higher, ["family", "rank"]).mapInPandas(hand_down, schema)
    return above


@F.pandas_udf(T.StringType())
def fold(digest: pd.Series, path: pd.Series) -> pd.Series:
    """The root that a leaf gives with the siblings on its path."""
    def up(own: str, steps: str) -> str:
        for step in steps.split(",") if steps else ():
            left, right = step.split("|")
            own = joined([left, own, right])
        return own
    return pd.Series([up(*x) for x in zip(digest, path)])


def build_manifest(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """Leaf, roots and proof of every document: ``(doc_id, leaf, subroot, root, siblings, folded_root)``.

    Every three consecutive nodes become their digest until one is left: per source, whose leaves are
    ordered by doc_id, and then over the sources, ordered by name with null first. ``siblings`` joins
    the digests of the other nodes of each run on the way to the root. ``folded_root`` is what the
    siblings give with the document's leaf; to check a tampered copy, ``changed`` gives its text, null
    where it is as stored.

    Documents without doc_id come first in their source, ordered by their digest. Different documents
    that share a source and doc_id form a node of their own below the others. Repeated rows are one
    document, returned once. Columns other than the five digested are ignored. An empty table gives
    no rows.
    """
    fields = {c: F.col(c) for c in FIELDS}
    leaf = leaf_digest(fields)
    again = leaf if changed is None else F.when(changed.isNull(), leaf).otherwise(leaf_digest(fields | {"text": changed}))
    digested = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("family"), F.col("doc_id").cast("long"),
                           leaf.alias("digest"), again.alias("changed"))
    by_digest = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    leaves = ranked(cut(digested.withColumn("named", F.col("doc_id").isNotNull()).withColumn(
        "id", F.coalesce("doc_id", by_digest))))
    made = _rise(leaves, "doc_id", "changed")

    tops = with_positions(made[-1].select(F.col("family").alias("name"), F.col("top").alias("digest")), [F.col("name")], cut, "rank")
    sources = _rise(tops.withColumn("family", F.lit("")).withColumn("n", F.lit(tops.count()).cast("long")), "name")
    root = sources[-1].select("family", "rank", F.lit("").alias("subroot"), F.col("top").alias("root"), F.lit("").alias("path"))
    above = _descend(sources, root, name="string").select(
        F.col("name").alias("family"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "path")
    proved = _descend(made, above, doc_id="long", changed="string")
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.translate("path", ",|", "").alias("siblings"),
                         fold("changed", "path").alias("folded_root"))
