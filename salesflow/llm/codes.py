"""Vectors compressed to four bytes: one entry of a codebook for each quarter.

Codebooks hold whole numbers and are refined by rounds of assignment and averaging, so a rerun gives
the same codes. The nearest entry is found with bit masks. Per dimension the entries are sorted, and
a mask of the entries seen so far is kept at each place, so that two masks tell which entries lie
within a radius there. The masks of all dimensions, intersected, leave few candidates. Where the
best of them is no farther than the radius, no other entry can be nearer; else the radius grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import attach, cut

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Components of this size or more are refused: errors could outgrow 64 bits.
LARGEST = 65_536
_ROWS_AT_ONCE = 1_024


class Codebook:
    """Entries of one part, with their masks per dimension."""

    def __init__(self, entries: np.ndarray):
        """``entries`` holds whole numbers, one row per entry."""
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        count, size = entries.shape
        bits = np.zeros((size, count + 1, -(-count // 64) * 64), np.uint8)
        for d in range(size):
            bits[d, np.arange(1, count + 1), order[:, d]] = 1
        seen = np.bitwise_or.accumulate(bits, axis=1)
        self.before = np.packbits(seen, axis=2, bitorder="little").view(np.uint64)

    def candidates(self, parts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, entry) where no component differs by more than ``radius``, in order."""
        left = np.full((len(parts), self.before.shape[2]), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius)
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            left &= self.before[d, high] ^ self.before[d, low]
        return np.nonzero(np.unpackbits(left.view(np.uint8), axis=1, count=len(self.entries), bitorder="little"))

    def _squares(self, parts: np.ndarray, row: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Squared distances of the given pairs, exactly."""
        most = max(int(np.abs(parts).max()), int(np.abs(self.entries).max()))
        if 4 * len(row) > len(parts) * len(self.entries) and 4 * most * most * parts.shape[1] < 2 ** 53:
            # Where masks leave many pairs, one product of whole numbers gives all of them faster.
            own, others = parts.astype(np.float64), self.entries.astype(np.float64)
            every = (own ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * own @ others.T
            return every[row, entry].astype(np.int64)
        return ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)

    def _usual_distance(self, parts: np.ndarray) -> int:
        some = parts[:: max(1, len(parts) // 50)]
        nearest = ((some[:, None] - self.entries) ** 2).sum(axis=2).min(axis=1)
        return int(np.sqrt(np.quantile(nearest, 0.8))) + 1

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each row, the first of equally near ones, and its squared distance."""
        index, away = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), _ROWS_AT_ONCE):
            block = parts[at:at + _ROWS_AT_ONCE]
            left, radius = np.arange(len(block)), self._usual_distance(block)
            while len(left):
                row, entry = self.candidates(block[left], radius)
                squares = self._squares(block[left], row, entry)
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                least = np.minimum.reduceat(squares, starts) if len(starts) else squares
                best = np.flatnonzero(squares == np.repeat(least, np.diff(np.r_[starts, len(row)])))
                first = best[np.diff(row[best], prepend=-1) > 0]
                sure = first[squares[first] <= radius * radius]
                done = left[row[sure]]
                index[at + done], away[at + done] = entry[sure], squares[sure]
                left, radius = np.setdiff1d(left, done, assume_unique=True), 2 * radius
        return index, away


def _parts(frame: pd.DataFrame) -> np.ndarray:
    """(part, row, component)"""
    whole = np.stack(frame["whole"].to_numpy())
    return whole.reshape(len(whole), PARTS, -1).transpose(1, 0, 2)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) with each used entry replaced by the mean of its parts."""
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, sums, counts = [Codebook(b) for b in books], np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for frame in frames:
            if len(frame):
                for p, own in enumerate(_parts(frame)):
                    index, _ = made[p].nearest(own)
                    np.add.at(sums[p], index, own)
                    np.add.at(counts[p], index, 1)
        part, entry = np.nonzero(counts)
        size = books.shape[2]
        yield pd.DataFrame({"part": part.repeat(size), "entry": entry.repeat(size), "place": np.tile(np.arange(size), len(part)),
                            "total": sums[part, entry].ravel(), "n": counts[part, entry].repeat(size)})

    # As many rows as the codebooks have components, however many vectors there are.
    summed = vectors.select("whole").mapInPandas(add_up, "part int, entry int, place int, total long, n long").groupBy(
        "part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    out = books.copy()
    out[summed["part"], summed["entry"], summed["place"]] = summed["total"].to_numpy() // summed["n"].to_numpy()
    return out


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of (vec_id, whole), from the parts of the smallest ids on."""
    first = vectors.orderBy("vec_id", "whole").limit(ENTRIES).select("whole").toPandas()
    books = np.ascontiguousarray(_parts(first))
    for _ in range(rounds):
        books = _refined(vectors, books)
    return books


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)``, one row per usable vector.

    A component x counts as the whole number floor(1024 x). ``code`` gives the entries of the four
    parts, two hexadecimal digits each, ``error`` the squared distance to them and ``label_error``
    its sum over all vectors with the same label, null being one. The digest is that of all entries.

    Vectors are left out if they are null, hold null or non-finite components or ones of 65,536 or
    more in size, or if their length is no multiple of four or not the usual one. Fewer than 256
    vectors make smaller codebooks; none give no rows. Repeated rows and ids are kept. Reads vec_id,
    embedding and label.
    """
    # Neither infinity nor NaN, which is the largest of all, is below the limit.
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    usable = vectors.select(F.col("vec_id").cast("long"), F.concat(F.lit("="), F.col("label").cast("string")).alias("label"),
                            F.col("embedding").cast("array<double>").alias("vector")).where(sound).where(
        (F.size("vector") > 0) & (F.size("vector") % PARTS == 0))
    known = cut(usable.select("vec_id", F.coalesce("label", F.lit("")).alias("label"),
                              F.transform("vector", lambda x: F.floor(x * SCALE)).alias("whole")))
    usual = known.groupBy(F.size("whole").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return known.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    known = known.where(F.size("whole") == usual["length"])
    books = learn_codebooks(known)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = [Codebook(b) for b in books]
        for frame in frames:
            if len(frame):
                index, away = zip(*(book.nearest(own) for book, own in zip(made, _parts(frame))))
                yield frame[["vec_id", "label"]].assign(
                    code=[bytes(c).hex() for c in np.column_stack(index).astype(np.uint8)], error=np.sum(away, axis=0))
    coded = cut(known.mapInPandas(encode, "vec_id long, label string, code string, error long"))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("holders"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return attach(coded, labels, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
