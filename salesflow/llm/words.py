"""Words and word shingles of whole texts, as bytes, and their 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

HASH_SEED = 42


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words joined by single spaces, repeats included.

    Fewer words than that make one shingle of all of them; no words make none.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size])).tolist()
    stops = (ends[size - 1:] - 1).tolist()
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)[_LOWER] | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)
_PIECE = 500_000


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 1024), _STEP)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def is_word_byte(raw: np.ndarray) -> np.ndarray:
    return _IS_WORD[raw]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``data`` (A-Z lower-cased) and the byte it starts at.

    Array operations only: far faster than hashing words one by one, where the hash is free.
    Long texts are read in pieces that end at white space, which bounds the memory.
    """
    pieces, at = [], 0
    while True:
        end = len(data)
        if end - at > _PIECE:
            gap = re.compile(rb"[\x20\x09-\x0D]").search(data, at + _PIECE)
            end = gap.start() if gap else end
        hashes, starts = _hash_words(np.frombuffer(data, np.uint8, end - at, at) if end > at else np.empty(0, np.uint8))
        pieces.append((hashes, starts + at))
        if end == len(data):
            return tuple(map(np.concatenate, zip(*pieces)))
        at = end


def _hash_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.r_[False, _IS_WORD[raw], False]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = turns[::2], turns[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    at = np.flatnonzero(inside[1:-1])
    length = stops - starts
    first = np.cumsum(length) - length
    place = np.arange(len(at)) - np.repeat(first, length)
    terms = _BYTE_VALUES[raw[at]] * _powers_to(int(length.max()))[place]
    return mixed(np.add.reduceat(terms, first) + length.astype(np.uint64)), starts


def joined_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes; of all of them if there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:len(hashes) - size + 1 + k]
    return mixed(total + np.uint64(size))
