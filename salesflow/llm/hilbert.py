"""Positions of points along a Hilbert curve, for whole arrays at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of every row of ``cells`` (whole numbers below ``2 ** bits``).

    The coordinates are transposed to Hilbert order (Skilling, "Programming the Hilbert curve")
    and their bits interleaved; ``bits`` times the number of columns may be 63 at most.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for shift in range(bits - 1, 0, -1):
        bit, below = 1 << shift, (1 << shift) - 1
        for i in range(n):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> shift) & 1)
    return key
