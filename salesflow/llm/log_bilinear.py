"""A log-bilinear neural model of word sequences, trained by noise-contrastive estimation.

Each symbol has a vector as context and one as target. The vectors of the last few symbols, weighted by
distance, add up to a prediction r; a symbol scores r * q + b with its target vector q and bias b.
Symbols lie in groups of like frequency. The probability of a symbol is that of its group times that of
the symbol within it, so that exact probabilities cost the square root of the number of symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT = 4
WIDTH = 24
NOISE = 64
RATE = 0.1
# Texts are learned in so many places at once. Batches grow with what was learned, between these sizes.
LANES = 64
BATCHES = 1024, 32_768
_GROUPS, _TARGETS = 2, 4


def lined_up(symbols: np.ndarray, text: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one line with ``CONTEXT`` ends before each, and where the symbols are in it.

    ``text`` numbers the text of each symbol from 0; the last symbol of every text is an end."""
    at = CONTEXT + np.arange(len(symbols)) + text * (CONTEXT - 1)
    line = np.full(int(at[-1]) + 1 if len(at) else 0, end, np.int64)
    line[at] = symbols
    return line, at


@dataclass
class LogBilinear:
    """``parts`` holds the weights: context vectors, distance weights, then vectors and biases of the
    groups and of the symbols by group. ``place`` is each symbol's group times group size plus slot."""

    place: np.ndarray
    shares: tuple[np.ndarray, np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 5) -> LogBilinear:
        """An untrained model: every symbol has its share of ``counts``, whatever comes before it."""
        rng, size = np.random.default_rng(seed), int(np.ceil(np.sqrt(len(counts))))
        groups = -(-len(counts) // size)
        place = np.empty(len(counts), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        mass = np.zeros(groups * size)
        mass[place] = counts + 0.5
        mass = mass.reshape(groups, size)
        whole = mass.sum(axis=1)
        shares = whole / whole.sum(), mass / whole[:, None]
        biases = [np.log(np.maximum(s, 1e-30)).astype(np.float32) for s in shares]
        return cls(place, shares, [rng.normal(0, 0.3, (len(counts), WIDTH)).astype(np.float32), np.full((CONTEXT, WIDTH), 0.5, np.float32),
                                   np.zeros((groups, WIDTH), np.float32), biases[0], np.zeros((groups, size, WIDTH), np.float32), biases[1]])

    def predictions(self, vectors: np.ndarray) -> np.ndarray:
        """What follows each run of ``CONTEXT`` vectors along the first axis."""
        n = len(vectors) - CONTEXT
        return sum(vectors[CONTEXT - back:CONTEXT - back + n] * self.parts[1][back - 1] for back in range(1, CONTEXT + 1))

    def by_group(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
        """Group and slot of each symbol, and the rows of each group."""
        group, slot = np.divmod(self.place[symbols], self.shares[1].shape[1])
        order = np.argsort(group, kind="stable")
        edges = np.cumsum(np.bincount(group, minlength=len(self.shares[0])))
        return group, slot, [(g, rows) for g, rows in enumerate(np.split(order, edges[:-1])) if len(rows)]

    def _share(self, r: np.ndarray, part: int, at: int | slice, target: np.ndarray) -> np.ndarray:
        scores = r @ self.parts[part][at].T
        scores += self.parts[part + 1][at]
        if len(r) and (top := scores.max()) > 60:
            scores -= top - 60  # exponentials stay finite
        own = scores[np.arange(len(r)), target]
        return own - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32) + np.float32(1e-30))

    def log_probabilities(self, symbols: np.ndarray, text: np.ndarray, end: int, batch: int = 65_536) -> np.ndarray:
        """Natural log-probability of each symbol after those before it in its text."""
        line, at = lined_up(symbols, text, end)
        out = np.empty(len(symbols))
        for low in range(0, len(symbols), batch):
            places = at[low:low + batch]
            r = self.predictions(self.parts[0][line[places[0] - CONTEXT:places[-1] + 1]])[places - places[0]]
            group, slot, members = self.by_group(symbols[low:low + batch])
            found = self._share(r, _GROUPS, slice(None), group).astype(np.float64)
            for g, rows in members:
                found[rows] += self._share(r[rows], _TARGETS, g, slot[rows])
            out[low:low + batch] = found
        return out


class Learner:
    """Changes a copy of a model batch by batch, in steps that shrink with past slopes (AdaGrad)."""

    def __init__(self, model: LogBilinear, seed: int):
        self.rng = np.random.default_rng(seed)
        self.model = LogBilinear(model.place, model.shares, [p.copy() for p in model.parts])
        self.past = [np.full(p.shape, 1e-8, np.float32) for p in model.parts]
        self.seen = 0

    def learn(self, symbols: np.ndarray, text: np.ndarray, end: int) -> None:
        line, at = lined_up(symbols, text, end)
        real = np.zeros(len(line), bool)
        real[at] = True
        rows = -(-(len(line) - CONTEXT) // LANES)
        missing = CONTEXT + rows * LANES - len(line)
        line, real = np.r_[line, np.full(missing, end)], np.r_[real, np.zeros(missing, bool)]
        starts, low = np.arange(LANES) * rows, 0
        while low < rows:
            high = min(rows, low + int(np.clip(self.seen // 16, *BATCHES)) // LANES)
            window = np.arange(low, high + CONTEXT)[:, None] + starts
            self._step(line[window], real[window[CONTEXT:]])
            low = high

    def _step(self, symbols: np.ndarray, real: np.ndarray) -> None:
        self.size = max(1, int(real.sum()))
        self.seen += self.size
        model, weights = self.model, self.model.parts[1].copy()
        vectors = model.parts[0][symbols]
        r = model.predictions(vectors)[real]
        group, slot, members = model.by_group(symbols[CONTEXT:][real])
        slopes = self._contrast(r, _GROUPS, slice(None), group, model.shares[0])
        for g, rows in members:
            slopes[rows] += self._contrast(r[rows], _TARGETS, g, slot[rows], model.shares[1][g])
        full = np.zeros((*real.shape, WIDTH), np.float32)
        full[real] = slopes
        back_to, n = np.zeros_like(vectors), len(full)
        for back in range(1, CONTEXT + 1):
            here = slice(CONTEXT - back, CONTEXT - back + n)
            back_to[here] += full * weights[back - 1]
            self._move(1, back - 1, np.einsum("tlw,tlw->w", full, vectors[here]))
        flat = symbols.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
        self._move(0, flat[order[first]], np.add.reduceat(back_to.reshape(-1, WIDTH)[order], first))

    def _contrast(self, r: np.ndarray, part: int, at: int | slice, target: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Tell true targets from ``NOISE`` draws of the overall shares; returns the slopes for ``r``."""
        vectors, bias = self.model.parts[part][at], self.model.parts[part + 1][at]
        drawn = self.rng.multinomial(NOISE, share).astype(np.float32)
        level = np.log(np.maximum(share, 1e-30) * NOISE).astype(np.float32)
        real = r @ -vectors.T
        real += level - bias
        np.exp(np.minimum(real, 60, out=real), out=real)
        real += 1
        np.reciprocal(real, out=real)
        rows = np.arange(len(r))
        right = 1 - real[rows, target]
        real *= -drawn
        real[rows, target] += right
        back = real @ vectors
        self._move(part, at, real.T @ r)
        self._move(part + 1, at, real.sum(axis=0))
        return back

    def _move(self, part: int, at: int | slice | np.ndarray, slope: np.ndarray) -> None:
        slope = slope / self.size
        past = self.past[part][at] + slope * slope
        self.past[part][at] = past
        self.model.parts[part][at] += RATE * slope / np.sqrt(past)
