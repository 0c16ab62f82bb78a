"""Personal data in texts: patterns for the clear cases, a conditional random field for the rest.

E-mail addresses, IP addresses, card and phone numbers in their usual form are found by pattern
and check (parts up to 255, check digits, number of digits). A linear-chain conditional random
field over word shapes adds the ones in unusual form, such as a phone number without country
code. It is trained from a small labelled table and decoded in numpy batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.personal_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT, _MARK, _WORD, _REST = (re.compile(p) for p in (r"[0-9]", r"[0-9@]", r"\S+", r"\S*"))
# Characters around a digit or an @ that the model looks at, and on to the end of the words there.
_AROUND = 40


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """12 to 19 digits whose last is the right check digit (Luhn)."""
    n = _digits(text)[::-1]
    return 12 <= len(n) <= 19 and sum(n[::2] + [x * 2 - 9 * (x > 4) for x in n[1::2]]) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Goes from @ to @ and looks back, so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all data in usual form, by start and then kind as in ``KINDS``."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, right in (("ip", _IP, is_ip), ("card", _CARD, is_card), ("phone", _PHONE, is_phone)):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if right(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _shape(word: str) -> str:
    out = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))
    return re.sub(r"a+", "a", out)


def _features(words: list[str]) -> list[list[str]]:
    """Shape features of every word: its own, its neighbours' and how many digits it has."""
    shapes = [_shape(w.strip(".,;:!?\"'")) for w in words]
    short = [re.sub(r"9+", "9", s)[:12] for s in shapes]
    out = []
    for i, (word, shape) in enumerate(zip(words, shapes)):
        out.append(["any", "shape " + shape[:20], "short " + short[i], f"digits {min(shape.count('9'), 17)}",
                    f"dots {min(shape.count('.'), 4)}", f"first {shape[:1]}", f"at {'@' in word}",
                    f"mixed {'a' in shape and '9' in shape}",
                    "before " + (short[i - 1] if i else "-"), "after " + (short[i + 1] if i + 1 < len(words) else "-")])
    return out


class ChainField:
    """Linear-chain conditional random field; label 0 is "nothing", the others are ``KINDS``."""

    def __init__(self, lines: list[tuple[list[str], list[int]]], steps: int = 200, decay: float = 0.02):
        features = [_features(words) for words, _ in lines]
        names = sorted({f for line in features for word in line for f in word})
        self.number = {f: i for i, f in enumerate(names)}
        self.weight = np.zeros((len(names), len(KINDS) + 1))
        self.step = np.zeros((len(KINDS) + 1, len(KINDS) + 1))
        self._train(features, [np.array(y) for _, y in lines], steps, decay)

    def _train(self, features: list, labels: list[np.ndarray], steps: int, decay: float) -> None:
        """Adam on the log-likelihood of all lines; expectations by the forward-backward passes."""
        n, k = len(labels), len(KINDS) + 1
        longest = max(map(len, labels), default=0)
        seen, truth, real = np.zeros((n, longest, len(self.number))), np.zeros((n, longest, k)), np.zeros((n, longest, 1))
        for i, (line, y) in enumerate(zip(features, labels)):
            for t, word in enumerate(line):
                seen[i, t, [self.number[f] for f in word]] = 1
            truth[i, np.arange(len(y)), y], real[i, :len(y)] = 1, 1
        moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        moment = [np.zeros((2, *w.shape)) for w in (self.weight, self.step)]
        for turn in range(1, steps + 1):
            score = seen @ self.weight
            ahead, back = np.empty((n, longest, k)), np.zeros((n, longest, k))
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                on = _sum_out(ahead[:, t - 1, :, None] + self.step, 1) + score[:, t]
                ahead[:, t] = np.where(real[:, t] > 0, on, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                on = _sum_out(self.step + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(real[:, t + 1] > 0, on, 0)
            whole = _sum_out(ahead[:, -1], 1)[:, None, None]
            single = np.exp(ahead + back - whole) * real
            pair = np.exp(ahead[:, :-1, :, None] + self.step + (score + back)[:, 1:, None, :] - whole[..., None]) * real[:, 1:, :, None]
            slopes = (np.einsum("ntf,ntk->fk", seen, truth - single) - decay * self.weight,
                      moves - pair.sum(axis=(0, 1)) - decay * self.step)
            for w, slope, m in zip((self.weight, self.step), slopes, moment):
                m[0] += 0.1 * (slope - m[0])
                m[1] += 0.001 * (slope ** 2 - m[1])
                w += 0.1 * (m[0] / (1 - 0.9 ** turn)) / (np.sqrt(m[1] / (1 - 0.999 ** turn)) + 1e-8)

    def label(self, lines: list[list[str]]) -> list[np.ndarray]:
        """Most likely labels of every line of words (Viterbi), lines of like length together."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(lines)
        order = sorted((i for i, line in enumerate(lines) if line), key=lambda i: len(lines[i]))
        while order:
            batch = order[-max(1, 100_000 // len(lines[order[-1]])):]
            del order[-len(batch):]
            longest = len(lines[batch[-1]])
            score = np.zeros((len(batch), longest, len(KINDS) + 1))
            for row, i in enumerate(batch):  # padding comes first, where it scores nothing
                for t, word in enumerate(_features(lines[i]), longest - len(lines[i])):
                    score[row, t] = self.weight[[self.number[f] for f in word if f in self.number]].sum(axis=0)
            begins = longest - np.array([len(lines[i]) for i in batch])
            came = np.zeros(score.shape, np.int8)
            best = score[:, 0]
            for t in range(1, longest):
                ways = best[:, :, None] + self.step
                came[:, t] = ways.argmax(axis=1)
                best = np.where((begins == t)[:, None], 0, ways.max(axis=1)) + score[:, t]
            labels = np.empty((len(batch), longest), int)
            labels[:, -1] = best.argmax(axis=1)
            for t in range(longest - 1, 0, -1):
                labels[:, t - 1] = came[np.arange(len(batch)), t, labels[:, t]]
            for row, i in enumerate(batch):
                out[i] = labels[row, begins[row]:]
        return out


def _sum_out(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def labelled_lines(examples: str = EXAMPLES) -> list[tuple[list[str], list[int]]]:
    """Words and labels of lines in which ``{kind|text}`` marks personal data."""
    lines = []
    for line in filter(None, examples.split("\n")):
        words, labels = [], []
        for part in re.split(r"(\{\w+\|[^}]*\}\S*)", line):
            marked = re.match(r"\{(\w+)\|([^}]*)\}(\S*)", part)
            own = ((marked[2] + marked[3]) if marked else part).split()
            words += own
            labels += [KINDS.index(marked[1]) + 1 if marked else 0] * len(own)
        lines.append((words, labels))
    return lines


@cache
def trained_field() -> ChainField:
    """The model of the table above; each Python worker trains it once, in about a second."""
    return ChainField(labelled_lines())


def _is_address(text: str) -> bool:
    parts = re.fullmatch(r"[^\s@]+\s?@\s?([^\s@]*)", text)
    return bool(parts and re.search(r"[^\W\d_]", parts[1]))


_RIGHT = {"email": _is_address, "card": is_card, "phone": is_phone,
          "ip": lambda x: re.fullmatch(r"[0-9]+(\.[0-9]+){3}(:[0-9]+)?", x) and is_ip(x.split(":")[0])}


def _surroundings(text: str) -> list[list[tuple[int, int]]]:
    """Words (start, end) near digits and @ signs, in runs; other words are not personal data."""
    runs: list[list[int]] = []
    for mark in _MARK.finditer(text):
        low, high = max(0, mark.start() - _AROUND), min(len(text), mark.end() + _AROUND)
        if runs and high <= runs[-1][1]:
            continue
        if not runs or low > runs[-1][1]:
            while low and not text[low - 1].isspace():
                low -= 1
            runs.append([low, high])
        runs[-1][1] = _REST.match(text, high).end()
    return [[(m.start(), m.end()) for m in _WORD.finditer(text, low, high)] for low, high in runs]


def personal_spans(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Spans of each text by pattern, and those that the model adds beside them."""
    by_pattern = [pattern_spans(t) for t in texts]
    runs = [(i, words) for i, t in enumerate(texts) for words in _surroundings(t)]
    added: list[list[Span]] = [[] for _ in texts]
    labels = trained_field().label([[texts[i][a:b] for a, b in words] for i, words in runs]) if runs else []
    for (i, words), own in zip(runs, labels):
        for piece in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
            if not len(piece) or not own[piece[0]]:
                continue
            start, end, kind = words[piece[0]][0], words[piece[-1]][1], KINDS[own[piece[0]] - 1]
            inside = texts[i][start:end]
            start += len(inside) - len(inside.lstrip("\"'<[,;:"))
            end -= len(inside) - len(inside.rstrip("\"'>],;:.!?"))
            clear = all(end <= a or start >= b for a, b, _ in by_pattern[i])
            if clear and start < end and _RIGHT[kind](texts[i][start:end]):
                added[i].append((start, end, kind))
    return list(zip(by_pattern, added))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, found, added)``: arrays of (start, end, kind) by pattern and by the model.

    Positions count code points and the end is exclusive. Null and blank texts have none; every
    row of ``docs`` gives one row, repeated ones too. Only doc_id and text are read.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = personal_spans([t or "" for t in frame["text"]])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"),
                                **{name: [[{"start": a, "end": b, "kind": k} for a, b, k in s[i]] for s in spans]
                                   for i, name in enumerate(("found", "added"))}})
    span = "array<struct<start: long, end: long, kind: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, f"doc_id long, found {span}, added {span}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``<email>``.

    Null texts stay null; other columns are passed on as they are.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        known = [t or "" for t in texts]
        out = []
        for text, spans in zip(known, personal_spans(known)):
            end, parts = 0, []
            for a, b, kind in sorted(spans[0] + spans[1]):
                if b <= end:  # inside what another span has replaced
                    continue
                parts += [text[end:a], f"<{kind}>"] if a >= end else []
                end = b
            out.append("".join(parts) + text[end:])
        return pd.Series(out)
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), mask(F.coalesce("text", F.lit("")))))
