"""Main text of web pages, by a graphical model on the tree of their blocks.

The block elements of a page form a tree. Each is content or not; what it looks like speaks for
one or the other, and so does what its parent is. Sum-product messages, first up and then down the
tree, give the probability that a block is content. Weights are trained on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.labelled_pages import labelled_pages

# Elements that form blocks, that hold no text to read, and that have no end tag.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
SILENT = frozenset("script style noscript template title head iframe svg math object select button textarea datalist".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element that starts ends an open one of these kinds, up to the nearest of the limits.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_NAME = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Blocks in page order, a parent before its children, and the texts with their blocks."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["page"])
    names: list[str] = field(default_factory=lambda: [""])
    main: list[str | None] = field(default_factory=lambda: [None])
    links: list[int] = field(default_factory=lambda: [0])
    size: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.silent = self.anchors = 0
        self.parts: list[str] = []

    def _flush(self) -> None:
        """End a run of text: a block began or ended here."""
        if self.parts and (text := _SPACE.sub(" ", "".join(self.parts)).strip(" ")):
            self.page.texts.append((self.open[-1][1], text))
        self.parts = []

    def _leave(self, until: int) -> None:
        if any(tag in BLOCKS for tag, _ in self.open[until:]):
            self._flush()
        for tag, _ in self.open[until:]:
            self.silent -= tag in SILENT
            self.anchors -= tag == "a"
        del self.open[until:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self._flush()
            kinds, limits = ENDS.get(tag, ({"p"}, {"button", "td", "th", "table"}))
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in limits:
                    break
                if self.open[at][0] in kinds:
                    self._leave(at)
                    break
        if tag == "body":  # whatever the head left open
            self.silent = 0
        block = self.open[-1][1]
        if tag in BLOCKS:
            page, own = self.page, dict(attrs)
            page.parent.append(block)
            page.tag.append(tag)
            page.names.append(f"{own.get('class') or ''} {own.get('id') or ''} {own.get('role') or ''}".lower())
            page.main.append(own.get("data-main"))
            page.links.append(0)
            page.size.append(0)
            block = len(page.parent) - 1
        if tag not in VOID:
            self.open.append((tag, block))
            self.silent += tag in SILENT
            self.anchors += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._leave(at)
                break
            if self.open[at][0] in BLOCKS and tag not in BLOCKS and tag not in SILENT:
                break  # a stray end tag does not reach out of its block

    def handle_data(self, data: str) -> None:
        if self.silent <= 0:
            self.parts.append(data)
            block = self.open[-1][1]
            self.page.size[block] += len(data)
            self.page.links[block] += len(data) if self.anchors > 0 else 0


def read_page(html: str | None) -> Page:
    """The blocks of a page; broken markup is read as far as it goes."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._flush()
    return reader.page


def _looks(page: Page) -> list[list[str]]:
    """What each block looks like: its tag, the words of its names, its share of linked text."""
    size, links = page.size[:], page.links[:]
    for i in range(len(size) - 1, 0, -1):
        size[page.parent[i]] += size[i]
        links[page.parent[i]] += links[i]
    return [["any", "tag " + page.tag[i], f"{page.tag[page.parent[i]]} > {page.tag[i]}" if i else "top",
             f"linked {4 * links[i] // max(size[i], 1)}", f"long {min(size[i].bit_length() // 3, 3)}",
             *{"name " + w for w in _NAME.findall(page.names[i])}] for i in range(len(size))]


def _soft(x: float) -> float:
    return x + log1p(exp(-x)) if x > 0 else log1p(exp(x))


@dataclass
class TreeModel:
    """Weight of each look for "content", and of a block agreeing with its parent."""

    looks: dict[str, float]
    both: float = 0.0
    neither: float = 0.0

    def messages(self, page: Page, lean: list[float]) -> tuple[list[float], list[float]]:
        """Log-odds of content for every block, and those that its parent sends it."""
        up, sent, n = lean[:], [0.0] * len(lean), len(lean)
        for i in range(n - 1, 0, -1):  # children before parents
            sent[i] = _soft(up[i] + self.both) - (_soft(up[i] - self.neither) + self.neither)
            up[page.parent[i]] += sent[i]
        odds, came = up[:], [0.0] * n
        for i in range(1, n):
            rest = odds[page.parent[i]] - sent[i]
            came[i] = _soft(rest + self.both) - (_soft(rest - self.neither) + self.neither)
            odds[i] = up[i] + came[i]
        return odds, came

    def odds(self, page: Page) -> list[float]:
        known = self.looks
        return self.messages(page, [sum(known.get(x, 0.0) for x in look) for look in _looks(page)])[0]


def train(pages: list[str], steps: int = 120, rate: float = 0.3, decay: float = 0.003) -> TreeModel:
    """Raise the likelihood of the labels: ``data-main`` is 1 on content and 0 on what is not, and
    holds for all blocks below. The slopes are the true counts less those the messages expect."""
    read = [read_page(p) for p in pages]
    looks = [_looks(p) for p in read]
    truth = []
    for page in read:
        own: list[int] = []
        for i, mark in enumerate(page.main):
            own.append(int(mark) if mark is not None else own[page.parent[i]] if i else 0)
        truth.append(own)
    model = TreeModel({x: 0.0 for look in looks for block in look for x in block})
    total = sum(map(len, truth))
    seen: dict[str, float] = dict.fromkeys(model.looks, 1e-8)
    for _ in range(steps):
        slope, both, neither = dict.fromkeys(model.looks, 0.0), 0.0, 0.0
        for page, look, own in zip(read, looks, truth):
            lean = [sum(model.looks[x] for x in block) for block in look]
            odds, came = model.messages(page, lean)
            for i, block in enumerate(look):
                off = own[i] - 1 / (1 + exp(-max(min(odds[i], 500), -500)))
                for x in block:
                    slope[x] += off
                if i:
                    # Both ends of the edge, each without what the other sent it.
                    child, above = odds[i] - came[i], odds[page.parent[i]]
                    above -= _soft(child + model.both) - (_soft(child - model.neither) + model.neither)
                    logs = np.array([model.neither, child, above, child + above + model.both])
                    p = np.exp(logs - logs.max())
                    p /= p.sum()
                    mother = own[page.parent[i]]
                    both += own[i] * mother - p[3]
                    neither += (1 - own[i]) * (1 - mother) - p[0]
        for x, s in slope.items():
            g = s / total * 20 - decay * model.looks[x]
            seen[x] += g * g
            model.looks[x] += rate * g / seen[x] ** 0.5
        model.both += both / total
        model.neither += neither / total
    return model


def main_text(html: str | None, model: TreeModel) -> str:
    """Texts of the blocks that are likelier content than not, in page order, by single spaces."""
    page = read_page(html)
    odds = model.odds(page)
    return " ".join(text for block, text in page.texts if odds[block] > 0)


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page; null and empty pages have empty text.

    Repeated rows and null ids are kept. Only page_id, url and html are read.
    """
    model = model or train(labelled_pages())

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(h, model) for h in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
