"""Operators on web pages, archives and vectors. All pages are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from salesflow.llm import archives, main_text, neighbours
from salesflow.llm.hilbert import hilbert_keys
from salesflow.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.train(labelled_pages())


def test_main_text_of_a_new_page(model):
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/x>Menu</a></li></ul></nav>
      <div class="ad">Buy now</div><article><h1>A  quiet\n town</h1><p>Rain &amp; wind<br>came, <b>then <i>sun</b> again.
      <p>Nobody spoke&#33;</article><section class="comments"><div class="comment"><p>First!</p></div></section>
      <footer>&copy; Nobody</footer>"""
    assert main_text.main_text(html, model) == "A quiet town Rain & wind came, then sun again. Nobody spoke!"
    assert main_text.main_text(None, model) == main_text.main_text("", model) == ""


def test_every_page_gives_a_row(spark, model):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>", "y"), (2, "u", "<p" * 9, "z"), (2, "u", "<p" * 9, "z")],
                                  "page_id long, url string, html string, text string")
    assert main_text.extract_main_text(pages, model).count() == 4
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0


def _arc(place: int, payload: bytes) -> bytes:
    content = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    more = b"" if place % 2 else b"200 - - 0 old.arc "
    return b"http://example.org/%d 192.0.2.1 20010203040506 text/html %s%d\n" % (place, more, len(content)) + content


def test_archives_survive_conversion(spark, tmp_path):
    big = b"\r\n\r\nWARC/1.1\r\n" * 20 + b"\xff\x00"
    payloads = {1: b"", 2: b"", 3: big, 4: b"short", 5: big, 6: b"short", 7: "é".encode() * 60, 8: big}
    rows = [(k, bytearray(_arc(k, p))) for k, p in payloads.items()] + [(9, None), (None, bytearray(_arc(1, b"x")))]
    table = spark.createDataFrame(rows, "place long, arc binary")
    archives.write_warc(archives.to_warc(table), str(tmp_path / "warc"))
    found = {r["place"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(found) == set(payloads)
    for k, payload in payloads.items():
        later = k in (5, 8)
        assert (found[k]["record_type"], found[k]["refers_to"]) == (("revisit", 3) if later else ("response", None))
        assert found[k]["payload_bytes"] == len(payload) and found[k]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert found[k]["payload"] == (None if later else payload)


def test_arc_header_lines():
    data = b"filedesc://old.arc 0.0.0.0 20010203040506 text/plain 9\n1 0 Name\n\n" + _arc(1, b"one") + b"\n" + _arc(2, b"two")
    assert [r.content[-3:] for r in archives.read_arc(data)] == [b"one", b"two"]
    with pytest.raises(ValueError):
        list(archives.read_arc(b"http://example.org/ 192.0.2.1 2001 text/html 99\nshort"))


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert len(set(keys.tolist())) == 512
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _recall(spark, rows: list, size: int) -> float:
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest_vectors(table).toPandas()
    sound = {i: np.array(np.float32(v), float) for i, v, _ in rows if i is not None and v and len(v) == size and None not in v
             and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(sound))
    data, hits, total = np.array([sound[i] for i in ids]), 0, 0
    for query in ids[ids % 100 == 0]:
        own = found[found["query_id"] == query].sort_values("rank")
        away = np.sqrt(((data - sound[query]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, away)) if ids[k] != query][:10]
        assert own["score"].to_numpy() == pytest.approx([away[np.searchsorted(ids, i)] for i in own["vec_id"]])
        assert len(own) == len(order)
        hits += len(set(own["vec_id"]) & set(ids[order].tolist()))
        total += len(order)
    return hits / max(total, 1)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    many = [(i, rng.normal(size=32).tolist(), 0) for i in range(8_000)]
    assert _recall(spark, many, 32) >= 0.9
    few = [(i * 50, [float(i % 3), 1.0], 0) for i in range(7)] + [
        (1000, None, 0), (1100, [0.0, 0.0], 0), (1200, [1.0, None], 0), (1300, [float("nan"), 1.0], 0), (None, [1.0, 1.0], 0), (1400, [1.0], 0)]
    assert _recall(spark, few, 2) == 1
    assert neighbours.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_nearest_among_many_copies(spark):
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(2, 16))
    vectors = [one] * 500 + [other + 1e-4 * rng.normal(size=16) for _ in range(300)] + list(rng.normal(size=(200, 16)))
    ids = rng.permutation(len(vectors)).tolist()
    assert _recall(spark, [(i, v.tolist(), 0) for i, v in zip(ids, vectors)], 16) == 1
    assert _recall(spark, [(i, [1.0, 2.0], 0) for i in range(150)], 2) == 1
