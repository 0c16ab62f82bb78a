"""Vector codes, links between near vectors, and the document manifest against direct computation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import codes, jobs, manifest, near_vectors

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "not read") for i, v, label in rows], VECTORS)


def _plain_codes(rows):
    """Every vector against every entry."""
    rows = sorted((i, [int(np.floor(1024 * np.float32(x).astype(float))) for x in v], label) for i, v, label in rows)
    whole = np.array([r[1] for r in rows]).reshape(len(rows), 4, -1)
    books = whole[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        away = np.stack([((whole[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)], axis=1)
        index, errors = away.argmin(axis=2), away.min(axis=2).sum(axis=1)
        for p, e in np.ndindex(books.shape[:2]) if turn < 4 else ():
            if len(own := whole[index[:, p] == e, p]):
                books[p, e] = own.sum(axis=0) // len(own)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += int(error)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], bytes(i.tolist()).hex(), int(e), by_label[r[2]], digest) for r, i, e in zip(rows, index, errors))


def test_vector_codes_equal_a_full_search(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] * (i % 3) + 0.1 * rng.normal(size=8)).tolist(), [None, 1, 2][i % 3]) for i in range(900)]
    rows += [(1000 + i, [0.5] * 8, 7) for i in range(400)]  # one vector and label that many rows have
    odd = [(2000, None, 1), (2001, [1.0] * 7 + [None], 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1),
           (2004, [1.0] * 4, 1), (2005, [], 1), (2006, [1e9] * 8, 1)]
    got = codes.compress_vectors(_vectors(spark, rows + odd))
    assert sorted(map(tuple, got.collect())) == _plain_codes(rows)


def test_vector_codes_of_few_vectors(spark):
    few = [(3, [0.0, 1.0, -1.0, -0.5], None), (1, [0.0] * 4, 0), (1, [0.0] * 4, 0)]
    assert sorted(map(tuple, codes.compress_vectors(_vectors(spark, few)).collect())) == _plain_codes(few)
    assert codes.compress_vectors(_vectors(spark, [])).count() == 0


def _plain_links(rows, least):
    """(vec_id, n_links, component_id, kept) by comparing all pairs."""
    sound = [k for k, (_, v, _) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    near = [set() for _ in rows]
    for a in sound:
        for b in sound:
            one, two = np.array(np.float32(rows[a][1]), float), np.array(np.float32(rows[b][1]), float)
            if a != b and len(one) == len(two) and one @ two / np.sqrt((one @ one) * (two @ two)) >= least:
                near[a].add(b)
    out = []
    for k, (i, _, _) in enumerate(rows):
        reached, todo = {k}, [k]
        while todo:
            fresh = near[todo.pop()] - reached
            reached |= fresh
            todo += fresh
        first = min((rows[r][0] for r in reached if rows[r][0] is not None), default=None)
        out.append((i, len(near[k]), first, i is not None and i == first))
    return sorted(out, key=str)


def test_links_between_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 40)  # so that buckets are compared block by block
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    rows = [(int(i), (centres[k % 12] + rng.normal(size=16) * 0.33).tolist(), 0) for k, i in enumerate(rng.permutation(300))]
    rows += [(400 + i, centres[0].tolist(), 0) for i in range(60)] + [(500, (3 * centres[0]).tolist(), 0)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [1.0, None], 0), (603, [float("nan")] * 16, 0), (604, [], 0),
             (605, [1.0, 2.0], 0), (606, [2.0, 4.1], 0), (None, centres[1].tolist(), 0), (607, [1.0, 2.0], 0), (607, [1.0, 2.0], 0)]
    got = near_vectors.near_duplicate_vectors(_vectors(spark, rows), missed=1e-9)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == _plain_links(rows, 0.9)


def test_links_of_an_empty_table(spark):
    assert near_vectors.near_duplicate_vectors(_vectors(spark, [])).count() == 0


def test_more_vectors_get_more_bits_and_tables():
    shapes = [near_vectors.table_shape(n) for n in (0, 10_000, 10_000_000, 10_000_000_000)]
    assert shapes == sorted(shapes)
    bits, tables = shapes[2]
    assert (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables <= near_vectors.MISSED


def _joined(digests):
    return sha256("".join(digests).encode()).hexdigest()


def _plain_manifest(rows):
    """doc_id -> (leaf, subroot, root, siblings), one level after the other."""
    def leaf(row):
        return sha256(b"".join(b"-" if v is None else b"%d:%b" % (len(str(v).encode()), str(v).encode()) for v in row)).hexdigest()

    def rise(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([_joined(levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
        return levels

    def siblings(levels, at):
        out = []
        for level in levels[:-1]:
            out += [d for i, d in enumerate(level) if i // 3 == at // 3 and i != at]
            at //= 3
        return out
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        by_source[row[1]].append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: rise([leaf(r) for r in by_source[s]]) for s in names}
    top = rise([trees[s][-1][0] for s in names])
    return {row[0]: (trees[s][0][at], trees[s][-1][0], top[-1][0], "".join(siblings(trees[s], at) + siblings(top, k)))
            for k, s in enumerate(names) for at, row in enumerate(by_source[s])}


DOCS = "doc_id long, source string, lang string, n_chars long, text string, root string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "not read") for r in rows], DOCS)


def test_manifest_equals_levels_built_one_by_one(spark):
    # Ids with gaps, below zero and of any size; one source fills several arrays of slots.
    ids = [-5, 0, 63, 64, 2**40, -2**63, 2**63 - 1, *range(1000, 4000, 2)]
    rows = [(i, "big" if k % 5 else [None, "", "é", "b"][k % 4], None if k % 7 == 0 else "en", k, None if k % 11 == 0 else f"text\n{k}")
            for k, i in enumerate(ids)] + [(7, "alone", "en", 0, "")]
    got = {r["doc_id"]: r for r in manifest.build_manifest(_docs(spark, rows)).collect()}
    want = _plain_manifest(rows)
    assert {i: (r["leaf"], r["subroot"], r["root"], r["siblings"]) for i, r in got.items()} == want
    assert all(r["folded_root"] == r["root"] for r in got.values())


def test_manifest_notices_a_changed_text(spark):
    rows = [(i, "a", "en", 3, f"one\n{i}") for i in range(20)] + [(20, "a", "en", 3, None)]
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    got = manifest.build_manifest(_docs(spark, rows), changed).collect()
    assert {r["doc_id"]: r["folded_root"] == r["root"] for r in got} == {i: i % 2 == 1 or i == 20 for i in range(21)}


def test_manifest_of_documents_without_an_id_of_their_own(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "y"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (1, "a", "en", 1, "y"),
            (2, None, None, None, None)]
    got = manifest.build_manifest(_docs(spark, rows)).collect()
    assert len(got) == 5 and len({r["leaf"] for r in got}) == 5
    assert all(r["folded_root"] == r["root"] for r in got)
    assert manifest.build_manifest(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_jobs_return_a_row_for_each_document_or_vector(spark, request, table):
    folder = request.getfixturevalue(table)
    proofs = jobs.document_manifest(spark, folder).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r["doc_id"] for r in proofs} == set(docs) and len(proofs) == len(docs)
    assert all(r["verified"] or "\n" in docs[r["doc_id"]] for r in proofs)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    assert jobs.near_duplicate_vectors(spark, folder).count() == vectors.count()
    assert jobs.vector_codes(spark, folder).count() == vectors.where("embedding is not null").count()
