"""Operators on documents against brute force. All texts and personal data are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesflow.llm import language, leaks, log_bilinear, mix, passages, personal, quality, simhash

SCHEMA = "doc_id long, text string, source string, score double"
ODD = [(1, None, None, 0.5), (2, "", "a", None), (None, "no id here", "a", 1.0), (3, "one", "b", 1.0), (3, "one", "b", 1.0),
       (4, " \t\n ", "b", 1.0), (5, "long " * 60_000, "a", 1.0)]


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _brute_passages(rows: list[tuple[int, str | None]], size: int = 50) -> dict[int, tuple]:
    texts = [(i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for i, b in texts:
        for k in range(len(b) - size + 1):
            first[b[k:k + size]] = min(i, first.get(b[k:k + size], i))
    out = {}
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if first[b[k:k + size]] < i:
                gone[k:k + size] = b"\1" * size
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    parts = [_words(rng, 60) for _ in range(5)]
    rows = [(i, "".join(rng.choice(parts)[rng.randrange(200):][:rng.randrange(20, 200)] for _ in range(rng.randrange(6))))
            for i in range(80)]
    rows += [(199, "ba" * 100), (200, "a" * 500), (201, "a" * 400 + "b"), (202, "ab" * 200), (203, None), (204, "a" * 49), (205, "a" * 50)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == _brute_passages(rows)
    assert sum(r["n_removed"] > 0 for r in found) > 20
    assert passages.remove_repeated_passages(odd_docs).where("n_removed > 0").count() == 0
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_short_texts_alone_have_no_repeated_passages(spark):
    rows = [(1, "short"), (2, "short"), (3, None), (4, ""), (None, "a" * 80)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found) == [(0, 80, 0), (1, 5, 0), (2, 5, 0), (3, 0, 0), (4, 0, 0)]


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(4)
    base = [_words(rng, 120).split() for _ in range(30)]
    rows = []
    for i in range(300):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {}
    for i, text in rows:
        words = text.encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(len(words) - 3)]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    least = {i: i for i in prints}
    for _ in range(12):
        for i in prints:
            least[i] = min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in found.items()} == least
    empty = {r["doc_id"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert empty[1]["fingerprint"] == "0" * 16 and empty[4]["component_id"] == 1
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(odd_docs):
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [1, 3, 5]
    assert kept.where("doc_id is null").count() == 1


def test_different_texts_with_one_id_stay(spark):
    rng = random.Random(5)
    a, b, c, d = (_words(rng, 60) for _ in range(4))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, c), (2, c), (None, d), (None, d), (None, a)], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)


def test_columns_of_any_name_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "one text", "a", "b", "c"), (2, "another", "d", "e", "f")],
                                 "doc_id long, text string, _text_key string, text_key string, fingerprint string")
    assert sorted(map(tuple, simhash.one_of_each_group(docs).collect())) == sorted(map(tuple, docs.collect()))


def test_large_shards_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SEARCHES_PER_TASK", 3)
    prints = spark.createDataFrame([(1 << k,) for k in range(20)] + [(0x7FFF << 40,)], "fingerprint long")
    from salesflow.llm.components import components
    assert components(simhash.links(prints, 4)).select("root").distinct().count() == 1


def test_personal_data_patterns_match_plain_expressions():
    def plain(text: str) -> list:
        found = []
        for kind, pattern, right in (
                ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", personal.is_ip),
                ("card", r"[0-9]([\x20-]?[0-9])+", personal.is_card), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", personal.is_phone)):
            found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if right(m[0])]
        return sorted(found, key=lambda s: (s[0], personal.KINDS.index(s[2])))
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("12.@a-+ (9é") for _ in range(rng.randint(0, 40)))
        assert personal.pattern_spans(text) == plain(text)


def test_model_adds_unusual_forms_only(odd_docs):
    text = "Reach the invented office at (718) 555-0190 today."
    (found, added), (_, clean) = personal.personal_spans([text, "It has 312 pages, costs 14.50 and came out in 1998."])
    assert not found and [text[a:b] for a, b, _ in added] == ["(718) 555-0190"] and not clean
    masked = personal.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns and masked.where("text is null").count() == 1


def test_model_sees_whole_words():
    # Made-up addresses without a dot in the domain, and a long run of letters without any.
    for size in (10, 30, 50, 500):
        text = f"please write to {'n' * size}@intranet today"
        assert personal.personal_spans([text])[0][1] == [(16, 25 + size, "email")]
    long = "x" * 200_000
    assert personal.personal_spans([f"{long}@{long}@{long} 7 {long}"])[0] == ([], [])


def test_leaks_are_found_and_clean_documents_left(spark, odd_docs, no_docs):
    rng = random.Random(6)
    items = [(i, _words(rng, 30)) for i in range(20)] + [(90, None), (91, "")]
    own = [_words(rng, 200) for _ in range(40)]
    docs = [(i, f"{t} {items[i][1]} {own[0]}" if i < 20 else t) for i, t in enumerate(own)]
    words = items[3][1].split()
    docs.append((50, own[1] + " " + " ".join(["changed", *words[1:]]) + " " + own[2]))  # one word differs: 25 of 27 shingles
    docs.append((51, own[1] + " " + " ".join(words[:15])))  # half an item
    docs.append((52, " ".join(words[:-1])))  # nothing but an item without its last word: 25 of 26 shingles
    docs.append((53, " ".join(words[3:-2])))  # 21 of 26, just enough
    docs.append((54, " ".join(words[3:-3])))  # 20 of 26
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in leaks.find_leaks(table, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(20)} | {(50, 3), (52, 3), (53, 3)}
    assert found[52, 3] == pytest.approx(25 / 26) and found[53, 3] == pytest.approx(21 / 26)
    assert leaks.without_leaks(table, benchmark).count() == 22
    assert leaks.find_leaks(odd_docs, benchmark).count() == leaks.find_leaks(no_docs, benchmark).count() == 0
    assert leaks.without_leaks(odd_docs, benchmark.limit(0)).count() == len(ODD)


def _similar_pairs(docs: list[str], items: list[str], least: float) -> set[tuple[int, int]]:
    """Every window of every document against every item, by their multisets of five-word shingles."""
    def shingles(text):
        words = text.lower().split()
        return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]
    out = set()
    for d, text in enumerate(docs):
        have = shingles(text)
        for i, item in enumerate(items):
            want = Counter(shingles(item))
            size = min(want.total(), len(have))
            for at in range(len(have) - size + 1):
                own = Counter(have[at:at + size])
                if size and (both := (own & want).total()) / (size + want.total() - both) >= least - 1e-12:
                    out.add((d, i))
    return out


def test_leaks_equal_a_comparison_of_all_windows():
    rng = random.Random(16)
    items, docs = [], []
    for k in range(120):
        # Few different words and repeated pairs, so that shingles repeat; k sets how much.
        words = [f"w{k}{rng.choice('abcdefgh'[:2 + k % 7])}" for _ in range(rng.randrange(3, 30))]
        if k % 3 == 0:
            words = [f"x{k}", f"y{k}"] * rng.randrange(3, 8) + [f"z{k}"]
        items.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.choice([0, -1, rng.randrange(len(words))])] = rng.choice(["other", words[0]])
            cut = changed[rng.randrange(2):len(changed) - rng.randrange(2)]
            docs.append(" ".join([*_words(rng, rng.randrange(12)).split(), *cut, *_words(rng, rng.randrange(12)).split()]))
    index = leaks.ItemIndex(list(range(len(items))), items)
    found = {(d, index.items[k][0]) for d, text in enumerate(docs) for k in index.search(text)}
    assert found == _similar_pairs(docs, items, leaks.SIMILARITY)


def test_mixed_text_is_what_its_words_say(spark):
    text = " ".join(f"w{i}" for i in range(5_000))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "a"), (3, "\t".join(text.split()), "b"), (4, None, "b")],
                                 "doc_id long, text string, source string")
    runs = mix.mixed_text(docs).collect()
    assert {r["doc_id"] for r in runs} == {1, 2, 3}
    assert all(r["text"].split(" ") == text.split(" ")[r["from_word"]:r["from_word"] + r["n_words"]] for r in runs)


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, "word " * rng.randrange(400), rng.choice("aaaabc") if i % 9 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix.mix_sources(docs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix.mix_sources(docs).collect()))
    assert {r["doc_id"]: r["size"] for r in found} == {i: len(t.split()) for i, t, _ in rows}
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
    left, due = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values())
    wanted = {}
    while left:  # shares are dealt again until no source is above twice its size
        share = {s: due * w / sum(left.values()) for s, w in left.items()}
        full = [s for s in left if share[s] > 2 * sizes[s]]
        for s in full or list(left):
            wanted[s] = 2 * sizes[s] if full else share[s]
            left.pop(s)
        due -= sum(wanted[s] for s in full)
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - target[s]) <= mix.BLOCK_WORDS for s in sizes)
    text = mix.mixed_text(docs).agg(F.sum("n_words"), F.sum(F.size(F.split("text", " ")))).first()
    assert text[0] == text[1] == sum(taken.values())
    shared = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, F.lit(7)).when(F.col("doc_id") % 3 == 1, F.col("doc_id")))
    text = mix.mixed_text(shared).agg(F.sum("n_words"), F.sum(F.size(F.split("text", " ")))).first()
    assert text[0] == text[1] == sum(taken.values())
    assert mix.mix_sources(odd_docs).count() == len(ODD) and mix.mix_sources(no_docs).count() == 0


def test_text_scores(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["The cat", "sat down", "a dog", "ran off", f"w{rng.randrange(99)}"]) for _ in range(rng.randrange(40))))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.score_texts(docs, F.col("doc_id") < 150).collect()}
    words = {i: [*t.lower().split(), None] for i, t in rows}
    count = Counter(w for i in range(150) for w in words[i])
    unit = math.log10(sum(count.values()) + len(count) + 1)
    for i, own in words.items():
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(count[w] > 0 for w in own))
        assert found[i]["base_score"] == pytest.approx(sum(math.log10(count[w] + 1) - unit for w in own))
    held = [found[i] for i in range(150, 200)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language.score_texts(odd_docs, F.lit(True)).count() == len(ODD)
    assert language.score_texts(no_docs, F.lit(True)).count() == 0


def _direct(model: log_bilinear.LogBilinear, text: list[int], end: int) -> list[float]:
    """Log-probabilities of the symbols of one text, worked out one by one."""
    vectors, weights, groups, group_bias, targets, bias = [p.astype(float) for p in model.parts]
    line, out = [end] * log_bilinear.CONTEXT + text, []
    for t in range(log_bilinear.CONTEXT, len(line)):
        r = sum(weights[k - 1] * vectors[line[t - k]] for k in range(1, log_bilinear.CONTEXT + 1))
        group, slot = divmod(int(model.place[line[t]]), bias.shape[1])
        first, second = np.exp(groups @ r + group_bias), np.exp(targets[group] @ r + bias[group])
        out.append(math.log(first[group] / first.sum() * second[slot] / second.sum()))
    return out


def test_neural_model_learns_order_and_gives_probabilities():
    rng, end = np.random.default_rng(3), 0
    # Every symbol is followed by the next one of a ring of ten, or by the end.
    texts = [[(first + k) % 10 + 1 for k in range(rng.integers(0, 30))] + [end] for first in rng.integers(0, 10, 3000)]
    symbols, text = np.concatenate(texts).astype(int), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    start = log_bilinear.LogBilinear.start(np.bincount(symbols, minlength=13).astype(float))
    learner = log_bilinear.Learner(start, 1)
    learner.learn(symbols, text, end)
    found = learner.model.log_probabilities(symbols, text, end)
    assert found.mean() > start.log_probabilities(symbols, text, end).mean() + 1
    own = np.flatnonzero(text < 20)
    assert found[own] == pytest.approx(np.concatenate([_direct(learner.model, t, end) for t in texts[:20]]), abs=1e-3)
    after = np.array([[4, 5, 6, k, end] for k in range(13)])  # all symbols after the same three
    each = learner.model.log_probabilities(after.ravel(), np.repeat(np.arange(13), 5), end).reshape(13, 5)[:, 3]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-3)


def test_quality_holds_out(spark, sf01, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn_quality(docs, labels.where("doc_id % 3 <> 1"))
    scored = quality.score_quality(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert quality.score_quality(odd_docs, model).count() == len(ODD)
    unlearned = quality.learn_quality(no_docs, labels)
    assert {r["score"] for r in quality.score_quality(odd_docs, unlearned).collect()} == {0.5}
