"""Near duplicates by sketches, whitening and lexical search on made-up rows, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from notarium.llm import lexical_search, minhash, whitening

DOCS = "doc_id long, text string, set_id string, component string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéF", k=rng.randint(2, 6))) for _ in range(n)]


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1))))


@pytest.fixture(scope="module")
def near_rows() -> list[tuple[int | None, str | None]]:
    """Texts with copies, small groups edited more and more, and a large group that shares most of its words."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "ONE two", "one  two", "x " * 30_000]
    for length in (4, 12, 30, 60, 400):
        words = prose(rng, length)
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(length)] = "edited"
    shared = prose(rng, 80)
    texts += [" ".join(shared[: rng.randint(40, 80)] + prose(rng, rng.randint(0, 9))) for _ in range(150)]
    rng.shuffle(texts)
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent", "listed"), [(3, 85, 1024), (5, 80, 20)])
def test_groups_equal_those_of_all_pairs(spark, near_rows, monkeypatch, width, percent, listed):
    monkeypatch.setattr(minhash, "LISTED", listed)
    monkeypatch.setattr(minhash, "FREQUENT", 10)
    monkeypatch.setattr(minhash, "HELD_SHINGLES", 100 * listed)
    sets = {i: shingles(text, width) for i, text in near_rows}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            linked = [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
            group[a] = min([group[a], *(group[b] for b in linked)])
        if group == before:
            break
    docs = spark.createDataFrame([(i, text, "clash", None) for i, text in near_rows], DOCS)
    rows = minhash.near_duplicates(docs, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(rows) == len(near_rows)


def test_groups_with_missing_and_repeated_ids(spark):
    text = "a text of a few words that is there several times"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, "another text of its own"), (None, None)], "doc_id long, text string")
    rows = sorted(minhash.near_duplicates(docs).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in rows] == sorted([(None, 5, False), (5, 5, True), (5, 5, True), (5, 5, True), (None, None, True)], key=lambda r: f"Row(doc_id={r[0]}, component_id={r[1]}, kept={r[2]})")
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def whitened(spark, rows):
    vectors = whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string"))
    fitted = whitening.fit_whitening(vectors.select("vector").distinct())
    return vectors, fitted


@pytest.mark.parametrize("stretch", [1.0, 3e4])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, stretch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * [stretch, 3, 1, 1, 1, 1] + [9000, 0, 0, 0, 0, 0]
    rows = [(i, [float(c) for c in p], "clash") for i, p in enumerate(points.astype(np.float32))]
    odd = [(900, None, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (902, [float("nan")] * 6, None), (903, [float("inf")] * 6, None), (None, rows[0][1], None)]
    vectors, fitted = whitened(spark, rows + odd)
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == 400 and fitted.sums.tolist() == x.sum(axis=0).tolist()
    np.testing.assert_allclose(fitted.variances, values[::-1], rtol=1e-6)
    np.testing.assert_allclose(np.abs((fitted.components * directions[:, ::-1]).sum(axis=0)), 1, atol=1e-9)
    assert whitening.identity_error(vectors.select("vector").distinct(), fitted) < 1e-9
    found = {r["vec_id"]: r for r in whitening.whiten(vectors, fitted).collect()}
    assert set(found) == {*range(400), None}
    assert [found[i]["deviation"] for i in range(400)] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(np.cov(np.array([found[i]["whitened"] for i in range(400)]).T, bias=True), np.eye(6), atol=1e-9)


def test_whitening_without_spread(spark):
    _, flat = whitened(spark, [(i, [1.0, float(i), 2.0 * i], None) for i in range(50)])
    assert flat.components.shape == (3, 1)
    _, same = whitened(spark, [(i, [1.0, 2.0], None) for i in range(5)])
    assert same.n == 1 and same.components.shape == (2, 0)
    assert whitened(spark, [(1, None, None)])[1] is None


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(lexical_search, "_SCORES_AT_ONCE", 100)
    rng = random.Random(7)
    words = prose(rng, 60)
    docs = [(i * 11 % 503, " ".join(rng.choices(words, k=rng.randint(1, 80)))) for i in range(200)]
    docs += [(600, docs[0][1]), (601, None), (602, ""), (603, " -- "), (604, "a_b;c d É9"), (None, docs[1][1])]
    items = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)]
    items += [(40, None), (41, "nowhere"), (42, "B c d É9"), (None, docs[5][1]), (0, items[0][1])]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    expected = []
    for item_id, text in dict(items).items():
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // length
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:10], 1)]
    table = lambda rows, name: spark.createDataFrame([(*r, "clash") for r in rows], f"{name} long, text string, term string")
    found = lexical_search.search(table(docs, "doc_id"), table(items, "item_id"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert lexical_search.search(table(docs, "doc_id").limit(0), table(items, "item_id")).count() == 0
    assert lexical_search.search(table(docs, "doc_id"), table(items, "item_id").limit(0)).count() == 0
