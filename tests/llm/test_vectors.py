"""Vector searches against brute force."""

import random

import numpy as np
import pytest

from contrail.llm import top_scores as search
from contrail.llm.hard_negatives import Cells, codebook, hard_negatives
from contrail.llm.top_scores import top_scores
from contrail.llm.vectors import integer_vectors

MOST = 2**63 - 1


def score(a, b):
    return max(-MOST - 1, min(MOST, sum(x * y for x, y in zip(a, b))))


def plain_negatives(rows, anchors, positives, negatives):
    """The same by comparing every pair."""
    found = set()
    for a in anchors:
        label, v = rows[a]
        ranked = sorted((-score(v, w), i, other) for i, (other, w) in rows.items() if i != a and len(w) == len(v))
        for ps, p in [(-s, i) for s, i, other in ranked if other == label][:positives]:
            fits = [(-s, i) for s, i, other in ranked if other != label and 50 * ps <= -100 * s <= 95 * ps]
            found |= {(a, p, n, i, ps, s) for n, (s, i) in enumerate(fits[:negatives], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(6)
    vectors = {i: [rng.gauss(0.3, 1) for _ in range(6)] for i in range(300)}
    vectors |= {i: [0.5] * 6 for i in range(400, 460)}  # many equal vectors
    vectors |= {500: [1.0], 501: [0.9], 502: [0.8], 503: [], 504: [3e7] * 6, 505: [2.5e7] * 6, 506: [-3e38] * 6}
    labels = {i: "abc"[min(2, rng.randrange(4))] for i in vectors} | {500: "a", 501: "a", 502: "b", 504: "a", 505: "b"}
    odd = [(600, None, "a"), (601, [1.0, None, 0.0, 0.0, 0.0, 0.0], "a"), (602, [float("nan")] * 6, "a"), (603, [float("inf")] * 6, "a"), (None, [1.0] * 6, "a"), (604, [1.0] * 6, None)]
    frame = spark.createDataFrame([*((i, v, labels[i]) for i, v in vectors.items()), *odd, (0, vectors[0], labels[0])], "vec_id long, embedding array<float>, label string")
    whole = integer_vectors(frame, 256, "label")
    rows = {r.vec_id: (r.label, r.v) for r in whole.where("label is not null").collect()}
    anchors = [i for i in rows if i % 10 == 0 or i > 499]
    asked = spark.createDataFrame([(i,) for i in [*anchors, 604, 999]], "id long")
    want = plain_negatives(rows, anchors, 4, 3)
    for block in (8192, 40):
        got = [tuple(r) for r in hard_negatives(whole, asked, 4, 3, rows_per_block=block).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert hard_negatives(whole.limit(0), asked).count() == 0


def test_cells_are_visited_by_bounds_that_hold():
    rng = np.random.default_rng(1)
    v = np.concatenate([rng.normal(c, 0.5, (200, 8)) for c in rng.normal(0, 20, (12, 8))]).round() * 3
    codes = codebook(v[:, :4], 6), codebook(v[:, 4:], 6)
    cells = Cells(np.arange(len(v)), np.zeros(len(v)), v, codes)
    seen = 0
    for query in v[::97]:
        last, rows = np.inf, 0
        for bound, start, end in cells.visit(query):
            assert bound <= last and (cells.v[start:end] @ query).max() <= bound
            last, rows = bound, rows + end - start
        assert rows == len(v)
        looked = []
        cells_visit, cells.visit = cells.visit, lambda q: (looked.append(c) or c for c in Cells.visit(cells, q))
        best = cells.search(query, np.ones(len(v), bool), 3, [(-10**9, 10**9)])
        cells.visit = cells_visit
        assert [s for s, _ in best[0]] == sorted((v @ query).tolist(), reverse=True)[:3]
        seen += sum(end - start for _, start, end in looked)
    assert seen < 0.8 * len(v) * len(v[::97])  # clustered vectors: the search stops early


@pytest.mark.parametrize("big", [1e7, 3e38])
def test_scores_beyond_64_bits_are_clamped(spark, big):
    rows = [(0, [big, 1.0]), (1, [big, 2.0]), (2, [-big, 0.0]), (3, [-big, 1.0]), (4, [0.5, 0.5]), (5, [big, big])]
    whole = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    ints = {r.vec_id: r.v for r in whole.collect()}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_scores(whole, whole.select("vec_id"), 4).collect()}
    for q in ints:
        best = sorted((-score(ints[q], v), i) for i, v in ints.items() if i != q)[:4]
        assert [got[q, n] for n in range(1, 5)] == [(i, -s) for s, i in best]


def test_best_scores_over_many_cells_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES_PER_CELL", 50)
    monkeypatch.setattr(search, "QUERIES_PER_CELL", 7)
    rng = random.Random(4)
    vectors = {i: [rng.randrange(-50, 50) for _ in range(5)] for i in range(260)}
    vectors |= {i: [60] * 5 for i in range(300, 330)} | {400: [200] * 5}  # equal vectors, and one that most queries ask for
    frame = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id int, v array<long>")
    asked = [i for i in vectors if i % 4 == 0]
    got = {}
    for r in top_scores(frame, frame.where("vec_id % 4 = 0").select("vec_id"), 6).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (-r.score, r.vec_id)
    assert got == {q: dict(enumerate(sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:6], 1)) for q in asked}
