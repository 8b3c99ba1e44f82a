"""The tree search against all inner products."""

from __future__ import annotations

import numpy as np

from stocksight.llm.vector_search import search_nearest

SCHEMA = "vec_id long, embedding array<float>"


def truth(rows, k):
    ids = np.array([r[0] for r in rows])
    values = np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for n in np.flatnonzero(ids % 20 == 0):
        scores = (values * values[n]).sum(1)
        out[int(ids[n])] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if j != n][:k]
    return out


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    values = centres[rng.integers(0, 30, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    values[1000:2500] = values[1000]  # made up: a quarter of all rows are one vector
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(values)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] + [1.0] * 15), (9060, [None] + [1.0] * 15), (9080, [float("inf")] * 16), (None, rows[0][1]), (9100, [1.0]), rows[40], rows[41]]
    got: dict[int, list] = {}
    for r in sorted(search_nearest(spark.createDataFrame(rows + odd, SCHEMA), lambda key: key % 20 == 0).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = truth(rows, 20)
    assert got.keys() == expected.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({a for a, _ in got[q]} & {a for a, _ in expected[q]}) / 20 for q in expected]) >= 0.95
    assert got[1020] == expected[1020]
    assert all(v == sorted(v, key=lambda x: (-x[1], x[0])) for v in got.values())


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0])]
    got = search_nearest(spark.createDataFrame(rows, SCHEMA), lambda key: key % 20 == 0).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 1, 2.0), (0, 2, 2, 1.0)]
    assert search_nearest(spark.createDataFrame([], SCHEMA), lambda key: key % 20 == 0).count() == 0
