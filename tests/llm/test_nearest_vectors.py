"""Nearest vectors against a comparison of every query with every row."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from trailmark.llm import nearest_vectors as module
from trailmark.llm.nearest_vectors import nearest_vectors


def brute_force(queries, rows, k):
    """query -> [(id, score)], summed dimension by dimension."""
    ok = lambda v: v is not None and None not in v and np.isfinite(v).all() and any(v)
    product = lambda x, y: reduce(lambda total, p: total + p[0] * p[1], zip(x, y), 0.0)
    out = {}
    for q, x in queries:
        if ok(x):
            scores = [(-product(x, y), i) for i, y in rows if i != q and ok(y) and len(x) == len(y)]
            if scores:
                out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("sizes", [None, (7, (10, 40), (4, 16))])
def test_same_neighbours_as_comparing_everything(spark, monkeypatch, sizes):
    if sizes:  # many blocks, stripes and tiles
        for name, value in zip(("QUERY_ROWS", "STRIPE_ROWS", "TILE"), sizes):
            monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(5)
    vectors = [rng.normal(0, 10.0 ** rng.integers(-3, 4), 12).astype(np.float32).tolist() for _ in range(150)]
    vectors += [vectors[3]] * 40 + [[0.0] * 12, None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    vectors += [[1.0, 2.0], [3.0, 1.0], [-1.0, 0.5], [1.0] * 1100]
    order = rng.permutation(len(vectors))
    rows = [(int(i), vectors[p]) for i, p in enumerate(order)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = {}
    for r in sorted(nearest_vectors(table.filter("vec_id % 4 = 0"), table, 5).collect()):
        found.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == brute_force([r for r in rows if r[0] % 4 == 0], rows, 5)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, id string, vector int, heaps int"
    none = spark.createDataFrame([], schema)
    assert nearest_vectors(none, none).count() == 0
    rows = spark.createDataFrame([(1, [1.0, 0.0], "x", 1, 1), (1, [1.0, 0.0], "y", 2, 1), (2, [2.0, 5.0], None, None, 1), (None, [9.0, 9.0], "z", 3, 1)], schema)
    assert nearest_vectors(rows, none).count() == 0
    assert sorted(map(tuple, nearest_vectors(rows, rows).collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
