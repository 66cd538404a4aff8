"""Exact searches by inner product against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import top_k, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cell string"


@pytest.fixture(scope="module")
def rows():
    """300 vectors, a third of them equal, and unusable ones; the last columns clash with the operators' own names."""
    random = np.random.default_rng(5)
    found = [(i, random.integers(-3, 4, 4).astype(float).tolist(), int(random.integers(3)), "x", "y")
             for i in range(300)]
    found[100:200] = [(i, found[100][1], *found[i][2:]) for i in range(100, 200)]
    found[7] = (7, None, 1, "x", "y")
    found[20] = (20, [1.0, None, 0.0, 0.0], 1, "x", "y")
    found[40] = (40, [float("nan")] * 4, 1, "x", "y")
    found[41] = (41, [], 1, "x", "y")
    return found


def usable(rows):
    good = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return np.array([r[0] for r in good]), np.floor(2 * np.array([r[1] for r in good])), np.array([r[2] for r in good])


@pytest.mark.parametrize("block", [16, vectors.BLOCK])
def test_nearest_equals_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(top_k, "SAMPLE", 50)
    table = vectors.whole_numbers(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 2)
    found = top_k.nearest(table, table.where("id % 20 = 0"), 7, block).collect()
    ids, x, _ = usable(rows)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        expected |= {(ids[i], rank, ids[j], int(scores[j])) for rank, j in enumerate(order, 1)}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_nearest_with_few_or_no_vectors(spark, rows):
    table = vectors.whole_numbers(spark.createDataFrame(rows[:3], SCHEMA), "vec_id", "embedding", 2)
    assert top_k.nearest(table, table, 7).count() == 6
    assert top_k.nearest(table.limit(0), table.limit(0)).count() == 0
    assert top_k.nearest(table, table.limit(0)).count() == 0


def test_far_vectors_are_not_sent(spark):
    """Two clusters in opposite directions: no group of queries needs the other cluster."""
    random = np.random.default_rng(1)
    near = [([50.0, 50.0] if i % 2 else [-50.0, -50.0]) + random.integers(-3, 4, 2) for i in range(400)]
    table = spark.createDataFrame([(i, x.astype(int).tolist()) for i, x in enumerate(near)], "id long, vector array<long>")
    pivots = np.array([[50.0, 50.0], [-50.0, -50.0]])
    data, asked = top_k.in_cells(table, pivots), top_k.in_cells(table, pivots, table.toPandas(), 5)
    radius = (F.max("distance").alias("radius"), F.count("*").alias("n"))
    cells = top_k.bounded(top_k.Cells(pivots, np.array([0, 1])),
                          asked.groupBy("cell").agg(*radius, F.min("least").alias("least"),
                                                    F.max("length").alias("length")).toPandas(),
                          data.groupBy("cell").agg(*radius).toPandas(), 100)
    sent = top_k.visits(data, cells).toPandas()
    assert (sent["id"] % 2 == 1 - sent["group"]).all()
    assert 0 < len(sent) <= 400
