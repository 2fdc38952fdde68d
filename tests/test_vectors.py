"""Neighbour searches against all distances."""

import numpy as np
import pytest

from tenantflow.operators import vectors
from tenantflow.session import scratch_path


def brute(items, queries, k, metric):
    out = {}
    for q in queries:
        v = items[q]
        if metric == "l2":
            d = np.sqrt(np.square(np.array(list(items.values())) - v).sum(axis=1))
        elif metric == "inner":
            d = -(np.array(list(items.values())) * v).sum(axis=1)
        else:
            norms = [np.linalg.norm(x) * np.linalg.norm(v) for x in items.values()]
            d = np.array([1 - (x @ v / n if n else 0) for x, n in zip(items.values(), norms, strict=True)])
        out[q] = sorted(zip(np.round(d, 9).tolist(), items, strict=True))[:k]
    return out


@pytest.fixture(scope="module")
def items():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(400, 6)) * rng.uniform(0.1, 5, (400, 1))
    values[50:80], values[80] = values[7], 0  # made-up ties, and a vector without a direction
    return dict(enumerate(values))


@pytest.mark.parametrize("metric", vectors.METRICS)
def test_exact_neighbours_match_all_distances(monkeypatch, spark, items, metric):
    monkeypatch.setattr(vectors, "ITEM_ROWS", 30)
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6), (None, [1.0] * 6)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in items.items()), *odd], "id long, vector array<double>")
    queries = rows.where("id % 10 = 0")
    found = {}
    for r in vectors.exact_neighbours(rows, queries.union(queries), 8, metric).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((round(-r.distance if metric == "inner" else r.distance, 9) + 0.0, r.item_id))
    assert found == {q: [(d + 0.0, i) for d, i in v] for q, v in brute(items, range(0, 400, 10), 8, metric).items()}


@pytest.mark.parametrize("metric", vectors.METRICS)
def test_an_index_finds_nearly_all_neighbours(spark, items, metric):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id long, vector array<double>")
    path = scratch_path(spark, "test-index")
    vectors.build_index(rows, path, metric=metric)
    found = vectors.search_index(spark, path, rows, 5).collect()
    assert len({(r.query_id, r.item_id) for r in found}) == len(found) == 2000
    exact = {q: dict((i, d) for d, i in v) for q, v in brute(items, items, 400, metric).items()}
    worst = {q: sorted(v.values())[4] for q, v in exact.items()}
    shown = [(r.query_id, exact[r.query_id][r.item_id], -r.distance if metric == "inner" else r.distance) for r in found]
    assert all(abs(d - own) < 1e-6 for _, d, own in shown)
    assert sum(d <= worst[q] for q, d, _ in shown) >= 0.9 * len(shown)


def test_neighbours_in_empty_tables(spark):
    rows = spark.createDataFrame([], "id long, vector array<double>")
    path = scratch_path(spark, "test-index")
    vectors.build_index(rows, path)
    assert vectors.search_index(spark, path, rows).count() == 0
    assert vectors.exact_neighbours(rows, rows).count() == 0


def test_many_equal_vectors_are_measured_in_parts(monkeypatch):
    measured, plain = [], vectors.distances
    monkeypatch.setattr(vectors, "distances", lambda items, queries, metric: measured.append(len(items)) or plain(items, queries, metric))
    query, item, found = vectors.block_neighbours(np.arange(1000), np.ones((1000, 4)), np.ones((300, 4)), 2, "l2")
    assert max(measured) <= vectors.PAIRS_AT_ONCE
    assert query.tolist() == np.repeat(np.arange(300), 2).tolist()
    assert item.tolist() == [0, 1] * 300
    assert not found.any()
