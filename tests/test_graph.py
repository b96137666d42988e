"""Graph analyses against brute-force solutions on small graphs."""

from __future__ import annotations

import numpy as np
import pytest

from fareflow.operators import graph
from fareflow.operators.prepare import prepare_trips
from fareflow.sources.tables import load_trips, load_zones


def _edges(spark, triples):
    return spark.createDataFrame(triples, "src int, dst int, weight long")


def _brute_components(triples):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s, d, _ in triples:
        parent.setdefault(s, s)
        parent.setdefault(d, d)
    for s, d, _ in triples:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _brute_pagerank(triples, d=0.85):
    nodes = sorted({s for s, _, _ in triples} | {t for _, t, _ in triples})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in triples:
        w[idx[s], idx[t]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1-d)/n + d * M^T r, with sum(r) = 1: solve the linear system.
    a = np.eye(n) - d * m.T
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {v: r[idx[v]] / r.sum() for v in nodes}


CASES = [
    [(1, 2, 3), (2, 3, 1), (5, 5, 2), (7, 8, 1), (9, 8, 4), (4, 4, 1), (4, 6, 1)],
    [(i, i + 1, 1) for i in range(1, 40)] + [(100, 101, 2), (101, 100, 1)],
    [(3, 1, 1), (1, 1, 5), (2, 1, 1)],
]


@pytest.mark.parametrize("triples", CASES)
def test_components_match_union_find(spark, triples):
    got = {r["id"]: r["component"] for r in graph.connected_components(_edges(spark, triples)).collect()}
    assert got == _brute_components(triples)


def test_a_long_path_settles_in_few_rounds(spark):
    n = 10_000
    path = spark.range(1, n).selectExpr("id AS src", f"(id + 1) % {n} AS dst", "1L AS weight")  # node 0 is at the far end
    groups = graph.connected_components(path, max_rounds=30)
    assert groups.count() == n and groups.where("component != 0").isEmpty()


@pytest.mark.parametrize("triples", CASES)
def test_pagerank_matches_linear_solve(spark, triples):
    got = {r["id"]: r["rank"] for r in graph.pagerank(_edges(spark, triples)).collect()}
    want = _brute_pagerank(triples)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-9, abs=1e-12)


def test_pagerank_on_trips(spark, sf0001):
    t = prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001))
    edges = graph.trip_edges(t)
    triples = [tuple(r) for r in edges.collect()]
    got = {r["id"]: r["rank"] for r in graph.pagerank(edges).collect()}
    want = _brute_pagerank(triples)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-9)
    comps = {r["id"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert comps == _brute_components(triples)
