"""PageRank and components equal plain-Python computations over the same edges."""

from collections import defaultdict

import numpy as np
import pytest

from logmetrics.operators import graph
from logmetrics.sources import tables


def _edges(spark, sf001):
    e = graph.referrer_edges(tables.load(spark, sf001, "access_lines"))
    return e, [(r.src, r.dst, r.weight) for r in e.collect()]


def test_page_rank_is_the_fixed_point(spark, sf001):
    e, rows = _edges(spark, sf001)
    nodes = sorted({s for s, _, _ in rows} | {d for _, d, _ in rows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for s, d, w in rows:
        out[s] += w
    for s, d, w in rows:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([nodes[i] not in out for i in range(n)])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {row.path: row.rank for row in graph.page_rank(e).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_components_match_union_find(spark, sf001):
    e, rows = _edges(spark, sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in rows:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.path: (r.component, r.size) for r in graph.connected_components(e).collect()}
    assert got == expected


def test_components_of_long_chains_and_self_loops(spark):
    import random

    # made-up graph: a 400-node chain with shuffled names, a small cycle, a self-loop
    rng = random.Random(5)
    names = [f"/p{i:04d}" for i in range(400)]
    rng.shuffle(names)
    rows = [(names[i], names[i + 1], 1) for i in range(399)]
    rows += [("/x", "/y", 2), ("/y", "/z", 1), ("/z", "/x", 1), ("/solo", "/solo", 3)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    got = {r.path: (r.component, r.size) for r in graph.connected_components(edges).collect()}
    assert got["/solo"] == ("/solo", 1)
    assert all(got[v] == ("/x", 3) for v in ("/x", "/y", "/z"))
    assert all(got[v] == (min(names), 400) for v in names)
    assert len(got) == 404


def test_unsettled_ranks_raise(spark):
    edges = spark.createDataFrame([("/a", "/b", 1), ("/b", "/c", 2), ("/c", "/a", 1), ("/c", "/b", 5)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError):
        graph.page_rank(edges, max_iter=2)


def test_ranks_stay_the_same_when_hub_pages_are_split(spark, monkeypatch):
    # made-up graph: one hub page links to nine others, some of which link back
    rows = [("/hub", f"/p{i}", i + 1) for i in range(9)] + [(f"/p{i}", "/hub", 1) for i in range(0, 9, 2)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    whole = {r.path: r.rank for r in graph.page_rank(edges, damping=0.2).collect()}
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", 2)
    split = {r.path: r.rank for r in graph.page_rank(edges, damping=0.2).collect()}
    assert split == pytest.approx(whole, abs=1e-9) and sum(split.values()) == pytest.approx(1)
