"""Graph jobs against brute-force versions on the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from conftest import scale_dir

from marquee import runs
from marquee.catalog import Catalog
from marquee.operators import graph


def _edges(spark, root):
    rows = graph.person_title_edges(Catalog(spark, root).credits).collect()
    return [(r.person_id, r.title_id) for r in rows]


def _adjacency(edges):
    by_title = defaultdict(set)
    for p, t in edges:
        by_title[t].add(p)
    adj = defaultdict(set)
    for p, _ in edges:
        adj[p]
    for cast in by_title.values():
        for p in cast:
            adj[p] |= cast - {p}
    return adj


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, folder):
    root = scale_dir(folder)
    adj = _adjacency(_edges(spark, root))
    want = {}
    for start in adj:
        if start in want:
            continue
        comp, queue = {start}, deque([start])
        while queue:
            for q in adj[queue.popleft()]:
                if q not in comp:
                    comp.add(q)
                    queue.append(q)
        low = min(comp)
        for p in comp:
            want[p] = low
    got = {r.person_id: r.component_id for r in runs.performer_components(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_degrees_match_bfs(spark, folder):
    root = scale_dir(folder)
    edges = _edges(spark, root)
    adj = _adjacency(edges)
    counts = defaultdict(int)
    for r in Catalog(spark, root).credits.select("person_id").collect():
        counts[r.person_id] += 1
    seed = min(counts, key=lambda p: (-counts[p], p))
    want, queue = {seed: 0}, deque([seed])
    while queue:
        p = queue.popleft()
        for q in adj[p]:
            if q not in want:
                want[q] = want[p] + 1
                queue.append(q)
    got = {r.person_id: r.degree for r in runs.separation_degrees(spark, root).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    root = scale_dir("sf0.001")
    edges = _edges(spark, root)
    nbrs = defaultdict(list)
    for p, t in edges:
        nbrs[("person", p)].append(("title", t))
        nbrs[("title", t)].append(("person", p))
    n = len(nbrs)
    rank = {v: 1.0 / n for v in nbrs}
    for _ in range(300):
        rank = {
            v: 0.15 / n + 0.85 * sum(rank[u] / len(nbrs[u]) for u in nbrs[v]) for v in nbrs
        }
    got = {(r.node_kind, r.node_id): r.rank for r in runs.performer_title_pagerank(spark, root).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, r in rank.items():
        assert abs(got[v] - r) <= 1e-3 * r


def test_pagerank_needs_few_rounds(spark):
    """Plain rounds shrink the error by a quarter each and would need about twice as many."""
    edges = graph.person_title_edges(Catalog(spark, scale_dir("sf0.001")).credits)
    assert abs(graph.pagerank(edges, max_rounds=12).agg({"rank": "sum"}).first()[0] - 1) < 1e-9


def test_salted_rounds_give_the_same_answers(spark):
    # A row budget of 3 makes every title with more than three performers hot.
    credits = Catalog(spark, scale_dir("sf0.01")).credits
    edges = graph.person_title_edges(credits)
    plain = {tuple(r) for r in graph.connected_components(edges).collect()}
    salted = {tuple(r) for r in graph.connected_components(edges, hot_rows=3).collect()}
    assert plain == salted
    seed = edges.select("person_id").orderBy("person_id").first()[0]
    assert {tuple(r) for r in graph.bfs_degrees(edges, seed).collect()} == {
        tuple(r) for r in graph.bfs_degrees(edges, seed, hot_rows=3).collect()
    }
    a = {(r.node_kind, r.node_id): r.rank for r in graph.pagerank(edges).collect()}
    b = {(r.node_kind, r.node_id): r.rank for r in graph.pagerank(edges, hot_rows=3).collect()}
    assert set(a) == set(b)
    assert all(abs(a[k] - b[k]) <= 1e-9 * a[k] for k in a)
