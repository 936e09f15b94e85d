"""Approximate queries meet their error bounds against exact answers on the given tables."""

import itertools
import os
from collections import defaultdict

import pytest

from circlegraph.plans import analytics as A
from circlegraph.sources import adjacency_table, load_table
from circlegraph.operators import graph, friendship_events as fe


def test_two_hop_estimates_within_bounds(spark, sf01):
    exact = {r.user_id: r.n_two_hop for r in A.two_hop_reach(spark, sf01).collect()}
    est = {r.user_id: r.n_two_hop_est for r in A.approx_two_hop_reach(spark, sf01).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[v] - n) <= 0.05 * n for v, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[v] - n) <= max(3, 0.2 * n) for v, n in exact.items())


def test_degree_quantiles_rank_error(spark, sf01):
    degs = sorted(r.degree for r in graph.vertex_degrees(graph.undirected_edges(adjacency_table(spark, sf01))).collect())
    n = len(degs)
    for r in A.approx_degree_quantiles(spark, sf01).collect():
        rank = sum(d <= r.degree for d in degs) / n
        below = sum(d < r.degree for d in degs) / n
        assert below - 0.01 <= r.quantile <= rank + 0.01


def test_heavy_hubs_bounds(spark, sf01):
    ev = fe.valid_events(load_table(spark, sf01, "friend_events"))
    total = ev.count()
    counts = {r.friend_id: r["count"] for r in ev.groupBy("friend_id").count().collect()}
    got = {r.friend_id: r.n_events_est for r in A.approx_heavy_hubs(spark, sf01).collect()}
    for fid, c in counts.items():
        if c / total >= 0.01:
            assert fid in got
        if c / total < 0.005:
            assert fid not in got
    for fid, c in got.items():
        assert abs(c - counts[fid]) <= 0.001 * total


def test_similar_users_recall(spark, sf01):
    edges = graph.undirected_edges(adjacency_table(spark, sf01))
    nb = defaultdict(set)
    for r in edges.collect():
        nb[r.user_a].add(r.user_b)
        nb[r.user_b].add(r.user_a)
    elig = [v for v in nb if len(nb[v]) >= 5]
    # Only pairs sharing a neighbour can reach jaccard 0.7.
    cand = set()
    for w, vs in nb.items():
        for a, b in itertools.combinations(sorted(x for x in vs if len(nb[x]) >= 5), 2):
            cand.add((a, b))
    strong = {(a, b) for a, b in cand if len(nb[a] & nb[b]) / len(nb[a] | nb[b]) >= 0.7}
    got = {(r.user_a, r.user_b): r.jaccard for r in A.approx_similar_users(spark, sf01).collect()}
    assert len(got) == len(set(got))
    for (a, b), j in got.items():
        assert j >= 0.5
        assert abs(j - len(nb[a] & nb[b]) / len(nb[a] | nb[b])) < 1e-9
    assert strong and len(strong & set(got)) >= 0.9 * len(strong)
    assert len(elig) > 0
