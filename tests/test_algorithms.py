"""Graph algorithms against brute-force Python versions on small random graphs.

The graphs are generated by the tests (seeded), with a hub, a separate
component and an isolated pair so the odd cases are present.
"""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from circlegraph.operators import graph, iterative, similarity
from circlegraph.operators.embeddings import friend_embeddings
from circlegraph.sources import read_adjacency


def random_lines(seed=3, n=60, p=0.08):
    rnd = random.Random(seed)
    nbrs = defaultdict(set)
    for a, b in itertools.combinations(range(1, n + 1), 2):
        if rnd.random() < p:
            nbrs[a].add(b)
            nbrs[b].add(a)
    for v in range(2, 40):          # a hub listed by many, listing only a few
        nbrs[v].add(1000)
    nbrs[1000].update({2, 3, 4})
    nbrs[500].add(501)              # a separate component
    nbrs[501].add(500)
    return [f"{u}\t" + ",".join(str(x) for x in sorted(fs)) for u, fs in nbrs.items() if fs]


def undirected(lines):
    adj = defaultdict(set)
    for ln in lines:
        u, rest = ln.split("\t")
        for f in rest.split(","):
            a, b = int(u), int(f)
            if a != b:
                adj[a].add(b)
                adj[b].add(a)
    return adj


@pytest.fixture(scope="module")
def case(spark):
    ls = random_lines()
    df = spark.createDataFrame([(i, "f", x) for i, x in enumerate(ls)], "line_id bigint, file_name string, line string")
    adj = read_adjacency(df)
    return adj, graph.undirected_edges(adj), undirected(ls), ls


def test_connected_components_and_bfs(case):
    _, edges, g, _ = case
    comp = {}
    for s in sorted(g):
        if s in comp:
            continue
        stack, seen = [s], {s}
        while stack:
            x = stack.pop()
            for y in g[x]:
                if y not in seen:
                    seen.add(y); stack.append(y)
        for x in seen:
            comp[x] = (min(seen), len(seen))
    got = {r.user_id: (r.component_id, r.component_size) for r in iterative.connected_components(edges).collect()}
    assert got == comp
    src = max(g, key=lambda v: (len(g[v]), -v))
    dist, frontier = {src: 0}, [src]
    while frontier:
        nxt = []
        for x in frontier:
            for y in g[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1; nxt.append(y)
        frontier = nxt
    assert {r.user_id: r.hops for r in iterative.degrees_of_separation(edges).collect()} == dist


def test_k_core_matches_peeling(case):
    _, edges, g, _ = case
    deg = {v: len(g[v]) for v in g}
    core, alive, k = {}, set(g), 0
    while alive:
        k = max(k, min(deg[v] for v in alive))
        drop = [v for v in alive if deg[v] <= k]
        while drop:
            v = drop.pop()
            if v not in alive:
                continue
            alive.discard(v); core[v] = k
            for u in g[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        drop.append(u)
    assert {r.user_id: r.core for r in iterative.k_core(edges).collect()} == core


def test_label_propagation_matches_simulation(case):
    _, edges, g, _ = case
    lab = {v: v for v in g}
    for _ in range(10):
        new = {}
        for v in g:
            c = Counter(lab[u] for u in g[v])
            best = max(c.values())
            new[v] = min(x for x, n in c.items() if n == best)
        lab = new
    assert {r.user_id: r.community for r in iterative.label_propagation(edges).collect()} == lab


def test_pagerank_matches_power_iteration(case):
    adj, _, _, ls = case
    out = defaultdict(set)
    verts = set()
    for ln in ls:
        u, rest = ln.split("\t")
        verts.add(int(u))
        for f in rest.split(","):
            verts.add(int(f))
            if int(f) != int(u):
                out[int(u)].add(int(f))
    n = len(verts)
    r = {v: 1 / n for v in verts}
    for _ in range(500):
        dang = sum(r[v] for v in verts if not out[v])
        nr = {v: 0.15 / n + 0.85 * dang / n for v in verts}
        for u in verts:
            for v in out[u]:
                nr[v] += 0.85 * r[u] / len(out[u])
        r = nr
    got = {x.user_id: x.rank for x in iterative.pagerank(adj).collect()}
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for v in verts:
        assert got[v] == pytest.approx(r[v], rel=1e-6)


def test_pair_distance_bidirectional(case):
    _, edges, g, _ = case
    spark = edges.sparkSession
    pairs = [(2, 1000), (500, 501), (1, 500), (5, 5), (3, 999999), (999999, 999999), (7, 31)]
    df = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in pairs], "user_a bigint, user_b bigint")
    got = {(r.user_a, r.user_b): r.hops for r in iterative.pair_distance(edges, df, 6).collect()}

    def bfs(a, b):
        if a not in g:
            return None
        dist, fr = {a: 0}, [a]
        while fr:
            nxt = []
            for x in fr:
                for y in g.get(x, ()):
                    if y not in dist:
                        dist[y] = dist[x] + 1; nxt.append(y)
            fr = nxt
        d = dist.get(b)
        return d if d is not None and d <= 6 else None
    for a, b in pairs:
        assert got[(min(a, b), max(a, b))] == bfs(min(a, b), max(a, b))


def test_similar_users_precision_and_recall(spark, case):
    _, edges, g, _ = case
    twins = [(w, 2000 + v) for v in sorted(g)[:60:2] for w in g[v]]  # users with the same friends as others
    edges = edges.unionByName(spark.createDataFrame(twins, "user_a long, user_b long"))
    g = defaultdict(set, {v: set(ws) for v, ws in g.items()})
    for a, b in twins:
        g[a].add(b)
        g[b].add(a)
    got = {(r.user_a, r.user_b): r.jaccard for r in similarity.similar_user_pairs(edges, threshold=0.3).collect()}
    elig = [v for v in g if len(g[v]) >= 5]
    truth = {}
    for a, b in itertools.combinations(sorted(elig), 2):
        j = len(g[a] & g[b]) / len(g[a] | g[b])
        if j >= 0.3:
            truth[(a, b)] = j
    for k, j in got.items():
        assert j == pytest.approx(truth[k])
    strong = [k for k, j in truth.items() if j >= 0.7]
    assert strong and sum(k in got for k in strong) >= 0.9 * len(strong)


def test_embeddings_place_friends_closer_than_strangers(case):
    _, edges, g, _ = case
    vec = {r.user_id: r.embedding for r in friend_embeddings(edges, dim=64).collect()}

    def cos(a, b):
        return sum(x * y for x, y in zip(vec[a], vec[b]))
    friends = [cos(a, b) for a in g for b in g[a] if a < b]
    rnd = random.Random(1)
    vs = sorted(g)
    strangers = []
    while len(strangers) < len(friends):
        a, b = rnd.sample(vs, 2)
        if b not in g[a]:
            strangers.append(cos(a, b))
    assert sum(friends) / len(friends) > sum(strangers) / len(strangers) + 0.1
