"""Iterative graph algorithms over the edge table of G.

Each round is a join of the current vertex values with the edges and an
algebraic aggregate per vertex (min, sum, max over structs), so a
celebrity's neighbourhood is combined map-side and never gathered in one
task. Between rounds the vertex table is stored in the shared checkpoint
folder, which keeps plans short and lets a lost executor resume from the last
round rather than from the input. Tables of earlier rounds are deleted. Convergence checks are
single-number aggregates.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.operators.graph import both_directions, per_user, vertex_degrees
from circlegraph.session import Rounds, cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size``; the id is the component's smallest user.

    Min-label propagation with pointer jumping: every round a vertex takes
    the smallest label among itself and its neighbours, then the label of
    its label, which roughly halves the remaining distance per round. The
    first labels come from the neighbours' ids, without a join.
    """
    d = cut_lineage(both_directions(edges, "v", "u"))
    rounds = Rounds()
    labels = rounds.store(d.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("c")))
    while True:
        nb = d.join(labels.withColumnRenamed("v", "u"), "u").groupBy("v").agg(F.min("c").alias("m"))
        step = labels.join(nb, "v", "left").select("v", F.least("c", F.coalesce("m", "c")).alias("c"), F.col("c").alias("old"))
        # Nearly all vertices soon share one label, so both sides are shuffled for it and the frequent label is split.
        jump = step.join(per_user(step.select(F.col("v").alias("c"), F.col("c").alias("cc"))), "c", "left").select(
            "v", F.least("c", F.coalesce("cc", "c")).alias("c"), "old"
        )
        jump = rounds.store(jump)
        labels = jump.select("v", "c")
        if jump.where(F.col("c") != F.col("old")).isEmpty():
            break
    size = labels.groupBy("c").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(per_user(size), "c").select(
        F.col("v").alias("user_id"), F.col("c").alias("component_id"), "component_size"
    )


def bfs_hops(edges: DataFrame, source: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Hop distance from the vertices in ``source`` (column ``user_id``): ``user_id, hops``.

    Frontier expansion: each round joins only the newest frontier with the
    edges and anti-joins what was already reached.
    """
    d = cut_lineage(both_directions(edges, "u", "v"))
    all_reached, frontiers = Rounds(), Rounds()
    reached = all_reached.store(source.select("user_id", F.lit(0).alias("hops")))
    frontier = reached.select("user_id")
    h = 0
    while max_hops is None or h < max_hops:
        h += 1
        nxt = frontier.withColumnRenamed("user_id", "u").join(d, "u").select(F.col("v").alias("user_id")).distinct()
        nxt = nxt.join(reached, "user_id", "left_anti")
        nxt = frontiers.store(nxt.select("user_id", F.lit(h).alias("hops")))
        if nxt.limit(1).count() == 0:
            break
        reached = all_reached.store(reached.unionByName(nxt))
        frontier = nxt.select("user_id")
    return reached


def degrees_of_separation(edges: DataFrame) -> DataFrame:
    """Hops from the best-connected user (ties to the smallest id) to everyone reachable."""
    deg = vertex_degrees(edges)
    src = deg.orderBy(F.desc("degree"), F.asc("user_id")).limit(1).select("user_id")
    return bfs_hops(edges, src).select("user_id", F.col("hops").cast("int").alias("hops"))


def landmark_hops(friends: DataFrame, landmarks: DataFrame, users: DataFrame, max_hops: int) -> DataFrame:
    """``x, hops, seen``: for every one of ``users`` (column ``x``) the landmarks within each number of hops, a bit for each.

    ``friends`` has both directions of every edge as ``x, y``, ``landmarks`` at
    most 63 rows ``x, seen`` with a bit of their own. A user passes on only
    what they have just learnt.
    """
    rounds, found = Rounds(), []
    known = rounds.store(landmarks.withColumn("new", F.col("seen")))
    for hops in range(max_hops + 1):
        found.append(cut_lineage(known.join(users, "x", "left_semi").where("new != 0").select("x", F.lit(hops).alias("hops"), "seen")))
        if hops == max_hops or known.where("new != 0").isEmpty():
            break
        told = friends.join(per_user(known.where("new != 0").select("x", "new")), "x").groupBy(F.col("y").alias("x")).agg(F.bit_or("new").alias("told"))
        seen, told_too = F.coalesce("seen", F.lit(0).cast("long")), F.coalesce("told", F.lit(0).cast("long"))
        known = rounds.store(known.join(told, "x", "full").select(
            "x", seen.bitwiseOR(told_too).alias("seen"), told_too.bitwiseAND(F.bitwise_not(seen)).alias("new")))
    return reduce(DataFrame.unionByName, found)


def pair_distance(edges: DataFrame, pairs: DataFrame, max_hops: int = 6, n_landmarks: int = 63) -> DataFrame:
    """Shortest-path length of each pair (``user_a, user_b``), null beyond ``max_hops`` or outside the graph.

    A shortest path either passes one of the users with most friends, whose
    distance to everyone is found once for all pairs, or it avoids them. For
    the latter both ends search in turn, one hop at a time, among all other
    users. A pair leaves the search as soon as its two sides meet, or when no
    path shorter than the one already known is left, so no ring holds the
    friends of a celebrity. A side keeps its last two rings: whatever lies
    next to a ring is in it, in the one before it, or new.
    """
    d = cut_lineage(both_directions(edges, "x", "y"))
    degrees = cut_lineage(d.groupBy("x").agg(F.count(F.lit(1)).alias("degree")))
    wanted = cut_lineage(pairs.select("user_a", "user_b").distinct())
    inside = wanted.join(degrees.select(F.col("x").alias("user_a")), "user_a", "left_semi").join(
        degrees.select(F.col("x").alias("user_b")), "user_b", "left_semi").select("user_a", "user_b")
    found = inside.where("user_a = user_b").withColumn("hops", F.lit(0))
    apart = cut_lineage(inside.where("user_a != user_b"))

    top = degrees.orderBy(F.desc("degree"), "x").limit(n_landmarks)
    landmarks = cut_lineage(top.select("x", F.expr("shiftleft(1L, row_number() over (order by degree desc, x) - 1)").alias("seen")))
    ends = apart.select(F.explode(F.array("user_a", "user_b")).alias("x")).distinct()
    near = landmark_hops(d, landmarks, ends, max_hops)
    sides = [near.select(F.col("x").alias(end), F.col("hops").alias(f"hops_{end}"), F.col("seen").alias(f"seen_{end}")) for end in ("user_a", "user_b")]
    past = apart.join(sides[0], "user_a").join(sides[1], "user_b").where("seen_user_a & seen_user_b != 0").groupBy("user_a", "user_b").agg(
        F.min(F.col("hops_user_a") + F.col("hops_user_b")).alias("hops")).where(F.col("hops") <= max_hops)
    past = cut_lineage(past)
    found = found.unionByName(past)

    others = landmarks.select("x")
    d = d.join(others, "x", "left_anti").join(others.withColumnRenamed("x", "y"), "y", "left_anti")
    apart = cut_lineage(apart.join(past.withColumnRenamed("hops", "known"), ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("known", F.lit(max_hops + 1)).alias("known")))
    ring = {end: apart.withColumn("x", F.col(end)) for end in ("user_a", "user_b")}
    before = {end: ring[end].limit(0) for end in ring}
    key = ["user_a", "user_b", "x"]
    for hops in range(1, max_hops + 1):
        end, other = ("user_a", "user_b") if hops % 2 else ("user_b", "user_a")
        step = ring[end].where(F.col("known") > hops).join(d, "x").select("user_a", "user_b", "known", F.col("y").alias("x")).distinct()
        step = cut_lineage(step.join(ring[end], key, "left_anti").join(before[end], key, "left_anti"))
        if step.isEmpty():
            break
        met = cut_lineage(step.join(ring[other], key, "left_semi").select("user_a", "user_b").distinct())
        found = found.unionByName(met.withColumn("hops", F.lit(hops)))
        before[end], ring[end] = ring[end], step.join(met, ["user_a", "user_b"], "left_anti")
        ring[other] = ring[other].join(met, ["user_a", "user_b"], "left_anti")
    found = found.groupBy("user_a", "user_b").agg(F.min("hops").alias("hops"))
    return wanted.join(found, ["user_a", "user_b"], "left").select("user_a", "user_b", F.col("hops").cast("int").alias("hops"))


def pagerank(adj: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7, rounds_per_check: int = 5) -> DataFrame:
    """PageRank over the directed friend lists: ``user_id, rank`` summing to 1.

    Dangling vertices (no out-edges) spread their rank evenly. That adds the
    same amount to every vertex, so it only scales the ranks: the rounds
    leave it out, and dividing by the sum at the end gives the same result.
    A round then joins the last ranks with the weighted edges once and sums
    the inflow per target (partial sums map-side), which lets several rounds
    share one plan and one checkpoint. The loop ends when no rank has changed by more than ``rel_tol``
    since the last checkpoint. The error shrinks by ``damping`` in every
    round, so it does end, with at most about ``rel_tol`` left.

    What remains after some rounds shrinks by nearly the same factor each
    time. After every third checkpoint each rank therefore jumps to where its
    last changes lead (Kamvar et al., "Extrapolation Methods for Accelerating
    PageRank Computations", WWW 2003). A jump is at most as long as changes
    that shrink by ``damping`` would add up to, so a wrong one is made good by
    the rounds after it.
    """
    e = adj.select("user_id", F.explode(F.array_distinct("friends")).alias("dst")).where(
        F.col("user_id") != F.col("dst")
    ).distinct()
    verts = cut_lineage(adj.select("user_id").unionByName(adj.select(F.explode("friends").alias("user_id"))).distinct())
    outd = e.groupBy("user_id").agg(F.count(F.lit(1)).alias("out"))
    edges_w = cut_lineage(e.join(outd, "user_id").select("user_id", "dst", (F.lit(1.0) / F.col("out")).alias("w")))
    own = verts.select("user_id", F.lit(0.0).alias("flow"))
    stored_ranks = Rounds()
    none = F.lit(None).cast("double")
    ranks = stored_ranks.store(verts.select("user_id", F.lit(1 / (1 - damping)).alias("rank"), none.alias("last")))
    now, last, first = F.col("rank"), F.col("last"), F.col("first")
    for check in count(1):
        new = ranks.select("user_id", "rank")
        for _ in range(rounds_per_check):
            inflow = edges_w.join(new, "user_id").select(F.col("dst").alias("user_id"), (F.col("rank") * F.col("w")).alias("flow"))
            new = inflow.unionByName(own).groupBy("user_id").agg((F.lit(1.0) + F.lit(damping) * F.sum("flow")).alias("rank"))
        before = ranks.select("user_id", now.alias("last"), last.alias("first"))
        ranks = stored_ranks.store(new.join(before, "user_id"))
        change = ranks.agg(F.max(F.abs(now - last) / now)).first()[0]
        if change is None or change < rel_tol:
            break
        if check % 3 == 0:
            shrinks = F.least(F.greatest(F.try_divide(now - last, last - first), F.lit(0.0)), F.lit(damping ** rounds_per_check))
            ranks = ranks.select("user_id", (now + F.coalesce((now - last) * shrinks / (1 - shrinks), F.lit(0.0))).alias("rank"), "last")
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("user_id", (F.col("rank") / total).alias("rank"))


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Synchronous label propagation: each round a vertex takes its neighbours' most common label.

    Ties go to the smallest label. Label counts per (vertex, label) are
    partial aggregates, and the winner is ``max(struct(count, -label))``.
    """
    d = cut_lineage(both_directions(edges, "v", "u"))
    stored_labels = Rounds()
    labels = stored_labels.store(vertex_degrees(edges).select(F.col("user_id").alias("v"), F.col("user_id").alias("lab")))
    for _ in range(rounds):
        counts = d.join(labels.withColumnRenamed("v", "u"), "u").groupBy("v", "lab").agg(
            F.count(F.lit(1)).alias("n")
        )
        best = counts.groupBy("v").agg(F.max(F.struct("n", (-F.col("lab")).alias("neg"))).alias("b"))
        labels = stored_labels.store(best.select("v", (-F.col("b.neg")).alias("lab")))
    return labels.select(F.col("v").alias("user_id"), F.col("lab").alias("community"))


def k_core(edges: DataFrame) -> DataFrame:
    """Core number of every vertex: ``user_id, core``.

    Distributed h-index iteration: start from the degree and repeatedly
    replace each value by the h-index of the neighbours' values (the
    largest h with at least h neighbours valued h or more), capped by the
    current value, until nothing changes. After the first round only
    neighbours of changed vertices are looked at, as a few long chains can
    take many rounds. Per vertex only the distinct
    neighbour values and their counts are ranked, at most the largest core
    number of rows, never the whole neighbourhood.
    """
    d = cut_lineage(both_directions(edges, "v", "u"))
    rounds, neighbours = Rounds(), Rounds()
    core = rounds.store(vertex_degrees(edges).select(F.col("user_id").alias("v"), F.col("degree").cast("int").alias("c")))
    due = d
    while True:
        vals = due.join(core.withColumnRenamed("v", "u"), "u").groupBy("v", "c").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("v").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        h = vals.withColumn("at_least", F.sum("n").over(w)).groupBy("v").agg(
            F.max(F.least(F.col("c"), F.col("at_least"))).alias("h")
        )
        new = core.join(h, "v", "left").select(
            "v", F.least("c", F.coalesce("h", "c")).cast("int").alias("c"), F.col("c").alias("old")
        )
        new = rounds.store(new)
        core = new.select("v", "c")
        changed = new.where(F.col("c") != F.col("old")).select(F.col("v").alias("u"))
        near = neighbours.store(d.join(changed, "u").select("v").distinct())
        if near.isEmpty():
            break
        due = d.join(near, "v", "left_semi")
    return core.select(F.col("v").alias("user_id"), F.col("c").alias("core"))
