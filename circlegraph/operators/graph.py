"""Edges, the undirected simple graph G and per-user degree facts.

``Adj`` (from :func:`circlegraph.sources.adjacency.read_adjacency`) keeps lists
as written: repeats, self-loops, several lines per user and one-sided
edges. G is the clean view most analytics use: an undirected edge {a, b},
a != b, whenever some line of a lists b or some line of b lists a.

G is held as an *edge table* ``(user_a, user_b)`` with ``user_a < user_b``,
never as one array per user, so a celebrity listed by a quarter of all
users is a quarter of the rows spread over every partition rather than one
oversized value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlegraph.functions.pairs import ordered_pair


def edge_list(adj: DataFrame) -> DataFrame:
    """One row per list element: ``line_id, pos, user_id, friend_id, user_a, user_b``.

    Repeats and self-loops keep their rows; ``pos`` is 1-based.
    """
    e = adj.select("line_id", "user_id", F.posexplode("friends").alias("pos0", "friend_id"))
    a, b = ordered_pair("user_id", "friend_id")
    return e.select(
        "line_id", (F.col("pos0") + 1).cast("int").alias("pos"),
        "user_id", "friend_id", a, b,
    )


def filter_users(adj: DataFrame, users) -> DataFrame:
    """The lines of the chosen users: ``users`` is a list of ids or a DataFrame with ``user_id``.

    A literal list becomes an ``isin`` filter that reaches the scan; a table
    becomes a left-semi join, so the chosen users can be any number.
    """
    if isinstance(users, DataFrame):
        return adj.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return adj.where(F.col("user_id").isin(list(users)))


def directed_edges(adj: DataFrame, keep_self_loops: bool = False) -> DataFrame:
    """Distinct ``(user_id, friend_id)`` listed on some line of ``user_id``."""
    e = adj.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
    if not keep_self_loops:
        e = e.where(F.col("user_id") != F.col("friend_id"))
    return e.distinct()


def undirected_edges(adj: DataFrame) -> DataFrame:
    """Edges of G: distinct ``(user_a, user_b)`` with ``user_a < user_b``."""
    e = adj.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
    e = e.where(F.col("user_id") != F.col("friend_id"))
    return e.select(*ordered_pair("user_id", "friend_id")).distinct()


def both_directions(edges: DataFrame, src: str = "user_id", dst: str = "friend_id", *others: str) -> DataFrame:
    """Each undirected edge twice, as ``(src, dst)`` and ``(dst, src)``, with any other columns named."""
    return edges.select(F.col("user_a").alias(src), F.col("user_b").alias(dst), *others).unionByName(
        edges.select(F.col("user_b").alias(src), F.col("user_a").alias(dst), *others)
    )


def per_user(values: DataFrame) -> DataFrame:
    """Per-user values, ready to be joined to an edge table in which some users are very frequent.

    Adaptive execution splits a frequent key only where both sides of a join
    were shuffled for it. An aggregate is already partitioned by user and
    would be joined in place; dealing its rows out evenly, one per user,
    makes the join shuffle both sides.
    """
    return values.hint("rebalance")


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree`` for every vertex of G (partial counts before the shuffle)."""
    v = edges.select(F.col("user_a").alias("user_id")).unionByName(
        edges.select(F.col("user_b").alias("user_id"))
    )
    return v.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def symmetrized_adjacency(edges: DataFrame) -> DataFrame:
    """One clean list per vertex of G: ``user_id, friends`` (distinct, ascending), ``degree``.

    This is the only operator that materialises a whole neighbourhood as one
    value, because the output format asks for it; analytics use the edge
    table instead.
    """
    return (
        both_directions(edges)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))
        .select("user_id", "friends", F.size("friends").cast("bigint").alias("degree"))
    )


def degree_stats(adj: DataFrame) -> DataFrame:
    """Line count, out-degree, in-degree and G-degree for every id owning or on a line.

    The lists are parsed and expanded once. A pair's rows meet in one shuffle,
    which tells who lists whom, and each pair then counts for both its ends.
    A line itself is the pair of its user with itself, so users who list
    nobody else still get a row.
    """
    named = F.array_union("friends", F.array("user_id"))
    listed = adj.select("user_id", F.explode(named).alias("friend_id"))
    a, b = ordered_pair("user_id", "friend_id")
    pairs = listed.select(a, b, (F.col("user_id") < F.col("friend_id")).alias("up")).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("up").cast("long")).alias("a_lists"), F.max((~F.col("up")).cast("long")).alias("b_lists"))

    def end(user: str, lines: Column, gives: Column, gets: Column, friends: int) -> Column:
        return F.struct(F.col(user).alias("user_id"), lines.alias("n_lines"), gives.alias("out_degree"),
                        gets.alias("in_degree"), F.lit(friends).cast("long").alias("degree"))

    none = F.lit(0).cast("long")
    ends = F.when(F.col("user_a") == F.col("user_b"), F.array(end("user_a", F.col("n"), none, none, 0))).otherwise(F.array(
        end("user_a", none, F.col("a_lists"), F.col("b_lists"), 1), end("user_b", none, F.col("b_lists"), F.col("a_lists"), 1)))
    return pairs.select(F.inline(ends)).groupBy("user_id").agg(
        *(F.sum(c).alias(c) for c in ("n_lines", "out_degree", "in_degree", "degree")))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """``degree, n_users`` over the vertices of G."""
    return vertex_degrees(edges).groupBy("degree").agg(F.count(F.lit(1)).alias("n_users"))


def listed_ids(adj: DataFrame) -> DataFrame:
    """Every distinct id that owns a line or appears on one: ``user_id``."""
    return (
        adj.select("user_id")
        .unionByName(adj.select(F.explode("friends").alias("user_id")))
        .distinct()
    )


def one_sided_edges(adj: DataFrame) -> DataFrame:
    """Directed listings not returned by the other side: ``user_id, friend_id, friend_has_line``."""
    d = directed_edges(adj)
    back = d.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    owners = per_user(adj.select(F.col("user_id").alias("friend_id")).distinct()).withColumn("friend_has_line", F.lit(True))
    return (
        d.join(back, ["user_id", "friend_id"], "left_anti")
        .join(owners, "friend_id", "left")
        .select("user_id", "friend_id",
                F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line"))
    )


def ego_subgraph(adj: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distinct directed listings with both ends among ``chosen`` (column ``user_id``).

    The owner filter runs before the lists are exploded, so only the chosen
    users' lines are ever expanded.
    """
    chosen = chosen.select("user_id").distinct()
    lines = adj.join(chosen, "user_id", "left_semi")
    e = lines.select("user_id", F.explode("friends").alias("friend_id")).distinct()
    return e.join(chosen.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi").select(
        "user_id", "friend_id"
    )
