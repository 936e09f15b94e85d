"""Mutual friends of joined pairs, with the semantics of the mutual-friends job.

A pair {a, b} (a <= b) is *joined* when some line of a lists b or some
line of b lists a; a self pair (u, u) when some line of u lists u. Its
mutual set is the ids present on the friend list of *every* line naming the
pair, each line counted once. On a clean symmetric graph that is
N(a) ∩ N(b); on dirty input it keeps the job's consequences on purpose: a
one-sided edge yields the listing user's whole list, and a second line of a
user narrows the set.

The lines naming a pair are gathered first, by a hash of their lists, so a
pair costs a few numbers per line. A pair named by one line has that line's
list as its answer. Otherwise the members of its shortest list are looked up
one by one in a table of all memberships. A long list is never copied or
scanned for a pair, and its members lie spread over all tasks. A pair has at
most as many mutual friends as its shortest list has members, so a search for
the best pairs skips all that cannot reach them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.functions.pairs import pair_text
from circlegraph.operators.graph import filter_users, per_user
from circlegraph.session import cut_lineage

#: Pairs with the longest shortest lists that are counted first to learn what the best pairs must reach.
FIRST_TRIED = 1000


def _distinct_lists(adj: DataFrame) -> DataFrame:
    """``user_id, list_id, fs``: each different list of a user once, distinct and ascending.

    A user's repeated list adds nothing to an intersection. The ids number a user's lists from 1.
    """
    lists = adj.select("user_id", F.array_sort(F.array_distinct("friends")).alias("fs"))
    # Small numbers, as an id goes with every member that is looked up.
    number = F.dense_rank().over(Window.partitionBy("user_id").orderBy(F.xxhash64("fs")))
    return lists.withColumn("list_id", number).dropDuplicates(["user_id", "list_id"])


def _naming_lists(lists: DataFrame) -> DataFrame:
    """``user_a, user_b, named``: a row per list and friend, ``named`` being the list's size, owner and id."""
    each = lists.select(F.struct(F.size("fs").alias("n"), "user_id", "list_id").alias("named"), F.explode("fs").alias("f"))
    return each.select(
        F.least("named.user_id", "f").alias("user_a"), F.greatest("named.user_id", "f").alias("user_b"), "named")


def _joined_pairs(naming: DataFrame, reciprocal: bool = False) -> DataFrame:
    """``user_a, user_b, shortest, others``: the lists naming each pair, the shortest apart."""
    pairs = naming.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_set("named")).alias("by"))
    if reciprocal:
        pairs = pairs.where((F.col("user_a") < F.col("user_b")) & (F.size(F.array_distinct("by.user_id")) > 1))
    return pairs.select("user_a", "user_b", F.get("by", F.lit(0)).alias("shortest"), F.slice("by", 2, F.size("by")).alias("others"))


def _alone(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.size("others") == 0).select("user_a", "user_b", "shortest.*")


def _looked_up(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, friend`` for pairs named by several lists: their mutual friends, and one row with a null friend."""
    members = lists.select("user_id", "list_id", F.explode("fs").alias("friend"))
    several = pairs.where(F.size("others") > 0)
    asked = (
        several.select("user_a", "user_b", "others", "shortest.user_id", "shortest.list_id")
        .join(lists, ["user_id", "list_id"]).select("user_a", "user_b", "others", F.explode("fs").alias("friend"))
        .select("user_a", "user_b", "friend", F.size("others").alias("lists"), F.inline("others"))
    )
    # The list's owner is one end of the pair, so only the other end travels along.
    partner = F.when(F.col("user_id") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a"))
    asked = asked.select("user_id", "list_id", "friend", "lists", partner.alias("partner"))
    found = asked.join(members, ["user_id", "list_id", "friend"]).select(
        F.least("user_id", "partner").alias("user_a"), F.greatest("user_id", "partner").alias("user_b"), "friend", "lists")
    every = several.select("user_a", "user_b", F.lit(None).cast("long").alias("friend"), F.lit(1).alias("lists"))
    # One shuffle by pair serves this count and the caller's.
    return (
        found.unionByName(every).repartition("user_a", "user_b").groupBy("user_a", "user_b", "friend", "lists")
        .agg(F.count(F.lit(1)).alias("times")).where("times = lists").select("user_a", "user_b", "friend")
    )


def _counts(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    several = _looked_up(lists, pairs).groupBy("user_a", "user_b").agg(F.count("friend").alias("n_mutual"))
    return several.unionByName(_alone(pairs).select("user_a", "user_b", F.col("n").cast("long").alias("n_mutual")))


def _mutual(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    several = _looked_up(lists, pairs).groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("friend")).alias("mutual"))
    alone = _alone(pairs).join(per_user(lists), ["user_id", "list_id"]).select("user_a", "user_b", F.col("fs").alias("mutual"))
    return several.unionByName(alone).select("user_a", "user_b", F.size("mutual").cast("bigint").alias("n_mutual"), "mutual")


def mutual_friends(adj: DataFrame, reciprocal: bool = False) -> DataFrame:
    """``user_a, user_b, n_mutual, mutual`` for every joined pair.

    With ``reciprocal=True`` only pairs of two different users who list
    each other are kept (the mutual set is still taken over all lines
    naming the pair).
    """
    lists = cut_lineage(_distinct_lists(adj))
    return _mutual(lists, cut_lineage(_joined_pairs(_naming_lists(lists), reciprocal)))


def mutual_friend_counts(adj: DataFrame) -> DataFrame:
    """``user_a, user_b, n_mutual`` for every joined pair, zero included."""
    lists = cut_lineage(_distinct_lists(adj))
    return _counts(lists, cut_lineage(_joined_pairs(_naming_lists(lists))))


def leading_mutual_counts(adj: DataFrame, k: int = 1) -> DataFrame:
    """``user_a, user_b, n_mutual`` for every pair that may be among the ``k`` with most mutual friends, ties included.

    The pairs with the longest shortest lists are counted first. All pairs
    whose shortest list is shorter than the ``k``-th best count are left out.
    """
    lists = cut_lineage(_distinct_lists(adj))
    pairs = cut_lineage(_joined_pairs(_naming_lists(lists)))

    def counts(some: DataFrame, least: int) -> DataFrame:
        """Of pairs whose lists all have at least ``least`` members."""
        return _counts(lists.where(F.size("fs") >= least), some)

    tried = cut_lineage(pairs.orderBy(F.desc("shortest.n")).limit(max(k, FIRST_TRIED)))
    shortest = tried.agg(F.min("shortest.n")).first()[0] or 0
    best = counts(tried, shortest).orderBy(F.desc("n_mutual")).limit(k).agg(F.count(F.lit(1)).alias("n"), F.min("n_mutual").alias("least")).first()
    least = best["least"] if best["n"] == k else 0
    return counts(pairs.where(F.col("shortest.n") >= least), least)


def filter_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair-keyed rows of ``df`` whose ``(user_a, user_b)`` was requested; a repeated request adds nothing."""
    return df.join(pairs.select("user_a", "user_b").distinct(), ["user_a", "user_b"], "left_semi")


def mutual_friends_for_pairs(adj: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mutual friends of the requested pairs only (``pairs`` has ``user_a <= user_b``).

    Only lines of requested users are read, and pairs that nobody asked for
    go before any list is shuffled. Extra columns of ``pairs`` (such as
    ``request_id``) are kept, and a pair requested twice gets a row for each request.
    """
    wanted = pairs.select("user_a", "user_b").distinct()
    ends = wanted.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    lists = _distinct_lists(filter_users(adj, ends))
    found = _mutual(lists, _joined_pairs(filter_pairs(_naming_lists(lists), wanted)))
    return pairs.join(found, ["user_a", "user_b"], "inner")


def max_mutual_pairs(counts: DataFrame) -> DataFrame:
    """Every pair whose ``n_mutual`` equals the overall maximum, if that maximum is > 0.

    The maximum is a global aggregate (partial per partition, then one
    tiny final step) used as a scalar subquery; no window over all rows.
    """
    top = counts.agg(F.max("n_mutual").alias("m"))
    return counts.where(
        (F.col("n_mutual") == top.scalar()) & (F.col("n_mutual") > 0)
    ).select("user_a", "user_b", "n_mutual")


def top_mutual_pairs(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs with most mutual friends; ties by the text ``'a,b'`` in byte order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    k-row merge, so no task sees more than its own partition plus k rows.
    """
    key = pair_text().cast("binary")
    top = counts.orderBy(F.desc("n_mutual"), key).limit(k)
    w = Window.orderBy(F.desc("n_mutual"), pair_text().cast("binary"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_a", "user_b", "n_mutual"
    )


def max_mutual_pair(counts: DataFrame) -> DataFrame:
    """The single pair with most mutual friends, or no row when no pair has any."""
    return (
        top_mutual_pairs(counts, 1)
        .where(F.col("n_mutual") > 0)
        .select("user_a", "user_b", "n_mutual")
    )


def best_friend_per_user(counts: DataFrame) -> DataFrame:
    """Per user, the joined partner sharing most mutual friends (ties to the smallest id).

    ``max(struct(n, -partner))`` is an algebraic aggregate, so a user with
    millions of partners is reduced map-side before the shuffle.
    """
    ends = F.array(F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("partner")),
                   F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("partner")))
    # Both ends come from one row: a union of two selections would count all mutual friends twice.
    both = counts.where(F.col("user_a") != F.col("user_b")).select("n_mutual", F.inline(ends))
    best = both.groupBy("user_id").agg(
        F.max(F.struct("n_mutual", (-F.col("partner")).alias("neg"))).alias("b")
    )
    return best.select(
        "user_id",
        (-F.col("b.neg")).alias("best_friend_id"),
        F.col("b.n_mutual").alias("n_mutual"),
    )
