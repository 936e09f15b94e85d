"""Data-quality views of the raw inputs: a one-row report and a request audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlegraph.operators import graph
from circlegraph.sources import adjacency as adj_src
from circlegraph.sources import profiles as prof_src
from circlegraph.sources.requests import request_pieces


def graph_quality_report(spark: SparkSession, adjacency_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """One row of counts describing the adjacency and user-data text.

    Every figure is a single aggregate over one scan, combined as scalar
    subqueries, so the report costs a few passes and no per-user state on
    the driver.
    """
    pa = adj_src.parse_adjacency_lines(adjacency_lines.select("line_id", "line"))
    lines_agg = pa.agg(
        F.count(F.lit(1)).alias("n_adj_lines"),
        F.count(F.when(F.col("status") == adj_src.STATUS_BLANK, 1)).alias("n_blank"),
        F.count(F.when(F.col("status") == adj_src.STATUS_NO_FRIENDS, 1)).alias("n_no_friends"),
        F.count(F.when(F.col("status") == adj_src.STATUS_MALFORMED, 1)).alias("n_malformed"),
        F.count(F.when(F.col("status") == adj_src.STATUS_OK, 1)).alias("n_lists"),
    )
    adj = pa.where(F.col("status") == adj_src.STATUS_OK).select("line_id", "user_id", "friends")
    elem = adj.agg(
        F.sum(F.size(F.filter("friends", lambda x: x == F.col("user_id")))).alias("loops"),
        F.sum(F.size("friends") - F.size(F.array_distinct("friends"))).alias("reps"),
    )
    multi = adj.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").agg(F.count(F.lit(1)))
    one_sided = graph.one_sided_edges(adj).agg(F.count(F.lit(1)))
    pp = prof_src.parse_profile_lines(profile_lines.select("line_id", "line"))
    prof_agg = pp.agg(
        F.count(F.lit(1)).alias("n_profile_lines"),
        F.count(F.when(F.col("status") == prof_src.STATUS_MALFORMED, 1)).alias("n_profile_malformed"),
    )
    profiles = pp.where(F.col("status") == prof_src.STATUS_OK).select("user_id")
    dup = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").agg(F.count(F.lit(1)))
    no_prof = graph.listed_ids(adj).join(profiles.distinct(), "user_id", "left_anti").agg(F.count(F.lit(1)))

    def sc(df: DataFrame, col: str | None = None) -> F.Column:
        return (df.select(col) if col else df).scalar()

    return spark.range(1).select(
        sc(lines_agg, "n_adj_lines").cast("bigint").alias("n_adj_lines"),
        sc(lines_agg, "n_blank").cast("bigint").alias("n_blank"),
        sc(lines_agg, "n_no_friends").cast("bigint").alias("n_no_friends"),
        sc(lines_agg, "n_malformed").cast("bigint").alias("n_malformed"),
        sc(lines_agg, "n_lists").cast("bigint").alias("n_lists"),
        sc(multi).cast("bigint").alias("n_users_multi_line"),
        F.coalesce(sc(elem, "loops"), F.lit(0)).cast("bigint").alias("n_self_loops"),
        F.coalesce(sc(elem, "reps"), F.lit(0)).cast("bigint").alias("n_repeated_elements"),
        sc(one_sided).cast("bigint").alias("n_one_sided"),
        sc(prof_agg, "n_profile_lines").cast("bigint").alias("n_profile_lines"),
        sc(prof_agg, "n_profile_malformed").cast("bigint").alias("n_profile_malformed"),
        sc(dup).cast("bigint").alias("n_duplicate_profile_ids"),
        sc(no_prof).cast("bigint").alias("n_listed_without_profile"),
    )


def pair_request_outcomes(adj: DataFrame, reqs: DataFrame) -> DataFrame:
    """Every non-empty piece of every request with its outcome.

    ``malformed`` (not two integers around one comma), ``unknown_user``
    (an id that neither owns nor appears on a list), ``joined`` (some line
    of one end lists the other; a self pair needs a self-listing) or
    ``not_joined``.
    """
    pieces = request_pieces(reqs).select(
        "request_id", "pos",
        F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b"),
    )
    known = graph.listed_ids(adj).withColumn("_k", F.lit(True))
    joined = graph.directed_edges(adj, keep_self_loops=True).select(
        F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b")
    ).distinct().withColumn("_j", F.lit(True))
    j = pieces.join(known.select(F.col("user_id").alias("user_a"), F.col("_k").alias("_ka")), "user_a", "left") \
        .join(known.select(F.col("user_id").alias("user_b"), F.col("_k").alias("_kb")), "user_b", "left") \
        .join(joined, ["user_a", "user_b"], "left")
    outcome = (
        F.when(F.col("user_a").isNull(), F.lit("malformed"))
        .when(F.col("_ka").isNull() | F.col("_kb").isNull(), F.lit("unknown_user"))
        .when(F.col("_j").isNotNull(), F.lit("joined"))
        .otherwise(F.lit("not_joined"))
    )
    return j.select("request_id", "pos", "user_a", "user_b", outcome.alias("outcome"))
