"""The four friendship batch jobs, end to end.

Each job reads its inputs (text folders or line tables), quarantines what
it cannot parse, computes its answer with the operators, and writes
key-value text to an output folder that must not exist yet. The
``*_result`` functions return the answer as a DataFrame without writing,
for callers that want to keep working with it.

Run from the command line::

    python -m circlegraph.plans.jobs common-friends   ADJ REQUESTS OUT
    python -m circlegraph.plans.jobs max-common       ADJ OUT
    python -m circlegraph.plans.jobs friend-details   ADJ PROFILES REQUESTS OUT
    python -m circlegraph.plans.jobs oldest-friend    MIXED_DIR OUT
    python -m circlegraph.plans.jobs export-adjacency EVENTS OUT
    python -m circlegraph.plans.jobs refresh-tables   ADJ PROFILES CHANGES OUT
    python -m circlegraph.plans.jobs erase-deleted    ADJ PROFILES EVENTS OUTCOMES CHANGES OUT

An input given as a ``.parquet`` path is read as a line table
(``line_id, file_name, line``, or the request table); any other path is
read as text.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlegraph.functions.pairs import pair_text
from circlegraph.functions.profile_exprs import profile_label
from circlegraph.operators import mutual
from circlegraph.operators import profiles as prof
from circlegraph.operators.graph import per_user
from circlegraph.plans import stored_tables
from circlegraph.sources import adjacency as adj_src
from circlegraph.sources import mixed, requests
from circlegraph.sources import profiles as prof_src
from circlegraph.sources.sinks import set_text, write_kv_text
from circlegraph.sources.tables import read_text_lines


# ---------------------------------------------------------------- inputs


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines ``line_id, file_name, line`` from a line table or a text folder."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_id", "file_name", "line")
    return read_text_lines(spark, path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Request rows ``request_id, kind, query`` from a table or ``id<TAB>kind<TAB>query`` text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("request_id", "kind", "query")
    parts = F.split(F.col("value"), "\t", 3)
    return spark.read.text(path).select(
        F.get(parts, 0).try_cast("bigint").alias("request_id"),
        F.get(parts, 1).alias("kind"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("query"),
    )


def write_lines(df: DataFrame, text_col: F.Column, output_dir: str) -> None:
    """Write one text line per row; fails if ``output_dir`` already exists."""
    df.select(text_col.alias("value")).write.mode("errorifexists").text(output_dir)


# ---------------------------------------------------------------- job 1


def common_friends_result(adj: DataFrame, reqs: DataFrame) -> DataFrame:
    """Mutual friends for each distinct joined pair of each ``mutual`` request."""
    pairs = requests.parse_pair_requests(reqs).where(F.col("kind") == "mutual").select(
        "request_id", "user_a", "user_b"
    ).distinct()
    return mutual.mutual_friends_for_pairs(adj, pairs).select(
        "request_id", "user_a", "user_b", "n_mutual", "mutual"
    )


def run_common_friends(spark: SparkSession, adjacency_path: str, requests_path: str, output_dir: str) -> DataFrame:
    """Job 1: write ``request_id<TAB>a,b<TAB>[x, y]`` lines and the quarantines."""
    lines = read_lines(spark, adjacency_path)
    reqs = read_requests(spark, requests_path)
    adj_src.adjacency_quarantine(lines).write.mode("errorifexists").parquet(output_dir + "_bad_lines")
    requests.request_quarantine(reqs).write.mode("errorifexists").parquet(output_dir + "_bad_requests")
    result = common_friends_result(adj_src.read_adjacency(lines), reqs)
    text = F.concat_ws("\t", F.col("request_id").cast("string"), pair_text(), set_text("mutual"))
    write_lines(result, text, output_dir)
    return result


# ---------------------------------------------------------------- job 2


def max_common_friends_result(adj: DataFrame) -> DataFrame:
    """The single pair with most mutual friends (byte-order tie-break), or nothing."""
    return mutual.max_mutual_pair(mutual.leading_mutual_counts(adj))


def run_max_common_friends(spark: SparkSession, adjacency_path: str, output_dir: str) -> DataFrame:
    """Job 2: write ``a,b<TAB>n``."""
    lines = read_lines(spark, adjacency_path)
    adj_src.adjacency_quarantine(lines).write.mode("errorifexists").parquet(output_dir + "_bad_lines")
    result = max_common_friends_result(adj_src.read_adjacency(lines))
    write_kv_text(result, output_dir, ["user_a", "user_b"], "n_mutual")
    return result


# ---------------------------------------------------------------- job 3


def friend_details_result(adj: DataFrame, profiles: DataFrame, reqs: DataFrame) -> DataFrame:
    """Labels of the mutual friends of each single-pair ``details`` request.

    Every line naming the pair contributes the set of labels of its
    friends; labels present in all sets are the answer. If any friend on
    those lines has no profile the request is reported as
    ``missing_profile`` instead.
    """
    parsed = requests.parse_pair_requests(reqs).where(F.col("kind") == "details")
    single = parsed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("user_a").alias("user_a"), F.first("user_b").alias("user_b")
    ).where(F.col("n") == 1).select("request_id", "user_a", "user_b")
    by_a = adj.join(single, adj["user_id"] == single["user_a"]).where(F.array_contains("friends", F.col("user_b")))
    by_b = adj.join(single, adj["user_id"] == single["user_b"]).where(F.array_contains("friends", F.col("user_a")))
    naming = by_a.unionByName(by_b).select("request_id", "user_a", "user_b", "line_id", "friends").dropDuplicates(
        ["request_id", "line_id"]
    )
    labels = per_user(prof.current_profiles(profiles).select(F.col("user_id").alias("f"), profile_label().alias("label")))
    per_line = naming.select("request_id", "user_a", "user_b", "line_id",
                             F.explode(F.array_distinct("friends")).alias("f")).join(labels, "f", "left")
    sets = per_line.groupBy("request_id", "user_a", "user_b", "line_id").agg(
        F.collect_set("label").alias("labels"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("n_missing"),
    )
    per_req = sets.groupBy("request_id", "user_a", "user_b").agg(
        F.collect_list("labels").alias("sets"), F.sum("n_missing").alias("n_missing")
    )
    ls = F.col("sets")
    common = F.array_sort(F.aggregate(ls, F.get(ls, 0), lambda acc, x: F.array_intersect(acc, x)))
    ok = F.col("n_missing") == 0
    return per_req.select(
        "request_id", "user_a", "user_b",
        F.when(ok, F.lit("ok")).otherwise(F.lit("missing_profile")).alias("status"),
        F.when(ok, common).alias("details"),
    )


def run_friend_details(spark: SparkSession, adjacency_path: str, profiles_path: str, requests_path: str,
                       output_dir: str) -> DataFrame:
    """Job 3: write ``a,b<TAB>[label, label]`` for ok requests and report the failed ones."""
    lines = read_lines(spark, adjacency_path)
    plines = read_lines(spark, profiles_path)
    reqs = read_requests(spark, requests_path)
    adj_src.adjacency_quarantine(lines).write.mode("errorifexists").parquet(output_dir + "_bad_lines")
    prof_src.profile_quarantine(plines).write.mode("errorifexists").parquet(output_dir + "_bad_profiles")
    result = friend_details_result(adj_src.read_adjacency(lines), prof_src.read_profiles(plines), reqs)
    ok = result.where(F.col("status") == "ok")
    text = F.concat_ws("\t", pair_text(), F.concat(F.lit("["), F.array_join("details", ", "), F.lit("]")))
    write_lines(ok, text, output_dir)
    result.where(F.col("status") != "ok").select("request_id", "user_a", "user_b", "status").write.mode(
        "errorifexists"
    ).parquet(output_dir + "_failed_requests")
    return result


# ---------------------------------------------------------------- job 4


def oldest_friend_age_result(lines: DataFrame, as_of_year: int = 2020) -> DataFrame:
    """Largest age among the users listing each user, floored at 0, from mixed lines."""
    lists, profiles = mixed.split_mixed(lines)
    return prof.max_friend_age(lists, profiles, direction="in", as_of_year=as_of_year)


def run_oldest_friend_age(spark: SparkSession, input_dir: str, output_dir: str, as_of_year: int = 2020) -> DataFrame:
    """Job 4: read one mixed directory and write ``id<TAB>age``."""
    lines = read_lines(spark, input_dir).select(F.lit("text").alias("source"), "line_id", "line")
    result = oldest_friend_age_result(lines, as_of_year)
    write_kv_text(result, output_dir, ["user_id"], "max_friend_age")
    return result


# ---------------------------------------------------------------- export


def run_export_adjacency(spark: SparkSession, events_path: str, output_dir: str) -> DataFrame:
    """Write the current friendships of the change stream as adjacency text for the jobs above.

    Lines are ``user<TAB>friend,friend,...`` with friends ascending; reading
    them back with the adjacency reader gives the same symmetric lists.
    """
    from circlegraph.operators import friendship_events as fe

    events = spark.read.parquet(events_path)
    lines = fe.adjacency_lines_from_pairs(fe.friend_pairs(events).select("user_a", "user_b"))
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(output_dir)
    return lines


# ---------------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="circlegraph.plans.jobs")
    sub = ap.add_subparsers(dest="job", required=True)
    a = sub.add_parser("common-friends")
    a.add_argument("adjacency"); a.add_argument("requests"); a.add_argument("output")
    b = sub.add_parser("max-common")
    b.add_argument("adjacency"); b.add_argument("output")
    c = sub.add_parser("friend-details")
    c.add_argument("adjacency"); c.add_argument("profiles"); c.add_argument("requests"); c.add_argument("output")
    d = sub.add_parser("oldest-friend")
    d.add_argument("input"); d.add_argument("output"); d.add_argument("--as-of-year", type=int, default=2020)
    e = sub.add_parser("export-adjacency")
    e.add_argument("events"); e.add_argument("output")
    f = sub.add_parser("refresh-tables")
    f.add_argument("adjacency"); f.add_argument("profiles"); f.add_argument("changes"); f.add_argument("output")
    g = sub.add_parser("erase-deleted")
    for name in ("adjacency", "profiles", "events", "outcomes", "changes", "output"):
        g.add_argument(name)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"circlegraph-{args.job}").getOrCreate()
    if args.job == "common-friends":
        run_common_friends(spark, args.adjacency, args.requests, args.output)
    elif args.job == "max-common":
        run_max_common_friends(spark, args.adjacency, args.output)
    elif args.job == "friend-details":
        run_friend_details(spark, args.adjacency, args.profiles, args.requests, args.output)
    elif args.job == "export-adjacency":
        run_export_adjacency(spark, args.events, args.output)
    elif args.job == "refresh-tables":
        stored_tables.refresh_graph_tables(spark, read_lines(spark, args.adjacency), read_lines(spark, args.profiles),
                                           spark.read.parquet(args.changes), args.output)
    elif args.job == "erase-deleted":
        stored_tables.erase_deleted_users(spark, {
            "adjacency_lines": read_lines(spark, args.adjacency), "profile_lines": read_lines(spark, args.profiles),
            "friend_events": spark.read.parquet(args.events), "suggestion_outcomes": spark.read.parquet(args.outcomes),
            "profile_changes": spark.read.parquet(args.changes)}, args.output)
    else:
        run_oldest_friend_age(spark, args.input, args.output, args.as_of_year)
    return 0


if __name__ == "__main__":
    sys.exit(main())
