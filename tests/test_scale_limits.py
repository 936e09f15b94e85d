"""Inputs that once broke a job: very long friend lists, late events, long chains. All rows are made up."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from circlegraph.operators import friendship_events as fe
from circlegraph.operators import iterative
from circlegraph.operators.embeddings import friend_embeddings
from circlegraph.operators.graph import degree_stats, vertex_degrees
from circlegraph.operators.iterative import connected_components, k_core, pagerank, pair_distance
from circlegraph.operators.mutual import (
    best_friend_per_user,
    leading_mutual_counts,
    mutual_friend_counts,
    mutual_friends,
    top_mutual_pairs,
)
from circlegraph.operators.similarity import band_signatures
from circlegraph.operators.suggestions import suggestion_acceptance_scores
from circlegraph.session import Rounds
from circlegraph.sources import adjacency
from circlegraph.sources.profiles import PROFILE_FIELDS
from circlegraph.streaming import friend_stream as fs


def test_friend_lists_of_any_length(spark):
    friends = F.array_join(F.sequence(F.lit(1), F.lit(1_000_000)), ",")
    lines = spark.range(2).select(
        F.col("id").alias("line_id"), F.lit("f").alias("file_name"),
        F.concat(F.lit("7\t"), friends, F.when(F.col("id") == 1, ",x1").otherwise("")).alias("line"))
    assert adjacency.read_adjacency(lines).select("line_id", F.size("friends")).collect() == [(0, 1_000_000)]
    assert [r["line_id"] for r in adjacency.adjacency_quarantine(lines).select("line_id").collect()] == [1]


def _events(days):
    at = [dt.datetime(2024, 3, 10, 2, 30) + dt.timedelta(days=d) for d in days]
    return [(100 + d, 1, 2 + d, "add", t, t, "app") for d, t in zip(days, at)]


EVENTS = ("event_id long, user_id long, friend_id long, action string, event_time timestamp_ntz, "
          "ingest_time timestamp_ntz, source string")


def test_older_files_after_newer_ones_lose_nothing(spark, tmp_out):
    # The newest arrivals come first; every row is delivered twice, in different files.
    for days in (range(60, 90), range(0, 30), range(10, 80)):
        spark.createDataFrame(_events(days), EVENTS).coalesce(1).write.mode("append").parquet(tmp_out + "/in")
        for q in fs.clean_friend_events_stream(spark, tmp_out + "/in", tmp_out + "/clean", tmp_out + "/bad", tmp_out + "/state"):
            q.awaitTermination()
    ids = [r["event_id"] for r in fs.read_clean_events(spark, tmp_out + "/clean").collect()]
    assert sorted(ids) == [100 + d for d in range(90)]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day
    try:
        hours = fe.friend_event_counts_hourly(spark.createDataFrame(_events([0]), EVENTS)).select("window_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [(dt.datetime(2024, 3, 10, 2),)]


def test_ranks_with_dangling_users(spark):
    adj = spark.createDataFrame([(1, [2, 3]), (2, [3])], "user_id long, friends array<long>")
    rank = dict.fromkeys((1, 2, 3), 1 / 3)
    for _ in range(200):
        rest = 0.05 + 0.85 * rank[3] / 3
        rank = {1: rest, 2: rest + 0.85 * rank[1] / 2, 3: rest + 0.85 * (rank[1] / 2 + rank[2])}
    got = {r["user_id"]: r["rank"] for r in pagerank(adj).collect()}
    assert all(abs(got[u] - rank[u]) < 1e-6 for u in rank)


def test_cores_of_a_path(spark):
    path = spark.range(12).select(F.col("id").alias("user_a"), (F.col("id") + 1).alias("user_b"))
    assert {r["core"] for r in k_core(path).collect()} == {1}


SPLIT_SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _splits(spark, make):
    before = {k: spark.conf.get(k, None) for k in SPLIT_SMALL}
    for k, v in SPLIT_SMALL.items():
        spark.conf.set(k, v)
    try:
        df = make()
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("skew=true")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_the_label_of_nearly_all_users_is_split(spark):
    # A star of stars: every user soon carries label 0.
    edges = spark.range(1, 100_000, 1, 16).select((F.col("id") / 300).cast("long").alias("user_a"), F.col("id").alias("user_b")).where("user_a < user_b")
    assert _splits(spark, lambda: connected_components(edges))


def test_mutual_friends_are_looked_up_one_by_one(spark):
    # One user with a long list, whose friends each list three people. Members of the short lists are joined by member.
    n = 20_000
    hub = spark.range(1, n + 1).agg(F.sort_array(F.collect_list("id")).alias("friends")).select(F.lit(0).alias("user_id"), "friends")
    others = spark.range(1, n + 1).select(F.col("id").alias("user_id"), F.array(F.lit(0), F.col("id") % n + 1, (F.col("id") + 1) % n + 1).alias("friends"))
    counts = mutual_friend_counts(hub.unionByName(others))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "array_intersect" not in plan and "friend#" in next(x for x in plan.splitlines() if "Join" in x and "friend#" in x)
    assert tuple(counts.where("user_a = 0").agg(F.count("*"), F.min("n_mutual"), F.max("n_mutual")).first()) == (n, 2, 2)


def test_best_pairs_are_found_without_counting_all(spark, monkeypatch):
    monkeypatch.setattr("circlegraph.operators.mutual.FIRST_TRIED", 3)
    r = random.Random(5)
    lists = [(r.randint(1, 40), r.choices(range(1, 41), k=r.choice((1, 4, 15)))) for _ in range(60)]
    adj = spark.createDataFrame(lists, "user_id long, friends array<long>")
    every = mutual_friend_counts(adj)
    for k in (1, 7, 5000):
        leading = leading_mutual_counts(adj, k)
        assert top_mutual_pairs(leading, k).collect() == top_mutual_pairs(every, k).collect()
        assert k > 7 or leading.count() < every.count()
    assert leading_mutual_counts(adj.limit(0)).count() == 0


def test_long_lists_are_not_sent_to_every_friend(spark):
    # One user with 3,000 friends who each list two people: the answers hold at most one shared friend.
    long = spark.range(1, 3001).agg(F.sort_array(F.collect_list("id")).alias("friends")).select(F.lit(0).alias("user_id"), "friends")
    short = spark.range(1, 3001).select(F.col("id").alias("user_id"), F.array(F.lit(0), F.col("id") % 3000 + 1).alias("friends"))
    got = mutual_friends(long.unionByName(short)).where("user_a = 0").agg(F.count("*"), F.min("n_mutual"), F.max("n_mutual")).first()
    assert tuple(got) == (3000, 1, 1)


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_best_friends_count_mutual_friends_once(spark):
    counts = spark.range(5).select(F.col("id").alias("user_a"), (F.col("id") + 1).alias("user_b"), F.col("id").alias("n_mutual"))
    best = best_friend_per_user(counts)
    assert _optimized(best).count("Range (") == 1
    assert sorted(map(tuple, best.collect())) == [(0, 1, 0), (1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 5, 4), (5, 4, 4)]


def test_a_vector_is_one_row_at_every_step(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "user_a long, user_b long")
    vectors = friend_embeddings(edges, dim=8)
    assert "Generate" not in _optimized(vectors)
    assert sorted((r.user_id, len(r.embedding)) for r in vectors.collect()) == [(1, 8), (2, 8), (3, 8)]


def test_tables_of_earlier_rounds_are_deleted(spark):
    rounds, made = Rounds(), []
    table = spark.range(3)
    for _ in range(4):
        table = rounds.store(table.select((F.col("id") + 1).alias("id")))
        made.append(table.inputFiles()[0].removeprefix("file:"))
    assert [os.path.exists(f) for f in made] == [False, False, True, True]
    assert sorted(r.id for r in table.collect()) == [4, 5, 6]


def test_distances_never_list_the_friends_of_a_celebrity(spark, monkeypatch):
    # Users 1 to 2,000 all know user 0 and one more person each; every pair is two steps apart from user 0's friends.
    rows, store = [], iterative.cut_lineage

    def counted(df):
        table = store(df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(iterative, "cut_lineage", counted)
    ids = spark.range(1, 2001)
    edges = ids.selectExpr("0L as user_a", "id as user_b").unionByName(ids.selectExpr("id as user_a", "id + 10000 as user_b"))
    pairs = spark.range(1000, 1200).selectExpr("id as user_a", "id + 10001 as user_b")
    assert {r.hops for r in pair_distance(edges, pairs).collect()} == {3}
    assert max(rows) < 10_000


def test_settled_cores_are_left_alone(spark, monkeypatch):
    # A path, whose ends need a round for every step, beside 300 triangles that are settled at once.
    rows = []

    class Counted(Rounds):
        def store(self, df):
            table = super().store(df)
            rows.append(table.count())
            return table

    monkeypatch.setattr(iterative, "Rounds", Counted)
    path = spark.range(8).selectExpr("id as user_a", "id + 1 as user_b")
    corners = spark.range(100, 1000, 3)
    sides = [corners.selectExpr(f"id + {a} as user_a", f"id + {b} as user_b") for a, b in ((0, 1), (0, 2), (1, 2))]
    cores = k_core(path.unionByName(sides[0]).unionByName(sides[1]).unionByName(sides[2])).collect()
    assert {(r.user_id >= 100, r.core) for r in cores} == {(False, 1), (True, 2)}
    assert 0 < max(n for n in rows if n < 900) <= 9


def _stored_rounds(monkeypatch):
    made = []

    class Counted(Rounds):
        def store(self, df):
            made.append(df)
            return super().store(df)

    monkeypatch.setattr(iterative, "Rounds", Counted)
    return made


def test_ranks_jump_to_where_their_changes_lead(spark, monkeypatch):
    made = _stored_rounds(monkeypatch)
    r = random.Random(2)
    lists = [(u, [v for v in r.sample(range(60), 8) if v != u]) for u in range(50)]  # ten users list nobody
    rank = dict.fromkeys(range(60), 1 / 60)
    for _ in range(200):
        rest = (0.15 + 0.85 * sum(rank[u] for u in range(50, 60))) / 60
        new = dict.fromkeys(rank, rest)
        for u, friends in lists:
            for v in friends:
                new[v] += 0.85 * rank[u] / len(friends)
        rank = new
    got = {r["user_id"]: r["rank"] for r in pagerank(spark.createDataFrame(lists, "user_id long, friends array<long>")).collect()}
    assert all(abs(got[u] - rank[u]) < 1e-6 * rank[u] for u in rank)
    assert len(made) <= 9


def test_the_acceptance_model_computes_features_once(spark):
    edges = spark.range(40).selectExpr("id as user_a", "id + 1 as user_b")
    shown = spark.range(40).selectExpr(
        "id as suggestion_id", "id as user_id", "id + 1 + id % 2 as candidate_id", "int(id % 2) as accepted",
        "timestamp'2025-06-20 00:00:00' + make_dt_interval(int(id % 20)) as shown_at")
    scores, _, _ = suggestion_acceptance_scores(shown, edges)
    assert scores.count() > 0 and "Join" not in _optimized(scores)


def test_degrees_read_the_lists_once(spark):
    adj = spark.range(4).select((F.col("id") % 3).alias("user_id"), F.array(F.col("id"), F.col("id") + 1, F.col("id") + 1).alias("friends"))
    stats = degree_stats(adj)
    assert _optimized(stats).count("Range (") == 1
    assert sorted(map(tuple, stats.collect())) == [(0, 2, 3, 0, 3), (1, 1, 1, 1, 2), (2, 1, 1, 1, 2), (3, 0, 0, 2, 2), (4, 0, 0, 1, 1)]


def test_components_of_pairs_need_one_round(spark, monkeypatch):
    made = _stored_rounds(monkeypatch)
    pairs = spark.range(0, 10, 2).selectExpr("id as user_a", "id + 1 as user_b")
    assert {(r.user_id, r.component_id) for r in connected_components(pairs).collect()} == {(i, i - i % 2) for i in range(10)}
    assert len(made) == 2


def test_mutual_friends_prepare_lists_and_pairs_once(spark):
    adj = spark.range(6).select(F.col("id").alias("user_id"), F.array((F.col("id") + 1) % 6, (F.col("id") + 5) % 6).alias("friends"))
    found = mutual_friends(adj)
    assert "Range (" not in _optimized(found)
    assert [r.n_mutual for r in found.collect()] == [0] * 6


def test_reciprocal_pairs_prepare_lists_once(spark):
    adj = spark.range(6).select(F.col("id").alias("user_id"), F.array((F.col("id") + 1) % 6, (F.col("id") + 5) % 6).alias("friends"))
    found = mutual_friends(adj, reciprocal=True)
    assert "Range (" not in _optimized(found)
    assert [r.n_mutual for r in found.collect()] == [0] * 6


def test_mutual_counts_prepare_lists_once(spark):
    adj = spark.range(6).select(F.col("id").alias("user_id"), F.array((F.col("id") + 1) % 6, (F.col("id") + 5) % 6).alias("friends"))
    found = mutual_friend_counts(adj)
    assert "Range (" not in _optimized(found)
    assert [r.n_mutual for r in found.collect()] == [0] * 6


def test_a_friend_is_expanded_once_for_each_band(spark):
    edges = spark.range(1, 7).selectExpr("0L as user_a", "id as user_b")
    found = band_signatures(edges, bands=3, rows=5, min_degree=5)
    assert _optimized(found).count("Generate") == 1
    assert sorted((r.user_id, r.band) for r in found.collect()) == [(0, 0), (0, 1), (0, 2)]
