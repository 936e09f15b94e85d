"""End-to-end jobs (text in, text out) and stream jobs (restart, equality with batch)."""

import os

import pytest
from pyspark.sql import functions as F

from circlegraph.operators import friendship_events as fe
from circlegraph.operators import suggestions as sugg
from circlegraph.operators.graph import undirected_edges
from circlegraph.plans import analytics as A
from circlegraph.plans import jobs
from circlegraph.sources import adjacency_table, load_table, read_text_lines, table_path
from circlegraph.streaming import friend_stream as fs
from tests.compare import canon


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")


def read_out(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as f:
                out += [x.rstrip("\n") for x in f]
    return sorted(out)


def test_text_reader_keeps_file_order(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    write_text(src, ["b", "a", "c"])
    rows = read_text_lines(spark, src).orderBy("line_id").collect()
    assert [r.line for r in rows] == ["b", "a", "c"]


def test_common_friends_job_end_to_end(spark, tmp_out):
    adj_dir, req_dir, out = (os.path.join(tmp_out, x) for x in ("adj", "req", "out"))
    write_text(adj_dir, ["0\t1,2,3,4", "1\t0,2,5,4", "2\t0,1,3", "3\t0,2,5,4", "4\t0,1,3", "5\t1,3", "x\t1"])
    write_text(req_dir, ["7\tmutual\t0,1;1,3;1,5"])
    jobs.run_common_friends(spark, adj_dir, req_dir, out)
    assert read_out(out) == ["7\t0,1\t[2, 4]", "7\t1,5\t[]"]
    assert spark.read.parquet(out + "_bad_lines").count() == 1
    with pytest.raises(Exception):
        jobs.run_common_friends(spark, adj_dir, req_dir, out)


def test_max_common_and_oldest_friend_jobs(spark, tmp_out):
    adj_dir = os.path.join(tmp_out, "adj")
    write_text(adj_dir, ["2\t3,4", "3\t2,4", "4\t2,3", "10\t11,12", "11\t10,12", "12\t10,11"])
    jobs.run_max_common_friends(spark, adj_dir, os.path.join(tmp_out, "top"))
    assert read_out(os.path.join(tmp_out, "top")) == ["10,11\t1"]
    mixed = os.path.join(tmp_out, "mixed")
    write_text(mixed, ["1\t2,3", "2\t3", "", "1,A,A,a,b,c,1,US,a,1/1/1970", "2,B,B,a,b,c,1,US,b,1/1/1980", "5"])
    jobs.run_oldest_friend_age(spark, mixed, os.path.join(tmp_out, "old"))
    assert read_out(os.path.join(tmp_out, "old")) == ["2\t50", "3\t50"]


def test_friend_details_job_on_tables(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "details")
    res = jobs.run_friend_details(spark, table_path(sf001, "adjacency_lines"), table_path(sf001, "profile_lines"),
                                  table_path(sf001, "pair_requests"), out)
    n_ok = res.where("status = 'ok'").count()
    assert len(read_out(out)) == n_ok
    assert spark.read.parquet(out + "_failed_requests").count() == res.count() - n_ok


def _batch_state(spark, base):
    return canon(fe.friendship_state(load_table(spark, base, "friend_events")).collect())


def test_friendship_stream_equals_batch_and_survives_restart(spark, sf001, tmp_out):
    events = load_table(spark, sf001, "friend_events")
    # Split the feed in three arrival files, with the last file holding re-deliveries.
    feed = os.path.join(tmp_out, "feed")
    parts = events.randomSplit([0.4, 0.6], seed=5)
    parts[0].write.parquet(os.path.join(feed, "p0"))
    state_args = [os.path.join(tmp_out, x) for x in ("state", "log", "quar", "ck")]
    q = fs.friendship_state_stream(spark, feed + "/*", *state_args, counts_dir=tmp_out + "/counts")
    q.awaitTermination()
    parts[1].write.parquet(os.path.join(feed, "p1"))
    parts[0].limit(50).write.parquet(os.path.join(feed, "p2"))
    q = fs.friendship_state_stream(spark, feed + "/*", *state_args, counts_dir=tmp_out + "/counts")
    q.awaitTermination()
    got = canon(fs.read_friendship_state(spark, state_args[0]).collect())
    assert got == _batch_state(spark, sf001)
    followers = fs.read_follower_counts(spark, tmp_out + "/counts")
    assert canon(followers.collect()) == canon(fe.follower_counts(load_table(spark, sf001, "friend_events")).collect())


def test_clean_events_stream_has_no_duplicates(spark, sf001, tmp_out):
    root = tmp_out
    for q in fs.clean_friend_events_stream(spark, table_path(sf001, "friend_events"), root + "/clean",
                                           root + "/bad", root + "/ck"):
        q.awaitTermination()
    for q in fs.clean_friend_events_stream(spark, table_path(sf001, "friend_events"), root + "/clean",
                                           root + "/bad", root + "/ck"):
        q.awaitTermination()
    clean = fs.read_clean_events(spark, root + "/clean")
    assert clean.count() == clean.select("event_id").distinct().count()
    assert canon(clean.collect()) == canon(fe.valid_events(load_table(spark, sf001, "friend_events")).collect())
    assert spark.read.parquet(root + "/bad").where(F.col("reason").isNull()).count() == 0


def test_request_stream_matches_batch_job(spark, sf001):
    from circlegraph.streaming import jobs as S
    got = canon(S.common_friends_request_stream(spark, sf001).collect())
    assert got == canon(A.common_friends_job(spark, sf001).collect())


def test_acceptance_model_beats_chance(spark, sf01, tmp_out):
    edges = undirected_edges(adjacency_table(spark, sf01))
    scores, auc, _ = sugg.suggestion_acceptance_scores(load_table(spark, sf01, "suggestion_outcomes"), edges,
                                                       model_path=os.path.join(tmp_out, "model"))
    assert auc >= 0.68
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_export_adjacency_round_trip(spark, sf001, tmp_out):
    from circlegraph.sources import read_adjacency
    out = os.path.join(tmp_out, "export")
    jobs.run_export_adjacency(spark, table_path(sf001, "friend_events"), out)
    back = read_adjacency(read_text_lines(spark, out))
    pairs = fe.friend_pairs(load_table(spark, sf001, "friend_events"))
    lists = {r.user_id: list(r.friends) for r in back.collect()}
    want = {}
    for r in pairs.collect():
        want.setdefault(r.user_a, []).append(r.user_b)
        want.setdefault(r.user_b, []).append(r.user_a)
    assert lists == {k: sorted(v) for k, v in want.items()}


def test_text_line_ids_follow_file_order_across_files(spark, tmp_out):
    src = os.path.join(tmp_out, "multi")
    os.makedirs(src)
    for name, rows in [("friends-00001.txt", ["c", "d"]), ("friends-00000.txt", ["a", "b"]), ("friends-00002.txt", ["e"])]:
        with open(os.path.join(src, name), "w") as f:
            f.write("\n".join(rows) + "\n")
    got = [(r.file_name, r.line) for r in read_text_lines(spark, src).orderBy("line_id").collect()]
    assert got == [("friends-00000.txt", "a"), ("friends-00000.txt", "b"), ("friends-00001.txt", "c"),
                   ("friends-00001.txt", "d"), ("friends-00002.txt", "e")]
