"""Stream jobs run to completion over a folder of input tables.

Each function starts its Structured Streaming query with an
``availableNow`` trigger over the table, waits for it to drain, and
returns the table it maintains. Outputs, logs and checkpoints live in a
fresh folder under the session's shared checkpoint root, so a run can be
resumed by restarting the same query on the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlegraph import sources as src
from circlegraph.operators.neighbourhood import friend_suggestions
from circlegraph.operators.suggestions import with_outcomes
from circlegraph.session import scratch_path
from circlegraph.streaming import friend_stream as fs
from circlegraph.streaming.mutual_counts import mutual_counts_stream, read_mutual_counts


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def clean_friend_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the change feed into a validated, de-duplicated event table."""
    root = scratch_path(spark, "clean_friend_events")
    _await(fs.clean_friend_events_stream(spark, src.table_path(base_dir, "friend_events"),
                                         root + "/clean", root + "/quarantine", root + "/checkpoints"))
    return fs.read_clean_events(spark, root + "/clean")


def _state(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    root = scratch_path(spark, name)
    _await(fs.friendship_state_stream(spark, src.table_path(base_dir, "friend_events"), root + "/state",
                                      root + "/log", root + "/quarantine", root + "/checkpoints"))
    return fs.read_friendship_state(spark, root + "/state")


def friendship_state_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friendships table (friends and pending pairs) maintained from the stream."""
    return _state(spark, base_dir, "friendship_state")


def follower_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Followers and friends per account, counted as the stream changes the friendships table."""
    root = scratch_path(spark, "follower_counts")
    _await(fs.friendship_state_stream(
        spark, src.table_path(base_dir, "friend_events"), root + "/state", root + "/log", root + "/quarantine",
        root + "/checkpoints", counts_dir=root + "/counts"))
    return fs.read_follower_counts(spark, root + "/counts")


def suggestion_candidates_from_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend suggestions from the stream-maintained friendships, with what came of them when shown before."""
    friends = _state(spark, base_dir, "suggestion_friendships").where(F.col("status") == "friends")
    table = with_outcomes(friend_suggestions(friends.select("user_a", "user_b")), src.load_table(spark, base_dir, "suggestion_outcomes"))
    path = scratch_path(spark, "suggestions")
    src.write_table(table, path)
    return spark.read.parquet(path)


def _mutual_counts(spark: SparkSession, base_dir: str, when: str) -> DataFrame:
    root = scratch_path(spark, "mutual_counts")
    _await(mutual_counts_stream(spark, src.table_path(base_dir, "friend_events"), root + "/counts", root + "/log",
                                root + "/checkpoints", when))
    return read_mutual_counts(spark, root + "/counts")


def stream_mutual_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual-friend count of every current friend pair, corrected as the stream changes friendships."""
    return _mutual_counts(spark, base_dir, "now").select("user_a", "user_b", "n_mutual")


def friend_event_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly add/remove counts maintained from the stream, late events included."""
    root = scratch_path(spark, "hourly_counts")
    _await(fs.hourly_counts_stream(spark, src.table_path(base_dir, "friend_events"), root + "/hourly",
                                   root + "/checkpoints"))
    return fs.read_hourly_counts(spark, root + "/hourly")


def new_friend_mutual_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification rows for new friendships, corrected when late events change them."""
    return _mutual_counts(spark, base_dir, "start")


def common_friends_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to mutual-friend requests streamed against the adjacency snapshot."""
    root = scratch_path(spark, "request_answers")
    adj = src.adjacency_table(spark, base_dir)
    _await(fs.common_friends_request_stream(spark, src.table_path(base_dir, "pair_requests"), adj,
                                            root + "/answers", root + "/quarantine", root + "/checkpoints"))
    return fs.read_request_answers(spark, root + "/answers")
