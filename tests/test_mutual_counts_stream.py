"""Mutual-friend counts kept by the stream against a batch count over all events."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from circlegraph.streaming.mutual_counts import mutual_counts_stream, read_mutual_counts

EVENTS = "event_id long, user_id long, friend_id long, action string, event_time timestamp_ntz, ingest_time timestamp_ntz, source string"


def _events(n, users, seed):
    """Random requests, answers and removals; user 0 takes part in a third of them."""
    rng, start = random.Random(seed), datetime.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        x, y = rng.sample(range(users), 2)
        if rng.random() < 0.33 and x and y:
            x = 0
        action = "remove" if rng.random() < 0.12 else " ADD" if rng.random() < 0.1 else "add"
        at = start + datetime.timedelta(minutes=rng.randrange(n))
        rows.append((i, x, y, action, at, at, "app"))
        if action != "remove" and rng.random() < 0.7:
            rows.append((n + i, y, x, "add", at, at, "app"))
    return rows


def _got(spark, counts, when):
    rows = read_mutual_counts(spark, counts).collect()
    return {(r.event_id, r.n_mutual) if when == "start" else (r.user_a, r.user_b, r.n_mutual) for r in rows}


def test_a_small_batch_writes_only_the_friendships_it_touches(spark, tmp_out):
    at = datetime.datetime(2025, 1, 1)
    made = lambda n, x, y, day: [(n, x, y, "add", at + datetime.timedelta(days=day), at, "app"),
                                 (n + 1, y, x, "add", at + datetime.timedelta(days=day), at, "app")]
    pairs = [(1, 2), (2, 3), *((1, w) for w in range(10, 60))]
    feed, counts = os.path.join(tmp_out, "feed"), os.path.join(tmp_out, "counts")
    run = lambda: mutual_counts_stream(spark, feed + "/*", counts, tmp_out + "/log", tmp_out + "/ck", "now").awaitTermination()
    spark.createDataFrame([r for i, p in enumerate(pairs) for r in made(10 * i, *p, 5)], EVENTS).write.parquet(feed + "/p0")
    run()
    spark.createDataFrame(made(9000, 1, 3, 1), EVENTS).write.parquet(feed + "/p1")
    run()
    written = spark.read.parquet(counts).where(F.col("batch_id") > 0).select("user_a", "user_b", "n_mutual").collect()
    assert {tuple(r) for r in written} == {(1, 2, 1), (2, 3, 1), (1, 3, 1)}


def test_only_known_moments_are_counted(spark, tmp_out):
    with pytest.raises(ValueError):
        mutual_counts_stream(spark, tmp_out, tmp_out, tmp_out, tmp_out, "later")
