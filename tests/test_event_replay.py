"""Friendship-event and profile-change analytics against a sequential Python replay."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from circlegraph.operators import friendship_events as fe
from circlegraph.sources import load_table, profiles_table


def valid_events(base):
    rows = pq.read_table(os.path.join(base, "friend_events.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        act = (r["action"] or "").strip(" ").lower()
        if r["friend_id"] is None or r["friend_id"] == r["user_id"] or act not in ("add", "remove"):
            continue
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        out.append(dict(r, action=act))
    return sorted(out, key=lambda r: (r["event_time"], r["event_id"]))


def replay(events):
    flags = defaultdict(set)          # pair -> users whose flag is set
    status = {}
    notes = []
    friends = defaultdict(set)
    for e in events:
        a, b = sorted((e["user_id"], e["friend_id"]))
        before = status.get((a, b), "none")
        if e["action"] == "add":
            flags[(a, b)].add(e["user_id"])
        else:
            flags[(a, b)].clear()
        n = len(flags[(a, b)])
        after = "friends" if n == 2 else "pending" if n == 1 else "none"
        if after == "friends" and before != "friends":
            notes.append((e["event_id"], a, b, len(friends[a] & friends[b])))
            friends[a].add(b); friends[b].add(a)
        if before == "friends" and after != "friends":
            friends[a].discard(b); friends[b].discard(a)
        status[(a, b)] = after
    return status, notes, friends


@pytest.fixture(scope="module")
def replayed(sf001):
    return replay(valid_events(sf001))


def test_state_matches_replay(spark, sf001, replayed):
    status, _, _ = replayed
    got = {(r.user_a, r.user_b): r.status for r in fe.friendship_state(load_table(spark, sf001, "friend_events")).collect()}
    assert got == {k: v for k, v in status.items() if v != "none"}


def test_new_friend_notifications_match_replay(spark, sf001, replayed):
    _, notes, _ = replayed
    got = {tuple(r)[:3] + (r.n_mutual,) for r in fe.new_friend_mutual_counts(
        load_table(spark, sf001, "friend_events")).select("event_id", "user_a", "user_b", "n_mutual").collect()}
    assert got == set(notes)
