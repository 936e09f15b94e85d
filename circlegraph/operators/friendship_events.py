"""Friendship state rebuilt from the change stream.

Model: each unordered pair {a, b} has two flags. An ``add`` by x toward y
sets x's flag; a ``remove`` by either side clears both. Status is
``friends`` with both flags set, ``pending`` with one, none otherwise.
Events apply in (event_time, event_id) order, never arrival order, so
late and re-delivered rows give the same answer.

The final state needs no sequential scan. After a pair's last remove R,
x's flag is set exactly when x added after R; the pair turned pending at
the first add after R and friends at the first add of the *other* side
after R. So the state is two algebraic aggregations per pair (the last
remove, then the first add of each side after it), which combine map-side
and survive any number of events per pair. Day-by-day history, which does
need every status change, uses one window per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.operators.graph import both_directions, per_user
from circlegraph.operators.neighbourhood import top_k_per_group
from circlegraph.session import cut_lineage

ACTIONS = ("add", "remove")


def _norm_action() -> F.Column:
    return F.lower(F.trim(F.col("action")))


def _invalid_reason() -> F.Column:
    act = _norm_action()
    return (
        F.when(F.col("friend_id").isNull(), F.lit("friend_id is null"))
        .when(F.col("friend_id") == F.col("user_id"), F.lit("user acts on itself"))
        .when(F.col("action").isNull(), F.lit("action is null"))
        .when(~act.isin(*ACTIONS), F.concat(F.lit("unknown action: '"), F.col("action"), F.lit("'")))
    )


def event_quarantine(events: DataFrame) -> DataFrame:
    """Invalid rows with a ``reason`` column (repeated deliveries included as delivered)."""
    return events.withColumn("reason", _invalid_reason()).where(F.col("reason").isNotNull())


def valid_events(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid rows with ``action`` normalised to ``add``/``remove``, one per ``event_id``.

    Repeated deliveries are whole-row copies, so keeping any copy is exact.
    """
    v = events.where(_invalid_reason().isNull()).withColumn("action", _norm_action())
    return v.dropDuplicates(["event_id"]) if dedupe else v


def _pair_events(ev: DataFrame) -> DataFrame:
    return ev.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        F.col("user_id").alias("actor"),
        "action", "event_time", "event_id",
        F.struct("event_time", "event_id").alias("k"),
    )


def pair_states(ev: DataFrame) -> DataFrame:
    """Final state of every pair with a flag set.

    Columns ``user_a, user_b, status, requested_by, since, flag_a, flag_b``
    where ``flag_a`` means user_a's flag toward user_b is set. ``ev`` is the
    output of :func:`valid_events`.
    """
    pe = _pair_events(ev)
    last_rm = pe.groupBy("user_a", "user_b").agg(
        F.max(F.when(F.col("action") == "remove", F.col("k"))).alias("r")
    )
    adds = pe.where(F.col("action") == "add").join(last_rm, ["user_a", "user_b"])
    adds = adds.where(F.col("r").isNull() | (F.col("k") > F.col("r")))
    firsts = adds.groupBy("user_a", "user_b").agg(
        F.min(F.when(F.col("actor") == F.col("user_a"), F.col("k"))).alias("fa"),
        F.min(F.when(F.col("actor") == F.col("user_b"), F.col("k"))).alias("fb"),
    )
    both = F.col("fa").isNotNull() & F.col("fb").isNotNull()
    status = F.when(both, F.lit("friends")).otherwise(F.lit("pending"))
    # Friends since the later of the two first adds; pending since the only one.
    later = F.when(F.col("fa") > F.col("fb"), F.col("fa.event_time")).otherwise(F.col("fb.event_time"))
    since = F.when(both, later).otherwise(F.coalesce(F.col("fa.event_time"), F.col("fb.event_time")))
    requested_by = F.when(~both, F.when(F.col("fa").isNotNull(), F.col("user_a")).otherwise(F.col("user_b")))
    return firsts.select(
        "user_a", "user_b", status.alias("status"), requested_by.alias("requested_by"),
        since.alias("since"),
        F.col("fa").isNotNull().alias("flag_a"), F.col("fb").isNotNull().alias("flag_b"),
    )


def friendship_state(events: DataFrame) -> DataFrame:
    """Current friends and pending requests: ``user_a, user_b, status, requested_by, since``."""
    return pair_states(valid_events(events)).select("user_a", "user_b", "status", "requested_by", "since")


def friend_pairs(events: DataFrame) -> DataFrame:
    """Pairs whose final status is ``friends``: ``user_a, user_b, since``."""
    return pair_states(valid_events(events)).where(F.col("status") == "friends").select(
        "user_a", "user_b", "since"
    )


def friendships_as_of(events: DataFrame, instant: str) -> DataFrame:
    """Friend pairs standing at ``instant`` (events with event_time before it only)."""
    ev = valid_events(events).where(F.col("event_time") < F.to_timestamp(F.lit(instant)))
    return pair_states(ev).where(F.col("status") == "friends").select("user_a", "user_b", "since")


def pending_request_counts(events: DataFrame) -> DataFrame:
    """Per user: pending requests sent and received, and the oldest received one."""
    p = pair_states(valid_events(events)).where(F.col("status") == "pending")
    other = F.when(F.col("requested_by") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a"))
    rows = p.select(F.col("requested_by").alias("user_id"), F.lit(1).alias("s"), F.lit(0).alias("r"),
                    F.lit(None).cast(p.schema["since"].dataType).alias("t")).unionByName(
        p.select(other.alias("user_id"), F.lit(0).alias("s"), F.lit(1).alias("r"), F.col("since").alias("t"))
    )
    return rows.groupBy("user_id").agg(
        F.sum("s").cast("bigint").alias("n_sent"),
        F.sum("r").cast("bigint").alias("n_received"),
        F.min("t").alias("oldest_received_at"),
    )


def follower_counts(events: DataFrame) -> DataFrame:
    """Per account: users whose flag toward it is set, and how many of those are friends."""
    p = pair_states(valid_events(events))
    fr = (F.col("status") == "friends").cast("int")
    rows = p.where("flag_a").select(F.col("user_b").alias("user_id"), fr.alias("f")).unionByName(
        p.where("flag_b").select(F.col("user_a").alias("user_id"), fr.alias("f"))
    )
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_followers"), F.sum("f").cast("bigint").alias("n_friends")
    )


def status_changes(ev: DataFrame) -> DataFrame:
    """Every event with the pair's status before and after it.

    One window per pair ordered by (event_time, event_id); the flags come
    from running maxima of the last remove and last add of each side.
    Columns ``user_a, user_b, event_id, event_time, k, prev_status, status``.
    """
    pe = _pair_events(ev)
    w = Window.partitionBy("user_a", "user_b").orderBy("event_time", "event_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = F.row_number().over(w)
    pe = pe.withColumn("_seq", seq)
    last_rm = F.max(F.when(F.col("action") == "remove", F.col("_seq"))).over(run)
    last_a = F.max(F.when((F.col("action") == "add") & (F.col("actor") == F.col("user_a")), F.col("_seq"))).over(run)
    last_b = F.max(F.when((F.col("action") == "add") & (F.col("actor") == F.col("user_b")), F.col("_seq"))).over(run)
    pe = pe.select("*", F.coalesce(last_rm, F.lit(0)).alias("_r"), F.coalesce(last_a, F.lit(0)).alias("_a"),
                   F.coalesce(last_b, F.lit(0)).alias("_b"))
    fa = F.col("_a") > F.col("_r")
    fb = F.col("_b") > F.col("_r")
    status = F.when(fa & fb, F.lit("friends")).when(fa | fb, F.lit("pending")).otherwise(F.lit("none"))
    pe = pe.withColumn("status", status)
    return pe.withColumn("prev_status", F.lag("status", 1, "none").over(w)).select(
        "user_a", "user_b", "actor", "action", "event_id", "event_time", "k", "prev_status", "status"
    )


def daily_friendship_totals(events: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last event day: standing pairs, gains and losses."""
    ch = status_changes(valid_events(events))
    day = F.to_date("event_time")
    gained = ((F.col("status") == "friends") & (F.col("prev_status") != "friends")).cast("long")
    lost = ((F.col("prev_status") == "friends") & (F.col("status") != "friends")).cast("long")
    per_day = ch.groupBy(day.alias("day")).agg(F.sum(gained).alias("n_gained"), F.sum(lost).alias("n_lost"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    full = days.join(per_day, "day", "left").select(
        "day", F.coalesce("n_gained", F.lit(0)).alias("n_gained"), F.coalesce("n_lost", F.lit(0)).alias("n_lost")
    )
    # One row per calendar day, so this single-partition running sum is over a few thousand rows.
    cum = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select(
        "day",
        F.sum(F.col("n_gained") - F.col("n_lost")).over(cum).cast("bigint").alias("n_friend_pairs"),
        F.col("n_gained").cast("bigint").alias("n_gained"),
        F.col("n_lost").cast("bigint").alias("n_lost"),
    )


def friendship_intervals(ev: DataFrame) -> DataFrame:
    """Periods during which a pair stood as friends: ``user_a, user_b, start_k, end_k``.

    ``start_k``/``end_k`` are (event_time, event_id) keys of the events that
    made and ended the friendship; ``end_k`` is null while it stands.
    """
    return intervals_from_changes(status_changes(ev))


def intervals_from_changes(changes: DataFrame) -> DataFrame:
    """:func:`friendship_intervals` from the rows of :func:`status_changes`."""
    t = changes.where((F.col("status") == "friends") != (F.col("prev_status") == "friends"))
    w = Window.partitionBy("user_a", "user_b").orderBy("k")
    t = t.withColumn("_next", F.lead("k").over(w))
    return t.where(F.col("status") == "friends").select(
        "user_a", "user_b", "event_id", F.col("k.event_time").alias("event_time"),
        F.col("k").alias("start_k"), F.col("_next").alias("end_k")
    )


def circles(intervals: DataFrame, *others: str) -> DataFrame:
    """Every friendship from both sides: ``x, w, start_k, end_k`` and any other columns named."""
    return both_directions(intervals, "x", "w", "start_k", "end_k", *others)


def from_smaller_circle(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """``pairs`` with their ends as ``s``, who has fewer friendships in ``sides``, and ``o``, the other one.

    Expanding only the friendships of ``s`` and looking each up with ``o``
    costs no more for a celebrity than the ordinary user's circle.
    """
    load = per_user(sides.groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    m = pairs.join(load.select(F.col("x").alias("user_a"), F.col("n").alias("na")), "user_a", "left") \
             .join(load.select(F.col("x").alias("user_b"), F.col("n").alias("nb")), "user_b", "left")
    a_small = F.coalesce("na", F.lit(0)) <= F.coalesce("nb", F.lit(0))
    return m.select(*(c for c in pairs.columns if c not in ("user_a", "user_b")),
                    F.when(a_small, F.col("user_a")).otherwise(F.col("user_b")).alias("s"),
                    F.when(a_small, F.col("user_b")).otherwise(F.col("user_a")).alias("o"))


def stands_at(k: F.Column, start_k: F.Column, end_k: F.Column) -> F.Column:
    """Whether a friendship was made before the event key ``k`` and not ended before it."""
    return (start_k < k) & (end_k.isNull() | (end_k > k))


def common_friends_at(asked: DataFrame, sides: DataFrame) -> DataFrame:
    """Users who were friends with both ends of a pair at an instant: distinct ``key, w``.

    ``asked`` holds ``key, user_a, user_b`` and ``ek``, an (event_time,
    event_id) key: friendships made before it and not ended before it count.
    ``sides`` holds the :func:`circles` of at least all users asked for.
    """
    live = stands_at(F.col("ek"), F.col("start_k"), F.col("end_k"))
    m = from_smaller_circle(asked.select("key", "user_a", "user_b", "ek"), sides)
    first = m.join(sides.withColumnRenamed("x", "s"), "s").where(live).select("key", "ek", "o", "w")
    return first.join(sides.withColumnRenamed("x", "o"), ["o", "w"]).where(live).select("key", "w").distinct()


def new_friend_mutual_counts(events: DataFrame) -> DataFrame:
    """For each event that makes a pair friends, how many mutual friends they had just before."""
    iv = friendship_intervals(valid_events(events))
    made = iv.select("event_id", "user_a", "user_b", F.col("event_time").alias("became_friends_at"),
                     F.col("start_k").alias("ek"))
    common = common_friends_at(made.withColumnRenamed("event_id", "key"), circles(iv))
    counts = common.groupBy(F.col("key").alias("event_id")).agg(F.count(F.lit(1)).alias("n_mutual"))
    return made.join(counts, "event_id", "left").select(
        "event_id", "user_a", "user_b", "became_friends_at",
        F.coalesce("n_mutual", F.lit(0)).cast("bigint").alias("n_mutual"),
    )


def answers_as_submitted(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mutual friends of requested pairs as the friendships stood when the request came in.

    ``pairs`` holds ``request_id, user_a, user_b, submitted_at``. A pair that
    was not friends at that instant gives no row; one without mutual friends
    keeps its row with an empty list. Returns ``request_id, user_a, user_b,
    submitted_at, n_mutual, mutual``.
    """
    iv = friendship_intervals(valid_events(events))
    # Smaller than the key of any event at that instant: only earlier events count.
    instant = F.struct(F.col("submitted_at").cast(events.schema["event_time"].dataType).alias("event_time"),
                       F.lit(-(1 << 63)).cast("bigint").alias("event_id"))
    asked = pairs.select("request_id", "user_a", "user_b", "submitted_at", instant.alias("ek")).distinct()
    live = (F.col("start_k") < F.col("ek")) & (F.col("end_k").isNull() | (F.col("end_k") > F.col("ek")))
    friends = asked.join(iv.select("user_a", "user_b", "start_k", "end_k"), ["user_a", "user_b"]).where(live).select(
        F.struct("request_id", "user_a", "user_b", "submitted_at").alias("key"), "user_a", "user_b", "ek")
    mutual = common_friends_at(friends, circles(iv)).groupBy("key").agg(F.array_sort(F.collect_list("w")).alias("mutual"))
    return friends.select("key").join(mutual, "key", "left").select(
        "key.*",
        F.coalesce(F.size("mutual"), F.lit(0)).cast("bigint").alias("n_mutual"),
        F.coalesce("mutual", F.array().cast("array<bigint>")).alias("mutual"),
    )


def friendship_retention(events: DataFrame) -> DataFrame:
    """How many friendships of each month still stand after each further month.

    ``cohort_month, months_after, n_formed, n_standing, retention`` up to the
    month of the latest event. Friendships are counted by the month they
    began and the number of months they lasted; only those counts are
    spread over the months.
    """
    ev = valid_events(events)
    month = lambda t: F.year(t) * 12 + F.month(t)
    lasted = friendship_intervals(ev).groupBy(
        F.trunc("start_k.event_time", "month").alias("cohort_month"),
        (month(F.col("end_k.event_time")) - month(F.col("start_k.event_time"))).alias("months_after"),
    ).agg(F.count(F.lit(1)).alias("n"))
    last = ev.agg(F.max("event_time")).scalar()
    grid = lasted.groupBy("cohort_month").agg(F.sum("n").alias("n_formed")).select(
        "cohort_month", "n_formed",
        F.explode(F.sequence(F.lit(0), month(last) - month(F.col("cohort_month")))).alias("months_after"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_after")
    standing = F.col("n_formed") - F.sum(F.coalesce("n", F.lit(0))).over(so_far)
    return grid.join(lasted, ["cohort_month", "months_after"], "left").select(
        "cohort_month", "months_after", "n_formed", standing.alias("n_standing"),
        (standing / F.col("n_formed")).alias("retention"))


def hub_load_daily(events: DataFrame, listings: DataFrame, n_hubs: int = 5) -> DataFrame:
    """Per day, the share of events and of listed friendships that touch its busiest accounts.

    ``listings`` holds ``user_id, friend_id`` for every list element. Returns
    ``day, hub_ids, n_events, n_hub_events, event_share, n_hub_edges,
    edge_share``. A listing touches at most two accounts, so those touching
    any hub of a day are the sum over its hubs less the ones between two of
    them. Listings are counted once, not once for each day.
    """
    ev = valid_events(events).select(F.to_date("event_time").alias("day"), "user_id", "friend_id")
    touched = ev.select("day", F.explode(F.array("user_id", "friend_id")).alias("hub")).groupBy("day", "hub").agg(
        F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(touched, "day", [F.desc("n"), F.asc("hub")], n_hubs, "hub")
    hubs = cut_lineage(top.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("rank", "hub"))).alias("_top")).select(
        "day", F.col("_top.hub").alias("hub_ids")))  # one short row for each calendar day, which bounds the broadcasts below
    busy = F.array_contains("hub_ids", F.col("user_id")) | F.array_contains("hub_ids", F.col("friend_id"))
    per_day = ev.join(F.broadcast(hubs), "day").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(busy, 1)).alias("n_hub_events"))

    known = F.broadcast(hubs.select(F.explode("hub_ids").alias("hub")).distinct())
    ends = F.array_distinct(F.array("user_id", "friend_id"))
    single = listings.select(F.explode(ends).alias("hub")).join(known, "hub", "left_semi").groupBy("hub").agg(
        F.count(F.lit(1)).alias("n"))
    double = (
        listings.where(F.col("user_id") != F.col("friend_id"))
        .join(known.withColumnRenamed("hub", "user_id"), "user_id", "left_semi")
        .join(known.withColumnRenamed("hub", "friend_id"), "friend_id", "left_semi")
        .groupBy(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    of_day = hubs.select("day", F.explode("hub_ids").alias("a"), "hub_ids")
    both = of_day.select("day", "a", F.explode("hub_ids").alias("b")).where("a < b").join(double, ["a", "b"]).select(
        "day", (-F.col("n")).alias("n"))
    edges = of_day.select("day", F.col("a").alias("hub")).join(single, "hub").select("day", "n").unionByName(both).groupBy(
        "day").agg(F.sum("n").alias("n_hub_edges"))
    total = listings.agg(F.count(F.lit(1))).scalar()
    n_edges = F.coalesce("n_hub_edges", F.lit(0))
    return hubs.join(per_day, "day").join(edges, "day", "left").select(
        "day", "hub_ids", "n_events", "n_hub_events", (F.col("n_hub_events") / F.col("n_events")).alias("event_share"),
        n_edges.alias("n_hub_edges"), F.try_divide(n_edges, total).alias("edge_share"))


def feed_health(events: DataFrame, share: int = 99) -> DataFrame:
    """Per day of arrival and source: volume, bad and early events, and how long late ones take.

    ``day, source, n_rows, n_events, n_invalid, n_early, wait_99_seconds``,
    the last being the whole seconds within which ``share`` per cent of the
    events arrive. Every source has a row for every day of the feed, so gaps
    show. Waits are counted by whole seconds before they are ranked.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingest_time"))
    rows = events.select("event_id", "source", F.to_date("ingest_time").alias("day"), _invalid_reason().isNotNull().cast("int").alias("bad"),
                         (delay < 0).cast("int").alias("early"), F.greatest(F.ceil(delay / 1_000_000), F.lit(0)).alias("wait"))
    once = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    waits = once.groupBy("day", "source", "wait").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_events"), F.sum("bad").alias("n_invalid"), F.sum("early").alias("n_early"))
    group = Window.partitionBy("day", "source")
    so_far = F.sum("n_events").over(group.orderBy("wait"))
    enough = so_far * 100 >= F.sum("n_events").over(group) * share
    sums = ("n_rows", "n_events", "n_invalid", "n_early")
    daily = waits.withColumn("enough", enough).groupBy("day", "source").agg(
        *(F.sum(c).alias(c) for c in sums), F.min(F.when(F.col("enough"), F.col("wait"))).alias("wait_99_seconds"))
    span = events.agg(F.to_date(F.min("ingest_time")).alias("lo"), F.to_date(F.max("ingest_time")).alias("hi"))
    days = F.sequence(span.select("lo").scalar(), span.select("hi").scalar(), F.expr("interval 1 day"))
    grid = events.select("source").distinct().select(F.col("source").alias("s"), F.explode(days).alias("d"))
    return grid.join(daily, (F.col("d") == F.col("day")) & F.col("s").eqNullSafe(F.col("source")), "left").select(
        F.col("d").alias("day"), F.col("s").alias("source"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in sums), "wait_99_seconds")


def reciprocation_latency(events: DataFrame) -> DataFrame:
    """Per pair: the first add, the other side's first later add, and the delay."""
    adds = _pair_events(valid_events(events)).where(F.col("action") == "add")
    req = adds.groupBy("user_a", "user_b").agg(F.min(F.struct("k", "actor")).alias("q"))
    j = adds.join(req, ["user_a", "user_b"]).where(
        (F.col("actor") != F.col("q.actor")) & (F.col("k") > F.col("q.k"))
    )
    acc = j.groupBy("user_a", "user_b").agg(
        F.min("k").alias("acc"), F.first("q").alias("q")
    )
    req_t = F.col("q.k.event_time")
    acc_t = F.col("acc.event_time")
    secs = F.timestamp_diff("SECOND", req_t, acc_t)
    return acc.select(
        "user_a", "user_b", F.col("q.actor").alias("requester_id"),
        req_t.alias("requested_at"), acc_t.alias("accepted_at"),
        F.greatest(secs, F.lit(0)).cast("bigint").alias("latency_seconds"),
    )


def friendship_churn_monthly(events: DataFrame) -> DataFrame:
    """Per calendar month: adds, removes and distinct acting users."""
    ev = valid_events(events)
    return ev.groupBy(F.trunc("event_time", "month").alias("month_start")).agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("n_adds"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("n_removes"),
        F.count_distinct("user_id").alias("n_active_users"),
    )


def friend_event_counts_hourly(events: DataFrame) -> DataFrame:
    """Per UTC hour and action: events and distinct acting users."""
    ev = valid_events(events)
    return ev.groupBy(F.window("event_time", "1 hour")["start"].alias("window_start"), "action").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )


def heavy_hubs(events: DataFrame, min_share: float = 0.0075, tracked: int = 20_000) -> DataFrame:
    """Accounts receiving at least ``min_share`` of all valid events.

    One pass counts the events and keeps a sketch of the most frequent
    accounts. Sketches of different tasks merge, and each holds at most
    ``tracked`` accounts, however many there are. Counts are off by at most
    about ``4 / tracked`` of all events.
    """
    top = F.call_function("approx_top_k", F.col("friend_id"), F.lit(int(1 / min_share) + 1), F.lit(tracked))
    found = valid_events(events).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top")).select(
        F.col("item").alias("friend_id"), F.col("count").alias("n_events_est"), (F.col("count") / F.col("total")).alias("share_est")
    ).where(F.col("share_est") >= min_share)


def adjacency_lines_from_pairs(pairs: DataFrame) -> DataFrame:
    """Adjacency text lines for a set of friend pairs: ``user_id, line``."""
    both = pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("f")).unionByName(
        pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("f"))
    )
    lists = both.groupBy("user_id").agg(F.array_sort(F.collect_list("f")).alias("fs"))
    return lists.select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                 F.array_join(F.transform("fs", lambda x: x.cast("string")), ",")).alias("line"),
    )
