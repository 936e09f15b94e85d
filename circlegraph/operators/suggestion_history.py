"""Friend suggestions beside the friendships of their time.

Past states of the graph come from the change stream: a pair's status at an
instant is that after its last earlier event, and numbers of friends are
running totals of friendships made and ended. A running total is taken
within each day and added to the totals of the days before, so that no
user's whole history has to be put in order by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.functions.pairs import ordered_pair
from circlegraph.operators import friendship_events as fe
from circlegraph.session import cut_lineage


def _before(instant: str) -> F.Column:
    """The event key that is smaller than that of any event at the instant."""
    return F.struct(F.col(instant).alias("event_time"), F.lit(-(1 << 63)).cast("bigint").alias("event_id"))


def total_before(asked: DataFrame, changes: DataFrame) -> DataFrame:
    """``key, n``: the sum of a user's changes before an instant.

    ``asked`` holds ``key, x`` and the event key ``k``; ``changes`` holds
    ``x``, ``k`` and the signed ``n``.
    """
    none = F.lit(None).cast(asked.schema["key"].dataType)
    rows = changes.select("x", "k", F.col("n").cast("bigint").alias("n"), none.alias("key")).unionByName(
        asked.select("x", "k", F.lit(0).cast("bigint").alias("n"), "key")).withColumn("day", F.to_date("k.event_time"))
    days = rows.groupBy("x", "day").agg(F.sum("n").alias("n_day"))
    earlier = days.select("x", "day", F.coalesce(F.sum("n_day").over(
        Window.partitionBy("x").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_earlier"))
    today = F.sum("n").over(Window.partitionBy("x", "day").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("n_today", today).where("key is not null").join(earlier, ["x", "day"]).select(
        "key", (F.col("n_today") + F.col("n_earlier")).alias("n"))


def suggestion_training_table(outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Every answered suggestion with the graph as it was when the suggestion was shown.

    ``suggestion_id, user_id, candidate_id, shown_at, accepted, status,
    n_common, n_user_friends, n_candidate_friends, n_shown_before``. Only
    what happened before ``shown_at`` counts, so no feature knows the outcome.
    """
    shown = outcomes.dropDuplicates(["suggestion_id"])
    asked = cut_lineage(shown.where("accepted is not null and user_id != candidate_id").select(
        "suggestion_id", "user_id", "candidate_id", "shown_at", "accepted",
        *ordered_pair("user_id", "candidate_id"), _before("shown_at").alias("ek")))
    changes = cut_lineage(fe.status_changes(fe.valid_events(events)).select(
        "user_a", "user_b", "actor", "event_id", "k", "prev_status", "status"))

    # Only an add leaves a pair pending, and it comes from the user whose request is open.
    last = asked.select("suggestion_id", "user_a", "user_b", "ek").join(changes, ["user_a", "user_b"]).where("k < ek").groupBy(
        "suggestion_id").agg(F.max_by(F.struct("status", "actor"), "k").alias("last"))
    status = F.when(F.col("last.status") != "pending", F.col("last.status")).when(
        F.col("last.actor") == F.col("user_id"), "sent").when(F.col("last").isNotNull(), "received").otherwise("none")

    sides = cut_lineage(fe.circles(fe.intervals_from_changes(changes)))
    common = fe.common_friends_at(asked.select(F.col("suggestion_id").alias("key"), "user_a", "user_b", "ek"), sides)
    common = common.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    steps = sides.select("x", F.col("start_k").alias("k"), F.lit(1).alias("n")).unionByName(
        sides.where("end_k is not null").select("x", F.col("end_k").alias("k"), F.lit(-1).alias("n")))
    views = shown.select(F.col("user_id").alias("x"), F.struct(F.col("shown_at").alias("event_time"), F.col("suggestion_id").alias("event_id")).alias("k"),
                         F.lit(1).alias("n"))

    def of(user: str) -> DataFrame:
        return asked.select(F.col("suggestion_id").alias("key"), F.col(user).alias("x"), F.col("ek").alias("k"))

    table = asked.join(last, "suggestion_id", "left").withColumn("status", status)
    for name, counts in {"n_common": common, "n_user_friends": total_before(of("user_id"), steps),
                         "n_candidate_friends": total_before(of("candidate_id"), steps),
                         "n_shown_before": total_before(of("user_id"), views)}.items():
        table = table.join(counts.select(F.col("key").alias("suggestion_id"), F.col("n").alias(name)), "suggestion_id", "left")
    counts = ("n_common", "n_user_friends", "n_candidate_friends", "n_shown_before")
    return table.select("suggestion_id", "user_id", "candidate_id", "shown_at", "accepted", "status",
                        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))


def suggested_friendships(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every new friendship with the latest suggestion that showed one user to the other before the request.

    ``event_id, user_a, user_b, requested_at, became_friends_at,
    suggestion_id, shown_to, shown_at``; the last three are null where no
    suggestion came first.
    """
    pair = Window.partitionBy("user_a", "user_b").orderBy("k")
    turns = fe.status_changes(fe.valid_events(events)).where("status != prev_status")
    # Friends were pending just before, so the change before is the request.
    made = turns.withColumn("requested_at", F.lag("event_time").over(pair)).where("status = 'friends'").select(
        "event_id", "user_a", "user_b", "requested_at", F.col("event_time").alias("became_friends_at"))
    made = cut_lineage(made)
    shown = outcomes.dropDuplicates(["suggestion_id"]).select(
        *ordered_pair("user_id", "candidate_id"), F.struct("shown_at", "suggestion_id", F.col("user_id").alias("shown_to")).alias("s"))
    credited = made.join(shown, ["user_a", "user_b"]).where(F.col("s.shown_at") < F.col("requested_at")).groupBy(
        "event_id").agg(F.max("s").alias("s"))
    return made.join(credited, "event_id", "left").select(
        "event_id", "user_a", "user_b", "requested_at", "became_friends_at", "s.suggestion_id", "s.shown_to", "s.shown_at")
