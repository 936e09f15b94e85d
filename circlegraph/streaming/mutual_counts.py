"""Mutual-friend counts kept current by the friendship change stream.

Every friendship has one row, named by the event that made it. A batch finds
the friendships that its events make, end or withdraw, then the friendships
whose count those can change: the other two sides of every triangle on a
changed one. Only these are counted again.

Nothing stored is rewritten. Each batch adds the rows it changed under its
own number, and the newest version of a row counts. A batch that runs again
after a failure sees only what earlier batches wrote, so it adds equal rows,
and the table does not depend on the order in which events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlegraph.functions.pairs import ordered_pair
from circlegraph.operators import friendship_events as fe
from circlegraph.session import cut_lineage
from circlegraph.sources.tables import path_exists
from circlegraph.streaming.friend_stream import _run, _stream

FRIENDSHIP = ("event_id", "user_a", "user_b", "start_k", "end_k")


def _moment(when: str, start_k: F.Column, end_k: F.Column) -> F.Column:
    """The event key at which a friendship's mutual friends count: its start, or while it stands one after all events."""
    if when == "start":
        return start_k
    after_all = F.struct((start_k["event_time"] + F.expr("interval 5000 years")).alias("event_time"), start_k["event_id"].alias("event_id"))
    return F.when(end_k.isNull(), after_all)


def _newest(versions: DataFrame, *key: str) -> DataFrame:
    """The newest version of each row, without withdrawn ones."""
    rest = [c for c in versions.columns if c not in (*key, "batch_id")]
    newest = versions.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("v"))
    return newest.select(*key, "v.*").where(~F.col("withdrawn")).drop("withdrawn")


def _circles_of(users: DataFrame, versions: DataFrame) -> DataFrame:
    """The stored friendships of ``users`` (column ``x``), from their side; only their rows are shuffled."""
    sides = fe.circles(versions, "event_id", "withdrawn", "batch_id").join(users, "x", "left_semi")
    return _newest(sides, "x", "event_id")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("user_a", "user_b")).alias("x")).distinct()


def touched_friendships(changed: DataFrame, sides: DataFrame, when: str) -> DataFrame:
    """Friendships whose mutual friends may differ because those in ``changed`` were made, ended or withdrawn.

    If x and w are a changed pair and y is a friend of both, the friendships
    {x, y} and {w, y} gain or lose a mutual friend, provided that the other
    two stood at the moment that counts. ``sides`` holds the circles of all
    users in ``changed``.
    """
    side = F.struct("event_id", "start_k", "end_k")
    c = fe.from_smaller_circle(changed.select("user_a", "user_b", F.struct("start_k", "end_k").alias("c")), sides)
    third = c.join(sides.select(F.col("x").alias("s"), F.col("w").alias("y"), side.alias("p")), "s").join(
        sides.select(F.col("x").alias("o"), F.col("w").alias("y"), side.alias("q")), ["o", "y"])

    def touched(mine: str, other: str, end: str) -> F.Column:
        at = _moment(when, F.col(f"{mine}.start_k"), F.col(f"{mine}.end_k"))
        stood = [fe.stands_at(at, F.col(f"{i}.start_k"), F.col(f"{i}.end_k")) for i in ("c", other)]
        row = F.struct(F.col(f"{mine}.event_id").alias("event_id"), *ordered_pair(end, "y"),
                       F.col(f"{mine}.start_k").alias("start_k"), F.col(f"{mine}.end_k").alias("end_k"))
        return F.when(stood[0] & stood[1], row)

    rows = third.select(F.explode(F.array(touched("p", "q", "s"), touched("q", "p", "o"))).alias("r"))
    return rows.where("r is not null").select("r.*").dropDuplicates(["event_id"])


def mutual_counts_stream(spark: SparkSession, events_path: str, counts_dir: str, log_dir: str, checkpoint_dir: str,
                         when: str, available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the number of mutual friends of every friendship, read by :func:`read_mutual_counts`.

    ``when`` is ``"start"`` for the mutual friends two users had just before
    they became friends, or ``"now"`` for those they have at present; ended
    friendships then have no count.
    """
    if when not in ("start", "now"):
        raise ValueError(f"when must be 'start' or 'now', not {when!r}")
    src = _stream(spark, events_path, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fe.valid_events(batch).write.mode("append").parquet(f"{log_dir}/batch_id={batch_id}")
        pair = ordered_pair("user_id", "friend_id")
        log = session.read.parquet(log_dir).where(F.col("batch_id") <= batch_id).select("*", *pair)
        pairs = log.where(F.col("batch_id") == batch_id).select("user_a", "user_b").distinct()
        history = log.join(pairs, ["user_a", "user_b"], "left_semi").drop("user_a", "user_b", "batch_id")
        made = fe.friendship_intervals(fe.valid_events(history)).select(*FRIENDSHIP)

        first = not path_exists(session, counts_dir) or batch_id == 0
        if first:
            new, gone = cut_lineage(made), made.limit(0)
            asked, sides = new, fe.circles(new)
        else:
            stored = session.read.parquet(counts_dir).where(F.col("batch_id") < batch_id)
            known = _newest(stored.join(pairs, ["user_a", "user_b"], "left_semi"), "event_id")
            value = F.struct(*FRIENDSHIP[1:])
            diff = cut_lineage(known.select("event_id", value.alias("old")).join(
                made.select("event_id", value.alias("new")), "event_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))))
            old = diff.where("old is not null").select("event_id", "old.*")
            new = diff.where("new is not null").select("event_id", "new.*")
            gone = diff.where("new is null").select("event_id", "old.*")

            columns = ("x", "w", "event_id", "start_k", "end_k")
            around = _circles_of(_ends(old.unionByName(new)), stored).select(*columns).unionByName(
                fe.circles(new, "event_id").select(*columns))
            touched = touched_friendships(old.unionByName(new), around, when)
            asked = cut_lineage(new.unionByName(touched.join(diff, "event_id", "left_anti")))
            sides = _circles_of(_ends(asked), stored).join(diff, "event_id", "left_anti").select(*columns).unionByName(
                fe.circles(new, "event_id").select(*columns))

        at = _moment(when, F.col("start_k"), F.col("end_k"))
        counts = fe.common_friends_at(asked.select(F.col("event_id").alias("key"), "user_a", "user_b", at.alias("ek")), sides)
        counts = counts.groupBy(F.col("key").alias("event_id")).agg(F.count(F.lit(1)).alias("n"))
        n_mutual = F.when(at.isNotNull(), F.coalesce("n", F.lit(0)).cast("bigint"))
        rows = asked.join(counts, "event_id", "left").select(*FRIENDSHIP, n_mutual.alias("n_mutual"), F.lit(False).alias("withdrawn"))
        withdrawn = gone.select(*FRIENDSHIP, F.lit(None).cast("bigint").alias("n_mutual"), F.lit(True).alias("withdrawn"))
        rows.unionByName(withdrawn).write.mode("append").parquet(f"{counts_dir}/batch_id={batch_id}")

    return _run(src.writeStream.foreachBatch(apply), checkpoint_dir + "/mutual_counts", available_now)


def read_mutual_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``event_id, user_a, user_b, became_friends_at, n_mutual`` of every friendship that has a count."""
    return _newest(spark.read.parquet(counts_dir), "event_id").where("n_mutual is not null").select(
        "event_id", "user_a", "user_b", F.col("start_k.event_time").alias("became_friends_at"), "n_mutual")
