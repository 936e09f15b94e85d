"""Structured Streaming jobs over the friendship change stream and pair requests.

Design:

* Sources are file streams over the table folders, so a restart resumes
  from the checkpoint's committed offsets and never reads a file twice.
* Invalid rows go to a quarantine table with a reason.
* Repeated deliveries are dropped by ``event_id`` in streaming state kept
  for a watermark on ``ingest_time`` (arrival time, which only moves
  forward), so state stays bounded while late *event* times are kept.
* Tables that late events can change retroactively (friendship state,
  hourly counts) are maintained per micro-batch by recomputing only the
  hash buckets the batch touched, from an append-only event log bucketed
  the same way, and writing them back with dynamic partition overwrite.
  Re-running a batch after a failure rewrites the same buckets with the
  same rows, so the tables are exactly-once without a transactional sink,
  and the result equals the batch result whatever the arrival order or
  micro-batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlegraph.operators import friendship_events as fe
from circlegraph.operators.mutual import mutual_friends_for_pairs
from circlegraph.sources.requests import parse_pair_requests, request_quarantine
from circlegraph.sources.tables import path_exists

DEFAULT_BUCKETS = 64


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``; a single file becomes a one-file glob.

    The file source needs a folder or a glob; ``name.parque[t]`` matches
    exactly the one file.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(_stream_path(spark, path))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _bucket(a: str = "user_a", b: str = "user_b", n: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(a), F.col(b)), F.lit(n)).cast("int")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("bucket").parquet(path))


def _replace_buckets(df: DataFrame, path: str, touched: list[int]) -> None:
    """Overwrite exactly the ``touched`` buckets; a row of nulls marks each, so that empty ones are replaced too."""
    markers = df.sparkSession.createDataFrame([(b,) for b in touched], "bucket int")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema if f.name != "bucket"]
    _overwrite_buckets(df.unionByName(markers.select("bucket", *nulls)).repartition("bucket"), path)


# ---------------------------------------------------------------- clean events


def clean_friend_events_stream(spark: SparkSession, events_path: str, clean_dir: str, quarantine_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Validate and de-duplicate the change stream into a clean event table.

    Two queries on the same source: valid rows (action normalised, one per
    ``event_id``) go to ``clean_dir``; invalid rows append to
    ``quarantine_dir`` with a reason. The clean table is partitioned by day of
    arrival. A repeated delivery is a copy of the whole row, arrival time
    included, so a batch is compared only with the days it holds itself.
    Rows may come in any order and however late; a batch that is run again
    after a failure adds nothing twice.
    """
    src = _stream(spark, events_path, files_per_trigger)

    def add_new(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = fe.valid_events(batch).withColumn("arrival_day", F.to_date("ingest_time"))
        if path_exists(session, clean_dir):
            days = [r["arrival_day"] for r in new.select("arrival_day").distinct().collect()]
            known = session.read.parquet(clean_dir).where(F.col("arrival_day").isin(days))
            new = new.join(known.select("arrival_day", "event_id"), ["arrival_day", "event_id"], "left_anti")
        new.repartition("arrival_day").write.mode("append").partitionBy("arrival_day").parquet(clean_dir)

    q1 = _run(src.writeStream.foreachBatch(add_new), checkpoint_dir + "/clean", available_now)
    q2 = _run(fe.event_quarantine(src).writeStream.format("parquet").option("path", quarantine_dir).outputMode("append"),
              checkpoint_dir + "/quarantine", available_now)
    return [q1, q2]


def read_clean_events(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The table written by :func:`clean_friend_events_stream`, in the columns of the change stream."""
    events = spark.read.parquet(clean_dir).drop("arrival_day")
    first = [c for c in ("event_id", "user_id", "friend_id", "action", "event_time", "ingest_time", "source") if c in events.columns]
    return events.select(*first, *(c for c in events.columns if c not in first))


# ---------------------------------------------------------------- friendship state


def friendship_state_stream(spark: SparkSession, events_path: str, state_dir: str, log_dir: str,
                            quarantine_dir: str, checkpoint_dir: str, buckets: int = DEFAULT_BUCKETS,
                            available_now: bool = True, counts_dir: str | None = None) -> StreamingQuery:
    """Keep the friendships table (friends and pending pairs) current from the stream.

    Per micro-batch: quarantine invalid rows, append valid ones to the
    bucketed event log, recompute the state of the touched buckets from
    the log (partition pruning reads only those), and overwrite those
    buckets of ``state_dir``. With ``counts_dir``, the followers that each
    account has in a touched bucket are counted again as well;
    :func:`read_follower_counts` adds the buckets up.
    """
    src = _stream(spark, events_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again replaces its own rows.
        fe.event_quarantine(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_dir)
        v = fe.valid_events(batch).withColumn(
            "bucket", F.pmod(F.xxhash64(F.least("user_id", "friend_id"), F.greatest("user_id", "friend_id")),
                             F.lit(buckets)).cast("int")
        )
        v.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(log_dir)
        touched = [r["bucket"] for r in v.select("bucket").distinct().collect()]
        if not touched:
            return
        log = batch.sparkSession.read.parquet(log_dir).where(F.col("bucket").isin(touched))
        state = fe.pair_states(fe.valid_events(log.drop("bucket"))).withColumn("bucket", _bucket(n=buckets))
        _replace_buckets(state, state_dir, touched)
        if counts_dir:
            now = batch.sparkSession.read.parquet(state_dir).where(F.col("bucket").isin(touched) & F.col("user_a").isNotNull())
            _replace_buckets(follower_counts_from_state(now, "bucket"), counts_dir, touched)

    return _run(src.writeStream.foreachBatch(apply), checkpoint_dir + "/state", available_now)


def read_friendship_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The friendships table written by :func:`friendship_state_stream`."""
    return spark.read.parquet(state_dir).where(F.col("user_a").isNotNull()).select(
        "user_a", "user_b", "status", "requested_by", "since"
    )


def follower_counts_from_state(state: DataFrame, *within: str) -> DataFrame:
    """Followers (flag set toward the user) and friends per user, and per value of ``within``, from the friendships table."""
    friends = state.where(F.col("status") == "friends")
    pending = state.where(F.col("status") == "pending")
    target = F.when(F.col("requested_by") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a"))
    rows = friends.select(*within, F.col("user_a").alias("user_id"), F.lit(1).alias("f")).unionByName(
        friends.select(*within, F.col("user_b").alias("user_id"), F.lit(1).alias("f"))
    ).unionByName(pending.select(*within, target.alias("user_id"), F.lit(0).alias("f")))
    return rows.groupBy(*within, "user_id").agg(
        F.count(F.lit(1)).alias("n_followers"), F.sum("f").cast("bigint").alias("n_friends")
    )


def read_follower_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``user_id, n_followers, n_friends`` from the counts that :func:`friendship_state_stream` keeps."""
    return spark.read.parquet(counts_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("n_followers").alias("n_followers"), F.sum("n_friends").alias("n_friends"))


# ---------------------------------------------------------------- hourly counts


def hourly_counts_stream(spark: SparkSession, events_path: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Hourly add/remove counts; windows already written are rewritten when late events arrive.

    Per micro-batch the valid events are appended to a log partitioned by UTC
    month of event time, and the months the batch touched are recomputed from
    the log, repeated deliveries once, and overwritten in ``out_dir``.
    """
    src = _stream(spark, events_path)
    log_dir = out_dir + "_log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = fe.valid_events(batch).select("event_id", "user_id", "action", "event_time",
                                          F.substring(F.trunc("event_time", "month").cast("string"), 1, 7).alias("bucket"))
        b.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(log_dir)
        days = [r["bucket"] for r in b.select("bucket").distinct().collect()]
        if not days:
            return
        log = batch.sparkSession.read.parquet(log_dir).where(F.col("bucket").isin(days)).dropDuplicates(["event_id"])
        agg = log.groupBy("bucket", F.window("event_time", "1 hour")["start"].alias("window_start"), "action").agg(
            F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
        )
        _overwrite_buckets(agg.repartition("bucket"), out_dir)

    return _run(src.writeStream.foreachBatch(apply), checkpoint_dir + "/hourly", available_now)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("window_start", "action", "n_events", "n_users")


# ---------------------------------------------------------------- request answering


def common_friends_request_stream(spark: SparkSession, requests_path: str, adj: DataFrame, results_dir: str,
                                  quarantine_dir: str, checkpoint_dir: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Answer ``mutual`` requests as they arrive against a static adjacency snapshot.

    Each micro-batch writes its answers to its own ``batch_id`` partition
    with dynamic overwrite, so a batch replayed after a crash replaces its
    own output instead of answering twice.
    """
    src = _stream(spark, requests_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        request_quarantine(batch).withColumn("bucket", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(quarantine_dir)
        pairs = parse_pair_requests(batch).where(F.col("kind") == "mutual").select(
            "request_id", "user_a", "user_b").distinct()
        ans = mutual_friends_for_pairs(adj, pairs).select("request_id", "user_a", "user_b", "n_mutual", "mutual")
        _overwrite_buckets(ans.withColumn("bucket", F.lit(batch_id)), results_dir)

    return _run(src.writeStream.foreachBatch(apply), checkpoint_dir + "/requests", available_now)


def read_request_answers(spark: SparkSession, results_dir: str) -> DataFrame:
    return spark.read.parquet(results_dir).select("request_id", "user_a", "user_b", "n_mutual", "mutual")
