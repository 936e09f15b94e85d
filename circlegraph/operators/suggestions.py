"""Friend-suggestion outcomes: acceptance rates and a learned acceptance score.

Both work on pair features taken from G around the two users of each
suggestion: shared friends, Adamic-Adar, both degrees, Jaccard and whether
the two are already linked. The model is Spark ML logistic regression
trained on suggestions shown before a cut-off instant and scored on the
later ones, so no later label leaks into training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.operators.graph import per_user, vertex_degrees
from circlegraph.operators.neighbourhood import pair_common_neighbours
from circlegraph.session import cut_lineage

BUCKET_EDGES = [(0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 5, "3-5"), (6, 10, "6-10")]


def labelled_suggestions(outcomes: DataFrame) -> DataFrame:
    """One row per ``suggestion_id`` with a known outcome."""
    return outcomes.dropDuplicates(["suggestion_id"]).where(F.col("accepted").isNotNull())


def common_bucket(n: F.Column) -> F.Column:
    """Shared-friend count as a bucket label: 0, 1, 2, 3-5, 6-10, 11+."""
    expr = F.when(n > 10, F.lit("11+"))
    for lo, hi, name in BUCKET_EDGES:
        expr = expr.when((n >= lo) & (n <= hi), F.lit(name))
    return expr


def suggestion_outcome_rates(outcomes: DataFrame, edges: DataFrame) -> DataFrame:
    """Acceptance rate per shared-friend bucket: ``bucket, n_shown, n_accepted, rate``."""
    s = pair_common_neighbours(labelled_suggestions(outcomes), edges)
    g = s.groupBy(common_bucket(F.col("n_common")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_shown"),
        F.sum((F.col("accepted") == 1).cast("long")).alias("n_accepted"),
    )
    return g.select("bucket", "n_shown", "n_accepted", (F.col("n_accepted") / F.col("n_shown")).alias("rate"))


def with_outcomes(suggestions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Suggestions with ``n_shown, n_accepted, n_pending``: what came of the same suggestion before."""
    past = outcomes.dropDuplicates(["suggestion_id"]).groupBy("user_id", "candidate_id").agg(
        F.count(F.lit(1)).alias("n_shown"),
        F.count(F.when(F.col("accepted") == 1, 1)).alias("n_accepted"),
        F.count(F.when(F.col("accepted").isNull(), 1)).alias("n_pending"))
    return suggestions.join(past, ["user_id", "candidate_id"], "left").select(
        *suggestions.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_shown", "n_accepted", "n_pending")))


def ranking_quality(values: DataFrame, measures: list[str], pieces: int = 200) -> DataFrame:
    """How well each measure puts accepted suggestions above rejected ones.

    ``values`` holds ``measure, value, accepted`` (1 or 0). ``auc`` is the
    share of accepted-rejected combinations in which the accepted one has
    the larger value, ties counting half. Values are counted first; each
    measure's range is then cut into ``pieces``, so that rejected suggestions
    below a value are counted within a piece and added up over the pieces
    before it, and no task sees all values.
    """
    n = cut_lineage(values.groupBy("measure", "value").agg(
        F.count(F.when(F.col("accepted") == 1, 1)).alias("good"), F.count(F.when(F.col("accepted") == 0, 1)).alias("bad")))
    cuts = n.groupBy("measure").agg(F.percentile_approx("value", [k / pieces for k in range(1, pieces)], 10_000).alias("cuts"))
    placed = n.join(F.broadcast(cuts), "measure").withColumn(
        "piece", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    earlier = Window.partitionBy("measure").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start = placed.groupBy("measure", "piece").agg(F.sum("bad").alias("b")).select(
        "measure", "piece", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("measure", "piece").orderBy("value")
    won = F.col("good") * (F.col("start") + F.sum("bad").over(inside) - F.col("bad") / 2)
    totals = placed.join(F.broadcast(start), ["measure", "piece"]).withColumn("won", won).groupBy("measure").agg(
        F.sum("good").alias("n_accepted"), F.sum("bad").alias("n_rejected"), F.sum("won").alias("won"))
    every = values.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(totals, "measure", "left").select(
        "measure", count("n_accepted"), count("n_rejected"),
        F.try_divide("won", F.col("n_accepted").cast("double") * F.col("n_rejected")).alias("auc"))


def suggestion_score_comparison(outcomes: DataFrame, edges: DataFrame) -> DataFrame:
    """How well four measures of closeness tell accepted from rejected suggestions: one row for each."""
    shown = labelled_suggestions(outcomes).where(F.col("accepted").isin(0, 1) & (F.col("user_id") != F.col("candidate_id")))
    du, dc = F.coalesce("du", F.lit(0)), F.coalesce("dc", F.lit(0))
    union = du + dc - 2 * F.col("linked") - F.col("n_common")  # neither user counts as a friend of the other
    measures = {
        "shared_friends": F.col("n_common"),
        "jaccard": F.when(union > 0, F.col("n_common") / union).otherwise(0.0),
        "adamic_adar": F.col("aa_score"),
        "degree_product": du * dc,
    }
    values = suggestion_features(shown, edges).select("accepted", F.explode(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.round(v.cast("double"), 9).alias("value")) for m, v in measures.items()))).alias("m"))
    return ranking_quality(values.select("accepted", "m.*"), list(measures))


FEATURES = ["log_common", "aa_score", "log_deg_user", "log_deg_cand", "jaccard", "linked", "hour"]


def suggestion_features(suggestions: DataFrame, edges: DataFrame) -> DataFrame:
    """Graph features of each suggestion's pair, from G only."""
    deg = per_user(vertex_degrees(edges))
    s = pair_common_neighbours(suggestions, edges)
    s = s.join(deg.select(F.col("user_id"), F.col("degree").alias("du")), "user_id", "left").join(
        deg.select(F.col("user_id").alias("candidate_id"), F.col("degree").alias("dc")), "candidate_id", "left"
    )
    linked = edges.select(F.col("user_a"), F.col("user_b"), F.lit(1.0).alias("linked"))
    s = s.join(
        linked,
        (F.least("user_id", "candidate_id") == F.col("user_a")) & (F.greatest("user_id", "candidate_id") == F.col("user_b")),
        "left",
    )
    du = F.coalesce("du", F.lit(0))
    dc = F.coalesce("dc", F.lit(0))
    union = du + dc - F.col("n_common")
    return s.select(
        "*",
        F.log1p("n_common").alias("log_common"),
        F.log1p(du).alias("log_deg_user"),
        F.log1p(dc).alias("log_deg_cand"),
        F.when(union > 0, F.col("n_common") / union).otherwise(F.lit(0.0)).alias("jaccard"),
        F.hour("shown_at").cast("double").alias("hour"),
    ).withColumn("linked", F.coalesce("linked", F.lit(0.0)))


def train_acceptance_model(train: DataFrame) -> PipelineModel:
    """Fit scaled logistic regression on the feature columns and ``accepted``."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipe.fit(train.withColumn("label", F.col("accepted").cast("double")))


def suggestion_acceptance_scores(outcomes: DataFrame, edges: DataFrame, cutoff: str = "2025-07-01",
                                 model_path: str | None = None) -> tuple[DataFrame, float, PipelineModel]:
    """Train before ``cutoff``, score on or after it.

    Returns ``(scores, test_auc, model)`` where ``scores`` has
    ``suggestion_id, score``; the model is saved to ``model_path`` if given.
    The features are stored first, as training and scoring read them many times.
    """
    feats = cut_lineage(suggestion_features(labelled_suggestions(outcomes), cut_lineage(edges)))
    cut = F.to_timestamp(F.lit(cutoff))
    train = feats.where(F.col("shown_at") < cut)
    test = feats.where(F.col("shown_at") >= cut)
    model = train_acceptance_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    pred = model.transform(test.withColumn("label", F.col("accepted").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(pred)
    scores = pred.select("suggestion_id", F.get(vector_to_array("probability"), 1).alias("score"))
    return scores, auc, model
