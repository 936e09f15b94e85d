"""User vectors from the friendship graph by random-projection propagation.

FastRP-style (Chen et al., "Fast and Accurate Network Embeddings via Very
Sparse Random Projection", CIKM 2019): each vertex starts from a sparse
random sign vector derived from a seeded hash of its id, and the
embedding is a weighted sum of its 1- and 2-hop averaged neighbourhoods,
L2-normalised. A vector is one row with a column per dimension, so a
propagation step is a join with the edges and one ``sum`` per column: a
celebrity's thousands of neighbours are summed map-side, and no task ever
holds a whole neighbourhood. The first step needs no join, as the sign vectors
follow from the ids on the edges.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlegraph.operators.graph import both_directions, per_user
from circlegraph.session import cut_lineage


def _normalised(vectors: DataFrame, names: list[str]) -> DataFrame:
    norm = F.sqrt(reduce(add, (F.col(x) * F.col(x) for x in names)))
    return vectors.withColumn("norm", norm).select(
        "v", *(F.when(F.col("norm") > 0, F.col(x) / F.col("norm")).otherwise(0.0).alias(x) for x in names))


def friend_embeddings(edges: DataFrame, dim: int = 32, weights: tuple[float, ...] = (1.0, 1.0),
                      seed: int = 11) -> DataFrame:
    """``user_id, embedding array<double>`` for every vertex of G."""
    names = [f"x{i}" for i in range(dim)]

    def sign(i: int) -> Column:
        """Very sparse projection: +1 and -1 with probability 1/6 each, else 0."""
        h = F.pmod(F.xxhash64("u", F.lit(i), F.lit(seed)), F.lit(6))
        return F.when(h == 0, 1.0).when(h == 1, -1.0).otherwise(0.0)

    friends = cut_lineage(both_directions(edges, "v", "u"))
    heard = friends.select("v", *(sign(i).alias(x) for i, x in enumerate(names)))
    total = None
    for weight in weights:
        near = cut_lineage(_normalised(heard.groupBy("v").agg(*(F.sum(x).alias(x) for x in names)), names))
        heard = friends.join(per_user(near.withColumnRenamed("v", "u")), "u").select("v", *names)
        part = near.select("v", *((F.col(x) * weight).alias(x) for x in names))
        total = part if total is None else total.unionByName(part)
    summed = _normalised(total.groupBy("v").agg(*(F.sum(x).alias(x) for x in names)), names)
    return summed.select(F.col("v").alias("user_id"), F.array(*names).alias("embedding"))
