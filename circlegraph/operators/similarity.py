"""Users with similar friend sets, found by MinHash locality-sensitive hashing.

Each vertex of degree >= ``min_degree`` gets ``bands * rows`` MinHash
values of its neighbour set (seeded 64-bit hashes, min per vertex and hash
as an algebraic aggregate). Vertices agreeing on all values of some band
become candidate pairs, and every candidate's Jaccard similarity is then
computed exactly, so no reported pair is a false positive. With rows = 5
and bands = 20 a pair of similarity 0.7 shares a band with probability
0.975, and one of 0.5 with probability 0.47.

Candidate pairs come from a self join on (band, signature). A band
signature is a hash of five minima, so a bucket only grows large when many
users really share those minima; the pair count then is the real output
size of similar-looking users, not an all-pairs scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlegraph.operators.graph import both_directions, per_user, vertex_degrees
from circlegraph.session import cut_lineage


def band_signatures(edges: DataFrame, bands: int, rows: int, min_degree: int, seed: int = 17) -> DataFrame:
    """``user_id, band, bucket``: each eligible vertex's MinHash values of every band, hashed to one number.

    A friend is expanded into a row for each band, not for each hash, and all
    values of a band are found in the same aggregate.
    """
    deg = vertex_degrees(edges).where(F.col("degree") >= min_degree).select("user_id")
    d = both_directions(edges, "user_id", "u").join(per_user(deg), "user_id", "left_semi")
    each = d.select("user_id", "u", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    least = [F.min(F.xxhash64("u", F.col("band") * rows + i, F.lit(seed))).alias(f"h{i}") for i in range(rows)]
    return each.groupBy("user_id", "band").agg(*least).select(
        "user_id", "band", F.xxhash64(*(f"h{i}" for i in range(rows))).alias("bucket"))


def similar_user_pairs(edges: DataFrame, threshold: float = 0.5, min_degree: int = 5,
                       bands: int = 20, rows: int = 5, seed: int = 17) -> DataFrame:
    """``user_a < user_b, jaccard`` for candidate pairs with exact Jaccard >= ``threshold``."""
    edges = cut_lineage(edges)
    banded = cut_lineage(band_signatures(edges, bands, rows, min_degree, seed))
    l = banded.select(F.col("user_id").alias("user_a"), "band", "bucket")
    r = banded.select(F.col("user_id").alias("user_b"), "band", "bucket")
    cand = l.join(r, ["band", "bucket"]).where(F.col("user_a") < F.col("user_b")).select(
        "user_a", "user_b"
    ).distinct()
    cand = cut_lineage(cand)
    # Exact overlap of each candidate: expand the neighbours of user_a, look them up at user_b.
    d = both_directions(edges, "x", "w")
    common = cand.join(d.withColumnRenamed("x", "user_a"), "user_a").join(
        d.withColumnRenamed("x", "user_b"), ["user_b", "w"], "left_semi"
    ).groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_common"))
    deg = vertex_degrees(edges)
    scored = cand.join(common, ["user_a", "user_b"], "left").join(
        deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("da")), "user_a"
    ).join(deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("db")), "user_b")
    n = F.coalesce("n_common", F.lit(0))
    jac = n / (F.col("da") + F.col("db") - n)
    return scored.select("user_a", "user_b", jac.alias("jaccard")).where(F.col("jaccard") >= threshold)
