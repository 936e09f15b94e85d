"""Near-duplicate documents: SimHash fingerprints linked by covering locality-sensitive hashing.

Documents are linked when their fingerprints differ in at most ``distance``
bits. Each fingerprint is looked up under a set of bit masks built so that
for any choice of ``distance`` bits some mask avoids them all. Every pair
within the distance therefore agrees under some mask and meets in that mask's
table; no link is missed. Those that meet in a bucket are compared bit by bit,
and each is tied to the smallest it reaches there, so a group of near copies
yields as many ties as it has members and not one for every pair.

Equal fingerprints are one node, so thousands of copies cost as much as one.
Where more than ``CROWD`` different fingerprints meet in one bucket, pairs
are not compared at all. Each of them is filed instead under every value half
the distance away. Two fingerprints are within the distance exactly when
they share such a value, and all that share one are chained.

Null and empty texts have fingerprint zero and are linked like any other. An
empty table gives an empty result; repeated rows fall into one group.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.llm.fingerprints import fingerprints
from circlegraph.llm.texts import map_texts, stored
from circlegraph.operators.iterative import connected_components

#: Words of a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, DISTANCE = 4, 4
#: Most different fingerprints of one bucket that are compared pair by pair.
CROWD = 500


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def covering_masks(distance: int) -> list[int]:
    """Masks of which, for any ``distance`` of the 64 bits, at least one has none of them.

    Bit ``i`` carries a non-zero vector of ``distance + 1`` binary digits, and
    mask ``v`` keeps the bits whose vector has an odd overlap with ``v``. Some
    non-zero ``v`` has an even overlap with any ``distance`` given vectors,
    because they cannot span the whole space.
    """
    n = (1 << (distance + 1)) - 1
    vector = [1 + i % n for i in range(64)]
    return [sum(1 << i for i in range(64) if (vector[i] & v).bit_count() % 2) for v in range(1, n + 1)]


def longs(values: list[int]) -> Column:
    return F.array(*(F.lit(signed(v)).cast("long") for v in values))


def smallest_linked(values: np.ndarray, distance: int) -> np.ndarray:
    """For each of the ascending fingerprints, the smallest that it reaches over links among them."""
    bits = values.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
    reached = np.arange(len(values))
    while True:
        further = np.where(near, reached[None, :], len(values)).min(axis=1)
        if (further == reached).all():
            return values[reached]
        reached = further


def links_within(nodes: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``user_a, user_b``: ties between fingerprints that connect exactly those linked within ``distance`` bits."""
    tables = F.transform(longs(covering_masks(distance)), lambda m: m.bitwiseAND(F.col("fingerprint")))
    bucket = Window.partitionBy("table", "key")
    met = stored(
        nodes.select("fingerprint", F.posexplode(tables).alias("table", "key"))
        .withColumn("met", F.count(F.lit(1)).over(bucket)).where("met > 1"),
        "fingerprint-buckets",
    )
    few = met if distance % 2 else met.where(F.col("met") <= crowd)
    stars = F.pandas_udf(lambda buckets: buckets.map(lambda b: smallest_linked(b, distance)), "array<long>")
    together = few.groupBy("table", "key").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    pairs = together.select(F.explode(F.arrays_zip(stars("members").alias("user_a"), F.col("members").alias("user_b"))).alias("_p")).select(
        "_p.*").where("user_a < user_b")

    # An odd distance has no middle; the next even one would link too much, so those crowds are compared too.
    if distance % 2:
        return pairs.distinct()
    flips = [sum(1 << i for i in c) for k in range(distance // 2 + 1) for c in combinations(range(64), k)]
    crowded = met.where(F.col("met") > crowd).select("fingerprint").distinct()
    filed = crowded.select("fingerprint", F.explode(F.transform(longs(flips), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("middle"))
    along = Window.partitionBy("middle").orderBy("fingerprint")
    chained = filed.select(F.lag("fingerprint").over(along).alias("user_a"), F.col("fingerprint").alias("user_b")).where("user_a is not null")
    return pairs.unionByName(chained).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the
    smallest id that can be reached over links, the row's own included.
    """
    marked = stored(
        map_texts(docs, id_col, text_col, partial(fingerprints, shingle=shingle), "fingerprint long"), "fingerprints"
    )
    nodes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "fingerprint-nodes")
    groups = connected_components(links_within(nodes.select("fingerprint"), distance)).select(
        F.col("user_id").alias("fingerprint"), F.col("component_id").alias("_group"))
    named = nodes.join(groups, "fingerprint", "left").withColumn("_group", F.coalesce("_group", "fingerprint"))
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    components = stored(named.join(smallest.hint("rebalance"), "_group").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(components, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
