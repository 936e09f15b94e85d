"""Shards of nearly equal size that keep equal texts together.

Documents are ordered by a hash of their text, cut into a fixed number of
hash ranges. Equal texts share a range, so a range is an atomic group. The
shards are contiguous runs of ranges with the smallest possible largest
shard: a binary search finds the smallest capacity for which filling shard
after shard greedily needs no more than the wanted number.

Only one size per hash range reaches the driver (65,536 numbers for any
corpus). Positions inside a shard come from counts of small row blocks, so a
text that makes up a third of the corpus is still numbered by many tasks.

Null texts count as empty. An empty table gives an empty result. Repeated
ids are separate rows. Fewer distinct texts than shards leave shards empty.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.llm.texts import stored

#: Hash ranges: the atomic groups of the partition, and the most rows the driver receives.
N_RANGES = 1 << 16
#: Aimed rows of one numbering block inside a shard.
BLOCK_ROWS = 1000
#: Bytes each document takes besides its text.
ROW_BYTES = 8


def smallest_capacity(sizes: np.ndarray, n_shards: int) -> int:
    """The smallest capacity with which ``n_shards`` contiguous runs hold all ``sizes``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // n_shards), int(sizes.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        if _greedy_end(ends, middle, n_shards) >= total:
            high = middle
        else:
            low = middle + 1
    return low


def _greedy_end(ends: np.ndarray, capacity: int, n_shards: int) -> int:
    """How much ``n_shards`` shards hold when each is filled as far as ``capacity`` allows."""
    filled = 0
    for _ in range(n_shards):
        at = int(np.searchsorted(ends, filled + capacity, side="right"))
        if at == 0:
            return 0
        filled = int(ends[at - 1])
    return filled


def minimax_cuts(sizes: np.ndarray, n_shards: int) -> list[int]:
    """First group of each shard but the first; no shard exceeds the smallest feasible capacity.

    Among the cuts that keep to the capacity, each is placed nearest to an
    equal share of what is left, so the last shards are not left short.
    """
    if not len(sizes):
        return [0] * (n_shards - 1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    total, capacity = int(ends[-1]), smallest_capacity(sizes, n_shards)
    earliest = [len(sizes)]  # earliest[k]: first group from which k shards can hold the rest
    for _ in range(n_shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for left in range(n_shards - 1, 0, -1):
        latest = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        wanted = ends[at] + (total - ends[at]) / (left + 1)
        near = int(np.searchsorted(ends, wanted))
        if near > 0 and wanted - ends[near - 1] < ends[min(near, len(sizes))] - wanted:
            near -= 1
        at = min(max(near, earliest[left], at), latest)
        cuts.append(at)
    return cuts


def text_range(text: Column) -> Column:
    """The hash range of a text, equal for equal texts."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(N_RANGES)).cast("int")


def shard_of(text_range_col: Column, cuts: list[int]) -> Column:
    return reduce(lambda a, b: a + b, [(text_range_col >= c).cast("int") for c in cuts], F.lit(0))


def shard_documents(docs: DataFrame, n_shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot``: each row's shard and its position there, without gaps."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text).cast("long") + F.lit(ROW_BYTES)).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            text_range(text).alias("_range"),
        ),
        "shard-sizes",
    )
    totals = rows.groupBy("_range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = np.zeros(N_RANGES, np.int64)
    counts = np.zeros(N_RANGES, np.int64)
    for r in totals:
        sizes[r["_range"]], counts[r["_range"]] = r["size"], r["n"]
    cuts = minimax_cuts(sizes, n_shards)
    largest = max(int(x.sum()) for x in np.split(counts, cuts))

    blocks = max(1, -(-largest // BLOCK_ROWS))
    placed = rows.select(
        id_col, "size", "text_crc32", shard_of(F.col("_range"), cuts).alias("shard"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(blocks)).alias("_block"),
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("shard", "_block").orderBy(id_col, "text_crc32", "size")
    return (
        placed.withColumn("_at", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "_block"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("_start") + F.col("_at")).alias("slot"))
    )
