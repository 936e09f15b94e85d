"""Documents with nearly the same word n-grams, joined exactly by their Jaccard similarity.

Each text becomes its set of five-word shingles. Two sets are linked when they
share at least 80 per cent of their union. Similar sets must share some of
their rarest shingles: with all shingles ranked from rare to frequent, the
first ``n - least + k`` of a set of ``n`` hold ``k`` of those it shares with any
set it links to, ``least`` being the fewest it must share. Such prefixes are
matched instead of whole sets.

Every set chooses its own ``k``. A longer prefix is looked up more often, but
then two sets must meet ``k`` times before they are compared, which spares
comparisons. The choice minimises the estimated cost of both, from a table of
shingle frequencies whose size is fixed. How often two sets must meet also
depends on their sizes: what they share is at most their meetings and the rest
of the set whose prefix ends first.

Sets that meet form groups, and within a group all are compared in blocks by
exact counts. Each set is sent to its group's blocks once, not once for every
partner, and a block answers with one tie per set. Where more than ``CROWD``
sets meet in one shingle, the pairs are not listed; all of them join one group.

The sets take twice the room of the texts, so they are never stored. They are
made anew from the texts for each of the two passes that need all of them, and
then only for the texts that met another.

Equal sets are one node, known by a 64-bit digest, so copies of a text cost
little. Texts with fewer words are one shingle. Null texts and texts without
words have an empty set and are linked with nothing; their component is their
own id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from circlegraph.llm.texts import map_texts, split_matches, stored
from circlegraph.operators.iterative import connected_components

SHINGLE = 5
#: Per cent of the union that linked sets share.
SIMILAR = 80
#: Cells of the frequency table; shingles that share a cell share its count.
CELLS = 1 << 20
#: Neighbouring cells whose counts travel together.
RUN = 1 << 10
#: Most meetings that a set may ask for, and the cost of a comparison, in lookups.
MOST_MEETINGS, COMPARISON = 8, 20
#: Most sets of one shingle that are listed pair by pair.
CROWD = 64
#: Sets of a group that are compared with each other at once.
BLOCK = 256
#: Shingles counted at once in a block.
COLUMNS = 1 << 12


def shingle_sets(texts: list[str], shingle: int) -> dict[str, list]:
    """The distinct shingles of each text as ascending hashes, and a digest of them (null for an empty set)."""
    tokens, nodes = [], []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)] if words else []
        found = np.unique(np.fromiter(map(xxh64_intdigest, parts), np.uint64)).view(np.int64)
        tokens.append(found)
        nodes.append(np.uint64(xxh64_intdigest(found.tobytes())).view(np.int64) if len(found) else None)
    return {"node": nodes, "n_shingles": [len(t) for t in tokens], "tokens": tokens}


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """For each batch, node and shingles of the sets that this task has not seen yet."""
    seen: set[int] = set()
    for batch in batches:
        nodes, ends = batch.column(0).to_pylist(), batch.column(1).offsets.to_numpy()
        values, new = batch.column(1).values.to_numpy(), []
        for i, node in enumerate(nodes):
            if node not in seen:
                seen.add(node)
                new.append((node, values[ends[i] : ends[i + 1]]))
        if new:
            yield new


def frequencies(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur, beyond what an average cell holds: ``CELLS`` numbers, however large the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for new in _distinct(batches):
            counts += np.bincount(np.concatenate([t for _, t in new]) & (CELLS - 1), minlength=CELLS)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS // RUN)), pa.array(list(counts.reshape(-1, RUN)))], names=["run", "counts"])

    runs = sets.select("node", "tokens").mapInArrow(run, "run long, counts array<long>").repartition("run")
    rows = runs.select("run", F.posexplode("counts").alias("at", "n")).groupBy("run", "at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[rows.column("run").to_numpy() * RUN + rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    return np.maximum(counts - int(np.median(counts)), 1)


def prefix(tokens: np.ndarray, counts: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """The rarest shingles, by which a set is looked up."""
    often = counts[tokens & (CELLS - 1)]
    order = np.lexsort((tokens, often))
    least = -(-similar * len(tokens) // 100)
    meetings = np.arange(1, min(MOST_MEETINGS, least) + 1)
    lookups = np.cumsum(often[order])[len(tokens) - least + meetings - 1]
    k = int(meetings[np.argmin(lookups * (1 + COMPARISON / meetings))])
    return tokens[order[: len(tokens) - least + k]]


def lookups(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """``token, node, n, rest``: the prefix of every set, the set's size, and how many shingles the prefix leaves out."""
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for new in _distinct(batches):
            found = [prefix(tokens, shared.value) for _, tokens in new]
            lengths = [len(p) for p in found]
            each = lambda values, kind: pa.array(np.repeat(np.array(values, kind), lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), each([node for node, _ in new], np.int64), each([len(t) for _, t in new], np.int32),
                 each([len(t) - len(p) for (_, t), p in zip(new, found)], np.int32)], names=["token", "node", "n", "rest"])

    return sets.select("node", "tokens").mapInArrow(run, "token long, node long, n int, rest int")


def meetings(found: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``user_a, user_b``: ties that put any two sets that may be linked into one group."""
    at_token = Window.partitionBy("token")  # a set comes from each task that holds a copy of it, hence distinct()
    met = stored(found.repartition("token").distinct().withColumn("met", F.count(F.lit(1)).over(at_token)).where("met > 1"), "shingle-lookups")
    few = met.where(F.col("met") <= crowd)
    a = few.select("token", F.struct("node", "n", "rest").alias("a"))
    b = few.select("token", F.struct("node", "n", "rest").alias("b"))
    near = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * SIMILAR
    shared = F.ceil((F.col("a.n") + F.col("b.n")) * SIMILAR / (100 + SIMILAR))
    often = (
        a.join(b, "token").where((F.col("a.node") < F.col("b.node")) & near)
        .groupBy(F.col("a.node").alias("user_a"), F.col("b.node").alias("user_b")).agg(
            F.count(F.lit(1)).alias("times"), F.min(shared - F.greatest("a.rest", "b.rest")).alias("least"))
        .where("times >= least").select("user_a", "user_b")
    )
    many = met.where(F.col("met") > crowd)
    first = F.min("node").over(at_token)
    chained = many.select(first.alias("user_a"), F.col("node").alias("user_b")).where("user_a < user_b")
    return often.unionByName(chained).distinct()


def compare(rows: pd.DataFrame, similar: int = SIMILAR) -> pd.DataFrame:
    """Ties between the sets of one or two blocks: each set with the first that it reaches over links."""
    rows = rows.drop_duplicates("node").sort_values("node")
    nodes, sizes = rows.node.to_numpy(), rows.n_shingles.to_numpy(np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, times = np.unique(np.concatenate([*rows.tokens, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    common = times[column] > 1
    owner, column = owner[common], rank[column[common]]
    both = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (at, at + COLUMNS)))
        has = np.zeros((len(rows), COLUMNS), np.float32)
        has[owner[part], column[part] - at] = 1
        both += has @ has.T
    linked = 100 * both.astype(np.int64) >= similar * (sizes[:, None] + sizes[None, :] - both.astype(np.int64))
    np.fill_diagonal(linked, True)
    reached = np.arange(len(rows))
    while True:
        further = np.where(linked, reached[None, :], len(rows)).min(axis=1)
        if (further == reached).all():
            break
        reached = further
    own = reached != np.arange(len(rows))
    return pd.DataFrame({"user_a": nodes[reached[own]], "user_b": nodes[own]})


def read_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, node, n_shingles, tokens`` of every row."""
    return map_texts(docs, id_col, text_col, partial(shingle_sets, shingle=SHINGLE), "node long, n_shingles long, tokens array<long>")


def links(docs: DataFrame, nodes: DataFrame, ties: DataFrame, id_col: str, text_col: str, block: int = BLOCK) -> DataFrame:
    """``user_a, user_b``: ties that connect exactly the linked sets of every group.

    ``nodes`` has ``node, first``, a document with that set. Only the texts of these documents are read again.
    """
    members = connected_components(ties).select(
        F.col("user_id").alias("node"), F.col("component_id").alias("group"), F.ceil(F.col("component_size") / block).cast("int").alias("blocks"))
    chosen = stored(nodes.join(members, "node"), "shingle-groups")
    # Documents without an id are in no filter by id, so all of them are read.
    found, others = split_matches(docs.select(id_col, text_col), chosen.select(F.col("first").alias(id_col)), id_col)
    needed = found.unionByName(others.where(F.col(id_col).isNull()))
    # In a group of several blocks each block meets every other one; its own sets are compared along the way.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own").alias("i"), F.greatest(i, "own").alias("j")))
    dealt = (
        read_sets(needed, id_col, text_col).select("node", "n_shingles", "tokens").join(chosen.drop("first"), "node")
        .withColumn("own", own).withColumn("pair", F.explode(pairs)).where("blocks = 1 or pair.i < pair.j")
    )
    return dealt.groupBy("group", "pair").applyInPandas(
        lambda rows: compare(rows[["node", "n_shingles", "tokens"]]), "user_a long, user_b long")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row: the smallest id that links reach, its own included."""
    read = read_sets(docs, id_col, text_col)
    sets = read.where("node is not null")
    ties = stored(meetings(lookups(sets, frequencies(sets))), "shingle-meetings")
    marked = stored(read.select(id_col, "node", "n_shingles"), "shingle-nodes")
    nodes = marked.where("node is not null").groupBy("node").agg(F.min(id_col).alias("first"))
    groups = connected_components(stored(links(docs, nodes, ties, id_col, text_col), "shingle-links")).select(
        F.col("user_id").alias("node"), F.col("component_id").alias("group"))
    named = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    components = stored(named.join(smallest, "group").select("node", "component_id"), "shingle-components")
    return marked.join(components, "node", "left").select(
        id_col, "n_shingles", F.when(F.col("node").isNull(), F.col(id_col)).otherwise(F.col("component_id")).alias("component_id"))
