"""Benchmark passages in training documents, found with a distributed positional inverted index.

Documents are indexed in segments. A segment lists its words (as 64-bit
hashes) with the positions at which each occurs, and is one row of the index
table, so the index is spread over the cluster and never gathered. Passages
are looked up segment by segment: starting with the rarest word of a passage,
the position lists are shifted by each word's offset and intersected, which
leaves the places where the whole passage stands.

A passage is every run of ``WINDOW`` words of a benchmark item; a shorter item
is one passage. An item also matches nearby when its rarest words all stand
close together in any order, within a distance that grows with the item. Benchmark items are looked up in blocks of
bounded size, so any number of them can be searched.

Null texts have no words, and items without words match nothing. An empty
table of documents gives an empty result; an empty benchmark hits nothing.
Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from circlegraph.llm.texts import TEXTS_AT_ONCE, stored

WINDOW = 13
#: A document is contaminated when at least one in this many of its words stands in a passage.
CONTAMINATED_SHARE = 20
#: Words of an item that must stand near the rarest of them (all words of a shorter item), and how far away at
#: most. For long items the distance is their length and a quarter, so that copies with added words still match.
NEAR_WORDS, NEAR_DISTANCE = 5, 32
#: Empty positions between the documents of a segment, so that no passage spans two of them.
GAP = 64
#: Benchmark words that are looked up at once; bounds what is sent to the executors.
BLOCK_WORDS = 1_000_000

#: Everything but digits, letters a to z and bytes of other characters becomes a space; A to Z are lower-cased.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def hashed_words(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per segment: its documents, and its words with their positions.

    ``rows, starts, sizes, ids`` describe the documents; ``words`` ascends,
    and the positions of word ``k`` are ``positions[ends[k - 1]:ends[k]]``, 32-bit each.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"rows array<long>, ids array<{kind}>, starts array<int>, sizes array<int>, words array<long>, ends array<int>, positions binary"
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                hashes = [hashed_words(t) for t in part.column(1).to_pylist()]
                sizes = np.array([len(h) for h in hashes], np.int64)
                starts = np.cumsum(sizes + GAP) - sizes - GAP
                every = np.concatenate(hashes)
                places = np.arange(len(every)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
                order = np.argsort(every, kind="stable")
                every = every[order]
                ends = np.flatnonzero(np.append(every[1:] != every[:-1], True)) + 1 if len(every) else np.array([], int)
                values = [np.arange(row, row + len(sizes)), part.column(0), starts, sizes, every[ends - 1], ends,
                          places[order].astype("<i4").tobytes()]
                row += len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], type=f.type) for v, f in zip(values, arrow)], schema=arrow)

    return slim.mapInArrow(run, schema)


class Segment:
    """Position lists of the words of one index row."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, positions: bytes):
        self.words, self.positions = words, np.frombuffer(positions, "<i4")
        self.ends = np.concatenate([[0], ends])

    def counts(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.ends[at + 1] - self.ends[at], 0)

    def places(self, word: int) -> np.ndarray:
        at = int(np.searchsorted(self.words, word))
        return self.positions[self.ends[at] : self.ends[at + 1]]

    def holding(self, phrases: np.ndarray, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Phrases whose words all occur here, with their counts; other words are looked up only where the probe occurs."""
        likely = np.flatnonzero(self.counts(probes))
        counts = self.counts(phrases[likely].ravel()).reshape(len(likely), phrases.shape[1])
        for k in np.flatnonzero(counts.all(axis=1)):
            yield likely[k], counts[k]

    def phrase(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Where the words stand one after another; ``counts`` says which to start with."""
        order = np.argsort(counts, kind="stable")
        found = self.places(words[order[0]]) - order[0]
        for k in order[1:]:
            places = self.places(words[k])
            at = np.minimum(np.searchsorted(places, found + k), len(places) - 1)
            found = found[places[at] == found + k]
            if not len(found):
                break
        return found

    def near(self, words: np.ndarray, distance: int, starts: np.ndarray) -> np.ndarray:
        """Places of the first word that have all others within ``distance`` in the same document."""
        found = self.places(words[0])
        doc = np.searchsorted(starts, found, "right")
        low = np.maximum(found - distance, starts[doc - 1])
        high = np.minimum(found + distance, np.append(starts, np.iinfo(np.int32).max)[doc] - 1)
        for word in words[1:]:
            other = self.places(word)
            near = np.searchsorted(other, low) < np.searchsorted(other, high, "right")
            found, low, high = found[near], low[near], high[near]
        return found


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[Row]]:
    block, words = [], 0
    for r in benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).toLocalIterator():
        block.append(r)
        words += len((r["text"] or "").split())
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def search(index: DataFrame, block: list[Row], window: int) -> DataFrame:
    """``row, item, start, end, exact``: places of the block's passages, and of items that are only near."""
    items = [(r["item"], h) for r in block if len(h := hashed_words(r["text"]))]
    vocabulary = np.unique(np.concatenate([h for _, h in items])) if items else np.array([], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words, ends in zip(batch.column(0), batch.column(1)):
                total += Segment(words.values.to_numpy(), ends.values.to_numpy(), b"").counts(vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["at", "n"])

    frequency = np.zeros(len(vocabulary), np.int64)
    for r in index.select("words", "ends").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        frequency[r["at"]] = r["n"]

    passages = {}  # by length: words of each, and their item
    rarest = {}  # by number of words: the words that must stand close together, their item and distance
    for item, words in items:
        size = min(window, len(words))
        passages.setdefault(size, []).extend((item, words[k : k + size]) for k in range(len(words) - size + 1))
        distinct = np.unique(words)
        seen = frequency[np.searchsorted(vocabulary, distinct)]
        rare = distinct[np.lexsort((distinct, seen))][np.count_nonzero(seen == 0) :][:NEAR_WORDS]
        if len(rare) == min(NEAR_WORDS, len(distinct)):
            rarest.setdefault(len(rare), []).append((item, rare, max(NEAR_DISTANCE, len(words) * 5 // 4)))

    def possible(names: list, phrases: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Those phrases whose words all occur in some document, and the rarest word of each."""
        seen = frequency[np.searchsorted(vocabulary, phrases)]
        keep = np.flatnonzero(seen.all(axis=1))
        return [names[k] for k in keep], phrases[keep], phrases[keep, seen[keep].argmin(axis=1)]

    groups = [possible([i for i, _ in p], np.array([w for _, w in p])) for p in passages.values()]
    near_groups = [possible([(i, d) for i, _, d in p], np.array([w for _, w, _ in p])) for p in rarest.values()]

    schema = StructType.fromDDL("row long, item string, start long, end long, exact boolean")
    arrow = to_arrow_schema(schema)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, words, ends, positions in zip(*batch.columns):
                segment = Segment(words.values.to_numpy(), ends.values.to_numpy(), positions.as_py())
                rows, starts = rows.values.to_numpy(), starts.values.to_numpy()
                found = []
                for names, phrases, probes in groups:
                    for k, counts in segment.holding(phrases, probes):
                        found += [(names[k], p, p + phrases.shape[1], True) for p in segment.phrase(phrases[k], counts).tolist()]
                for names, near_words, probes in near_groups:
                    for k, _ in segment.holding(near_words, probes):
                        name, distance = names[k]
                        found += [(name, p, p + 1, False) for p in segment.near(near_words[k], distance, starts).tolist()]
                if found:
                    item, start, end, exact = zip(*found)
                    start, end = np.array(start), np.array(end)
                    doc = np.searchsorted(starts, start, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[doc]), pa.array(item, pa.string()), pa.array(start - starts[doc]),
                         pa.array(end - starts[doc]), pa.array(exact)], schema=arrow)

    return index.select("rows", "starts", "words", "ends", "positions").mapInArrow(look_up, schema)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document: words inside benchmark passages, the items they come from, and the verdict.

    ``id, n_words, n_hit, items, near_items, contaminated``; both lists
    hold item ids as sorted strings.
    """
    index = stored(build_index(docs, id_col, text_col), "word-index")
    found = None
    for block in item_blocks(benchmark, item_col, item_text_col):
        part = search(index, block, window)
        found = part if found is None else found.unionByName(part)
    rows = index.select(F.explode(F.arrays_zip("rows", "ids", "sizes")).alias("_d")).select(
        F.col("_d.rows").alias("row"), F.col("_d.ids").alias(id_col), F.col("_d.sizes").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    if found is None:
        return rows.select(id_col, "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"),
                           none.alias("near_items"), F.lit(False).alias("contaminated"))
    found = stored(found, "passages-found")
    # Passages overlap, so words are counted by position.
    words = found.where("exact").select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct()
    hits = words.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    named = found.groupBy("row").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.sort_array(F.collect_set("item")).alias("near_items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, "row", "left").join(named, "row", "left").select(
        id_col, "n_words", n_hit.cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.array_except(F.coalesce("near_items", none), F.coalesce("items", none)).alias("near_items"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"),
    )
