"""Helpers shared by the text operators: per-text functions over Arrow batches, and joins that shuffle little."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from circlegraph.session import Scratch, stored

#: Texts handled at once inside a task; bounds the Python objects alive next to an Arrow batch.
TEXTS_AT_ONCE = 1000


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, fn: Callable[[list[str]], dict[str, object]], fields: str
) -> DataFrame:
    """One row per input row: the id, then the columns that ``fn`` returns for a list of texts.

    Only the id and the text leave the JVM. Null texts reach ``fn`` as empty
    strings; ids pass through untouched, nulls and repeats included.
    ``fields`` is the DDL of the columns that ``fn`` returns.
    """
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = StructType([slim.schema[0], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                out = fn([x or "" for x in part.column(1).to_pylist()])
                columns = [part.column(0), *(pa.array(out[f.name], type=f.type) for f in list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return slim.mapInArrow(run, schema)


def about(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """A random sample of about ``rows`` rows, or all where there are fewer."""
    return df.sample(min(1.0, rows / max(df.count(), 1)), seed)


#: Bits of the filter that :func:`possible_matches` broadcasts: two million words of 64 bits at most.
FILTER_BITS = 1 << 27


def split_matches(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and those whose key is surely not, found without shuffling ``rows``.

    Every key sets one bit of a table of bounded size, which is broadcast. Rows that merely share a bit with a key
    count as possible matches, so join those exactly. Null keys match nothing.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    bits = keys.where(F.col(key).isNotNull()).groupBy(F.shiftright(bit, 6).alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    marked = rows.withColumn("_word", F.when(F.col(key).isNotNull(), F.shiftright(bit, 6))).join(F.broadcast(bits), "_word", "left")
    may = F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)


def without_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``; only possible matches are shuffled."""
    possible, others = split_matches(rows, keys, key)
    return others.unionByName(possible.join(keys.select(key).distinct().hint("rebalance"), key, "left_anti").select(*rows.columns))


def keep_texts(docs: DataFrame, text_col: str, good: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows for whose texts ``good`` is true, in one pass; null texts reach it as empty strings."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                yield part.filter(pa.array(good([x or "" for x in part.column(at).to_pylist()])))

    return docs.mapInArrow(run, docs.schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that other letters keep their code points."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
