"""Fixed-length token sequences by concatenating all documents and cutting the stream.

The first pass tokenises every document once, stores the ids, and notes how
many tokens of its partition come before each document. Prefix sums over the
partition totals then place every partition, and so every document, in one
global token stream. The second pass cuts the stream at every multiple of
the sequence length and returns a record for each piece of a document.

Every token lies in exactly one piece, and every sequence is full except the
last, so padding is below one sequence for the whole corpus. Null and empty
texts consist of the end token alone. An empty table gives an empty result.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from circlegraph.llm.texts import TEXTS_AT_ONCE, stored

#: How byte-level BPE vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts with a run of this many blanks are left to ``tokenizers``: ``tiktoken`` fails on runs of about a million.
LONG_RUN = 100_000
BLANK_RUN = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")

_encoders: dict[str, Callable[[str], list[int]]] = {}


def encoder(path: str) -> Callable[[str], list[int]]:
    """Turns a text into ids by a byte-level BPE tokenizer file (``.json``); made once per Python process.

    The ids are those of ``tokenizers``. Most texts are encoded by ``tiktoken``,
    which gives the same ids in well under half the time. Ids of such a
    vocabulary ascend in merge order. Texts with very long runs of blanks, or
    with one of the file's added tokens such as ``<|endoftext|>``, go to
    ``tokenizers`` itself.
    """
    if path not in _encoders:
        import tiktoken
        from tokenizers import Tokenizer

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        whole = Tokenizer.from_file(path)

        def encode(text: str) -> list[int]:
            if any(t in text for t in special) or (len(text) >= LONG_RUN and BLANK_RUN.search(text)):
                return whole.encode(text, add_special_tokens=False).ids
            return fast.encode_ordinary(text)

        _encoders[path] = encode
    return _encoders[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id, ids, doc_tokens, part, before``: token ids as little-endian 32-bit numbers, and their place."""
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = StructType([slim.schema[0], *StructType.fromDDL("ids binary, doc_tokens long, part int, before long")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = [np.array([*encode(t or ""), end_id], "<u4").tobytes() for t in some.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(ids, pa.binary()), pa.array(sizes), pa.array([part] * len(ids), pa.int32()),
                     pa.array(starts)], schema=arrow)

    return slim.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, start, length, ids, doc_tokens, sequence_id, offset`` for every piece of every document.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids`` are little-endian 32-bit numbers. ``tokenizer`` is a
    path that every executor can read, by default in ``$TOKENIZER_DIR``.
    """
    tokens = stored(tokenise(docs, tokenizer or default_tokenizer(), end_id, id_col, text_col), "token-ids")
    # One row per input partition: the only numbers that meet in one place.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    first = F.col("_base") + F.col("before")  # of the document, in the stream of all tokens
    begin = F.greatest(F.col("sequence_id") * length, first)
    end = F.least((F.col("sequence_id") + 1) * length, first + F.col("doc_tokens"))
    sequences = F.sequence(F.floor(first / length), F.floor((first + F.col("doc_tokens") - 1) / length))
    start, size = (begin - first), (end - begin)
    return (
        tokens.join(F.broadcast(parts), "part")
        .withColumn("sequence_id", F.explode(sequences))
        .select(
            id_col,
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (begin - F.col("sequence_id") * length).alias("offset"),
        )
    )
