"""Turns a folder of raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept, and each
writes its result before the next reads it:

1. quality rules: documents that the rules or the isolation forest reject go;
2. near-duplicates: one document of each group stays;
3. decontamination: documents made up of benchmark passages to a noticeable part go;
4. secrets: confirmed secrets are masked, and the documents stay;
5. packing: what is left becomes token sequences of one length.

All stages but the last return the columns of ``documents``. Rows are told
apart by their text or by their place, never by an id, so null and repeated
ids are handled like any other. An empty input gives empty results.

Starting a stage deletes the scratch tables of the stages before it, so write
each stage's result before starting the next, as :func:`run` does.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlegraph.llm import decontamination, near_duplicates, packing, quality, secret_scan
from circlegraph.llm.texts import Scratch, stored, without_matches
from circlegraph.sources import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_scratch = Scratch()


def _stage(work: Stage) -> Stage:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _scratch.delete(spark)
        with _scratch:
            return work(spark, docs, sf_dir)

    return run_stage


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


@_stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    return quality.keep_good(docs, quality.fit_quality(docs, _table(spark, sf_dir, "labels")))


@_stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    with Scratch() as working:
        groups = near_duplicates.near_duplicates(rows.select("row", "doc.text"), id_col="row")
        extra = groups.where(F.col("row") != F.col("component_id")).select("row")
    extra = stored(extra, "extra-documents")
    working.delete(spark)
    return without_matches(rows, extra, "row").select("doc.*")


@_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a noticeable part."""
    keyed = docs.select(F.xxhash64("text").alias("key"), F.struct("*").alias("doc"))
    with Scratch() as index:
        found = decontamination.find_contamination(keyed.select("key", "doc.text"), _table(spark, sf_dir, "benchmark"), id_col="key")
    rejected = stored(found.where("contaminated").select("key").distinct(), "contaminated-texts")
    index.delete(spark)
    return without_matches(keyed, rejected, "key").select("doc.*")


@_stage
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace confirmed secrets by a mask; ``n_chars`` follows the new text."""
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    before = docs.select(F.struct(F.length("text").alias("length"), F.struct("*").alias("doc")).alias("was"), "text", "source")
    masked = secret_scan.mask_secrets(before, forest, path_col="source")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    same = F.length("text").eqNullSafe(F.col("was.length"))
    new = {"text": F.col("text"), "n_chars": F.when(same, F.col("was.doc.n_chars")).otherwise(length)}
    return masked.select(*(new.get(c, F.col("was.doc").getField(c)).alias(c) for c in docs.columns))


@_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token stream of all documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    _scratch.delete(spark)
    return docs
