"""The text operators applied to stored tables.

Every function takes a session and the folder with the tables ``documents``,
``labels``, ``pages`` and ``benchmark``, and returns one row per document,
page, piece or finding. All of them read every row and every text whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlegraph.llm import (
    decontamination,
    filter_audit,
    license_scan,
    near_duplicates,
    ngram_join,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
)
from circlegraph.sources import table_path


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _held_out(doc_id: str) -> Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: a score, a prediction and the offending spans."""
    docs = _read(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, base_dir, "labels").where(~_held_out("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret in every document: where it stands, a hash of it and the forest's score."""
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    return secret_scan.scan_secrets(_read(spark, base_dir, "documents"), forest, path_col="source")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: a record for each piece of a document, with a checksum of its ids."""
    return packing.pack_documents(_read(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the verdict of rules and isolation forest for every document."""
    return quality.judge_quality(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "oddness")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.scan_licenses(_read(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_read(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the spans found by pattern."""
    found = personal_data.find_personal_data(_read(spark, base_dir, "documents"))
    count = lambda i: F.size(F.filter("found", lambda s: s["kind_no"] == i)).cast("long").alias(f"n_{personal_data.KINDS[i].name}")
    by_pattern = F.filter("found", lambda s: s["kind_no"] < personal_data.N_BASE)
    return found.select(
        "doc_id", *(count(i) for i in range(personal_data.N_BASE)),
        F.sha2(personal_data.listed(by_pattern), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A plan of 24 shards with nearly equal bytes, equal texts together."""
    return sharding.shard_documents(_read(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(_read(spark, base_dir, "pages"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up too much of it."""
    found = decontamination.find_contamination(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))


def filter_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each text filter removes from every source, in every order of the filters, and its fair share of it."""
    counts = filter_audit.count_failures(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"))
    return filter_audit.audit_filters(counts)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of shingles of every document, and the component of those that share 80 per cent of them."""
    return ngram_join.join_similar(_read(spark, base_dir, "documents"))
