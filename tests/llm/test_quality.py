"""The rejection threshold rests on all labelled documents."""

import os

from circlegraph.llm import quality
from tests.conftest import data_root


def test_threshold_counts_every_good_document(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 40)
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed and quality = 1")
    scores = sorted((r["oddness"], r["kept"]) for r in judged.select("oddness", "kept").collect())
    rejected = sum(not kept for _, kept in scores)
    allowed = quality.GOOD_LOSS * len(scores)
    assert rejected <= allowed + 1
    # One more score among the rejected would cost too many.
    last = max(s for s, kept in scores if kept)
    assert rejected + sum(s == last for s, _ in scores) >= allowed - 1
