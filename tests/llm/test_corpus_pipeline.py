"""Every stage of the corpus pipeline, and the whole. All documents, keys and labels are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

# Columns that the stages might use themselves are part of the input.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, _row int, row long, doc string, key int"
PASSAGE = " ".join(f"question{i}" for i in range(30))
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"


def _prose(seed, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeilmnorst", k=r.randint(2, 8))) for _ in range(n)) + "."


TEXTS = {
    "plain": [_prose(i) for i in range(12)],
    "odd": [None, "", " \n", "too short", "again and again " * 50],
    "copies": [_prose(100, 400), _prose(100, 400), _prose(100, 400).replace(" ", "\n", 5)],
    "passage": [f"{_prose(200, 20)} {PASSAGE} {_prose(201, 20)}"],
    "secret": [f'{_prose(300)} set token = "{KEY}" here'],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(None if i == 3 else i % 20, t, "en", None if i % 2 else "src", len(t or ""), "k", 1, 2, None, 4)
            for i, t in enumerate(t for group in TEXTS.values() for t in group)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _texts(df):
    return sorted((r["text"] for r in df.collect()), key=repr)


def _all(*groups):
    return sorted((t for g in groups for t in TEXTS[g]), key=repr)


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.keep_good_documents(spark, docs, folder)
    assert good.schema == docs.schema and _texts(good) == _all("plain", "copies", "passage", "secret")

    kept = pipeline.keep_one_of_each_group(spark, docs, folder)
    left = _texts(kept)
    assert kept.schema == docs.schema and set(left) <= set(_all(*TEXTS))
    assert len([t for t in left if t in TEXTS["copies"]]) == 1
    assert len([t for t in left if not (t or "").strip()]) == 1  # texts without words are copies of each other
    assert set(_all("plain", "passage", "secret")) < set(left)

    assert _texts(pipeline.drop_contaminated(spark, docs, folder)) == _all("plain", "odd", "copies", "secret")

    masked = pipeline.mask_secrets(spark, docs, folder)
    new = TEXTS["secret"][0].replace(KEY, "[secret]")
    assert masked.columns == docs.columns
    assert _texts(masked) == sorted([*_all("plain", "odd", "copies", "passage"), new], key=repr)
    assert all(r["n_chars"] == len(r["text"] or "") and r["_key"] == "k" for r in masked.collect())


def test_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert sum(p["start"] == 0 for p in pieces) == len(_all("plain", "secret")) + 1
    assert sum(p["length"] for p in pieces) == sum(p["doc_tokens"] for p in pieces if p["start"] == 0)


def test_empty_table_passes_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
