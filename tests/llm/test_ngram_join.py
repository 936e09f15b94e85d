"""The n-gram join against comparing all pairs. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from circlegraph.llm import ngram_join
from circlegraph.llm.texts import split_matches, without_matches


def compared_by_hand(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(docs):
        least[find(i)] = min(least.get(find(i), key), key)
    return sorted((key, len(s), least[find(i)]) for i, ((key, _), s) in enumerate(zip(docs, sets)))


@pytest.mark.parametrize("crowd, block", [(32, 256), (3, 4)])
def test_components_match_comparing_all_pairs(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(ngram_join.meetings, "__defaults__", (crowd,))
    monkeypatch.setattr(ngram_join.links, "__defaults__", (block,))
    r = random.Random(crowd)
    words = [f"W{i}é" for i in range(300)]
    passage = r.choices(words, k=40)
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c d e", "漢 字 😀 x y z", "word " * 3000]
    for _ in range(12):
        base = r.choices(words, k=r.choice((6, 30, 120))) + r.choice(([], passage))
        for _ in range(r.choice((1, 3, 12))):
            copy = [*base]
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(r.choice((" ", "\n")).join(copy))
    docs = [(3 * i + 5, t) for i, t in enumerate(texts)]
    r.shuffle(docs)
    table = spark.createDataFrame([(*d, "n", 1, 2) for d in docs], "doc_id long, text string, node string, row int, k int").repartition(5)
    assert sorted(map(tuple, ngram_join.join_similar(table).collect())) == compared_by_hand(docs)


def test_rows_without_id_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "x y"), (None, None), (4, "x y"), (4, "x y")], "doc_id long, text string")
    got = [tuple(r) for r in ngram_join.join_similar(table).collect()]
    assert sorted(got, key=repr) == [(4, 1, 4), (4, 1, 4), (None, 0, None), (None, 1, 4)]
    assert ngram_join.join_similar(table.limit(0)).count() == 0


def test_shingle_sets_are_never_stored(spark, monkeypatch):
    kept, stored = [], ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: kept.append(df.schema.simpleString()) or stored(df, name))
    table = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a few words that all of them share").alias("text"))
    assert ngram_join.join_similar(table).where("component_id = 0").count() == 40
    assert kept and not any("array" in schema for schema in kept)


def test_split_matches_lose_nothing(spark):
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "key")
    rows = spark.range(5000).select(F.when(F.col("id") != 8, F.col("id")).alias("key"))
    possible, others = split_matches(rows, keys, "key")
    assert keys.join(possible, "key", "left_anti").count() == 0 and possible.count() < 800
    assert possible.count() + others.count() == 5000
    assert without_matches(rows, keys, "key").count() == 5000 - keys.count()
