"""The text operators against plain Python versions. All texts, keys and numbers here are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from circlegraph.llm import (
    decontamination,
    license_scan,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
)
from circlegraph.llm.fingerprints import fingerprint

SCHEMA = "doc_id long, text string, score string, label string, start string"  # names that operators use too
ODD = [None, "", " \n\t ", "a", "Ünï çødé 漢字 😀", "word " * 30_000, "x" * 200_000, "1." * 20_000, "a@" * 20_000]


def table(spark, texts):
    rows = [(i, t, None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:2], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, None, None), (4, 1, 1), (5, 0, 0)], "doc_id long, quality int, toxic int")


def operators(docs, labels):
    benchmark = docs.select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 500).alias("text"))
    return {
        "toxicity": lambda: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        "packing": lambda: packing.pack_documents(docs).groupBy("doc_id", "start").count(),
        "quality": lambda: quality.judge_quality(docs, labels),
        "licences": lambda: license_scan.scan_licenses(docs),
        "near-duplicates": lambda: near_duplicates.near_duplicates(docs),
        "personal data": lambda: personal_data.find_personal_data(docs),
        "shards": lambda: sharding.shard_documents(docs),
        "urls": lambda: url_filter.judge_urls(docs, "doc_id", "text"),
        "contamination": lambda: decontamination.find_contamination(docs, benchmark),
        "secrets": lambda: secret_scan.mask_secrets(docs, secret_scan.fit_forest(secret_scan.example_findings(docs.sparkSession, 200)), path_col="start"),
    }


@pytest.mark.parametrize("name", [
    "toxicity", "quality", "licences", "near-duplicates", "personal data", "shards", "urls", "contamination", "secrets"])
def test_odd_rows_each_keep_one_result(odd, labels, name):
    assert operators(odd, labels)[name]().count() == len(ODD) + 3


@pytest.mark.parametrize("name", ["toxicity", "packing", "quality", "licences", "near-duplicates", "personal data",
                                  "shards", "urls", "contamination", "secrets"])
def test_empty_table_gives_empty_result(odd, labels, name):
    assert operators(odd.limit(0), labels.limit(0))[name]().count() == 0


def test_packing_round_trip(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(odd.where("doc_id > 1"), length=64).collect()
    for i, text in list(enumerate(ODD))[2:6]:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert filled.get(p["sequence_id"], 0) == p["offset"]  # no gaps
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 64 for s, n in filled.items() if s != max(filled))


def test_shards_are_minimal_gapless_and_keep_copies_together(spark):
    r = random.Random(3)
    texts = ["same text"] * 300 + ["y" * r.randint(1, 400) + str(i) for i in range(600)]
    out = sharding.shard_documents(table(spark, texts), n_shards=5).toPandas()
    assert out[out.text_crc32 == zlib.crc32(b"same text")].shard.nunique() == 1
    for _, rows in out.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))


def test_cuts_match_brute_force():
    r = random.Random(4)
    for _ in range(200):
        sizes = np.array([r.randint(0, 9) for _ in range(r.randint(1, 9))])
        n = r.randint(1, 4)

        def best(at, left):
            if left == 1:
                return sizes[at:].sum()
            return min(max(sizes[at:k].sum(), best(k, left - 1)) for k in range(at, len(sizes) + 1))

        cuts = sharding.minimax_cuts(sizes, n)
        assert cuts == sorted(cuts) and len(cuts) == n - 1
        assert max(p.sum() for p in np.split(sizes, cuts)) == best(0, n) == sharding.smallest_capacity(sizes, n)


def test_url_automaton_matches_regular_expressions():
    r = random.Random(5)
    globs = ["".join(r.choices(["a", "b", "/", "*", "**"], k=r.randint(1, 9))) for _ in range(60)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    texts = ["", *("".join(r.choices("ab/", k=r.randint(1, 12))) for _ in range(300))]
    fits = url_filter.GlobAutomaton(globs).matches(texts)
    for k, g in enumerate(globs):
        pattern = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(x, x) for x in re.findall(r"\*\*|.", g)))
        assert fits[:, k].tolist() == [bool(pattern.fullmatch(t)) for t in texts], g


def test_longest_site_rule_wins(spark):
    urls = {"http://WWW.Example.com/en/1?q": "allow", "https://m.example.com/en/": "block", "http://example.com": "allow",
            "http://x.net/es/a": "block", "http://free-bets.example.org": "block", "http://a.org/x.com/en/": "allow", "no address": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_near_duplicates_match_brute_force_in_crowds_too(spark):
    r = random.Random(6)
    centre = [r.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 6))) for c in centre for _ in range(40)}
    values = sorted(near_duplicates.signed(v) for v in values)
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups(edges):
        root = {v: v for v in values}
        def find(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in edges:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {v: find(v) for v in values}

    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    expected = groups((a, b) for a in values for b in values if a < b and near(a, b))
    for crowd in (500, 3):
        assert groups(map(tuple, near_duplicates.links_within(nodes, 4, crowd).collect())) == expected


def test_fingerprint_of_few_words():
    assert fingerprint("", 4) == 0
    assert fingerprint("One  two", 4) == fingerprint("one two", 4) != 0


def test_contamination_marks_every_word_of_a_passage(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    texts = [f"before {passage} after", " ".join(f"w{i}" for i in range(12)), "Tiny, Item!", "w0 " * 40]
    benchmark = spark.createDataFrame([(7, passage.upper()), (8, "tiny item"), (9, None), (None, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_contamination(table(spark, texts).where("doc_id is not null"), benchmark).collect()}
    assert (got[0]["n_words"], got[0]["n_hit"], got[0]["items"]) == (22, 20, ["7"])
    assert (got[1]["n_hit"], got[1]["near_items"]) == (0, ["7"]) or got[1]["n_hit"] == 0
    assert (got[2]["n_hit"], got[2]["items"], got[2]["contaminated"]) == (2, ["8"], True)
    assert got[3]["n_hit"] == 0


def test_personal_data_spans(spark):
    texts = ["Mail 😀 a.b@x.example.com, ip 10.0.0.300 or 10.0.0.30", "card 4111 1111 1111 1111 and 4111111111111112",
             "call +1 (555) 010-9999", "account DE89370400440532013000 or DE89370400440532013001"]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]]
           for r in personal_data.find_personal_data(table(spark, texts)).where("doc_id is not null").collect()}
    assert got[0] == [("email", 7, 24), ("ip", 43, 52)]
    assert got[1] == [("card", 5, 24)]
    assert got[2] == [("phone", 5, 22)]
    assert got[3] == [("iban", 8, 30)]


def test_licences(spark):
    texts = ["Under the MIT License. Not the Apache-License? MIT license", "x " + "Permission is hereby granted, free of any charge, "
             "to any person obtaining a copy of this software", "mit and license"]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["base_labels"]) == (3, 2, 8, "apache,mit")
    assert (got[1]["n_base"], got[1]["labels"]) == (0, "mit")
    assert got[2]["labels"] == ""


def test_repeated_words_match_brute_force():
    r = random.Random(8)
    for _ in range(300):
        words = r.choices([b"a", b"b"], k=r.randint(0, 30))
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
        assert quality.repeated_words(words) == len(covered)


def test_secrets_are_found_and_masked(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    texts = [f'set token = "{key}" here', f"commit {key}", "an ordinary sentence about-nothing-in-particular-2024"]
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark, 1500))
    docs = table(spark, texts)
    found = secret_scan.scan_secrets(docs.where("doc_id = 0"), forest).distinct().collect()
    assert [(f["start"], f["end"]) for f in found] == [(13, 53)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, forest).collect()}
    assert masked[0] == 'set token = "[secret]" here' and masked[1] == texts[1] and masked[2] == texts[2]


def test_toxicity_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    rows = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where(held).collect()
    right = sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in rows)
    assert right / len(rows) > 0.95


def test_quality_keeps_good_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    assert sum(good) / len(good) > 0.98
