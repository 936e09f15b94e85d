"""Licence names against a plain search, and notices that only seem to be there. All texts are made up for the tests."""

import random
import re

from circlegraph.llm.license_scan import NAMES, NOTICES, scan_licenses


def _scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r["doc_id"]: r for r in scan_licenses(docs).collect()}


def test_names_match_a_plain_search(spark):
    r = random.Random(4)
    parts = ["GNU", "general", "public", "License", "apache", "CC", "by", "mit", "x", "Ünï", "\n", "gnu general public license", "CC-BY"]
    texts = [r.choice((" ", ", ", "-")).join(r.choices(parts, k=r.randint(0, 25))) for _ in range(300)]
    got = _scan(spark, texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for name, label in NAMES.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
        assert tuple(got[i])[1:6] == (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                                      ",".join(sorted({label for _, label in places}))), text


def test_notices_are_verified(spark):
    assert [r["labels"] for r in _scan(spark, ["rights reserved rights reserved", "the license " * 9, "All rights reserved."]).values()].count("") == 2
    r = random.Random(5)
    texts, expected = [], []
    for notice, label in NOTICES.items():
        words = notice.split()
        if len(words) > 11:
            for _ in range(5):
                copy = [*words]
                copy.insert(r.randrange(1, len(copy)), "really")  # breaks one pair
                texts.append("start " + " ".join(copy) + " end")
                expected.append(label)
            texts.append(" ".join(w for pair in zip(words[::2], words[1::2]) for w in (*pair, "or")))  # every second pair is gone
            expected.append("")
    got = _scan(spark, texts)
    assert [got[i]["labels"] for i in range(len(texts))] == expected
