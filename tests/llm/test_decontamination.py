"""Benchmark items found by proximity. All texts are made up for the tests."""

import random

from circlegraph.llm import decontamination


def test_every_item_is_near_its_own_text(spark):
    r = random.Random(9)
    texts = [" ".join(f"w{r.randint(0, 3000)}" for _ in range(n)) for n in (1, 2, 3, 4, 5, 12, 13, 33, 41, 80, 200, 1000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    items = docs.selectExpr("string(doc_id) item", "text").collect()
    index = decontamination.build_index(docs)
    near = decontamination.search(index, items, decontamination.WINDOW).where("not exact").collect()
    assert {(str(n["row"]), n["item"]) for n in near} >= {(str(i), str(i)) for i in range(len(texts))}


def test_long_edited_copies_match_but_not_across_documents(spark):
    words = [f"w{i}" for i in range(150)]
    edited = " ".join(f"{w} new" if i % 9 == 8 else w for i, w in enumerate(words))  # no passage of 13 words is left
    texts = [edited, " ".join(words[:75:2]), " ".join(words[1:75:2]), " ".join(words[75::2]), " ".join(words[76::2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = {r["doc_id"]: r["near_items"] for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert got == {0: ["7"], 1: [], 2: [], 3: [], 4: []}


def test_words_hit_equal_a_plain_search(spark):
    r = random.Random(21)
    text = lambda n, words: " ".join(r.choice(words) for _ in range(n))
    items = [text(n, "abc") for n in (1, 2, 3, 5, 8)] + [text(n, "ab") for n in (13, 14, 20)] + [text(13, "xyz"), "", None]
    docs = [text(r.randint(0, 60), "abcd") for _ in range(40)] + [text(9, "d") + " " + i for i in items if i] + ["", None]

    def plain(doc):
        words, hit, found = (doc or "").split(), set(), set()
        for name, item in enumerate(items):
            item = (item or "").split()
            size = min(decontamination.WINDOW, len(item))
            passages = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else ()
            for at in range(len(words)):
                if tuple(words[at : at + size]) in passages:
                    hit |= set(range(at, at + size))
                    found.add(str(name))
        return len(words), len(hit), sorted(found)

    got = decontamination.find_contamination(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {g["doc_id"]: (g["n_words"], g["n_hit"], g["items"]) for g in got.collect()} == {i: plain(d) for i, d in enumerate(docs)}
