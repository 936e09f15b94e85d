"""The filter audit against counting in every order. All texts are made up for the tests."""

import random
from itertools import permutations

from circlegraph.llm.filter_audit import audit_filters, count_failures, shapley_weights

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def by_hand(docs, labels):
    """Applies the filters one after the other, in all orders, document by document."""
    texts = [t or "" for _, t, *_ in docs]

    def fails(i, text):
        words = text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": i is not None and any(j is not None and j < i and t == text for (j, *_), t in zip(docs, texts))}

    flags = [fails(i, t) for (i, *_), t in zip(docs, texts)]
    out = []
    for part in {d[2] or "" for d in docs}:
        mine = [(d, f) for d, f in zip(docs, flags) if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        rows = []
        for order in map("".join, permutations("ABCDE")):
            left, gone = mine, []
            for step, x in enumerate(order, 1):
                here = [m for m in left if m[1][x]]
                left = [m for m in left if not m[1][x]]
                lost = lambda k: sum(any(i == m[0][0] and l[k] == 1 for i, *l in labels) for m in here if m[0][0] is not None)
                rows.append([part, order, step, len(left), len(here), sum(m[1][x] for m in gone),
                             sum(m[1][x] and sum(m[1].values()) == 1 for m in mine), lost(0), lost(1)])
                total[x] += len(here)
                gone += here
        out += [(*r, total[r[1][r[2] - 1]]) for r in rows]
    return sorted(out)


def test_audit_matches_counting_by_hand(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(90)]
    text = lambda: " ".join(r.sample(words, r.choice((10, 60, 80)))) + r.choice(("", " # ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2, " w1" * 60))
    pool = [None, "", " \n", "Ü漢😀 x", *(text() for _ in range(15))]
    docs = [(r.randint(0, 60) if i % 9 else None, r.choice(pool), r.choice(("a", "b", "", None)), "n", 1) for i in range(120)]
    labels = [(i, r.choice((0, 1, None)), r.choice((0, 1, None))) for i in [*range(0, 60, 2), 4, 8, None]]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part string, failed int").repartition(3)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(count_failures(table, known)).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == by_hand(docs, labels)
    assert audit_filters(count_failures(table.limit(0), known.limit(0))).count() == 0


def test_shares_are_whole_and_complete():
    assert shapley_weights(1) == [[0, 1]]
    for n in (2, 3, 5):
        weights = shapley_weights(n)
        assert [sum(column) for column in zip(*weights)][1:-1] == [0] * (2**n - 2)  # only the full set counts in the sum
