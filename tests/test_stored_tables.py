"""The jobs that keep the stored tables, over the given inputs and over small made-up ones."""

import pytest
from circlegraph.operators.suggestions import ranking_quality

INPUTS = ("adjacency_lines", "profile_lines", "profile_changes")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_ranking_quality_counts_ties_half(spark):
    rows = [("m", float(i % 37), i % 3 == 0) for i in range(500)]
    values = spark.createDataFrame([(m, v, int(a)) for m, v, a in rows], "measure string, value double, accepted int")
    good, bad = [v for _, v, a in rows if a], [v for _, v, a in rows if not a]
    share = sum((x > y) + (x == y) / 2 for x in good for y in bad) / len(good) / len(bad)
    for pieces in (2, 200):
        got = {r.measure: tuple(r)[1:] for r in ranking_quality(values, ["m", "none"], pieces).collect()}
        assert got == {"m": (len(good), len(bad), pytest.approx(share)), "none": (0, 0, None)}
