"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from circlegraph.plans import analytics as A
from circlegraph.plans.reference_sql import reference_sql
from circlegraph.streaming import jobs as S
from tests.compare import duck, duck_rows, spark_rows, diff

STREAMED = {
    "follower_counts_stream": S.follower_counts_stream,
    "friend_event_counts_hourly": S.friend_event_counts_hourly,
    "suggestion_candidates_from_stream": S.suggestion_candidates_from_stream,
}


def _query(name):
    return STREAMED.get(name) or getattr(A, name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, scale, sf001, odd_dir):
    base = sf001 if scale == "sf001" else odd_dir
    con = duck(base)
    cols, expected = duck_rows(con, reference_sql()[name])
    got = spark_rows(_query(name)(spark, base), cols)
    assert got == expected, diff(got, expected)
