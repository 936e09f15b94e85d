"""The research release: what it shows, and that nothing leads back to users."""

from collections import Counter

import pytest
from circlegraph.operators import research_release as research


def _shown(people, at_least=5):
    """Level by level in plain Python: user -> released traits."""
    left, out = dict(people), {}
    for keep in ((1, 1, 1), (1, 0, 1), (0, 0, 1), (0, 0, 0)):
        view = {u: tuple(v if k else None for v, k in zip(t, keep)) for u, t in left.items()}
        n = Counter(view.values())
        out |= {u: v for u, v in view.items() if n[v] >= at_least}
        left = {u: t for u, t in left.items() if u not in out}
    return out


@pytest.mark.parametrize("groups", [[5, 4, 4, 4, 3, 2], [4], [1] * 9, []])
def test_levels(spark, groups):
    traits = [(1980, "NY", "US"), (1980, "LA", "US"), (1980, None, "US"), (None, None, None), (1990, "NY", "US"), (None, "B", "DE"),
              (1970, "x", "FR"), (1970, "y", "FR"), (1970, None, None)]
    people = {100 * g + i: t for g, (n, t) in enumerate(zip(groups, traits)) for i in range(n)}
    table = spark.createDataFrame([(u, *t) for u, t in people.items()], "user_id long, birth_decade int, state string, country string")
    assert {r[0]: tuple(r)[1:] for r in research.coarse_profiles(table).collect()} == _shown(people)


def test_invented_ids_are_unique_and_need_the_secret(spark):
    ids = [0, 1, -1, 2**63 - 1, -2**63, 2**32, 2**32 - 1, *range(5000, 9000)]
    users = spark.createDataFrame([(i, i) for i in ids], "user_id long, own long")
    made = {}
    for secret in ("made-up-one", "made-up-two"):
        table = research.with_pseudo_id(users, "user_id", research.secret_column(users, secret))
        assert secret not in table._jdf.queryExecution().toString()
        made[secret] = {r.own: r.pseudo_id for r in table.collect()}
        assert len(set(made[secret].values())) == len(ids)
    assert not set(made["made-up-one"].items()) & set(made["made-up-two"].items())
    places = [made["made-up-one"][i] for i in range(5000, 9000)]
    rising = sum(a < b for a, b in zip(places, places[1:]))
    assert 1800 < rising < 2200
