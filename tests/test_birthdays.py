"""Birthday reminders over made-up profiles."""

import datetime as dt

from circlegraph.operators.profiles import birthday_reminders
from circlegraph.sources.profiles import PROFILE_FIELDS


def test_birthdays_within_the_week(spark):
    born = {1: "12/26/1990", 2: " 1/01/2000 ", 3: "01/02/1980", 4: "13/45/1990", 5: "12/31/2020", 6: None, 7: "12/30/0000", 8: "12/30/1985"}
    fields = ", ".join(f"{c} string" for c in PROFILE_FIELDS)
    rows = [{"user_id": u, "line_id": u, "first_name": f"n{u}", "dob": d} for u, d in born.items()]
    rows += [{"user_id": 8, "line_id": 9, "first_name": None, "last_name": "z", "dob": "12/30/1986"}]  # the last line counts
    profiles = spark.createDataFrame(rows, f"user_id long, line_id long, {fields}")
    edges = spark.createDataFrame([(0, u) for u in born] + [(1, 2)], "user_a long, user_b long")
    got = sorted(tuple(r) for r in birthday_reminders(edges, profiles, "2020-12-26").collect())
    assert got == [
        (0, 1, dt.date(2020, 12, 26), 30, "n1 "), (0, 2, dt.date(2021, 1, 1), 21, "n2 "), (0, 8, dt.date(2020, 12, 30), 34, " z"),
        (1, 2, dt.date(2021, 1, 1), 21, "n2 "), (2, 1, dt.date(2020, 12, 26), 30, "n1 "),
    ]
