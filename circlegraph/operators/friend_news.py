"""News about friends: which friendships a user's friends began."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlegraph.operators.friendship_events import friendships_as_of
from circlegraph.operators.graph import both_directions, per_user


def friend_news(events: DataFrame, profiles: DataFrame, first_day: datetime.date, days: int = 7) -> DataFrame:
    """Friendships begun in a period and standing at its end, for every friend of the two users.

    ``user_id, user_a, user_b, since, n_known, name_a, name_b``; ``n_known``
    tells how many of the two are the informed user's friends. ``profiles``
    holds one row per user. Days are UTC days.
    """
    standing = friendships_as_of(events, str(first_day + datetime.timedelta(days=days)))
    new = standing.where(F.col("since") >= F.lit(str(first_day)).cast(standing.schema["since"].dataType))
    ends = new.select("user_a", "user_b", "since", F.explode(F.array("user_a", "user_b")).alias("x"))
    told = ends.join(both_directions(standing, "x", "user_id"), "x").where("user_id != user_a and user_id != user_b")
    news = told.groupBy("user_id", "user_a", "user_b", "since").agg(F.count(F.lit(1)).cast("int").alias("n_known"))
    part = lambda c: F.coalesce(F.col(c), F.lit(""))
    names = per_user(profiles.select("user_id", F.concat(part("first_name"), F.lit(" "), part("last_name")).alias("name")))
    for end in ("a", "b"):
        news = news.join(names.withColumnsRenamed({"user_id": f"user_{end}", "name": f"name_{end}"}), f"user_{end}", "left")
    return news.select("user_id", "user_a", "user_b", "since", "n_known", "name_a", "name_b")
