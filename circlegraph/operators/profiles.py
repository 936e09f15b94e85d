"""Profile selection, ages and labels, and the friend-age analytics.

Profiles joined to edges are keyed by the *friend* id, and a celebrity can
be the friend on a quarter of all edges. Those joins take the profiles
through :func:`~circlegraph.operators.graph.per_user`, so adaptive execution
splits the hot partition of the edge side (``spark.sql.adaptive.skewJoin.enabled``)
instead of one task receiving every celebrity edge; the aggregations after them are
algebraic (max, min, sum, count) and combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlegraph.functions.profile_exprs import AS_OF_YEAR, age_from_year, birth_year, profile_label
from circlegraph.operators.graph import both_directions, per_user, vertex_degrees
from circlegraph.operators.neighbourhood import pair_common_neighbours
from circlegraph.session import cut_lineage
from circlegraph.sources.profiles import PROFILE_FIELDS


def dedupe_by_key(df: DataFrame, key: str, order_col: str, keep: str = "last") -> DataFrame:
    """One row per ``key``: the row with the largest (``keep="last"``) or smallest ``order_col``.

    ``max``/``min`` over a struct led by ``order_col`` is a partial
    aggregate, so a key repeated on millions of rows never gathers them in
    one place.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    s = F.struct(F.col(order_col), *[F.col(c) for c in others])
    agg = F.max(s) if keep == "last" else F.min(s)
    return df.groupBy(key).agg(agg.alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in [order_col] + others]
    )


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Per user the profile on the last line in file order (largest ``line_id``)."""
    return dedupe_by_key(profiles, "user_id", "line_id", keep="last").select(
        "user_id", "line_id", *PROFILE_FIELDS
    )


def first_profiles(profiles: DataFrame) -> DataFrame:
    """Per user the profile on the first line in file order (smallest ``line_id``)."""
    return dedupe_by_key(profiles, "user_id", "line_id", keep="first").select(
        "user_id", "line_id", *PROFILE_FIELDS
    )


def first_lists(adj: DataFrame) -> DataFrame:
    """Per user the friend list on its first line (smallest ``line_id``)."""
    return dedupe_by_key(adj.select("user_id", "line_id", "friends"), "user_id", "line_id", keep="first")


def profile_ages(profiles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``line_id, user_id, birth_year, age`` for every profile row."""
    y = birth_year("dob")
    return profiles.select("line_id", "user_id", y.alias("birth_year")).withColumn(
        "age", age_from_year(F.col("birth_year"), as_of_year)
    )


def user_ages(profiles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``user_id, age`` with non-null ages only, from already de-duplicated profiles."""
    return profile_ages(profiles, as_of_year).where(F.col("age").isNotNull()).select("user_id", "age")


def profile_labels(profiles: DataFrame) -> DataFrame:
    """``user_id, label`` where label is ``first last:dob``."""
    return profiles.select("user_id", profile_label().alias("label"))


def friend_labels(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each edge-list row with the friend's label (null when the friend has no profile)."""
    return friend_details(edges, profiles, on_missing="keep").select(
        "line_id", "pos", "user_id", "friend_id", "label"
    )


def join_ages(adj: DataFrame, ages: DataFrame) -> DataFrame:
    """Each user's list with that user's own age (inner equi-join on ``user_id``).

    Both sides hold one row per user, so the shuffle join has no hot key.
    """
    return adj.join(ages.select("user_id", "age"), "user_id")


def friend_details(edges: DataFrame, profiles: DataFrame, on_missing: str = "error") -> DataFrame:
    """Each edge with the friend's ``label``.

    ``on_missing="error"`` fails the query on a friend without a profile,
    ``"drop"`` removes such edges and ``"keep"`` leaves the label null. The
    check sits inside the label expression, so it cannot be pruned away.
    """
    labels = per_user(profile_labels(current_profiles(profiles))).withColumnRenamed("user_id", "friend_id")
    if on_missing == "drop":
        return edges.join(labels, "friend_id", "inner")
    j = edges.join(labels, "friend_id", "left")
    if on_missing == "error":
        msg = F.concat(F.lit("friend without a profile: "), F.col("friend_id").cast("string"))
        return j.withColumn("label", F.coalesce(F.col("label"), F.raise_error(msg).cast("string")))
    if on_missing == "keep":
        return j
    raise ValueError(f"on_missing must be 'error', 'drop' or 'keep', not {on_missing!r}")


def max_friend_age(adj: DataFrame, profiles: DataFrame, direction: str = "in",
                   as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Age of each user's oldest friend, floored at 0: ``user_id, max_friend_age``.

    Uses each user's first list and first profile. ``direction="in"`` is the
    oldest-friend job: a user's age goes to everyone on their list, so the
    result for v is the oldest u that lists v. ``direction="out"`` is the
    oldest person on v's own list. Repeats and self-loops count like any
    entry; users with nobody aged get no row.
    """
    lists = first_lists(adj)
    ages = user_ages(first_profiles(profiles), as_of_year)
    if direction == "in":
        e = join_ages(lists, ages).select(F.explode("friends").alias("user_id"), "age")
    elif direction == "out":
        e = lists.select("user_id", F.explode("friends").alias("friend_id")).join(
            per_user(ages).withColumnRenamed("user_id", "friend_id"), "friend_id"
        ).select("user_id", "age")
    else:
        raise ValueError(f"direction must be 'in' or 'out', not {direction!r}")
    return e.groupBy("user_id").agg(
        F.greatest(F.max("age"), F.lit(0)).cast("int").alias("max_friend_age")
    )


def oldest_friend_details(adj: DataFrame, profiles: DataFrame,
                          as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """For each listed user, which lister is oldest: ``user_id, oldest_friend_id, oldest_age, label``.

    Ties on age go to the smallest id; the age is not floored.
    """
    lists = first_lists(adj)
    prof = first_profiles(profiles)
    aged = profile_ages(prof, as_of_year).where(F.col("age").isNotNull()).select("user_id", "age").join(
        profile_labels(prof), "user_id"
    )
    e = lists.join(aged, "user_id").select(
        F.explode("friends").alias("v"), F.col("user_id").alias("u"), "age", "label"
    )
    best = e.groupBy("v").agg(
        F.max(F.struct("age", (-F.col("u")).alias("neg_u"), "label")).alias("b")
    )
    return best.select(
        F.col("v").alias("user_id"),
        (-F.col("b.neg_u")).alias("oldest_friend_id"),
        F.col("b.age").cast("int").alias("oldest_age"),
        F.col("b.label").alias("label"),
    )


def friend_age_stats(edges: DataFrame, profiles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Age profile of each vertex's neighbours in G."""
    ages = per_user(user_ages(current_profiles(profiles), as_of_year)).withColumnRenamed("user_id", "friend_id")
    e = both_directions(edges).join(ages, "friend_id", "left")
    return e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_friends"),
        F.count("age").alias("n_with_age"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
        F.avg("age").alias("avg_age"),
    )


def _edges_with(edges: DataFrame, attrs: DataFrame, cols: list[str]) -> DataFrame:
    """Attach per-user attribute columns to both ends of each edge (``*_a`` and ``*_b``)."""
    attrs = per_user(attrs)
    a = attrs.select(F.col("user_id").alias("user_a"), *[F.col(c).alias(f"{c}_a") for c in cols])
    b = attrs.select(F.col("user_id").alias("user_b"), *[F.col(c).alias(f"{c}_b") for c in cols])
    return edges.join(a, "user_a").join(b, "user_b")


def age_gap_histogram(edges: DataFrame, profiles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``gap_bucket, n_edges``: age differences of friends in five-year buckets."""
    ages = user_ages(current_profiles(profiles), as_of_year)
    e = _edges_with(edges, ages, ["age"])
    gap = F.abs(F.col("age_a") - F.col("age_b"))
    return e.groupBy((F.floor(gap / 5) * 5).cast("int").alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("n_edges")
    )


def cross_country_edges(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``country_a <= country_b, n_edges`` over edges with both countries known."""
    c = current_profiles(profiles).where(F.col("country").isNotNull()).select("user_id", "country")
    e = _edges_with(edges, c, ["country"])
    return e.groupBy(
        F.least("country_a", "country_b").alias("country_a"),
        F.greatest("country_a", "country_b").alias("country_b"),
    ).agg(F.count(F.lit(1)).alias("n_edges"))


def friends_by_state(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per state (null is its own group): users, mean G-degree, edges inside the state."""
    prof = current_profiles(profiles).select("user_id", "state")
    deg = vertex_degrees(edges)
    users = prof.join(deg, "user_id", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(F.coalesce("degree", F.lit(0))).alias("avg_degree"),
    )
    e = _edges_with(edges, prof, ["state"]).where(F.col("state_a").eqNullSafe(F.col("state_b")))
    internal = e.groupBy(F.col("state_a").alias("state")).agg(F.count(F.lit(1)).alias("n_internal_edges"))
    return users.join(internal, users["state"].eqNullSafe(internal["state"]), "left").select(
        users["state"], "n_users", "avg_degree",
        F.coalesce("n_internal_edges", F.lit(0)).cast("bigint").alias("n_internal_edges"),
    )


def birth_date() -> F.Column:
    """The day in ``dob``, written month/day/year; null where there is no such day."""
    text = F.trim("dob")
    day = F.regexp_replace(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2").try_cast("date")
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"), day)


def duplicate_accounts(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs of users with one birth date and nearly the same name, and the friends they share.

    Names are compared in lower case without extra spaces, and may differ by
    one inserted, deleted or replaced character. Two such names become equal
    when at most one character is left out of each, so distinct names meet in
    a join on what is left and are never compared all with all. Returns ``user_a, user_b,
    name_distance, are_friends, n_common``.
    """
    full = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    people = cut_lineage(current_profiles(profiles).select(
        "user_id", birth_date().alias("born"), F.trim(F.regexp_replace(F.lower(full), " +", " ")).alias("name")
    ).where("born is not null and name != ''"))
    names = people.select("born", "name").distinct()
    size = F.length("name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size)))
    left = names.select("born", "name", F.explode(F.array_distinct(F.concat(F.array("name"), shorter))).alias("rest"))
    near = left.withColumnRenamed("name", "name_a").join(left.withColumnRenamed("name", "name_b"), ["born", "rest"]).where(
        (F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") == 1)
    ).select("born", "name_a", "name_b", F.lit(1).alias("name_distance")).distinct()
    same = names.select("born", F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("name_distance"))
    first = people.select("born", F.col("name").alias("name_a"), F.col("user_id").alias("u"))
    second = people.select("born", F.col("name").alias("name_b"), F.col("user_id").alias("v"))
    pairs = cut_lineage(
        near.unionByName(same).join(first, ["born", "name_a"]).join(second, ["born", "name_b"])
        .where((F.col("name_distance") == 1) | (F.col("u") < F.col("v")))
        .select(F.least("u", "v").alias("user_a"), F.greatest("u", "v").alias("user_b"), "name_distance"))
    friends = edges.select("user_a", "user_b", F.lit(True).alias("are_friends"))
    return pair_common_neighbours(pairs, edges, "user_a", "user_b").join(friends, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", "name_distance", F.coalesce("are_friends", F.lit(False)).alias("are_friends"), "n_common")


def birthday_reminders(edges: DataFrame, profiles: DataFrame, first_day: str, days: int = 7) -> DataFrame:
    """Friends whose birthday falls within ``days`` days from ``first_day``.

    One row per user and friend: ``user_id, friend_id, birthday, turning,
    friend_name``. Birth dates must be existing days written month/day/year;
    others give no reminder. Only profiles with a birthday in these days
    reach the join with the edges.
    """
    start = F.lit(first_day).cast("date")
    known = current_profiles(profiles).withColumn("born", birth_date()).where("born is not null")
    due = known.select(
        F.col("user_id").alias("friend_id"), "born",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))).alias("friend_name"),
        F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("birthday"),
    ).withColumn("turning", F.year("birthday") - F.year("born")).where(
        (F.month("born") == F.month("birthday")) & (F.day("born") == F.day("birthday")) & (F.col("turning") > 0))
    return both_directions(edges).join(per_user(due), "friend_id").select(
        "user_id", "friend_id", "birthday", "turning", "friend_name")


def namesake_labels(profiles: DataFrame) -> DataFrame:
    """Labels held by two or more users: ``label, n_users, user_ids``.

    ``collect_list`` runs only after the count filter has kept the shared
    labels, and a label is a name plus a birth date, so these groups stay
    small.
    """
    lab = profile_labels(current_profiles(profiles))
    counted = lab.groupBy("label").agg(F.count(F.lit(1)).alias("n_users")).where("n_users >= 2")
    return lab.join(counted, "label", "left_semi").groupBy("label").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.array_sort(F.collect_list("user_id")).alias("user_ids"),
    )


def duplicate_profile_ids(profiles: DataFrame) -> DataFrame:
    """Ids on two or more profile lines, and whether the copies differ."""
    fields = F.struct(*[F.col(c) for c in PROFILE_FIELDS])
    return profiles.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        (F.count_distinct(fields) > 1).alias("differs"),
    ).where("n_lines >= 2")


def missing_profile_friends(adj: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids owning or on a list with no profile at all: ``user_id, has_line, n_listed_by``."""
    owners = adj.select("user_id").distinct().withColumn("has_line", F.lit(True))
    listed = adj.select("user_id", F.explode("friends").alias("f")).where(
        F.col("user_id") != F.col("f")
    ).select(F.col("f").alias("v"), F.col("user_id").alias("by")).distinct().groupBy("v").agg(
        F.count(F.lit(1)).alias("n_listed_by")
    ).withColumnRenamed("v", "user_id")
    ids = adj.select("user_id").unionByName(adj.select(F.explode("friends").alias("user_id"))).distinct()
    missing = ids.join(profiles.select("user_id"), "user_id", "left_anti")
    return missing.join(owners, "user_id", "left").join(listed, "user_id", "left").select(
        "user_id",
        F.coalesce("has_line", F.lit(False)).alias("has_line"),
        F.coalesce("n_listed_by", F.lit(0)).cast("bigint").alias("n_listed_by"),
    )
