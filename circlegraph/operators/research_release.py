"""A release of the graph for research, without user ids and with coarse profiles."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlegraph.operators.graph import per_user

TRAITS = ["birth_decade", "state", "country"]

# What a released profile keeps, from the most telling level to none at all.
LEVELS = (("birth_decade", "state", "country"), ("birth_decade", "country"), ("country",), ())


def secret_column(edges: DataFrame, secret: str | None = None) -> Column:
    """The secret behind invented ids, random unless given.

    It is read from a table of one row, so that it appears neither in query
    plans nor in event logs.
    """
    row = edges.sparkSession.createDataFrame([(secret or secrets.token_hex(32),)], "secret string")
    return row.agg(F.first("secret")).scalar()


def with_pseudo_id(df: DataFrame, column: str, secret: Column, into: str = "pseudo_id") -> DataFrame:
    """Replace the 64-bit id in ``column`` by an invented one.

    Four Feistel rounds keyed with SHA-256 shuffle all 64-bit numbers. So two
    users never share an invented id, no table of ids has to be kept or
    joined, and whoever lacks the secret can't lead an id back to its user.
    """
    low = F.lit(0xFFFFFFFF)
    df = df.withColumns({"_l": F.shiftrightunsigned(column, 32), "_r": F.col(column).bitwiseAND(low)}).drop(column)
    for turn in range(4):
        digest = F.sha2(F.concat_ws(":", secret, F.lit(str(turn)), F.col("_r").cast("string")), 256)
        mixed = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        df = df.withColumns({"_l": F.col("_r"), "_r": F.col("_l").bitwiseXOR(mixed)})
    return df.withColumn(into, F.shiftleft("_l", 32).bitwiseOR(F.col("_r"))).drop("_l", "_r")


def coarse_profiles(people: DataFrame, at_least: int = 5) -> DataFrame:
    """``user_id`` and the traits a release may show, null where it may not.

    ``people`` has ``user_id`` and the traits. At each level in turn, users
    not yet released are released if ``at_least`` of them look alike; nulls
    are alike. Users with the same traits always go together, so the levels
    are decided on one row per combination of traits. Who fits no level is left out.
    """
    together = people.groupBy(F.struct(*TRAITS).alias("traits")).agg(F.count(F.lit(1)).alias("n"))
    shown = []
    for kept in LEVELS:
        types = people.schema
        view = F.struct(*[(F.col(f"traits.{t}") if t in kept else F.lit(None).cast(types[t].dataType)).alias(t) for t in TRAITS])
        seen = together.withColumn("view", view)
        alike = per_user(seen.groupBy("view").agg(F.sum("n").alias("n_alike")))
        seen = seen.join(alike, "view")
        shown.append(seen.where(F.col("n_alike") >= at_least).select("traits", "view"))
        together = seen.where(F.col("n_alike") < at_least).select("traits", "n")
    views = per_user(reduce(DataFrame.unionByName, shown))
    return people.select("user_id", F.struct(*TRAITS).alias("traits")).join(views, "traits").select("user_id", "view.*")


def release(edges: DataFrame, people: DataFrame, secret: Column, at_least: int = 5) -> tuple[DataFrame, DataFrame]:
    """The released profiles (``pseudo_id`` and traits) and edges (``pseudo_a < pseudo_b``).

    Edges cover all users, those without a released profile too. Both tables
    are dealt out and sorted by invented ids, so neither the order of rows nor that of an
    edge's ends tells anything. The shape of the graph is released as it is;
    someone who already knows a part of it may recognise that part.
    """
    profiles = with_pseudo_id(coarse_profiles(people, at_least), "user_id", secret).select("pseudo_id", *TRAITS)
    ends = with_pseudo_id(with_pseudo_id(edges.select("user_a", "user_b"), "user_a", secret, "_a"), "user_b", secret, "_b")
    links = ends.select(F.least("_a", "_b").alias("pseudo_a"), F.greatest("_a", "_b").alias("pseudo_b"))
    return (profiles.repartition("pseudo_id").sortWithinPartitions("pseudo_id"),
            links.repartition("pseudo_a", "pseudo_b").sortWithinPartitions("pseudo_a", "pseudo_b"))
