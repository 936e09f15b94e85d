"""One directory holding both adjacency and user-data lines.

A line with a tab is a friend list; any other non-blank line is a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlegraph.functions.parsing import parse_int64
from circlegraph.sources import adjacency as adj
from circlegraph.sources import profiles as prof


def classify_mixed(lines: DataFrame) -> DataFrame:
    """Tag each non-blank line with ``kind`` and whether its parser accepts it.

    ``lines`` has ``source, line_id, line``. Adds ``kind, user_id, accepted``
    and keeps the parsed list (``friends``) and profile fields so the two
    kinds can be split without a second parse.
    """
    nonblank = lines.where(~F.col("line").rlike(r"^\s*$"))
    is_list = F.col("line").contains("\t")
    a = adj.parse_adjacency_lines(nonblank.select("source", "line_id", "line"))
    a = a.select(
        "source", "line_id", "line",
        F.col("friends"),
        (F.col("status") == adj.STATUS_OK).alias("_list_ok"),
    )
    p = prof.parse_profile_lines(a)
    kind = F.when(is_list, F.lit("list")).otherwise(F.lit("profile"))
    uid = F.when(is_list, parse_int64(F.substring_index("line", "\t", 1))).otherwise(
        parse_int64(F.substring_index("line", ",", 1))
    )
    accepted = F.when(is_list, F.col("_list_ok")).otherwise(F.col("status") == prof.STATUS_OK)
    return p.select(
        "source", "line_id", kind.alias("kind"), uid.alias("user_id"),
        accepted.alias("accepted"), "friends", *prof.PROFILE_FIELDS,
    )


def mixed_lines(adjacency_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Union the two line tables as one input, remembering where each came from."""
    return adjacency_lines.select(
        F.lit("adjacency_lines").alias("source"), "line_id", "line"
    ).unionByName(
        profile_lines.select(F.lit("profile_lines").alias("source"), "line_id", "line")
    )


def read_mixed(lines: DataFrame) -> DataFrame:
    """``source, line_id, kind, user_id, accepted`` for every non-blank line."""
    return classify_mixed(lines).select("source", "line_id", "kind", "user_id", "accepted")


def split_mixed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted lists and profiles of a mixed input.

    Returns ``(adj, profiles)`` with ``line_id, user_id, friends`` and
    ``line_id, user_id`` plus the nine fields.
    """
    c = classify_mixed(lines).where("accepted")
    lists = c.where(F.col("kind") == "list").select("line_id", "user_id", "friends")
    profiles = c.where(F.col("kind") == "profile").select(
        "line_id", "user_id", *prof.PROFILE_FIELDS
    )
    return lists, profiles
