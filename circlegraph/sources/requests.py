"""Pair requests: query strings ``'a,b;c,d'`` turned into typed user pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two integers around one comma, spaces allowed around each number.
PIECE_PATTERN = r"^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *$"


def request_pieces(requests: DataFrame) -> DataFrame:
    """Every non-empty piece of every request, parsed where it can be.

    Columns ``request_id, kind, pos, piece, a, b`` where ``pos`` is the 1-based
    position among all pieces (empty ones counted) and ``a``/``b`` are null
    for a malformed piece.
    """
    exploded = requests.select(
        "request_id", "kind",
        F.posexplode(F.split(F.col("query"), ";", -1)).alias("pos0", "piece"),
    ).where(F.trim("piece") != "")
    ok = F.col("piece").rlike(PIECE_PATTERN)
    a = F.when(ok, F.regexp_extract("piece", PIECE_PATTERN, 1).try_cast("bigint"))
    b = F.when(ok, F.regexp_extract("piece", PIECE_PATTERN, 2).try_cast("bigint"))
    good = a.isNotNull() & b.isNotNull()
    return exploded.select(
        "request_id", "kind",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "piece",
        F.when(good, a).alias("a"),
        F.when(good, b).alias("b"),
    )


def parse_pair_requests(requests: DataFrame) -> DataFrame:
    """Well-formed pieces as ``request_id, kind, pos, user_a, user_b`` (``user_a <= user_b``)."""
    p = request_pieces(requests).where(F.col("a").isNotNull())
    return p.select(
        "request_id", "kind", "pos",
        F.least("a", "b").alias("user_a"),
        F.greatest("a", "b").alias("user_b"),
    )


def request_quarantine(requests: DataFrame) -> DataFrame:
    """Malformed pieces: ``request_id, pos, piece, reason``."""
    p = request_pieces(requests).where(F.col("a").isNull())
    reason = F.when(
        F.col("piece").rlike(PIECE_PATTERN), F.lit("id does not fit in 64 bits")
    ).otherwise(F.lit("not two integers separated by one comma"))
    return p.select("request_id", "pos", "piece", reason.alias("reason"))
