"""Undirected pair keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_pair(a="user_id", b="friend_id") -> tuple[Column, Column]:
    """``(least, greatest)`` of two id columns, aliased ``user_a`` and ``user_b``."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.least(ca, cb).alias("user_a"), F.greatest(ca, cb).alias("user_b")


def pair_text(a="user_a", b="user_b") -> Column:
    """The pair as the text ``'a,b'``, used as a byte-order tie-break."""
    return F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string"))
