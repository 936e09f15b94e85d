"""Strict text-to-id parsing as JVM-side column expressions.

Spark's own ``cast`` is too lenient for ids: it truncates ``"1.5"`` to 1
outside ANSI mode and trims any white space. The text formats here define
an id as a base-10 integer that fits in 64 bits, with spaces allowed
around it, so the check is a regular expression plus an overflow-safe
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only.
INT64_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing space characters (not tabs or CR)."""
    return F.trim(_col(c))


def is_int64_text(c) -> Column:
    """True when the text, after trimming spaces, is a base-10 64-bit integer."""
    t = strip_spaces(c)
    return t.rlike(INT64_PATTERN) & t.try_cast("bigint").isNotNull()


def parse_int64(c) -> Column:
    """The text as a BIGINT after trimming spaces, or null when it is not one."""
    t = strip_spaces(c)
    return F.when(t.rlike(INT64_PATTERN), t.try_cast("bigint"))


def strip_trailing_ws(c) -> Column:
    """Remove trailing white space, carriage returns included."""
    return F.regexp_replace(_col(c), r"\s+$", "")
