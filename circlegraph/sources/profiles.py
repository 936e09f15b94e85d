"""User-data text: ten comma-separated fields, no header, no quoting.

``id, first name, last name, address, city, state, zipcode, country,
username, date of birth``. Addresses may contain commas, so names are
counted from the left and the last six fields from the right; whatever lies
between is the address. Lines with fewer than ten fields keep id, names and
(with four or more fields) the last field as the birth date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlegraph.functions.parsing import parse_int64

PROFILE_FIELDS = [
    "first_name", "last_name", "address", "city", "state",
    "zipcode", "country", "username", "dob",
]

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_MALFORMED = "malformed"


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Classify every raw line: adds ``user_id``, the nine fields, ``status, reason``."""
    line = F.col("line")
    blank = line.rlike(r"^\s*$")
    parts = F.split(line, ",", -1)
    n = F.size(parts)
    uid = parse_int64(F.get(parts, 0))
    wide = n >= 10

    def from_right(k):
        # k = 1 is the last field
        return F.when(wide, F.element_at(parts, -k))

    address = F.when(wide, F.array_join(F.slice(parts, 4, n - 9), ","))
    dob = F.when(wide, F.element_at(parts, -1)).when(n >= 4, F.element_at(parts, -1))
    status = (
        F.when(blank, F.lit(STATUS_BLANK))
        .when(uid.isNull() | (n < 2), F.lit(STATUS_MALFORMED))
        .otherwise(F.lit(STATUS_OK))
    )
    reason = (
        F.when(blank, F.lit(None))
        .when(uid.isNull(), F.concat(F.lit("user id is not a 64-bit integer: '"),
                                     F.trim(F.get(parts, 0)), F.lit("'")))
        .when(n < 2, F.lit("only one field"))
    )
    return lines.select(
        "*",
        uid.alias("user_id"),
        F.get(parts, 1).alias("first_name"),
        F.get(parts, 2).alias("last_name"),
        address.alias("address"),
        from_right(6).alias("city"),
        from_right(5).alias("state"),
        from_right(4).alias("zipcode"),
        from_right(3).alias("country"),
        from_right(2).alias("username"),
        F.when(dob != "", dob).alias("dob"),
        status.alias("status"),
        reason.alias("reason"),
    )


def read_profiles(lines: DataFrame) -> DataFrame:
    """Typed profiles, one row per well-formed line (repeated ids each keep theirs).

    Columns ``line_id, user_id`` and the nine text fields, verbatim.
    """
    return (
        parse_profile_lines(lines.select("line_id", "line"))
        .where(F.col("status") == STATUS_OK)
        .select("line_id", "user_id", *PROFILE_FIELDS)
    )


def profile_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed non-blank lines: ``line_id, file_name, line, reason``."""
    return (
        parse_profile_lines(lines.select("line_id", "file_name", "line"))
        .where(F.col("status") == STATUS_MALFORMED)
        .select("line_id", "file_name", "line", "reason")
    )
