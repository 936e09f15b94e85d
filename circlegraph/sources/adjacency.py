"""Adjacency-list text: ``<user>\\t<friend>,<friend>,...`` per line.

Rules (one line at a time, no state across lines):

* trailing white space (spaces, carriage returns) is stripped; a line that
  is then empty is *blank* and skipped;
* the line splits on tabs: field 1 is the user id, field 2 the friend list,
  later fields (``src=import``) are ignored;
* a missing or empty field 2 means the user has *no friends*; such a line
  gives no row but is not malformed;
* field 2 splits on commas, elements are trimmed of spaces and empty
  elements at the end are dropped;
* the user id and every element must be base-10 64-bit integers; otherwise
  the whole line is *malformed* and goes to the quarantine with a reason.

Repeats and self-loops inside a list are kept in written order, and a user
may own several lines; later operators decide what they mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlegraph.functions.parsing import is_int64_text, strip_trailing_ws

# A comma-separated list of base-10 integers, spaces allowed around each. The
# possessive repeats keep the matcher from recursing, so lists can have any length.
LIST_PATTERN = r"^ *+[+-]?+[0-9]++ *+(?:, *+[+-]?+[0-9]++ *+)*+$"

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_NO_FRIENDS = "no_friends"
STATUS_MALFORMED = "malformed"


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Classify every raw line: adds ``user_id, friends, status, reason``.

    ``lines`` needs a ``line`` column; all its other columns are kept.
    """
    s = strip_trailing_ws("line")
    fields = F.split(s, "\t", 3)
    uid_text = F.trim(F.get(fields, 0))
    # Trailing empty elements (after trimming spaces) are dropped.
    list_text = F.regexp_replace(F.get(fields, 1), r"[ ,]+$", "")
    has_friends = list_text.isNotNull() & (list_text != "")
    elems = F.transform(F.split(list_text, ",", -1), lambda x: F.trim(x))
    # One pattern checks the whole list; the per-element overflow check only
    # runs for the rare lists that hold a 19-digit number.
    elems_ok = F.when(~list_text.rlike(LIST_PATTERN), F.lit(False)).when(
        ~list_text.rlike("[0-9]{19}"), F.lit(True)
    ).otherwise(F.forall(elems, lambda x: x.try_cast("bigint").isNotNull()))
    has_empty = F.exists(elems, lambda x: x == "")
    uid_ok = is_int64_text(uid_text)

    status = (
        F.when(s == "", F.lit(STATUS_BLANK))
        .when(~uid_ok, F.lit(STATUS_MALFORMED))
        .when(~has_friends, F.lit(STATUS_NO_FRIENDS))
        .when(~elems_ok, F.lit(STATUS_MALFORMED))
        .otherwise(F.lit(STATUS_OK))
    )
    reason = (
        F.when(s == "", F.lit(None))
        .when(~uid_ok, F.concat(F.lit("user id is not a 64-bit integer: '"), uid_text, F.lit("'")))
        .when(~has_friends, F.lit(None))
        .when(has_empty, F.lit("empty element inside the friend list"))
        .when(~elems_ok, F.lit("friend element is not a 64-bit integer"))
    )
    return lines.select(
        "*",
        F.when(uid_ok, uid_text.try_cast("bigint")).alias("user_id"),
        F.when(uid_ok & has_friends & elems_ok,
               F.split(list_text, ",", -1).try_cast("array<bigint>")).alias("friends"),
        status.alias("status"),
        reason.alias("reason"),
    )


def read_adjacency(lines: DataFrame) -> DataFrame:
    """Typed friend lists: one row per well-formed line with at least one friend.

    Columns ``line_id, user_id, friends``.
    """
    return (
        parse_adjacency_lines(lines.select("line_id", "line"))
        .where(F.col("status") == STATUS_OK)
        .select("line_id", "user_id", "friends")
    )


def adjacency_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with the problem named: ``line_id, file_name, line, reason``."""
    return (
        parse_adjacency_lines(lines.select("line_id", "file_name", "line"))
        .where(F.col("status") == STATUS_MALFORMED)
        .select("line_id", "file_name", "line", "reason")
    )


class MalformedInputError(ValueError):
    """Raised by the strict readers when an input line cannot be parsed."""


def read_adjacency_strict(lines: DataFrame) -> DataFrame:
    """As :func:`read_adjacency`, but any malformed line fails the run.

    The check is one filtered scan that stops at the first bad line; the
    error names its ``line_id`` and reason.
    """
    bad = adjacency_quarantine(lines).select("line_id", "reason").limit(1).collect()
    if bad:
        raise MalformedInputError(
            f"malformed adjacency line line_id={bad[0]['line_id']}: {bad[0]['reason']}"
        )
    return read_adjacency(lines)
