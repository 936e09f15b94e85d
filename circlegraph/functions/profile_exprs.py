"""Profile-derived expressions: name-and-birth-date labels and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circlegraph.functions.parsing import parse_int64

# Ages are computed against a fixed year so results are reproducible.
AS_OF_YEAR = 2020


def profile_label(first="first_name", last="last_name", dob="dob") -> Column:
    """``first + ' ' + last + ':' + dob`` with null parts as empty text, verbatim."""
    def part(c):
        return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))

    return F.concat(part(first), F.lit(" "), part(last), F.lit(":"), part(dob))


def birth_year(dob="dob") -> Column:
    """The integer after the last '/' of the birth date (all of it without '/').

    Month and day are never validated, so ``13/45/1990`` gives 1990; text
    that is not a base-10 integer, and a null date, give null.
    """
    d = F.col(dob) if isinstance(dob, str) else dob
    year_text = F.substring_index(d, "/", -1)
    y = parse_int64(year_text)
    # A year outside the INT range cannot be an age; treat it as unparseable.
    return F.when(y.between(-2147483648 + 2020, 2147483647), y.cast("int"))


def age_from_year(year_col: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Whole years between the birth year and ``as_of_year`` (month and day ignored)."""
    return (F.lit(as_of_year) - year_col).cast("int")
