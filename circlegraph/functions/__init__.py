"""Column expressions shared by the parsers and operators."""

from circlegraph.functions.parsing import (
    is_int64_text,
    parse_int64,
    strip_trailing_ws,
)
from circlegraph.functions.profile_exprs import (
    AS_OF_YEAR,
    age_from_year,
    birth_year,
    profile_label,
)
from circlegraph.functions.pairs import pair_text, ordered_pair

__all__ = [
    "AS_OF_YEAR",
    "age_from_year",
    "birth_year",
    "is_int64_text",
    "ordered_pair",
    "pair_text",
    "parse_int64",
    "profile_label",
    "strip_trailing_ws",
]
