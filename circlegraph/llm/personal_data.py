"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

E-mail addresses, IP addresses, payment cards and international phone
numbers are found by pattern and confirmed by number ranges, lengths and the
Luhn checksum. Bank account numbers (IBAN) are proposed by shape and their
country's length, and confirmed by their mod-97 checksum. Words such as
"account" nearby raise a span's score; they never decide whether it is kept.

Only built-in DataFrame functions run here. All patterns use possessive
repeats and start at the beginning of a run, so their time and stack stay
bounded on texts of any length. Null texts count as empty and have no spans.
Empty tables give empty results; repeated rows are scanned alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Kind(NamedTuple):
    name: str
    pattern: str
    check: str
    score: float  # before context
    words: str  # context that supports it


#: Characters of a bank account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Account numbers in one piece or in groups of four, each as long as its country's are; of any length for other countries."""
    def rest(n: int) -> str:
        last = f" [A-Z0-9]{{{n % 4}}}" if n % 4 else ""
        return f"(?:[A-Z0-9]{{{n}}}|(?: [A-Z0-9]{{4}}){{{n // 4}}}{last})"

    known = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}{rest(n - 4)}" for n, c in IBAN_LENGTHS.items())
    others = (f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}"
              "(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3}+)?+)")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{others})(?![A-Za-z0-9])"


#: In the order in which spans are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "none", 0.9,
         "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "octets", 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?+[0-9]){15,}+", "luhn", 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "digits", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", iban_pattern(), "mod97", 0.6, "iban|bank|account|konto|compte|cuenta"),
)
N_BASE = 4
#: Added or taken away when supporting words are near or not, and how many characters on each side of a span are read.
CONTEXT, CONTEXT_CHARS = 0.1, 40
#: Neighbouring spans of a kind that can lie within ``CONTEXT_CHARS``; none is shorter than four characters.
NEIGHBOURS = CONTEXT_CHARS // 4
MATCH = "array<struct<kind_no:int,match:string,gap:int,before:string,after:string>>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def term(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), term), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the mod-97 checksum: its first four characters count last."""
    bare = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def confirmed(check: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if check == "octets":
        return ~found.rlike(r"(?<![0-9])0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if check == "luhn":
        return F.when(F.length(digits) <= 19, luhn(digits)).otherwise(False)
    if check == "digits":
        return F.length(digits).between(8, 15)
    if check == "mod97":
        return mod97(found)
    return F.lit(True)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``found``, its spans by kind and start.

    A span is ``kind_no, start, end, kind, score``. Positions count code
    points and ends are exclusive. Splitting a text at a pattern gives the
    stretches between its matches; the lengths of both, added up, place each match.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"),
    )
    matches = rows.select("*", *(
        F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)).alias(f"_m{i}") for i, k in enumerate(KINDS)))

    def placed(i: int, kind: Kind) -> Column:
        gaps = F.split("_text", kind.pattern, -1)
        around = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(f"_m{i}")).alias("before"), F.slice(gaps, F.lit(2), F.size(f"_m{i}")).alias("after"))
        each = F.zip_with(F.col(f"_m{i}"), around, lambda m, gap: F.struct(
            F.lit(i).alias("kind_no"), m.alias("match"), F.length(gap["before"]).alias("gap"),
            F.right(gap["before"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(gap["after"], F.lit(CONTEXT_CHARS)).alias("after")))
        return F.when(F.size(f"_m{i}") > 0, each).otherwise(F.array().cast(MATCH))

    spans = matches.select("_id", "_row", F.posexplode_outer(
        F.concat(*(placed(i, k) for i, k in enumerate(KINDS)))).alias("_no", "_span")).select("_id", "_row", "_no", "_span.*")
    along = Window.partitionBy("_row", "kind_no").orderBy("_no")
    # The text around a span can hold other spans of its kind.
    earlier = F.array_join(F.collect_list(F.concat("before", "match")).over(along.rowsBetween(-NEIGHBOURS, -1)), "")
    later = F.array_join(F.collect_list(F.concat("match", "after")).over(along.rowsBetween(1, NEIGHBOURS)), "")
    spans = spans.select(
        "*", F.sum(F.col("gap") + F.length("match")).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.concat_ws("\n", F.right(F.concat(earlier, "before"), F.lit(CONTEXT_CHARS)),
                    F.left(F.concat("after", later), F.lit(CONTEXT_CHARS))).alias("context"))

    def by_kind(value) -> Column:
        out = F.when(F.col("kind_no") == 0, value(KINDS[0]))
        for i, k in enumerate(KINDS[1:], 1):
            out = out.when(F.col("kind_no") == i, value(k))
        return out

    near = by_kind(lambda k: F.lower("context").rlike(rf"\b(?:{k.words})"))
    spans = spans.withColumn("score", by_kind(lambda k: F.lit(k.score)) + F.when(near, CONTEXT).otherwise(-CONTEXT))
    good = by_kind(lambda k: confirmed(k.check, F.col("match")))
    span = F.struct("kind_no", (F.col("end") - F.length("match")).alias("start"), "end",
                    by_kind(lambda k: F.lit(k.name)).alias("kind"), "score")
    return (
        spans.groupBy("_row", "_id").agg(F.sort_array(F.collect_list(F.when(good, span))).alias("found"))
        .select(F.col("_id").alias(id_col), "found")
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
