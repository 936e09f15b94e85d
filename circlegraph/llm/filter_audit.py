"""How text filters overlap: what each one removes in any order, and its fair share of all removals.

Five filters are audited: too few words (A), too many repeated words (B), too
many capitals (C), symbols of markup or code (D), and copies of an earlier
document (E). Each text is read once and leaves only a bit for each failed
filter, a digest and its labels. All else follows from counts by part of the
corpus and set of failed filters.

For every set of filters, :func:`audit_filters` tabulates how many documents
the set removes together. What a filter removes at some step of some order is
the difference of two of these numbers. A filter's fair share is its Shapley
value: the additive model that fits the table best by least squares, with
Shapley's kernel as weights, under the constraint that the shares add up to
all removals. The normal equations are solved exactly, in fractions.

Null texts count as empty; a null part is the empty string; a null id is
nobody's earlier copy and has no labels. An id with several label rows has
every label among them. Repeated rows count each time, and the first id's rows
are never copies. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlegraph.llm.texts import map_texts

FILTERS = "ABCDE"
MIN_WORDS = 50
#: Least share of distinct words, and greatest share of capitals, in per cent.
DISTINCT_WORDS, CAPITALS = 65, 5
SYMBOLS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")


def failed_filters(texts: list[str]) -> dict[str, list]:
    """A bit for each failed filter but the last, and a digest by which copies are known."""
    failed, digests = [], []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        checks = (
            len(words) < MIN_WORDS,
            100 * len(set(words)) < DISTINCT_WORDS * len(words),
            100 * capitals > CAPITALS * len(text),
            len(data) != len(data.translate(None, SYMBOLS)),
        )
        failed.append(sum(1 << i for i, bad in enumerate(checks) if bad))
        digests.append(hashlib.sha256(data).digest())
    return {"failed": failed, "digest": digests}


def count_failures(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents by the set of filters they fail.

    ``labels`` holds ids with ``quality`` and ``toxic``. Copies are counted together before they
    meet, so a text that fills a third of the corpus is a few rows where its first id is found.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = map_texts(docs.select(F.struct(F.col(id_col).alias("id"), part.alias("part")).alias("_doc"), text_col),
                     "_doc", text_col, failed_filters, "failed int, digest binary").select("_doc.*", "failed", "digest")
    has = lambda c: F.max((F.coalesce(F.col(c), F.lit(0)) == 1).cast("int")).alias(c)
    known = labels.groupBy(F.col(id_col).alias("id")).agg(has("quality"), has("toxic"))
    kind = ["digest", "part", "failed", "quality", "toxic"]
    by_id = rows.join(known, "id", "left").groupBy("id", *kind).agg(F.count(F.lit(1)).alias("n"))
    alike = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("no_id"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("least"))
    first = F.min("least.id").over(Window.partitionBy("digest"))
    original = F.col("no_id") + F.when(F.col("least.id") == first, F.col("least.n")).otherwise(0)
    both = F.array(F.struct(F.col("failed"), F.col("original").alias("n")),
                   F.struct((F.col("failed") + _COPY).alias("failed"), (F.col("n") - F.col("original")).alias("n")))
    split = alike.withColumn("original", original).select("part", "quality", "toxic", F.inline(both)).where("n > 0")
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), *(F.coalesce(F.sum(F.when(F.col(c) == 1, F.col("n"))), F.lit(0)).alias(name)
                                         for c, name in (("quality", "good"), ("toxic", "toxic"))))


def shapley_weights(n: int) -> list[list[int]]:
    """``n!`` times the share of each of ``n`` filters, as whole weights of the removals of all ``2**n`` sets.

    Minimises the kernel-weighted squared error of the shares' sum over every
    set, with the shares of all filters adding up to the removals of the full set.
    """
    full = (1 << n) - 1
    kernel = [Fraction(0)] * (full + 1)
    for s in range(1, full):
        size = s.bit_count()
        kernel[s] = Fraction(n - 1, comb(n, size) * size * (n - size))
    rows = []  # left side: the shares and the constraint's multiplier; right side: a weight for each set
    for i in range(n):
        left = [sum(kernel[s] for s in range(full) if s >> i & 1 and s >> j & 1) for j in range(n)]
        rows.append([*map(Fraction, left), Fraction(1), *(kernel[s] if s >> i & 1 else Fraction(0) for s in range(full + 1))])
    rows.append([*[Fraction(1)] * n, Fraction(0), *(Fraction(s == full) for s in range(full + 1))])
    for c in range(n + 1):
        pivot = next(r for r in range(c, n + 1) if rows[r][c])
        rows[c], rows[pivot] = rows[pivot], rows[c]
        rows[c] = [x / rows[c][c] for x in rows[c]]
        for r in range(n + 1):
            if r != c and rows[r][c]:
                rows[r] = [x - rows[r][c] * y for x, y in zip(rows[r], rows[c])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step: what the step removes, and what it need not have.

    ``counts`` is as :func:`count_failures` returns it, bit ``i`` of ``failed`` standing for the
    ``i``-th letter of ``filters``. The result has ``n!`` orders of ``n`` steps, so keep ``n`` small.
    ``shapley`` is the filter's fair share times ``n!``: its removals summed over all orders.
    """
    n, full = len(filters), (1 << len(filters)) - 1
    by_set = lambda c: F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in range(full + 1)))
    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("all"), by_set("documents").alias("gone"), by_set("good").alias("good"), by_set("toxic").alias("bad"))
    share = lambda weights: sum((F.get("gone", F.lit(s)) * w for s, w in enumerate(weights) if w), F.lit(0).cast("long"))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = (
        parts.withColumn("shares", F.array(*map(share, shapley_weights(n))))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    )
    place = [F.instr("filter_order", letter) for letter in filters]
    bits = lambda which: sum((F.when(which(p), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))
    steps = steps.withColumn("before", bits(lambda p: p < F.col("step"))).withColumn("own", bits(lambda p: p == F.col("step")))
    after = F.col("before") + F.col("own")
    added = lambda c: F.get(c, after) - F.get(c, F.col("before"))
    return steps.select(
        "part", "filter_order", "step",
        (F.col("all") - F.get("gone", after)).alias("kept"),
        added("gone").alias("removed"),
        (F.get("gone", F.col("own")) - added("gone")).alias("redundant"),
        (F.get("gone", F.lit(full)) - F.get("gone", F.lit(full) - F.col("own"))).alias("unique_fails"),
        added("good").alias("good_lost"),
        added("bad").alias("toxic_lost"),
        F.get("shares", F.log2("own").cast("int")).alias("shapley"),
    )
