"""Licence notices in texts, by diagonal voting against templates.

Every pair of neighbouring words of every text is hashed and joined with the
hashed word pairs of the templates. A match at text position ``p`` and
template position ``q`` votes for the diagonal ``p - q``: an unbroken copy
puts all its votes on one diagonal, and a copy with words added or left out
spreads them over neighbouring ones. Diagonals that lie close together are
merged. A merged span is then verified: it counts when enough different word
pairs of its template stand in it, each no further out of place than merged
diagonals are apart. A pair that the text repeats counts once.

Short licence names must occur in full on a single diagonal, which makes
each vote count exact. Longer notices may differ in a fifth of their word pairs.

Only built-in DataFrame functions run here. The templates are constants of a
few hundred word pairs, so broadcasting them is bounded. Null texts count as
empty and have no words. Empty tables give an empty result; repeated ids are
separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlegraph.llm.texts import ascii_lower

#: Licence names that must occur word for word, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of licence notices, and the labels they show.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}

#: Share of a notice's word pairs that a span must cover.
COVER = 0.8
#: Diagonals at most this far apart belong to one span: the most words that may be added or left out between its pairs.
NEAR = 5

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def word_pairs(words: Column) -> Column:
    """An array of (word, next word), one for every word but the last."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.slice(words, F.lit(1), pairs).alias("a"), F.slice(words, F.lit(2), pairs).alias("b"))


def template_pairs(spark: SparkSession) -> DataFrame:
    """``hash, template, label, exact, pairs, at`` for every word pair of every template."""
    rows = [(t, label, exact) for group, exact in ((NAMES, True), (NOTICES, False)) for t, label in group.items()]
    words = F.split("template", " ")
    return (
        spark.createDataFrame(rows, "template string, label string, exact boolean")
        .select("*", (F.size(words) - 1).alias("pairs"), F.posexplode(word_pairs(words)).alias("at", "pair"))
        .select(F.xxhash64("pair").alias("hash"), "template", "label", "exact", "pairs", "at")
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words, the places of licence names, and the labels found.

    ``id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``. The ``base`` columns and word positions concern licence names;
    ``labels`` has those of notices too; ``score`` is the best covered share
    of any template.
    """
    words = words_of(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), words.alias("_words"))
    pairs = rows.select("_id", "_row", F.size("_words").cast("long").alias("n_words"),
                        F.posexplode_outer(word_pairs(F.col("_words"))).alias("_pos", "_pair"))
    # The first pair of each text stays even without a match, so every document keeps a row.
    votes = (
        pairs.withColumn("hash", F.xxhash64("_pair"))
        .join(F.broadcast(template_pairs(docs.sparkSession)), "hash", "left")
        .where(F.col("template").isNotNull() | (F.coalesce("_pos", F.lit(0)) == 0))
        .groupBy("_row", "_id", "n_words", "template", "label", "exact", "pairs", (F.col("_pos") - F.col("at")).alias("_diagonal"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "at")).alias("_places"))
    )
    merged = F.bit_or("_places").over(Window.partitionBy("_row", "template").orderBy("_diagonal").rangeBetween(0, NEAR))
    places = F.when(F.col("exact"), F.col("_places")).otherwise(merged)
    spans = votes.withColumn("_cover", F.coalesce(F.bit_count(places) / F.col("pairs"), F.lit(0.0))).withColumn(
        "_start", F.col("_diagonal").cast("long"))
    name = F.col("exact") & (F.col("_cover") == 1)
    found = name | (~F.col("exact") & (F.col("_cover") >= COVER))
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("_row", "_id", "n_words").agg(
        F.count(F.when(name, 1)).alias("n_base"),
        F.min(F.when(name, F.col("_start"))).alias("first_word"),
        F.max(F.when(name, F.col("_start"))).alias("last_word"),
        labels(name).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("_cover"))), F.lit(0.0)).alias("score"),
    ).drop("_row").withColumnRenamed("_id", id_col)
