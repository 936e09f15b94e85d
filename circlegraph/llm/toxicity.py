"""Toxicity scores and offending spans, learned from documents labelled as a whole.

Words and word starts that occur almost only in toxic labelled documents are
evidence; starts catch inflected and compound words. In the labelled
documents, tokens with evidence are tagged as offending where the document is
toxic, and a linear-chain conditional random field learns from these tagged
tokens. Its forward-backward marginals give each token of every text a
probability; a document's score comes from their sum, and its offending
spans are the tokens above one half.

The model is fitted on about ``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled
documents at most, near copies counted once. Null and empty texts get the score of a
text without evidence. Labels other than 0 and 1 are left out. Without
labelled documents of both kinds every score is 0. An empty table gives an
empty result; repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from circlegraph.llm.span_tagger import LENGTH, LEVELS, SpanTagger, sigmoid
from circlegraph.llm.texts import about, map_texts, stored

#: About the most labelled documents of each kind that the model is fitted on.
TOXIC_ROWS, CLEAN_ROWS = 2000, 4000
#: Lengths of word starts; a whole word ends in ``$``.
STARTS = range(3, 9)
#: Least toxic documents with a word start, least log-likelihood gain, and most such starts kept.
LEAST_DOCS, LEAST_GAIN, MOST_STARTS = 4, 12.0, 20_000
#: Words whose code is remembered per task.
REMEMBERED = 300_000

WORD = re.compile(r"[^\W\d_]+")


def starts_of(word: str) -> list[str]:
    return [word[:k] for k in STARTS if k <= len(word)] + [word + "$"]


def family(text: str) -> int:
    """Equal for most near copies: the smallest hash of any five neighbouring words."""
    words = text.lower().split()
    return min((xxh64_intdigest(" ".join(words[i : i + 5])) >> 1 for i in range(max(1, len(words) - 4))), default=0)


def word_evidence(known: DataFrame) -> dict[str, int]:
    """Evidence levels of word starts, from labelled rows ``toxic, text``.

    A start counts by how much likelier it is in toxic documents. Longer
    starts that continue a toxic one are kept as well, as they may clear it.
    """
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update({s for w in set(WORD.findall(text.lower())) for s in starts_of(w)})
        every = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(every, pa.string()), *(pa.array([seen[k][s] for s in every], pa.int64()) for k in (1, 0))], ["start", "t", "c"])

    counts = stored(
        known.select("toxic", "text").mapInArrow(count, "start string, t long, c long")
        .groupBy("start").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where("t + c >= 3"), "word-starts")
    share = F.col("t") / (F.col("t") + F.col("c"))
    usual = toxic / (toxic + clean)
    gain = F.col("t") * F.log(share / usual) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - usual))).otherwise(0)
    roots = counts.where((F.col("t") >= LEAST_DOCS) & (share > 0.8)).where(gain > LEAST_GAIN).orderBy(F.desc(gain), "start").limit(MOST_STARTS)
    roots = roots.select(F.col("start").alias("root")).cache()
    longer = counts.select("*", F.explode(F.transform(F.array(*map(F.lit, STARTS)), lambda k: F.substring("start", F.lit(1), k))).alias("root"))
    under = longer.join(F.broadcast(roots), "root", "left_semi").drop("root").unionByName(
        counts.join(F.broadcast(roots), counts["start"] == roots["root"], "left_semi")).distinct()
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor(odds)))
    rows = under.orderBy(F.desc(F.col("t") + F.col("c")), "start").limit(10 * MOST_STARTS).select("start", level.alias("level")).collect()
    roots.unpersist()
    return {r["start"]: int(r["level"]) for r in rows}


class WordCodes(dict):
    """The evidence level of each word: that of its longest known start."""

    def __init__(self, evidence: dict[str, int]):
        super().__init__()
        self.evidence = evidence

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        known = [self.evidence[s] for s in starts_of(word.lower()) if s in self.evidence]
        self[word] = code = known[-1] if known else 0
        return code

    def sequences(self, text: str) -> np.ndarray:
        words = WORD.findall(text)
        codes = np.zeros(-(-len(words) // LENGTH) * LENGTH, np.int8)
        codes[: len(words)] = np.fromiter(map(self.__getitem__, words), np.int8, len(words))
        return codes.reshape(-1, LENGTH)


class ToxicityModel:
    """Scores whole texts. Sequences without any evidence add nothing to a score."""

    def __init__(self, evidence: dict[str, int], tagger: SpanTagger, scale: tuple[float, float]):
        self.evidence, self.tagger, self.scale = evidence, tagger, scale

    def score(self, texts: list[str], codes: WordCodes | None = None) -> dict[str, object]:
        codes = WordCodes(self.evidence) if codes is None else codes
        found = [(i, k, s) for i, t in enumerate(texts) for s_all in [codes.sequences(t)]
                 for k in np.flatnonzero(s_all.any(axis=1)) for s in [s_all[k]]]
        expected = np.zeros(len(texts))
        spans: list[list[dict]] = [[] for _ in texts]
        if found:
            marginals = self.tagger.marginals(np.array([s for _, _, s in found]))
            offending: dict[int, dict[int, float]] = {}
            for (i, k, _), p in zip(found, marginals):
                expected[i] += p.sum()
                for at in np.flatnonzero(p >= 0.5):
                    offending.setdefault(i, {})[int(k) * LENGTH + int(at)] = float(p[at])
            for i, places in offending.items():
                spans[i] = [{"start": m.start(), "end": m.end(), "probability": places[n]}
                            for n, m in enumerate(WORD.finditer(texts[i])) if n in places]
        return {"score": sigmoid(self.scale[0] + self.scale[1] * np.log(expected + 0.01)), "spans": spans}


def fit_scale(expected: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the logarithm of the expected number of offending tokens."""
    x = np.column_stack([np.ones(len(expected)), np.log(expected + 0.01)])
    w = np.zeros(2)
    for _ in range(30):
        p = sigmoid(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on the labelled documents; ``labels`` holds ids with 1 for toxic and 0 for clean ones."""
    marks = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("toxic")).where(F.col(id_col).isNotNull())
    pick = lambda kind, n: about(marks.where(F.col("toxic") == kind), n)
    sample = pick(1, TOXIC_ROWS).unionByName(pick(0, CLEAN_ROWS))  # about as many rows as the two limits
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    alike = F.pandas_udf(lambda t: pd.Series([family(x) for x in t]), "long")
    known = stored(
        texts.join(F.broadcast(sample), id_col).select("toxic", "text", alike("text").alias("family"))
        .dropDuplicates(["family"]).select("toxic", "text"), "labelled-texts")
    evidence = word_evidence(known)
    if not evidence:
        return ToxicityModel({}, SpanTagger(), (-40.0, 0.0))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(evidence)
        for batch in batches:
            every = [codes.sequences(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in every], pa.int64()),
                 pa.array([s[s.any(axis=1)].tobytes() for s in every], pa.binary())], ["toxic", "n", "codes"])

    rows = known.mapInArrow(code, "toxic int, n long, codes binary").toPandas()
    some = [np.frombuffer(c, np.int8).reshape(-1, LENGTH) for c in rows["codes"]]
    of = np.repeat(np.arange(len(rows)), [len(s) for s in some])
    codes = np.concatenate([np.zeros((1, LENGTH), np.int8), *some])
    toxic = rows["toxic"].to_numpy()
    tags = ((codes > 0) & np.concatenate([[0], toxic[of]]).astype(bool)[:, None]).astype(np.int8)
    plain = max(1, int(rows["n"].sum()) - len(of))  # sequences without evidence are all alike
    tagger = SpanTagger().fit(codes, tags, np.concatenate([[plain], np.ones(len(of))]))
    expected = np.bincount(of, tagger.marginals(codes[1:]).sum(axis=1), len(rows)) if len(of) else np.zeros(len(rows))
    return ToxicityModel(evidence, tagger, fit_scale(expected, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, spans`` for every row; spans are ``start, end, probability`` in code points."""
    codes = WordCodes(model.evidence)
    return map_texts(docs, id_col, text_col, lambda texts: model.score(texts, codes),
                     "score double, spans array<struct<start: int, end: int, probability: double>>")
