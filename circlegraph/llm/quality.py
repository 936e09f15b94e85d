"""Document quality: counting rules, and an isolation forest over their statistics.

Every text is counted once (words, symbols, repeated lines, repeated
five-word passages, capitals and so on). Two plain rules reject texts that
are too short or mostly repeat themselves. The other texts are judged by an
isolation forest: random splits of the statistics isolate odd documents
after fewer cuts than ordinary ones. The trees are grown on a bounded
sample of rows. Corpus means come from all rows, and the score above which a
document is rejected from all labelled rows, so that nearly all good ones stay.

Null and empty texts have no words and fail the rules. With no labelled rows
of either kind the forest rejects nothing. An empty table gives an empty
result; repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlegraph.llm.texts import about, keep_texts, map_texts, stored

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MIN_WORDS = 10
#: About the most rows used to grow the trees.
SAMPLE_ROWS = 20_000
N_TREES, TREE_ROWS = 200, 256
#: Share of good labelled documents that the threshold may cost.
GOOD_LOSS = 0.005
#: The threshold's rank among the good rows is off by at most one in this many of them.
RANK_ACCURACY = 100_000
#: Words of average text that each text is mixed with before it is judged.
PRIOR_WORDS = 50

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_capitals long, n_marks long"
)
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(5)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    n = len(words) - 4
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[k : k + n] * m for k, m in enumerate(_MULTIPLIERS))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    return int(np.minimum(np.diff(at, append=at[-1] + 5), 5).sum())


def count_texts(texts: list[str]) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {f.split()[0]: [] for f in COUNTS.split(", ")}
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        bare = len(data) - len(data.translate(None, SPACES))
        for name, value in zip(out, (
            len(words),
            len(text) - bare,
            len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            len(data) - len(data.translate(None, b"!?")),
        ), strict=True):
            out[name].append(value)
    return out


def statistics(rows: pd.DataFrame, usual: tuple[float, float]) -> np.ndarray:
    """What the forest splits on: word length, and the density of symbols, capitals and exclamation marks.

    Each is drawn towards the corpus mean (``usual``: characters a word,
    capitals a character) by ``PRIOR_WORDS`` words' worth, so that a short
    text is not odd by chance. Repetition is left to the plain rules.
    """
    words = rows.n_words.to_numpy(float) + PRIOR_WORDS
    chars = rows.word_chars.to_numpy(float) + PRIOR_WORDS * usual[0]
    return np.column_stack([
        chars / words,
        np.log1p(100 * rows.n_symbols.to_numpy(float) / words),
        (rows.n_capitals.to_numpy(float) + PRIOR_WORDS * usual[0] * usual[1]) / chars,
        rows.n_marks.to_numpy(float) / words,
    ])


def usual_values(rows: DataFrame) -> tuple[float, float]:
    sums = rows.agg(*(F.sum(c).alias(c) for c in ("n_words", "word_chars", "n_capitals"))).first()
    words, chars = max(sums["n_words"] or 0, 1), max(sums["word_chars"] or 0, 1)
    return chars / words, (sums["n_capitals"] or 0) / chars


class IsolationForest:
    """Trees of random splits, each over a few hundred rows; odd rows end after few splits."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.size = min(TREE_ROWS, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.size, 2)))))
        self.trees = []
        for _ in range(N_TREES):
            nodes: list[list[float]] = []
            self._grow(rows[random.choice(len(rows), self.size, replace=False)], 0, nodes, random)
            self.trees.append(np.array(nodes))

    @staticmethod
    def _usual(n: float) -> float:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def _grow(self, rows: np.ndarray, depth: int, nodes: list, random: np.random.Generator) -> int:
        at = len(nodes)
        low, high = rows.min(axis=0), rows.max(axis=0)
        spread = np.flatnonzero(high > low)
        nodes.append([-1, 0, at, at, depth + self._usual(len(rows))])  # feature, split, left, right, path length
        if depth < self.depth and len(spread):
            k = int(random.choice(spread))
            split = random.uniform(low[k], high[k])
            under = rows[:, k] <= split
            nodes[at][:2] = [k, split]
            nodes[at][2] = self._grow(rows[under], depth + 1, nodes, random)
            nodes[at][3] = self._grow(rows[~under], depth + 1, nodes, random)
        return at

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the odder a row, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = tree[at]
                left = rows[every, node[:, 0].astype(np.int64)] <= node[:, 1]
                at = np.where(node[:, 0] < 0, at, np.where(left, node[:, 2], node[:, 3]).astype(np.int64))
            total += tree[at, 4]
        return 2.0 ** (-total / len(self.trees) / max(self._usual(self.size), 1e-9))


def threshold(scored: DataFrame) -> float:
    """The lowest score to reject: only ``GOOD_LOSS`` of the good rows of ``oddness, _good`` lie at or above it."""
    good = F.col("_good") == 1
    r = scored.agg(F.percentile_approx(F.when(good, F.col("oddness")), 1 - GOOD_LOSS, RANK_ACCURACY).alias("limit"),
                   F.count(F.when(good, 1)).alias("good"), F.count(F.when(~good, 1)).alias("bad")).first()
    return float(np.nextafter(r["limit"], np.inf)) if r["good"] and r["bad"] else np.inf


def rule_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


@dataclass
class QualityModel:
    """An isolation forest, the corpus means it needs, and the oddness from which a document is rejected."""

    forest: IsolationForest | None
    usual: tuple[float, float]
    limit: float = np.inf

    def oddness(self, rows: pd.DataFrame) -> np.ndarray:
        return self.forest.scores(statistics(rows, self.usual))

    def good_texts(self, texts: list[str]) -> np.ndarray:
        """Which texts pass the plain rules and are not odd."""
        rows = pd.DataFrame(count_texts(texts))
        passed = ((rows.n_words >= MIN_WORDS) & (rows.n_repeat_words * 100 <= rows.n_words * 20)).to_numpy()
        if self.forest and passed.any():
            passed[passed] = self.oddness(rows[passed]) < self.limit
        return passed


def _scored(model: QualityModel) -> Column:
    """Oddness of a row of counts."""
    if not model.forest:
        return F.lit(None).cast("double")
    return F.pandas_udf(lambda rows: pd.Series(model.oddness(rows)), "double")(F.struct(*(f.split()[0] for f in COUNTS.split(", "))))


def _fit(counts: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> QualityModel:
    passed = counts.where(~rule_failed())
    sample = about(passed, SAMPLE_ROWS).toPandas()
    if not len(sample):
        return QualityModel(None, (1.0, 0.0))
    usual = usual_values(passed)
    model = QualityModel(IsolationForest(statistics(sample, usual)), usual)
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("_good"))
    model.limit = threshold(passed.join(known, id_col).select(_scored(model).alias("oddness"), "_good"))
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """The model that :func:`judge_quality` judges by, for use with :func:`keep_good`."""
    return _fit(stored(map_texts(docs, id_col, text_col, count_texts, COUNTS), "quality-counts"), labels, id_col, label_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that the rules and the forest keep, judged where they are read."""
    return keep_texts(docs, text_col, model.good_texts)


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``id``, the counts, ``base_failed``, ``oddness`` and ``kept`` for every row.

    ``labels`` holds ids with 1 for good and 0 for bad documents; an id with both counts as bad.
    """
    counts = stored(map_texts(docs, id_col, text_col, count_texts, COUNTS), "quality-counts")
    model = _fit(counts, labels, id_col, label_col)
    odd = F.coalesce(F.col("oddness") >= F.lit(model.limit), F.lit(False))
    return counts.withColumn("base_failed", rule_failed()).withColumn("oddness", _scored(model)).withColumn(
        "kept", ~F.col("base_failed") & ~odd)
