"""Text quality by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.batches import prepare_workers

STATISTICS = [
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "top_word",
    "upper_case", "digits", "marks", "white_space", "words_without_letters",
]
#: Log-density differences are cut off at this value; either class is certain long before.
SPAN = 200.0
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = _UPPER | np.roll(_UPPER, 32)
_LETTER[128:] = True
_MARK = ~(_LETTER | _DIGIT | _SPACE)


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text, in the order of STATISTICS.

    Shares are taken as ``log(share + 0.5 / (n + 1))``, which spreads small
    shares and keeps those of short texts near the middle.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = len(words), len(raw)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    counts = Counter(words)

    def share(part: float, whole: int) -> float:
        return math.log((part + 0.5) / (whole + 1))

    letters = int(seen[_LETTER].sum())
    return np.array([
        math.log1p(n),
        math.log1p(size / max(n, 1)),
        math.log1p(len(counts)) / math.log(n + 2),
        share(sum(map(eq, words, words[1:])), n),
        share(max(counts.values(), default=0), n),
        share(int(seen[_UPPER].sum()), letters),
        share(int(seen[_DIGIT].sum()), size),
        share(int(seen[_MARK].sum()), size),
        share(int(seen[_SPACE].sum()), size),
        share(sum(c for w, c in counts.items() if len(w) < 3 and not w.isalnum() and w.isascii()), n),
    ])


@dataclass(frozen=True)
class Discriminant:
    """Class means, Cholesky factors of the inverse covariances, and log weights of both classes."""

    means: tuple[np.ndarray, np.ndarray]
    whiteners: tuple[np.ndarray, np.ndarray]
    weights: tuple[float, float]
    #: Slope and offset that turn the log-density difference into log-odds.
    scale: tuple[float, float] = (1.0, 0.0)

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, weights included, for every row of statistics."""
        low, high = (
            w - 0.5 * (((rows - m) @ c) ** 2).sum(axis=1) for m, c, w in zip(self.means, self.whiteners, self.weights)
        )
        return np.clip(high - low, -SPAN, SPAN)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of statistics."""
        slope, offset = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.difference(rows) + offset, -500, 500)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column ``statistics`` computed from the whole ``text``."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn("statistics", measured("text"))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit the discriminant to rows of ``statistics`` and ``label`` (0 or 1).

    Spark sums counts, statistics and their products per class, so only two
    small rows reach the session; a histogram of log-density differences then
    calibrates the scores, since the densities of real texts have heavier tails
    than the model's. Each class covariance is shrunk towards a
    diagonal one of the pooled variances, which keeps it invertible however few
    rows or how constant a statistic. Rows with another or no label are left
    out. None if a class has no row.
    """
    labelled = materialize(labelled.where("label IN (0, 1)").select("statistics", "label"), "quality-statistics")
    k = len(STATISTICS)
    cells = [F.col("statistics")[i] for i in range(k)]
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(cells)]
    products = [F.sum(cells[i] * cells[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    found = {
        r["label"]: r
        for r in labelled.groupBy("label").agg(F.count("*").alias("n"), *sums, *products).collect()
    }
    if len(found) < 2:  # nothing to tell apart
        return None
    means, spreads, counts = [], [], [found[c]["n"] for c in (0, 1)]
    for c in (0, 1):
        r = found[c]
        mean = np.array([r[f"s{i}"] for i in range(k)]) / r["n"]
        second = np.array([[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)]) / r["n"]
        means.append(mean)
        spreads.append(second - np.outer(mean, mean))
    pooled = sum(n * np.diag(s).clip(0) for n, s in zip(counts, spreads)) / sum(counts) + 1e-4
    whiteners, weights = [], []
    for n, spread in zip(counts, spreads):
        shrunk = (1 - shrinkage) * spread + shrinkage * np.diag(pooled)
        factor = np.linalg.cholesky(shrunk + 1e-9 * np.eye(k))
        whiteners.append(np.linalg.inv(factor).T)
        weights.append(math.log(n / sum(counts)) - float(np.log(np.diag(factor)).sum()))
    model = Discriminant(tuple(means), tuple(whiteners), tuple(weights))

    @F.pandas_udf("double")
    def difference(rows: pd.Series) -> pd.Series:
        return pd.Series(model.difference(np.array(rows.tolist()).reshape(-1, k)).round(1), dtype="float64")

    bins = labelled.select("label", difference("statistics").alias("d")).groupBy("label", "d").count().collect()
    return replace(model, scale=_calibrate(*np.array([(b["d"], b["label"], b["count"]) for b in bins], float).T))


def _calibrate(x: np.ndarray, label: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one value, by Newton steps with a small ridge."""
    low, high = count[label == 0].sum(), count[label == 1].sum()
    goal = np.where(label == 1, (high + 1) / (high + 2), 1 / (low + 2))
    weight = count / np.where(label == 1, high, low)  # both classes matter alike
    rows, fitted = np.column_stack((x / 10, np.ones_like(x))), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ fitted, -500, 500)))
        slope = rows.T @ (weight * (p - goal)) + 1e-4 * fitted
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fitted = fitted - step * min(1.0, 2.0 / max(float(np.abs(step).max()), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return float(fitted[0]) / 10, float(fitted[1])


def fit_documents(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit on the documents named by ``labels`` (``doc_id``, ``label``); only statistics are shuffled."""
    prepare_workers(docs.sparkSession)
    return fit(with_statistics(docs.select("doc_id", "text")).drop("text").join(labels, "doc_id"), shrinkage)


def with_scores(docs: DataFrame, model: Discriminant | None) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a text is good; 0.5 without a model.

    Only ``text`` decides; null counts as empty. Rows and other columns stay,
    except for an own column of that name, which is replaced.
    """
    return docs.withColumn("quality_score", quality(docs, model))


def drop_rejected(docs: DataFrame, model: Discriminant | None, least: float = 0.5) -> DataFrame:
    """``docs`` without those that are good with a probability below ``least``."""
    return docs.where(quality(docs, model) >= least)


def quality(docs: DataFrame, model: Discriminant | None) -> Column:
    """The probability that a text is good."""
    if model is None:
        return F.lit(0.5)
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(model.score(rows), dtype="float64")

    return scored("text")
