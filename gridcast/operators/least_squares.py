"""Linear models of many series from one pass over their rows.

A set of rows z = [inputs, value] is reduced to its count, means, bounds and
the triangular factor of the centred rows. Factors of different sets merge
exactly, and hold all that is needed to fit a model or to measure its error on
the set, however many rows there were. Unlike squared sums, a factor keeps the
full precision of nearly collinear inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gridcast.config import ship_library
from gridcast.operators.lasso import lasso_from_gram


@dataclass
class Factor:
    """Count, means, minima and maxima of rows, and R with R'R = the centred rows' squared sums."""

    n: int
    mean: np.ndarray
    r: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    @classmethod
    def of(cls, z: np.ndarray) -> Factor:
        mean = z.mean(axis=0)
        return cls(len(z), mean, np.linalg.qr(z - mean, mode="r"), z.min(axis=0), z.max(axis=0))

    def merge(self, other: Factor) -> Factor:
        n = self.n + other.n
        apart = (other.mean - self.mean) * np.sqrt(self.n * other.n / n)
        r = np.linalg.qr(np.vstack([self.r, other.r, apart]), mode="r")
        mean = self.mean + (other.mean - self.mean) * (other.n / n)
        return Factor(n, mean, r, np.minimum(self.lo, other.lo), np.maximum(self.hi, other.hi))

    def rmse(self, model: Linear) -> float:
        """Root mean squared error of a model's predictions over the rows."""
        turn = np.append(-model.weights, 1.0)
        bias = self.mean @ turn - model.intercept
        return float(np.sqrt(np.sum((self.r @ turn) ** 2) / self.n + bias**2))


@dataclass
class Linear:
    """Prediction = intercept + weights . inputs, on inputs as they are."""

    intercept: float
    weights: np.ndarray


class ScaledFit:
    """Models fitted to the rows of a factor, on inputs scaled to the unit interval over the same rows.

    A constant input has range 1. The value is not scaled and the intercept not penalised.
    """

    def __init__(self, rows: Factor):
        self.rows = rows
        spread = rows.hi[:-1] - rows.lo[:-1]
        self.range = np.where(spread == 0, 1.0, spread)
        self.x, self.y = rows.r[:, :-1] / self.range, rows.r[:, -1]

    def _model(self, scaled_weights: np.ndarray) -> Linear:
        weights = scaled_weights / self.range
        return Linear(float(self.rows.mean[-1] - self.rows.mean[:-1] @ weights), weights)

    def lasso(self, penalties: list[float]) -> dict[float, Linear]:
        """Least sum((y - prediction)^2) / (2 n) + penalty * sum(|w|), each started from the next larger penalty."""
        gram, target = self.x.T @ self.x / self.rows.n, self.x.T @ self.y / self.rows.n
        found, weights = {}, None
        for penalty in sorted(penalties, reverse=True):
            weights, _ = lasso_from_gram(gram, target, penalty, start=weights)
            found[penalty] = self._model(weights)
        return found

    def ridge(self, penalty: float = 1.0) -> Linear:
        """Least sum((y - prediction)^2) + penalty * sum(w^2), by a Cholesky factor of the penalised squared sums."""
        root = np.linalg.cholesky(self.x.T @ self.x + penalty * np.eye(self.x.shape[1]))
        return self._model(np.linalg.solve(root.T, np.linalg.solve(root, self.x.T @ self.y)))

    def least_squares(self) -> Linear:
        """Least sum((y - prediction)^2); of several solutions the one with the smallest sum(w^2)."""
        return self._model(np.linalg.lstsq(self.x, self.y, rcond=None)[0])


def factors(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Factors of ``features`` and ``value`` per ``keys``: one row for each key and task, to be merged by ``merged``.

    Each task folds its rows as they come, so no series is gathered anywhere.
    """
    ship_library(rows.sparkSession)
    key_types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple, Factor] = {}
        for batch in batches:
            for key, group in batch.groupby(keys, sort=False):
                z = np.column_stack([np.vstack(group["features"].to_numpy()).astype(float), group["value"].to_numpy(dtype=float)])
                new = Factor.of(z)
                known[key] = known[key].merge(new) if key in known else new
        for key, f in known.items():
            row = {k: [v] for k, v in zip(keys, key)}
            yield pd.DataFrame({**row, "n": [f.n], "mean": [f.mean], "r": [f.r.ravel()], "lo": [f.lo], "hi": [f.hi]})

    schema = f"{key_types}, n long, mean array<double>, r array<double>, lo array<double>, hi array<double>"
    return rows.select(*keys, "features", "value").mapInPandas(fold, schema)


def merged(rows: pd.DataFrame) -> Factor | None:
    """The factor of all rows that ``factors`` returned for one key; None without any."""
    total = None
    for row in rows.itertuples():
        mean = np.asarray(row.mean, dtype=float)
        part = Factor(int(row.n), mean, np.asarray(row.r, dtype=float).reshape(-1, mean.size), np.asarray(row.lo, dtype=float), np.asarray(row.hi, dtype=float))
        total = part if total is None else total.merge(part)
    return total
