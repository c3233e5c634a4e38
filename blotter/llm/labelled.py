"""Learning from labelled documents: which rows may be learned from, a bounded sample of them, and a logistic curve."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id, is kept from the fitting."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, sample_rows: int, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, list[int]]:
    """(id, label, text) of at most ``sample_rows`` labelled documents per class, drawn by hash, and the size of both classes.

    No held-out document is among them. Rows with a null id, label or text are not used.
    """
    usable = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id"))
    )
    sizes = {r["label"]: r["rows"] for r in usable.groupBy("label").agg(F.count("*").alias("rows")).collect()}
    drawn = [usable.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample_rows) for k in (0, 1)]
    chosen = docs.sparkSession.createDataFrame(drawn[0].union(drawn[1]).collect(), usable.schema)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text is not null")
    return rows.join(F.broadcast(chosen), "id").select("id", "label", "text"), [sizes.get(k, 0) for k in (0, 1)]  # 2 * sample_rows ids at most


@dataclass(frozen=True)
class Curve:
    """A logistic curve over standardised features."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the constant first

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + (features - self.center) / self.scale @ self.weights[1:], -30, 30)))


def fit_curve(features: np.ndarray, labels: np.ndarray, sizes: list[int]) -> Curve:
    """Fit by damped Newton steps. ``sizes`` are the true numbers of rows with label 0 and 1, which the sample may not show.

    With no or only one class, every row gets the share of label 1 (half without any row).
    """
    y, width = np.asarray(labels, dtype=float), features.shape[1]
    if len(set(y)) < 2:
        share = np.clip(sizes[1] / sum(sizes) if sum(sizes) else 0.5, 1e-6, 1 - 1e-6)
        return Curve(np.zeros(width), np.ones(width), np.append(np.log(share / (1 - share)), np.zeros(width)))
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack((np.ones(len(y)), (features - center) / scale))
    of_class = np.array([sizes[0] / (y == 0).sum(), sizes[1] / (y == 1).sum()])[y.astype(int)]
    of_class, weights = of_class / of_class.mean(), np.zeros(width + 1)
    penalty = np.diag([0.0] + [0.1] * width)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (of_class * (p - y)) + penalty @ weights
        curve = (x * (of_class * p * (1 - p))[:, None]).T @ x + penalty + 1e-6 * np.eye(width + 1)
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
    return Curve(center, scale, weights)
