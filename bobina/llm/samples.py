"""Which documents a model may learn from, and how raw scores become probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.operators.joins import join_small


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``; NULL without id."""
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % folds


def labelled(scored: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Rows of ``scored`` not held out, with their 0/1 ``label``; of repeated labels the largest counts."""
    truth = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(label).cast("int").alias("label"))
    return join_small(scored.where(F.col("learns")), truth, "doc_id", "inner")


def fit_logistic(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of P(label = 1 | x) for points that stand for ``n`` rows each."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    ridge = np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (n * (label - p)) - ridge @ weights
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + ridge, gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])
