"""Bounded samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` labelled documents at most, chosen by a hash of their
    key: the columns ``text`` and ``label`` (int). Rows without a label or a
    text are left out.

    The chosen labels are few, so they are broadcast and the texts stay where
    they are.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select(key, "text").join(F.broadcast(chosen), key).where("text IS NOT NULL").select("text", "label")


def hash_fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key written as text, modulo
    ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by Newton's method."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.c_[(features - mean) / spread, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (p - labels) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    scaled = weights[:-1] / spread
    return scaled, float(weights[-1] - scaled @ mean)
