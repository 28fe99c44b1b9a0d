"""Exact confidence limits of a count of rare events."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_where(count: int, probability: float) -> float:
    """The Poisson mean at which ``count`` events or fewer have the given
    probability, found by halving an interval."""
    k = np.arange(count + 1)
    log_factorials = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])

    def at_most(mean: float) -> float:
        return float(np.exp(k * np.log(mean) - mean - log_factorials).sum())

    low, high = 0.0, count + 1.0
    while at_most(high) > probability:
        low, high = high, 2 * high
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (middle, high) if at_most(middle) > probability else (low, middle)
    return high


def count_limits(count: Column | str, confidence: float) -> Column:
    """The struct ``low``, ``high``: the means between which a count's true
    mean lies with the given confidence. ``low`` is 0 for a count of 0."""
    tail = (1 - confidence) / 2
    kind = pa.struct([("low", pa.float64()), ("high", pa.float64())])

    @F.arrow_udf("low double, high double")
    def limits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([
                {"low": mean_where(n - 1, 1 - tail) if n else 0.0, "high": mean_where(n, tail)} for n in batch.to_pylist()
            ], type=kind)

    return limits(count)
