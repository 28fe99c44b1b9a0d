"""Text quality scores from a generalised additive model with interactions.

Every feature of a text, and a few pairs of features, has a lookup table of
contributions. The tables are learned by boosting: shallow trees on one feature
(or pair) at a time, in turn, each correcting a little of what is left. A text
is scored by finding its bins and adding up their entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled_sample import labelled_sample

# Labelled documents used for fitting.
TRAINING_DOCUMENTS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
LEARNING_RATE = 0.1

FEATURES = (
    "words", "word_length", "upper_case", "digits", "symbols", "stops", "repeated_neighbours",
    "distinct_words", "repeated_lines", "line_words", "short_words", "longest_word",
)
_UPPER, _DIGIT, _STOP = slice(65, 91), slice(48, 58), [33, 44, 46, 63]
_SYMBOL = [b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOP]


def text_features(text: str | None) -> list[float]:
    """The features of a whole text, in the order of ``FEATURES``."""
    raw = (text or "").encode("utf-8")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return [
        float(np.log1p(len(words))),
        float(lengths.sum() / n),
        counts[_UPPER].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_SYMBOL].sum() / n,
        counts[_STOP].sum() / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n ** 0.8,
        1 - len(set(lines)) / max(1, len(lines)),
        float(np.log1p(len(words) / max(1, len(lines)))),
        float((lengths <= 3).sum() / n),
        float(np.log1p(lengths.max(initial=0))),
    ]


def _feature_rows(batch: pa.Array) -> np.ndarray:
    return np.array([text_features(text.as_py()) for text in batch], dtype=float).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per feature, a table per feature, and a table per pair."""

    start: float
    edges: tuple[np.ndarray, ...]
    tables: tuple[np.ndarray, ...]
    coarse: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int, np.ndarray], ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], side="right")]
        for a, b, table in self.pairs:
            row = np.searchsorted(self.coarse[a], features[:, a], side="right")
            total += table[row, np.searchsorted(self.coarse[b], features[:, b], side="right")]
        return total


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of ordered bins in two."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0.0, 0
    gain = g**2 / (h + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - h + 1) - gradient.sum() ** 2 / (weight.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of at most three leaves over ordered bins, as a table."""
    parts = [(0, len(gradient))]
    for _ in range(2):
        gain, cut, part = max(
            (*_best_cut(gradient[a:b], weight[a:b]), (a, b)) for a, b in parts
        )
        if gain <= 0:
            break
        a, b = part
        parts.remove(part)
        parts += [(a, a + cut), (a + cut, b)]
    table = np.zeros(len(gradient))
    for a, b in parts:
        table[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return table


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and table of a tree that cuts one feature, then the other
    separately on each side."""
    best = (-1.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            table, gain = np.zeros_like(g), 0.0
            for side in (slice(0, cut), slice(cut, None)):
                gs, hs = g[side].sum(axis=0), h[side].sum(axis=0)
                _, at = _best_cut(gs, hs)
                for leaf in (slice(0, at), slice(at, None)):
                    table[side, leaf] = gs[leaf].sum() / (hs[leaf].sum() + 1)
                    gain += gs[leaf].sum() ** 2 / (hs[leaf].sum() + 1)
            if gain > best[0]:
                best = (gain, table.T if turned else table)
    return best


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boosts the tables of single features, then those of the pairs that
    explain most of what is left."""
    def edges(bins: int) -> tuple[np.ndarray, ...]:
        cuts = np.linspace(0, 1, bins + 1)[1:-1]
        return tuple(np.unique(np.quantile(features[:, c], cuts)) for c in range(features.shape[1]))

    fine, coarse = edges(BINS), edges(PAIR_BINS)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    total = np.full(len(labels), start)
    bins = [np.searchsorted(e, features[:, c], side="right") for c, e in enumerate(fine)]
    tables = [np.zeros(len(e) + 1) for e in fine]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for column, place in enumerate(bins):
            g, h = slopes()
            size = len(tables[column])
            step = LEARNING_RATE * _shallow_tree(np.bincount(place, g, size), np.bincount(place, h, size))
            tables[column] += step
            total += step[place]

    rough = [np.searchsorted(e, features[:, c], side="right") for c, e in enumerate(coarse)]
    shape = [len(e) + 1 for e in coarse]

    def grid(values: np.ndarray, a: int, b: int) -> np.ndarray:
        return np.bincount(rough[a] * shape[b] + rough[b], values, shape[a] * shape[b]).reshape(shape[a], shape[b])

    g, h = slopes()
    gains = {(a, b): _pair_tree(grid(g, a, b), grid(h, a, b))[0] for a, b in combinations(range(len(shape)), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pair_tables = {pair: np.zeros((shape[pair[0]], shape[pair[1]])) for pair in chosen}
    for _ in range(ROUNDS // 5):
        for a, b in chosen:
            g, h = slopes()
            step = LEARNING_RATE * _pair_tree(grid(g, a, b), grid(h, a, b))[1]
            pair_tables[a, b] += step
            total += step[rough[a], rough[b]]
    return AdditiveModel(start, fine, tuple(tables), coarse, tuple((a, b, t) for (a, b), t in pair_tables.items()))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> AdditiveModel:
    """Learns from at most about ``TRAINING_DOCUMENTS`` labelled documents.
    Without any, every text scores 0.5."""
    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(_feature_rows(batch)), type=pa.list_(pa.float64()))

    rows = labelled_sample(documents, labels, label, TRAINING_DOCUMENTS).select(measure("text").alias("f"), "label").collect()
    if not rows:
        none = tuple(np.zeros(0) for _ in FEATURES)
        return AdditiveModel(0.0, none, tuple(np.zeros(1) for _ in FEATURES), none, ())
    return fit_additive(np.array([row.f for row in rows]), np.array([row.label for row in rows], dtype=float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """The probability (0 to 1) that a whole text is of good quality. Null
    counts as an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(1 / (1 + np.exp(-model.log_odds(_feature_rows(batch)))))

    return score(text)
