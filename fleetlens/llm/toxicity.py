"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary
vocabulary, and one that also holds what toxic texts say and ordinary ones do
not. Every word of a text, as a window with its bounding spaces, is compressed
with both. A word that gets clearly shorter with the toxic dictionary counts
as a toxic word; how many there are, for the length of the text, gives the
score. The size of the toxic part and the saving from which a word counts are
chosen by cross-validation within the labelled texts; the score's curve is then
calibrated on all of them.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled_sample import fit_logistic, labelled_sample

# Labelled documents used to build the dictionaries and calibrate the score.
TRAINING_DOCUMENTS = 5_000
# Bytes of ordinary vocabulary, held by both dictionaries.
ORDINARY_BYTES = 1_024
# What cross-validation chooses from: bytes of toxic vocabulary, and the part of
# a word that must be saved.
TOXIC_BYTES = (64, 128, 256, 512)
CUTS = (0.3, 0.35, 0.4, 0.45, 0.5)
FOLDS = 3
# Savings of fewer bytes are chance matches.
LEAST_SAVING = 3

# Both dictionaries hold this frame, and every window is framed with it. The
# compressor does not search the last bytes of its input, and the fixed cost of
# a compressed block then falls on both sides alike.
_FRAME = b"<text window>"
_REMEMBERED_WORDS = 250_000


def _words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def _beginnings(texts: Iterable[str]) -> Counter[str]:
    """How often each beginning of a word occurs, counting a word once per
    pair of neighbours, so that copied passages count once."""
    seen: set[int] = set()
    words: Counter[str] = Counter()
    for text in texts:
        row = ["", *_words(text), ""]
        for place in zip(row, row[1:], row[2:]):
            mark = hash(place)
            if mark not in seen:
                seen.add(mark)
                words[place[1]] += 1
    counts: Counter[str] = Counter()
    for word, n in words.items():
        framed = f" {word} "
        for start in {framed[:size] for size in range(6, 11)}:
            counts[start] += n
    return counts


def _telling(toxic: Counter[str], ordinary: Counter[str]) -> list[str]:
    """Word beginnings that are commoner in toxic text, the most telling first,
    by the log-likelihood ratio of their counts; as many as the largest
    dictionary holds."""
    all_toxic, all_ordinary = sum(toxic.values()) or 1, sum(ordinary.values()) or 1
    ratio = {}
    for start, a in toxic.items():
        b = ordinary[start]
        if a >= 5 and a / all_toxic > 3 * (b + 1) / all_ordinary:
            share = (a + b) / (all_toxic + all_ordinary)
            ratio[start] = 2 * (
                a * math.log(a / (all_toxic * share)) + (b * math.log(b / (all_ordinary * share)) if b else 0)
            )
    chosen: dict[str, str] = {}
    size = 0
    for start in sorted(ratio, key=lambda s: (-round(ratio[s]), -len(s), s)):
        if start[:6] not in chosen:
            chosen[start[:6]] = start
            size += len(start.encode())
            if size > max(TOXIC_BYTES):
                break
    return list(chosen.values())


class _Dictionaries:
    """What labelled texts say, as dictionary contents of any size."""

    def __init__(self, texts: list[str], truth: np.ndarray):
        toxic = [text for text, label in zip(texts, truth) if label == 1]
        ordinary = [text for text, label in zip(texts, truth) if label == 0]
        common = Counter(word for text in ordinary for word in set(_words(text)))
        first = sorted(common, key=lambda word: (-common[word], word))[:1000]
        self.ordinary = "".join(f" {word} " for word in reversed(first)).encode("utf-8")[-ORDINARY_BYTES:] + _FRAME
        self._starts = [start.encode("utf-8") for start in _telling(_beginnings(toxic), _beginnings(ordinary))]

    def toxic(self, size: int) -> bytes:
        """The ordinary content after the most telling ``size`` bytes."""
        ends = np.cumsum([len(start) for start in self._starts])
        return b"".join(reversed(self._starts[:int((ends <= size).sum())])) + self.ordinary


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; small enough to travel with each task."""

    ordinary: bytes
    toxic: bytes
    cut: float
    weights: tuple[float, ...]
    offset: float


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=15, chain_log=15, search_log=4,
        min_match=5, target_length=32, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def _window(word: str) -> bytes:
    return f" {word} ".encode("utf-8")


def _part_saved(ordinary: int, toxic: int, window: int) -> float:
    return (ordinary - toxic) / window if ordinary - toxic >= LEAST_SAVING else 0.0


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic, self.cut = _compressor(model.ordinary), _compressor(model.toxic), model.cut
        self.known: dict[str, bool] = {}

    def count(self, text: str | None) -> tuple[int, int]:
        """How many words of a text the toxic dictionary shortens by the model's
        cut, and how many there are."""
        words = _words(text)
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            window = _window(word)
            framed = _FRAME + window + _FRAME
            saved = _part_saved(len(self.ordinary.compress(framed)), len(self.toxic.compress(framed)), len(window))
            known[word] = saved >= self.cut
        return sum(map(known.__getitem__, words)), len(words)


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the score of a text depends on: its toxic words and all its words."""
    return np.c_[hits > 0, np.log1p(hits), hits / (words + 5), np.log1p(words), np.minimum(hits, 3)].astype(float)


class _TextWords:
    """The words of several texts, each distinct word compressed once."""

    def __init__(self, texts: list[str]):
        numbers: dict[str, int] = {}
        words = [[numbers.setdefault(word, len(numbers)) for word in _words(text)] for text in texts]
        self.sizes = np.array([len(row) for row in words])
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.word = np.array([number for row in words for number in row], dtype=np.int64)
        self.windows = [_window(word) for word in numbers]

    def lengths(self, content: bytes) -> list[int]:
        """The compressed length of each distinct word with a dictionary."""
        compress = _compressor(content).compress
        return [len(compress(_FRAME + window + _FRAME)) for window in self.windows]

    def features(self, ordinary: list[int], toxic: list[int], cuts: Sequence[float]) -> list[np.ndarray]:
        """The features of all texts, for each cut."""
        saved = np.array([_part_saved(a, b, len(w)) for a, b, w in zip(ordinary, toxic, self.windows)])[self.word]
        hits = [np.bincount(self.text[saved >= cut], minlength=len(self.sizes)) for cut in cuts]
        return [_features(found, self.sizes) for found in hits]


def _choose_settings(texts: list[str], truth: np.ndarray) -> tuple[int, float]:
    """The dictionary size and cut with the least log loss on texts that neither
    the dictionaries nor the curve have seen."""
    loss = np.zeros((len(TOXIC_BYTES), len(CUTS)))
    words = _TextWords(texts)
    fold = np.array([zlib.crc32(text.encode("utf-8")) % FOLDS for text in texts])
    for left_out in range(FOLDS):
        seen = fold != left_out
        if seen.all() or len(set(truth[seen])) < 2:
            continue
        content = _Dictionaries([text for text, use in zip(texts, seen) if use], truth[seen])
        ordinary = words.lengths(content.ordinary)
        for i, size in enumerate(TOXIC_BYTES):
            for j, features in enumerate(words.features(ordinary, words.lengths(content.toxic(size)), CUTS)):
                weights, offset = fit_logistic(features[seen], truth[seen], ridge=1.0)
                margin = np.where(truth == 1, 1, -1) * (features @ weights + offset)
                loss[i, j] += np.logaddexp(0, -margin[~seen]).sum()
    i, j = np.unravel_index(loss.argmin(), loss.shape)
    return TOXIC_BYTES[i], CUTS[j]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learns from at most about ``TRAINING_DOCUMENTS`` labelled documents; every
    setting is chosen within them. A document with several labels counts once
    for each.

    Without documents of both labels, the model gives every text the score 0.
    """
    rows = sorted((row.text, row.label) for row in labelled_sample(documents, labels, label, TRAINING_DOCUMENTS).collect())
    texts, truth = [text for text, _ in rows], np.array([label for _, label in rows], dtype=float)
    if len(set(truth)) < 2:
        return ToxicityModel(_FRAME, _FRAME, 1.0, (0.0,) * 5, -30.0)
    size, cut = _choose_settings(texts, truth)
    content = _Dictionaries(texts, truth)
    ordinary, toxic = content.ordinary, content.toxic(size)
    words = _TextWords(texts)
    features, = words.features(words.lengths(ordinary), words.lengths(toxic), [cut])
    weights, offset = fit_logistic(features, truth, ridge=1.0)
    return ToxicityModel(ordinary, toxic, cut, tuple(weights.tolist()), offset)


def _scores(batches: Iterator[pa.Array], model: ToxicityModel) -> Iterator[pa.Array]:
    scorer = _Scorer(model)
    weights = np.array(model.weights)
    for batch in batches:
        # Text by text: the words of a whole batch take many times its memory.
        counts = np.array([scorer.count(text.as_py()) for text in batch], dtype=int).reshape(-1, 2)
        features = _features(counts[:, 0], counts[:, 1])
        yield pa.array(1 / (1 + np.exp(-np.clip(features @ weights + model.offset, -30, 30))))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The score (0 to 1, higher is likelier toxic) of a whole text. Null and
    empty texts are scored as texts of no words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _scores(batches, model)

    return score(text)
