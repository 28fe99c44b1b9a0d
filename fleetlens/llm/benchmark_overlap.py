"""Finding the passages of benchmark items inside documents.

All benchmark items go into one Aho-Corasick automaton over normalised words,
and every text is scanned once. A passage is a window of consecutive words of
an item; an item of fewer words is one passage as a whole. Words are runs of
ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased.

Items are cut into blocks of half a window, one after the other, so every
window holds a whole block. The automaton finds the blocks, and the few windows
around a found block are then looked up. That takes far less memory than an
automaton over all windows: about 100 MB a task for each MiB of benchmark text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
# A text is contaminated if at least one word in this many lies in a passage.
CONTAMINATED_ONE_IN = 20

_ALPHABET = 64

# Upper-case letters become lower-case ones, and all other ASCII but digits and
# letters becomes spaces.
_LETTERS = bytes(
    b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_RESULT = "struct<n_words:long, hits:array<struct<first:int,last:int,start:int,end:int>>, items:array<string>>"
_ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")]))),
    ("items", pa.list_(pa.string())),
])


def normalised_words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased, as UTF-8."""
    return text.encode("utf-8").translate(_LETTERS).split() if text else []


class PassageAutomaton:
    """An automaton over the word windows of (item id, text) pairs.

    Every benchmark word has a code of fixed length, whose characters come from
    a different alphabet at each place, so passages only match at whole words.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        texts = [(item, normalised_words(text)) for item, text in items]
        vocabulary = {word: n for n, word in enumerate(sorted({word for _, words in texts for word in words}))}
        self.length = 1
        while _ALPHABET**self.length < len(vocabulary) + 1:
            self.length += 1
        self.codes = {word: self._code(n + 1) for word, n in vocabulary.items()}
        self.other = self._code(0)
        self.window = window
        self.block = (window + 1) // 2
        # The items that hold each passage.
        self.passages: dict[str, frozenset[str] | set[str]] = {}
        lengths: dict[str, int] = {}
        for item, words in texts:
            codes = "".join([self.codes[word] for word in words])
            owner = frozenset() if item is None else frozenset([item])
            size = min(window, len(words)) * self.length
            for start in range(0, len(codes) - size + 1, self.length) if words else ():
                self._add_passage(codes[start:start + size], owner)
            part = self.block if len(words) >= window else len(words)
            for start in range(0, len(words) - part + 1, part) if words else ():
                lengths[codes[start * self.length:(start + part) * self.length]] = part
        self.automaton = ahocorasick.Automaton()
        for block, words_in_block in lengths.items():
            self.automaton.add_word(block, words_in_block)
        self.empty = not lengths
        self.automaton.make_automaton()

    def _add_passage(self, passage: str, owner: frozenset[str]) -> None:
        known = self.passages.setdefault(passage, owner)
        if not owner <= known:
            if isinstance(known, frozenset):
                known = self.passages[passage] = set(known)
            known |= owner

    def _code(self, number: int) -> str:
        digits = []
        for place in range(self.length):
            digits.append(chr(0x100 + place * _ALPHABET + number % _ALPHABET))
            number //= _ALPHABET
        return "".join(digits)

    def scan(self, text: str | None) -> dict:
        """The word count of a text, its stretches of words inside passages
        (word numbers from 0, both ends included, and character offsets, end
        excluded), and the items whose passages occur."""
        words = normalised_words(text)
        result = {"n_words": len(words), "hits": [], "items": []}
        if self.empty or not words:
            return result
        code, other = self.codes.get, self.other
        coded = "".join([code(word, other) for word in words])
        found: list[tuple[int, int]] = []
        items: set[str] = set()
        tried = 0
        for end, length in self.automaton.iter(coded):
            last = end // self.length
            first = last - length + 1
            # A block may be a short item as a whole, and part of windows.
            starts = range(max(tried, last - self.window + 1), min(first, len(words) - self.window) + 1)
            tried = max(tried, starts.stop)
            for start, size in [(first, length), *((start, self.window) for start in starts)]:
                owners = self.passages.get(coded[start * self.length:(start + size) * self.length])
                if owners is not None:
                    found.append((start, start + size - 1))
                    items |= owners
        stretches: list[list[int]] = []
        for first, last in sorted(found):
            if stretches and first <= stretches[-1][1] + 1:
                stretches[-1][1] = max(stretches[-1][1], last)
            else:
                stretches.append([first, last])
        if stretches:
            places = [match.span() for match in _WORD.finditer(text)]
            result["hits"] = [
                {"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in stretches
            ]
            result["items"] = sorted(items)
        return result


def _scan(text: str, items: list[tuple[str | None, str | None]], window: int) -> Column:
    @F.arrow_udf(_RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = PassageAutomaton(items, window)
        for batch in batches:
            yield pa.array([automaton.scan(text.as_py()) for text in batch], type=_ARROW_RESULT)

    return scan(text)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    into: str = "overlap",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Adds to ``documents`` a column ``into``: the word count of each whole
    text, its stretches of words inside benchmark passages, and the ids of the
    items whose passages occur, sorted.

    A column of that name is replaced. Null texts have no words. An item
    without an id marks words but is not listed. The whole ``benchmark``
    (item_id, text) is sent to every task: it is a set of tests, not a corpus.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    return documents.withColumn(into, _scan("text", [tuple(row) for row in items.collect()], window))


def words_hit(overlap: str = "overlap") -> Column:
    """How many words of a text lie inside benchmark passages."""
    words = F.transform(f"{overlap}.hits", lambda hit: F.sequence(hit["first"], hit["last"]))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")


def is_contaminated(overlap: str = "overlap") -> Column:
    """Whether passages make up enough of a text to count as contamination."""
    hit = words_hit(overlap)
    return (hit > 0) & (hit * CONTAMINATED_ONE_IN >= F.col(f"{overlap}.n_words"))
