"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

Texts are encoded by replaying the vocabulary's merges over all the distinct
words of a block of rows at once. An inverted index lists, for every merge
that is possible somewhere, the word positions where it applies; merges are
taken from the index in rank order and only the neighbours of a merged pair
are looked at again. A word of any length therefore costs about n log n, and a
word that repeats is merged once. Results equal those of the tiktoken library
for the same rank file.

Each block of rows is encoded where it lies, so encoding shuffles nothing, and
a lost task is simply run again.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.pieces import REMEMBERED_BYTES, PieceEncoder

# The published split pattern of the rank files; L and N stand for the classes
# of letters and numbers.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{l}{n}]+|\s+(?!\S)|\s+"

# Pairs of tokens whose merge a Python worker remembers. It bounds memory only.
REMEMBERED_PAIRS = 400_000
# Bytes of words whose merges are replayed together. Each takes about 150 bytes
# of memory meanwhile.
REPLAYED_BYTES = 1 << 17
# Rows that are encoded or decoded and handed on together. Token ids take several
# times the memory of their text.
ROWS_AT_ONCE = 500


def load_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a ``.tiktoken`` file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _unlike_tiktoken() -> dict[str, str]:
    """Characters that the ``regex`` library counts as letters (L) or numbers
    (N) and tiktoken does not, as character ranges. The two libraries follow
    different versions of Unicode."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c <= 0xDFFF)
    single_bytes = {bytes([b]): b for b in range(256)}
    ranges = {}
    for name in "LN":
        own = tiktoken.Encoding("probe", pat_str=rf"\p{{{name}}}", mergeable_ranks=single_bytes, special_tokens={})
        known = set(bytes(own.encode_ordinary(every)).decode())
        extra = sorted(ord(c) for c in set(regex.findall(rf"\p{{{name}}}", every)) - known)
        spans: list[list[int]] = []
        for code in extra:
            if spans and code == spans[-1][1] + 1:
                spans[-1][1] = code
            else:
                spans.append([code, code])
        ranges[name] = "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in spans)
    return ranges


class _Splitter:
    """Cuts text into the words that are encoded separately."""

    def __init__(self, unlike: dict[str, str]):
        self.plain = regex.compile(_SPLIT.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}"))
        letters = rf"[\p{{L}}--[{unlike['L']}]]" if unlike["L"] else r"\p{L}"
        numbers = rf"[\p{{N}}--[{unlike['N']}]]" if unlike["N"] else r"\p{N}"
        self.exact = regex.compile("(?V1)" + _SPLIT.format(L=letters, N=numbers, l=letters, n=numbers))
        both = unlike["L"] + unlike["N"]
        self.unlike = re.compile(f"[{both}]") if both else None

    def words(self, text: str) -> list[str]:
        if self.unlike is not None and not text.isascii() and self.unlike.search(text):
            return self.exact.findall(text)
        return self.plain.findall(text)


# Stands for "no merge joins this pair".
_NONE = 1 << 40


class MergeReplay:
    """Encodes many words together by replaying merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.byte_pairs = np.array(
            [ranks.get(bytes([a, b]), _NONE) for a in range(256) for b in range(256)], dtype=np.int64
        )
        self.merged: dict[int, int] = {}

    def _merge_of(self, left: int, right: int) -> int:
        """The rank of the merge that joins two tokens."""
        rank = self.ranks.get(self.token[left] + self.token[right], _NONE)
        if len(self.merged) > REMEMBERED_PAIRS:
            self.merged.clear()
        self.merged[left << 32 | right] = rank
        return rank

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of every word, as packed 32-bit integers."""
        encoded, start, size = [], 0, 0
        for end, word in enumerate(words, 1):
            size += len(word)
            if size >= REPLAYED_BYTES or end == len(words):
                encoded += self._replay(words[start:end])
                start, size = end, 0
        return encoded

    def _replay(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        # All words lie end to end. ``joins[i]`` is the rank of the merge that
        # would join the token at i to the next one of its word.
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(word) for word in words])
        first = np.full(len(text), _NONE, dtype=np.int64)
        first[:-1] = self.byte_pairs[text[:-1].astype(np.int64) * 256 + text[1:]]
        first[ends - 1] = _NONE
        ids = self.single[text].tolist()
        joins = first.tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        word_end = bytearray(len(ids) + 1)
        for end in ends.tolist():
            word_end[end] = 1
        word_end[0] = 1

        # The inverted index: for every possible merge, where it applies.
        order = np.argsort(first, kind="stable")[: int((first < _NONE).sum())]
        found, cuts = np.unique(first[order], return_index=True)
        places = dict(zip(found.tolist(), [part.tolist() for part in np.split(order, cuts[1:])]))
        queue = found.tolist()
        push, known, merge_of = heapq.heappush, self.merged, self._merge_of
        while queue:
            rank = heapq.heappop(queue)
            here = places.pop(rank, None)
            if here is None:
                continue
            here.sort()
            for n, i in enumerate(here):
                if joins[i] != rank:
                    continue
                j = after[i]
                k = after[j]
                ids[i] = rank
                ids[j] = -1
                joins[j] = _NONE
                after[i] = k
                lowest = new = _NONE
                if not word_end[k]:
                    before[k] = i
                    pair = rank << 32 | ids[k]
                    new = known[pair] if pair in known else merge_of(rank, ids[k])
                    if new != _NONE:
                        lowest = new
                        if new in places:
                            places[new].append(i)
                        else:
                            places[new] = [i]
                            push(queue, new)
                joins[i] = new
                if not word_end[i]:
                    h = before[i]
                    pair = ids[h] << 32 | rank
                    new = known[pair] if pair in known else merge_of(ids[h], rank)
                    joins[h] = new
                    if new != _NONE:
                        if new < lowest:
                            lowest = new
                        if new in places:
                            places[new].append(h)
                        else:
                            places[new] = [h]
                            push(queue, new)
                if lowest <= rank:
                    # A merge of lower rank has become possible: it goes first.
                    places.setdefault(rank, []).extend(here[n + 1:])
                    push(queue, rank)
                    break
        merged = np.array(ids, dtype=np.int32)
        left = merged >= 0
        upto = (4 * np.cumsum(left)[ends - 1]).tolist()
        packed = merged[left].tobytes()
        return [packed[a:b] for a, b in zip([0, *upto], upto)]


def _text_encoder(ranks: dict[bytes, int], unlike: dict[str, str], remembered: int = REMEMBERED_BYTES) -> PieceEncoder:
    """Encodes texts by replaying the merges over words not seen before."""
    replay = MergeReplay(ranks)
    return PieceEncoder(lambda words: replay.encode([word.encode("utf-8") for word in words]), _Splitter(unlike).words, remembered)


def _in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, at most ``ROWS_AT_ONCE`` at a time."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


# One encoder per Python worker and rank file, so that what it remembers
# serves all of the worker's tasks.
_ENCODERS: dict[int, PieceEncoder] = {}


class ByteBpe:
    """A byte-level BPE vocabulary, usable in DataFrame expressions.

    >>> bpe = ByteBpe(spark, "/models/ranks.tiktoken")
    >>> documents.select("doc_id", bpe.encode("text").alias("ids"))

    Null texts encode to an empty list and null id lists decode to empty
    bytes. Every Python worker remembers up to ``remembered`` bytes of encoded
    pieces: less of it takes less memory and more time.
    """

    def __init__(self, spark: SparkSession, rank_file: str, remembered: int = REMEMBERED_BYTES):
        self._remembered = remembered
        self._ranks: Broadcast = spark.sparkContext.broadcast(load_ranks(rank_file))
        self._unlike = _unlike_tiktoken()

    def encode(self, text: Column | str) -> Column:
        """The token ids (array<int>) of a text column."""
        shared, unlike, remembered = self._ranks, self._unlike, self._remembered

        @F.arrow_udf("array<int>")
        def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            key = remembered ^ hash(tuple(sorted(unlike.items()))) ^ len(shared.value) ^ hash(tuple(shared.value)[-1000:])
            if key not in _ENCODERS:
                _ENCODERS.clear()
                _ENCODERS[key] = _text_encoder(shared.value, unlike, remembered)
            encoder = _ENCODERS[key]
            for batch in _in_parts(batches):
                rows = encoder([text or "" for text in batch.to_pylist()])
                offsets = np.zeros(len(rows) + 1, dtype=np.int64)
                np.cumsum([len(row) // 4 for row in rows], out=offsets[1:])
                values = pa.array(np.frombuffer(b"".join(rows), dtype=np.int32))
                yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)

        return ids_of(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes (binary) that a column of token ids stands for."""
        shared = self._ranks

        @F.arrow_udf("binary")
        def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens: list[bytes | None] = [None] * (max(shared.value.values()) + 1)
            for token, rank in shared.value.items():
                tokens[rank] = token
            table = pa.array(tokens, type=pa.large_binary())
            for batch in _in_parts(batches):
                rows = batch.fill_null([]) if batch.null_count else batch
                found = table.take(rows.flatten())
                # The text of a row runs from its first token to its last.
                starts = np.frombuffer(found.buffers()[1], dtype=np.int64)[found.offset:][:len(found) + 1]
                sizes = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy(zero_copy_only=False))])
                bounds = (starts[sizes] if len(found) else np.zeros(len(sizes), dtype=np.int64)).tolist()
                content = found.buffers()[2] or b""
                yield pa.array([bytes(content[a:b]) for a, b in zip(bounds, bounds[1:])], type=pa.binary())

        return bytes_of(ids)
