"""Token ids of whole texts from the ids of their distinct pieces.

The split patterns of the public byte-level vocabularies never join two sides of
a single space or line feed. So a text can be cut there, and a piece that occurs
again needs no second encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of remembered pieces per Python worker, with what Python itself needs for
# an entry. It bounds memory only: a forgotten piece is encoded again.
REMEMBERED_BYTES = 150 << 20
_ENTRY = 190

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
# Stands between pieces while Arrow cuts texts; seldom part of one.
_MARK = "\x1f"
# ASCII punctuation that ends a piece, after a letter or digit.
_SIGNS = r"[!-/:-@\[-`{-~]"
_END = re.compile(rf"{_SIGNS}(?<=[A-Za-z0-9].){_SIGNS}*(?={_MARK}|\Z)")


def _is_plain(text: str) -> bool:
    """Whether there are only single spaces and line feeds, each between two words."""
    words = text.split()
    gaps = len(words) - 1
    return len(text) - sum(map(len, words)) == gaps == text.count(" ") + text.count("\n")


def cut(text: str) -> list[str]:
    """The pieces of a text, each under a short name: a piece ``" word"`` is
    named ``"word"``, one that starts with a line feed is named as it is, and any
    other has a space put before it."""
    if _is_plain(text):
        first, *rest = text.replace("\n", " \n").split(" ")
        return [" " + first, *rest]
    first, *rest = _CUT.split(text)
    return [" " + first, *map(named, rest)]


def _marked(text: str) -> str:
    """The pieces of :func:`cut` with marks between them."""
    if _is_plain(text):
        return " " + text.replace("\n", " \n").replace(" ", _MARK)
    return _MARK.join(cut(text))


def cut_all(texts: list[str], punctuation: bool = False) -> pa.Array:
    """The pieces of every text, named as by :func:`cut`, as an array of lists. With
    ``punctuation``, that at the end of a piece is a piece of its own."""
    if any(_MARK in text for text in texts):
        return pa.array([cut(text) for text in texts], pa.list_(pa.large_string()))
    marked = [_marked(text) for text in texts]
    if punctuation:
        marked = [_END.sub(rf"{_MARK} \g<0>", text) for text in marked]
    return pc.split_pattern(pa.array(marked, pa.large_string()), _MARK)


def spelled(name: str) -> str:
    """The piece that a name of :func:`cut` stands for."""
    if name[0] == " ":
        return name[1:]
    return name if name[0] == "\n" else " " + name


def named(piece: str) -> str:
    """The name of a piece or word, so that ``spelled`` gives it back."""
    if piece[:1] == " " and piece[1:2].strip():
        return piece[1:]
    return piece if piece[:1] == "\n" and len(piece) > 1 else " " + piece


class PieceEncoder:
    """Encodes texts, remembering the ids of the pieces and words seen lately.

    ``split`` cuts a piece into the words that the vocabulary encodes separately,
    and ``encode`` turns distinct words into packed 32-bit token ids. Without
    ``split`` each piece is one word. ``remembered`` bounds the bytes of what it
    remembers. ``punctuation`` says that the vocabulary never joins a letter or digit
    to punctuation after it, so fewer different pieces are left.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], split: Callable[[str], list[str]] | None = None,
                 remembered: int = REMEMBERED_BYTES, punctuation: bool = False):
        self._encode = encode
        self._punctuation = punctuation
        self._split = split
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._size = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed 32-bit integers."""
        if self._size > self._remembered // 2:
            self._before, self._known, self._size = self._known, {}, 0
        known = self._known
        # Arrow finds the distinct pieces and puts their ids together, so that Python
        # does not look up every piece of every text.
        pieces = cut_all(texts, self._punctuation)
        coded = pieces.flatten().dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(known.get, names))
        new = [place for place, ids in enumerate(found) if ids is None]
        self._learn(self._recall({names[place] for place in new}))
        for place in new:
            found[place] = known[names[place]]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        _, starts, packed = ids.buffers()
        places = np.frombuffer(starts, np.int64)[pieces.offsets.to_numpy()].tolist()
        return [packed[start:end].to_pybytes() for start, end in pairwise(places)]

    def _recall(self, names: set[str]) -> list[str]:
        """Takes over what was known before; returns the other names."""
        before = self._before
        old = [name for name in names if name in before] if before else []
        self._keep(old, [before[name] for name in old])
        return list(names.difference(old))

    def _keep(self, names: list[str], ids: list[bytes]) -> None:
        self._known.update(zip(names, ids))
        self._size += sum(map(len, names)) + sum(map(len, ids)) + _ENTRY * len(names)

    def _learn(self, names: list[str]) -> None:
        if self._split is None:
            self._keep(names, self._encode([spelled(name) for name in names]))
            return
        # A piece of nothing but a space and ASCII letters is one word.
        whole = {name for name in names if name.isalpha() and name.isascii()}
        split = {name: tuple(map(named, self._split(spelled(name)))) for name in names if name not in whole}
        known = self._known
        words = self._recall(whole.union(*split.values()).difference(known))
        self._keep(words, self._encode([spelled(name) for name in words]))
        joined = [name for name in split if name not in known]
        self._keep(joined, [b"".join([known[part] for part in split[name]]) for name in joined])
