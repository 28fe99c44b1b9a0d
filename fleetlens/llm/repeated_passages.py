"""Removing passages that repeat across a corpus.

Runs of consecutive sentences that are just long enough are hashed, and equal
runs are found over all texts; together they cover every longer run that
repeats. The first place of a run (by document key, then position) is kept;
sentences covered by any later place are removed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least this many sentences and words. Two characters of a script
# without spaces between words count as a word.
RUN_SENTENCES = 2
RUN_WORDS = 20
# Text without sentence ends is cut once a sentence has this many words: after
# certain words, by the word's own hash, and after a word that comes first in
# text order among the last so many. Copies are thus cut alike, and so are the
# turns of a few words repeated over and over, whatever their hashes.
LONG_SENTENCE = 12
# A run that holds more than one in this many of all runs is spread over tasks.
HOT_ONE_IN = 1_000

# Thai, Lao, Burmese, Khmer, Chinese and Japanese, with full-width punctuation.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
# Vowel signs and the like stay with the character before them.
_SIGNS = "".join(c for c in map(chr, range(0x0E00, 0x3100)) if re.match(f"[{_UNSPACED}]", c) and unicodedata.category(c)[0] == "M")
_CHARACTER = re.compile(f"[{_UNSPACED}][{_SIGNS}]*")
_WORD = re.compile(rf"(?:[^\s{_UNSPACED}]+|{_CHARACTER.pattern})\s*")
_ENDS = ".!?。！？｡"
_SPANS = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))


def sentences(text: str | None) -> list[str]:
    """The sentences of a text, each with the white space after it. Joined,
    they give the text, but for white space before its first word."""
    found: list[str] = []
    current: list[str] = []
    for word in _WORD.findall(text or ""):
        current.append(word)
        bare = word.rstrip()
        ends = bare[-1] in _ENDS or "\n" in word[len(bare):]
        if ends or (len(current) >= LONG_SENTENCE and (
            xxhash.xxh3_64_intdigest(bare.encode("utf-8")) % 4 == 0 or bare <= min(current[-LONG_SENTENCE:])
        )):
            found.append("".join(current))
            current = []
    if current:
        found.append("".join(current))
    return found


def _size(sentence: str) -> float:
    """The words of a sentence."""
    characters = len(_CHARACTER.findall(sentence))
    return len((_CHARACTER.sub(" ", sentence) if characters else sentence).split()) + characters / 2


def _runs(text: str | None) -> list[dict]:
    """The shortest long-enough runs that start or end at each sentence. Every
    longer run is made up of these."""
    parts = sentences(text)
    words = [part.lower().split() for part in parts]
    ends = np.cumsum([0, *map(_size, parts)])
    numbers = np.arange(len(words) + 1)
    # Numbers of the first sentence and of the one after the last.
    after = np.maximum(numbers + RUN_SENTENCES, np.searchsorted(ends, ends + RUN_WORDS))
    first = np.minimum(numbers - RUN_SENTENCES, np.searchsorted(ends, ends - RUN_WORDS, side="right") - 1)
    places = {(a, b) for a, b in enumerate(after.tolist()) if b <= len(words)}
    places.update((a, b) for b, a in enumerate(first.tolist()) if a >= 0)
    runs = []
    for a, b in sorted(places):
        run = " ".join([word for sentence in words[a:b] for word in sentence])
        runs.append({"hash": xxhash.xxh3_64_intdigest(run.encode("utf-8")) - (1 << 63), "first": a, "last": b - 1})
    return runs


def _repeats(documents: DataFrame, key: str) -> DataFrame:
    """The later places of repeated runs: ``key`` and the list ``covered`` of
    first and last sentence numbers."""
    @F.arrow_udf("array<struct<hash:long,first:int,last:int>>")
    def runs_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_runs(text.as_py()) for text in batch], type=_SPANS)

    runs = documents.select(F.col(key).alias("id"), F.explode(runs_of("text")).alias("r")).select("id", "r.*").checkpoint()
    places = F.struct("id", "first")
    repeated = (
        runs.groupBy("hash").agg(F.min(places).alias("origin"), F.count("*").alias("places")).where("places > 1").checkpoint()
    )
    # Few runs can be this frequent, so their list is short.
    often = runs.count() // HOT_ONE_IN + 1
    hot = repeated.where(F.col("places") > often).select("hash", F.ceil(F.col("places") / often).cast("int").alias("parts"))
    spread = repeated.join(F.broadcast(hot), "hash", "left").select(
        "hash", "origin", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    )
    runs = runs.join(F.broadcast(hot), "hash", "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    )
    later = runs.join(spread, ["hash", "part"]).where(places != F.col("origin"))
    return later.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("first", "last")).alias("covered"))


def _without(text: Column, covered: Column) -> Column:
    kind = pa.struct([("text", pa.string()), ("removed", pa.int64())])

    @F.arrow_udf("struct<text:string,removed:long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, places in zip(texts, spans):
                text, places = text.as_py(), places.as_py()
                removed = 0
                if places:
                    parts = sentences(text)
                    drop = np.zeros(len(parts) + 1, dtype=np.int64)
                    for place in places:
                        drop[place["first"]] += 1
                        drop[place["last"] + 1] -= 1
                    gone = np.cumsum(drop)[:-1] > 0
                    removed = int(sum(_size(part) for part, out in zip(parts, gone) if out))
                    text = "".join([part for part, out in zip(parts, gone) if not out])
                rows.append({"text": text, "removed": removed})
            yield pa.array(rows, type=kind)

    return cut(text, covered)


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The texts without repeated passages: ``key``, ``text`` and
    ``removed_words``.

    Null texts stay null, and a text that only repeats others becomes empty.
    Of rows that repeat a key, each is cut alike.
    """
    texts = documents.select(key, "text")
    cut = texts.join(_repeats(texts, key), key, "left").select(key, _without(F.col("text"), F.col("covered")).alias("cut"))
    return cut.select(key, "cut.text", F.col("cut.removed").alias("removed_words"))
