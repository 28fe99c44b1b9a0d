"""Memory that a Python worker takes for many texts at once, and disk that many
steps take together."""

import os
import re
import time
import tracemalloc

import pyarrow as pa

from fleetlens.llm import byte_bpe, toxicity
from fleetlens.llm.byte_bpe import MergeReplay


def _peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_scoring_holds_the_words_of_one_text_at_a_time():
    model = toxicity.ToxicityModel(toxicity._FRAME, toxicity._FRAME, 0.4, (0.0,) * 5, 0.0)
    texts = pa.array([" ".join(f"word{n % 50}" for n in range(500))] * 1_000)
    assert _peak_mb(lambda: list(toxicity._scores(iter([texts]), model))) < 5


def test_new_words_are_merged_in_blocks():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257}
    words = [b"abcd%06d" % n for n in range(100_000)]
    encoded = []
    assert _peak_mb(lambda: encoded.extend(MergeReplay(ranks).encode(words))) < 90
    assert encoded == [b"".join(n.to_bytes(4, "little") for n in (257, *word[3:])) for word in words]


def test_token_ids_are_handed_on_in_parts():
    batches = iter([pa.array(["a"] * 1_201), pa.array([], pa.string()), pa.array(["b", None])])
    parts = [part.to_pylist() for part in byte_bpe._in_parts(batches)]
    assert max(map(len, parts)) <= byte_bpe.ROWS_AT_ONCE
    assert sum(parts, []) == ["a"] * 1_201 + ["b", None]


def _shuffles_on_disk(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = [name for top in folders for _, _, names in os.walk(top) for name in names]
    return {int(found[1]) for found in map(re.compile(r"shuffle_(\d+)_.*data").match, files) if found}
