"""Token ids of documents as compressed binary files with an offset index.

A data set is a folder of three Parquet tables, so it can lie on any file system:

``dictionary``
    One row: a zstandard dictionary trained on token ids, and its hash.
``blocks``
    Consecutive documents in the order of their keys. ``frames`` holds their
    packed 32-bit token ids, each document compressed on its own with the
    dictionary; ``documents`` says where each one's frame lies.
``shards``
    How many token ids lie before each file.

A single document is read by taking its frame out of its block: no other document
is decompressed, and Spark skips the files that cannot hold its key.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.pieces import PieceEncoder

# The dictionary, and the documents and characters of each that it is trained on.
DICTIONARY_BYTES = 64 << 10
TRAINING_DOCUMENTS = 400
TRAINING_CHARS = 8_000
# A block is closed once its frames or its index have this size.
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 4_096

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


# How byte-level vocabularies write the bytes that are no visible characters.
_PLAIN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {byte: 0x100 + n for n, byte in enumerate(b for b in range(0x100) if b not in _PLAIN)}


def _is_latin(text: str) -> bool:
    return text.isascii() or max(text) < "ɐ"


def _words(piece: str) -> list[str]:
    """The words that byte-level vocabularies encode separately. Only Latin text is
    cut, because libraries differ in what they count as letters elsewhere."""
    if piece.isascii() and piece[:1] == " " and piece[1:-1].isalpha() and not piece[-1].isalpha():
        return [piece[:-1], piece[-1]]
    return _WORDS.findall(piece) if _is_latin(piece) else [piece]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> PieceEncoder:
    """Encodes texts with a byte-level tokenizer, given as its JSON text. The names
    of special tokens in a text are ordinary text. A Python worker keeps its encoder,
    with the pieces it remembers, for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core.
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True

    merge = library.model.tokenize

    def ids_of(word: str) -> list[int]:
        # The library's model takes a single word as it is; other text is cut by the library first.
        if word.isascii() and word.isprintable():
            return [token.id for token in merge(word.replace(" ", "Ġ"))]
        if _is_latin(word):
            return [token.id for token in merge(word.encode("utf-8").decode("latin-1").translate(_WRITTEN))]
        return library.encode(word, add_special_tokens=False).ids

    def encode(words: list[str]) -> list[bytes]:
        return [array("I", ids_of(word)).tobytes() for word in words]

    return PieceEncoder(encode, _words, punctuation=True)


def train_dictionary(documents: DataFrame, tokenizer: str, key: str = "doc_id") -> bytes:
    """A dictionary for the token ids of documents like these, trained on the
    beginnings of about ``TRAINING_DOCUMENTS`` of them. It only decides how small
    the files get. Of too few documents, the ids themselves are the dictionary."""
    share = TRAINING_DOCUMENTS / max(1, documents.count())
    chosen = documents.where(F.pmod(F.xxhash64(F.lit("dictionary"), key), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = [row.text for row in chosen.select(F.left("text", F.lit(TRAINING_CHARS)).alias("text")).collect() if row.text]
    samples = text_encoder(tokenizer)(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Writes the token ids of every whole text, with ``end_id`` after each, to the
    new ``folder``. Null texts are empty; rows that repeat a key are all kept, side
    by side. Null keys come first."""
    spark = documents.sparkSession
    content = train_dictionary(documents, tokenizer, key)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content)], "hash string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, content))
    end = np.array([end_id], dtype="<u4").tobytes()
    key_type = documents.schema[key].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value[0])
        compress = zstandard.ZstdCompressor(dict_data=_shared(shared.value[1])).compress
        shard, nth, start, size = TaskContext.get().partitionId(), 0, 0, 0
        index: list[dict] = []
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "nth": nth, "first": index[0]["key"], "last": index[-1]["key"], "dictionary": name,
                "documents": index, "frames": b"".join(frames),
            }], schema=written)

        for batch in batches:
            written = _arrow_schema(batch.schema.field(0).type)
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                encoded = encode([text or "" for text in part.column(1).to_pylist()])
                for document, ids in zip(part.column(0).to_pylist(), encoded):
                    frame = compress(ids + end)
                    count = len(ids) // 4 + 1
                    index.append({"key": document, "offset": size, "size": len(frame), "start": start, "n_tokens": count})
                    frames.append(frame)
                    start, size = start + count, size + len(frame)
                    if size >= BLOCK_BYTES or len(index) == BLOCK_DOCUMENTS:
                        yield block()
                        nth, size, index, frames = nth + 1, 0, [], []
        if index:
            yield block()

    ordered = documents.select(key, "text").repartitionByRange(key).sortWithinPartitions(key)
    entry = f"struct<key:{key_type},offset:bigint,size:bigint,start:bigint,n_tokens:bigint>"
    ordered.mapInArrow(blocks, (
        f"shard int, nth long, first {key_type}, last {key_type}, dictionary string, documents array<{entry}>, frames binary"
    )).write.parquet(f"{folder}/blocks")

    # One row per file, however long the files are.
    last = F.element_at("documents", -1)
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("shard").agg(F.max(last["start"] + last["n_tokens"]).alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")).write.parquet(f"{folder}/shards")


def _arrow_schema(key: pa.DataType) -> pa.Schema:
    number = pa.int64()
    entry = pa.struct([("key", key), ("offset", number), ("size", number), ("start", number), ("n_tokens", number)])
    return pa.schema([
        ("shard", pa.int32()), ("nth", number), ("first", key), ("last", key), ("dictionary", pa.string()),
        ("documents", pa.list_(entry)), ("frames", pa.binary()),
    ])


def read_token_files(spark: SparkSession, folder: str, keys: Sequence | None = None, key: str = "doc_id") -> DataFrame:
    """The documents of a folder: ``key``, ``start`` (token ids of all documents
    before it), ``n_tokens`` (with the end id) and ``ids``, packed as little-endian
    unsigned 32-bit integers. With ``keys``, only those documents are unpacked."""
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    blocks = spark.read.parquet(f"{folder}/blocks")
    if keys is not None:
        blocks = blocks.where(_may_hold(keys))
    wanted = None if keys is None else set(keys)
    key_type = blocks.schema["first"].dataType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_shared(bytes(dictionary.content))).decompress
        for batch in batches:
            for row in range(len(batch)):
                if batch["dictionary"][row].as_py() != dictionary.hash:
                    raise ValueError("a block was written with another dictionary")
                entries = batch["documents"][row].as_py()
                if wanted is not None:
                    entries = [entry for entry in entries if entry["key"] in wanted]
                frames = memoryview(batch["frames"][row].as_buffer())
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch["shard"][row].as_py()] * len(entries), type=pa.int32()),
                    pa.array([entry["key"] for entry in entries], type=batch["first"].type),
                    pa.array([entry["start"] for entry in entries], type=pa.int64()),
                    pa.array([entry["n_tokens"] for entry in entries], type=pa.int64()),
                    pa.array([decompress(frames[e["offset"]:e["offset"] + e["size"]]) for e in entries], type=pa.binary()),
                ], names=["shard", "key", "within", "n_tokens", "ids"])

    found = blocks.select("shard", "first", "dictionary", "documents", "frames").mapInArrow(
        unpack, f"shard int, key {key_type}, within long, n_tokens long, ids binary")
    return found.join(spark.read.parquet(f"{folder}/shards"), "shard").select(
        F.col("key").alias(key), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def _may_hold(keys: Sequence) -> Column:
    """Whether a block's range of keys covers one of ``keys``."""
    covered = F.lit(False)
    for key in keys:
        covered = covered | F.lit(key).between(F.col("first"), F.col("last"))
    return covered
