"""Token files against the tokenizers library, read back in full and in part."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import token_files
from fleetlens.llm.pieces import cut, named, spelled


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


ODD = [None, "", " ", "\n", "a\nb", "a \nb", "a\n b", " a", "a ", "it's 's", "naïve, 12²!", "中文 字", "x <|endoftext|> y", "tab\there", "long " * 9000, "a" * 5000]


def test_round_trip(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_DOCUMENTS", 3)
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    texts = {i * 10: text for i, text in enumerate(ODD)}
    rows = [(i, text, "s", 1) for i, text in reversed(texts.items())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string, shard long")
    folder = str(tmp_path / "files")
    token_files.write_token_files(documents, folder, tokenizer, end_id=0)
    start = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        expected = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += row.n_tokens
    few = token_files.read_token_files(spark, folder, keys=[30, 150, 31]).collect()
    assert sorted(row.doc_id for row in few) == [30, 150]


def test_repeated_and_missing_keys(spark, tmp_path, tokenizer):
    documents = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, "c c")], "doc_id long, text string")
    token_files.write_token_files(documents, str(tmp_path / "files"), tokenizer, end_id=7)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 1, 1, 1]
    assert [row.start for row in rows] == [0, *np.cumsum([row.n_tokens for row in rows])[:-1]]


def test_no_documents(spark, tmp_path, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, str(tmp_path / "files"), tokenizer, end_id=0)
    assert token_files.read_token_files(spark, str(tmp_path / "files")).isEmpty()


@pytest.mark.parametrize("text", [text for text in ODD if text is not None])
def test_pieces_are_the_text(text):
    pieces = [spelled(name) for name in cut(text)]
    assert "".join(pieces) == text
    assert all(spelled(named(piece)) == piece for piece in pieces)


def test_words_of_any_latin_characters_equal_the_library(tokenizer):
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    draw = random.Random(1)
    letters = [*map(chr, range(0x250)), *" abcdeé,.1" * 20, "中", "ß"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 9))) for _ in range(5_000)]
    ids = [np.frombuffer(found, dtype="<u4").tolist() for found in token_files.text_encoder(tokenizer)(texts)]
    assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]
