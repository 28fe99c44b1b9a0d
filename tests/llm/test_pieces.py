"""Cutting texts into pieces and encoding each piece once."""

from fleetlens.llm.pieces import PieceEncoder, cut, spelled


def test_pieces_make_up_the_text():
    for text in ("one two", "one  two\nthree", " one", "one ", "a\tb c", "a\n\nb", "\na b", "a b", "　", "x\x1cy z", "a\nb c"):
        assert "".join(map(spelled, cut(text))).strip() == text.strip()
        assert len(cut(text)) >= 1


def test_plain_words_are_not_split_again():
    asked = []

    def split(piece):
        asked.append(piece)
        return [piece[:-1], piece[-1]]

    encoder = PieceEncoder(lambda words: [word.encode("utf-32-le") for word in words], split)
    assert encoder(["so plain words, here words"]) == ["so plain words, here words".encode("utf-32-le")]
    assert sorted(asked) == [" words,", "so"]


def test_texts_are_put_together_from_distinct_pieces():
    asked = []

    def encode(words):
        asked.extend(words)
        return [word.encode("utf-32-le") for word in words]

    texts = ["one two, two.\nTwo (one)", "", "two", " a  b,, c\t1,5, ", "x\x1fy two, z", "été, Ünï?! it's dogs' one"]
    encoder = PieceEncoder(encode, lambda piece: [piece], punctuation=True)
    for _ in range(2):
        assert encoder(texts[:4]) == [text.encode("utf-32-le") for text in texts[:4]]
        assert encoder(texts) == [text.encode("utf-32-le") for text in texts]
    assert encoder([]) == []
    # Punctuation at the end of a word needs no second encoding of the word.
    new = PieceEncoder(encode, lambda piece: [piece], punctuation=True)
    asked.clear()
    new(["so two, two. two"])
    assert sorted(asked) == [" two", ",", ".", "so"]
