import os

import pytest
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from tripyard.llm.vocabulary import PieceVocabulary, Vocabulary

JSON = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def whole():
    """Encodes a text at once with the library that the JSON file is made for."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], JSON))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "some line\n" * 30_000, "word\t" * 20_000, "汉字漢 " * 40_000, "a" * 200_000, " " * 50_000, "x" + " " * 50_000 + "y",
    "x\n" + "\n" * 50_000 + "y  z", "　" * 25_000 + "\n" * 3 + " w", "<|endoftext|> is plain text",
])
def test_long_texts_encode_as_a_whole(spark, whole, text):
    assert Vocabulary(spark, name=JSON).encode(text).tolist() == whole(text)


def test_equals_the_tokenizer_of_the_file(spark, whole):
    vocabulary = Vocabulary(spark, name=JSON)

    @given(st.text(max_size=60))
    def check(text):
        ids = vocabulary.encode(text)
        assert ids.tolist() == whole(text)
        assert b"".join(vocabulary.pieces()[i] for i in ids) == text.encode()
        assert vocabulary.widths(ids).sum() == len(text.encode())

    check()


def test_pieces_give_back_the_text(spark):
    vocabulary = PieceVocabulary(spark)
    for text in ("some text", "  two  spaces ", "\x07 日本 😀"):
        assert b"".join(vocabulary.pieces()[i] for i in vocabulary.encode(text)) == f" {text}".encode()
