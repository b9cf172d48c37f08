"""Token vocabularies that travel to the executors."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The rank file used by default; it is made for several languages.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: White space as ``SPLIT`` knows it, and the same without the plain space.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
OTHER_SPACE = SPACE[1:]
#: Runs of it that are too long for the look-ahead of ``SPLIT``.
LONG_SPACE = re.compile(rf"[{SPACE}]{{20000,}}")
#: Stretches of a text that starts with a space: each starts with one that follows a visible character.
#: Mostly that is a word and the space before it. White space at the end belongs to the last one.
STRETCH = re.compile(rf" [{SPACE}]*+(?:[^{SPACE}]++(?:[{OTHER_SPACE}][{SPACE}]*+[^{SPACE}]++)*+(?:[{SPACE}]++\Z)?|\Z)")


def _shared(spark: SparkSession, path: str | None, name: str):
    """Broadcast a vocabulary file (a few MB at most), so that executors need no copy of it."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class Vocabulary:
    """A byte-level BPE vocabulary: a rank file, or the JSON file of a tokenizer whose ids are ranks.

    ``path`` is the file or the folder that holds ``name``. Special tokens are never used; their
    strings in a text are plain text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, name: str = RANKS):
        self.file = _shared(spark, path, name)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text, however long it is."""
        encoder, spaces, _ = _built(self.file.value)
        if len(text) < 20_000 or not LONG_SPACE.search(text):
            return encoder.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        return np.concatenate([
            (spaces if space else encoder).encode_to_numpy(piece, disallowed_special=()) for piece, space in self._stretches(text)
        ]).astype(np.int32)

    @staticmethod
    def _stretches(text: str) -> Iterator[tuple[str, bool]]:
        """The text cut around long runs of white space, where pieces end anyway: such a run is a
        piece of its own, but for its last character if anything follows."""
        at = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield text[at:run.start()], False
            yield text[run.start():end], True
            at = end
        yield text[at:], False

    def pieces(self) -> list[bytes]:
        """The bytes that each token stands for, by id."""
        return _built(self.file.value)[2]

    def widths(self, ids: np.ndarray) -> np.ndarray:
        """How many bytes of UTF-8 each token covers."""
        return _widths(self.file.value)[ids]


class PieceVocabulary:
    """A SentencePiece vocabulary. It puts a space before each text."""

    def __init__(self, spark: SparkSession, path: str | None = None, name: str = "piece_bpe_32k.model"):
        self.file = _shared(spark, path, name)

    def encode(self, text: str) -> np.ndarray:
        return np.array(_piece_model(self.file.value)[0].encode(text, num_threads=1), np.int32)

    def pieces(self) -> list[bytes]:
        return _piece_model(self.file.value)[1]

    def stretches(self, text: str) -> list[str]:
        """A text that starts with a space, cut where no token of this or a byte-level vocabulary
        goes across. Each stretch has the same tokens wherever it stands."""
        return STRETCH.findall(text) if _cut_at_spaces(self.file.value) else [text]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in tokenizer JSON files: printable bytes of Latin-1
    stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(file: bytes) -> dict[bytes, int]:
    if file.lstrip()[:1] != b"{":
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
    content, letters = json.loads(file), byte_letters()
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


@functools.lru_cache(maxsize=2)
def _built(file: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, list[bytes]]:
    """The encoder, one that takes a text as a single piece, and the tokens' bytes."""
    ranks = _ranks(file)
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    encoder = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return encoder(SPLIT), encoder(r"(?s:.+)"), pieces


@functools.lru_cache(maxsize=2)
def _widths(file: bytes) -> np.ndarray:
    return np.array([len(p) for p in _built(file)[2]], np.int64)


@functools.lru_cache(maxsize=2)
def _piece_model(file: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    return model, [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


@functools.lru_cache(maxsize=2)
def _cut_at_spaces(file: bytes) -> bool:
    """Whether every piece has its spaces in front."""
    return not any(b" " in piece.lstrip(b" ") for piece in _piece_model(file)[1])
