"""Remove passages that repeat across documents, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.chunks import ASKED, CHUNK, ask, chunked, parts, questions
from tripyard.llm.common import stored, table

#: Words in a repeated passage at least.
WINDOW = 20
#: Rounds in which neighbouring symbols are joined into pairs. After four, a symbol and all that it depends on take about nine words.
ROUNDS = 4

NAME = np.dtype([("name", "<u8"), ("at", "<i4")])
PASSAGE = np.dtype([("high", "<u8"), ("low", "<u4"), ("doc", "<i8"), ("at", "<i4")])
#: Multiplier of the rolling hash, modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A pseudo-random 64-bit name for each pair."""
    x = a * np.uint64(0xC2B2AE3D27D4EB4F) + np.asarray(b, np.uint64) * np.uint64(0x165667B19E3779F9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def begins(split: list[list[bytes]]) -> tuple[np.ndarray, int]:
    """Where each document's words begin in a row with marks around them, and the length of that row."""
    ends = np.cumsum([1] + [len(words) + 1 for words in split])
    return ends[:-1], int(ends[-1])


class Words:
    """The words of a chunk's documents in one row, with a mark before and after each document."""

    def __init__(self, texts: list[bytes]):
        split = [t.split() for t in texts]  # on bytes, this knows ASCII white space only
        self.begins, size = begins(split)
        digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(w) for own in split for w in own), "<u8").reshape(-1, 2)
        self.is_mark = np.zeros(size, bool)
        self.is_mark[np.append(self.begins - 1, size - 1)] = True
        self.hashes = np.zeros((2, size), np.uint64)
        self.hashes[:, ~self.is_mark] = digests.T
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)
        self.powers, self.inverses = powers(BASE), powers(INVERSE)

    def names(self, low: np.ndarray, high: np.ndarray, half: int = 0) -> np.ndarray:
        """64-bit names of the word sequences from ``low`` up to ``high``, equal for equal sequences."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes[half] * self.powers[:-1], dtype=np.uint64)])
        return mixed((sums[high] - sums[low]) * self.inverses[low], (high - low).astype(np.uint64))

    def symbols(self, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
        """Recompress the words; return, for every symbol left, the range of words that settle it.

        First each run of equal words becomes a symbol. Then, in each round, a symbol whose name
        falls on the left side joins the next one if that falls on the right side. Names follow
        from the words alone, so all tasks agree on them, and equal passages get equal symbols
        wherever a symbol's range lies within the passage. Ranges that reach a mark are left out.
        """
        name, size = self.hashes[0], len(self.is_mark)
        start = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | self.is_mark[1:] | self.is_mark[:-1]])[:size])
        end = np.append(start[1:], size)
        name, mark = mixed(name[start], end - start), self.is_mark[start]
        low, high = np.maximum(start - 1, 0), np.minimum(end + 1, size)  # a run ends where another word stands
        for turn in range(rounds):
            right = (mixed(name, turn) >> np.uint64(40) & np.uint64(1)).astype(bool)
            first = np.append(~right[:-1] & ~mark[:-1] & right[1:] & ~mark[1:], False)[:len(name)]
            second = np.concatenate([[False], first[:-1]])[:len(name)]
            # One that stays single depends on the neighbour that it could have joined.
            next_high, last_low = np.append(high[1:], size)[:len(high)], np.concatenate([[0], low[:-1]])[:len(low)]
            new_high = np.where(~right | first, np.maximum(high, next_high), high)
            new_low = np.where(right & ~second, np.minimum(low, last_low), low)
            new_low[first] = np.minimum(low, np.append(low[1:], size)[:len(low)])[first]
            name = np.where(first, mixed(name, np.append(name[1:], np.uint64(0))[:len(name)]), name)
            name, mark, low, high = name[~second], mark[~second], new_low[~second], new_high[~second]
        marks = np.concatenate([[0], np.cumsum(self.is_mark)])
        inside = marks[high] == marks[low]
        return low[inside], high[inside]

    def named_symbols(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols that a window can hold: their ranges, the distinct names of these, which name
        each has, and how often each name occurs."""
        low, high = self.symbols()
        fits = high - low <= window
        low, high = low[fits], high[fits]
        return low, high, *np.unique(self.names(low, high), return_inverse=True, return_counts=True)


def covered(starts: np.ndarray, width: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range of ``width`` places from one of ``starts``."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(np.minimum(starts + width, size), minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def repeatable(words: Words, found: tuple, elsewhere: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that may occur twice: those without a symbol that occurs once."""
    low, high, _, which, times = found
    shared = times > 1
    shared[elsewhere] = True
    low, high = low[~shared[which]], high[~shared[which]]
    size = len(words.is_mark)
    first = np.maximum(high - window, 0)
    alone = covered(first, low + 1 - first, size)
    marks = np.concatenate([[0], np.cumsum(words.is_mark)])
    starts = np.arange(max(size - window + 1, 0))
    return starts[~alone[starts] & (marks[starts + window] == marks[starts])]


def earliest(high: np.ndarray, low: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Whether each window is the one with the smallest ``place`` of those with the same name."""
    order = np.lexsort((*reversed(place), low, high))
    first = np.ones(len(order), bool)
    first[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    out = np.zeros(len(order), bool)
    out[order[first]] = True
    return out


def held_elsewhere(records: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names that more than one chunk has."""
    _, which, times = np.unique(records["name"], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[which] > 1)
    return shared, records["at"][shared]


def earlier_elsewhere(records: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that another chunk has at an earlier place."""
    later = np.flatnonzero(~earliest(records["high"], records["low"], records["doc"], chunk))
    return later, records["at"][later]


def joined(packed: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(packed or []), "<i4")


def without_repeats(
    docs: DataFrame, window: int = WINDOW, text: str = "text", key: str = "doc_id", chunk_size: int = CHUNK
) -> DataFrame:
    """Remove from every text the words of passages that stand earlier in the corpus.

    A window is ``window`` words in a row. Where the same words start earlier, in a document with
    a smaller id or earlier in the same one, all words of the later window go. Windows are judged on
    the texts as given, so the earliest copy of a passage always stays whole.

    Recompression gives equal passages equal symbols. Symbols that occur once in the corpus show
    which windows can't repeat; the others are compared by 96-bit names of their words. Texts move
    compressed, and each chunk of documents asks about a symbol or window once, however often it
    has it. A text is held in one task as a whole.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the
    words that stay, joined by one space). Null and empty texts have no words. Rows that share an id
    count as documents of their own, one earlier than the other; a null id is later than all
    others. Other columns are not read.
    """
    codec = "zstd"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, texts in chunked(batches, chunk_size):
            lines = [b" ".join(t.split()) for t in texts]
            whole = b"\n".join(lines)
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk], "ids": pa.array([ids], pa.list_(pa.int64())), "size": [len(whole)],
                "n_words": [sum(line.count(b" ") + bool(line) for line in lines)], "texts": [pa.compress(whole, codec, asbytes=True)],
            })

    def texts_of(batch: pa.RecordBatch, at: int) -> list[bytes]:
        column = lambda name: batch.column(batch.schema.get_field_index(name))[at].as_py()
        return pa.decompress(column("texts"), column("size"), codec, asbytes=True).split(b"\n")

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, chunk in enumerate(batch.column(0).to_pylist()):
                names = Words(texts_of(batch, at)).named_symbols(window)[2]
                records = np.empty(len(names), NAME)
                records["name"], records["at"] = names, np.arange(len(names))
                yield questions(chunk, names, records, n_parts)

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (chunk, ids, answers) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
                words = Words(texts_of(batch, at))
                starts = repeatable(words, words.named_symbols(window), joined(answers), window)
                records = np.empty(len(starts), PASSAGE)
                records["high"] = words.names(starts, starts + window)
                records["low"] = words.names(starts, starts + window, 1) >> np.uint64(32)
                order = np.array([np.iinfo(np.int64).max if i is None else i for i in ids], np.int64)
                records["doc"], records["at"] = order[np.searchsorted(words.begins, starts, "right") - 1], starts
                first = earliest(records["high"], records["low"], starts)
                again = np.zeros(len(words.is_mark), bool)
                again[starts[~first]] = True
                yield questions(chunk, records["high"][first], records[first], n_parts, np.packbits(again).tobytes())

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (ids, answers, notes) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(1, 4)))):
                split = [t.split() for t in texts_of(batch, at)]
                first, size = begins(split)
                again = np.unpackbits(np.frombuffer(b"".join(notes or []), np.uint8))
                gone = covered(np.concatenate([joined(answers), np.flatnonzero(again)]), window, size)
                removed = np.add.reduceat(gone, first, dtype=np.int64)
                kept = [
                    b" ".join(x for x, out in zip(own, gone[begin:begin + len(own)].tolist()) if not out)
                    for own, begin in zip(split, first.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(w) for w in split], pa.int64()), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    slim = docs.select(F.col(key).cast("long"), F.col(text).cast("binary"))
    packed = stored(slim.mapInArrow(pack, "chunk bigint, ids array<bigint>, size bigint, n_words bigint, texts binary"), "packed-texts")
    n_parts = parts(docs, (packed.agg(F.sum("n_words")).first()[0] or 0) // 3)
    shared = ask(packed.select("chunk", "size", "texts").mapInArrow(name_symbols, ASKED), NAME, held_elsewhere)
    known = packed.join(shared, "chunk", "left").select("chunk", "ids", "answers", "size", "texts")
    later = ask(known.mapInArrow(name_windows, ASKED), PASSAGE, earlier_elsewhere)
    judged = packed.join(later, "chunk", "left").select("chunk", "ids", "answers", "notes", "size", "texts")
    return judged.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages that stand earlier elsewhere are removed."""
    return without_repeats(table(spark, base, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
