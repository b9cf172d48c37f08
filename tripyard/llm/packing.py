"""Pack whole documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import slices, table
from tripyard.llm.vocabulary import Vocabulary

#: Permitted sequence lengths in tokens.
CAPACITIES = (512, 1024, 2048, 4096)
#: Tokens of self-attention that cost as much as one token of everything else.
ATTENTION = 32_768
#: Tokens that a task holds while it packs, and half-filled sequences that it keeps back for more.
WINDOW, KEPT_BACK = 2_000_000, 64
#: The id after each document; the rank files leave it free.
END = 50_256

SCHEMA = (
    "bin_id bigint, capacity int, n_tokens int, doc_ids array<bigint>, starts array<int>, lengths array<int>, "
    "input_ids array<int>"
)


def cost(capacity: int) -> float:
    """Compute spent on one sequence: linear layers, and attention that grows with the square."""
    return capacity * (1 + capacity / ATTENTION)


@dataclass
class Bin:
    capacity: int
    used: int = 0
    pieces: list[int] = field(default_factory=list)


def placed(lengths: Sequence[int], sizes: Sequence[int], least: int) -> list[Bin]:
    """Best fit, longest piece first: each goes to the open bin that it fills best, or opens a
    bin of the smallest size that holds it and is at least ``least``. In the end each bin
    shrinks to the smallest size that holds its contents."""
    bins: list[Bin] = []
    room: list[tuple[int, int]] = []  # (free tokens, bin), ascending
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[piece]
        k = bisect_left(room, (n, -1))
        if k < len(room):
            own = room.pop(k)[1]
        else:
            own = len(bins)
            bins.append(Bin(sizes[bisect_left(sizes, max(n, least))]))
        bins[own].used += n
        bins[own].pieces.append(piece)
        if bins[own].used < bins[own].capacity:
            insort(room, (bins[own].capacity - bins[own].used, own))
    for b in bins:
        b.capacity = sizes[bisect_left(sizes, b.used)]
    return bins


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[Bin]:
    """The cheapest packing over all permitted sizes together.

    Short sequences cost less per token but leave more padding. Which size is the cheapest to
    open depends on the pieces at hand, so each is tried as the least size for new bins, and
    the packing with the lowest ``cost`` after shrinking stays. No piece may be longer than the
    largest size. Equal lengths keep their order.
    """
    sizes = sorted(capacities)
    return min((placed(lengths, sizes, least) for least in sizes), key=lambda bins: sum(cost(b.capacity) for b in bins))


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacities: Sequence[int] = CAPACITIES,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Encode and pack every document of ``docs``; no token is dropped or repeated.

    Each document ends with ``END``; one longer than the largest capacity is cut into
    pieces of that size. Every task packs the documents it reads, a window of tokens at
    a time, so nothing is shuffled and memory stays bounded; its worst-filled sequences
    wait for the next window. Each task leaves a few part-filled sequences at its end,
    which shrink to their contents.

    Returns a row for each sequence: ``bin_id``, ``capacity``, ``n_tokens`` (at most the
    capacity; the rest is padding), and for each piece its ``doc_ids`` entry, its first
    token in the document (``starts``) and its ``lengths`` entry, in the order in which
    ``input_ids`` holds them. Null and empty texts take no place. Repeated rows are
    packed each; a null id stays null. Other columns are not read.
    """
    sizes = sorted(capacities)
    types = pa.schema([
        ("bin_id", pa.int64()), ("capacity", pa.int32()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32())), ("input_ids", pa.list_(pa.int32())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, held, number
            bins = best_fit([len(p[2]) for p in waiting], sizes)
            bins.sort(key=lambda b: b.used / b.capacity)
            back = [] if last else [b for b in bins[:KEPT_BACK] if b.used < b.capacity]
            done = bins[len(back):]
            for at in range(0, len(done), 256):
                part = [(b, [waiting[i] for i in b.pieces]) for b in done[at:at + 256]]
                tokens = np.concatenate([p[2] for _, own in part for p in own])
                offsets = np.cumsum([0, *(b.used for b, _ in part)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(number, number + len(part)), pa.int64()),
                    pa.array([b.capacity for b, _ in part], pa.int32()),
                    pa.array([b.used for b, _ in part], pa.int32()),
                    pa.array([[p[0] for p in own] for _, own in part], types.field("doc_ids").type),
                    pa.array([[p[1] for p in own] for _, own in part], types.field("starts").type),
                    pa.array([[len(p[2]) for p in own] for _, own in part], types.field("lengths").type),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)),
                ], schema=types)
                number += len(part)
            waiting = [waiting[i] for b in back for i in b.pieces]
            held = sum(len(p[2]) for p in waiting)

        for batch in slices(batches):
            for doc, whole in zip(*(c.to_pylist() for c in batch.columns)):
                if not whole:
                    continue
                ids = np.append(vocabulary.encode(whole), np.int32(END))
                for at in range(0, len(ids), sizes[-1]):
                    piece = ids[at:at + sizes[-1]]
                    waiting.append((doc, at, piece))
                    held += len(piece)
                if held >= WINDOW:
                    yield from packed(last=False)
        if waiting:
            yield from packed(last=True)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, SCHEMA)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as training sequences of 512 to 4,096 tokens."""
    return pack(table(spark, base, "documents"), Vocabulary(spark))
