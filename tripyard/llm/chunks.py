"""Documents in chunks, and questions that a chunk asks of the whole corpus.

A key such as a name or a word pair may occur in a third of all documents. Each chunk
therefore settles its own documents first and asks about each key once, so that no key
has more records than there are chunks. Records travel as packed numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK = 8 << 20

ASKED = "chunk bigint, part int, records binary, note binary"
ASKED_SCHEMA = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("records", pa.binary()), ("note", pa.binary())])
ANSWERED_SCHEMA = pa.schema([("chunk", pa.int64()), ("records", pa.binary()), ("note", pa.binary())])


def chunked(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[int, list, list[bytes]]]:
    """Number, ids and texts of chunks of a task's documents (an id and a binary column), in
    the order of their ids, null last. Numbers are the same whenever the task runs again."""
    first, rows, held, made = TaskContext.get().partitionId() << 32, [], 0, 0

    def chunk():
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        return first + made, [r[0] for r in rows], [r[1] for r in rows]

    for batch in batches:
        ids = batch.column(0).to_pylist()
        for at, doc in enumerate(ids):
            text = batch.column(1)[at].as_py() or b""
            if rows and held + len(text) > size:
                yield chunk()
                rows, held, made = [], 0, made + 1
            rows.append((doc, text))
            held += len(text)
    if rows:
        yield chunk()


def questions(chunk: int, keys: np.ndarray, records: np.ndarray, parts: int, note: bytes = b"") -> pa.RecordBatch:
    """Rows of ``ask`` for the records of one chunk, dealt out to ``parts`` by unsigned ``keys``.
    A note comes back to the chunk unread."""
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    own, starts = np.unique(part[order], return_index=True)
    pieces = [p.tobytes() for p in np.split(records[order], starts[1:])] if len(own) else []
    if note and not pieces:
        own, pieces = np.array([chunk % parts], np.int32), [b""]
    notes: list[bytes | None] = [None] * len(pieces)
    if note:  # on any of the rows, so that no part gets the notes of all chunks
        notes[hash((chunk, parts)) % len(pieces)] = note
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * len(pieces), pa.int64()), pa.array(own, pa.int32()), pa.array(pieces, pa.binary()), pa.array(notes, pa.binary())],
        schema=ASKED_SCHEMA,
    )


def ask(asked: DataFrame, kind: np.dtype, answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring together what all chunks ask about the same keys, and take the answers back.

    ``asked`` has the rows that ``questions`` makes, with records of type ``kind``. For each part,
    ``answer`` gets all its records and the chunk of each; it returns the places of the records
    that it answers, and the answers. Returns a row for each chunk that is answered or left a note:
    ``chunk``, ``answers`` (packed arrays, in no order) and ``notes``.
    """

    def run(table: pa.Table) -> pa.Table:
        chunks, packed = table.column("chunk").to_numpy(), table.column("records").to_pylist()
        records = np.frombuffer(b"".join(packed), kind)
        row = np.repeat(np.arange(len(packed)), [len(p) // kind.itemsize for p in packed])
        about, answers = answer(records, chunks[row])
        order = np.argsort(row[about], kind="stable")
        ends = np.searchsorted(row[about][order], np.arange(1, len(packed)))
        own = [a.tobytes() or None for a in np.split(answers[order], ends)]
        return pa.Table.from_arrays([table.column("chunk"), pa.array(own, pa.binary()), table.column("note")], schema=ANSWERED_SCHEMA)

    answered = asked.groupBy("part").applyInArrow(run, "chunk bigint, records binary, note binary")
    return answered.where("records is not null or note is not null").groupBy("chunk").agg(
        F.collect_list("records").alias("answers"), F.collect_list("note").alias("notes")
    )


def parts(frame: DataFrame, records: int) -> int:
    """How many parts to deal ``records`` out to: about two million each, and some for every shuffle task."""
    return max(3 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), records >> 21)
