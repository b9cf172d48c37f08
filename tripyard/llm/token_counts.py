"""Token counts per field and section, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import slices, table
from tripyard.llm.vocabulary import Vocabulary

#: Which part of a token decides the section that a boundary-crossing token belongs to.
RULES = ("first", "last", "most")

SCHEMA = "doc_id bigint, field string, section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint"


def lines(text: str) -> list[int]:
    """Where the sections of a text start: at each line, its line end included."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def spans(ids: np.ndarray, widths: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token. A token may cover part of a character only."""
    ends = np.cumsum(widths)
    first, last = ends - widths, ends - 1
    if text.isascii():
        return first, last
    character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    return character[first], character[last]


def allot(first: np.ndarray, last: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Interval join of token spans with sections that start at ``starts`` and leave no gap:
    each token's section, and whether it crosses a boundary."""
    low = np.searchsorted(starts, first, "right") - 1
    high = np.searchsorted(starts, last, "right") - 1
    crossing = low != high
    if rule == "first":
        return low, crossing
    if rule == "last":
        return high, crossing
    home = low.copy()
    bounds = np.append(starts, np.iinfo(np.int64).max)
    for i in np.flatnonzero(crossing):
        own = range(low[i], high[i] + 1)
        home[i] = max(own, key=lambda s: (min(last[i] + 1, bounds[s + 1]) - max(first[i], bounds[s]), -s))
    return home, crossing


def section_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str] = ("text",),
    cut: Callable[[str], list[int]] = lines,
    rule: str = "first",
    key: str = "doc_id",
) -> DataFrame:
    """Count the tokens of every section of every field of ``docs``.

    A document's fields are joined by line ends and encoded once, as a model sees
    them; ``cut`` gives the ascending starts of a field's sections, the first at 0.
    The line end after a field belongs to the field's last section. Counts add up
    to the document's tokens. A token that crosses a boundary goes whole to the
    section of its ``first`` or ``last`` character, or to the one with ``most`` of
    its characters (the earlier one in a tie).

    Returns a row for each section: ``doc_id``, ``field``, ``section`` (from 0),
    ``start`` and ``end`` (characters of the field), ``n_tokens`` and
    ``n_crossing`` (of these, tokens that cross a boundary). A null field counts as
    empty; an empty field is one section. Repeated rows are counted each. Other
    columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}: {rule}")
    fields = list(fields)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("field", pa.string()), ("section", pa.int32()), ("start", pa.int64()),
        ("end", pa.int64()), ("n_tokens", pa.int64()), ("n_crossing", pa.int64()),
    ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[list] = [[] for _ in schema]
            for doc, *texts in zip(*(c.to_pylist() for c in batch.columns)):
                texts = [t or "" for t in texts]
                starts, ends, names, offset = [], [], [], 0
                for name, text in zip(fields, texts):
                    own = cut(text)
                    starts += [offset + s for s in own]
                    ends += [*own[1:], len(text)]
                    names += [(name, i, s) for i, s in enumerate(own)]
                    offset += len(text) + 1
                whole = "\n".join(texts)
                ids = vocabulary.encode(whole)
                first, last = spans(ids, vocabulary.widths(ids), whole)
                home, crossing = allot(first, last, np.array(starts), rule)
                tokens = np.bincount(home, minlength=len(starts))
                crossed = np.bincount(home[crossing], minlength=len(starts))
                for column, values in zip(out, (
                    [doc] * len(names), [n[0] for n in names], [n[1] for n in names], [n[2] for n in names],
                    ends, tokens.tolist(), crossed.tolist(),
                )):
                    column += values
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    columns = [F.col(key).cast("long").alias("doc_id"), *(F.col(f).cast("string").alias(f"f{i}") for i, f in enumerate(fields))]
    return docs.select(*columns).mapInArrow(count, SCHEMA)


def document_line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document, to weigh boilerplate lines and to bill by section."""
    return section_tokens(table(spark, base, "documents"), Vocabulary(spark))
