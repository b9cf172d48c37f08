"""Align the tokens of two vocabularies and weigh their links over the whole corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.chunks import ASKED, CHUNK, ask, chunked, parts, questions
from tripyard.llm.common import slices, stored, table
from tripyard.llm.vocabulary import PieceVocabulary, Vocabulary

#: Links held at once while those of a chunk are counted.
LINKS = 1 << 22
#: Characters of different words that are encoded at once.
ENCODED = 4000

PAIR = np.dtype([("left", "<u4"), ("right", "<u4"), ("n", "<i8"), ("at", "<i4")])
TOP = np.dtype([("left", "<u4"), ("n", "<i8"), ("at", "<i4")])
ANSWER = np.dtype([("at", "<i4"), ("n", "<i8")])


def cut_at_shared_ends(left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Divide and conquer: which of the ascending ends ``left`` are ends in ``right`` too.

    ``low`` and ``high`` bound intervals of ``left`` whose last ends are known to be shared. In
    each interval the shared end nearest to the middle is looked up in ``right`` by bisection, and
    both sides of it are intervals of the next round. One without such an end is cut no further.
    All intervals of a round are searched together.
    """
    shared = np.zeros(len(left), bool)
    shared[high[high > low] - 1] = True
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        middle, cut = (low + high) // 2 - 1, np.full(len(low), -1)
        searched, step = np.arange(len(low)), 0
        while len(searched):
            for at in {0: (middle,)}.get(step, (middle - step, middle + step)):
                at = at[searched]
                inside = (at >= low[searched]) & (at < high[searched] - 1) & (cut[searched] < 0)
                at, own = at[inside], searched[inside]
                hit = right[np.searchsorted(right, left[at])] == left[at]
                cut[own[hit]] = at[hit]
            step += 1
            searched = searched[(cut[searched] < 0) & (middle[searched] + step < high[searched])]
        found = cut >= 0
        shared[cut[found]] = True
        low, high = np.concatenate([low[found], cut[found] + 1]), np.concatenate([cut[found] + 1, high[found]])
        order = np.argsort(low)  # neighbours look up neighbouring ends, which is quick
        low, high = low[order], high[order]
    return shared


@dataclass
class Aligned:
    """Tokens of several texts by two vocabularies, in groups that end at the same byte."""

    left: np.ndarray
    right: np.ndarray
    #: Where each text's tokens start, and the end of the last one's.
    left_texts: np.ndarray
    right_texts: np.ndarray
    #: Where each group's tokens end, and where each text's groups start.
    left_ends: np.ndarray
    right_ends: np.ndarray
    texts: np.ndarray

    def right_of(self) -> tuple[np.ndarray, np.ndarray]:
        """First token on the right, and their number, for each token on the left."""
        sizes = np.diff(self.left_ends, prepend=0)
        return np.repeat(np.append(0, self.right_ends[:-1])[:len(sizes)], sizes), np.repeat(np.diff(self.right_ends, prepend=0), sizes)


def encode_stretches(stretches: list[str], left: Vocabulary, right: PieceVocabulary) -> tuple[Aligned, np.ndarray]:
    """Tokens and groups of stretches that each start with a space, and which of them both sides
    give back. Others have no tokens. Many are encoded at once, which is quicker than one by one."""
    ids, pieces, given_back = ([], []), (left.pieces(), right.pieces()), np.ones(len(stretches), bool)

    def encode(first: int, last: int) -> None:
        text = "".join(stretches[first:last])
        own, raw = (left.encode(text), right.encode(text[1:])), text.encode()
        if all(b"".join(map(p.__getitem__, i.tolist())) == raw for p, i in zip(pieces, own)):
            for side in (0, 1):
                ids[side].append(own[side])
        elif last - first == 1:
            given_back[first] = False
        else:
            middle = (first + last) // 2
            encode(first, middle)
            encode(middle, last)

    first = held = 0
    for last, stretch in enumerate(stretches, 1):
        held += len(stretch)
        if held >= ENCODED or stretch[-1].isspace() or last == len(stretches):
            encode(first, last)
            first, held = last, 0
    none = np.zeros(0, np.int32)
    a, b = (np.concatenate([none, *i]) for i in ids)
    ends = [np.cumsum(np.array([len(x) for x in p], np.int64)[i]) for p, i in zip(pieces, (a, b))]
    bytes_ = np.cumsum([0, *(len(s.encode()) if good else 0 for s, good in zip(stretches, given_back.tolist()))])
    starts = [np.searchsorted(e, bytes_, "right") for e in ends]
    shared = cut_at_shared_ends(ends[0], ends[1], starts[0][:-1], starts[0][1:])
    left_ends = np.flatnonzero(shared) + 1
    right_ends = np.searchsorted(ends[1], ends[0][left_ends - 1]) + 1
    return Aligned(a, b, *starts, left_ends, right_ends, np.searchsorted(left_ends, starts[0], "right")), given_back


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """So many places from each start on, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


@dataclass
class Repeated:
    """Texts as stretches, of which each different one is aligned once."""

    once: Aligned
    #: The stretches of all texts by their place in ``once``, and where each text's start.
    which: np.ndarray
    texts: np.ndarray

    def sizes(self, starts: np.ndarray) -> np.ndarray:
        """How much each text has of what starts at ``starts`` in each stretch."""
        return np.diff(np.append(0, np.cumsum(np.diff(starts)[self.which]))[self.texts])


def align_repeated(texts: list[bytes], left: Vocabulary, right: PieceVocabulary) -> Repeated:
    """Encode each text with a space before it, and cut its tokens into groups at the ends that
    both sides share. Empty texts have no tokens; nor do those that one side doesn't give back,
    as when it rewrites characters. A word is encoded once, however often the texts repeat it."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found = []
    for raw in texts:
        text = raw.decode("utf-8", "replace")
        own = right.stretches(" " + text) if text and text.encode() == raw else []
        found.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
    once, given_back = encode_stretches(list(numbers), left, right)
    found = [own if given_back[own].all() else own[:0] for own in found]
    return Repeated(once, np.concatenate([np.zeros(0, np.int64), *found]), np.cumsum([0, *map(len, found)]))


def align_texts(texts: list[bytes], left: Vocabulary, right: PieceVocabulary) -> Aligned:
    """The tokens and groups of whole texts, see ``align_repeated``."""
    made = align_repeated(texts, left, right)
    once, which = made.once, made.which

    def repeated(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where what belongs to each stretch stands in ``once``, and where it starts in the texts."""
        sizes = np.diff(starts)[which]
        return places(starts[which], sizes), np.append(0, np.cumsum(sizes))

    (a, a_starts), (b, b_starts), (groups, group_starts) = map(repeated, (once.left_texts, once.right_texts, once.texts))
    moved = lambda ends, old, new: ends[groups] + np.repeat(new[:-1] - old[which], np.diff(group_starts))
    return Aligned(
        once.left[a], once.right[b], a_starts[made.texts], b_starts[made.texts], moved(once.left_ends, once.left_texts, a_starts),
        moved(once.right_ends, once.right_texts, b_starts), group_starts[made.texts],
    )


def counted(text: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each text, with their times added up."""
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[:len(text)])
    return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def linked(tokens: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of linked tokens in each text: the text, both ids as one number, and how
    often they are linked. Every two tokens of a group are."""
    first, sizes = tokens.right_of()
    text = np.repeat(np.arange(len(tokens.left_texts) - 1), np.diff(tokens.left_texts))
    total, at, found = np.append(0, np.cumsum(sizes)), 0, []
    while at < len(sizes):
        end = max(int(np.searchsorted(total, total[at] + LINKS, "right")) - 1, at + 1)
        own = sizes[at:end]
        offset = np.arange(total[end] - total[at]) - np.repeat(total[at:end] - total[at], own)
        right = tokens.right[np.repeat(first[at:end], own) + offset]
        pair = np.repeat(tokens.left[at:end].astype(np.int64) << 32, own) | right
        found.append(counted(np.repeat(text[at:end], own), pair, np.ones(len(pair), np.int64)))
        at = end
    none = np.zeros(0, np.int64)
    return found[0] if len(found) == 1 else counted(*(np.concatenate([none, *x]) for x in zip(*found))) if found else (none,) * 3


def linked_in_texts(made: Repeated) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All different pairs in order; then for each text the places of its own, text by text: the
    text, the place, and how often the pair is linked."""
    stretch, pair, times = linked(made.once)
    n = len(made.once.texts)
    used = np.bincount(made.which, minlength=n)[stretch] > 0  # others are in texts without tokens only
    stretch, times = stretch[used], times[used]
    pairs, pair = np.unique(pair[used], return_inverse=True)
    starts = np.searchsorted(stretch, np.arange(n))
    own, repeats = np.unique(np.repeat(np.arange(len(made.texts) - 1), np.diff(made.texts)) * n + made.which, return_counts=True)
    text, which = own // n, own % n
    sizes = np.diff(starts)[which]
    total, at, found = np.append(0, np.cumsum(sizes)), 0, [np.zeros((2, 0), np.int64)]
    while at < len(sizes):
        end = max(int(np.searchsorted(total, total[at] + LINKS, "right")) - 1, at + 1)
        place = places(starts[which[at:end]], sizes[at:end])
        found.append(summed(np.repeat(text[at:end], sizes[at:end]) * len(pairs) + pair[place], times[place] * np.repeat(repeats[at:end], sizes[at:end])))
        at = end
    key, times = found[1] if len(found) == 2 else summed(*np.concatenate(found, axis=1))
    return pairs, key // max(len(pairs), 1), key % max(len(pairs), 1), times


def summed(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Distinct keys in order, with their times added up."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return np.stack([keys[first], np.add.reduceat(times, first) if len(first) else times])


def group_digests(made: Repeated, n_left: int, n_right: int) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; nothing for a text without tokens."""
    tokens = made.once
    words = [b"%d%s" % (i, mark) for n, marks in ((n_left, b",|"), (n_right, b",;")) for mark in (marks[:1], marks[1:]) for i in range(n)]
    left, right = tokens.left.astype(np.int64), tokens.right + 2 * n_left
    left[tokens.left_ends - 1] += n_left
    right[tokens.right_ends - 1] += n_right
    whole = np.empty(len(left) + len(right), np.int64)
    first, _ = tokens.right_of()
    whole[np.arange(len(left)) + first] = left
    whole[np.arange(len(right)) + np.repeat(tokens.left_ends, np.diff(tokens.right_ends, prepend=0))] = right
    ends, whole = (tokens.left_texts + tokens.right_texts).tolist(), list(map(words.__getitem__, whole.tolist()))
    written = [b"".join(whole[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return [
        sha256(b"".join(map(written.__getitem__, made.which[a:b].tolist()))[:-1]).hexdigest() if b > a else ""
        for a, b in zip(made.texts[:-1].tolist(), made.texts[1:].tolist())
    ]


def align(docs: DataFrame, left: Vocabulary, right: PieceVocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The tokens of every text by two vocabularies, and the groups in which they cover the same bytes.

    Returns a row for each row of ``docs``: ``doc_id``, ``left_ids``, ``right_ids``, and ``left_ends``
    and ``right_ends``, where each group's tokens end. See ``align_texts`` for texts without tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            tokens = align_texts([t or b"" for t in batch.column(1).to_pylist()], left, right)
            cut = lambda values, ends: [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
            ends = [[e - start for e, start in zip(cut(own, tokens.texts), starts)] for own, starts in (
                (tokens.left_ends, tokens.left_texts), (tokens.right_ends, tokens.right_texts))]
            columns = [cut(tokens.left, tokens.left_texts), cut(tokens.right, tokens.right_texts), *ends]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x.tolist() for x in c], pa.list_(pa.int32())) for c in columns)],
                names=["doc_id", "left_ids", "right_ids", "left_ends", "right_ends"],
            )

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary")).mapInArrow(
        run, "doc_id bigint, left_ids array<int>, right_ids array<int>, left_ends array<int>, right_ends array<int>"
    )


def totals_elsewhere(records: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of all chunks that link a pair, for pairs of several chunks."""
    _, which, times = np.unique(records["left"].astype(np.uint64) << np.uint64(32) | records["right"], return_inverse=True, return_counts=True)
    totals = np.zeros(len(times), np.int64)
    np.add.at(totals, which, records["n"])
    return answered(records, np.flatnonzero(times[which] > 1), totals[which])


def tops_elsewhere(records: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest count of each token on the left, where another chunk knows a higher one."""
    _, which = np.unique(records["left"], return_inverse=True)
    tops = np.zeros(which.max(initial=-1) + 1, np.int64)
    np.maximum.at(tops, which, records["n"])
    return answered(records, np.flatnonzero(tops[which] > records["n"]), tops[which])


def answered(records: np.ndarray, places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    answers = np.empty(len(places), ANSWER)
    answers["at"], answers["n"] = records["at"][places], values[places]
    return places, answers


def corrected(values: np.ndarray, answers: list[bytes] | None) -> np.ndarray:
    """What the chunk knows itself, replaced where others knew more."""
    told, values = np.frombuffer(b"".join(answers or []), ANSWER), values.copy()
    values[told["at"]] = told["n"]
    return values


def link_counts(
    docs: DataFrame, left: Vocabulary, right: PieceVocabulary, text: str = "text", key: str = "doc_id", chunk_size: int = CHUNK // 2
) -> DataFrame:
    """How well the tokens of each text match across two vocabularies, judged by the corpus.

    Every two tokens of a group (see ``align``) are linked. A pair's count is the number of
    documents that link it anywhere; a token's best partners are those with its highest count.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to a best partner), ``count_sum`` (counts of all links) and ``groups_sha256``.
    A text without tokens has zeros and an empty digest. Repeated rows count each. Each chunk of
    documents asks about a pair once, so a pair in all documents takes no more room than others. A
    text is held in one task as a whole. Other columns are not read.
    """
    codec = "zstd"
    squeeze = lambda x: pa.compress(np.diff(x, prepend=x.dtype.type(0)).tobytes(), codec, asbytes=True)
    lists = {"ids": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_pairs": pa.int64(), "digests": pa.string()}

    def unpack(packed: bytes, size: int, kind: str) -> np.ndarray:
        return np.cumsum(np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, codec), kind), dtype=kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, texts in chunked(batches, chunk_size):
            made = align_repeated(texts, left, right)
            pairs, own, which, times = linked_in_texts(made)
            holders = np.bincount(which, minlength=len(pairs))
            values = {
                "ids": ids, "n_a": made.sizes(made.once.left_texts), "n_b": made.sizes(made.once.right_texts), "n_groups": made.sizes(made.once.texts),
                "n_pairs": np.bincount(own, minlength=len(ids)), "digests": group_digests(made, len(left.pieces()), len(right.pieces())),
            }
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk], **{k: pa.array([v], pa.list_(lists[k])) for k, v in values.items()},
                "size": [len(pairs)], "pairs": [squeeze(pairs)], "holders": [squeeze(holders.astype("<i4"))],
                "which": [squeeze(which.astype("<i4"))], "times": [squeeze(times.astype("<i4"))],
            })

    def known(size: int, pairs: bytes, holders: bytes, answers: list[bytes] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The chunk's pairs, their counts, the tokens on the left, and where the pairs of each start."""
        pairs = unpack(pairs, size, "<i8")
        tokens, starts = np.unique(pairs >> 32, return_index=True)
        return pairs, corrected(unpack(holders, size, "<i4").astype(np.int64), answers), tokens, starts

    def ask_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, size, pairs, holders in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, counts, _, _ = known(size, pairs, holders, None)
                records = np.empty(size, PAIR)
                records["left"], records["right"], records["n"], records["at"] = pairs >> 32, pairs & 0xFFFFFFFF, counts, np.arange(size)
                yield questions(chunk, spread(pairs), records, n_parts)

    def ask_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, size, pairs, holders, answers in zip(*(c.to_pylist() for c in batch.columns)):
                _, counts, tokens, starts = known(size, pairs, holders, answers)
                records = np.empty(len(tokens), TOP)
                records["left"], records["at"] = tokens, np.arange(len(tokens))
                records["n"] = np.maximum.reduceat(counts, starts) if size else 0
                yield questions(chunk, spread(tokens), records, n_parts)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size, n_pairs = row["size"], np.array(row["n_pairs"], np.int64)
                _, counts, tokens, starts = known(size, row["pairs"], row["holders"], row["totals"])
                tops = corrected(np.maximum.reduceat(counts, starts) if size else counts, row["tops"])
                is_best = counts == np.repeat(tops, np.diff(np.append(starts, size)))
                which, times = (unpack(row[c], int(n_pairs.sum()), "<i4") for c in ("which", "times"))
                own = np.repeat(np.arange(len(n_pairs)), n_pairs)
                added = lambda values: pa.array(_sums(own, values, len(n_pairs)))
                times = times.astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(row[c], pa.int64()) for c in ("ids", "n_a", "n_b", "n_groups")), added(times), added(times * is_best[which]),
                    added(times * counts[which]), pa.array(row["digests"], pa.string()),
                ], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    slim = docs.select(F.col(key).cast("long"), F.col(text).cast("binary"))
    made = stored(slim.mapInArrow(encode, (
        "chunk bigint, ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_pairs array<bigint>, "
        "digests array<string>, size bigint, pairs binary, holders binary, which binary, times binary"
    )), "aligned-texts")
    n_parts = parts(docs, made.agg(F.sum("size")).first()[0] or 0)
    pairs = made.select("chunk", "size", "pairs", "holders")
    totals = ask(pairs.mapInArrow(ask_totals, ASKED), PAIR, totals_elsewhere).select("chunk", F.col("answers").alias("totals"))
    totals = stored(totals, "pair-counts")
    tops = ask(pairs.join(totals, "chunk", "left").mapInArrow(ask_tops, ASKED), TOP, tops_elsewhere).select("chunk", F.col("answers").alias("tops"))
    return made.join(totals, "chunk", "left").join(tops, "chunk", "left").mapInArrow(
        weigh, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    )


def spread(keys: np.ndarray) -> np.ndarray:
    """Keys mixed, so that they fall evenly on all parts."""
    x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C17)
    return x ^ (x >> np.uint64(32))


def _sums(own: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    total = np.append(0, np.cumsum(values))
    ends = np.searchsorted(own, np.arange(n + 1))
    return total[ends[1:]] - total[ends[:-1]]


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of every document match between a byte-level and a SentencePiece vocabulary,
    to carry token statistics or embeddings from one to the other."""
    return link_counts(table(spark, base, "documents"), Vocabulary(spark, name="byte_bpe_50k.json"), PieceVocabulary(spark))
