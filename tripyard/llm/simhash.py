"""Near-duplicate groups of documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import fresh, slices, stored, table

#: Words in a shingle, seed of their XXH64, and the most bits in which linked fingerprints differ.
SHINGLE, SEED, RADIUS = 3, 42, 3
#: Fingerprints compared with each other at once. Larger buckets are split by further masks.
BUCKET = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingles' hashes."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    parts = [b" ".join(p) for p in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(parts), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts[at:at + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view("<i8")[0])


def covering_masks(bits: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them lie outside some mask.

    Each bit gets a non-zero vector of ``radius + 1`` binary digits; there is a mask for
    each such vector v, holding the bits whose vectors have an odd product with v. As
    ``radius`` vectors cannot span that space, some v is orthogonal to all of them, and
    its mask leaves those bits out. So two fingerprints that differ in at most
    ``radius`` bits agree on at least one mask, always.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << b for i, b in enumerate(bits) if (v & (1 + i % vectors)).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the groups of one bucket: each fingerprint with an earlier one of
    its group, where neighbours differ in at most ``radius`` bits."""
    # Bits are counted on unsigned values: of a signed one, numpy counts those of its absolute value.
    left, a, b = np.unique(prints), [], []
    while len(left):
        edge, left = left[:1], left[1:]
        root = edge[0]
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(edge), 256):
                near |= (np.bitwise_count((edge[at:at + 256, None] ^ left).view(np.uint64)) <= radius).any(0)
            edge, left = left[near], left[~near]
            a.append(edge)
            b.append(np.full(len(edge), root))
    none = np.zeros(0, np.int64)
    return np.concatenate(a or [none]), np.concatenate(b or [none])


def bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links within each bucket of a bounded number of fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [within(np.array(p, np.int64), radius) for p in batch.column(0).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    return buckets.groupBy("mask", "bucket").agg(F.collect_set("print").alias("prints")).where(
        F.size("prints") > 1
    ).select("prints").mapInArrow(run, "a bigint, b bigint")


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs that connect all distinct fingerprints (column ``print``) within ``radius`` bits.

    Fingerprints that agree on a mask share a bucket. One with over ``BUCKET``
    fingerprints is split by covering masks over the bits that its mask leaves out;
    they leave out about 14 bits, so such a part holds some 16,000 distinct ones at most.
    """
    masks = covering_masks(list(range(64)), radius)
    literal = lambda values: F.array(*(F.lit(signed(m)) for m in values))
    buckets = prints.select("print", F.posexplode(F.transform(literal(masks), lambda m: F.col("print").bitwiseAND(m))).alias("mask", "bucket"))
    sizes = buckets.groupBy("mask", "bucket").count().where("count > 1")
    shared = buckets.join(sizes, ["mask", "bucket"])
    finer = F.array(*(
        literal([m | own for own in covering_masks([b for b in range(64) if not m >> b & 1], radius)]) for m in masks
    ))
    split = (
        shared.where(F.col("count") > BUCKET)
        .select("print", F.col("mask").alias("outer"), F.posexplode(finer[F.col("mask")]).alias("inner", "bits"))
        .select("print", (F.col("outer") * len(masks) + F.col("inner") + len(masks)).alias("mask"), F.col("print").bitwiseAND(F.col("bits")).alias("bucket"))
    )
    small = shared.where(F.col("count") <= BUCKET).select("print", "mask", "bucket")
    return bucket_links(small.unionByName(split), radius)


def roots(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``): every node but the smallest of its
    component (``a``) with that smallest one (``b``).

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then its smaller ones. The number of links never grows, no node's
    neighbours are gathered in one place, and the rounds grow with the logarithm of the
    longest chain.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(ordered, "links")
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now
        state = mark
        lowest = now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        large = now.join(lowest, now.b == lowest.node, "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        joined = large.join(low, large.a == low.node)
        small = joined.select(F.inline(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        ))).where("a <> b").distinct()
        now = stored(small, "links")


def grouped(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every document and find its group of near-duplicates.

    Documents link when their fingerprints differ in at most ``radius`` bits; a group is
    all that chains of links reach. Returns a row for each row of ``docs``: ``doc_id``,
    ``text_hash``, ``print`` (signed 64 bits), ``root`` (the group's smallest fingerprint)
    and ``component_id``, the smallest doc_id of the group. Equal fingerprints are searched once, however many documents share them.
    Null and empty texts have fingerprint 0. A null id takes no part in the smallest id; a
    group of such rows only has a null ``component_id``. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t or b"", shingle) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], names=["doc_id", "text_hash", "print"])

    slim = docs.select(F.col(key).cast("long"), F.xxhash64(text), F.col(text).cast("binary"))
    index = stored(slim.mapInArrow(run, "doc_id bigint, text_hash bigint, print bigint"), "fingerprints")
    distinct = stored(index.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    members = roots(links(distinct, radius)).select(F.col("a").alias("print"), F.col("b").alias("root"))
    known = distinct.join(members, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return index.join(known.join(smallest, "root").select("print", "root", "component_id"), "print").select(
        "doc_id", "text_hash", "print", "root", "component_id"
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return grouped(table(spark, base, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows repeated with the same id and text one stays. A document without an id stays
    if its group has no other.
    """
    groups = grouped(docs, shingle, radius, text, key)
    keep = groups.where("doc_id <=> component_id").groupBy("root").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("own")
    )
    own_id, own_hash = fresh(docs, "own_id", "own_hash")
    # Ids are joined as text, where a null id can have a value too.
    as_text = lambda c: F.coalesce(c.cast("string"), F.lit("none"))
    keep = keep.select(as_text(F.col("own.doc_id")).alias(own_id), F.col("own.text_hash").alias(own_hash))
    marked = docs.withColumns({own_id: as_text(F.col(key).cast("long")), own_hash: F.xxhash64(text)})
    return marked.join(keep, [own_id, own_hash], "left_semi").dropDuplicates([own_id, own_hash]).select(*docs.columns)
