"""Approximate nearest neighbours by learned partitions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.common import stored, table

#: Vectors that the partition is learned on at most, chosen by hash; every vector is indexed.
SAMPLE = 8000
#: Neighbours in the graph that is partitioned, and how much a partition may exceed its share.
GRAPH_NEIGHBORS, SLACK = 10, 1.05
#: Vectors for each partition of a small table. Their number grows with the table, as far as the sample can tell them apart.
PART, MOST_PARTS = 100, 128
#: Share of true neighbours that the partitions searched should hold, measured on vectors held back.
RECALL = 0.97
HIDDEN, EPOCHS, RATE = 64, 30, 0.01
#: Vectors and queries that one task compares at a time.
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 2_000


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` vectors nearest to each query, in no order."""
    norms = (vectors**2).sum(1)
    return np.concatenate([
        np.argpartition(norms - 2 * queries[at:at + 512] @ vectors.T, min(k, len(vectors) - 1), axis=1)[:, :k]
        for at in range(0, len(queries), 512)
    ])


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Split a neighbour graph (a row of neighbours for each vector) into parts of nearly equal
    size with few edges between them: halved along main directions, then improved by moves."""
    part = np.zeros(len(vectors), int)
    for _ in range((parts - 1).bit_length()):
        halves = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            direction = rng.normal(size=vectors.shape[1])
            for _ in range(10):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1
            halves[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2:]]] += 1
        part = halves
    part %= parts
    size, most = np.bincount(part, minlength=parts), SLACK * len(vectors) / parts
    for _ in range(20):
        links = np.zeros((len(vectors), parts))
        rows = np.repeat(np.arange(len(vectors)), graph.shape[1])
        np.add.at(links, (rows, part[graph.ravel()]), 1)
        np.add.at(links, (graph.ravel(), part[rows]), 1)
        gain = links.max(1) - links[np.arange(len(vectors)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(links[i].argmax())
            if size[to] < most:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
                moved += 1
        if moved < len(vectors) / 200:
            break
    return part


@dataclass
class Router:
    """A small classifier that tells how probable each partition is for a vector."""

    layers: list[np.ndarray]
    probes: int = 1

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.maximum(vectors @ inner + inner_bias, 0) @ outer + outer_bias

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.logits(vectors).argmax(1)

    def likely(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions for each vector, most probable first; ``probes`` of them are searched at least."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def train_router(vectors: np.ndarray, wanted: np.ndarray, rng: np.random.Generator) -> Router:
    """Fit the classifier to the share of each vector's neighbours in each partition (Adam)."""
    width, parts = vectors.shape[1], wanted.shape[1]
    spread = np.sqrt((vectors**2).mean()) or 1
    layers = [
        rng.normal(0, 1 / spread / width**0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, parts)), np.zeros(parts),
    ]
    router, step = Router(layers), 0
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for _ in range(EPOCHS):
        order = rng.permutation(len(vectors))
        for at in range(0, len(order), 128):
            x, y = vectors[order[at:at + 128]], wanted[order[at:at + 128]]
            hidden = np.maximum(x @ layers[0] + layers[1], 0)
            out = hidden @ layers[2] + layers[3]
            share = np.exp(out - out.max(1, keepdims=True))
            error = (share / share.sum(1, keepdims=True) - y) / len(x)
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for i, g in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                scale = 1 / spread if i == 0 else 1
                layers[i] -= RATE * scale * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return router


def part_count(vectors: int) -> int:
    """How many partitions to learn for a table: a power of two, from 1 for tables of under 200 vectors."""
    return 1 << max(min(vectors // PART, MOST_PARTS).bit_length() - 1, 0)


def learn_partitions(sample: np.ndarray, parts: int, seed: int = 3) -> Router:
    """Partition the sample's neighbour graph, train the classifier on it, and choose how many
    partitions to search so that vectors held back find ``RECALL`` of their neighbours."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1] if sample.ndim == 2 and len(sample) else 1
    if parts == 1:
        return Router([np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    held, rest = sample[: len(sample) // 10], sample[len(sample) // 10:]
    graph = nearest(rest, rest, GRAPH_NEIGHBORS + 1)
    part = balanced_parts(graph, rest, parts, rng)
    wanted = np.stack([np.bincount(part[g], minlength=parts) / len(g) for g in graph])
    router = train_router(rest, wanted, rng)
    home = router.home(rest)
    rank = np.argsort(router.likely(held), axis=1)  # of each partition, for each vector held back
    ranks = np.take_along_axis(rank, home[nearest(held, rest, GRAPH_NEIGHBORS)], axis=1)
    found = np.array([(ranks < n).mean() for n in range(1, parts + 1)])
    router.probes = int(np.argmax(found >= RECALL)) + 1
    return router


def usable(vector: Column) -> Column:
    """Whether a vector exists, is finite throughout and is not all zeros."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a block of vectors to each of a block of queries, by exact distance."""
    ids = vectors["vec_id"].to_numpy()
    x = np.stack(vectors["vector"].to_numpy()) if len(vectors) else np.zeros((0, 1))
    out = []
    if len(queries) and len(vectors):
        q_ids, q = queries["query_id"].to_numpy(), np.stack(queries["query"].to_numpy())
        norms, take = (x**2).sum(1), min(k + 1, len(x))  # one more, as the query itself may be among them
        for at in range(0, len(q), 256):
            rough = norms - 2 * q[at:at + 256] @ x.T + (q[at:at + 256] ** 2).sum(1)[:, None]
            bound = np.partition(rough, take - 1, axis=1)[:, take - 1]
            for i, row in enumerate(rough):
                # Rounding may swap near ties, so all within its reach are measured exactly.
                near = np.flatnonzero(row <= bound[i] + 1e-9 * (1 + norms.max()))
                near = near[ids[near] != q_ids[at + i]]
                exact = np.sqrt(((x[near] - q[at + i]) ** 2).sum(1))
                order = np.lexsort((ids[near], exact))[:k]
                out.append(pd.DataFrame({"query_id": q_ids[at + i], "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def search(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of every vector for which
    ``is_query`` holds.

    Every vector is filed under its most probable partition; a query is compared with all
    vectors of the partitions most probable for it, and of further ones until these hold over
    ``k`` vectors, so that none gets fewer neighbours than exist. A partition of any size is searched in
    blocks of ``VECTOR_BLOCK`` by ``QUERY_BLOCK``, so one that holds most vectors is split too.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance in double
    precision); ties go to the smaller id. Vectors that are null, all zeros, not finite or of
    another length than most take no part. Of rows repeated with the same id one stays. Other
    columns are not read.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (widths.width if widths else 0)).groupBy("vec_id").agg(
        F.min(F.struct("vector", "query")).alias("own")
    ).select("vec_id", "own.*")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    router = learn_partitions(np.stack(sample.to_numpy()) if len(sample) else np.zeros((0, 1)), part_count(widths["count"] if widths else 0))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            likely = router.likely(x).astype(np.int32)
            order = [p if q else None for p, q in zip(likely.tolist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(likely[:, 0]), pa.array(order, pa.list_(pa.int32()))],
                names=["vec_id", "vector", "part", "likely"],
            )

    index = stored(rows.mapInArrow(route, "vec_id bigint, vector array<double>, part int, likely array<int>"), "vector-index")
    filed = {r.part: r.n for r in index.groupBy("part").agg(F.count("*").alias("n")).collect()}  # a row for each partition
    sizes = F.array(*(F.lit(filed.get(p, 0)).cast("long") for p in range(router.layers[-1].size)))
    before = lambda i: F.aggregate(F.slice("likely", F.lit(1), i), F.lit(0).cast("long"), lambda n, p: n + sizes[p])
    searched = F.filter("likely", lambda p, i: (i < router.probes) | (before(i) <= k))
    asked = index.where("likely is not null").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode(searched).alias("part")
    )
    blocks = lambda df, size, name: df.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    # One row for each partition.
    split = F.broadcast(blocks(index, VECTOR_BLOCK, "v_blocks").join(blocks(asked, QUERY_BLOCK, "q_blocks"), "part"))
    number = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored_side = index.join(split, "part").select("vec_id", "vector", "part", number("vec_id", "v_blocks").alias("v"), every("q_blocks").alias("q"))
    query_side = asked.join(split, "part").select("query_id", "query", "part", every("v_blocks").alias("v"), number("query_id", "q_blocks").alias("q"))
    found = query_side.groupBy("part", "v", "q").cogroup(stored_side.groupBy("part", "v", "q")).applyInPandas(
        lambda queries, own: best(queries, own, k), "query_id bigint, vec_id bigint, score double"
    )
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return search(table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
