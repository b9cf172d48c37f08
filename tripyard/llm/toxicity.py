"""Score texts for toxicity with a small convolutional network trained on labels."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import slices, table

#: Rows of the embedding table that words are hashed to, and its width.
BUCKETS, WIDTH = 1 << 18, 8
#: Words that the filters span, and filters of each span.
SPANS, FILTERS = (1, 2, 3), 8
#: Labelled texts of each class that the model is fitted on at most; every text is scored.
SAMPLE = 3000
EPOCHS, RATE = 4, 0.05
#: From this score on a text counts as toxic where its language has no threshold of its own.
THRESHOLD = 0.3
#: Toxic texts that a language needs for its own threshold.
ENOUGH = 20

WORDS = re.compile(r"\w+")


#: Beginnings of a word that are hashed besides the whole word, so that inflected forms share what is learned.
STEMS = (4, 5, 6)
PARTS = 1 + len(STEMS)


class _Parts(dict):
    """Row of each word in a table of the buckets of its parts, for a bounded number of words.
    Row 0 and bucket 0 are for padding."""

    def __init__(self, most: int = 500_000):
        self.buckets = np.zeros((most, PARTS), np.int32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self) + 1
        parts = (word, *(f"{word[:n]}-" for n in STEMS))
        self.buckets[row] = [1 + zlib.crc32(p.encode()) % (BUCKETS - 1) for p in parts]
        return row


_parts = _Parts()


def word_parts(text: str) -> np.ndarray:
    """Buckets of the parts of each word of a text, a row for each, padded to the longest filter."""
    words, rows = WORDS.findall(text.lower()), []
    for at in range(0, len(words), 10_000):
        if len(_parts) > len(_parts.buckets) - 10_002:
            _parts.clear()
        rows.append(_parts.buckets[[_parts[w] for w in words[at:at + 10_000]]])
    return np.concatenate([*rows, np.zeros((max(0, max(SPANS) - len(words)), PARTS), np.int32)])


@dataclass
class Network:
    """Embeddings, filters over one to three words, the maximum of each, and a logistic output.
    A word's embedding is the mean of those of its parts."""

    embeddings: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, WIDTH), np.float32))
    #: One block of ``FILTERS`` columns for each word that a filter spans.
    filters: np.ndarray = field(default_factory=lambda: np.zeros((WIDTH, sum(SPANS) * FILTERS), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(len(SPANS) * FILTERS, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(SPANS) * FILTERS, np.float32))
    constant: float = -30.0
    #: Turns the output into a probability: slope and shift.
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest value of each filter, and the word where it starts."""
        parts = self.embeddings[ids].mean(1) @ self.filters
        best, at, block = [], [], 0
        for span in SPANS:
            n = len(ids) - span + 1
            values = parts[:n, block:block + FILTERS].copy()
            for word in range(1, span):
                low = block + word * FILTERS
                values += parts[word:n + word, low:low + FILTERS]
            block += span * FILTERS
            place = values.argmax(0)
            at.append(place)
            best.append(values[place, np.arange(FILTERS)])
        return np.concatenate(best) + self.bias, np.concatenate(at)

    def output(self, ids: np.ndarray) -> float:
        # Stretches that overlap by the longest filter keep memory small for long texts.
        step, best = 50_000, None
        for at in range(0, max(1, len(ids) - max(SPANS) + 1), step):
            now = self.pooled(ids[at:at + step + max(SPANS) - 1])[0]
            best = now if best is None else np.maximum(best, now)
        return float(np.maximum(best, 0) @ self.weights + self.constant)

    def score(self, ids: np.ndarray) -> float:
        slope, shift = self.scale
        return float(1 / (1 + np.exp(-np.clip(slope * self.output(ids) + shift, -30, 30))))


def start(texts: Sequence[np.ndarray], toxic: np.ndarray, seed: int) -> Network:
    """A network whose first embedding dimension holds what is certain about a bucket's
    log-odds of toxicity, so that a few hundred texts suffice to learn from."""
    rng = np.random.default_rng(seed)
    seen = np.zeros((2, BUCKETS))
    for ids, label in zip(texts, toxic):
        seen[int(label), np.unique(ids)] += 1
    seen[:, 0] = 0
    clean_n, toxic_n = max(1, (~toxic).sum()), max(1, toxic.sum())
    odds = np.log((seen[1] + 0.5) / (toxic_n + 1)) - np.log((seen[0] + 0.5) / (clean_n + 1))
    doubt = 2 * np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
    sure = np.sign(odds) * np.maximum(np.abs(odds) - doubt, 0) * (seen.sum(0) > 0)
    net = Network(constant=-2.0)
    net.embeddings = rng.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
    net.embeddings[:, 0] = sure
    net.embeddings[0] = 0
    net.filters = rng.normal(0, 0.1, net.filters.shape).astype(np.float32)
    net.filters[0] = 1 / np.repeat(SPANS, [s * FILTERS for s in SPANS])
    net.weights[:] = 2 / len(net.weights)
    return net


def fit(texts: Sequence[np.ndarray], toxic: np.ndarray, weight: np.ndarray, seed: int = 5) -> Network:
    """Train by stochastic gradients with a step of its own for each parameter (Adagrad)."""
    net = start(texts, toxic, seed)
    rng = np.random.default_rng(seed)
    past = {k: np.full_like(getattr(net, k), 1e-2) for k in ("embeddings", "filters", "bias", "weights")}
    past_constant = 1e-2

    def move(name: str, where, gradient: np.ndarray) -> None:
        memory, value = past[name], getattr(net, name)
        memory[where] += gradient**2
        value[where] -= RATE * gradient / np.sqrt(memory[where])

    blocks = np.concatenate([[0], np.cumsum(SPANS)]) * FILTERS
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            ids = texts[i]
            best, at = net.pooled(ids)
            active = best > 0
            out = np.maximum(best, 0) @ net.weights + net.constant
            error = float((1 / (1 + np.exp(-np.clip(out, -30, 30))) - toxic[i]) * weight[i])
            if abs(error) < 1e-3:
                continue
            back = np.where(active, error * net.weights, 0).astype(np.float32)
            by_filter = np.zeros_like(net.filters)
            for s, span in enumerate(SPANS):
                own = slice(s * FILTERS, (s + 1) * FILTERS)
                for word in range(span):
                    columns = slice(blocks[s] + word * FILTERS, blocks[s] + (word + 1) * FILTERS)
                    words = ids[at[own] + word]
                    by_filter[:, columns] = net.embeddings[words].mean(1).T * back[own]
                    rows, home = np.unique(words, return_inverse=True)
                    by_part = np.zeros((len(rows), WIDTH), np.float32)
                    gradient = net.filters[:, columns].T * back[own, None] / PARTS
                    np.add.at(by_part, home.ravel(), np.repeat(gradient, PARTS, 0))
                    by_part[rows == 0] = 0
                    move("embeddings", rows, by_part)
            move("filters", slice(None), by_filter)
            move("weights", slice(None), (error * np.maximum(best, 0)).astype(np.float32))
            move("bias", slice(None), back)
            past_constant += error**2
            net.constant -= RATE * error / past_constant**0.5
    return net


def calibrate(net: Network, texts: Sequence[np.ndarray], toxic: np.ndarray, weight: np.ndarray, langs: Sequence[str | None]) -> None:
    """Fit the output's scale on texts not trained on, and each language's best threshold."""
    out = np.array([net.output(t) for t in texts])
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton steps; a weak pull towards the unscaled output
        p = 1 / (1 + np.exp(-np.clip(slope * out + shift, -30, 30)))
        error, spread = weight * (p - toxic), weight * p * (1 - p)
        gradient = np.array([error @ out + (slope - 1), error.sum() + 0.1 * shift])
        curve = np.array([[spread @ out**2 + 1, spread @ out], [spread @ out, spread.sum() + 0.1]])
        step = np.linalg.solve(curve, gradient)
        slope, shift = max(0.05, slope - np.clip(step[0], -1, 1)), shift - np.clip(step[1], -2, 2)
    net.scale = float(slope), float(shift)
    scores = np.array([net.score(t) for t in texts])
    for lang in {x for x in langs if x is not None}:
        own = np.array([x == lang for x in langs])
        if toxic[own].sum() < ENOUGH:
            continue
        tried = np.unique(scores[own])
        right = [(weight[own] * toxic[own] * (scores[own] >= t)).sum() for t in tried]
        called = [(weight[own] * (scores[own] >= t)).sum() for t in tried]
        f1 = [2 * r / (c + (weight[own] * toxic[own]).sum()) for r, c in zip(right, called)]
        best = int(np.argmax(f1))
        # Halfway to the next lower score, so that the threshold isn't tied to one text.
        net.thresholds[lang] = float((tried[best] + tried[max(0, best - 1)]) / 2)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> Network:
    """Fit the network on up to ``SAMPLE`` labelled texts of each class, chosen by hash.

    Only the buckets of the sample's words come to the driver. A quarter of it is kept for
    calibration. Without toxic labels every text scores 0.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias(key)).agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts.get(1):
        return Network()
    order = F.xxhash64(F.lit("sample"), key)
    sample = None
    for label in counts:
        own = known.where(F.col("toxic") == label).orderBy(order, key).limit(SAMPLE)
        sample = own if sample is None else sample.union(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [word_parts(t or "").ravel() for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.list_(pa.int32()))], names=["key", "toxic", "lang", "ids"])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    joined = docs.select(key, lang.cast("string").alias("lang"), F.col(text).alias("text")).join(F.broadcast(sample), key)
    rows = joined.select(F.col(key).cast("long"), "toxic", "lang", "text").mapInArrow(
        run, "key bigint, toxic int, lang string, ids array<int>"
    ).toArrow().sort_by("key")
    ids = rows["ids"].combine_chunks()
    values, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().to_pylist()])
    texts = [values[a:b].reshape(-1, PARTS) for a, b in zip(ends, ends[1:])]
    toxic = rows["toxic"].to_numpy().astype(bool)
    # Each class weighs as much as in all labels.
    taken = {label: max(1, int((toxic == bool(label)).sum())) for label in counts}
    weight = np.array([counts[int(t)] / taken[int(t)] for t in toxic])
    weight /= weight.mean()
    held = np.array([zlib.crc32(f"calibrate {k}".encode()) % 4 == 0 for k in rows["key"].to_pylist()])
    part = lambda x, mask: [v for v, m in zip(x, mask) if m]
    net = fit(part(texts, ~held), toxic[~held], np.ones((~held).sum()))
    if held.any():
        calibrate(net, part(texts, held), toxic[held], weight[held], part(rows["lang"].to_pylist(), held))
    return net


def score(docs: DataFrame, net: Network, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every whole text of ``docs``.

    Returns a row for each row of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``flagged``
    (whether it reaches its language's threshold). Only the words count for the score; a null
    text counts as empty. The language picks the threshold alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            scores = [model.score(word_parts(t or "")) for t in batch.column(2).to_pylist()]
            flags = [s >= model.thresholds.get(lang, THRESHOLD) for s, lang in zip(scores, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(flags, pa.bool_())], names=["doc_id", "score", "flagged"])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col(key).cast("long"), lang.cast("string"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id bigint, score double, flagged boolean"
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a quarter of the labels, so that
    it can be judged on them."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2
    docs = table(spark, base, "documents")
    net = learn(docs, table(spark, base, "labels").where(~held_out("doc_id")))
    return score(docs, net).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "flagged"
    )
