import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import neighbors
from tripyard.llm.mixing import min_cost_flow, mix, mixed_documents, targets
from tripyard.llm.neighbors import search
from tripyard.llm.toxicity import learn, score


def test_toxicity_on_texts_not_learned_from(spark, docs, odd):
    # Made-up words; a stem with changing ends marks the toxic texts.
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = [f"word{rng.randrange(3000)}" for _ in range(40)]
        if i % 5 == 0:
            words[rng.randrange(40)] = f"vilest{rng.choice('abcdefgh')}"
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(301, None)], "doc_id bigint, toxic int")
    net = learn(docs(rows), labels)
    found = {r.doc_id: r.score for r in score(docs(rows), net).collect()}
    right = sum((found[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400))
    assert right >= 95
    assert all(0 <= r.score <= 1 for r in score(docs(odd), net).collect())
    unlearned = learn(docs(odd), labels.limit(0))
    assert all(r.score < 1e-9 for r in score(docs(odd), unlearned).collect())
    assert score(docs([]), net).count() == 0


def test_neighbors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 12)).astype("float32").astype(float)
    x[100:130] = x[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(9000, None, "x"), (9100, [0.0] * 12, "x"), (9200, [float("nan")] * 12, "x"), (9300, [None] + [1.0] * 11, "x"), (9400, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector string")
    found = {}
    for r in search(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 100))
    assert [v for v, _ in found[0]] == list(range(100, 110))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), distance))[:10]) & {v for v, _ in near})
        assert near == sorted(near, key=lambda n: (n[1], n[0])) and len(near) == 10
        assert all(s == pytest.approx(distance[v], abs=1e-12) for v, s in near)
    assert hits >= 0.9 * 300
    few = search(table.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert search(table.limit(0), F.lit(True)).count() == 0


def test_small_partitions_still_give_all_neighbors(spark, monkeypatch):
    # Files a vector by its larger coordinate; the third partition stays empty.
    router = neighbors.Router([np.eye(2), np.zeros(2), np.eye(2, 3), np.array([0, 0, 0.5])], probes=1)
    monkeypatch.setattr(neighbors, "learn_partitions", lambda sample, parts: router)
    rows = [(i, [2.0 + i, 1.0]) for i in range(3)] + [(i, [1.0, float(i)]) for i in range(3, 40)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = search(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, *range(3, 11)]


def test_of_repeated_rows_one_is_found(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)] + [(1, [1.0, 1.0])] * 12
    found = search(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


@pytest.mark.parametrize("size", [500, 6000])
def test_clustered_vectors_are_found_in_few_partitions(size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(size // 50, 16))
    x = centres[rng.integers(len(centres), size=size)] + 0.1 * rng.normal(size=(size, 16))
    router = neighbors.learn_partitions(x, neighbors.part_count(size))
    home, asked = router.home(x), x[::20]
    searched = [np.isin(home, own[:router.probes]) for own in router.likely(asked)]
    true = neighbors.nearest(asked, x, 10)
    recall = np.mean([own[near].mean() for own, near in zip(searched, true)])
    assert neighbors.part_count(size) >= 4 and recall >= 0.9
    assert np.mean(searched) < (0.25 if size > 1000 else 0.6)


def test_targets_and_flow():
    assert targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    # The shared documents go to the source that would else repeat its own.
    flow = min_cost_flow({("a",): 10, ("a", "b"): 10, ("b",): 30}, {"a": 20, "b": 30})
    assert flow == {("a",): 10, ("a", "b"): 10, ("b",): 30}


def test_mix_comes_near_its_targets(spark, docs, odd):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([3, 20, 20, 400])) for i in range(600)]
    table = docs(rows, source=lambda i: ["a", "b", None][i % 3])
    mixed = mix(table, F.array("source"), name="m").select("doc_id", "m.*")
    found = mixed.collect()
    for source in "a", "b", None:
        own = [r for r in found if r.sources == [source]]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert sum(r.size for r in own) == own[0].source_size
        # Whatever is still missing is less than any document that could be taken once more.
        gap, most = own[0].target - sum(r.taken for r in own), max(r.copies for r in own)
        assert 0 <= gap + 1e-6 and all(r.size > gap for r in own if r.copies < most)
    assert all(r.taken == r.copies * r.size <= 2 * r.size for r in found)
    assert sorted(mixed.collect()) == sorted(found)
    out = mixed_documents(table)
    assert out.columns == table.columns and out.count() == sum(r.copies for r in found)
    assert mix(docs(odd), F.array("source"), name="m").count() == len(odd)
    assert mixed_documents(docs([])).count() == 0


def test_repeated_rows_too_large_together_are_passed_over(docs):
    table = docs([(1, "w " * 60)] * 5 + [(i, "w " * 9) for i in range(2, 12)])
    mixed = mix(table, F.array("source"), {"a": 100}, name="m").select("doc_id", "m.*").collect()
    assert sum(r.taken for r in mixed) == 90 and {r.copies for r in mixed if r.doc_id == 1} == {0}
