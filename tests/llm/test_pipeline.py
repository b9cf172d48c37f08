"""The whole way from documents to sequences, on a small corpus whose outcome is known."""

import random
from collections import Counter, defaultdict

import corpus_pipeline
from tripyard.llm.packing import END
from tripyard.llm.vocabulary import Vocabulary


def test_bad_copied_and_personal_texts(spark, docs, scratch_dir):
    # Made-up texts: random words, one of them with an invented address.
    rng = random.Random(4)
    good = {i: " ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for i in range(20)}
    good[5] += " write to jane@example.org"
    bad = {100: "too short", 101: " ".join(["again and again"] * 40), 102: None, 103: ""}
    copies = {200: good[3], 201: good[3], 202: good[7].upper()}
    docs([*good.items(), *bad.items(), *copies.items()]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (100, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    found = defaultdict(list)
    for r in corpus_pipeline.run(spark, scratch_dir).collect():
        at = 0
        for doc, n in zip(r.doc_ids, r.lengths):
            found[doc].append(r.input_ids[at:at + n])
            at += n
    assert found.keys() == good.keys()
    # The only source may take half as much again as it has, so half of the documents come twice.
    assert Counter(map(len, found.values())) == {1: 10, 2: 10}
    vocabulary = Vocabulary(spark)
    for i, text in good.items():
        text = text.replace("jane@example.org", "<EMAIL>")
        assert all(ids == [*vocabulary.encode(text), END] for ids in found[i]), i
