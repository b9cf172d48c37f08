from collections import defaultdict

import numpy as np
from hypothesis import given, strategies as st

from tripyard.llm.packing import END, best_fit, cost, pack, placed
from tripyard.llm.token_counts import allot, section_tokens
from tripyard.llm.vocabulary import Vocabulary


def test_sections_add_up_to_the_document(spark, docs, odd):
    vocabulary = Vocabulary(spark)
    rows = section_tokens(docs(odd), vocabulary).collect()
    total = defaultdict(int)
    for r in rows:
        total[r.doc_id] += r.n_tokens
    times = defaultdict(int)
    for i, _ in odd:
        times[i] += 1
    for i, text in odd:
        assert total[i] == times[i] * len(vocabulary.encode(text or "")), i
    assert [(r.start, r.end) for r in rows if r.doc_id == 5] == [(0, 4), (4, 5), (5, 8)]
    assert section_tokens(docs([]), vocabulary).count() == 0


def test_fields_are_sections_too(spark, docs):
    rows = section_tokens(docs([(1, "some text")]), Vocabulary(spark), fields=("lang", "text")).collect()
    assert [(r.field, r.start, r.end) for r in rows] == [("lang", 0, 2), ("text", 0, 9)]


def test_boundary_rules():
    first, last, starts = np.array([0, 2]), np.array([1, 6]), np.array([0, 4])
    assert allot(first, last, starts, "first")[0].tolist() == [0, 0]
    assert allot(first, last, starts, "last")[0].tolist() == [0, 1]
    assert allot(first, last, starts, "most")[0].tolist() == [0, 1]
    assert allot(np.array([2]), np.array([5]), starts, "most")[0].tolist() == [0]  # a tie goes to the earlier one


@given(st.lists(st.integers(1, 64), max_size=80))
def test_best_fit_holds_every_piece_once(lengths):
    bins = best_fit(lengths, (16, 32, 64))
    assert sorted(p for b in bins for p in b.pieces) == list(range(len(lengths)))
    for b in bins:
        assert b.used == sum(lengths[p] for p in b.pieces)
        assert b.capacity == min(c for c in (16, 32, 64) if c >= b.used)
    alone = placed(lengths, [16, 32, 64], 64)
    assert sum(cost(b.capacity) for b in bins) <= sum(cost(b.capacity) for b in alone)


def test_sequences_hold_all_tokens(spark, docs, odd):
    vocabulary = Vocabulary(spark)
    found = defaultdict(list)
    for r in pack(docs(odd), vocabulary, capacities=(8, 64)).collect():
        assert len(r.input_ids) == r.n_tokens <= r.capacity
        at = 0
        for doc, start, n in zip(r.doc_ids, r.starts, r.lengths):
            found[doc].append((start, r.input_ids[at:at + n]))
            at += n
    assert found.keys() == {None, 3, 4, 5}  # null and empty texts take no place
    for i, text in odd:
        if text and i != 3:
            assert sum((ids for _, ids in sorted(found[i])), []) == [*vocabulary.encode(text), END]
    assert len(found[3]) == 2
    assert pack(docs([]), vocabulary).count() == 0
