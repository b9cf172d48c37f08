import random

import numpy as np
import xxhash

from tripyard.llm import simhash
from tripyard.llm.simhash import covering_masks, fingerprint, grouped, keep_first, links, roots


def by_hand(text):
    words = text.lower().split()
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=3):
    """Smallest member of each one's group, comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints():
    for text in ("", "One", "one two", "A b c d e f", "x y z " * 40):
        assert fingerprint(text.encode()) % 2**64 == by_hand(text)


def test_any_three_bits_lie_outside_some_mask():
    masks = covering_masks(list(range(64)))
    rng = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_groups_match_all_pairs_also_in_split_buckets(spark, monkeypatch):
    rng = random.Random(2)
    centre, prints = rng.getrandbits(64), set()
    for _ in range(60):
        near = centre
        for b in rng.sample(range(64), rng.randrange(5)):
            near ^= 1 << b
        prints |= {simhash.signed(near), simhash.signed(rng.getrandbits(64))}
    for bucket in (4096, 3):
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        table = spark.createDataFrame([(p,) for p in prints], "print bigint")
        found = {r.a: r.b for r in roots(links(table, 3)).collect()}
        assert {p: found.get(p, p) for p in prints} == groups(sorted(prints))


def test_pairs_that_differ_in_the_sign_bit_are_linked():
    for other in (1 << 20, 1 << 20 | 1 << 41, 1):
        a, b = simhash.signed(12345 << 21), simhash.signed(12345 << 21 ^ 1 << 63 ^ other)
        more, less = simhash.within(np.array([a, b], np.int64), 3)
        assert set(zip(more.tolist(), less.tolist())) == {(max(a, b), min(a, b))}


def test_long_chains_join(spark):
    order = np.random.default_rng(3).permutation(60).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    assert {(r.a, r.b) for r in roots(edges).collect()} == {(i, 0) for i in range(1, 60)}


def test_one_of_each_group_stays(spark, docs, odd):
    rows = odd + [(9, "one two three four"), (10, "ONE two three four"), (11, "quite another text of some words")]
    found = {(r.doc_id, r.component_id) for r in grouped(docs(rows)).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (9, 3), (10, 3), (None, None), (4, 4), (5, 5), (11, 11)}
    kept = keep_first(docs(rows))
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "3", "4", "5", "11", "None"])
    assert kept.columns == docs(rows).columns
    assert keep_first(docs([])).count() == 0
