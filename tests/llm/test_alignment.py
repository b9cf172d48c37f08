import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, strategies as st

from tripyard.llm.alignment import align, align_texts, cut_at_shared_ends, link_counts
from tripyard.llm.chunks import CHUNK
from tripyard.llm.vocabulary import PieceVocabulary, Vocabulary


def groups(text, left, right):
    """Groups found by walking over both token lists."""
    if not text:
        return []
    sides = [[(int(i), v.pieces()[i]) for i in v.encode(t)] for v, t in ((left, " " + text), (right, text))]
    if any(b"".join(p for _, p in side) != f" {text}".encode() for side in sides):
        return []
    out, own, ends = [], ([], []), [0, 0]
    a, b = (iter(side) for side in sides)
    for i, piece in a:
        own[0].append(i)
        ends[0] += len(piece)
        while ends[1] < ends[0]:
            j, other = next(b)
            own[1].append(j)
            ends[1] += len(other)
        if ends[0] == ends[1]:
            out.append(own)
            own = ([], [])
    return out


def plain(rows, left, right):
    """The report by loops over all links."""
    made = [(doc, groups(text, left, right)) for doc, text in rows]
    links = [[(a, b) for x, y in own for a in x for b in y] for _, own in made]
    count, top = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    texts = [";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own) for _, own in made]
    return Counter(
        (doc, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(pairs), sum(count[p] == top[p[0]] for p in pairs),
         sum(count[p] for p in pairs), sha256(t.encode()).hexdigest() if t else "")
        for (doc, own), pairs, t in zip(made, links, texts)
    )


@pytest.mark.parametrize("size", [100, CHUNK])
def test_equals_loops_over_all_links(spark, docs, odd, size):
    left, right, draw = Vocabulary(spark, name="byte_bpe_50k.json"), PieceVocabulary(spark), random.Random(size)
    words = "the 日本語 naïve internationalisation  don't \n\n x=y; 😀😀 ﬁ antidisestablishmentarianism 12345.678 <s> <|endoftext|>".split(" ")
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(40)))) for i in range(80)]
    rows += [*odd, (900, "a▁b"), (901, "   " * 40), (902, "abcdefghij" * 300)]
    found = Counter(tuple(r) for r in link_counts(docs(rows).repartition(3), left, right, chunk_size=size).collect())
    assert found == plain(rows, left, right)


def test_groups_cover_the_same_bytes(spark, docs):
    left, right = Vocabulary(spark, name="byte_bpe_50k.json"), PieceVocabulary(spark)
    rows = [(1, "some unbelievable text"), (2, None), (3, "zß水🍌")]
    for r, (_, text) in zip(align(docs(rows).coalesce(1), left, right).collect(), rows):
        want = groups(text, left, right)
        assert (r.left_ends, r.right_ends) == tuple(np.cumsum([len(g[side]) for g in want], dtype=int).tolist() for side in (0, 1))
    assert align(docs([]), left, right).count() == link_counts(docs([]), left, right).count() == 0


def test_repeated_words_are_encoded_once(spark, monkeypatch):
    left, right, seen = Vocabulary(spark, name="byte_bpe_50k.json"), PieceVocabulary(spark), []
    for side in (left, right):
        monkeypatch.setattr(side, "encode", lambda text, encode=side.encode: seen.append(len(text)) or encode(text))
    tokens = align_texts([b"once upon a time " * 500, b"a time upon once"] * 2, left, right)
    assert sum(seen) < 100 and tokens.left_texts[1] > 2000


def test_stretches_have_the_tokens_of_the_whole(spark):
    left, right, draw = Vocabulary(spark, name="byte_bpe_50k.json"), PieceVocabulary(spark), random.Random(5)
    parts = ["a", "it's", " ", "   ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "!", "?!", "12", "日本語", "😀", "<s>"]
    for text in ("".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(2000)):
        stretches = right.stretches(f" {text}")
        assert "".join(stretches) == f" {text}"
        assert left.encode(f" {text}").tolist() == [i for s in stretches for i in left.encode(s)]
        assert right.encode(text).tolist() == [i for s in stretches for i in right.encode(s[1:])]


@given(st.lists(st.integers(1, 60), unique=True), st.lists(st.integers(1, 60), unique=True))
def test_shared_ends(a, b):
    a, b = (np.array(sorted({*x, 61})) for x in (a, b))
    shared = cut_at_shared_ends(a, b, np.array([0]), np.array([len(a)]))
    assert a[shared].tolist() == np.intersect1d(a, b).tolist()
