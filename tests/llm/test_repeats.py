import random
from collections import Counter

import numpy as np
import pytest

from tripyard.llm.chunks import CHUNK
from tripyard.llm.repeats import Words, without_repeats


def plain(rows, window):
    """The same by comparing all windows, in the order of ids."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            own = tuple(words[at:at + window])
            if own in seen:
                gone.update(range(at, at + window))
            seen.add(own)
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def check(frame, rows, window=20, **options):
    found = Counter(tuple(r) for r in without_repeats(frame, window, **options).collect())
    assert found == Counter(plain(rows, window))


@pytest.mark.parametrize("size", [200, CHUNK])
def test_equals_a_comparison_of_all_windows(spark, docs, size):
    draw = random.Random(size)
    words = [f"w{i}" for i in range(60)] + ["é", "the", "the", "the"]
    passages = [[draw.choice(words) for _ in range(draw.choice((19, 20, 21, 45, 300)))] for _ in range(12)]
    rows = []
    for i in range(150):
        text = [draw.choice(words) for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(4)):
            own = draw.choice(passages)
            cut = draw.randrange(3)
            text += own[cut:] + [draw.choice(words) for _ in range(draw.randrange(9))]
        rows.append((draw.randrange(10**9) - 10**6, draw.choice((" ", "\n", "\t ")).join(text)))
    # Made-up texts that consist of runs and of short patterns.
    rows += [(10**9 + 1, "a " * 300), (10**9 + 2, "b a " * 200), (10**9 + 3, "a " * 21), (10**9 + 4, "a b " * 40)]
    check(docs(rows).repartition(5), rows, chunk_size=size)
    if size == 200:
        check(docs(rows).repartition(3), rows, window=5, chunk_size=size)


def test_odd_rows(spark, docs):
    long = " ".join(f"{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, "x " + long), (None, long), (6, "short"), (7, "short")]
    check(docs(rows), rows)
    assert without_repeats(docs([])).count() == 0
    same = [r.n_removed for r in without_repeats(docs([(1, long[:400])] * 3)).orderBy("n_removed").collect()]
    assert same[0] == 0 and same[1] == same[2] > 0  # of repeated rows one keeps its text


def test_equal_passages_have_equal_symbols():
    draw = random.Random(4)
    inner = [b"%d" % draw.randrange(50) for _ in range(200)]
    ranges = []
    for before in (7, 90):
        texts = [b" ".join([b"%d" % draw.randrange(50) for _ in range(before)] + inner + [b"y", b"z"] * 5)]
        low, high = Words(texts).symbols()
        before += 1  # the mark
        within = (low >= before) & (high <= before + len(inner))
        ranges.append(set(zip((low - before)[within].tolist(), (high - before)[within].tolist())))
    assert ranges[0] == ranges[1] and len(ranges[0]) > 30


def test_names_tell_sequences_apart():
    words = Words([b"a b c a b c b a"])
    names = words.names(np.array([1, 4, 2, 7]), np.array([3, 6, 4, 9]))
    assert names[0] == names[1] and len(set(names.tolist())) == 3
