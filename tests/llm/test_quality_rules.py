import re
from collections import Counter

from tripyard.llm.quality_rules import judged, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """The base counts by plain loops."""
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def texts():
    """Made-up good texts, and bad ones full of symbols."""
    for i in range(240):
        words = [f"w{(i * 31 + k * k) % 997}{'###' if i % 4 == 0 and k % 2 else ''}" for k in range(70)]
        yield i, " ".join(words) + ("$" if i % 7 == 0 else "")


def test_counts_match_plain_loops(spark, docs, odd):
    rows = odd + [(6, "a b c x a b c y a b"), (7, "a a a a a"), (8, "l 1\nl 1\n\n \nl 1 \n"), (9, "x y z |<#")]
    verdict, rules = judged(docs(rows), spark.createDataFrame([], "doc_id bigint, quality int"))
    found = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in verdict.collect())
    assert found == sorted((str(i), *counts(t)) for i, t in rows)
    assert rules == []


def test_rules_learned_from_labels_reject_unlabelled_bad_texts(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)] + [(500, None)], "doc_id bigint, quality int")
    table = docs(texts())
    verdict, rules = judged(table, labels)
    assert rules
    assert {r.doc_id for r in verdict.where("kept").collect()} == {i for i in range(240) if i % 4}
    kept = keep_good(table, labels)
    assert kept.columns == table.columns and kept.count() == 180
    assert keep_good(docs([]), labels).count() == 0
