"""Quality rules learned from labels: an ordered decision list of threshold
conditions on text statistics, as plain Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import WORD, fresh, stored, table

#: Texts under this many words fail at once, as do those whose repeated windows hold over this share of their words.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Characters that pile up in markup, tables and noise.
SYMBOLS = r"[#*$%&|<>]+"
#: What the learned conditions may look at.
FEATURES = (
    "symbols_per_word", "marks_per_word", "upper_share", "word_length", "repeat_share", "duplicate_line_share",
    "distinct_word_share", "words_per_line",
)
#: Thresholds tried per feature and class, conditions in a rule, and rules in a list.
CUTS, MAX_CONDITIONS, MAX_RULES = 24, 3, 8
#: A rule is kept while at least this share of the unseen labelled texts that it covers is bad.
PRECISION = 0.9


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add a struct column ``name`` with the counts and features of each whole text.

    ``n_repeat_words`` counts the words that lie in a three-word window found twice or
    more in the text. Windows are hashed to 64 bits and sorted with their positions in
    the low bits, so that equal ones are neighbours, whose words are then compared; no rows
    are exploded or shuffled.
    """
    source, words, lines, windows, bits, ordered, repeats = fresh(
        docs, "source_text", "words", "text_lines", "n_windows", "position_bits", "ordered_windows", "repeat_positions"
    )
    c = F.col
    own = docs.columns
    position = F.call_function("shiftleft", F.lit(1).cast("long"), c(bits)) - 1

    def same(a: Column, b: Column) -> Column:
        window = lambda x: F.slice(words, x.bitwiseAND(position).cast("int") + 1, F.lit(3))
        return (F.call_function("shiftright", a.bitwiseXOR(b), c(bits)) == 0) & (window(a) == window(b))

    df = (
        docs.withColumn(source, F.coalesce(c(text).cast("string"), F.lit("")))
        .withColumn(words, F.regexp_extract_all(source, F.lit(f"({WORD})")))
        .withColumn(lines, F.filter(F.split(source, "\n"), lambda x: x.rlike(WORD)))
        .withColumn(windows, F.greatest(F.size(words) - 2, F.lit(0)))
        .withColumn(bits, F.coalesce(F.length(F.bin(c(windows))), F.lit(1)))
        .withColumn(ordered, F.sort_array(F.transform(
            F.slice(words, F.lit(1), c(windows)),
            lambda x, i: F.coalesce(
                F.call_function("shiftleft", F.xxhash64(x, c(words)[i + 1], c(words)[i + 2]), c(bits)).bitwiseOR(i.cast("long")),
                F.lit(0).cast("long"),
            ),
        )))
        .withColumn(repeats, F.sort_array(F.transform(
            F.filter(ordered, lambda x, i: ((i > 0) & same(x, c(ordered)[F.greatest(i - 1, F.lit(0))]))
                     | ((i < c(windows) - 1) & same(x, c(ordered)[F.least(i + 1, c(windows) - 1)]))),
            lambda x: x.bitwiseAND(position),
        )))
    )
    n_words, n_lines = F.size(words), F.size(lines)
    chars = F.length(F.array_join(words, ""))
    removed = lambda pattern: F.length(source) - F.length(F.regexp_replace(source, pattern, ""))
    covered = F.aggregate(
        F.transform(repeats, lambda x, i: F.when(
            i + 1 < F.size(repeats), F.least(c(repeats)[F.least(i + 1, F.size(repeats) - 1)] - x, F.lit(3))
        ).otherwise(3).cast("long")),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    counts = {
        "n_words": n_words, "word_chars": chars, "n_symbols": removed(SYMBOLS),
        "n_dup_lines": n_lines - F.size(F.array_distinct(lines)), "n_repeat_words": covered,
        "n_lines": n_lines, "n_marks": removed("[!?]+"), "n_upper": removed(r"\p{Lu}+"),
        "n_distinct_words": F.size(F.array_distinct(words)),
    }
    df = df.select(*own, F.struct(*(v.cast("long").alias(k) for k, v in counts.items())).alias(name))
    s = c(name)
    share = lambda a, b: a / F.greatest(b, F.lit(1).cast("long"))
    features = {
        "symbols_per_word": share(s.n_symbols, s.n_words), "marks_per_word": share(s.n_marks, s.n_words),
        "upper_share": share(s.n_upper, s.word_chars), "word_length": share(s.word_chars, s.n_words),
        "repeat_share": share(s.n_repeat_words, s.n_words), "duplicate_line_share": share(s.n_dup_lines, s.n_lines),
        "distinct_word_share": share(s.n_distinct_words, s.n_words), "words_per_line": share(s.n_words, s.n_lines),
    }
    failed = (s.n_words < MIN_WORDS) | (s.n_repeat_words * 100 > s.n_words * MAX_REPEAT_PERCENT)
    return df.withColumn(name, F.struct(f"{name}.*", *(v.alias(k) for k, v in features.items()), failed.alias("base_failed")))


def learn(examples: DataFrame) -> list[Rule]:
    """Sequential covering: rules for bad texts, each learned on what the earlier ones leave.

    ``examples`` has ``features`` (a struct), ``bad`` (boolean) and ``prune`` (boolean:
    held back from growing). A rule grows by the condition with the highest information
    gain among all thresholds, then loses its last conditions while that helps on the
    rows held back. Every step is one aggregation over all examples; only the class
    counts per feature and threshold come to the driver. Learning stops when a new rule
    is too often wrong on the rows held back.
    """
    from math import log2

    bounds = examples.groupBy("bad").agg(*(
        F.percentile_approx(F.col("features")[f], [(i + 0.5) / CUTS for i in range(CUTS)], 10_000).alias(f) for f in FEATURES
    )).collect()
    # Halfway between neighbouring values, so that a rule leaves a margin on both sides.
    values = {f: sorted({v for row in bounds for v in row[f] or ()}) for f in FEATURES}
    cuts = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    if not any(row.bad for row in bounds):
        return []

    def place(feature: str) -> Column:
        """How many of the feature's thresholds the value exceeds."""
        thresholds = F.array(*map(F.lit, cuts[feature])).cast("array<double>")
        return F.size(F.filter(thresholds, lambda t: F.col("features")[feature] > t))

    places = F.array(*map(place, FEATURES))
    examples = stored(examples.select("*", places.alias("places")), "quality-examples")
    rules: list[Rule] = []
    features = F.col("features")

    def covers(rule: Rule) -> Column:
        out = F.lit(True)
        for condition in rule:
            out = out & condition.column(features)
        return out

    while len(rules) < MAX_RULES:
        left = examples
        for rule in rules:
            left = left.where(~covers(rule))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            counts = (
                left.where(~F.col("prune") & covers(rule))
                .select("bad", F.posexplode("places").alias("feature", "place"))
                .groupBy("feature", "place").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
                .collect()
            )
            bad, good = (sum(r[k] for r in counts if r.feature == 0) for k in ("bad", "good"))
            if not bad or not good:
                break
            best, found = 0.0, None
            for number, feature in enumerate(FEATURES):
                own = [r for r in counts if r.feature == number]
                for place, threshold in enumerate(cuts[feature]):
                    p, n = (sum(r[k] for r in own if r.place > place) for k in ("bad", "good"))
                    for above, p, n in ((True, p, n), (False, bad - p, good - n)):
                        gain = p * (log2((p + 1) / (p + n + 2)) - log2((bad + 1) / (bad + good + 2)))
                        if gain > best + 1e-9:
                            best, found = gain, Condition(feature, above, threshold)
            if not found:
                break
            rule += (found,)
        if not rule:
            break
        tried = [rule[:n] for n in range(1, len(rule) + 1)]
        row = left.where("prune").agg(*(
            F.count_if(covers(r) & (F.col("bad") == b)).alias(f"{kind}{i}")
            for i, r in enumerate(tried) for kind, b in (("bad", True), ("good", False))
        )).first()
        worth = [(row[f"bad{i}"] - row[f"good{i}"]) / max(1, row[f"bad{i}"] + row[f"good{i}"]) for i in range(len(tried))]
        keep = max(range(len(tried)), key=lambda i: (worth[i], -i))
        if row[f"bad{keep}"] < PRECISION * (row[f"bad{keep}"] + row[f"good{keep}"]) or not row[f"bad{keep}"]:
            break
        rules.append(tried[keep])
    return rules


def decide(rules: list[Rule], features: Column) -> Column:
    """The list as one conditional expression: the first rule that holds, or null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(features)
        out = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def learn_from_labels(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from the labelled rows of ``measured`` (``doc_id``, ``features``) that pass the base check."""
    known = labels.select("doc_id", "quality").where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return learn(measured.join(known, "doc_id").where("not features.base_failed").select(
        "features", (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")
    ))


def judged(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, list[Rule]]:
    """The statistics of every document with the verdict, and the rules behind it.

    ``labels`` holds ``doc_id`` and ``quality`` (0 bad, 1 good, null unknown). Returns a
    row for each row of ``docs``: ``doc_id``, the counts, the features, ``base_failed``,
    ``rejected_by`` (the first learned rule that holds, or null) and ``kept``. A null text
    counts as empty and so fails the base check. Without bad labels no rule is learned.
    Repeated rows get the same verdict each; other columns are not read.
    """
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    measured = stored(text_statistics(slim, "text", "features").select("doc_id", "features"), "text-statistics")
    rules = learn_from_labels(measured, labels)
    verdict = measured.select("doc_id", "features.*", decide(rules, F.col("features")).alias("rejected_by"))
    return verdict.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()), rules


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the quality labels."""
    verdict, _ = judged(table(spark, base, "documents"), table(spark, base, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"]
    return verdict.select(*first, *FEATURES)


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    (name,) = fresh(docs, "features")
    # Written with the texts, so that each text is measured once.
    measured = stored(text_statistics(docs, text, name), "measured-texts")
    features = F.col(name)
    rules = learn_from_labels(measured.select(F.col(key).alias("doc_id"), features.alias("features")), labels)
    return measured.where(~features.base_failed & decide(rules, features).isNull()).select(*docs.columns)
