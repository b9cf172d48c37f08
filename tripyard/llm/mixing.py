"""Mix sources to target weights: how often to take each document."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.common import WORD, fresh, stored, table

#: Weights of the sources in order of their names, over and over, and the mix's size against the corpus.
WEIGHTS, SHARE = (3, 1, 2), 1.5
#: A document is taken this many times at most.
REPEATS = 2
SEED = 17
#: Bits of a document's seeded place, read a few at a time to find where to stop.
PLACE_BITS, STEP_BITS = 60, 12


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> dict[str | None, float]:
    """Words wanted from each source: ``share`` of all words by weight, but at most
    ``REPEATS`` times a source's own. What is over goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= REPEATS * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: float(REPEATS * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def min_cost_flow(patterns: dict[tuple, int], quotas: dict[str | None, float]) -> dict[tuple, float]:
    """Words to take from the documents of each membership pattern.

    ``patterns`` has the words of the documents that belong to just these sources. Flow runs
    from a pattern to its sources, up to their quotas. A pattern's first pass is free and each
    further one dearer than the last, so documents repeat only where quotas need it, and least
    where sources overlap. Successive cheapest paths give the largest flow at the least cost.
    """
    start, end = ("start",), ("end",)
    edges: list[list] = []  # to, capacity, cost; the reverse edge has the number with the last bit flipped
    out: dict[tuple, list[int]] = {start: [], end: []}

    def edge(a: tuple, b: tuple, capacity: float, cost: int) -> None:
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, c, k])

    for pattern, size in patterns.items():
        for time in range(REPEATS):
            edge(start, ("pattern", pattern), size, time)
        for source in pattern:
            edge(("pattern", pattern), ("source", source), float("inf"), 0)
    for source, quota in quotas.items():
        edge(("source", source), end, quota, 0)
    flow = dict.fromkeys(patterns, 0.0)
    while True:
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, capacity, k = edges[e]
                if capacity > 1e-6 and cost[a] + k < cost.get(b, float("inf")):
                    cost[b], by[b] = cost[a] + k, e
                    queue.append(b)
        if end not in by:
            return flow
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = edges[by[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
        flow[edges[path[-1]][0][1]] += amount


def taken(stops: Column, size: Column, place: Column) -> Column:
    """Whether a document is among those chosen: no larger than some limit, and before its stop."""
    return F.exists(stops, lambda s: (size <= s["limit"]) & (place < s["stop"]))


def choose(rows: DataFrame, wanted: dict[int, float]) -> dict[int, list[tuple[int, int]]]:
    """Limits and stops that take about the ``wanted`` words from each pattern in ``rows``
    (``pattern``, ``size``, ``place``).

    Documents are taken by place up to the first that would exceed what is wanted; the gap it
    leaves is filled in the same way from the documents small enough for it, until none is. Rows
    repeated with the same place that exceed the gap only together are passed over with all that
    are as large. A stop is found ``STEP_BITS`` of the place at a time: sums per bin show where the
    wanted words are passed, and the next pass looks into that bin alone. One row for each
    pattern comes to the driver.
    """
    stops: dict[int, list[tuple[int, int]]] = {p: [] for p in wanted}
    gap, largest = dict(wanted), {p: 1 << 62 for p in wanted}
    schema = "pattern int, low long, before long, gap double, size_limit long, stops array<struct<`limit`:long,stop:long>>"
    while now := {p: (0, 0) for p, words in gap.items() if min(words, largest[p]) >= 1}:  # start of the bin, words before it
        limits = {p: min(int(gap[p]), largest[p]) for p in now}
        for bits in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
            if not now:
                break
            state = rows.sparkSession.createDataFrame(
                [(p, low, before, float(gap[p]), limits[p], stops[p]) for p, (low, before) in now.items()], schema
            )
            outer = bits + STEP_BITS
            sums = (
                rows.join(F.broadcast(state), "pattern")
                .where((F.col("size") <= F.col("size_limit")) & ~taken(F.col("stops"), F.col("size"), F.col("place")))
                .where(F.shiftright("place", outer) == F.shiftright("low", outer) if outer < PLACE_BITS else F.lit(True))
                .groupBy("pattern", "before", "gap", F.shiftright("place", bits).alias("bin"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
            )
            until = F.col("before") + F.sum("words").over(Window.partitionBy("pattern").orderBy("bin"))
            first = F.min(F.struct("bin", "until", "words", "n")).alias("first")
            passing = sums.withColumn("until", until).where("until > gap").groupBy("pattern").agg(first).collect()
            bins = {r.pattern: r["first"] for r in passing}
            for p in now.keys() - bins.keys():  # nothing left exceeds the gap: take all
                stops[p] = stops[p] + [(limits[p], 1 << PLACE_BITS)]
                gap[p] = 0
            now = {p: (b.bin << bits, b.until - b.words) for p, b in bins.items()}
            for p, b in bins.items():
                if b.n == 1 or not bits:
                    # The bin's one row passes the gap, or rows with the same place do together.
                    stop, before = now.pop(p)
                    if before:
                        stops[p] = stops[p] + [(limits[p], stop)]
                        gap[p] -= before
                    else:
                        largest[p] = b.words // b.n - 1
    return stops


def mix(
    docs: DataFrame, sources: Column, quotas: dict[str | None, float] | None = None,
    text: str = "text", key: str = "doc_id", seed: int = SEED, name: str = "mix",
) -> DataFrame:
    """Decide how often each document enters the mix.

    ``sources`` is an array of the sources that a document belongs to; they may overlap.
    ``quotas`` has the words wanted from each source, by default those of ``targets``, for which
    a document counts in each of its sources. Documents are summed by membership pattern, a
    min-cost flow sets the words to take from each pattern, and within a pattern documents are
    chosen in a seeded order. Patterns are few and go to the driver; documents do not.

    Returns ``docs`` with a struct column ``name``: ``sources``, ``size`` (words; a null text has
    none), ``copies`` (0 to ``REPEATS``), ``taken`` (words), and of the first source
    ``source_size`` and ``target``. The order depends on a document's id and text only, so
    reruns agree. Documents of no source are not taken. Repeated rows share their place and are
    chosen together or not at all.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    members = F.array_sort(F.array_distinct(F.coalesce(sources, F.array()).cast("array<string>")))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 64 - PLACE_BITS)
    marked = docs.withColumn(name, F.struct(members.alias("sources"), size.alias("size"), place.alias("place")))
    slim = stored(marked.select(f"{name}.*"), "mix-sizes")

    patterns = {tuple(r.sources): r["size"] for r in slim.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    quotas = targets(sizes) if quotas is None else quotas
    flow = min_cost_flow(patterns, quotas)
    numbered = list(enumerate(patterns))
    whole = {i: int((flow[p] + 1e-3) // max(1, patterns[p])) for i, p in numbered}

    numbers = docs.sparkSession.createDataFrame([(i, list(p)) for i, p in numbered], "pattern int, sources array<string>")
    rows = slim.join(F.broadcast(numbers), "sources").select("pattern", "size", "place")
    stops = choose(rows, {i: flow[p] - whole[i] * patterns[p] for i, p in numbered})

    (plan_name,) = fresh(marked, "plan")
    plan = docs.sparkSession.createDataFrame(
        [(list(p), whole[i], stops[i], sizes.get(p[0], 0) if p else 0, float(quotas.get(p[0], 0)) if p else 0.0) for i, p in numbered],
        "sources array<string>, whole int, stops array<struct<`limit`:long,stop:long>>, source_size long, target double",
    ).select(F.struct("*").alias(plan_name))
    own, its = F.col(name), F.col(plan_name)
    copies = its["whole"] + taken(its["stops"], own["size"], own["place"]).cast("int")
    return marked.join(F.broadcast(plan), own["sources"] == its["sources"]).withColumn(name, F.struct(
        own["sources"].alias("sources"), own["size"].alias("size"), copies.alias("copies"),
        (copies * own["size"]).alias("taken"), its["source_size"].alias("source_size"), its["target"].alias("target"),
    )).drop(plan_name)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the training mix takes from each document, with each source near its target."""
    mixed = mix(table(spark, base, "documents"), F.array("source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies", "source")


def mixed_documents(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    name, copy = fresh(docs, "mix", "copy")
    mixed = mix(docs, F.array(source), text=text, key=key, name=name)
    times = F.explode(F.array_repeat(F.lit(0), F.col(name)["copies"]))
    return mixed.select(*docs.columns, times.alias(copy)).drop(copy)
