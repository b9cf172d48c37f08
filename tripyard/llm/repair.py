"""Repair the structure of conversations by the cheapest edits."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.common import stored

#: What each edit costs: delete, insert, keep and rerole. A kept or reroled turn that breaks off costs CUT_OFF more.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3
#: States of a conversation: empty, after the system turn, after a question, after an answer. Only the
#: first and last may end it. ASKED is the one in which an answer is due; else a question is.
EMPTY, TOLD, ASKED, ANSWERED = range(4)
ENDS = (EMPTY, ANSWERED)
#: Where a role's turn leads from each state in which it may stand.
FOLLOWS = {"s": {EMPTY: TOLD}, "u": {EMPTY: ASKED, TOLD: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
#: Characters that end a text which doesn't break off.
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
SOME_WORD = r"[^\x20\x09-\x0D]"

Costs = tuple[int, ...]
EDITS = "conv_id bigint, step bigint, at bigint, edit string, new_role string"


def due(state: int) -> tuple[str, int]:
    """The role that may be put in at a state, and where it leads."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def with_inserts(costs: list[float]) -> list[float]:
    """Costs from each state on, where turns may be inserted first."""
    costs = [*costs]
    costs[ASKED] = min(costs[ASKED], COSTS["I"] + costs[ANSWERED])
    return [c if s == ASKED else min(c, COSTS["I"] + costs[ASKED]) for s, c in enumerate(costs)]


def relative(costs: list[float]) -> Costs:
    """Costs above the lowest one. Only differences decide on edits, so few distinct vectors occur."""
    return tuple(int(c - min(costs)) for c in costs)


@functools.lru_cache(maxsize=100_000)
def choose(turn: str, after: Costs | None) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """The backward step of the dynamic program over one turn.

    ``turn`` is the role's initial, or ``-`` for a turn that must go; in capitals if its text breaks
    off. ``after`` holds the costs from each state on behind it. Returns the costs before it, and for
    each state the cheapest edits up to this turn, the ASCII-least of several, with the state behind
    them. Without ``after``, it is the end of the conversation.
    """
    if after is None:
        own = [{"": (0, s)} if s in ENDS else {} for s in range(4)]
    else:
        extra = CUT_OFF * turn.isupper()
        own = []
        for s in range(4):
            options = {"D": (COSTS["D"] + after[s], s)}
            if turn != "-":
                options["R"] = (COSTS["R"] + extra + after[due(s)[1]], due(s)[1])
                if (to := FOLLOWS.get(turn.lower(), {}).get(s)) is not None:
                    options["K"] = (COSTS["K"] + extra + after[to], to)
            own.append(options)
    costs = with_inserts([min((c for c, _ in o.values()), default=float("inf")) for o in own])
    moves = []
    for state in range(4):
        edits, s = "", state
        while True:
            tight = {e: to for e, (c, to) in own[s].items() if c == costs[s]}
            if costs[s] == COSTS["I"] + costs[due(s)[1]]:
                tight["I"] = due(s)[1]
            edit = min(tight)
            edits, s = edits + edit, tight[edit]
            if edit != "I":
                break
        moves.append((edits, s))
    return relative(costs), tuple(moves)


def cheapest_edits(turns: str) -> Iterator[str]:
    """The edits at each turn, inserts before it first, and those behind the last turn.

    Costs are worked out from the end, but kept at every √n-th turn only. Walking forward, each
    block's costs are worked out again from the checkpoint behind it.
    """
    size = isqrt(len(turns)) + 1
    costs, end = choose("", None)
    checkpoints = [costs]
    for at in range(len(turns) - 1, -1, -1):
        if (len(turns) - 1 - at) % size == 0 and at < len(turns) - 1:
            checkpoints.append(costs)
        costs, _ = choose(turns[at], costs)
    state, last = EMPTY, len(turns)
    for block in range(len(checkpoints) - 1, -1, -1):
        stop = last - block * size
        start, costs, moves = max(stop - size, 0), checkpoints[block], []
        for at in range(stop - 1, start - 1, -1):
            costs, own = choose(turns[at], costs)
            moves.append(own)
        for own in reversed(moves):
            edits, state = own[state]
            yield edits
    yield end[state][0]


def judged(turns: DataFrame) -> DataFrame:
    """Every turn with its place ``at`` (from 1), its first ``fault`` (blank, duplicate, truncated or
    none), and whether it may ``follow`` the turn before it and has a ``new_turn`` number."""
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", F.row_number().over(order).cast("long").alias("at"), F.concat(F.lag(initial).over(order), initial).alias("pair"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    fault = F.when(~F.col("text").rlike(SOME_WORD), "blank").when(earlier, "duplicate").when(~F.col("text").rlike(ENDED), "truncated")
    follows = F.coalesce(F.col("pair").isin("su", "ua", "au"), F.lit(True))
    return placed.select("conv_id", "at", "turn", "role", "text", fault.alias("fault"), follows.alias("follows"), "new_turn")


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The rows of each conversation of a sorted stream, read as they are needed."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, lambda row: row[0])


def streamed(df: DataFrame, order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", order)


def plan_edits(turns: DataFrame) -> DataFrame:
    """Cheapest edits of judged turns: a row for each edit, with the turn's place (null for an insert)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        for conv, rows in by_conversation(batches):
            codes = "".join(code for _, _, code in rows)
            state, step = EMPTY, 0
            for at, edits in enumerate(cheapest_edits(codes), 1):
                for edit in edits:
                    role, to = due(state) if edit in "IR" else (None, state)
                    if edit == "K":
                        to = FOLLOWS[codes[at - 1].lower()][state]
                    step += 1
                    out.append((conv, step, None if edit == "I" else at, edit, role))
                    state = to
                if len(out) > 10_000:
                    yield batch()
                    out.clear()
        if out:
            yield batch()

    initial = F.lower(F.substring("role", 1, 1))
    known = F.when(F.substring("role", 1, 1).isin(*FOLLOWS), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return streamed(turns.select("conv_id", "at", code.alias("code")), "at").mapInArrow(run, EDITS)


def repair(turns: DataFrame) -> DataFrame:
    """Bring every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into order.

    A repaired conversation is empty, or an optional system turn with questions and answers in
    turn behind it. Blank turns, and those with a role and text seen earlier in the conversation,
    must go. Of all edits that lead there the cheapest are taken, the ASCII-least of several.

    Returns a row for each edit, in order of ``step``: ``conv_id``, ``step``, ``edit`` (Delete, Insert,
    Keep or Rerole), ``turn``, ``role`` and ``text`` (as repaired; those of a deleted turn as they were),
    and ``cost``. Turns go by number, null first, then by role and text. A null role or text counts
    as empty. Conversations are read as streams: a long one takes a byte of memory for each turn.
    Other columns are not read.
    """
    return repaired(stored(judged(turns), "judged-turns"))


def repaired(turns: DataFrame) -> DataFrame:
    own = turns.select(F.col("conv_id").alias("own_conv"), F.col("at").alias("own_at"), "turn", "role", "text", "fault")
    cost = F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair))[F.col("edit")]
    cut_off = F.when((F.col("edit") != "D") & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0)
    return plan_edits(turns).join(own, F.expr("conv_id <=> own_conv and at = own_at"), "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (cost + cut_off).cast("long").alias("cost"),
    )


def digests(edits: DataFrame) -> DataFrame:
    """For each repaired conversation its ``cost``, its edits' initials as ``audit``, and the SHA-256 of
    its turns, written ``role:text`` on a line each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in by_conversation(batches):
            total, audit, digest, between = 0, [], sha256(), b""
            for _, _, edit, role, text, cost in rows:
                total += cost
                audit.append(edit)
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv], pa.int64()), pa.array([total], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
                names=["conv_id", "cost", "audit", "repaired_sha256"],
            )

    rows = streamed(edits.select("conv_id", "step", "edit", "role", "text", "cost"), "step")
    return rows.mapInArrow(run, "conv_id bigint, cost bigint, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    Returns a row for each distinct ``conv_id`` of ``conversations`` (by default of ``turns``):
    ``gaps`` (numbers missing between its first and last turn), ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` (turns whose role may not follow the one
    before), ``cost``, ``audit`` and ``repaired_sha256``. One without turns has zeros and an empty audit.
    """
    rows = stored(judged(turns), "judged-turns")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn")), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")), F.count_if(~F.col("follows")).alias("illegal"),
    )
    wanted = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    done = digests(repaired(rows))
    same = F.expr("wanted <=> conv_id")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    text = lambda name, default: F.coalesce(name, F.lit(default)).alias(name)
    return wanted.join(faults, same, "left").drop("conv_id").join(done, same, "left").select(
        F.col("wanted").alias("conv_id"), *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        text("audit", ""), text("repaired_sha256", sha256().hexdigest()),
    )
