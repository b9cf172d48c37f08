"""Format conversations for training, with a loss flag for every piece of text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.common import slices

#: Starts an escaped control string; a digit pair behind it says which.
ESCAPE = "\x1b"


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the text is learned."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks of each role, and which role may follow which (None: start or end)."""

    turns: dict[str, Turn]
    #: Marks for a role that ``turns`` lacks; the role's name stands between the first two.
    other: tuple[str, str, str]
    follows: dict[str | None, tuple[str | None, ...]]
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = [m for t in self.turns.values() for m in (t.before, t.after)] + list(self.other)
        controls = (ESCAPE, *sorted(set(marks)))
        if len(set(marks)) < len(marks) or any(not m or m[0].isdigit() or ESCAPE in m for m in marks):
            raise ValueError("marks must differ, and start with neither a digit nor the escape character")
        if any(a[-n:] == b[:n] for a in marks for b in marks for n in range(1, min(len(a), len(b)) + 1) if a != b or n < len(a)):
            raise ValueError("no mark may end as another starts")
        object.__setattr__(self, "controls", controls)

    def escape(self, text: str) -> str:
        """The text without control strings; ``unescape`` gives it back."""
        numbers = {c: f"{ESCAPE}{i:02d}" for i, c in enumerate(self.controls)}
        return re.sub("|".join(map(re.escape, sorted(numbers, key=len, reverse=True))), lambda m: numbers[m[0]], text)

    def unescape(self, text: str) -> str:
        return re.sub(ESCAPE + r"(\d\d)", lambda m: self.controls[int(m[1])], text)

    def segments(self, turns: list[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """Text pieces with loss flags, and the first turn out of order (the number of
        turns if the conversation may not end where it does; None if all is in order)."""
        state, wrong, out = None, None, []
        for at, (role, text) in enumerate(turns):
            if role not in self.follows.get(state, ()) and wrong is None:
                wrong = at
            state = role
            marks = self.turns.get(role)
            before = marks.before if marks else f"{self.other[0]}{self.escape(role)}{self.other[1]}"
            out += [(before, False), (self.escape(text), bool(marks and marks.loss)), (marks.after if marks else self.other[2], False)]
        if wrong is None and None not in self.follows.get(state, ()):
            wrong = len(turns)
        return out, wrong

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns that a formatted conversation holds."""
        role_of = {t.before: (r, t.after) for r, t in self.turns.items()}
        turns, at = [], 0
        while at < len(formatted):
            mark = next(m for m in (*role_of, self.other[0]) if formatted.startswith(m, at))
            at += len(mark)
            if mark == self.other[0]:
                end = formatted.index(self.other[1], at)
                role, after, at = self.unescape(formatted[at:end]), self.other[2], end + len(self.other[1])
            else:
                role, after = role_of[mark]
            end = formatted.index(after, at)
            turns.append((role, self.unescape(formatted[at:end])))
            at = end + len(after)
        return turns


#: An optional system turn, then questions and answers in turn; only answers are learned.
INSTRUCTIONS = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    other=("<<ROLE>>", "<<TEXT>>", "<</TEXT>>"),
    follows={None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", None)},
)


def format_chats(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row for each conversation: ``conv_id``, ``segments`` (in order, ``text`` with
    its ``loss`` flag; joined they are what the model reads), ``in_order`` and ``wrong_turn``
    (place of the first turn whose role may not stand there). Conversations out of order
    are formatted as well, for the reader to drop or keep. A null role or text counts as
    empty; turns without a number come first; turns with the same number go by role, then
    text, and repeated rows stay. A conversation is one training record and is held in one
    task as a whole. Other columns are not read.
    """
    segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [template.segments([(t["role"], t["text"]) for t in chat]) for chat in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[{"text": t, "loss": loss} for t, loss in parts] for parts, _ in made], segment),
                pa.array([wrong is None for _, wrong in made], pa.bool_()),
                pa.array([wrong for _, wrong in made], pa.int32()),
            ], names=["conv_id", "segments", "in_order", "wrong_turn"])

    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return chats.mapInArrow(run, "conv_id bigint, segments array<struct<text:string,loss:boolean>>, in_order boolean, wrong_turn int")


def chat_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back and digest what they hold, to compare with the source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for conv, parts, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                whole = "".join(p["text"] for p in parts)
                turns = template.parse(whole)
                learned = "".join(template.unescape(p["text"]) for p in parts if p["loss"])
                rows.append({
                    "conv_id": conv, "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(whole), "in_order": in_order,
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.select("conv_id", "segments", "in_order").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean"
    )
