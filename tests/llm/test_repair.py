import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

from hypothesis import given, strategies as st

from tripyard.llm.repair import cheapest_edits, repair, repair_report

ROWS = "conv_id bigint, turn bigint, role string, text string, step int, fault string"


def search(codes):
    """Cheapest edits by trying out all of them in order of cost, then of their initials."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (at, roles[-1:], len(roles) > 0)
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(codes):
            code = codes[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if code != "-":
                extra = 3 * code.isupper()
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, roles + role))


@given(st.text("suaoSUAO-", max_size=9))
def test_equals_a_search_of_all_edits(codes):
    assert "".join(cheapest_edits(codes)) == search(codes)[1]


def test_long_conversations():
    codes = "s" + "ua" * 150_000 + "u"
    assert "".join(cheapest_edits(codes)) == "K" * 300_002 + "I"  # an answer costs less than a deletion


def plain(rows):
    """The report of one conversation, by loops."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, codes, faults = set(), "", defaultdict(int)
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = search(codes)
    lines, left, state = [], iter(rows), ""
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if state == "u" else "user"
            lines.append(f"{role}:{text}")
            state = role[0]
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def test_report_equals_loops(spark):
    # Made-up turns with every kind of fault.
    draw, chats = random.Random(1), defaultdict(list)
    for conv in [None, *range(200)]:
        for turn in range(draw.randrange(8)):
            text = draw.choice(("Fine.", "Why?  \n", "cut off", " \t", "", "é!", f"Number {turn}."))
            chats[conv].append((draw.choice((turn, turn, turn + 2, None)), draw.choice(("system", "user", "assistant", "user", "assistant", "tool", "")), text))
    rows = [(conv, *turn, 1, "x") for conv, own in chats.items() for turn in own]
    every = spark.createDataFrame([(None,), *((c,) for c in range(200)), (5,)], "conv_id bigint")
    found = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, ROWS).repartition(4), every).collect()}
    assert len(found) == 201
    for conv, result in found.items():
        assert result == plain(chats[conv]), (conv, chats[conv])


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Made-up question?"), (1, 1, "user", "Another one."), (1, 2, None, None)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS)
    found = [(r.edit, r.turn, r.role, r.text, r.cost) for r in repair(frame).orderBy("step").collect()]
    assert found == [("K", 0, "user", "Made-up question?", 0), ("R", 1, "assistant", "Another one.", 3), ("D", 2, "", "", 4)]
    empty = frame.limit(0)
    assert repair(empty).count() == repair_report(empty).count() == 0
    assert repair_report(empty, frame).collect()[0].audit == ""


def test_very_long_text(spark):
    frame = spark.createDataFrame([(1, i, role, "word " * 200_000 + ".", 1, "x") for i, role in enumerate(("user", "assistant"))], ROWS)
    assert repair_report(frame).collect()[0].audit == "KK"
