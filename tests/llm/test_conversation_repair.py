"""Conversation repair against a search through all repairs; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import time

from marquee.llm import conversation_repair as repair

ROWS = "conv_id long, turn long, role string, text string, place long, edit string"  # columns that the repair uses as well


def faults(rows):
    found = []
    for i, (role, text) in enumerate(rows):
        letters = re.findall("[^\x20\x09-\x0d]", text)
        if not letters:
            found.append("blank")
        elif (role, text) in rows[:i]:
            found.append("duplicate")
        else:
            found.append(None if letters[-1] in ".!?" else "truncated")
    return found


def best_repair(rows):
    """The first finished repair in the order of cost, then edits: every repair is tried by growing cost."""
    marks, heap = faults(rows), [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in made)  # an empty role fits nowhere
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, made
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, made))
            if marks[at] in (None, "truncated"):
                more = 3 * (marks[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*made, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, (*made, (role, rows[at][1]))))


def expected(rows):
    """``rows``: (turn, role, text) of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    told = [r[1:] for r in rows]
    cost, audit, made = best_repair(told)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{f: faults(told).count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest(),
    }


def test_repair_equals_search_through_all_repairs(spark):
    rng, talks = random.Random(8), {}
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "no", " \t", "So?\n", "é! ", None, "a.\xa0", "b"]
    for i in range(250):
        turns = [rng.choice([None, *range(9)]) for _ in range(rng.randint(1, 6))]
        talks[i] = [(t, rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts)) for t in turns]
    rows = [(i, *row, 0, "x") for i, talk in talks.items() for row in talk]
    ids = spark.createDataFrame([(i,) for i in [*talks, 999, 999, None]], "conv_id long")
    report = repair.repair_report(spark.createDataFrame([*rows, (None, 0, "user", "a", 0, "")], ROWS), ids)
    found = {r.conv_id: r.asDict() for r in report.collect()}
    none = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    none |= {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert found == {i: {"conv_id": i, **expected(talk)} for i, talk in talks.items()} | {999: {"conv_id": 999, **none}}


def test_repaired_turns_hold_the_texts(spark):
    rows = [(1, 0, "user", "Hi.", 0, ""), (1, 1, "user", "Still there?", 0, ""), (1, 2, "assistant", "Yes.", 0, "")]
    turns = repair.in_order(spark.createDataFrame(rows, ROWS))
    made = repair.repaired_turns(turns, repair.find_edits(turns)).orderBy("place").collect()
    assert [(r.role, r.text) for r in made] == [("user", "Hi."), ("assistant", ""), ("user", "Still there?"), ("assistant", "Yes.")]


def test_long_conversation_takes_time_in_proportion():
    rng = random.Random(1)
    rows = [(rng.choice("uuas"), rng.choice([None, None, "blank", "truncated"])) for _ in range(100_000)]
    begin = time.monotonic()
    assert len(list(repair.cheapest_edits(rows))) >= len(rows)
    assert time.monotonic() - begin < 30


def test_empty_table(spark):
    rows = spark.createDataFrame([], ROWS)
    assert repair.repair_report(rows, rows).collect() == []
