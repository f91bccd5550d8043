"""Conversation repair against a search over all edits at once.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush

import pytest

from motorlot.llm.conversations import cheapest, repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part long, said string"


def _plain_repair(marks: str) -> tuple[int, str]:
    """The cheapest edits by a search that always continues the cheapest path, then the first in letter order."""
    turns = [marks[k : k + 2] for k in range(0, len(marks), 2)]
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, k, roles = heappop(queue)
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        tail = k, roles[-1:]
        if tail in seen:
            continue
        seen.add(tail)
        for role in "ua":
            heappush(queue, (cost + 3, audit + "I", k, roles + role))
        if k < len(turns):
            role, fault = turns[k]
            heappush(queue, (cost + 4, audit + "D", k + 1, roles))
            if fault in ".t":
                more = 3 * (fault == "t")
                heappush(queue, (cost + more, audit + "K", k + 1, roles + role))
                for other in "ua":
                    heappush(queue, (cost + more + 3, audit + "R", k + 1, roles + other))
        queue = [q for q in queue if re.fullmatch("(s?(ua)*u?)?", q[3])]
        queue.sort()


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_edits_match_a_plain_search(size):
    rng = random.Random(size)
    for _ in range(400):
        marks = ["".join((rng.choice("suuaa?"), rng.choice("....tbd"))) for _ in range(rng.randint(0, 9))]
        parts = ["".join(marks[k : k + size]) for k in range(0, len(marks), size)]
        *_, cost, _, edits = repair(parts)
        assert (cost, "".join(edits)) == _plain_repair("".join(marks)), marks


def test_long_conversations_in_parts():
    """A part boundary changes nothing, and time grows with the length."""
    rng = random.Random(7)
    marks = ["".join((rng.choice("uuuaaas"), rng.choice("......tbd"))) for _ in range(64)]
    whole = repair(["".join(marks)])
    assert (whole[4], "".join(whole[6])) == _plain_repair("".join(marks))
    cut = repair(["".join(marks[k : k + 10]) for k in range(0, 64, 10)])
    assert whole[:5] == cut[:5] and "".join(whole[6]) == "".join(cut[6])
    cheapest.cache_clear()
    long = ["".join("ua"[k % 2] + rng.choice("......tbd") for k in range(64)) for _ in range(300)]
    assert len(re.sub("I", "", "".join(repair(long)[6]))) == 300 * 64


def test_reports_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 4, "assistant", "Cut off in the"), (2, 5, "user", " \t\x0b"),
        (3, None, "assistant", "Yes."), (3, None, None, None),
        (4, 1, "user", None),
        (None, 1, "user", "Lost."),
    ]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    report, repaired = repair_conversations(table)
    assert sorted(map(tuple, report.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 3, 1, 1, 1, 1, 11, "KDKD"),
        (3, 0, 1, 0, 0, 1, 7, "DIK"),
        (4, 0, 1, 0, 0, 0, 4, "D"),
    ]
    lines = [(r.conv_id, r.edit, r.role, r.text) for r in repaired.orderBy("conv_id", "part", "position").collect()]
    assert lines == [
        (1, "K", "system", "Be kind."), (1, "K", "user", "Hello?"), (1, "K", "assistant", "Hello."),
        (2, "K", "user", "Hello?"), (2, "K", "assistant", "Cut off in the"),
        (3, "I", "user", ""), (3, "K", "assistant", "Yes."),
    ]
    assert all(df.count() == 0 for df in repair_conversations(table.limit(0)))


def test_a_conversation_over_many_parts_and_repeated_rows(spark):
    """One conversation holds most rows; its repeated lines count once each."""
    rows = [(1, k, "assistant" if k % 2 else "user", f"Line {k % 400}.") for k in range(600)] + [(2, 0, "user", "Same.")] * 150
    report, repaired = repair_conversations(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    found = {r.conv_id: r for r in report.collect()}
    assert (found[1].duplicate, found[1].cost, found[1].audit) == (200, 800, "K" * 400 + "D" * 200)
    assert (found[2].duplicate, found[2].cost, found[2].audit) == (149, 149 * 4 + 3, "K" + "D" * 149 + "I")
    assert [r.text for r in repaired.where("conv_id = 1").orderBy("part", "position").collect()] == [f"Line {k}." for k in range(400)]
