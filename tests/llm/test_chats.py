"""Repair and formatting of conversations. All turns here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from cardsentry.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, edits, repaired turns) of the best repair, by trying all edits in the order of their cost."""
    waiting = [(0, "", 0, ())]
    while True:
        cost, edits, i, turns = heapq.heappop(waiting)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in turns)):
            return cost, edits, turns
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 3, edits + "I", i, (*turns, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(waiting, (cost + 4, edits + "D", i + 1, turns))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(waiting, (cost + extra, edits + "K", i + 1, (*turns, (role, text))))
                for new in {"user", "assistant"} - {role}:
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", i + 1, (*turns, (new, text))))


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        out.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"))
        seen.add((role, text))
    return out


def test_repairs_equal_a_search_of_all_edits(spark):
    random.seed(5)
    chats = {}
    for i in range(100):
        texts = random.choices(["A.", "B!", "C?\n", "cut", " ", "", "A."], k=random.randint(1, 4))
        chats[i] = [(random.choice(["user", "assistant", "user", "assistant", "system"]), t) for t in texts]
    rows = [(i, turn, *row) for i, chat in chats.items() for turn, row in enumerate(chat)]
    random.shuffle(rows)
    reports = {r.conv_id: r for r in conversations.repair_reports(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(reports) == len(chats)
    for i, chat_rows in chats.items():
        marked, report = faults(chat_rows), reports[i]
        cost, edits, turns = cheapest(marked)
        repaired = "\n".join(f"{role}:{text}" for role, text in turns)
        assert (report.cost, report.audit, report.repaired_sha256) == (cost, edits, hashlib.sha256(repaired.encode()).hexdigest())
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [sum(f == m[2] for m in marked) for f in ("blank", "duplicate", "truncated")]
        roles = [r[0] for r, _ in chat_rows]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


ODD_TURNS = [
    (1, None, "user", "First."), (1, 3, "assistant", "Second."), (1, 3, "assistant", "Second."), (1, 9, None, None),
    (None, 1, "user", "Lost."), (2, None, None, "No role."), (3, 1, "tool", "x" * 300_000 + "."), (2**60 + 1, 5, "system", "Only rules."),
]


@pytest.fixture(scope="module")
def odd_turns(spark):
    return spark.createDataFrame(ODD_TURNS, TURNS).withColumns({c: F.lit("x") for c in ("copy", "fault", "plan", "edit", "added", "learn")})


def test_repair_of_odd_turns(spark, odd_turns):
    reports = {r.conv_id: r for r in conversations.repair_reports(odd_turns).collect()}
    assert {i: (r.audit, r.gaps, r.illegal) for i, r in reports.items()} == {
        1: ("KKDD", 5, 2), None: ("KI", 0, 0), 2: ("D", 0, 0), 3: ("D", 0, 0), 2**60 + 1: ("D", 0, 0),
    }
    edits = conversations.repair_conversations(odd_turns).where("conv_id IS NULL").collect()
    assert [(e.turn, e.edit, e.role, e.text) for e in edits] == [(1, "K", "user", "Lost."), (None, "I", "assistant", "")]
    assert conversations.repair_reports(odd_turns.where("false")).count() == 0


def test_a_long_conversation_is_repaired_across_batches(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_001)]
    report = conversations.repair_reports(spark.createDataFrame(rows, TURNS)).first()
    assert (report.cost, report.audit) == (3, "K" * 30_001 + "I")


def numbered(turns):
    return "".join(f"{i}/{role}: {text.strip()}\n" for i, (role, text) in enumerate(turns))


LONG_CHAT = [("system", "Rules.")] + [(("user", "assistant")[i % 2], f"thought {i}=text {i % 3}") for i in range(90)]


def reminding(turns):
    """Repeats the first turn's text now and then."""
    return "".join(f"{role}: {text}{turns[0][1] if i % 30 == 29 else ''}\n" for i, (role, text) in enumerate(turns))
