"""Cheapest repair of damaged conversations.

A sound conversation is empty, or alternates between user and assistant,
begins with the user after at most one system turn and ends with the
assistant. Turns may be kept, given another role, deleted or inserted.

Conversations are dealt to tasks and their rows sorted by turn. A first pass
streams through them backwards. It carries the cost of repairing what follows,
one figure for each possible last role, and notes at every row which edit is
best after each of them: two bits a role, one byte a row. A second pass
streams forwards and makes the edits. Between the two Spark sorts the rows, on
disk if need be, so a task never holds more than a batch of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# In the order that decides between repairs of equal cost.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# The last role's initial so far, and the initials that may follow it.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = tuple(NEXT)
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# Costs behind the last turn, in the order of LAST.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

BLANK = r"[\x20\x09-\x0D]"


def _turn_role(last: str) -> str:
    """The initial of the role, user or assistant, that may follow."""
    return NEXT[last][-1]


@lru_cache(maxsize=1 << 14)
def _plan(behind: tuple[int, ...], role: str, fault: str | None) -> tuple[tuple[int, ...], int, int]:
    """Costs from a row on by last role before it, less their minimum; this minimum; and the best edits, two bits each.

    ``behind`` holds the costs behind the row and ``role`` its initial.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = {}
    for last in LAST:
        options[last] = {DELETE: COSTS[DELETE] + behind[LAST.index(last)]}
        if fault in ("blank", "duplicate"):
            continue
        if role and role in NEXT[last]:
            options[last][KEEP] = COSTS[KEEP] + extra + behind[LAST.index(role)]
        options[last][REROLE] = COSTS[REROLE] + extra + behind[LAST.index(_turn_role(last))]
    for _ in LAST:  # turns inserted before the row, as many as help
        for last in LAST:
            options[last][INSERT] = COSTS[INSERT] + min(options[_turn_role(last)].values())
    costs = [min(options[last].values()) for last in LAST]
    best = [min(e for e, cost in options[last].items() if cost == least) for last, least in zip(LAST, costs, strict=True)]
    least = min(costs)
    return tuple(c - least for c in costs), least, sum(EDITS.index(e) << 2 * i for i, e in enumerate(best))


def _backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, behind = object(), END
    for rows in batches:
        plans = []
        for conv_id, role, fault in zip(rows["conv_id"], rows["role"], rows["fault"], strict=True):
            if conv_id != conversation:
                conversation, behind = conv_id, END
            initial = (role or "")[:1]
            behind, _, plan = _plan(behind, initial if initial in LAST else "", fault)
            plans.append(plan)
        yield rows.assign(plan=plans)


_EDITED = "conv_id string, turn string, edit string, fault string, old_role string, role string, text string"


def _forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, last = object(), ""

    def inserted() -> tuple:
        nonlocal last
        last = _turn_role(last)
        return conversation, None, INSERT, None, None, ROLES[last], ""

    def completed() -> Iterator[tuple]:
        while last not in COMPLETE:
            yield inserted()

    columns = [c.split()[0] for c in _EDITED.split(", ")]
    for rows in batches:
        out = []
        for conv_id, turn, role, text, fault, plan in rows[["conv_id", "turn", "role", "text", "fault", "plan"]].itertuples(index=False):
            if conv_id != conversation:
                out.extend(completed())
                conversation, last = conv_id, ""
            while (edit := EDITS[plan >> 2 * LAST.index(last) & 3]) == INSERT:
                out.append(inserted())
            new = None
            if edit != DELETE:
                new = role if edit == KEEP else ROLES[_turn_role(last)]
                last = new[0]
            out.append((conv_id, turn, edit, fault, role, new, text))
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame(list(completed()), columns=columns)


def _faulty(conversations: DataFrame) -> DataFrame:
    """Rows with their first fault, each conversation in one partition."""
    rows = conversations.select(*[F.col(c).cast("string").alias(c) for c in ("conv_id", "role", "text")], F.col("turn").cast("long").alias("turn"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(BLANK.replace("[", "[^")), F.lit(False)), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{BLANK}*\z"), "truncated")
    )
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)


def _edits(conversations: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` returns, in order and each conversation in one partition, with ids as text."""
    order = ("turn", "role", "text", "copy")
    rows = _faulty(conversations).sortWithinPartitions("conv_id", *[F.desc(c) for c in order])
    columns = "conv_id string, role string, text string, turn long, copy int, fault string"
    # Nullable numbers would pass through pandas as floats, so they go as text.
    planned = rows.withColumn("turn", F.col("turn").cast("string")).mapInPandas(_backwards, columns.replace("turn long", "turn string") + ", plan int")
    planned = planned.withColumn("turn", F.col("turn").cast("long")).sortWithinPartitions("conv_id", *order)
    return planned.select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault", "plan").mapInPandas(_forwards, _EDITED)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order within a partition; the repaired turns are those with a role.

    Columns: conv_id, turn, edit (Delete, Insert, Keep or Rerole, by initial),
    fault (blank, duplicate, truncated or null), old_role, role (null if
    deleted), text. A blank turn has no text beyond white space; a duplicate
    repeats role and text of an earlier one; both must go. A truncated one
    doesn't end with a full stop, exclamation or question mark. Of equally
    cheap repairs the one whose initials come first stands. Turns are ordered
    by ``turn``, null first, equal ones by role and text. Null texts are
    blank, roles that aren't known can't stay, and rows without a conv_id are
    one conversation. Other columns are ignored.
    """
    kind = conversations.schema["conv_id"].dataType
    return _edits(conversations).withColumns({"conv_id": F.col("conv_id").cast(kind), "turn": F.col("turn").cast("long")})


_REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Report:
    def __init__(self, conv_id: str | None) -> None:
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.audit = []
        self.digest = hashlib.sha256()
        self.joint = b""

    def add(self, turn: str | None, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        self.audit.append(edit)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            initial = (old_role or "")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if role:
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _REPORT.split(", ")]
    report = None
    for edits in batches:
        out = []
        for conv_id, *edit in edits.itertuples(index=False):
            if report is None or conv_id != report.conv_id:
                out += [report.row()] if report else []
                report = _Report(conv_id)
            report.add(*edit)
        yield pd.DataFrame(out, columns=columns)
    if report:
        yield pd.DataFrame([report.row()], columns=columns)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, what :func:`repair_conversations` did, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, ``audit``
    strings the edits' initials together, and ``repaired_sha256`` covers the
    repaired turns as ``role:text`` lines. An empty table gives no row.
    """
    kind = conversations.schema["conv_id"].dataType
    return _edits(conversations).mapInPandas(_reports, _REPORT).withColumn("conv_id", F.col("conv_id").cast(kind))
