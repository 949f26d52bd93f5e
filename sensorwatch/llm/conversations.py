"""Repairing the structure of conversations at the least cost.

A conversation is well formed if its roles, taken by their first letters, follow the grammar
(s?(ua)+)?: an optional system turn, then user and assistant in turn. Turns that are blank or repeat
an earlier one must go; others can be kept, get another role or be deleted, and empty turns can be
inserted. Each edit has a cost.

All repairs are followed at once by a generalised LR parser. Its stacks share what lies below their
tops, and stacks with equal tops are merged into the one with the least (cost, audit), where the
audit is the string of the edits' initials. Turns are parsed from last to first: whichever audit is
the least for the rest of a conversation then stays the least with any edit in front of it.

Conversations can be long. The parser sees a letter and a fault for each turn, not texts, and texts
pass through tasks in order without being collected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an undeleted turn that breaks off adds.
BROKEN_OFF = 1
ROLES = {"u": "user", "a": "assistant"}
#: Read from the end: which letters may stand before the one on top of the stack.
_BEFORE = {"": "a", "a": "u", "u": "as", "s": ""}
#: Tops with which a conversation may begin.
_COMPLETE = ("", "u", "s")
BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"


class _Stack:
    """A top, the least cost and edit that lead to it, and the stack below. ``place`` orders the
    audits of the stacks that stand before the same turn."""

    __slots__ = ("top", "cost", "edit", "below", "place")

    def __init__(self, top: str, cost: int, edit: str, below: _Stack | None):
        self.top, self.cost, self.edit, self.below, self.place = top, cost, edit, below, 0


def _compare(one: _Stack, other: _Stack) -> int:
    """The order of the audits of two stacks that stand before the same turn."""
    while one is not other:
        if one.edit != other.edit:
            return -1 if one.edit < other.edit else 1
        if one.edit != INSERT:
            return one.below.place - other.below.place if one.edit else 0
        one, other = one.below, other.below
    return 0


def _offer(stacks: dict[str, _Stack], new: _Stack) -> bool:
    """Merge a stack into those with other tops; whether it is better than the one it meets."""
    old = stacks.get(new.top)
    if old is None or (new.cost, _compare(new, old)) < (old.cost, 0):
        stacks[new.top] = new
        return True
    return False


def _insert_turns(stacks: dict[str, _Stack]) -> list[_Stack]:
    """The stacks with those that inserted turns lead to, in the order of their audits."""
    waiting = list(stacks.values())
    while waiting:
        stack = waiting.pop()
        if stacks[stack.top] is stack:
            for letter in _BEFORE[stack.top]:
                if letter in ROLES:
                    new = _Stack(letter, stack.cost + COSTS[INSERT], INSERT, stack)
                    if _offer(stacks, new):
                        waiting.append(new)
    ordered = sorted(stacks.values(), key=cmp_to_key(_compare))
    for place, stack in enumerate(ordered):
        stack.place = place
    return ordered


def cheapest_repair(letters: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the best repair of turns, given their roles' letters and their faults.

    Of equally cheap repairs, the one whose audit comes first counts.
    """
    stacks = _insert_turns({"": _Stack("", 0, "", None)})
    for letter, fault in zip(reversed(letters), reversed(faults)):
        found: dict[str, _Stack] = {}
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        for stack in stacks:
            _offer(found, _Stack(stack.top, stack.cost + COSTS[DELETE], DELETE, stack))
            if fault in (BLANK, DUPLICATE):
                continue
            for role in _BEFORE[stack.top]:
                if role == letter:
                    _offer(found, _Stack(role, stack.cost + extra, KEEP, stack))
                elif role in ROLES:
                    _offer(found, _Stack(role, stack.cost + COSTS[REROLE] + extra, REROLE, stack))
        stacks = _insert_turns(found)
    best = min((s for s in stacks if s.top in _COMPLETE), key=lambda s: (s.cost, s.place))
    cost, edits = best.cost, []
    while best.below is not None:
        edits.append(best.edit)
        best = best.below
    return cost, "".join(edits)


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_NON_BLANK = r"[^ \t-\r]"


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with what orders them: texts of one turn and role go by their digests."""
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))


_ORDER = ["conv_id", "turn", "role", "digest"]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of the conversations of a task, whose turns come in order."""
    names = [field.split()[0] for field in _REPORT.split(", ")]
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])
    reports: list[dict] = []
    now, letters, faults, seen, numbers = None, [], [], set(), set()

    def finish() -> None:
        adjacent = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, audit = cheapest_repair("".join(letters), "".join(faults))
        counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
        reports.append(dict(zip(names, (now[0], gaps, *counts, adjacent, cost, audit))))

    for batch in batches:
        for conv, turn, role, digest, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if now != (conv,):
                if now is not None:
                    finish()
                now, letters, faults, seen, numbers = (conv,), [], [], set(), set()
            again = (role, digest) in seen
            seen.add((role, digest))
            letters.append(role[:1] or " ")
            faults.append(DUPLICATE if again and fault != BLANK else fault)
            if turn is not None:
                numbers.add(turn)
        yield pa.RecordBatch.from_pylist(reports, schema)
        reports.clear()
    if now is not None:
        finish()
        yield pa.RecordBatch.from_pylist(reports, schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """A report on each conversation of ``turns`` (conv_id, turn, role, text): what is wrong with
    it, and the cost and audit of its best repair.

    Turns go by number, those without one first; turns of one number by role and text. Null texts
    and roles count as a space. gaps counts missing numbers; blank, duplicate and truncated count
    turns by their first fault; illegal counts neighbours whose roles may not follow each other.
    A null conv_id is a conversation like any other.
    """
    rows = _turns(turns)
    # What stands at the end decides whether a turn breaks off.
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*+\z", 1)
    fault = F.when(~F.col("text").rlike(_NON_BLANK), BLANK).when(last.isin(".", "!", "?"), "").otherwise(TRUNCATED)
    narrow = rows.select(*_ORDER, F.when(fault == "", " ").otherwise(fault).alias("fault"))
    return narrow.repartition("conv_id").sortWithinPartitions(*_ORDER).mapInArrow(_plan, _REPORT)


_REPAIRED = "conv_id long, place long, turn long, edit string, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's audit comes ahead of its turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    out: list[tuple] = []
    conv, edits, at, place, shift = None, "", 0, 0, 0

    def insert() -> None:
        nonlocal at, place
        while at < len(edits) and edits[at] == INSERT:
            out.append((conv, place, None, INSERT, ROLES["ua"[(place - shift) % 2]], ""))
            at, place = at + 1, place + 1

    for batch in batches:
        for conv_id, turn, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                conv, edits, at, place, shift = conv_id, audit, 0, 0, 0
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit != DELETE:
                if edit == KEEP and role[:1] == "s":
                    shift = 1
                new = role if edit == KEEP else ROLES["ua"[(place - shift) % 2]]
                out.append((conv, place, turn, edit, new, text))
                place += 1
            insert()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 6, schema)], schema=schema)
        out.clear()


def repair_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns that are left after the repairs of :func:`plan_repairs`, and those inserted.

    conv_id, place (from 0), turn (the old number, null if inserted), edit (its initial), role and
    text. The turns of a conversation come together and in order.
    """
    rows = _turns(turns).select(*_ORDER, "text", F.lit(None).cast("string").alias("audit"))
    plans = reports.select("conv_id", "audit")
    both = rows.unionByName(plans, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER[1:])
    return ordered.select("conv_id", "turn", "role", "text", "audit").mapInArrow(_apply, _REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, running, done = None, hashlib.sha256(), []
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    for batch in batches:
        for conv, place, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if now is not None:
                    done.append((*now, running.hexdigest()))
                now, running = (conv,), hashlib.sha256()
            running.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        done.clear()
    if now is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*now, running.hexdigest())))], schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each repaired conversation, its turns written as ``role:text``
    and joined by line feeds. Takes the result of :func:`repair_turns` as it is, in its order.
    Conversations of which nothing is left give no row."""
    return repaired.mapInArrow(_digest, "conv_id long, repaired_sha256 string")
