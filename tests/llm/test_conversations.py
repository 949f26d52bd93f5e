"""Repairing conversations, against a search through all edits. All turns are made up."""

import hashlib
import itertools
import random
import re

from sensorwatch.llm import conversations as conv

FAULTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_repairs(letters, faults):
    """The best (cost, audit) of every string of edits with up to three inserted turns."""
    best = None
    for extra in range(4):
        for edits in itertools.product("KRDI", repeat=len(letters) + extra):
            if edits.count("I") != extra:
                continue
            choices, cost, i, possible = [], 0, 0, True
            for edit in edits:
                cost += FAULTS[edit]
                if edit == "I":
                    choices.append("ua")
                    continue
                if edit != "D":
                    possible &= faults[i] not in "bd"
                    cost += faults[i] == "t"
                    choices.append(letters[i] if edit == "K" else "ua")
                i += 1
            if possible and (best is None or (cost, "".join(edits)) < best):
                if any(re.fullmatch("(s?(ua)+)?", "".join(c)) for c in itertools.product(*choices)):
                    best = cost, "".join(edits)
    return best


def test_cheapest_repair_of_short_conversations():
    draw = random.Random(2)
    assert conv.cheapest_repair("", "") == (0, "")
    for _ in range(150):
        n = draw.randrange(1, 5)
        letters, faults = "".join(draw.choices("uuuaaasx ", k=n)), "".join(draw.choices("    ttbd", k=n))
        assert conv.cheapest_repair(letters, faults) == all_repairs(letters, faults), (letters, faults)


def plain_report(turns):
    """Counts, repair and text of one conversation, given as (turn, role, text) in order."""
    seen, faults = set(), ""
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults += "b" if not last else "d" if (role, text) in seen else " " if last[0] in ".!?" else "t"
        seen.add((role, text))
    letters = "".join((role or " ")[0] for _, role, _ in turns)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(letters[i : i + 2] not in ("su", "ua", "au") for i in range(len(letters) - 1))
    cost, audit = conv.cheapest_repair(letters, faults)
    lines, rest = [], iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rest)
        if edit != "D":
            before = sum(not line.startswith("s") for line in lines)
            role = turn[1] if edit == "K" else ("user", "assistant")[before % 2]
            lines.append(f"{role}:{turn[2] if turn else ''}")
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, lines


def test_reports_and_repaired_turns(spark):
    draw = random.Random(3)
    text = lambda i: draw.choice([f"Turn {i}.", f"Turn {i}", "Yes!  \n", "", " \t", "What?"])
    talks = {c: [(t, draw.choice(["user", "assistant", "system", "tool"]), text(t)) for t in range(draw.randrange(1, 9))] for c in range(60)}
    talks[None] = [(None, "user", "Hello."), (3, "assistant", "Bye.")]
    talks[70] = [(t, ("user", "assistant")[t % 2], "A long talk goes on. " * 50 + str(t) + ".") for t in range(3_000)]
    rows = [(c, *turn, 1) for c, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit int").repartition(4)
    reports = conv.plan_repairs(turns).cache()
    repaired = conv.repair_turns(turns, reports)
    lines = {}
    for r in repaired.collect():
        own = lines.setdefault(r.conv_id, [])
        assert r.place == len(own)
        own.append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in conv.conversation_digests(repaired).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert set(found) == set(talks)
    for c, turns in talks.items():
        *counts, expected = plain_report(turns)
        assert found[c] == tuple(counts) and lines.get(c, []) == expected, c
        assert digests.get(c) == (hashlib.sha256("\n".join(expected).encode()).hexdigest() if expected else None)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 1, None, "Hm."), (1, 1, None, "Hm."), (2, 5, "user", "a.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    reports = {r.conv_id: tuple(r)[1:] for r in conv.plan_repairs(turns).collect()}
    assert reports == {1: (0, 1, 1, 0, 2, 9, "DDD"), 2: (0, 0, 0, 0, 0, 2, "KI")}
    none = turns.where("false")
    assert conv.plan_repairs(none).count() == 0 and conv.repair_turns(none, conv.plan_repairs(none)).count() == 0
