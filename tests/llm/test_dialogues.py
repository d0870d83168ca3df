"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from switchboard.llm import dialogues

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """The least (cost, edits, repaired turns) over every way to edit (role, text, fault) turns, inserts included."""
    @cache
    def best(i, spoken, inserts):
        expected = "assistant" if spoken.endswith("u") else "user"
        options = [(0, "", ())] if i == len(turns) and SOUND.fullmatch(spoken) else []
        if inserts < 3:
            options.append(add(5, "I", ((expected, ""),), best(i, best_state(spoken + expected[0]), inserts + 1)))
        if i < len(turns):
            role, text, fault = turns[i]
            options.append(add(2, "D", (), best(i + 1, spoken, 0)))
            for edit, cost, said in (("K", 0, role), ("R", 1, expected)):
                after = best_state(spoken + (said[:1] or " "))
                if after is not None and fault not in ("blank", "duplicate"):
                    options.append(add(cost + (5 if fault else 0), edit, ((said, text),), best(i + 1, after, 0)))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def best_state(spoken):
    """The part of the roles so far that decides what may follow; None if they cannot be completed."""
    if spoken in ("", "s"):
        return spoken
    if re.fullmatch("s?(ua)*u", spoken):
        return "u"
    return "ua" if re.fullmatch("s?(ua)+", spoken) else None


def add(cost, edits, said, rest):
    return cost + rest[0], edits + rest[1], said + rest[2]


def faults_of(turns):
    """(role, text, fault) of ordered (turn, role, text) rows."""
    seen, found = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def plain_report(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = faults_of(rows)
    numbers = {t for t, *_ in rows if t is not None}
    faults = Counter(f for *_, f in turns)
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits, said = plain_repair(tuple(turns))
    lines = "\n".join(f"{r}:{x}" for r, x in said)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, hashlib.sha256(lines.encode()).hexdigest(), edits), said


@pytest.fixture(scope="module")
def made_up_turns():
    """Made-up conversations with missing, empty, repeated and cut-off turns, and roles of all kinds."""
    rng = random.Random(4)
    rows = []
    for conversation in [*range(150), None]:
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", None, "tool", ""])
            text = rng.choice(["Yes.", "No!", "So\n", "but", "", " \t", None, "Why? ", f"Word {turn}.", f"cut {turn}"])
            number = None if rng.random() < 0.05 else turn + (rng.random() < 0.2)
            rows += [(conversation, number, role, text, 1, "x")] * rng.choice([1, 1, 1, 2])
    return rows


SCHEMA = "conv_id long, turn long, role string, text string, cost long, audit string"


def test_reports_and_repairs_equal_a_plain_search(spark, made_up_turns):
    by_id = defaultdict(list)
    for conversation, turn, role, text, *_ in made_up_turns:
        by_id[conversation].append((turn, role, text))
    turns = spark.createDataFrame(made_up_turns, SCHEMA).repartition(7)
    want = {c: plain_report(rows) for c, rows in by_id.items()}
    got = {r[0]: tuple(r[1:]) for r in dialogues.audit_conversations(turns).collect()}
    assert got == {c: report for c, (report, _) in want.items()}
    repaired = defaultdict(list)
    for r in sorted(dialogues.repair_conversations(turns).collect(), key=lambda r: r.place):
        repaired[r.conversation].append((r.role, r.text))
    assert repaired == {c: list(said) for c, (_, said) in want.items() if said}


def test_no_turns_give_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert dialogues.audit_conversations(nothing).count() == dialogues.repair_conversations(nothing).count() == 0


def test_long_runs_are_crossed_by_powers():
    cost, edits = dialogues.cheapest_edits(["u"] * 1_000_001)
    assert len(edits) == 1_000_001 + edits.count("I") and cost == edits.count("R") + 2 * edits.count("D") + 5 * edits.count("I")
    said = "".join(role[0] for role, _ in dialogues.edited((("user", "Hm.") for _ in range(1_000_001)), edits))
    assert said == "ua" * (len(said) // 2)


def test_runs_of_random_symbols_equal_a_plain_search():
    rng = random.Random(8)
    for _ in range(300):
        turns = [t for _ in range(rng.randrange(4)) for t in
                 [(rng.choice(["user", "assistant", "system", "tool"]), "a", rng.choice([None, None, "truncated", "blank"]))] * rng.randrange(1, 5)]
        symbols = ["x" if f == "blank" else r[0] + ("~" if f else "") for r, _, f in turns]
        assert dialogues.cheapest_edits(symbols) == plain_repair(tuple(turns))[:2]
