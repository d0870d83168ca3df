"""Repair of conversations with empty, repeated, cut-off or misattributed turns.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Turns are kept, given to the other side, deleted or inserted
at the least total cost.

The search is a shortest path over the turns and who spoke last.  A turn
matters only by its role and fault, so equal neighbours form one run, and a run
is crossed by the binary powers of its min-plus transition, which are cached:
a run of a million turns costs twenty steps.  The edits are then unrolled from
the costs, again by halves of a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5
FAR = float("inf")

#: Who spoke last: nobody yet, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next in either case, by role and by state.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
#: The inserts that complete a conversation that ends there.
CLOSING = ("", INSERT * 2, INSERT, "")
#: The symbol of turns that must go; others are a role's initial, with a mark if the text is cut off.
USELESS, CUT_OFF = "x", "~"


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The (edit, cost, next state) open to a turn, in the order of their letters."""
    yield DELETE, DELETE_COST, state
    if symbol == USELESS:
        return
    extra = CUT_OFF_COST if symbol.endswith(CUT_OFF) else 0
    if symbol[0] == NEXT_ROLE[state][0]:
        yield KEEP, extra, NEXT_STATE[state]
    elif symbol[0] == "s" and state == NOBODY:
        yield KEEP, extra, SYSTEM
    yield REROLE, REROLE_COST + extra, NEXT_STATE[state]


@cache
def transition(symbol: str, power: int = 0) -> tuple[tuple[float, ...], ...]:
    """The least cost from state to state over 2**power equal turns, inserts before them included."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[m] + half[m][j] for m in range(4)) for j in range(4)) for row in half)
    costs = [[FAR] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):
            for _, cost, reached in _edits(symbol, state):
                costs[start][reached] = min(costs[start][reached], spent + cost)
            state, spent = NEXT_STATE[state], spent + INSERT_COST
    return tuple(map(tuple, costs))


def _before(symbol: str, power: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """The cost still to come before 2**power turns, from that after them."""
    return tuple(min(c + a for c, a in zip(row, after)) for row in transition(symbol, power))


def _relative(costs: tuple[float, ...]) -> tuple[float, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(100_000)
def _unroll(symbol: str, power: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of 2**power equal turns, and the state they lead to."""
    if power:
        first, state = _unroll(symbol, power - 1, state, _relative(_before(symbol, power - 1, after)))
        second, state = _unroll(symbol, power - 1, state, after)
        return first + second, state
    before = _before(symbol, 0, after)
    choices = [(edit, cost + after[reached], reached) for edit, cost, reached in _edits(symbol, state)]
    choices.append((INSERT, INSERT_COST + before[NEXT_STATE[state]], NEXT_STATE[state]))
    edit, _, reached = min(c for c in choices if c[1] == before[state])
    if edit != INSERT:
        return edit, reached
    rest, state = _unroll(symbol, 0, reached, after)
    return edit + rest, state


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """The least cost of repairing turns given by their symbols, and the edits in order; of equal ones the first in ASCII order."""
    pieces = [(symbol, power) for symbol, run in groupby(symbols) for size in [sum(1 for _ in run)]
              for power in range(size.bit_length()) if size >> power & 1]
    after = tuple(float(INSERT_COST * len(c)) for c in CLOSING)
    to_come = []
    for symbol, power in reversed(pieces):
        to_come.append(after)
        after = _before(symbol, power, after)
    state, edits = NOBODY, []
    for (symbol, power), left in zip(pieces, reversed(to_come)):
        found, state = _unroll(symbol, power, state, _relative(left))
        edits.append(found)
    return int(after[NOBODY]), "".join(edits) + CLOSING[state]


def edited(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits leave, insert or give to the other side."""
    turns, state = iter(turns), NOBODY
    for edit in edits:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NEXT_ROLE[state]
        state = SYSTEM if state == NOBODY and role[0] == "s" else NEXT_STATE[state]
        yield role, text


def _findings(marks: Iterable[tuple]) -> tuple[dict[str, int], list[str]]:
    """Counts of the faults of a conversation, and its symbols, from (turn, role, last character, digest) in order."""
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    symbols, seen, first, last, distinct, before = [], set(), None, None, 0, None
    for turn, role, end, digest in marks:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        initial = role[:1]
        found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        fault = "blank" if not end else "duplicate" if digest in seen else "truncated" if end not in ".!?" else None
        seen.add(digest)
        if fault:
            found[fault] += 1
        symbols.append(USELESS if fault in ("blank", "duplicate") else (initial or " ") + (CUT_OFF if fault else ""))
    found["gaps"] = last - first + 1 - distinct if distinct else 0
    return found, symbols


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict[str, int], int, str, Iterator[tuple[str, str]]]]:
    """Each conversation's id, faults, cost, edits and repaired turns; the latter are read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, group in groupby(rows, itemgetter(0)):
        marks = []
        for _, has_text, *mark, role_again, text in group:
            if has_text:
                break
            marks.append((mark[0], role_again, *mark[1:]))
        found, symbols = _findings(marks)
        cost, edits = cheapest_edits(symbols)
        turns = chain([(role_again, text)], ((row[-2], row[-1]) for row in group))
        yield conversation, found, cost, edits, edited(turns, edits)


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every conversation in one task: first what the search needs of all its turns, then their texts.

    So the edits are known before the first text comes, and no text is held or moved twice.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    marked = turns.select(
        F.col(id_col).alias("conversation"), F.explode(F.array(F.lit(False), F.lit(True))).alias("has_text"), F.col(turn_col).alias("turn"),
        F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1)).alias("end"), F.xxhash64(role, text).alias("digest"),
        F.substring(text, 1, 64).alias("head"), role.alias("role"), text.alias("text"))
    order = ["conversation", "has_text", "turn", "role", "head", "digest"]
    return (marked.withColumn("text", F.when(F.col("has_text"), F.col("text"))).repartition("conversation").sortWithinPartitions(*order)
            .select("conversation", "has_text", "turn", "end", "digest", "role", "text"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _run(turns: DataFrame, names: tuple[str, str, str, str], result: str, rows_of) -> DataFrame:
    ordered = _in_order(turns, *names)
    id_type = ordered.schema["conversation"].dataType.simpleString()
    schema = turns.sparkSession.createDataFrame([], f"conversation {id_type}, {result}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, held, size = to_arrow_schema(schema), [], 0
        for found in _conversations(batches):
            for row in rows_of(*found):
                held.append(row)
                size += len(row[-1] or "")
                if len(held) >= 10_000 or size > 1 << 24:
                    yield _batch(held, arrow)
                    held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations as (conversation, place, role, text), places from 0.

    Turns are taken by their number, null first; turns of one number by role,
    then text.  A turn counts as blank if it has no character but ASCII white
    space, as a duplicate if the same role has said the same text before in the
    conversation, and as cut off if it ends in none of ``.!?``.  Null roles and
    texts count as a space.  Blank and duplicate turns are deleted, a cut-off
    turn may stay at a price.  Rows without a conversation id form one
    conversation.  A conversation of which nothing stays has no row.

    A conversation is repaired by one task, which holds some bytes of each of
    its turns but not their texts.
    """
    def rows(conversation, found, cost, edits, repaired):
        for place, (role, text) in enumerate(repaired):
            yield conversation, place, role, text

    return _run(turns, (id_col, turn_col, role_col, text_col), "place long, role string, text string", rows)


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and what its repair does.

    One row per conversation: ``gaps`` (missing turn numbers), the turns that
    are ``blank``, ``duplicate`` or ``truncated`` (the first that holds), the
    ``illegal`` neighbours of roles, the ``cost`` of the repair, its edits in
    order as ``audit`` (K keep, R give to the side whose turn it is, D delete,
    I insert) and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines.  Otherwise as :func:`repair_conversations`.
    """
    def rows(conversation, found, cost, edits, repaired):
        digest, mark = hashlib.sha256(), ""
        for role, text in repaired:
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
        yield conversation, *found.values(), cost, digest.hexdigest(), edits

    return _run(turns, (id_col, turn_col, role_col, text_col),
                "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, repaired_sha256 string, audit string", rows)
