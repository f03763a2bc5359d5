"""Repairs conversations at the least cost: turns are kept, given another role, deleted or inserted.

A repaired conversation may open with a system turn; then user and assistant take turns, and the
assistant has the last word. The edits are found by depth-first branch and bound over the turns. The
least cost of every suffix, from each state of the conversation, bounds what a prefix may have cost on
arriving there, so worse prefixes are dropped at once. Edits are tried in the order of their
initials, so the first complete list within the bounds is the cheapest and least one. The work
grows in proportion to the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
_BLANK, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
_LEGAL_PAIRS = {"su", "ua", "au"}
#: States: nothing said yet, and who spoke last. A conversation may end in the first and the last one.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Who has to speak in each state, other than a system turn at the start.
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_Edit = tuple[str, int, int, int]  # initial, cost, turns used, state reached


def _edits(turn: str, state: int) -> Iterator[_Edit]:
    """What may be done with a turn in a state, by initial. See `cheapest_repair` for the letters."""
    yield "D", DELETE_COST, 1, state
    yield "I", INSERT_COST, 0, _NEXT[state]
    if turn != "x":
        extra = TRUNCATED_COST if turn.isupper() else 0
        spoken = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(turn.lower())
        if spoken == _NEXT[state] or (spoken, state) == (_SYSTEM, _START):
            yield "K", extra, 1, spoken
        yield "R", ROLE_COST + extra, 1, _NEXT[state]


@lru_cache(maxsize=50_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Least cost and initials of the edits of a conversation with one letter a turn.

    s, u and a are turns of the system, user and assistant, o those of others; capitals are truncated,
    and x has to be deleted. Among equally cheap lists the first in ASCII order is taken.
    """
    rest = [[0, 2 * INSERT_COST, INSERT_COST, 0]]
    for turn in reversed(turns):
        costs = [min(cost + rest[-1][to] for _, cost, used, to in _edits(turn, state) if used) for state in range(4)]
        # At most two turns in a row are worth inserting.
        for _ in range(2):
            costs = [min(cost, INSERT_COST + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
        rest.append(costs)
    rest.reverse()
    least = rest[0][_START]
    stack: list[tuple[int, int, int, tuple]] = [(0, _START, 0, ())]
    while True:
        at, state, cost, path = stack.pop()
        if cost + rest[at][state] > least:
            continue
        if at == len(turns):
            if state in (_START, _ASSISTANT):
                break
            stack.append((at, _NEXT[state], cost + INSERT_COST, (path, "I")))
            continue
        stack.extend((at + used, to, cost + more, (path, initial)) for initial, more, used, to in reversed([*_edits(turns[at], state)]))
    initials = []
    while path:
        path, initial = path
        initials.append(initial)
    return least, "".join(reversed(initials))


def _fault(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    bare = text.rstrip(_BLANK)
    if not bare:
        return "blank"
    return "duplicate" if (role, text) in seen else "" if bare[-1] in _SENTENCE_ENDS else "truncated"


def _repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    left, state, done = iter(turns), _START, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[role[0]] if edit == "K" else _NEXT[state]
        done.append((role if edit == "K" else _NAMES[state], text))
    return done


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: its faults, the cheapest edits and the repaired turns.

    `turns` has conv_id, turn, role and text; other columns are not read. Turns are taken by number,
    nulls first, and those with one number by role and text. A null role or text counts as empty.

    gaps: turn numbers that are missing between the least and the greatest. Each turn counts for its
    first fault: blank (only white space), duplicate (role and text of an earlier turn) or truncated
    (no sentence end). illegal: neighbours whose roles may not follow each other, told by initials.
    cost and audit: the edits by initial: Delete, Insert, Keep, Role changed. Blank turns and duplicates
    are deleted. repaired: roles and texts. A conversation is repaired by one task, in memory.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch["turns"].to_pylist():
                numbers = {t["turn"] for t in conversation} - {None}
                said = [(t["role"] or "", t["text"] or "") for t in conversation]
                seen: set[tuple[str, str]] = set()
                faults = []
                for role, text in said:
                    faults.append(_fault(role, text, seen))
                    seen.add((role, text))
                initials = [role[:1] for role, _ in said]
                letters = [i if i in ("s", "u", "a") else "o" for i in initials]
                pattern = "".join("x" if f in ("blank", "duplicate") else i.upper() if f else i for i, f in zip(letters, faults, strict=True))
                cost, audit = cheapest_repair(pattern)
                rows.append({
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
                    "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in _repaired(said, audit)],
                })
            made = pa.array(rows, kinds).flatten() if rows else [pa.array([], field.type) for field in kinds]
            yield pa.record_batch([batch["conv_id"], *made], ["conv_id", *(field.name for field in kinds)])

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kinds = pa.struct([*((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired", said)])
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(repair, f"conv_id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired array<struct<role: string, text: string>>")
