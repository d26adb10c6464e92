"""Repair of conversations whose turns don't alternate: the cheapest edits, found by iterative deepening.

A good conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
Each turn can be kept, given another role or deleted, and empty turns can be inserted. The search goes
depth first through the edits in the order of their letters, under a bound on the cost that rises
until a path is accepted, so the first one found is the cheapest and, among equals, the first by letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Turns that are searched at a time; a longer conversation is solved block by block.
BLOCK_TURNS = 128

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
_WHITE = " \t\n\v\f\r"
#: What may follow the start, a system, a user and an assistant turn (0 to 3), by role initial.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = frozenset({0, 3})
_ROLES = {2: "user", 3: "assistant"}


class Turn(NamedTuple):
    """One turn; `fault` is blank, duplicate, truncated or None."""

    role: str
    text: str
    fault: str | None


class Repair(NamedTuple):
    """The cheapest way to some state of the conversation: edits so far, and the digest of the repaired lines."""

    cost: int
    audit: str
    digest: object
    lines: int


def cheapest_edits(turns: list[Turn], start: int, ends: frozenset[int], last: bool, limit: int | None = None) -> tuple[int, str] | None:
    """Cost and letters of the edits that lead from state `start` over all turns to one of `ends`.

    D deletes, I inserts, K keeps and R gives another role. Turns are inserted after the final one only if
    it is the conversation's `last`. None if no edits within the `limit` lead there."""
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn.fault else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, left: int) -> str | None:
        if at == len(turns) and state in ends:
            return ""
        if left < least[at] or left <= failed.get((at, state), -1):
            return None
        other = 3 if state == 2 else 2
        edits = []
        if at < len(turns):
            turn = turns[at]
            edits.append(("D", at + 1, state, DELETE))
            edits.append(("I", at, other, INSERT))
            if turn.fault not in ("blank", "duplicate"):
                extra = CUT_OFF if turn.fault else 0
                if (kept := _NEXT[state].get(turn.role[:1])) is not None:
                    edits.append(("K", at + 1, kept, extra))
                edits.append(("R", at + 1, other, REROLE + extra))
        elif last:
            edits.append(("I", at, other, INSERT))
        for letter, then, reached, cost in edits:
            if cost <= left and (rest := search(then, reached, left - cost)) is not None:
                return letter + rest
        failed[at, state] = left
        return None

    # Deleting every turn and inserting up to three leads wherever edits can lead.
    most = DELETE * len(turns) + 3 * INSERT
    for bound in range(least[0], (most if limit is None else min(most, limit)) + 1):
        if (found := search(0, start, bound)) is not None:
            return bound, found
    return None


def _apply(repair: Repair, turns: list[Turn], state: int, cost: int, letters: str) -> Repair:
    """The repair with the edits of one more block."""
    digest, lines, rows = repair.digest.copy(), repair.lines, iter(turns)
    for letter in letters:
        turn = Turn("", "", None) if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = _NEXT[state][turn.role[0]] if letter == "K" else 3 if state == 2 else 2
        role = turn.role if letter == "K" else _ROLES[state]
        digest.update(f"{chr(10) if lines else ''}{role}:{turn.text}".encode())
        lines += 1
    return Repair(repair.cost + cost, repair.audit + letters, digest, lines)


def extend(repairs: dict[int, Repair], turns: list[Turn], last: bool) -> dict[int, Repair]:
    """The cheapest repair up to each state after one more block of turns, or to the conversation's end."""
    found: dict[int, Repair] = {}
    highest = None
    for goal in [_ENDS] if last else [frozenset({x}) for x in (3, 2, 1, 0)]:
        ways = []
        for state, repair in repairs.items():
            if way := cheapest_edits(turns, state, goal, last, None if highest is None else highest - repair.cost):
                ways.append((repair.cost + way[0], repair.audit + way[1], state, way))
        if ways:
            cost, _, state, way = min(ways)
            found[min(goal)] = _apply(repairs[state], turns, state, *way)
            # Two inserted turns lead from any state on as well as from any other: costlier repairs can't win.
            highest = cost + 2 * INSERT if highest is None else min(highest, cost + 2 * INSERT)
    return found


class _Conversation:
    """Counts and repairs of one conversation while its turns pass by in order."""

    def __init__(self, conv_id: object):
        self.conv_id, self.block = conv_id, []
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
        self.repairs = {0: Repair(0, "", hashlib.sha256(), 0)}
        self.first = self.latest = self.before = None
        self.distinct = 0

    def add(self, number: int | None, role: str, text: str, copy: bool) -> None:
        plain = text.rstrip(_WHITE)
        fault = "blank" if not plain else "duplicate" if copy else None if plain[-1] in ".!?" else "truncated"
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = role[:1]
        if number is not None and number != self.latest:
            self.first = number if self.first is None else self.first
            self.latest, self.distinct = number, self.distinct + 1
        if len(self.block) == BLOCK_TURNS:
            self.repairs, self.block = extend(self.repairs, self.block, False), []
        self.block.append(Turn(role, text, fault))

    def row(self) -> dict:
        (repair,) = extend(self.repairs, self.block, True).values()
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": repair.cost, "audit": repair.audit, "repaired_sha256": repair.digest.hexdigest()}


def ordered_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `turn`, `role`, `text` and `copy` (same role and text earlier), each conversation in order in one partition.

    NULL turns come first; rows of one turn are ordered by role and text. NULL roles and texts are empty."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and its cost for each conversation of `turns` (`conv_id`, `turn`, `role`, `text`).

    `gaps` counts missing turn numbers, `blank`, `duplicate` and `truncated` the turns by their first fault,
    `illegal` the neighbours whose roles may not follow each other. `audit` has a letter for each edit, and
    `repaired_sha256` is the digest of the repaired `role:text` lines. Turns pass through as a stream, so
    a task holds one block of them, however long a conversation is; its digest needs them in order. All
    rows with a NULL `conv_id` are one conversation. A repeated row is a duplicate turn."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*[x.to_pylist() for x in batch.columns]):
                if open_one is None or open_one.conv_id != conv_id:
                    if open_one:
                        done.append(open_one.row())
                    open_one = _Conversation(conv_id)
                open_one.add(*turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if open_one:
            yield pa.RecordBatch.from_pylist([open_one.row()], schema)

    kind = turns.schema["conv_id"].dataType
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *[(x, pa.int64()) for x in numbers], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    names = ", ".join(f"{x} long" for x in numbers)
    return ordered_turns(turns).mapInArrow(repair, f"conv_id {kind.simpleString()}, {names}, audit string, repaired_sha256 string")
