"""Conversations with damaged turns, repaired by their cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Each turn is kept, given the role that is due
(rerole) or deleted, and empty turns can be inserted. Blank and repeated turns
must go, and a turn that breaks off costs extra unless it goes.

The edits are found by iterative-deepening A*: a depth-first search tries them
in the order of their initials (D, I, K, R) under a cost bound, which grows to
the least cost that can still suffice. A table keeps, for each failed state,
how much it needs at least. So the first accepting path is the cheapest one,
and of several the first in ASCII order.

Long conversations are searched in sections. Between two sections only the
role that is due matters, so the best edits for each of these few states are
carried on, and what they agree on is applied at once. Turns stream through a
task in order: memory follows the section and not the conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SECTION = 64  # turns searched at once
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# States: nothing yet, after the system turn, after a user turn, after a pair.
DUE = ["user", "user", "assistant", "user"]
AFTER_DUE = [2, 2, 3, 2]
SOUND = frozenset({0, 3})
# No state is worth more than this over another: two inserted turns and one
# deleted system turn lead from any state to whatever another one allows.
WORTH = 2 * INSERT + DELETE

LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"


def _kept(state: int, turn: str) -> int | None:
    """The state after keeping a turn with this initial, if that is allowed."""
    if turn == DUE[state][0]:
        return AFTER_DUE[state]
    return 1 if turn == "s" and state == 0 else None


@lru_cache(1 << 16)
def cheapest(turns: str, start: int, goals: frozenset[int]) -> tuple[int, str]:
    """The least cost and the initials of the edits that lead from ``start``
    to one of ``goals``, which must be possible.

    ``turns`` has a letter for each turn: its role's initial (``o`` for a role
    that can't stay), in upper case if the turn breaks off, or ``x`` if it
    must go.
    """
    least = [0]
    for turn in reversed(turns):
        role = KEEP if turn in "suaSUA" else REROLE
        least.append(least[-1] + min(DELETE, DELETE if turn == "x" else role + TRUNCATED * turn.isupper()))
    least.reverse()
    need: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        turn = turns[i] if i < len(turns) else "x"
        if i < len(turns):
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, AFTER_DUE[state]
        if turn != "x":
            extra = TRUNCATED * turn.isupper()
            kept = _kept(state, turn.lower())
            if kept is not None:
                yield "K", KEEP + extra, i + 1, kept
            yield "R", REROLE + extra, i + 1, AFTER_DUE[state]

    def reaches(i: int, state: int, left: int) -> bool:
        if i == len(turns) and state in goals:
            return True
        most = None
        for edit, cost, j, after in edits(i, state):
            if cost + need.get((j, after), least[j]) <= left:
                path.append(edit)
                if reaches(j, after, left - cost):
                    return True
                path.pop()
            needed = cost + need.get((j, after), least[j])
            most = needed if most is None else min(most, needed)
        need[i, state] = most
        return False

    bound = least[0]
    while not reaches(0, start, bound):
        bound = need[0, start]
    return bound, "".join(path)


def _ends(start: int, turns: str) -> list[int]:
    """The states that a section can lead to."""
    none_kept = [start] if start < 2 else []
    system = [1] if start == 0 and "s" in turns.lower() else []
    return [*none_kept, *system, 2, 3]


class Repair:
    """One conversation, turn by turn. ``add`` and ``finish`` give the repaired
    turns that are certain by then, as (edit, role, text)."""

    def __init__(self, section: int = SECTION):
        self.section = section
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self._waiting: deque[tuple[str, str]] = deque()
        self._turns: list[str] = []
        self._live = {0: (0, "")}
        self._state, self._last = 0, None

    def add(self, role: str, text: str, repeated: bool) -> list[tuple[str, str, str]]:
        done = self._search(last=False) if len(self._turns) == self.section else []
        if self._last is not None and self._last + role[:1] not in LEGAL:
            self.illegal += 1
        self._last = role[:1]
        solid = text.rstrip(SPACE)
        turn = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not solid:
            self.blank, turn = self.blank + 1, "x"
        elif repeated:
            self.duplicate, turn = self.duplicate + 1, "x"
        elif solid[-1] not in ".!?":
            self.truncated, turn = self.truncated + 1, turn.upper()
        self._turns.append(turn)
        self._waiting.append((role, text))
        return done

    def finish(self) -> list[tuple[str, str, str]]:
        return self._search(last=True)

    def _search(self, last: bool) -> list[tuple[str, str, str]]:
        turns = "".join(self._turns)
        self._turns.clear()
        best: dict[int, tuple[int, str]] = {}
        for start, (cost, before) in self._live.items():
            for end in [0] if last else _ends(start, turns):
                more, edits = cheapest(turns, start, SOUND if last else frozenset({end}))
                found = cost + more, before + edits
                best[end] = min(best.get(end, found), found)
        self.cost = min(best.values())[0]
        best = {end: found for end, found in best.items() if found[0] <= self.cost + WORTH}
        agreed = commonprefix([edits for _, edits in best.values()])
        self._live = {end: (cost, edits[len(agreed):]) for end, (cost, edits) in best.items()}
        self.edits.append(agreed)
        return [turn for edit in agreed for turn in self._apply(edit)]

    def _apply(self, edit: str) -> Iterator[tuple[str, str, str]]:
        role, text = (DUE[self._state], "") if edit == "I" else self._waiting.popleft()
        if edit == "D":
            return
        if edit == "K":
            self._state = _kept(self._state, role[:1])
        else:
            role, self._state = DUE[self._state], AFTER_DUE[self._state]
        yield edit, role, text


def _ordered(turns: DataFrame, id_column: str) -> DataFrame:
    """All turns with the conversations whole and in order within partitions.
    One shuffle serves the search for repeated turns and the order."""
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    return (
        rows.repartition("id").withColumn("repeated", F.row_number().over(same) > 1)
        .sortWithinPartitions("id", "turn", "role", "text", "repeated")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, turn number, role, text, repeated) of every row, then a None."""
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in ("id", "turn", "role", "text", "repeated")])
    yield None


def repaired_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of all repaired conversations: the id, ``position`` (from 0),
    ``role``, ``text`` and ``edit`` (K kept, R given another role, I inserted).
    Rows count as in ``repair_report``; a conversation without turns left has
    no rows."""

    def run(batches):
        out, repair, current, position = [], None, None, 0

        def flush():
            columns = list(zip(*out)) or [[]] * 5
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for row in _conversations(batches):
            if repair is None or row is None or row[0] != current:
                for edit, role, text in repair.finish() if repair else []:
                    out.append((current, position, role, text, edit))
                    position += 1
                if row is None:
                    break
                repair, current, position = Repair(), row[0], 0
            for edit, role, text in repair.add(*row[2:]):
                out.append((current, position, role, text, edit))
                position += 1
            if len(out) >= 1024:
                yield flush()
        yield flush()

    kind = turns.schema[id_column].dataType
    schema = StructType([StructField(id_column, kind), StructField("position", LongType()),
                         *[StructField(c, StringType()) for c in ("role", "text", "edit")]])
    names = schema.names
    types = [_arrow(f.dataType) for f in schema]
    return _ordered(turns, id_column).mapInArrow(run, schema)


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` besides the id;
    further ones are ignored. Turns are taken by number, nulls first, and of
    one number by role and text. A null role or text counts as one space, and
    null ids are one conversation. An empty role can't be kept.

    Returns for each conversation its id; ``gaps``, the turn numbers missing
    between the least and the largest; how many turns are ``blank``, else
    ``duplicate`` (role and text came earlier), else ``truncated`` (the last
    character is not ``.``, ``!`` or ``?``); ``illegal``, neighbours whose roles
    can't follow each other; ``cost`` and ``audit``, the cheapest edits; and
    ``repaired_sha256``, a digest of the repaired turns as lines of
    ``role:text``. An empty table gives an empty result.
    """

    def run(batches):
        out, repair, current = [], None, None
        numbers, first, digest, empty = 0, None, None, True

        def write(done):
            nonlocal empty
            for _, role, text in done:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                empty = False

        def flush():
            columns = list(zip(*out)) or [[]] * len(names)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for row in _conversations(batches):
            if repair is None or row is None or row[0] != current:
                if repair:
                    write(repair.finish())
                    gaps = last - first + 1 - numbers if numbers else 0
                    out.append((current, gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal,
                                repair.cost, "".join(repair.edits), digest.hexdigest()))
                    if len(out) >= 4096:
                        yield flush()
                if row is None:
                    break
                repair, current, digest, empty = Repair(), row[0], hashlib.sha256(), True
                numbers, first, last = 0, None, None
            number = row[1]
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
            write(repair.add(*row[2:]))
        yield flush()

    kind = turns.schema[id_column].dataType
    schema = StructType([StructField(id_column, kind), *[StructField(c, LongType()) for c in COUNTS],
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    names = schema.names
    types = [_arrow(f.dataType) for f in schema]
    return _ordered(turns, id_column).mapInArrow(run, schema)
