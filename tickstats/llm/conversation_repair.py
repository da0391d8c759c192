"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A good conversation may open with a system turn and then alternates user and
assistant turns, ending with an assistant turn, or it is empty. The cheapest edits
that lead there are found by aligning the turns with the target string
(Wagner-Fischer), for every length that the target can have. All lengths share one
table, because the shorter targets are the ends of the longer ones. The table is
filled only in a band around its diagonal: edits of a cost of at most `t` never
leave the band of width `t` (Ukkonen), so the band grows with the best cost found
until it holds that cost.

Costs: keep 0, change the role 1, delete 2, insert an empty turn 5; a turn that is
cut off and stays costs 5 more. Of equally cheap repairs the one whose audit, the
initials of its edits, comes first in ASCII order is taken.

Spark sorts the turns by conversation; a task repairs one conversation after the
other. Alignments depend only on roles and faults, so each is remembered by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACE, ENDS = " \t\n\v\f\r", (".", "!", "?")
FAULTS = ("blank", "duplicate", "truncated")
NEVER = 1 << 40
BATCH_BYTES = 8 << 20


class _Table:
    """Least costs of aligning the turns from i on with the last j letters of `uaua...ua`, for |j - (n - i)| in a band.

    `turns` has a letter for the role and one for the fault of every turn.
    `plain[i]` is for targets without a system turn, `system[i]` for those whose
    system turn is still to come.
    """

    def __init__(self, turns: tuple[tuple[str, str], ...], most: int):
        self.turns, n = turns, len(turns)
        self.low, self.high = most // DELETE + 1, most // INSERT
        place = np.arange(-self.low, self.high + 1)
        steps = INSERT * place
        self.plain = np.full((n + 1, len(place) + 1), NEVER)  # the last column stands for what lies beyond the band
        self.system = self.plain.copy()
        self.plain[n, :-1] = np.where(place >= 0, steps, NEVER)
        for i in range(n - 1, -1, -1):
            left = n - i + place
            after, kept = self.plain[i + 1], self._kept(i)
            best = DELETE + after[1:]
            if kept < NEVER:
                best = np.minimum(best, after[:-1] + kept + np.where(np.where(left % 2, "a", "u") == turns[i][0], 0, RETYPE) + np.where(left > 0, 0, NEVER))
            best = np.where(left >= 0, best, NEVER)
            self.plain[i, :-1] = np.minimum.accumulate(best - steps) + steps
            opening = after[1:] + kept if turns[i][0] == "s" else NEVER
            self.system[i, :-1] = np.where(left >= 2, np.minimum(DELETE + self.system[i + 1, 1:], opening), NEVER)

    def _kept(self, i: int) -> int:
        return {"": 0, "truncated": CUT_OFF}.get(self.turns[i][1], NEVER)

    def _at(self, table: np.ndarray, i: int, j: int) -> int:
        k = j - (len(self.turns) - i) + self.low
        return int(table[i, k]) if 0 <= k <= self.low + self.high else NEVER

    def lengths(self) -> list[tuple[int, bool, int]]:
        """(cost, whether a system turn opens it, letters after that) of every target in the band."""
        n = len(self.turns)
        found = [(self._at(t, 0, j), t is self.system, j) for t in (self.plain, self.system)
                 for j in range(max(0, n - self.low), n + self.high + 1) if j % 2 == 0]
        return [x for x in found if x[0] < NEVER]

    def audit(self, system: bool, j: int) -> str:
        """The first audit in ASCII order among the cheapest edits to one target."""
        i, n, out = 0, len(self.turns), []
        while i < n or j:
            table = self.system if system else self.plain
            cost = self._at(table, i, j)
            if i < n and self._at(table, i + 1, j) + DELETE == cost:
                i, letter = i + 1, "D"
            elif system:
                i, letter, system = i + 1, "K", False
            elif j and self._at(table, i, j - 1) + INSERT == cost:
                j, letter = j - 1, "I"
            else:
                i, j, letter = i + 1, j - 1, "K" if self.turns[i][0] == "ua"[j % 2] else "R"
            out.append(letter)
        return "".join(out)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns, each given by its role's initial and its fault ('' if none)."""
    most = 8
    while True:
        table = _Table(turns, most)
        lengths = table.lengths()
        cost = min((c for c, _, _ in lengths), default=NEVER)
        if cost <= most:
            return cost, min(table.audit(system, j) for c, system, j in lengths if c == cost)
        most = min(cost, 4 * most)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns; roles after an opening system turn alternate from user on."""
    out, rest, place = [], iter(turns), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ("user", "assistant")[place % 2]
        elif not out and role[:1] == "s":
            place = -1
        out.append((role, text))
        place += 1
    return out


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every (role, text) turn, or ''."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text.endswith(ENDS) else "truncated")
        seen.add(turn)
    return out


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    found, known = faults(turns), {x for x in numbers if x is not None}
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(tuple(zip(initials, found)))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *map(found.count, FAULTS),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            [{"role": role, "text": text} for role, text in apply_edits(turns, audit)])


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, `gaps` in the turn numbers, turns that are `blank`, `duplicate` or `truncated`,
    `illegal` neighbours, the repair's `cost` and `audit`, and the `repaired` turns.

    Turns are taken by number, unnumbered ones first, equal numbers by role and
    text. A null role or text is one space. Rows without an id form one
    conversation; an empty table has none. Other columns are ignored.
    """
    rows = turns.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{turn_column}`").cast("long").alias("turn"),
                        F.coalesce(F.col(f"`{role_column}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text_column}`"), F.lit(" ")).alias("text"))
    counts = [StructField(c, LongType()) for c in ("gaps", *FAULTS, "illegal", "cost")]
    repaired = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))
    schema = StructType([StructField(id_column, rows.schema["id"].dataType), *counts, StructField("audit", StringType()), StructField("repaired", repaired)])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            ids = pa.array([r[0] for r in rows], kind)
            arrays = [pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 7)]
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            return pa.RecordBatch.from_arrays([ids, *arrays, pa.array([r[7] for r in rows], pa.string()), pa.array([r[8] for r in rows], pa.list_(turn))], schema.names)

        def all_rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.types[0]
                yield from zip(*(c.to_pylist() for c in batch.columns))

        kind, done, held = None, [], 0
        for key, own in groupby(all_rows(), itemgetter(0)):
            own = list(own)
            done.append((key, *_repair([r[1] for r in own], [r[2:] for r in own])))
            held += sum(len(r[3]) + 100 for r in own)
            if held > BATCH_BYTES:
                yield table(done)
                done, held = [], 0
        if done:
            yield table(done)

    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(repair, schema)
