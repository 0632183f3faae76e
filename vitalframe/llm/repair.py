"""Finding and repairing faults in the structure of logged conversations.

A conversation should read ``(s?(ua)+)?``: perhaps a system turn, then user and
assistant in turn.  The turns are aligned to that string at every feasible
length by edit distance (Wagner and Fischer).  As the strings of all lengths end
alike, one table serves them all: its columns count the letters still to come.
Only a band of it is filled, which the cost of a quick repair bounds (Ukkonen).
The edits of the cheapest lengths are traced back and compared.

A long conversation is aligned in blocks from its end.  Behind a block, lengths
that differ by whole exchanges allow the same continuation, so the best of them
stands for all and the work grows in step with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Costs of the edits, and of leaving a truncated turn in place.
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns aligned in one table.
BLOCK = 256
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 60


class Turn(NamedTuple):
    """What the alignment needs to know of a turn."""

    initial: str
    unusable: bool  # blank or duplicate: it has to be deleted
    truncated: bool


def _letter(to_come: int) -> str:
    """The letter that starts the last ``to_come`` letters of the target."""
    return "a" if to_come % 2 else "u"


class _Block:
    """Alignments of some turns, continued by the best ones of what follows.

    ``after`` has cost and edits of what follows the block if no letter, an odd
    or an even number of letters is still to come.
    """

    def __init__(self, turns: list[Turn], after: list[tuple[int, str]]):
        self.turns, self.after = turns, after
        excess = self._quick_excess()
        width = sum(not t.unusable for t in turns) + excess // INSERT + 3
        row = [cost for cost, _ in after] + [NEVER] * (width - 2)
        for r in range(3, width + 1):
            row[r] = row[r - 1] + INSERT
        self.table, usable = [row], 0
        for turn in reversed(turns):
            usable += not turn.unusable
            below, row = row, [NEVER] * (width + 1)
            row[0] = below[0] + DELETE
            stay = TRUNCATED if turn.truncated else 0
            for r in range(max(1, usable - excess), min(width, usable + excess // INSERT + 2) + 1):
                cost = min(below[r] + DELETE, row[r - 1] + INSERT)
                if not turn.unusable:
                    cost = min(cost, below[r - 1] + stay + (0 if turn.initial == _letter(r) else REROLE))
                row[r] = cost
            self.table.append(row)
        self.table.reverse()

    def _quick_excess(self) -> int:
        """Cost of a simple repair beyond what every repair costs, with some play for either parity."""
        excess, to_come = 2 * INSERT, 0
        for turn in reversed(self.turns):
            if turn.unusable:
                continue
            to_come += 1
            if turn.initial != _letter(to_come):
                excess += INSERT
                to_come += turn.initial in ROLES
        return excess

    def edits(self, i: int, r: int) -> str:
        """The first in order of the cheapest edits from turn ``i`` on with ``r`` letters to come."""
        out = []
        while i < len(self.turns):
            cost, turn, below = self.table[i][r], self.turns[i], self.table[i + 1]
            if cost == below[r] + DELETE:
                out.append("D")
            elif cost == self.table[i][r - 1] + INSERT:
                out.append("I")
                i, r = i - 1, r - 1
            else:
                out.append("K" if turn.initial == _letter(r) else "R")
                r -= 1
            i += 1
        return "".join(out) + "I" * max(r - 2, 0) + self.after[min(r, 2)][1]

    def best(self, i: int, lengths: range) -> tuple[int, str]:
        """Cost and edits from turn ``i`` on, over all of ``lengths``."""
        cost = min((self.table[i][r] for r in lengths), default=NEVER)
        if cost >= NEVER:
            return NEVER, ""
        return cost, min(self.edits(i, r) for r in lengths if self.table[i][r] == cost)

    def lengths(self, least: int) -> range:
        return range(least, len(self.table[0]), 2)

    def opened(self, later: tuple[int, str]) -> tuple[int, str]:
        """The best repair that keeps a system turn first; ``later`` is the best one behind the block."""
        cost, place = later[0] + DELETE * len(self.turns), None
        for i in range(len(self.turns) - 1, -1, -1):
            turn = self.turns[i]
            if turn.initial == "s" and not turn.unusable:
                here = (DELETE * i + (TRUNCATED if turn.truncated else 0)
                        + min((self.table[i + 1][r] for r in self.lengths(2)), default=NEVER))
                if here < cost:
                    cost, place = here, i
        if place is None:
            return min(cost, NEVER), "D" * len(self.turns) + later[1]
        return cost, "D" * place + "K" + self.best(place + 1, self.lengths(2))[1]


def align(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits (D, I, K, R) of the cheapest repair; of equal ones the first in ASCII order."""
    after, opened = [(0, ""), (INSERT, "I"), (2 * INSERT, "II")], (NEVER, "")
    for start in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        block = _Block(turns[start:start + BLOCK], after)
        opened = block.opened(opened)
        after = [block.best(0, range(1)), block.best(0, block.lengths(1)), block.best(0, block.lengths(2))]
    return min(after[0], after[2], opened)


def repaired_turns(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Role and text of the turns that ``edits`` leave or add."""
    out, left, turn = [], iter(rows), "u"
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        out.append((role if edit == "K" else ROLES[turn], text))
        if edit != "K" or role[:1] != "s":
            turn = "a" if turn == "u" else "u"
    return out


def examine(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation from its ordered (turn, role, text)."""
    numbers = {n for n, _, _ in rows if n is not None}
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        shown = text.rstrip(BLANKS)
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = align(turns)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in pairwise(turns)),
            "cost": cost, "audit": audit,
            "turns": [{"role": r, "text": t} for r, t in repaired_turns([row[1:] for row in rows], audit)]}


RESULT = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    T.StructField("audit", T.StringType()),
    T.StructField("turns", T.ArrayType(T.StructType([
        T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
])


def repair_conversations(log: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults and the cheapest repair.

    ``log`` has the columns conv_id, turn, role and text; others are ignored.
    ``conversations`` may name further conv_ids, which get a row even if the log
    has no turn of theirs; they have no faults and no repaired turns.

    Turns go by number, null first; turns with the same number by role, then
    text.  A null role or text counts as one space.  The first of these faults
    counts for a turn: ``blank``, ``duplicate`` (of an earlier turn's role and
    text) and ``truncated`` (no end mark at the end).  ``gaps`` are missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit: keep, rerole, delete or insert.
    ``turns`` are role and text after the repair.  Rows without a conversation
    id belong to no conversation and are left out.

    A conversation is repaired in one task, as it is one row of the result.
    """
    key = log.schema["conv_id"]
    found_type = to_arrow_type(key.dataType), to_arrow_type(RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _conversations(batches):
            ids = pa.array([conv for conv, _ in found], found_type[0])
            results = pa.Array.from_pandas([examine(rows) for _, rows in found], type=found_type[1])
            yield pa.RecordBatch.from_arrays([ids, *results.flatten()], ["conv_id", *RESULT.names])

    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = log.select("conv_id", F.col("turn").cast("long").alias("turn"), *text, F.lit(True).alias("logged"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("logged")), allowMissingColumns=True)
    return rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").mapInArrow(run, T.StructType([key, *RESULT.fields]))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Whole conversations from sorted rows, as many at a time as a batch completes."""
    conv, rows = None, []
    for batch in batches:
        done = []
        for at, turn, role, text, logged in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if at != conv:
                if conv is not None:
                    done.append((conv, rows))
                conv, rows = at, []
            if logged:
                rows.append((turn, role, text))
        if done:
            yield done
    if conv is not None:
        yield [(conv, rows)]
