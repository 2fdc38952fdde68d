"""Repair of conversations whose turns are out of order, by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn, as told by the roles' first letters. A turn may be kept (K), given the role that is
due (R), or deleted (D), and an empty turn may be inserted anywhere (I). Blank and repeated turns
must go, and truncated ones cost extra unless they do.

What the rest of a conversation costs is a vector over four states. Less its smallest value, it is
one of a few dozen vectors, so tables tell beforehand what any block of ``BLOCK`` turns makes of each
of them. Conversations are read block by block from the end by lookup. Then the edits are
picked from the front, each block first expanded backward into the vectors of its turns: among equally
cheap edits that gives the first in order of their letters.

Turns are ordered by number, nulls first, then by role and text. A null role or text counts as one
space. Rows without a conversation belong to none and are left out. Repeated rows are turns each,
and thus repetitions. A conversation's turns are gathered in one row, like its result. Other columns
are ignored, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK = 4
#: States by what was written last: nothing yet, a system, a user's, or an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after an inserted or relabelled turn, which takes the role that is due.
DUE = (USER, USER, ASSISTANT, USER)
#: The state after a kept turn, by the role's first letter, from the states where it may come.
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
#: Symbols: no turn, one that must go, and each first letter, whole or truncated.
NONE, GONE = 0, 1
SYMBOLS = [None, None, *((letter, extra) for letter in KEPT for extra in (0, TRUNCATED))]
SYMBOL = {s: i for i, s in enumerate(SYMBOLS) if s}

REPAIRED = (
    "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
    "repaired:array<struct<role:string,text:string>>>"
)


def choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: the edit's letter, its cost and the next state, by letter."""
    yield "D", DELETE, state
    if symbol != GONE:
        letter, extra = SYMBOLS[symbol]
        if state in KEPT[letter]:
            yield "K", extra, KEPT[letter][state]
        yield "R", RELABEL + extra, DUE[state]


def with_inserts(costs: list[float]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[DUE[state]]) for state, c in enumerate(costs)]
    return tuple(int(c) for c in costs)


class BlockTables:
    """All normalised vectors of remaining costs, and what turns and whole blocks make of them."""

    def __init__(self) -> None:
        end = with_inserts([0, np.inf, np.inf, 0])
        self.vectors, number, steps = [end], {end: 0}, []
        for vector in self.vectors:  # grows until every turn leads to a known vector
            row = [(number[vector], 0)]
            for symbol in range(GONE, len(SYMBOLS)):
                after = with_inserts([min(cost + vector[to] for _, cost, to in choices(symbol, state)) for state in range(4)])
                least = min(after)
                after = tuple(c - least for c in after)
                if after not in number:
                    number[after] = len(number)
                    self.vectors.append(after)
                row.append((number[after], least))
            steps.append(row)
        #: By symbol and vector: the vector before that turn, and what was taken off it.
        self.step, self.less = np.array(steps).transpose(2, 1, 0)
        self.block, self.block_less = self.step, self.less
        size = 1
        while size < BLOCK:  # a block of two halves, of which the later one comes first
            after = self.block[:, self.block]
            less = self.block_less[:, self.block] + self.block_less
            self.block, self.block_less = (x.reshape(-1, len(self.vectors)) for x in (after, less))
            size *= 2

    def cheapest_edits(self, symbols: list[int]) -> tuple[int, str]:
        """The least cost, and the first in order of letters of the edits that have it."""
        symbols = symbols + [NONE] * (-len(symbols) % BLOCK)
        blocks = [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)]
        behind, cost, vector = [], 0, 0
        for block in reversed(blocks):
            behind.append(vector)
            code = int(np.ravel_multi_index(block, [len(SYMBOLS)] * BLOCK))
            cost += int(self.block_less[code, vector])
            vector = int(self.block[code, vector])
        cost += self.vectors[vector][EMPTY]
        state, edits = EMPTY, []
        for block in blocks:
            inner = [behind.pop()]
            for symbol in reversed(block):
                inner.append(int(self.step[symbol, inner[-1]]))
            for symbol in block:
                now, after = self.vectors[inner.pop()], self.vectors[inner[-1]]
                if symbol == NONE:
                    continue
                less = int(self.less[symbol, inner[-1]])
                while True:
                    # In order of letters, an insertion comes after a deletion and before the rest.
                    options = [(edit, c + after[to] - less, to) for edit, c, to in choices(symbol, state)]
                    options.insert(1, ("I", INSERT + now[DUE[state]], DUE[state]))
                    edit, _, state = next(o for o in options if o[1] == now[state])
                    edits.append(edit)
                    if edit != "I":
                        break
        while state not in (EMPTY, ASSISTANT):
            edits.append("I")
            state = DUE[state]
        return cost, "".join(edits)


@cache
def block_tables() -> BlockTables:
    return BlockTables()


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The conversation after its edits, as role and text."""
    out, left, state = [], iter(turns), EMPTY
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            state = KEPT[role[0]][state] if edit == "K" else DUE[state]
            out.append((role if edit == "K" else ROLES[state], text))
    return out


def repair_turns(talks: pa.Array) -> pa.Array:
    """Faults, edits and repaired turns of each conversation, given as a list of role and text."""
    tables, rows = block_tables(), []
    for talk in talks.to_pylist():
        turns, symbols, seen = [(t["role"], t["text"]) for t in talk], [], set()
        blank = duplicate = truncated = 0
        for role, text in turns:
            said = text.rstrip(" \t\n\v\f\r")
            letter = role[:1] if role[:1] in KEPT else ""
            if not said:
                blank += 1
                symbols.append(GONE)
            elif (role, text) in seen:
                duplicate += 1
                symbols.append(GONE)
            else:
                cut = said[-1] not in ".!?"
                truncated += cut
                symbols.append(SYMBOL[letter, TRUNCATED * cut])
            seen.add((role, text))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, edits = tables.cheapest_edits(symbols)
        repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
        rows.append((blank, duplicate, truncated, illegal, cost, edits, repaired))
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(turn)]
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``<conversation>, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired``.

    ``turns`` has rows of turn, role and text. ``gaps`` counts missing turn numbers, ``illegal``
    neighbouring roles that may not follow each other, and the next three columns' turns by their
    first fault. ``repaired`` lists the role and text of the turns that are left.
    """
    row = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    talks = turns.where(F.col(conversation).isNotNull()).groupBy(conversation).agg(
        F.sort_array(F.collect_list(row)).alias("turns"), (F.max("turn") - F.min("turn") + 1).cast("bigint").alias("span")
    )
    numbers = F.size(F.array_distinct(F.array_compact("turns.turn")))
    said = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    found = talks.select(
        conversation, F.coalesce(F.col("span") - numbers, F.lit(0)).cast("bigint").alias("gaps"), F.arrow_udf(repair_turns, REPAIRED)(said).alias("found")
    )
    return found.select(conversation, "gaps", "found.*")


def repaired_digest() -> Column:
    """Digest of a repaired conversation, written as ``role:text`` lines."""
    return F.sha2(F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n"), 256)
