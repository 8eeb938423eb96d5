"""Finds faults in the turns of conversations and repairs them with the cheapest edits.

A repaired conversation has turns `(system)? (user assistant)+`, or none. Rows can be kept, given the other role, deleted or
joined by new empty ones, each at a price. What a row can become depends only on its role and its fault, so equal neighbours
form a run. A row's prices are a small table from the state before to the state after it; a run's table is a product of
cached binary powers of its row's. Costs are carried from the end to the start, then the edits are read off from the start.

Conversations may be long. All rows are put in order across tasks and cut into slices of equal length. Tables of prices
multiply in any grouping, so a conversation that runs over several slices is solved from one table for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.frozen import frozen
from starload.operators.numbering import number_rows

SLICE = 4096
NONE = 1 << 40  # the price of what can't be done
DELETE, INSERT, REROLE = 3, 2, 2
# States: nothing yet, after system, after user, after assistant. Where a kept row leads, by its role's initial.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {0: 0, 1: 1, 2: 2, 3: 3}}
FILLED = (2, 2, 3, 2)  # where a new row, or one with a new role, leads
FILLED_ROLE = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)
FINE, TRUNCATED, SUPERFLUOUS = range(3)
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

Prices = tuple[int, ...]  # by state
Table = tuple[Prices, ...]  # by state before, then after


def product(a: Table, b: Table) -> Table:
    """The cheapest way through two tables, one after the other."""
    return tuple(tuple(min(x + y[k] for x, y in zip(row, b)) for k in range(4)) for row in a)


def applied(table: Table, after: Prices) -> Prices:
    """The lowest price of the rest from each state before a table, given those after it."""
    return tuple(min(map(int.__add__, row, after)) for row in table)


def _insertions() -> Table:
    out = [[0 if i == k else NONE for k in range(4)] for i in range(4)]
    for row, state in zip(out, range(4)):
        for n in range(1, 4):
            state = FILLED[state]
            row[state] = min(row[state], n * INSERT)
    return tuple(map(tuple, out))


INSERTIONS = _insertions()
END = tuple(min(row[state] for state in COMPLETE) for row in INSERTIONS)


@lru_cache(maxsize=None)
def power(initial: str, fault: int, exponent: int) -> Table:
    """The table of 2**exponent equal rows."""
    if exponent:
        half = power(initial, fault, exponent - 1)
        return product(half, half)
    row = [[DELETE if i == k else NONE for k in range(4)] for i in range(4)]
    if fault != SUPERFLUOUS:
        for state in range(4):
            row[state][FILLED[state]] = min(row[state][FILLED[state]], REROLE + fault)
            if (to := KEPT.get(initial, {}).get(state)) is not None:
                row[state][to] = min(row[state][to], fault)
    return product(INSERTIONS, tuple(map(tuple, row)))


def through_run(initial: str, fault: int, length: int, after: Prices) -> Prices:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = applied(power(initial, fault, exponent), after)
    return after


@lru_cache(maxsize=100_000)
def edit_row(initial: str, fault: int, state: int, after: Prices) -> tuple[str, int]:
    """The edits up to and with a row, of equally cheap ones the first in the alphabet, and the state behind it."""
    edits, cost = "", applied(power(initial, fault, 0), after)
    while True:
        if DELETE + after[state] == cost[state]:
            return edits + "D", state
        if INSERT + cost[FILLED[state]] == cost[state]:
            edits, state = edits + "I", FILLED[state]
            continue
        kept = KEPT.get(initial, {}).get(state) if fault != SUPERFLUOUS else None
        if kept is not None and fault + after[kept] == cost[state]:
            return edits + "K", kept
        return edits + "R", FILLED[state]


def edit_run(initial: str, fault: int, length: int, state: int, after: Prices) -> Iterator[tuple[str, int]]:
    """The edits of each row of a run, with the state behind it; halves the run until rows are left."""
    if length == 1:
        least = min(after)
        yield edit_row(initial, fault, state, tuple(min(x - least, NONE) for x in after))
        return
    for part, rest in ((length // 2, length - length // 2), (length - length // 2, 0)):
        for edits, state in edit_run(initial, fault, part, state, through_run(initial, fault, rest, after)):
            yield edits, state


def runs_of(rows: list[dict]) -> list[tuple[str, int, int]]:
    """Initial, fault and length of each run; further copies of a row are superfluous."""
    single = [(r["initial"], fault, n) for r in rows for fault, n in ((r["fault"], 1), (SUPERFLUOUS, r["copies"] - 1)) if n]
    return [(*symbol, sum(n for *_, n in run)) for symbol, run in groupby(single, key=lambda x: x[:2])]


def repair(rows: list[dict], state: int, after: Prices, last: bool) -> dict:
    """Repairs consecutive rows of a conversation, given the state before them and the prices behind them."""
    runs, prices = runs_of(rows), [after]
    for run in reversed(runs):
        prices.append(through_run(*run, prices[-1]))
    edits = (step for run, behind in zip(runs, prices[-2::-1]) for step in edit_run(*run, state_of[0], behind))
    state_of, audit, lines, cost = [state], [], [], 0
    for row in rows:
        for _ in range(row["copies"]):
            found, behind = next(edits)
            audit.append(found)
            for edit in found:
                role = FILLED_ROLE[state]
                cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
                if edit in "KR":
                    cost += row["fault"] == TRUNCATED
                    lines.append(f"{row['role'] if edit == 'K' else role}:{row['text']}")
                elif edit == "I":
                    lines.append(f"{role}:")
                state = FILLED[state] if edit in "IR" else behind
            state_of[0] = state
    while last and state not in COMPLETE:
        audit.append("I")
        lines.append(f"{FILLED_ROLE[state]}:")
        cost, state = cost + INSERT, FILLED[state]
    return {"leaves": state, "cost": cost, "audit": "".join(audit), "repaired": "\n".join(lines) if lines else None}


def _pieces(table: pa.Table) -> list[list[dict]]:
    """The rows of a slice in order, by conversation."""
    return [list(rows) for _, rows in groupby(table.sort_by("_place").to_pylist(), key=lambda row: row["conversation"])]


def _price_edges(table: pa.Table) -> pa.Table:
    """The tables of the first and last conversation of a slice, which may go on in others."""
    out, pieces = [], _pieces(table)
    for rows in pieces[:1] + pieces[1:][-1:]:
        whole = tuple(tuple(0 if i == k else NONE for k in range(4)) for i in range(4))
        for initial, fault, length in runs_of(rows):
            for exponent in range(length.bit_length()):
                if length >> exponent & 1:
                    whole = product(whole, power(initial, fault, exponent))
        out.append({"conversation": rows[0]["conversation"], "slice": rows[0]["slice"], "prices": [min(x, NONE) for r in whole for x in r],
                    "initial": rows[-1]["initial"]})
    return pa.Table.from_pylist(out, pa.schema([table.schema.field("conversation"), ("slice", pa.int64()),
                                                ("prices", pa.list_(pa.int64())), ("initial", pa.string())]))


def _link_edges(table: pa.Table) -> pa.Table:
    """For each slice of a conversation that has several: the prices behind it, and the initial before it."""
    pieces, out, after = table.sort_by("slice").to_pylist(), [], END
    if len(pieces) > 1:
        for at in range(len(pieces) - 1, -1, -1):
            out.append({"conversation": pieces[at]["conversation"], "slice": pieces[at]["slice"], "after": list(after),
                        "before": pieces[at - 1]["initial"] if at else None, "last": at == len(pieces) - 1})
            prices = pieces[at]["prices"]
            after = applied(tuple(tuple(prices[i:i + 4]) for i in range(0, 16, 4)), after)
    return pa.Table.from_pylist(out, pa.schema([table.schema.field("conversation"), ("slice", pa.int64()), (
        "after", pa.list_(pa.int64())), ("before", pa.string()), ("last", pa.bool_())]))


def _repair_slice(table: pa.Table) -> pa.Table:
    """Repairs the conversations of a slice; one begun before it is repaired from every state it may be in."""
    out = []
    for rows in _pieces(table):
        edge, initials = rows[0], [rows[0]["before"], *(row["initial"] for row in rows)]
        illegal = sum(row["copies"] - 1 for row in rows) + sum(
            pair not in LEGAL for pair in zip(initials, initials[1:]) if pair[0] is not None)
        for state in range(4) if edge["before"] is not None else (0,):
            found = repair(rows, state, END if edge["after"] is None else tuple(edge["after"]), edge["last"] is not False)
            out.append({"conversation": edge["conversation"], "slice": edge["slice"], "alone": edge["after"] is None,
                        "enters": state, "illegal": illegal, **found})
    return pa.Table.from_pylist(out, pa.schema([
        table.schema.field("conversation"), ("slice", pa.int64()), ("alone", pa.bool_()), ("enters", pa.int32()),
        ("leaves", pa.int32()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.string())]))


def _follow(table: pa.Table) -> pa.Table:
    """The state in which a conversation enters each of its slices."""
    state, taken = 0, []
    order = table.sort_by([("slice", "ascending"), ("enters", "ascending")])
    for _, rows in groupby(enumerate(order.select(["slice", "enters", "leaves"]).to_pylist()), key=lambda x: x[1]["slice"]):
        at, row = next((at, row) for at, row in rows if row["enters"] == state)
        taken.append(at)
        state = row["leaves"]
    return order.take(taken).select(["conversation", "slice", "enters"])


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns as lines `role:text`.

    Rows are taken by turn, null turns first, rows of one turn by role and text. A null role or text counts as one space, null
    ids form a conversation. `gaps` are missing turn numbers. A row's first fault counts: `blank` (nothing but white space),
    `duplicate` (role and text came before) or `truncated` (doesn't end in `.`, `!` or `?`). `illegal` are neighbours other
    than system-user, user-assistant and assistant-user, by their roles' initials. `audit` names the edits in order: Keep
    (free), Rerole to user or assistant (2), Delete (3; a must for blank and duplicate rows), Insert an empty row (2); a
    truncated row that stays adds 1. Of equally cheap repairs the audit that is first in the alphabet is taken.
    """
    conversation = F.struct(F.col(id_column).alias("id")).alias("conversation")
    space, line = F.lit(" "), ["conversation", "turn", "role", "text"]
    copies = rows.select(conversation, F.col(turn_column).alias("turn"), F.coalesce(role_column, space).alias("role"),
                         F.coalesce(text_column, space).alias("text")).groupBy(*line).agg(F.count("*").alias("copies"))
    # Joined by the whole row, which is unique, so that a text repeated all over a conversation doesn't meet in one task.
    first = copies.groupBy("conversation", "role", "text").agg(F.min(F.struct("turn")).alias("turn")).select(
        F.struct("conversation", "turn.turn", "role", "text").alias("_line"), F.lit(True).alias("_first"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = F.when(blank | F.col("_first").isNull(), SUPERFLUOUS).when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(FINE)
    marked = copies.withColumn("_line", F.struct(*line)).join(first, "_line", "left").select(
        *line, "copies", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), blank.alias("blank"))
    placed = number_rows(marked, line, "_place").withColumn("slice", F.floor(F.col("_place") / SLICE))
    of = f"conversation {placed.schema['conversation'].dataType.simpleString()}, slice long"

    symbols = placed.select("conversation", "slice", "_place", "initial", "fault", "copies")
    edges = symbols.groupBy("slice").applyInArrow(_price_edges, f"{of}, prices array<long>, initial string").groupBy(
        "conversation").applyInArrow(_link_edges, f"{of}, after array<long>, before string, last boolean")
    pieces = frozen(placed.drop("turn", "blank").join(edges, ["conversation", "slice"], "left").groupBy("slice").applyInArrow(
        _repair_slice, f"{of}, alone boolean, enters int, leaves int, illegal long, cost long, audit string, repaired string"))
    path = pieces.where(~F.col("alone")).select("conversation", "slice", "enters", "leaves").groupBy("conversation").applyInArrow(
        _follow, f"{of}, enters int")
    taken = pieces.where("alone").unionByName(pieces.where(~F.col("alone")).join(path, ["conversation", "slice", "enters"], "left_semi"))

    in_order = F.sort_array(F.collect_list(F.struct("slice", "audit", "repaired")))
    repaired = taken.groupBy("conversation").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), in_order.alias("_parts"))
    stays = F.col("fault") == TRUNCATED
    faults = placed.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.when(F.col("fault") == SUPERFLUOUS, 0).otherwise(1)))
        .alias("duplicate"), F.count_if(stays).alias("truncated"))
    return faults.join(repaired, "conversation").select(
        F.col("conversation.id").alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("_parts.audit", "").alias("audit"), F.array_join("_parts.repaired", "\n").alias("repaired"))
