"""Repair of conversations: the cheapest edits that leave alternating turns, optionally behind a system turn.

Rows may be kept, deleted or given another role, and empty turns may be put in.  A row's role and fault are one symbol, and a
run of equal symbols is advanced at once: its min-plus transition matrix is raised to powers of two, which are remembered.
The edits are then read off run by run, again in remembered pieces.

Only the symbols of a conversation come together in one task, a byte for each row; texts stay spread out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.ranges import global_row_number
from fleetscope.session import stage

DELETE, RENAME, INSERT, CUT_OFF = 4, 3, 3, 3
ROLES, FAULTS = "sua?", ["none", "blank", "duplicate", "truncated"]
#: Where a conversation can stand: at its start, behind a system, a user or an assistant turn; and where an inserted turn leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
#: The cost of ending in each state: turns that are still missing are put in.
END = (0, 2 * INSERT, INSERT, 0)
BLANKS = " \t\n\x0b\f\r"
#: Rows whose symbols are joined before those of a conversation are.
CHUNK = 65_536
UNREACHED = 10**9

Costs = tuple[int, int, int, int]


def moves(symbol: str, state: int) -> Iterator[tuple[str, int, int, str]]:
    """What can be done with a row in ``state``: letter for the audit, cost, state afterwards and letter for the plan."""
    role, fault = divmod(ord(symbol) - 65, 4)
    yield "D", DELETE, state, ""
    if FAULTS[fault] in ("none", "truncated"):
        extra = CUT_OFF if FAULTS[fault] == "truncated" else 0
        if (role == 0 and state == START) or (role > 0 and role + 1 == NEXT[state]):
            yield "K", extra, role + 1, "K"
        yield "R", RENAME + extra, NEXT[state], "UA"[NEXT[state] - USER]


def ahead(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    """The least cost from each state, given the costs after the step."""
    return tuple(min(a + b for a, b in zip(row, costs)) for row in matrix)


@lru_cache(maxsize=1024)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The cheapest way between any two states over 2**k equal rows, with turns put in before each row where this helps."""
    if k:
        half = power(symbol, k - 1)
        columns = [ahead(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    out = []
    for start in range(4):
        row, state = [UNREACHED] * 4, start
        for inserted in range(3):
            for _, cost, after, _ in moves(symbol, state):
                row[after] = min(row[after], inserted * INSERT + cost)
            state = NEXT[state]
        out.append(tuple(row))
    return tuple(out)


@lru_cache(maxsize=20_000)
def choices(symbol: str, k: int, state: int, after: Costs) -> tuple[str, str, int]:
    """The cheapest edits of 2**k equal rows, of those with the smallest letters: audit, plan (a comma behind each row) and end."""
    if k:
        audit, plan, state = choices(symbol, k - 1, state, relative(ahead(power(symbol, k - 1), after)))
        more, rest, state = choices(symbol, k - 1, state, after)
        return audit + more, plan + rest, state
    audit = plan = ""
    best = ahead(power(symbol, 0), after)
    while True:
        own = {letter: (end, sign) for letter, cost, end, sign in moves(symbol, state) if cost + after[end] == best[state]}
        if "D" not in own and INSERT + best[NEXT[state]] == best[state]:
            state = NEXT[state]
            audit, plan = audit + "I", plan + "ua"[state - USER]
            continue
        letter = min(own)
        return audit + letter, plan + own[letter][1] + ",", own[letter][0]


def relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


def repair_plan(symbols: str) -> tuple[int, str, str]:
    """Cost, audit and plan of a conversation.  The plan tells for each row what stands in its place: K the row itself, U or A
    the row as a user's or assistant's, u or a an empty turn put in."""
    blocks = [(symbol, k) for symbol, run in runs(symbols) for k in range(run.bit_length()) if run >> k & 1]
    after, costs = [], END
    for symbol, k in reversed(blocks):
        after.append(relative(costs))
        costs = ahead(power(symbol, k), costs)
    state, audit, plan = START, [], []
    for symbol, k in blocks:
        letters, places, state = choices(symbol, k, state, after.pop())
        audit.append(letters)
        plan.append(places)
    missing = ""
    while END[state]:
        state = NEXT[state]
        missing += "ua"[state - USER]
    return costs[START], "".join([*audit, "I" * len(missing)]), "".join(plan)[:-1] + missing


def runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]


def faults(symbols: str) -> tuple[int, int, int, int]:
    """Rows that are blank, duplicate and truncated, and neighbours whose roles do not follow one another."""
    counts, illegal, before = [0] * 4, 0, None
    for symbol, run in runs(symbols):
        role, fault = divmod(ord(symbol) - 65, 4)
        counts[fault] += run
        illegal += run - 1 + (before is not None and ROLES[before] + ROLES[role] not in ("su", "ua", "au"))
        before = role
    return counts[1], counts[2], counts[3], illegal


def _solved(symbols: str) -> Column:
    """Faults and cheapest repair of each conversation's symbols."""
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, plan string")
    def solve(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(*faults(s), *repair_plan(s)) for s in texts],
                               columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "plan"])

    return solve(symbols)


def _symbols(rows: DataFrame) -> DataFrame:
    """Each row's symbol.  A row is a duplicate unless it is the first of its conversation with this role and text."""
    text = F.coalesce("text", F.lit(""))
    told = stage(rows.select(
        "conv_id", "turn", "_row", F.substring("role", 1, 1).alias("_role"), F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1)).alias("_end"),
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", text), 256).alias("_same")))
    firsts = told.groupBy("conv_id", "_same").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_first"))
    role = F.when(F.col("_role") == "s", 0).when(F.col("_role") == "u", 1).when(F.col("_role") == "a", 2).otherwise(3)
    fault = F.when(F.col("_end") == "", 1).when(F.col("_first").isNull(), 2).when(~F.col("_end").isin(*".!?"), 3).otherwise(0)
    return told.join(firsts, "_row", "left").select("conv_id", "turn", "_row", F.char(65 + 4 * role + fault).alias("_symbol"))


def _joined(order: str, text: str) -> Column:
    """The texts of a group in order, as one."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda s: s[text]), "").alias(text)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation (``conv_id``, ``turn``, ``role``, ``text``), and the repaired turns.

    Turns count in order of ``turn``, NULL first, and at the same turn in order of role and text.  Roles go by their first
    letter.  A NULL text is blank and a NULL role is none of the known ones.  Of the cheapest repairs, that with the smallest
    audit letters is taken.  Other columns are left out.

    The first table has a row for each conversation with turns: ``gaps`` in the turn numbers, rows ``blank``, ``duplicate`` and
    ``truncated``, ``illegal`` neighbours, ``cost`` and ``audit`` (K kept, D deleted, R given another role, I put in).  The
    second has ``conv_id``, ``place`` (a pair of numbers to sort by), ``role`` and ``text``.
    """
    rows = global_row_number(turns.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"], out="_row")
    symbols = stage(_symbols(rows))
    chunks = symbols.groupBy("conv_id", F.floor(F.col("_row") / CHUNK).alias("_chunk")).agg(
        F.min("_row").alias("_first"), _joined("_row", "_symbol"))
    whole = chunks.groupBy("conv_id").agg(F.min("_first").alias("_first"), _joined("_chunk", "_symbol"))
    solved = stage(whole.select("conv_id", "_first", _solved("_symbol").alias("_solved")).select("conv_id", "_first", "_solved.*"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = symbols.groupBy("conv_id").agg(F.min("_row").alias("_first"), F.coalesce(span, F.lit(0)).alias("gaps")).drop("conv_id")
    report = solved.join(gaps, "_first").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = solved.select("_first", F.posexplode(F.split("plan", ","))).where("col <> ''").select(
        (F.col("_first") + F.col("pos")).alias("_row"), F.transform(F.sequence(F.lit(1), F.length("col")),
                                                                  lambda k: F.substring("col", k, F.lit(1))).alias("_signs"))
    lines = rows.join(edits, "_row").select("conv_id", "_row", "role", "text", F.posexplode("_signs").alias("_at", "_sign"))
    role = F.when(F.col("_sign") == "K", F.col("role")).when(F.lower("_sign") == "u", "user").otherwise("assistant")
    return report, lines.select("conv_id", F.struct("_row", "_at").alias("place"), role.alias("role"),
                                F.when(F.col("_sign").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation written as lines ``role:text`` in order of ``place``.  Rows stream through the hash, so a
    conversation of any length takes little memory."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        row = lambda: pa.record_batch({"conv_id": pa.array([current], pa.int64()), "sha256": [state.hexdigest()]})
        for batch in batches:
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conv != current:
                    if state is not None:
                        yield row()
                    current, state = conv, sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
        if state is not None:
            yield row()

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return ordered.mapInArrow(digests, "conv_id long, sha256 string")
