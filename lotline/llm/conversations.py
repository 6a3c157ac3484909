"""Repair of damaged conversations at the lowest cost.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Blank and repeated turns are deleted; others are kept, given another
role or deleted, and missing turns are inserted without text.

The cheapest edits follow from a path through four states (nothing yet, after a system,
a user, an assistant turn). Hirschberg's divide and conquer finds it with memory for the
turns' codes only, one byte each: cost vectors from the front and from the back meet in the
middle, the best crossing splits the conversation, and both halves are solved alike.
The audit writes each edit as a letter: D(elete), I(nsert), K(eep), R(erole). Among equally
cheap repairs the one with the least audit in ASCII order is chosen.

Texts never pass through the search: Spark numbers the turns, finds their faults and joins
the edits back to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What edits cost; a turn that stays though it is cut off costs one more.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a kept turn leads to, by its role's first letter, from each state.
_KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after an inserted or renamed turn.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns to insert at the end, from each state.
_FINISH = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A turn's code: the place of its role's first letter here, plus 4 if it is cut off, or MUST_GO.
_INITIALS, MUST_GO = "sua", 8


def _moves(code: int) -> list[dict[int, tuple[int, str]]]:
    """For each state, the states that a turn can lead to, with the cost and the edits."""
    role, extra = ("sua "[code % 4], CUT_OFF * (code // 4)) if code != MUST_GO else (" ", inf)
    found: list[dict[int, tuple[int, str]]] = []
    for state in range(4):
        ways: dict[int, tuple[int, str]] = {}
        at, before = state, 0
        for inserted in range(3):
            options = [(at, DELETE, "D")]
            if code != MUST_GO:
                options.append((_NEXT[at], RENAME + extra, "R"))
                if at in _KEEP.get(role, {}):
                    options.append((_KEEP[role][at], extra, "K"))
            for to, cost, edit in options:
                ways[to] = min(ways.get(to, (inf, "")), (before + cost, "I" * inserted + edit))
            at, before = _NEXT[at], before + INSERT
        found.append(ways)
    return found


_MOVES = [_moves(code) for code in range(MUST_GO + 1)]


def _forward(codes: bytes, start: int, low: int, high: int) -> tuple[list[float], list[int]]:
    """The least cost of reaching each state after some turns, and the order of the audits that do.

    Every audit up to a turn ends with that turn's own edit, so none is the beginning of
    another, and comparing them needs only their order so far and the latest edits.
    """
    cost, rank = [inf] * 4, [0] * 4
    cost[start] = 0
    for code in codes[low:high]:
        best: list[tuple] = [(inf, 0, "")] * 4
        for state, ways in enumerate(_MOVES[code]):
            if cost[state] < inf:
                for to, (more, edits) in ways.items():
                    best[to] = min(best[to], (cost[state] + more, rank[state], edits))
        order = sorted({x[1:] for x in best})
        cost, rank = [x[0] for x in best], [order.index(x[1:]) for x in best]
    return cost, rank


def _backward(codes: bytes, end: int, low: int, high: int) -> list[float]:
    """The least cost from each state before some turns to ``end`` after them."""
    cost = [inf] * 4
    cost[end] = 0
    for code in reversed(codes[low:high]):
        cost = [min((more + cost[to] for to, (more, _) in ways.items()), default=inf) for ways in _MOVES[code]]
    return cost


def _solve(codes: bytes, start: int, end: int, low: int, high: int) -> str:
    if high - low == 1:
        return _MOVES[codes[low]][start][end][1]
    middle = (low + high) // 2
    there, rank = _forward(codes, start, low, middle)
    back = _backward(codes, end, middle, high)
    _, _, crossing = min((there[x] + back[x], rank[x], x) for x in range(4))
    return _solve(codes, start, crossing, low, middle) + _solve(codes, crossing, end, middle, high)


def cheapest_edits(codes: bytes) -> str:
    """The audit of the cheapest repair of a conversation with these turn codes."""
    if len(codes) <= 16:
        return _cheapest_of_few(codes)
    cost, rank = _forward(codes, START, 0, len(codes))
    _, _, end = min((cost[x] + INSERT * _FINISH[x], rank[x], x) for x in range(4))
    return _solve(codes, START, end, 0, len(codes)) + "I" * _FINISH[end]


@lru_cache(1 << 16)
def _cheapest_of_few(codes: bytes) -> str:
    if not codes:
        return ""
    cost, rank = _forward(codes, START, 0, len(codes))
    _, _, end = min((cost[x] + INSERT * _FINISH[x], rank[x], x) for x in range(4))
    return _solve(codes, START, end, 0, len(codes)) + "I" * _FINISH[end]


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every conversation; its turns come in order, one after the other."""

    names, kinds, found = ["id", "step", "position", "edit", "new_role"], [pa.int64(), pa.int64(), pa.string(), pa.string()], []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            kinds[:-4] = [batch.column("id").type]
            yield from zip(batch.column("id").to_pylist(), batch.column("code").to_pylist(), strict=True)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    for conversation, turns in groupby(rows(), lambda x: x[0]):
        codes = bytes(x[1] for x in turns)
        state, position = START, 0
        for step, edit in enumerate(cheapest_edits(codes)):
            role = None
            position += edit != "I"
            if edit == "K":
                state = _KEEP["sua "[codes[position - 1] % 4]][state]
            elif edit != "D":
                state = _NEXT[state]
                role = _ROLES[state]
            found.append((conversation, step, None if edit == "I" else position, edit, role))
            if len(found) >= 1 << 16:
                yield batch_of(found)
                found = []
    if found:
        yield batch_of(found)


def number_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation in order, with the first fault of each.

    Adds ``position`` (from 1), ``fault`` (``blank``: no character but ASCII white space;
    ``duplicate``: an earlier turn has the same role and text; ``truncated``: the last
    character is not one of ``.!?``; else NULL) and ``out_of_turn`` (its role can't follow
    the one before). Turns are ordered by their number, those without one first, then by role and text.
    """
    turns = rows.select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(order), initial)
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    numbered = turns.select(
        "*", F.row_number().over(order).cast("bigint").alias("position"), (~pair.isin("su", "ua", "au")).alias("out_of_turn"),
        last.alias("last"), F.sha2("text", 256).alias("digest"),
    )
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("position")) > 1
    fault = F.when(F.col("last") == "", "blank").when(earlier, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return numbered.select("id", "position", "turn", "role", "text", fault.alias("fault"), F.coalesce("out_of_turn", F.lit(False)).alias("out_of_turn"))


def repair_turns(numbered: DataFrame) -> DataFrame:
    """The edits of every conversation in order, with the turns they leave.

    Takes what ``number_turns`` returns, best from a written table as it is read twice.
    Each edit has a ``step`` (from 0), its letter (``edit``), what it costs, and the turn
    after it: ``role`` and ``text`` (NULL for a deleted one, empty text for an inserted one).
    """
    initial = F.instr(F.lit(_INITIALS), F.left("role", F.lit(1)))
    role = F.when((initial == 0) | (F.col("role") == ""), 3).otherwise(initial - 1)
    code = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", role + 4).otherwise(role)
    codes = numbered.select("id", "position", code.alias("code")).repartition("id").sortWithinPartitions("id", "position")
    kind = numbered.schema["id"].dataType.simpleString()
    edits = codes.mapInArrow(_edits, f"id {kind}, step bigint, position bigint, edit string, new_role string")
    turns = numbered.select(F.col("id").alias("of"), F.col("position").alias("at"), "role", "text", "fault")
    joined = edits.join(turns, F.col("id").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")), "left")
    stays = F.col("edit") != "D"
    cost = F.when(~stays, DELETE).when(F.col("edit") == "I", INSERT).otherwise(
        F.when(F.col("edit") == "R", RENAME).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)
    )
    return joined.select(
        "id", "step", "edit", cost.cast("bigint").alias("cost"),
        F.when(stays, F.coalesce("new_role", "role")).alias("role"), F.when(stays, F.coalesce("text", F.lit(""))).alias("text"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The audit and the digest of each repaired conversation, read turn by turn."""

    kinds = [pa.int64(), pa.string(), pa.string()]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            kinds[:-3] = [batch.column("id").type]
            yield from zip(*(batch.column(x).to_pylist() for x in ("id", "edit", "cost", "role", "text")), strict=True)

    for conversation, edits in groupby(rows(), lambda x: x[0]):
        digest, audit, total, first = hashlib.sha256(), [], 0, True
        for _, edit, cost, role, text in edits:
            audit.append(edit)
            total += cost
            if edit != "D":
                digest.update(f"{'' if first else '\n'}{role}:{text}".encode())
                first = False
        columns = [pa.array([x], k) for x, k in zip((conversation, total, "".join(audit), digest.hexdigest()), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "cost", "audit", "repaired_sha256"])


def _one(name: str) -> Column:
    return F.count_if(F.col("fault") == name).alias(name)


def repair_reports(numbered: DataFrame, repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers between the least and the greatest; ``illegal``
    counts turns whose role can't follow the one before. The digest is the SHA-256 of all
    ``role:text`` of the repaired conversation, joined by line feeds. An empty table gives an empty result.
    """
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    faults = numbered.groupBy(F.col("id").alias("of")).agg(_one("blank"), _one("duplicate"), _one("truncated"), F.count_if("out_of_turn").alias("illegal"))
    numbers = numbered.groupBy(F.col("id").alias("which")).agg(gaps)
    kind = numbered.schema["id"].dataType.simpleString()
    results = repaired.repartition("id").sortWithinPartitions("id", "step").mapInArrow(_digests, f"id {kind}, cost bigint, audit string, repaired_sha256 string")
    joined = results.join(faults, F.col("id").eqNullSafe(F.col("of"))).join(numbers, F.col("id").eqNullSafe(F.col("which")))
    return joined.select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
