"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from lotline.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, fault string, id int"


def best_by_search(turns: list) -> tuple:
    """The least (cost, audit, roles) over all sequences of edits; turns are (role letter, must go, cut off)."""

    @cache
    def after(k: int, roles: str, inserted: int) -> tuple:
        # what counts of the roles so far: their last letter, or that there is none
        found = [(0, "", ())] if k == len(turns) and roles in ("", "a") else []

        def add(cost: int, edit: str, role: str, k: int, inserted: int) -> None:
            legal = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
            if role and role not in legal:
                return
            rest = after(k, role or roles, inserted)
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((role,) if role else ()) + rest[2]))

        if inserted < 3:
            for role in "ua":
                add(2, "I", role, k, inserted + 1)
        if k < len(turns):
            initial, must_go, cut_off = turns[k]
            add(3, "D", "", k + 1, 0)
            if not must_go:
                add(cut_off, "K", initial or "?", k + 1, 0)
                for role in "ua":
                    add(2 + cut_off, "R", role, k + 1, 0)
        return min(found) if found else None

    return after(0, "", 0)


def test_cheapest_edits_match_a_full_search():
    pick = random.Random(5)
    for n in [*range(0, 7)] * 40 + [18, 25, 40] * 12:
        turns = [(pick.choice("suuaaax"), pick.random() < 0.15, pick.random() < 0.3) for _ in range(n)]
        codes = bytes(conversations.MUST_GO if go else "suax".index(role) + 4 * cut for role, go, cut in turns)
        assert conversations.cheapest_edits(codes) == best_by_search(turns)[1], turns


def expected(turns: list) -> dict:
    """The report on one conversation, worked out turn by turn; turns are (turn, role, text)."""
    turns = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))
    seen, faults, inner = set(), [], []
    for _, role, text in turns:
        role, text = role or "", text or ""
        solid = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        inner.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit, roles = best_by_search(inner)
    left, rows = [], iter(turns)
    role = iter(roles)
    for edit in audit:
        turn = next(rows) if edit != "I" else None
        if edit != "D":
            new = next(role)
            name = turn[1] if edit == "K" else {"u": "user", "a": "assistant"}[new]
            left.append(f"{name}:{(turn[2] or '') if turn else ''}")
    pairs = [a[0] + b[0] for a, b in zip(inner, inner[1:], strict=False)]
    numbers = {x[0] for x in turns if x[0] is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{x: faults.count(x) for x in ("blank", "duplicate", "truncated")},
        "illegal": sum(x not in ("su", "ua", "au") for x in pairs),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(left).encode()).hexdigest(),
    }


def test_reports_match_a_turn_by_turn_reading(spark):
    pick = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "because", "", None, " \t\n", "日本語。", "Fine. \x0b", "so\x1c", "a" * 50_000]
    made = {c: [(pick.choice([None, *range(9)]), pick.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]), pick.choice(texts)) for _ in range(pick.randrange(1, 9))] for c in range(80)}
    made[80] = [(t, ("user", "assistant")[t % 2], f"Turn {t}." if t % 7 else "cut") for t in range(90) if t % 11]
    made[None] = [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    rows = [(c, *turn, "x", "y", 1) for c, turns in made.items() for turn in turns]
    numbered = conversations.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)).cache()
    found = conversations.repair_reports(numbered, conversations.repair_turns(numbered)).collect()
    assert len(found) == len(made)
    for row in found:
        assert row.asDict() == {"id": row.id, **expected(made[row.id])}


def test_repaired_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Answer."), (1, 2, "user", "More?")]
    numbered = conversations.number_turns(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA))
    turns = conversations.repair_turns(numbered).orderBy("step").collect()
    assert [(x.edit, x.role, x.text) for x in turns] == [("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Answer."), ("I", "assistant", ""), ("K", "user", "More?"), ("I", "assistant", "")] or sum(x.cost for x in turns) <= 6
    none = conversations.number_turns(spark.createDataFrame([], SCHEMA))
    assert conversations.repair_reports(none, conversations.repair_turns(none)).count() == 0
    assert numbered.where(F.col("fault").isNotNull()).count() == 0
