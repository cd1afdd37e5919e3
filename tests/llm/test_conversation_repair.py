"""Conversation repair against the best of all edit sequences; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from perinatal.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"
SPACE = " \t\n\v\f\r"


def by_trying_all(rows):
    """(cost, audit, repaired turns) of the cheapest edits, found by plain recursion."""
    faults, seen = [], set()
    for _, role, text in rows:
        last = (text or "").rstrip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(k, said, inserted):
        options = []
        if k == len(rows):
            options += [(0, "", ())] if re.fullmatch("(s?(ua)+)?", said) else []
        legal = lambda role: re.fullmatch("s?(ua)*u?", said + role)
        shorten = lambda s: s if len(s) < 6 else s[:-2]  # only how the roles begin and end matters
        add = lambda cost, edit, turn, rest: options.append((cost + rest[0], edit + rest[1], (turn, *rest[2]) if turn else rest[2]))
        if inserted < 2:
            for role in ("user", "assistant"):
                if legal(role[0]):
                    add(3, "I", (role, ""), best(k, shorten(said + role[0]), inserted + 1))
        if k < len(rows):
            _, role, text = rows[k]
            add(4, "D", None, best(k + 1, said, 0))
            if faults[k] not in ("blank", "duplicate"):
                extra = 3 if faults[k] else 0
                if role and role[0] in "sua" and legal(role[0]):
                    add(extra, "K", (role, text), best(k + 1, shorten(said + role[0]), 0))
                for new in ("user", "assistant"):
                    if legal(new[0]):
                        add(3 + extra, "R", (new, text), best(k + 1, shorten(said + new[0]), 0))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0), faults


@pytest.mark.parametrize("block", [1, 3, 64])
def test_edits_are_the_cheapest_and_first(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK", block)
    dice, rows = random.Random(block), []
    for conv in range(300):
        for turn in range(dice.randint(1, 9)):
            role = dice.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = dice.choice([f"t{turn}.", f"t{turn}!\n", "same.", "cut off", " \t", "", None, "é?"])
            rows.append((conv, dice.choice([None, turn, turn, turn, 2 * turn]), role, text, "x", "y"))
    got = {r.conv_id: r for r in cr.report(cr.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()}
    assert len(got) == 300
    for conv, r in got.items():
        turns = sorted(((t, role or "", text or "") for c, t, role, text, *_ in rows if c == conv), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
        (cost, audit, repaired), faults = by_trying_all(turns)
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, *_ in turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [role[:1] for _, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_long_conversations_empty_tables_and_missing_ids(spark):
    rows = [(1, t, "user", f"Question {t}.", "", "") for t in range(2001)] + [(None, 0, "user", "Lost.", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    (r,) = cr.report(cr.repair(turns)).collect()
    # every second question becomes an answer, and the last one goes unanswered no more
    assert r.cost == 3 * 1000 + 3 and len(r.audit) == 2002 and r.illegal == 2000
    assert cr.repair(turns.limit(0)).count() == cr.report(cr.repair(turns.limit(0))).count() == 0
