"""Repairs of conversations against a search of all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from shipnotes.llm.conversations import Costs, repair, summaries

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(rows, costs):
    """The least (cost, letters, messages) of all ways whose roles are right, at most four inserts in a row."""

    @cache
    def ways(i, roles, inserted):
        found = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []

        def add(price, letter, role, rest):
            if rest:
                found.append((price + rest[0], letter + rest[1], (role,) * (role is not None) + rest[2]))

        if not re.fullmatch("s?(ua)*u?", roles):
            return None
        short = re.sub("^s?(ua)+(?=ua$|u$)", "", roles)
        for role, text in (("user", ""), ("assistant", "")) if inserted < 4 else ():
            add(costs.insert, "I", (role, text), ways(i, short + role[0], inserted + 1))
        if i < len(rows):
            role, text, fault = rows[i]
            add(costs.delete, "D", None, ways(i + 1, short, 0))
            if fault not in ("blank", "duplicate"):
                more = costs.truncated if fault else 0
                add(more, "K", (role, text), ways(i + 1, short + ((role or "")[:1] or "-"), 0))
                for new in ("user", "assistant"):
                    add(costs.role + more, "R", (new, text), ways(i + 1, short + new[0], 0))
        return min(found) if found else None

    return ways(0, "", 0)


def faults(rows):
    seen = set()
    for role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        yield role, text, fault


@pytest.mark.parametrize("costs", [Costs(), Costs(role=3, delete=4, insert=1, truncated=2), Costs(2, 2, 2, 0)])
def test_repairs_are_the_cheapest(spark, costs):
    # Made-up conversations.
    rng = random.Random(7)
    roles, texts = ["user"] * 3 + ["assistant"] * 3 + ["system", "tool", None], ["Yes.", "No!", "So ", "é?\n", " \t", "", None, "and"]
    convs = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 8))] for i in range(300)}
    convs[None] = [("user", "Hi."), ("assistant", "Hello.")]
    rows = [(c, t, *m) for c, found in convs.items() for t, m in enumerate(found)]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in summaries(spark.createDataFrame(rows, COLUMNS), costs).collect()}
    assert got.keys() == convs.keys()
    for c, found in convs.items():
        marked = list(faults(found))
        cost, audit, kept = cheapest(tuple(marked), costs)
        r = got[c]
        assert (r["cost"], r["audit"]) == (cost, audit), found
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == 0


def test_a_long_conversation_and_odd_turns(spark):
    # Made-up conversations: one far longer than the letters that a weight holds.
    rows = [(1, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(3001)]
    rows += [(2, None, "user", "No turn."), (2, 4, "assistant", "Late."), (2, 4, "assistant", "Late."), (2, 9, "user", "Cut")]
    df = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'x' AS fault", "1 AS edit")
    got = {r["conv_id"]: r for r in summaries(df).collect()}
    assert got[1]["audit"] == "D" + "K" * 3000 and got[1]["cost"] == 2
    assert (got[2]["audit"], got[2]["gaps"], got[2]["illegal"]) == ("KKDD", 4, 1)
    edits = repair(df.filter("conv_id = 2")).collect()
    assert [(r["edit"], r["role"], r["fault"]) for r in edits] == [
        ("K", "user", None), ("K", "assistant", None), ("D", None, "duplicate"), ("D", None, "truncated"),
    ]
    assert summaries(df.limit(0)).count() == 0
