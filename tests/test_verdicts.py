"""The six-way verdict over every combination of ticked and labelled types."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from golden import CATEGORY_RULES, SEVERITY_RANKS, TYPE_RULES
from shipnotes.operators.audit import type_evidence, with_evidence, with_verdicts
from shipnotes.rules import CategoryRule, Rules, TypeRule

RULES = Rules(
    tuple(TypeRule(*r) for r in TYPE_RULES),
    tuple(CategoryRule(*r) for r in CATEGORY_RULES),
    tuple(SEVERITY_RANKS),
)


def all_combinations(spark):
    rows = []
    for n, (ticks, labels) in enumerate(product(product([0, 1], repeat=6), repeat=2)):
        body = "\n".join(
            f"- [{'x' if t else ' '}] {text} (details)" for t, (_, _, text) in zip(ticks, TYPE_RULES)
        )
        names = sorted(label for on, (_, label, _) in zip(labels, TYPE_RULES) if on)
        rows.append(("org/app", n, body, names))
    return spark.createDataFrame(rows, "repo string, number bigint, body string, labels array<string>")


def test_verdict_totals(spark):
    v = with_verdicts(with_evidence(all_combinations(spark), RULES))
    totals = {r.verdict: r["count"] for r in v.groupBy("verdict").count().collect()}
    assert totals == {
        "matched": 1458,
        "too_many": 2595,
        "conflict": 30,
        "label_only": 6,
        "add_label": 6,
        "missing": 1,
    }
    assert v.filter((F.col("verdict") == "add_label") & F.col("ticked_label").isNull()).count() == 0
    assert v.filter((F.col("verdict") != "add_label") & F.col("ticked_label").isNotNull()).count() == 0


def test_evidence_rows_agree_with_counts(spark):
    ev = with_evidence(all_combinations(spark), RULES)
    rows = type_evidence(ev, RULES)
    assert rows.count() == 4096 * 6
    again = rows.groupBy("repo", "number").agg(
        F.count_if("ticked").alias("t"), F.count_if("labelled").alias("l"), F.count_if(F.col("ticked") & F.col("labelled")).alias("b")
    )
    diff = again.join(ev, ["repo", "number"]).filter(
        (F.col("t") != F.col("n_ticked")) | (F.col("l") != F.col("n_labelled")) | (F.col("b") != F.col("n_both"))
    )
    assert diff.count() == 0


def test_checkbox_forms(spark):
    # Made-up descriptions that probe the checkbox pattern.
    bodies = {
        "- [x] Bug fix (a)": True,
        "- [X] bug FIX a": True,
        "- [ x ] Bug fix (a)": True,
        "<!-- - [x] Bug fix (a) -->": True,
        "- [x] Bug fix": False,
        "* [x] Bug fix (a)": False,
        "- [  x] Bug fix (a)": False,
        "-  [x] Bug fix (a)": False,
        "": False,
    }
    rows = [("r", i, b, []) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "repo string, number bigint, body string, labels array<string>")
    got = {r.number: "type:bug" in r.ticked for r in with_evidence(df, RULES).collect()}
    assert got == {i: want for i, want in enumerate(bodies.values())}
