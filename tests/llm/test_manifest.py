"""Manifests and their proofs against plain Merkle trees."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shipnotes.llm import manifest

COLUMNS = "id long, part string, text string, proof string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def place(value):
    return value is not None, value if value is not None else 0


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 8, "B": 9, "a": 1, "é": 65}, {"": 600, "b": 2}])
def test_every_proof_leads_to_the_root(spark, sizes, levels):
    rows = [(i, part, "é" * (i % 3) or None, "x") for part, n in sizes.items() for i in range(n)]
    rows += [(None, part, "no id", "x") for part in sizes]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    whole = manifest.build(docs, "part", ["id"], manifest.leaf_digest("id", "part", "text"), levels)
    rows.sort(key=lambda r: ((r[1] is not None, (r[1] or "").encode()), place(r[0])))
    subroots = {part: plain_top([plain_leaf(r) for r in found]) for part, found in groupby(rows, lambda r: r[1])}
    assert whole.root == plain_top(list(subroots.values()))
    proofs = whole.proofs().withColumn("root", manifest.folded(F.col("leaf"), F.col("proof")))
    got = proofs.withColumn("beside", manifest.siblings(F.col("proof"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["leaf"] == plain_leaf(r["row"]) and r["subroot"] == subroots[r["row"]["part"]]
        assert r["root"] == whole.root and r["row"]["proof"] == "x"
        assert r["beside"] == "".join(r["proof"]).replace("*", "") and r["leaf"] not in r["beside"]


def test_only_some_levels_are_stored(spark):
    docs = spark.range(5000).selectExpr("id", "'a' part", "'x' text")
    whole = manifest.build(docs, "part", ["id"], manifest.leaf_digest("id"))
    assert [x.count() for x in whole.trees] == [5000, 10, 1]


def test_changed_repeated_and_missing_rows(spark):
    rows = [(1, "a", "x", ""), (1, "a", "x", ""), (1, "a", "y", "")]
    docs = spark.createDataFrame(rows, COLUMNS)

    def root(df):
        return manifest.build(df, "part", ["id"], manifest.leaf_digest("id", "part", "text")).root

    assert root(docs) == root(docs.orderBy(F.desc("text"))) != root(docs.distinct())
    assert root(docs) != root(docs.withColumn("text", F.upper("text")))
    empty = manifest.build(docs.limit(0), "part", ["id"], manifest.leaf_digest("id"))
    assert empty.root is None and empty.proofs().count() == 0
