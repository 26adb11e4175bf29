"""Type suggestions: holdout accuracy, the rows produced, and scores in range."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shipnotes.operators.type_model import accuracy, suggest, train
from shipnotes.plans.context import Workspace
from shipnotes.plans.suggest import type_label_suggester
from shipnotes.rules import load_rules


def test_holdout_accuracy_and_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = type_label_suggester(spark, root).persist()
    acc = accuracy(rows)
    assert acc is not None and acc >= 0.55, acc
    ws = Workspace(spark, root)
    labels = set(ws.rules.type_labels)
    assert {r.suggested_label for r in rows.collect()} <= labels
    assert rows.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    # holdout rows are examples with number divisible by five; the others are 'missing' audit PRs
    assert rows.filter(F.col("holdout") & ((F.col("number") % 5) != 0)).count() == 0
    missing = ws.verdicts.filter(F.col("verdict") == "missing").select("repo", "number")
    assert rows.filter(~F.col("holdout")).select("repo", "number").exceptAll(missing).count() == 0
    assert missing.exceptAll(rows.filter(~F.col("holdout")).select("repo", "number")).count() == 0
    assert rows.filter(~F.col("holdout") & F.col("true_label").isNotNull()).count() == 0


def test_the_model_is_as_large_as_the_words_that_differ(spark, data_dir):
    # Made-up PRs: all share one word, and one more tells their type.
    rules = load_rules(spark, os.path.join(data_dir, "sf0.001"))
    labels = [r.label for r in rules.types]
    rows = [(f"change w{i % len(labels)}", None, labels[i % len(labels)]) for i in range(60)]
    examples = spark.createDataFrame(rows, "title string, body string, true_label string").repartition(40)
    model = train(examples, rules)
    assert model.stages[-1].numFeatures == 2 * len(labels)  # each as a word and as a title word
    assert suggest(model, examples, rules).filter("suggested_label = true_label").count() == 60
