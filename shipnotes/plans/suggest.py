"""Suggest type labels for audited PRs that carry neither a type label nor a ticked box.

Examples are snapshot PRs with exactly one type label. Those whose number is
divisible by five are held out and never trained on; the job scores them
too, so the holdout accuracy can be reported next to the suggestions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.operators import type_model as M
from shipnotes.plans.context import Workspace

HOLDOUT_DIVISOR = 5
OUTPUT_COLUMNS = ["repo", "number", "holdout", "true_label", "suggested_label", "score"]


def type_label_suggester(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for holdout examples (with the true label) and for 'missing' audited PRs."""
    ws = Workspace(spark, root)
    prs = ws.snapshot.select("repo", "number", "title", "body", "labels")
    examples = M.examples_from(prs, ws.rules).withColumn(
        "holdout", (F.col("number") % HOLDOUT_DIVISOR) == 0
    )
    model = M.train(examples.filter(~F.col("holdout")), ws.rules)
    held = examples.filter("holdout").select("repo", "number", "title", "body", "holdout", "true_label")
    missing = ws.verdicts.filter(F.col("verdict") == "missing").select("repo", "number")
    targets = prs.join(missing, ["repo", "number"], "inner").select(
        "repo", "number", "title", "body", F.lit(False).alias("holdout"), F.lit(None).cast("string").alias("true_label")
    )
    return M.suggest(model, held.unionByName(targets), ws.rules).select(*OUTPUT_COLUMNS)


def holdout_accuracy(spark: SparkSession, root: str) -> float | None:
    """Share of held-out examples whose suggested label is their true label."""
    return M.accuracy(type_label_suggester(spark, root))
