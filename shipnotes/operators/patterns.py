"""Labels that usually come together, and pull requests that lack one of them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _matches(prs: DataFrame, rules: DataFrame) -> DataFrame:
    """Each PR with the ``rules`` whose ``given`` labels it all has; ``has`` tells whether it has the ``expected`` one too.

    They meet under one of the given labels, so no PR is held against all rules.
    """
    labelled = prs.select("repo", "number", "labels", F.explode("labels").alias("label"))
    found = labelled.join(rules.withColumn("label", F.get("given", 0)), "label")
    found = found.filter(F.size(F.array_except("given", "labels")) == 0)
    return found.withColumn("has", F.array_contains("labels", F.col("expected")))


def label_rules(prs: DataFrame, least_share: float, least_confidence: float) -> DataFrame:
    """Rules ``given`` labels → ``expected`` label, learnt from four fifths of the PRs and scored on the rest.

    ``share`` is the share of learning PRs with all labels of a rule, at least ``least_share``;
    ``confidence`` the share with the expected label among those with the given ones, at least
    ``least_confidence``. PRs whose number five divides are held out: of ``n_held_out`` with
    the given labels, ``held_out_confidence`` have the expected one.
    """
    held_out = F.col("number") % 5 == 0
    learner = FPGrowth(itemsCol="labels", minSupport=least_share, minConfidence=least_confidence)
    rules = learner.fit(prs.filter(~held_out).select("labels")).associationRules
    rules = rules.select(
        F.array_sort("antecedent").alias("given"), F.get("consequent", 0).alias("expected"), F.col("support").alias("share"), "confidence"
    )
    scored = _matches(prs.filter(held_out), rules).groupBy("given", "expected")
    scored = scored.agg(F.count(F.lit(1)).alias("n_held_out"), F.avg(F.col("has").cast("int")).alias("held_out_confidence"))
    found = rules.join(scored, ["given", "expected"], "left")
    return found.withColumn("n_held_out", F.coalesce("n_held_out", F.lit(0).cast("bigint")))


def label_gaps(prs: DataFrame, rules: DataFrame) -> DataFrame:
    """The labels that PRs lack although they have those they usually come with, by the most confident rule."""
    best = F.max(F.struct("confidence", "given")).alias("best")
    found = _matches(prs, rules).filter(~F.col("has")).groupBy("repo", "number", "expected").agg(best)
    return found.select("repo", "number", F.col("expected").alias("label"), "best.given", "best.confidence")
