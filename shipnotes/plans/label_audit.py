"""Label-audit jobs: population, evidence, verdicts, the four audit tables and the change set.

:func:`write_label_audit` runs the audit and writes the four tables, the
per-repo totals and the label change set. Labels are never changed in place;
:func:`apply_label_actions` produces a new snapshot with the changes applied.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.operators import audit as A
from shipnotes.plans.context import Workspace


def audit_population(spark: SparkSession, root: str) -> DataFrame:
    """Open PRs plus PRs merged since the previous release, reverted ones included."""
    return Workspace(spark, root).population.select("repo", "number", "title", "pr_type")


def ticked_types(spark: SparkSession, root: str) -> DataFrame:
    """Type labels whose checkbox is ticked in each audited PR's body, in rule order."""
    return Workspace(spark, root).evidence.select("repo", "number", "ticked")


def type_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Each audited PR crossed with the type rules: ticked, labelled."""
    ws = Workspace(spark, root)
    return A.type_evidence(ws.evidence, ws.rules)


def evidence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per audited PR: rules ticked, labelled, and both."""
    return Workspace(spark, root).evidence.select("repo", "number", "n_ticked", "n_labelled", "n_both")


def label_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The six-way verdict per audited PR."""
    return Workspace(spark, root).verdicts.select("repo", "number", "verdict", "ticked_label")


def labels_updated(spark: SparkSession, root: str) -> DataFrame:
    """WIP label corrections and type labels added from ticked checkboxes."""
    return Workspace(spark, root).labels_updated


def labels_mismatched(spark: SparkSession, root: str) -> DataFrame:
    """Audited PRs whose type label disagrees with the description or lacks a ticked box."""
    return Workspace(spark, root).labels_mismatched


def labels_missing(spark: SparkSession, root: str) -> DataFrame:
    """Audited PRs with neither a type label nor a ticked type box."""
    return Workspace(spark, root).labels_missing


def labels_old(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Open audited PRs older than one or two years, whatever their labels."""
    return Workspace(spark, root, as_of=as_of).labels_old


def audit_counts(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Matched, updated, mismatched, missing and old totals per planned repo."""
    return Workspace(spark, root, as_of=as_of).audit_counts()


def label_audit(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The four audit tables as one long table, ``audit_table`` naming the source."""
    ws = Workspace(spark, root, as_of=as_of)
    parts = [
        df.select("repo", F.lit(name).alias("audit_table"), "number", "title", "pr_type", "result")
        for name, df in ws.audit_tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wip_actions(spark: SparkSession, root: str) -> DataFrame:
    """WIP label changes on open PRs from their draft flag."""
    return Workspace(spark, root).wip_actions.select("repo", "number", "pr_type", "action", "label")


def age_actions(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Age label changes on open PRs older than one or two years."""
    return Workspace(spark, root, as_of=as_of).age_actions


def type_actions(spark: SparkSession, root: str) -> DataFrame:
    """Type labels to add where exactly one type is ticked and none is labelled."""
    return Workspace(spark, root).type_actions


def plan_label_actions(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The label change set: WIP, age and type corrections."""
    return Workspace(spark, root, as_of=as_of).label_actions


def apply_label_actions(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Snapshot labels after the planned changes."""
    return Workspace(spark, root, as_of=as_of).applied.select("repo", "number", "labels")


def audit_after_apply(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Verdict totals per repo recomputed on the labels after applying the change set."""
    ws = Workspace(spark, root, as_of=as_of)
    new_labels = ws.applied.select("repo", "number", F.col("labels").alias("_new"))
    pop = ws.population.join(new_labels, ["repo", "number"], "inner").withColumn("labels", F.col("_new"))
    v = A.with_verdicts(A.with_evidence(pop.drop("_new"), ws.rules))
    return v.groupBy("repo", "verdict").agg(F.count(F.lit(1)).alias("n"))


def write_label_audit(
    spark: SparkSession, root: str, out: str, as_of: datetime = config.DEFAULT_AS_OF
) -> dict[str, str]:
    """Write the four audit tables, ``audit_counts`` and ``label_actions`` under ``out``.

    The verdicts the tables share are materialised once by the workspace.
    """
    ws = Workspace(spark, root, as_of=as_of)
    paths = {}
    for name, df in ws.audit_tables().items():
        p = f"{out.rstrip('/')}/{name}"
        df.write.parquet(p)
        paths[name] = p
    p = f"{out.rstrip('/')}/audit_counts"
    ws.audit_counts().write.parquet(p)
    paths["audit_counts"] = p
    p = f"{out.rstrip('/')}/label_actions"
    ws.label_actions.write.parquet(p)
    paths["label_actions"] = p
    return paths


def write_applied_snapshot(
    spark: SparkSession, root: str, out: str, as_of: datetime = config.DEFAULT_AS_OF
) -> str:
    """Write the PR snapshot with the planned label changes applied to ``out``."""
    Workspace(spark, root, as_of=as_of).applied.write.parquet(out)
    return out


def write_label_actions(
    spark: SparkSession, root: str, out: str, as_of: datetime = config.DEFAULT_AS_OF
) -> str:
    """Write the planned label change set to ``out`` (one row per label to add or remove)."""
    Workspace(spark, root, as_of=as_of).label_actions.write.parquet(out)
    return out

