"""Physical plans: no Python UDFs or Cartesian products, pruned scans, one shuffle of the log lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shipnotes.operators.render import GridColumn, grid_lines
from shipnotes.plans import history as H
from shipnotes.plans import label_audit as LA
from shipnotes.plans import release_report as RR
from shipnotes.plans.context import Workspace
from shipnotes.sources.commit_log import parse_commit_logs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        RR.merged_fixes,
        RR.release_report,
        RR.release_counts,
        LA.label_audit,
        LA.plan_label_actions,
        LA.apply_label_actions,
        H.release_report_backfill,
        H.reverted_pr_details,
        H.label_vocabulary_drift,
        H.pr_export_quality,
    ],
)
def test_no_python_udf_or_cartesian_product(spark, data_dir, fn):
    text = plan_text(fn(spark, os.path.join(data_dir, "sf0.001")))
    for op in BANNED:
        assert op not in text, op


def test_release_notes_never_read_descriptions(spark, data_dir):
    ws = Workspace(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(ws.planned_prs)
    scans = [line for line in text.split("\n") if "pr_issues" in line and "ReadSchema" in line]
    assert scans, text
    assert all("body" not in line.split("ReadSchema")[1] for line in scans)


def test_open_pr_jobs_read_neither_logs_nor_descriptions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for fn in (LA.labels_old, LA.wip_actions, LA.age_actions):
        text = plan_text(fn(spark, root))
        assert "log_lines" not in text and "body:string" not in text, fn.__name__


def test_descriptions_are_picked_before_they_are_shuffled(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(Workspace(spark, os.path.join(data_dir, "sf0.001")).population)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scan = text.index("body:string")
    assert text.rindex("BroadcastHashJoin [repo", 0, scan) > text.rindex("Exchange hashpartitioning(repo", 0, scan), text


def test_document_widths_go_to_the_rows(spark):
    rows = spark.range(9).selectExpr("string(id % 2) repo", "id number", "cast(id AS int) position")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, many = (plan_text(grid_lines(rows, ["repo"], F.lit(0), [GridColumn("PR", "number")], n_groups=n)) for n in (1, 10**9))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in few and "SortMergeJoin" not in few
    assert "SortMergeJoin" in many


def test_log_lines_are_shuffled_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(parse_commit_logs(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    full = [
        line
        for line in text.split("\n")
        if "Exchange hashpartitioning(repo" in line and "block" in line and "ReusedExchange" not in line
    ]
    # one exchange of the lines themselves, one of the per-block partial maxima
    assert len(full) == 2, full
