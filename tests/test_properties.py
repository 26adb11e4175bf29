"""Laws the release and audit tables obey on the sample data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from shipnotes.operators.audit import apply_label_actions, with_evidence, with_verdicts
from shipnotes.plans.context import Workspace
from shipnotes.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, os.path.join(data_dir, "sf0.01"))


def keys(df):
    return {(r.repo, r.number) for r in df.select("repo", "number").collect()}


def test_reverted_and_surviving_split_the_merged(ws):
    merged, rev, surv = keys(ws.merged), keys(ws.reverted_prs), keys(ws.surviving)
    assert rev | surv == merged and not rev & surv


def test_each_surviving_pr_is_categorised_or_uncategorised(ws):
    cats = keys(ws.section("merged_features")) | keys(ws.section("merged_fixes"))
    unknown = keys(ws.section("dontknow"))
    assert cats | unknown == keys(ws.surviving) and not cats & unknown


def test_positions_are_dense_per_repo(ws):
    for s in ("wip_features", "merged_features", "merged_fixes", "dontknow", "old_prs"):
        bad = ws.section(s).groupBy("repo").agg(
            F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
            F.count_distinct("position").alias("d"),
        ).filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
        assert bad.count() == 0, s


def test_applying_the_change_set_is_idempotent_and_converges(ws):
    once = apply_label_actions(ws.snapshot, ws.label_actions)
    twice = apply_label_actions(once, ws.label_actions)
    assert sorted(spark_rows(once.select("repo", "number", "labels")), key=repr) == sorted(
        spark_rows(twice.select("repo", "number", "labels")), key=repr
    )
    before = {r.verdict: r["count"] for r in ws.verdicts.groupBy("verdict").count().collect()}
    pop = ws.population.drop("labels").join(once.select("repo", "number", "labels"), ["repo", "number"])
    after = {r.verdict: r["count"] for r in with_verdicts(with_evidence(pop, ws.rules)).groupBy("verdict").count().collect()}
    assert after.get("add_label", 0) == 0
    assert after.get("matched", 0) == before.get("matched", 0) + before.get("add_label", 0)


def test_label_actions_round_trip(spark, ws, scratch_dir):
    path = os.path.join(scratch_dir, "actions")
    ws.label_actions.write.parquet(path)
    assert sorted(spark_rows(spark.read.parquet(path)), key=repr) == sorted(spark_rows(ws.label_actions), key=repr)


def test_other_repositories_do_not_change_a_repository(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    full = Workspace(spark, root)
    repos = sorted(r.repo for r in full.plans.collect())
    keep = repos[: len(repos) // 2]
    folder = os.path.join(scratch_dir, "subset")
    for name in SCHEMAS:
        df = read_table(spark, root, name)
        if "repo" in df.columns:
            df = df.filter(F.col("repo").isin(keep))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    part = Workspace(spark, folder)
    for a, b in ((full.report(), part.report()), (full.label_actions, part.label_actions)):
        a = a.filter(F.col("repo").isin(keep))
        assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_snapshot_and_commits_writers(spark, data_dir, scratch_dir):
    from shipnotes.sources.commit_log import parse_commit_logs, write_commits
    from shipnotes.sources.pr_exports import detail_state, ingest_pr_exports, invalid_reason, write_snapshot

    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch_dir, "snap")
    write_snapshot(spark, root, out)
    snap = spark.read.parquet(f"{out}/snapshot")
    assert sorted(spark_rows(snap), key=repr) == sorted(spark_rows(ingest_pr_exports(spark, root)), key=repr)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    latest = detail_state(read_table(spark, root, "pr_details"))
    assert quarantined.filter(F.col("reason") != "null_key").count() == latest.filter(invalid_reason().isNotNull()).count()
    assert keys(snap).isdisjoint(keys(quarantined.filter(F.col("reason") != "null_key")))
    commits_out = os.path.join(scratch_dir, "commits")
    write_commits(spark, root, commits_out)
    assert spark.read.parquet(commits_out).count() == parse_commit_logs(spark, root).count()


def test_unrequested_categories_release_their_prs(ws):
    from shipnotes.operators.release import validate_sections

    requested = validate_sections(["wip_features", "merged_features", "dontknow"])
    report = ws.report(requested)
    assert {r.section for r in report.select("section").distinct().collect()} <= set(requested)
    dontknow = keys(report.filter(F.col("section") == "dontknow"))
    features = keys(report.filter(F.col("section") == "merged_features"))
    assert dontknow == keys(ws.surviving) - features
    assert keys(ws.section("merged_fixes")) - features <= dontknow


@pytest.mark.parametrize("bad", [[], ["merged_fixes", "changelog"]])
def test_section_names_are_validated(bad):
    from shipnotes.operators.release import validate_sections

    with pytest.raises(ValueError):
        validate_sections(bad)
