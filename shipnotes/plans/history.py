"""Revert history, release backfill and export-quality jobs.

These answer the questions around a release report: which commits were
reverted across all of history, what each past release would have listed,
how often merged work gets reverted, and which exports or commits are too
malformed to take part.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.config import materialize
from shipnotes.functions.dates import epoch_micros, ntz_epoch_micros
from shipnotes.functions.labels import has_label
from shipnotes.operators import quality as Q
from shipnotes.operators import release as R
from shipnotes.operators.backfill import merged_in_windows, release_windows, reverted_in_windows
from shipnotes.operators.baseline import release_tag_dates as tag_dates
from shipnotes.operators.reverts import revert_chains as resolve_chains
from shipnotes.operators.reverts import revert_commits as reverts_of
from shipnotes.operators.reverts import window_reverts
from shipnotes.plans.context import Workspace, open_planned

DAY_MICROS = 86_400_000_000


def revert_commits(spark: SparkSession, root: str) -> DataFrame:
    """Every revert commit of every logged branch, all dates, with the SHA it names."""
    return reverts_of(Workspace(spark, root).commits)


def release_tag_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every tag with the UTC author time of its commit, and whether any log of the repo holds it."""
    ws = Workspace(spark, root)
    return tag_dates(ws.tables.repo_tags, ws.commit_index)


def release_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Merged sections of the notes for every past release window between version tags."""
    ws = Workspace(spark, root)
    windows = materialize(release_windows(tag_dates(ws.tables.repo_tags, ws.commit_index), ws.plans))
    merged = merged_in_windows(ws.planned_prs, windows)
    group = ["repo", "release"]
    surviving = materialize(R.surviving_prs(merged, reverted_in_windows(ws.commit_index, windows), group))
    parts = {
        "merged_features": R.merged_features(surviving, ws.rules, group),
        "merged_fixes": R.merged_fixes(surviving, ws.rules, group),
        "dontknow": R.dontknow(surviving, ws.rules, None, group),
    }
    rows = [R.as_report_rows(df, name, ["release"]) for name, df in parts.items()]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.select("repo", "release", "section", "position", "number", "title", "type", "severity")


def reverted_pr_details(spark: SparkSession, root: str) -> DataFrame:
    """Each reverted PR of the window with the revert commit that undid it and how many days later."""
    ws = Workspace(spark, root)
    windows = R.per_repo(ws.cutoffs.filter("resolved").select("repo", "branch", "cutoff"), ws.n_plans)
    hits = window_reverts(ws.commit_index, windows).filter(F.col("reverted_sha").isNotNull())
    prs = ws.reverted_prs.select("repo", "number", "merged_at", "merge_commit_sha")
    joined = prs.join(
        hits.select(
            "repo",
            F.col("reverted_sha").alias("merge_commit_sha"),
            F.col("sha").alias("revert_sha"),
            F.col("title").alias("revert_title"),
            F.col("author_ts").alias("revert_author_ts"),
        ),
        ["repo", "merge_commit_sha"],
        "inner",
    )
    days = (ntz_epoch_micros("revert_author_ts") - epoch_micros("merged_at")) / F.lit(DAY_MICROS)
    return joined.select(
        "repo",
        "number",
        "merge_commit_sha",
        "revert_sha",
        "revert_title",
        "revert_author_ts",
        days.cast("double").alias("days_to_revert"),
    ).dropDuplicates(["repo", "number", "revert_sha"])


def revert_rate_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved repo: PRs merged in the window, how many were reverted, and the rate."""
    ws = Workspace(spark, root)
    flagged = ws.merged.select("repo", "number").join(
        ws.reverted_prs.select("repo", "number", F.lit(True).alias("_rev")), ["repo", "number"], "left"
    )
    counts = flagged.groupBy("repo").agg(
        F.count(F.lit(1)).alias("merged"), F.count_if(F.col("_rev").isNotNull()).alias("reverted")
    )
    repos = ws.cutoffs.filter("resolved").select("repo")
    out = repos.join(counts, "repo", "left").select(
        "repo",
        F.coalesce(F.col("merged"), F.lit(0)).cast("bigint").alias("merged"),
        F.coalesce(F.col("reverted"), F.lit(0)).cast("bigint").alias("reverted"),
    )
    return out.withColumn(
        "rate", F.when(F.col("merged") > 0, F.col("reverted") / F.col("merged")).cast("double")
    )


def severity_mix_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Merged, unreverted fixes per repo and severity, with how many carry an unknown severity."""
    ws = Workspace(spark, root)
    rows = R.fix_rows(ws.surviving, ws.rules)
    return rows.groupBy("repo", "severity").agg(
        F.min("severity_rank").alias("severity_rank"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("severity_invalid").alias("invalid"),
    )


def label_vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot labels that miss a rule label only by case or whitespace."""
    ws = Workspace(spark, root)
    return Q.label_vocabulary_drift(ws.snapshot, ws.rules).select("repo", "label", "canonical", "n_prs")


def commit_log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Parsed commits with no message, a bad date, or an unusable revert target."""
    return Q.commit_log_anomalies(Workspace(spark, root).commits)


def unmatched_merge_commits(spark: SparkSession, root: str) -> DataFrame:
    """PRs merged in the window whose merge commit is null or in no exported log of the repo."""
    ws = Workspace(spark, root)
    shas = ws.commit_index.select("repo", F.col("sha").alias("merge_commit_sha"), F.lit(True).alias("_in")).distinct()
    merged = ws.merged.select("repo", "number", "merge_commit_sha", "base_ref")
    joined = merged.join(shas, ["repo", "merge_commit_sha"], "left")
    reason = F.when(F.col("merge_commit_sha").isNull(), F.lit("no_sha")).when(
        F.col("_in").isNull(), F.lit("not_in_log")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("repo", "number", "merge_commit_sha", "base_ref", "reason")
    )


def open_pr_aging_report(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per planned repo: open, draft, wip, old and very old PRs and the oldest creation time."""
    ws = Workspace(spark, root, as_of=as_of)
    bucket, _ = R.age_bucket(ws.as_of)
    prs = open_planned(ws).withColumn("_bucket", bucket)
    agg = prs.groupBy("repo").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count_if("draft").alias("n_draft"),
        F.count_if(has_label("labels", config.WIP_LABEL)).alias("n_wip"),
        F.count_if(F.col("_bucket") == config.OLD_BUCKET).alias("n_old"),
        F.count_if(F.col("_bucket") == config.VERY_OLD_BUCKET).alias("n_very_old"),
        F.min("created_at").alias("oldest_created_at"),
    )
    counts = ["n_open", "n_draft", "n_wip", "n_old", "n_very_old"]
    return ws.plans.select("repo").distinct().join(agg, "repo", "left").select(
        "repo",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "oldest_created_at",
    )


def label_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Label additions and removals per PR, from its successive exported fetches."""
    return Q.label_change_log(Workspace(spark, root).tables.pr_details)


def pr_export_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per repo: repeated rows, PRs lacking an issue record, orphan issues, invalid latest fields."""
    t = Workspace(spark, root).tables
    return Q.pr_export_quality(t.pr_details, t.pr_issues)


def write_pr_export_quality(spark: SparkSession, root: str, snapshot_dir: str) -> str:
    """Write the export profile beside the PR snapshot, as ``<snapshot_dir>/export_quality``."""
    out = f"{snapshot_dir.rstrip('/')}/export_quality"
    pr_export_quality(spark, root).write.parquet(out)
    return out


def age_label_mismatch(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Open PRs whose age labels disagree with their age bucket."""
    ws = Workspace(spark, root, as_of=as_of)
    bucket, _ = R.age_bucket(ws.as_of)
    prs = open_planned(ws).select(
        "repo",
        "number",
        bucket.alias("bucket"),
        has_label("labels", config.AGE_1Y_LABEL).alias("has_1y"),
        has_label("labels", config.AGE_2Y_LABEL).alias("has_2y"),
    )
    expected_2y = F.coalesce(F.col("bucket") == config.VERY_OLD_BUCKET, F.lit(False))
    expected_1y = F.coalesce(F.col("bucket") == config.OLD_BUCKET, F.lit(False))
    return prs.filter((F.col("has_1y") != expected_1y) | (F.col("has_2y") != expected_2y))


def off_branch_merges(spark: SparkSession, root: str) -> DataFrame:
    """Listed PRs merged into another branch than the one scanned for reverts."""
    ws = Workspace(spark, root)
    plans = R.per_repo(ws.plans.select("repo", F.col("branch").alias("plan_branch")), ws.n_plans)
    return (
        ws.surviving.join(plans, "repo", "inner")
        .filter(F.col("base_ref") != F.col("plan_branch"))
        .select("repo", "number", "base_ref", "plan_branch")
    )


def revert_chains(spark: SparkSession, root: str) -> DataFrame:
    """Whether each reverted commit on a planned branch stays undone once reverts of reverts count."""
    ws = Workspace(spark, root)
    plans = R.per_repo(ws.plans.select("repo", "branch"), ws.n_plans)
    reverts = reverts_of(ws.commit_index).join(plans, ["repo", "branch"], "inner")
    return resolve_chains(reverts.select("repo", "sha", "reverted_sha"))


def approx_open_pr_age_quantiles(
    spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Per planned repo with open PRs: exact count and approximate median and 90th-percentile age in days."""
    ws = Workspace(spark, root, as_of=as_of)
    as_of_us = int(ws.as_of.timestamp() * 1_000_000)
    age = (F.lit(as_of_us) - epoch_micros("created_at")) / F.lit(DAY_MICROS)
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    agg = open_planned(ws).groupBy("repo").agg(F.count(F.lit(1)).alias("n_open"), q.alias("_q"))
    return agg.select(
        "repo",
        F.col("n_open").cast("bigint").alias("n_open"),
        F.get("_q", 0).cast("double").alias("p50_days"),
        F.get("_q", 1).cast("double").alias("p90_days"),
    )


def approx_distinct_commit_authors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per repo and branch: commits since the previous release and approximate distinct authors."""
    ws = Workspace(spark, root)
    c = R.per_repo(ws.cutoffs.filter("resolved").select("repo", "cutoff"), ws.n_plans)
    since = ws.commit_index.join(c, "repo", "inner").filter(F.to_date("author_ts") >= F.col("cutoff"))
    return since.groupBy("repo", "branch").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.approx_count_distinct("author", rsd).alias("approx_authors"),
    )
