"""Release-report jobs: baselines, reverts, merged PRs and the five release-note sections.

Each function takes ``(spark, root)`` plus optional parameters and returns a
DataFrame; :func:`write_release_report` runs the whole report and writes
one table per section, the section counts and the unresolved baselines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.functions.text import strip
from shipnotes.operators import release as R
from shipnotes.plans.context import Workspace, open_planned


def resolve_release_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: the previous release commit, the UTC day it was authored, and whether it resolved."""
    return Workspace(spark, root).cutoffs.select("repo", "sha", "cutoff", "resolved")


def detect_reverts(spark: SparkSession, root: str) -> DataFrame:
    """SHAs reverted on each planned branch after the previous release."""
    return Workspace(spark, root).reverted


def merged_since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """PRs merged on or after the previous release day, into any branch."""
    return Workspace(spark, root).merged.select("repo", "number", "merged_at", "merge_commit_sha")


def reverted_prs(spark: SparkSession, root: str) -> DataFrame:
    """PRs merged in the release window whose merge commit was later reverted."""
    return Workspace(spark, root).reverted_prs.select("repo", "number", "merged_at", "merge_commit_sha")


def surviving_merged_prs(spark: SparkSession, root: str) -> DataFrame:
    """PRs merged in the release window and not reverted: the input of the merged sections."""
    return Workspace(spark, root).surviving.select(
        "repo", "number", strip("title").alias("title"), "merged_at", "merge_commit_sha", "labels"
    )


def pr_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity and sort rank of every snapshot PR, flagging severities outside the vocabulary."""
    ws = Workspace(spark, root)
    return R.with_severity(ws.snapshot, ws.rules).select(
        "repo", "number", "severity", "severity_rank", "severity_invalid"
    )


def categorize_merged(spark: SparkSession, root: str) -> DataFrame:
    """Every release category each surviving PR's labels claim, with its ordering rank."""
    ws = Workspace(spark, root)
    prs = R.with_severity(ws.surviving, ws.rules)
    return R.categories(prs, ws.rules).select("repo", "number", "section", "kind", "rank")


def wip_features(spark: SparkSession, root: str) -> DataFrame:
    """Open PRs labelled ``wip`` per planned repo, ordered by number as text."""
    return Workspace(spark, root).section("wip_features").select(
        "repo", "number", "title", "type", "notes", "position"
    )


def merged_features(spark: SparkSession, root: str) -> DataFrame:
    """Surviving new features and enhancements, new features first."""
    return Workspace(spark, root).section("merged_features").select(
        "repo", "number", "type", "title", "notes", "position"
    )


def merged_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Surviving bug fixes and cleanups with their severity, most severe first."""
    return Workspace(spark, root).section("merged_fixes").select(
        "repo", "number", "title", "type", "severity", "severity_rank", "position"
    )


def dontknow(spark: SparkSession, root: str) -> DataFrame:
    """Surviving PRs that match no release category."""
    return Workspace(spark, root).section("dontknow").select("repo", "number", "title", "position")


def old_prs(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Open ``wip`` PRs older than one or two years."""
    return Workspace(spark, root, as_of=as_of).section("old_prs").select(
        "repo", "number", "title", "type", "notes", "position"
    )


def age_buckets(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Every open PR of the planned repos classified as old or very old."""
    ws = Workspace(spark, root, as_of=as_of)
    bucket, note = R.age_bucket(ws.as_of)
    return (
        open_planned(ws)
        .select("repo", "number", "created_at", bucket.alias("bucket"), note.alias("note"))
        .filter(F.col("bucket").isNotNull())
    )


def release_report(
    spark: SparkSession,
    root: str,
    as_of: datetime = config.DEFAULT_AS_OF,
    sections=config.SECTIONS,
) -> DataFrame:
    """All requested release-note sections as one long table keyed by (repo, section, position)."""
    return Workspace(spark, root, as_of=as_of).report(R.validate_sections(sections))


def release_report_sections(
    spark: SparkSession, root: str, sections=("wip_features", "merged_features", "dontknow")
) -> DataFrame:
    """Only the requested sections; unrequested merged categories no longer claim their PRs."""
    return release_report(spark, root, sections=sections)


def release_counts(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Rows per release-note section and planned repo, zeros included."""
    ws = Workspace(spark, root, as_of=as_of)
    return R.section_counts(ws.report(positioned=False), ws.plans)


def unresolved_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Planned repos whose previous release could not be resolved, with the reason."""
    return Workspace(spark, root).unresolved


def write_release_report(
    spark: SparkSession,
    root: str,
    out: str,
    as_of: datetime = config.DEFAULT_AS_OF,
    sections=config.SECTIONS,
) -> dict[str, str]:
    """Run the release report and write its tables under ``out``.

    Writes ``out/<section>`` per section, ``out/section_counts`` and
    ``out/unresolved_baselines`` (plans whose cutoff did not resolve, so their
    merged sections are empty). The long report is persisted once so that the
    section tables and counts are cut from one computation.
    """
    requested = R.validate_sections(sections)
    ws = Workspace(spark, root, as_of=as_of)
    report = ws.report(requested).persist()
    paths = {}
    try:
        for s in requested:
            p = f"{out.rstrip('/')}/{s}"
            report.filter(F.col("section") == s).drop("section").write.parquet(p)
            paths[s] = p
        p = f"{out.rstrip('/')}/section_counts"
        R.section_counts(report, ws.plans, requested).write.parquet(p)
        paths["section_counts"] = p
        p = f"{out.rstrip('/')}/unresolved_baselines"
        ws.unresolved.write.parquet(p)
        paths["unresolved_baselines"] = p
    finally:
        report.unpersist()
    return paths
