"""Jobs about what changed, who changed it, and what the release notes may have missed."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.config import materialize
from shipnotes.functions.labels import has_any_label
from shipnotes.operators import activity as A
from shipnotes.operators import asof, carried, patterns, periods, shifts, titles
from shipnotes.operators import changelog as C
from shipnotes.operators import quality as Q
from shipnotes.operators import release as R
from shipnotes.operators.baseline import release_tag_dates
from shipnotes.operators.reverts import revert_commits
from shipnotes.plans.context import Workspace
from shipnotes.sources.pr_exports import detail_state
from shipnotes.sources.tables import Tables
from shipnotes.streaming.paths import shared_dir


def release_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every commit on the planned branch since the previous release, with the PR that brought it."""
    ws = Workspace(spark, root)
    return C.changelog(ws.commit_index, R.per_repo(ws.cutoffs, ws.n_plans), ws.planned_details, ws.reverted)


def missed_reverts(spark: SparkSession, root: str) -> DataFrame:
    """PRs the release notes still list although a revert names one of their commits."""
    ws = Workspace(spark, root)
    return C.missed_reverts(ws.commit_index, ws.planned_details, ws.surviving)


def newsletter_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per planned repo and month: PRs opened and merged, features, fixes, reverts and releases."""
    ws = Workspace(spark, root)
    plans = R.per_repo(ws.plans.select("repo", "branch"), ws.n_plans)
    reverts = revert_commits(ws.commit_index).join(plans, ["repo", "branch"], "left_semi")
    tags = R.planned(release_tag_dates(ws.tables.repo_tags, ws.commit_index), ws.plans, ws.n_plans)
    return A.monthly_activity(ws.planned_prs, reverts, tags, ws.rules)


def release_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Authors of the coming release's PRs, marking those who contribute for the first time."""
    ws = Workspace(spark, root)
    details = R.planned(ws.tables.pr_details, ws.plans, ws.n_plans)
    return A.contributors(ws.planned_prs, details, ws.surviving, R.per_repo(ws.cutoffs, ws.n_plans))


def uncategorised_pr_hints(spark: SparkSession, root: str) -> DataFrame:
    """Category labels that uncategorised PRs seem to lack, from misspelt labels and ticked boxes."""
    ws = Workspace(spark, root)
    return Q.category_hints(ws.described(R.uncategorized(ws.surviving, ws.rules)), ws.rules)


def pr_state_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each PR's exported state held, to rebuild reports as of any time."""
    return A.state_history(Tables(spark, root).pr_details)


def release_report_as_of(
    spark: SparkSession, root: str, times: list[datetime] = asof.first_of_months((2016, 2), (2027, 1))
) -> DataFrame:
    """The release notes as they stood at each of ``times``, to see how every release grew."""
    ws = Workspace(spark, root)
    periods = A.state_history(R.planned(ws.tables.pr_details, ws.plans, ws.n_plans))
    tags = release_tag_dates(ws.tables.repo_tags, ws.commit_index)
    days = materialize(asof.release_days(ws.plans, tags, times))
    return asof.reports_as_of(periods, ws.commit_index, days, times, ws.rules, ws.n_plans)


def reverts_by_title(spark: SparkSession, root: str, least: float = 0.6) -> DataFrame:
    """The PR that each revert took back, told by the title it quotes."""
    ws = Workspace(spark, root)
    return titles.reverts_by_title(revert_commits(ws.commit_index, with_title=True), detail_state(ws.tables.pr_details), least)


def time_to_merge(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """How likely a PR of each planned repo is merged by each age, counting unfinished PRs fairly."""
    return A.merge_chances(Workspace(spark, root).planned_prs, as_of)


def contributors_of_period(spark: SparkSession, root: str, months: int = 12, store: str | None = None) -> DataFrame:
    """Distinct commit authors and commits of the ``months`` up to each month, for every logged repo.

    Monthly summaries are kept in ``store``, by default a new folder under the session's
    ``spark.checkpoint.dir``. Months that it already has are not computed again.
    """
    store = store or shared_dir(spark, f"author-months-{uuid.uuid4().hex}")
    periods.add_months(Workspace(spark, root).commit_index, store)
    return periods.authors_of_periods(spark, store, months)


def trace_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Every PR that each revert took back, also PRs that landed together or under another SHA."""
    ws = Workspace(spark, root)
    return carried.trace_reverts(ws.commit_index, detail_state(ws.tables.pr_details), ws.tables.commit_prs, ws.surviving)


def fixes_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """For every merged fix, which logged branches hold it, lack it or reverted it."""
    ws = Workspace(spark, root)
    fixes = ws.snapshot.filter(F.col("merged_at").isNotNull() & has_any_label("labels", ws.rules.category_labels(("merged_fixes",))))
    return carried.fixes_by_branch(fixes, ws.commit_index, detail_state(ws.tables.pr_details), ws.tables.commit_prs)


def revert_rate_shifts(spark: SparkSession, root: str, least: float = 10.8) -> DataFrame:
    """Months from which a planned repo's merged PRs were reverted more or less often than before.

    By chance alone a given split scores the default of ``least`` in one case of a thousand.
    """
    ws = Workspace(spark, root)
    months = shifts.monthly_reverts(ws.planned_prs, revert_commits(ws.commit_index))
    return shifts.rate_shifts(materialize(months), least)


def label_patterns(spark: SparkSession, root: str, least_share: float = 0.002, least_confidence: float = 0.5) -> DataFrame:
    """Labels that usually come together, with how well each rule holds on PRs it was not learnt from."""
    return patterns.label_rules(materialize(Workspace(spark, root).snapshot.select("repo", "number", "labels")), least_share, least_confidence)


def label_gaps(spark: SparkSession, root: str, least_share: float = 0.002, least_confidence: float = 0.5) -> DataFrame:
    """Labels that PRs seem to lack, as they have those it usually comes with."""
    prs = materialize(Workspace(spark, root).snapshot.select("repo", "number", "labels"))
    return patterns.label_gaps(prs, patterns.label_rules(prs, least_share, least_confidence))


def write_pr_state_history(spark: SparkSession, root: str, out: str) -> str:
    """Write the periods of :func:`pr_state_history` to the new folder ``out``."""
    pr_state_history(spark, root).write.parquet(out)
    return out
