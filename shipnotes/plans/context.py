"""The derived tables one job shares: snapshot, commits, cutoffs, reverts and audit evidence.

:class:`Workspace` builds each derived DataFrame once per job, lazily, so a
query that needs the release cutoffs and the audit population plans both from
the same lineage. Small tables that several parts of a plan read (a slim
commit index, the cutoffs, the reverted SHAs, the merged and surviving PRs,
open work in progress and the audit verdicts) are materialised once into the
shared checkpoint folder, so the large inputs behind them (the log parse,
the snapshot) are computed once per job rather than once per consumer.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.config import materialize
from shipnotes.operators import audit as A
from shipnotes.operators import release as R
from shipnotes.operators.baseline import release_cutoffs, unresolved_baselines
from shipnotes.operators.reverts import detect_reverts
from shipnotes.rules import Rules, load_rules
from shipnotes.sources.commit_log import DEFAULT_BLOCK_LINES, parse_log_lines
from shipnotes.sources.pr_exports import (
    PR_KEY,
    build_snapshot,
    detail_state,
    issue_state,
    valid_details,
    with_descriptions,
)
from shipnotes.sources.tables import Tables

# PRs whose keys are broadcast (some 50 bytes each) to pick their descriptions while
# scanning; beyond them the join is left to Spark.
BROADCAST_PRS = 1_000_000


class Workspace:
    """Inputs under one folder and the tables derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime = config.DEFAULT_AS_OF,
        block_lines: int = DEFAULT_BLOCK_LINES,
    ):
        self.spark = spark
        self.root = root
        self.as_of = config.as_utc(as_of)
        self.block_lines = block_lines
        self.tables = Tables(spark, root)

    # inputs -----------------------------------------------------------------
    @cached_property
    def rules(self) -> Rules:
        return load_rules(self.spark, self.root)

    @cached_property
    def plans(self) -> DataFrame:
        return self.tables.release_plans

    @cached_property
    def n_plans(self) -> int:
        """Number of release plans: the bound on every per-repository table."""
        return self.plans.count()

    # sources ----------------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return build_snapshot(self.tables.pr_details, self.tables.pr_issues)

    def _planned(self, df: DataFrame) -> DataFrame:
        return R.planned(df, self.plans, self.n_plans)

    @cached_property
    def planned_snapshot(self) -> DataFrame:
        """The snapshot of planned repos; other repos' exports are dropped before any shuffle."""
        return build_snapshot(self._planned(self.tables.pr_details), self._planned(self.tables.pr_issues))

    @cached_property
    def planned_details(self) -> DataFrame:
        """The latest details of every PR of planned repos, with or without an issue record."""
        return detail_state(self._planned(self.tables.pr_details))

    @cached_property
    def commits(self) -> DataFrame:
        return parse_log_lines(self.tables.log_lines, self.block_lines)

    # release ----------------------------------------------------------------
    @cached_property
    def commit_index(self) -> DataFrame:
        """Slim commits for baselines and revert detection, computed once.

        The author is the only header, and only commits titled as reverts keep their message.
        """
        return materialize(
            self.commits.select(
                "repo", "branch", "sha", "author_ts", "author_local_ts", "title",
                F.try_element_at("headers", F.lit("author")).alias("author"),
                F.when(F.lower("title").startswith("revert"), F.col("message")).alias("message"),
            ).withColumn("message", F.coalesce(F.col("message"), F.lit("")))
        )

    @cached_property
    def cutoffs(self) -> DataFrame:
        return materialize(release_cutoffs(self.plans, self.tables.repo_tags, self.commit_index))

    @cached_property
    def reverted(self) -> DataFrame:
        return materialize(detect_reverts(self.commit_index, R.per_repo(self.cutoffs, self.n_plans)))

    @cached_property
    def planned_prs(self) -> DataFrame:
        """Snapshot PRs of planned repos, without their descriptions."""
        return self.planned_snapshot.drop("body")

    @cached_property
    def open_prs(self) -> DataFrame:
        """Open PRs of planned repos (no cutoff needed)."""
        return self.planned_prs.filter(F.col("state") == "open")

    @cached_property
    def open_audited(self) -> DataFrame:
        """Open PRs as the audit shows them; their drafts and ages need no log or description."""
        return A.as_audited(self.open_prs)

    @cached_property
    def unresolved(self) -> DataFrame:
        """Plans without a cutoff, with the reason."""
        return unresolved_baselines(self.plans, self.cutoffs, self.commit_index)

    @cached_property
    def merged(self) -> DataFrame:
        """PRs merged since their repo's cutoff, computed once."""
        return materialize(R.merged_since_cutoff(self.planned_prs, self.cutoffs, self.n_plans))

    @cached_property
    def reverted_prs(self) -> DataFrame:
        return R.reverted_prs(self.merged, self.reverted)

    @cached_property
    def surviving(self) -> DataFrame:
        return materialize(R.surviving_prs(self.merged, self.reverted))

    @cached_property
    def open_wip(self) -> DataFrame:
        return materialize(R.open_wip(self.open_prs))

    def section(
        self, name: str, sections: tuple[str, ...] | None = None, positioned: bool = True
    ) -> DataFrame:
        """One release-note section; ``sections`` limits which categories claim PRs.

        Without ``positioned`` the rows carry a null position, which is all a
        count needs and skips the ranking.
        """
        if name == "wip_features":
            return R.wip_features(self.open_wip, positioned)
        if name == "old_prs":
            return R.old_prs(self.open_wip, self.as_of, positioned)
        if name == "merged_features":
            return R.merged_features(self.surviving, self.rules, positioned=positioned)
        if name == "merged_fixes":
            return R.merged_fixes(self.surviving, self.rules, positioned=positioned)
        if name == "dontknow":
            claimed = None if sections is None else tuple(s for s in sections if s in config.MERGED_SECTIONS)
            return R.dontknow(self.surviving, self.rules, claimed, positioned=positioned)
        raise ValueError(f"unknown section {name}")

    def report(self, sections: tuple[str, ...] = config.SECTIONS, positioned: bool = True) -> DataFrame:
        parts = [R.as_report_rows(self.section(s, sections, positioned), s) for s in sections]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*R.REPORT_COLUMNS)

    # audit ------------------------------------------------------------------
    def described(self, prs: DataFrame) -> DataFrame:
        """``prs`` that have an issue record, with their descriptions, fetched for them alone."""
        prs = materialize(prs)
        keys = prs.select(*PR_KEY)
        if keys.count() <= BROADCAST_PRS:
            keys = F.broadcast(keys)
        return with_descriptions(prs, issue_state(self.tables.pr_issues.join(keys, PR_KEY, "left_semi")))

    @cached_property
    def population(self) -> DataFrame:
        """Audited PRs with their descriptions."""
        details = valid_details(self.planned_details)
        return self.described(A.audit_population(details, self.plans, self.cutoffs, self.n_plans))

    @cached_property
    def evidence(self) -> DataFrame:
        return A.with_evidence(self.population, self.rules)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Audited PRs with evidence and verdict (descriptions dropped), computed once."""
        return materialize(A.with_verdicts(self.evidence).drop("body"))

    @cached_property
    def wip_actions(self) -> DataFrame:
        return A.wip_actions(self.open_audited)

    @cached_property
    def labels_old(self) -> DataFrame:
        return A.labels_old(self.open_audited, self.as_of)

    @cached_property
    def age_actions(self) -> DataFrame:
        return A.age_actions(self.labels_old)

    @cached_property
    def type_actions(self) -> DataFrame:
        return A.type_actions(self.verdicts)

    @cached_property
    def label_actions(self) -> DataFrame:
        return A.plan_label_actions(self.wip_actions, self.age_actions, self.type_actions)

    @cached_property
    def labels_updated(self) -> DataFrame:
        return A.labels_updated(self.verdicts, self.wip_actions)

    @cached_property
    def labels_mismatched(self) -> DataFrame:
        return A.labels_mismatched(self.verdicts)

    @cached_property
    def labels_missing(self) -> DataFrame:
        return A.labels_missing(self.verdicts)

    def audit_tables(self) -> dict[str, DataFrame]:
        return {
            "labels_updated": self.labels_updated,
            "labels_mismatched": self.labels_mismatched,
            "labels_missing": self.labels_missing,
            "labels_old": self.labels_old,
        }

    def audit_counts(self) -> DataFrame:
        return A.audit_counts(
            self.plans,
            self.verdicts,
            self.labels_updated,
            self.labels_mismatched,
            self.labels_missing,
            self.labels_old,
        )

    @cached_property
    def applied(self) -> DataFrame:
        return A.apply_label_actions(self.snapshot, self.label_actions)


def open_planned(ws: Workspace) -> DataFrame:
    return ws.open_prs
