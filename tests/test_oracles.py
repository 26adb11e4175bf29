"""Every release and audit query against its reference SQL, on the sample tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from shipnotes.plans import label_audit as audit
from shipnotes.plans import reference_sql as ref
from shipnotes.plans import release_report as release
from shipnotes.sources import commit_log, pr_exports

CASES = {
    "ingest_pr_exports": (pr_exports.ingest_pr_exports, ref.INGEST_PR_EXPORTS_SQL),
    "parse_commit_logs": (commit_log.parse_commit_logs, ref.PARSE_COMMIT_LOGS_SQL),
    "resolve_release_cutoffs": (release.resolve_release_cutoffs, ref.RESOLVE_RELEASE_CUTOFFS_SQL),
    "detect_reverts": (release.detect_reverts, ref.DETECT_REVERTS_SQL),
    "merged_since_cutoff": (release.merged_since_cutoff, ref.MERGED_SINCE_CUTOFF_SQL),
    "reverted_prs": (release.reverted_prs, ref.REVERTED_PRS_SQL),
    "surviving_merged_prs": (release.surviving_merged_prs, ref.SURVIVING_MERGED_PRS_SQL),
    "pr_severity": (release.pr_severity, ref.PR_SEVERITY_SQL),
    "categorize_merged": (release.categorize_merged, ref.CATEGORIZE_MERGED_SQL),
    "wip_features": (release.wip_features, ref.WIP_FEATURES_SQL),
    "merged_features": (release.merged_features, ref.MERGED_FEATURES_SQL),
    "merged_fixes": (release.merged_fixes, ref.MERGED_FIXES_SQL),
    "dontknow": (release.dontknow, ref.DONTKNOW_SQL),
    "old_prs": (release.old_prs, ref.OLD_PRS_SQL),
    "age_buckets": (release.age_buckets, ref.AGE_BUCKETS_SQL),
    "release_report": (release.release_report, ref.RELEASE_REPORT_SQL),
    "release_counts": (release.release_counts, ref.RELEASE_COUNTS_SQL),
    "audit_population": (audit.audit_population, ref.AUDIT_POPULATION_SQL),
    "ticked_types": (audit.ticked_types, ref.TICKED_TYPES_SQL),
    "type_evidence": (audit.type_evidence, ref.TYPE_EVIDENCE_SQL),
    "evidence_counts": (audit.evidence_counts, ref.EVIDENCE_COUNTS_SQL),
    "label_verdicts": (audit.label_verdicts, ref.LABEL_VERDICTS_SQL),
    "labels_updated": (audit.labels_updated, ref.LABELS_UPDATED_SQL),
    "labels_mismatched": (audit.labels_mismatched, ref.LABELS_MISMATCHED_SQL),
    "labels_missing": (audit.labels_missing, ref.LABELS_MISSING_SQL),
    "labels_old": (audit.labels_old, ref.LABELS_OLD_SQL),
    "audit_counts": (audit.audit_counts, ref.AUDIT_COUNTS_SQL),
    "label_audit": (audit.label_audit, ref.LABEL_AUDIT_SQL),
    "wip_actions": (audit.wip_actions, ref.WIP_ACTIONS_SQL),
    "age_actions": (audit.age_actions, ref.AGE_ACTIONS_SQL),
    "type_actions": (audit.type_actions, ref.TYPE_ACTIONS_SQL),
    "plan_label_actions": (audit.plan_label_actions, ref.PLAN_LABEL_ACTIONS_SQL),
    "apply_label_actions": (audit.apply_label_actions, ref.APPLY_LABEL_ACTIONS_SQL),
    "audit_after_apply": (audit.audit_after_apply, ref.AUDIT_AFTER_APPLY_SQL),
    "release_report_sections": (release.release_report_sections, ref.RELEASE_REPORT_SECTIONS_SQL),
}

# The dirty sample (nulls, repeated rows and keys) for the steps that clean the input.
DIRTY = ["ingest_pr_exports", "parse_commit_logs", "detect_reverts", "release_report", "label_audit", "plan_label_actions"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    fn, sql = CASES[name]
    assert_same(fn(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name", DIRTY)
def test_matches_reference_sql_on_dirty_rows(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no dirty sample next to the sample tables")
    fn, sql = CASES[name]
    assert_same(fn(spark, root), duck(root), sql, name)
