"""Release notes and audit of the hand-made repository, checked row by row."""

from __future__ import annotations

import pytest

from golden import AS_OF, write_tables
from shipnotes.operators.release import with_severity
from shipnotes.plans.context import Workspace
from shipnotes.rules import Rules


@pytest.fixture(scope="module")
def ws(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, folder)
    return Workspace(spark, folder, as_of=AS_OF)


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy("position").select(*cols).collect()]


def test_cutoff_and_reverts(ws):
    c = ws.cutoffs.collect()
    assert [(r.sha, str(r.cutoff), r.resolved) for r in c] == [("bb00", "2020-06-01", True)]
    assert sorted(r.reverted_sha for r in ws.reverted.collect()) == ["aa12", "aa13", "dd02"]


def test_release_sections(ws):
    assert ordered(ws.section("wip_features"), "number") == [(1,), (3,), (5,)]
    assert ordered(ws.section("merged_features"), "number", "type") == [(10, "New Feature"), (10, "Enhancement")]
    assert ordered(ws.section("merged_fixes"), "number", "severity") == [
        (10, "BLOCKER"),
        (13, "Major"),
        (9, "Major"),
        (11, "unmatched"),
    ]
    assert ordered(ws.section("dontknow"), "number") == [(100,), (99,)]
    assert ordered(ws.section("old_prs"), "number", "type") == [(3, "Old PR"), (5, "Old PR")]


def test_unmatched_severities_come_last_whatever_the_table_says(spark):
    rules = Rules((), (), (("Major", 3), ("unmatched", 1)))
    labels = "VALUES (array('Severity:Major')), (array('Severity:Huge')), (array()) AS t(labels)"
    rows = with_severity(spark.sql(f"SELECT * FROM {labels}"), rules).collect()
    assert [(r.severity, r.severity_rank, r.severity_invalid) for r in rows] == [
        ("Major", 3, False),
        ("unmatched", 99, True),
        ("unmatched", 99, False),
    ]


def test_titles_are_trimmed(ws):
    assert {r.title for r in ws.section("dontknow").collect()} == {"Change 100", "Change 99"}


def test_audit_tables(ws):
    matched = sorted(r.number for r in ws.verdicts.filter("verdict = 'matched'").collect())
    assert matched == [1, 6, 9, 12, 13, 99]
    updated = sorted((r.number, r.result) for r in ws.labels_updated.collect())
    assert updated == [
        (2, "WIP label added"),
        (3, "WIP label removed"),
        (3, "label 'enhancement' added"),
        (6, "WIP label added"),
        (100, "label 'new_feature' added"),
    ]
    mismatched = sorted((r.number, r.result) for r in ws.labels_mismatched.collect())
    assert mismatched == [
        (4, "Label without description"),
        (5, "Label/description mismatch"),
        (10, "Label/description mismatch"),
        (11, "Label without description"),
    ]
    assert [r.number for r in ws.labels_missing.collect()] == [2]
    old = sorted((r.number, r.pr_type) for r in ws.labels_old.collect())
    assert old == [(3, "Old PR"), (4, "Very old PR"), (5, "Old PR")]


def test_audit_counts(ws):
    (row,) = ws.audit_counts().collect()
    assert (row.matched, row.updated, row.mismatched, row.missing, row.old) == (6, 5, 4, 1, 3)


def test_label_actions(ws):
    got = sorted((r.number, r.action, r.label) for r in ws.label_actions.collect())
    assert got == sorted(
        [
            (2, "add", "status:work-in-progress"),
            (6, "add", "status:work-in-progress"),
            (3, "remove", "status:work-in-progress"),
            (3, "add", "age:1year_plus"),
            (3, "add", "type:enhancement"),
            (4, "add", "age:2years_plus"),
            (4, "remove", "age:1year_plus"),
            (5, "add", "age:1year_plus"),
            (100, "add", "type:new_feature"),
        ]
    )


def test_release_counts_keep_zeros(ws):
    from shipnotes.operators.release import section_counts

    counts = {r.section: r.n for r in section_counts(ws.report(), ws.plans).collect()}
    assert counts == {"wip_features": 3, "merged_features": 2, "merged_fixes": 4, "dontknow": 2, "old_prs": 2}


def test_release_notes_document(spark, ws, tmp_path):
    from pyspark.sql import functions as F

    from shipnotes.operators import release as R
    from shipnotes.operators import render

    report = ws.report()
    counts = R.section_counts(report, ws.plans)
    lines = render.release_document_lines(report, counts, ("wip_features", "merged_features", "merged_fixes", "dontknow", "old_prs"))
    text = "\n".join(r.text for r in lines.orderBy("key").collect())
    assert text.startswith("\nWork in Progress PRs\n\n+")
    assert "| PR Number | Title      |" in text
    assert "3 PRs listed" in text and "2 Features listed" in text and "4 Bugs listed" in text
    assert "2 uncategorised issues listed" in text and "2 Old PRs listed" in text
    fixes = text[text.index("Bug Fixes (merged)"):text.index("4 Bugs listed")]
    assert [int(x) for x in __import__("re").findall(r"^\|\s+(\d+)\s+\|", fixes, flags=8)] == [10, 13, 9, 11]
    widths = {len(line) for line in fixes.splitlines() if line.startswith(("|", "+"))}
    assert len(widths) == 1
    out = str(tmp_path / "docs")
    render.write_documents(lines, out)
    written = spark.read.text(out).filter(F.col("repo") == "org/app").count()
    assert written == lines.count()


def test_label_audit_document(spark, ws):
    from shipnotes.operators import render

    lines = render.audit_document_lines(ws.audit_tables(), ws.audit_counts())
    text = "\n".join(r.text for r in lines.orderBy("key").collect())
    title = "Results of org/app open PR label trawling"
    assert text.startswith(title + "\n" + "=" * (len(title) + 1) + "\n\n6 PR labels matched \n")
    for footer in ("5 PRs Updated", "4 PRs found", "1 Unmatched PRs", "3 Old PRs"):
        assert footer in text
    updated = text[text.index("Labels Updated in PRs:"):text.index("5 PRs Updated")]
    assert updated.index("WIP label removed") < updated.index("label 'enhancement' added")


def test_json_exports_give_the_same_snapshot(spark, ws, tmp_path):
    from shipnotes.sources.pr_exports import build_snapshot
    from shipnotes.sources.tables import Tables

    folder = str(tmp_path / "json")
    for name in ("pr_details", "pr_issues"):
        getattr(ws.tables, name).write.json(f"{folder}/{name}.json")
    t = Tables(spark, folder, fmt="json")
    a = build_snapshot(t.pr_details, t.pr_issues).collect()
    b = ws.snapshot.collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_writers(spark, ws, tmp_path):
    from shipnotes.plans.documents import write_label_audit_document, write_release_notes
    from shipnotes.plans.label_audit import write_label_audit
    from shipnotes.plans.release_report import write_release_report

    root = ws.root
    rel = write_release_report(spark, root, str(tmp_path / "release"), as_of=AS_OF)
    assert spark.read.parquet(rel["merged_fixes"]).count() == 4
    assert spark.read.parquet(rel["unresolved_baselines"]).count() == 0
    counts = {r.section: r.n for r in spark.read.parquet(rel["section_counts"]).collect()}
    assert counts["dontknow"] == 2
    aud = write_label_audit(spark, root, str(tmp_path / "audit"), as_of=AS_OF)
    assert spark.read.parquet(aud["label_actions"]).count() == 9
    assert spark.read.parquet(aud["labels_old"]).count() == 3
    notes = write_release_notes(spark, root, str(tmp_path / "notes"), as_of=AS_OF)
    text = "\n".join(r.value for r in spark.read.text(notes + "/repo=org%2Fapp").collect())
    assert "Bug Fixes (merged)" in text
    doc = write_label_audit_document(spark, root, str(tmp_path / "auditdoc"), as_of=AS_OF)
    assert spark.read.text(doc).count() > 0


def test_invalid_latest_details_are_quarantined(spark):
    from datetime import datetime, timezone

    from shipnotes.sources.pr_exports import build_snapshot, quarantine_rows
    from shipnotes.sources.tables import SCHEMAS

    def ts(day):
        return datetime(2020, 1, day, tzinfo=timezone.utc)

    # Made-up fetches: PR 1's newest fetch has an unknown state, PR 2's has no creation
    # time, PR 3 is valid but its newer fetch is an exact repeat.
    details = spark.createDataFrame(
        [
            (1, "r", 1, "t", "open", False, ts(1), ts(1), None, None, "main", "a", [("wip",)], ts(1)),
            (1, "r", 1, "t", "merged", False, ts(1), ts(2), None, None, "main", "a", None, ts(2)),
            (2, "r", 2, "t", "open", None, None, ts(2), None, None, "main", "a", [], ts(3)),
            (3, "r", 3, "t", "closed", True, ts(1), ts(2), ts(2), "abc", "main", "a", [(None,), ("x",), ("x",)], ts(4)),
            (3, "r", 3, "t", "closed", True, ts(1), ts(2), ts(2), "abc", "main", "a", [(None,), ("x",), ("x",)], ts(4)),
        ],
        SCHEMAS["pr_details"],
    )
    issues = spark.createDataFrame(
        [(10, "r", 1, "b", ts(1)), (20, "r", 2, None, ts(1)), (30, "r", 3, None, ts(1)), (31, "r", 3, "late", ts(5))],
        SCHEMAS["pr_issues"],
    )
    snap = {r.number: r for r in build_snapshot(details, issues).collect()}
    assert set(snap) == {3}
    assert snap[3].labels == ["x"] and snap[3].body == "late" and snap[3].draft is True
    reasons = {r.number: r.reason for r in quarantine_rows(details, issues).collect()}
    assert reasons == {1: "invalid_state", 2: "null_created_at"}
