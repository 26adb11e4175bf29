"""A small hand-made repository whose expected release notes and audit are worked out by hand.

Everything here is made up for the tests: one repository ``org/app``, fifteen
PRs on the age, cutoff, revert and vocabulary boundaries, and six commits.
``AS_OF`` is 2021-01-01, so the age thresholds are 2020-01-02 and 2019-01-02
(2020 is a leap year). Tag ``v1`` points at ``bb00``, so the cutoff is
2020-06-01.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shipnotes.sources.tables import SCHEMAS

AS_OF = datetime(2021, 1, 1, tzinfo=timezone.utc)
REPO = "org/app"


def _ts(s: str | None):
    return None if s is None else datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


PRS = [
    dict(number=1, state="open", draft=True, created_at="2020-12-01T00:00:00", labels=["wip", "type:bug"], body="- [x] Bug fix (a)"),
    dict(number=2, state="open", draft=True, created_at="2020-01-02T00:00:00", labels=[]),
    dict(number=3, state="open", draft=False, created_at="2020-01-01T23:59:59", labels=["wip"], body="- [ X ] enhancement (a)"),
    dict(number=4, state="open", draft=False, created_at="2019-01-01T23:59:59", labels=["type:cleanup", "age:1year_plus"], body="- [x] Cleanup\r\n"),
    dict(number=5, state="open", draft=True, created_at="2019-01-02T00:00:00", labels=["wip", "type:bug"], body="- [ ] Bug fix (a)\n- [x] Cleanup (a)"),
    dict(number=6, state="open", draft=True, created_at="2020-12-01T00:00:00", labels=["status:work-in-progress", "type:bug", "type:cleanup"], body="- [x] Bug fix (a)"),
    dict(number=7, state="closed", created_at="2020-05-01T00:00:00", labels=["wip", "type:bug"]),
    dict(number=8, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-05-31T23:59:59", merge_commit_sha="aa08", labels=["type:bug"]),
    dict(number=9, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-06-01T00:00:00", merge_commit_sha="aa09", labels=["type:bug", "Severity:Major"], body="- [x] Bug fix (a)"),
    dict(number=10, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-07-01T00:00:00", merge_commit_sha="aa10", labels=["type:new-feature", "type:new_feature", "type:enhancement", "type:bug", "Severity:BLOCKER"], body="- [x] Bug fix (a)\n- [x] Enhancement (a)"),
    dict(number=11, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-07-01T00:00:00", merge_commit_sha="aa11", labels=["type:cleanup", "Severity:Minor", "Severity:Major"], body="* [x] Cleanup (a)"),
    dict(number=12, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-07-01T00:00:00", merge_commit_sha="aa12", labels=["type:bug"], body="- [x] Bug fix (a)"),
    dict(number=13, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-07-01T00:00:00", merge_commit_sha="aa13ffff", labels=["type:bug", "Severity:Major"], body="- [x] Bug fix (a)"),
    dict(number=99, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-07-01T00:00:00", merge_commit_sha="aa99", labels=["type:breaking_change"], body="- [x] Breaking change (a)"),
    dict(number=100, state="closed", created_at="2020-05-01T00:00:00", merged_at="2020-07-01T00:00:00", labels=[], body="- [x] New feature (a)"),
]

COMMITS = [
    ("bb00", "Mon Jun 1 12:00:00 2020 +0000", "Release v1", ""),
    ("dd01", "Mon Jun 1 23:00:00 2020 -0700", 'Revert "Change 9"', "This reverts commit aa09."),
    ("dd02", "Thu Jul 2 09:00:00 2020 +0100", 'Revert "Change 12"', "This reverts commit aa12.\nThis reverts commit aa11."),
    ("dd03", "Fri Jul 3 09:00:00 2020 +0100", 'Revert "Revert "Change 12""', "This reverts commit dd02."),
    ("dd04", "Sat Jul 4 09:00:00 2020 +0000", 'Revert "Change 13"', "This reverts commit aa13."),
    ("dd05", "Wed Jul 15 09:00:00 2020 +0000", "revert change 10", "This reverts commit aa10."),
]

TYPE_RULES = [
    (0, "type:bug", "Bug fix"),
    (1, "type:enhancement", "Enhancement"),
    (2, "type:experimental-feature", "Experimental feature"),
    (3, "type:new_feature", "New feature"),
    (4, "type:cleanup", "Cleanup"),
    (5, "type:breaking_change", "Breaking change"),
]
CATEGORY_RULES = [
    ("type:new-feature", "merged_features", "New Feature", 1),
    ("type:new_feature", "merged_features", "New Feature", 1),
    ("type:enhancement", "merged_features", "Enhancement", 2),
    ("type:bug", "merged_fixes", "Bug Fix", None),
    ("type:cleanup", "merged_fixes", "Bug Fix", None),
]
SEVERITY_RANKS = [
    ("BLOCKER", 1), ("Critical", 2), ("Major", 3), ("Minor", 4), ("Trivial", 5), ("none", 98), ("unmatched", 99),
]


def log_text(commits, author="Example Dev <dev@example.org>") -> list[str]:
    """Render commits in git's default ``git log`` layout, one list item per line."""
    out: list[str] = []
    for sha, date, title, message in commits:
        out += [f"commit {sha}", f"Author: {author}", f"Date:   {date}", ""]
        body = [title] + ([""] + message.split("\n") if message else [])
        out += ["    " + line for line in body]
        out.append("")
    return out


def write_tables(spark: SparkSession, folder: str, prs=PRS, commits=COMMITS) -> str:
    """Write the golden inputs as Parquet tables under ``folder``."""
    fetched = _ts("2020-12-31T00:00:00")
    details, issues = [], []
    for i, p in enumerate(prs):
        details.append(
            (
                1000 + i, REPO, p["number"], f"\tChange {p['number']} ", p["state"], p.get("draft"),
                _ts(p["created_at"]), _ts(p["created_at"]), _ts(p.get("merged_at")), p.get("merge_commit_sha"),
                "main", "dev", [(n,) for n in p["labels"]], fetched,
            )
        )
        issues.append((5000 + i, REPO, p["number"], p.get("body"), fetched))
    lines = [(i + 1, REPO, "main", line) for i, line in enumerate(log_text(commits))]
    tables = {
        "pr_details": details,
        "pr_issues": issues,
        "log_lines": lines,
        "repo_tags": [(REPO, "v1", "bb00")],
        "release_plans": [(REPO, "main", "v1", None, "v2")],
        "type_rules": TYPE_RULES,
        "category_rules": CATEGORY_RULES,
        "severity_ranks": SEVERITY_RANKS,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
