"""The PR snapshot: one row per pull request with its latest details and description.

Exports are dirty. A PR is fetched several times and an early fetch shows an
older state; some rows are exact repeats; issue records (the description) are
exported separately. The snapshot keeps, per ``(repo, number)``, the details
row with the greatest ``(fetched_at, pr_id)`` and the issue row with the
greatest ``(fetched_at, issue_id)``, and needs both. A chosen details row that
fails validation is quarantined with a reason instead of entering the snapshot.

Both picks are a per-key maximum, so the result does not depend on the order
or repetition of input rows; :mod:`shipnotes.streaming.snapshot` relies on
that to merge exports batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipnotes.functions.labels import label_names
from shipnotes.sources.tables import Tables

PR_KEY = ["repo", "number"]

SNAPSHOT_COLUMNS = [
    "repo",
    "number",
    "title",
    "body",
    "state",
    "draft",
    "created_at",
    "merged_at",
    "merge_commit_sha",
    "base_ref",
    "labels",
    "fetched_at",
    "body_fetched_at",
]

DETAIL_STATE_COLUMNS = [
    "repo",
    "number",
    "pr_id",
    "title",
    "state",
    "draft",
    "created_at",
    "merged_at",
    "merge_commit_sha",
    "base_ref",
    "labels",
    "fetched_at",
]
ISSUE_STATE_COLUMNS = ["repo", "number", "issue_id", "body", "fetched_at"]

QUARANTINE_COLUMNS = ["source", "repo", "number", "record_id", "fetched_at", "reason"]

VALID_STATES = ("open", "closed")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (descending, nulls last).

    Exact repeats tie and any one of them is kept. Groups are one PR's fetches,
    so they stay small however the data is skewed across repositories.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _key_ok(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _quarantine(df: DataFrame, source: str, id_col: str, reason: Column) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        "repo",
        "number",
        F.col(id_col).alias("record_id"),
        "fetched_at",
        reason.alias("reason"),
    )


def detail_state(details: DataFrame) -> DataFrame:
    """Latest details row per PR, labels flattened; rows with a null key are left out."""
    ok = details.filter(_key_ok("repo", "number", "fetched_at", "pr_id"))
    flat = ok.withColumn("labels", label_names("labels")).select(*DETAIL_STATE_COLUMNS)
    return latest_per_key(flat, PR_KEY, ["fetched_at", "pr_id"])


def issue_state(issues: DataFrame) -> DataFrame:
    """Latest issue row per PR; rows with a null key are left out."""
    ok = issues.filter(_key_ok("repo", "number", "fetched_at", "issue_id"))
    return latest_per_key(ok.select(*ISSUE_STATE_COLUMNS), PR_KEY, ["fetched_at", "issue_id"])


def invalid_reason() -> Column:
    """Why a chosen details row cannot enter the snapshot, or null when it can."""
    state_ok = F.coalesce(F.col("state").isin(*VALID_STATES), F.lit(False))
    return F.when(~state_ok, F.lit("invalid_state")).when(
        F.col("created_at").isNull(), F.lit("null_created_at")
    )


def valid_details(details_latest: DataFrame) -> DataFrame:
    """The latest details rows that can enter the snapshot; a null draft flag counts as false."""
    valid = details_latest.filter(invalid_reason().isNull())
    return valid.withColumn("draft", F.coalesce(F.col("draft"), F.lit(False)))


def with_descriptions(prs: DataFrame, issues_latest: DataFrame) -> DataFrame:
    """``prs`` that have an issue row, with its ``body`` (null: empty) and ``body_fetched_at``."""
    i = issues_latest.select(
        "repo",
        "number",
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        F.col("fetched_at").alias("body_fetched_at"),
    )
    return prs.join(i, PR_KEY, "inner")


def snapshot_from_state(details_latest: DataFrame, issues_latest: DataFrame) -> DataFrame:
    """Join the latest details and issue rows into snapshot rows (valid details only)."""
    return with_descriptions(valid_details(details_latest), issues_latest).select(*SNAPSHOT_COLUMNS)


def quarantine_rows(
    details: DataFrame, issues: DataFrame, details_latest: DataFrame | None = None
) -> DataFrame:
    """Rows kept out of the snapshot, with the reason.

    Rows missing a key column are quarantined as ``null_key``; a PR's chosen
    details row with a state other than open/closed or no creation time is
    quarantined as ``invalid_state`` or ``null_created_at``.
    """
    if details_latest is None:
        details_latest = detail_state(details)
    bad_details = _quarantine(
        details.filter(~_key_ok("repo", "number", "fetched_at", "pr_id")),
        "pr_details",
        "pr_id",
        F.lit("null_key"),
    )
    bad_issues = _quarantine(
        issues.filter(~_key_ok("repo", "number", "fetched_at", "issue_id")),
        "pr_issues",
        "issue_id",
        F.lit("null_key"),
    )
    invalid = _quarantine(
        details_latest.filter(invalid_reason().isNotNull()), "pr_details", "pr_id", invalid_reason()
    )
    return bad_details.unionByName(bad_issues).unionByName(invalid)


def build_snapshot(details: DataFrame, issues: DataFrame) -> DataFrame:
    """The PR snapshot from raw details and issue exports."""
    return snapshot_from_state(detail_state(details), issue_state(issues))


def ingest_pr_exports(spark: SparkSession, root: str) -> DataFrame:
    """Validate the PR exports under ``root`` and return the PR snapshot."""
    t = Tables(spark, root)
    return build_snapshot(t.pr_details, t.pr_issues)


def write_snapshot(spark: SparkSession, root: str, out: str) -> None:
    """Build the snapshot from ``root`` and write it with its quarantine under ``out``.

    ``out/snapshot`` holds the snapshot, ``out/quarantine`` the rejected rows.
    Existing output is never replaced: the write fails if either folder exists.
    """
    t = Tables(spark, root)
    latest = detail_state(t.pr_details)
    snapshot = snapshot_from_state(latest, issue_state(t.pr_issues))
    snapshot.sortWithinPartitions(*PR_KEY).write.parquet(f"{out}/snapshot")
    quarantine_rows(t.pr_details, t.pr_issues, latest).write.parquet(
        f"{out}/quarantine"
    )
