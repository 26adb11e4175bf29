"""Release windows from version tags, for rebuilding past release notes.

A release tag is named like ``v1.4.0`` or ``1.4.0`` and resolves to a commit
with a known author time. Ordered per repository by that time (then name),
each tag and its predecessor bound one release window: PRs merged on or
after the predecessor's day and before the tag's day, and reverts authored
after the predecessor's day up to and including the tag's day.

Tags per repository are few, so the ordering window per repository is small
and the windows table is bounded by the tag table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipnotes.functions.dates import utc_date
from shipnotes.operators.reverts import revert_commits

RELEASE_TAG_PATTERN = r"^v?[0-9]+\.[0-9]+\.[0-9]+$"


def release_windows(tag_dates: DataFrame, plans: DataFrame) -> DataFrame:
    """``(repo, branch, release, start, end)`` per release tag with a dated predecessor."""
    tags = tag_dates.filter(F.col("name").rlike(RELEASE_TAG_PATTERN) & F.col("author_ts").isNotNull())
    w = Window.partitionBy("repo").orderBy("author_ts", "name")
    chained = tags.withColumn("_prev_ts", F.lag("author_ts").over(w)).filter(F.col("_prev_ts").isNotNull())
    windows = chained.select(
        "repo",
        F.col("name").alias("release"),
        F.to_date("_prev_ts").alias("start"),
        F.to_date("author_ts").alias("end"),
    )
    return windows.join(plans.select("repo", "branch"), "repo", "inner")


def _days(windows: DataFrame, first: int, last: int) -> DataFrame:
    """One row per window and day, from ``first`` days after its start to ``last`` after its end.

    Windows of one repository share no day, so rows that join on the repository
    and the day meet one window at most, however many releases there are.
    """
    start, end = F.date_add("start", first), F.date_add("end", last)
    days = F.when(start <= end, F.sequence(start, end))
    return windows.select("repo", "branch", "release", F.explode(days).alias("day"))


def merged_in_windows(prs: DataFrame, windows: DataFrame) -> DataFrame:
    """PRs with the ``release`` they were merged for: on or after its start, before its end (UTC days)."""
    days = _days(windows, 0, -1).drop("branch")
    return prs.withColumn("day", utc_date("merged_at")).join(days, ["repo", "day"]).drop("day")


def reverted_in_windows(commits: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct ``(repo, release, reverted_sha)`` of reverts after a window's start, up to its end."""
    reverts = revert_commits(commits).filter(F.col("reverted_sha").isNotNull())
    reverts = reverts.withColumn("day", F.to_date("author_local_ts"))
    found = reverts.join(_days(windows, 1, 0), ["repo", "branch", "day"])
    return found.select("repo", "release", "reverted_sha").distinct()
