"""Release notes as they stood at many past times, all computed in one job.

Times are microseconds since the epoch, sorted, and rows carry the place of a time in
that list. Each PR's periods and each revert are matched with the times they count for
before they are copied, so a PR that left the notes with the next release takes up no
room in later ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.config import materialize
from shipnotes.functions.dates import epoch_micros, ntz_epoch_micros
from shipnotes.functions.labels import has_label
from shipnotes.operators import release as R
from shipnotes.operators.backfill import RELEASE_TAG_PATTERN
from shipnotes.operators.reverts import revert_commits
from shipnotes.rules import Rules

DAY_MICROS = 86_400_000_000
GROUP = ["as_of", "repo"]
# Release days (some 8 bytes each) that are broadcast to the PRs and reverts of their repositories.
BROADCAST_DAYS = 5_000_000


def first_of_months(first: tuple[int, int], last: tuple[int, int]) -> list[datetime]:
    """00:00 UTC on the first day of every month from ``first`` to ``last``, given as (year, month)."""
    months = range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])
    return [config.as_utc(datetime(m // 12, m % 12 + 1, 1)) for m in months]


def _micros(times: list[datetime]) -> Column:
    micros = sorted({round(config.as_utc(t).timestamp() * 1_000_000) for t in times})
    return F.split(F.lit(",".join(map(str, micros))), ",").cast("array<bigint>")


def release_days(plans: DataFrame, tags: DataFrame, times: list[datetime]) -> DataFrame:
    """``(repo, branch, since)``: for each time the day of the latest release by then.

    Days count from 1970. ``tags`` have the ``author_ts`` of their commits; before a repo's
    first release tag the day is null.
    """
    released = tags.filter(F.col("name").rlike(RELEASE_TAG_PATTERN) & F.col("author_ts").isNotNull())
    released = released.groupBy("repo").agg(F.collect_list(ntz_epoch_micros("author_ts")).alias("_released"))
    latest = F.transform(_micros(times), lambda t: F.array_max(F.filter("_released", lambda r: r <= t)))
    days = F.transform(latest, lambda t: F.floor(t / DAY_MICROS))
    return plans.join(released, "repo", "left").select("repo", "branch", days.alias("since"))


def _at_times(df: DataFrame, times: list[datetime], counts: Callable[[Column, Column], Column]) -> DataFrame:
    """``df`` once for each time it counts for, with the time as ``as_of``.

    ``counts`` takes a time and its place in the list.
    """
    found = F.filter(F.transform(_micros(times), lambda t, i: F.when(counts(t, i), t)), lambda t: t.isNotNull())
    return df.withColumn("as_of", F.explode(found)).withColumn("as_of", F.timestamp_micros("as_of"))


def reports_as_of(
    periods: DataFrame, commits: DataFrame, days: DataFrame, times: list[datetime], rules: Rules, n_plans: int | None = None
) -> DataFrame:
    """The rows of every release-note section as they stood at each of ``times``.

    ``periods`` say when each PR was in which state, ``days`` are :func:`release_days`.
    Exports and commits from after a time change none of its rows.
    """
    if n_plans is not None and n_plans * len(times) <= BROADCAST_DAYS:
        days = F.broadcast(days)
    start, end = epoch_micros("valid_from"), epoch_micros("valid_to")

    def shown(t: Column) -> Column:
        return (start <= t) & (end.isNull() | (t < end))

    def since(i: Column) -> Column:
        return F.get("since", i)

    merged_on = F.floor(epoch_micros("merged_at") / DAY_MICROS)
    merged = periods.filter(F.col("merged_at").isNotNull()).join(days.drop("branch"), "repo")
    merged = _at_times(merged, times, lambda t, i: shown(t) & (merged_on >= since(i)))
    merged = merged.select(*GROUP, "number", "title", "labels", "merge_commit_sha")

    authored, local_day = ntz_epoch_micros("author_ts"), F.unix_date(F.to_date("author_local_ts"))
    reverts = revert_commits(commits).filter(F.col("reverted_sha").isNotNull()).join(days, ["repo", "branch"])
    reverts = _at_times(reverts, times, lambda t, i: (authored <= t) & (local_day > since(i)))
    surviving = materialize(R.surviving_prs(merged, reverts.select(*GROUP, "reverted_sha").distinct(), GROUP))

    wip = periods.filter((F.col("state") == "open") & has_label("labels", config.WIP_LABEL))
    wip = _at_times(wip.join(days.select("repo"), "repo", "left_semi"), times, lambda t, i: shown(t))
    wip = materialize(wip.select(*GROUP, "number", "title", "created_at"))

    sections = {
        "wip_features": R.wip_features(wip, group=GROUP),
        "merged_features": R.merged_features(surviving, rules, GROUP),
        "merged_fixes": R.merged_fixes(surviving, rules, GROUP),
        "dontknow": R.dontknow(surviving, rules, None, GROUP),
        "old_prs": R.old_prs(wip, "as_of", group=GROUP),
    }
    rows = [R.as_report_rows(df, name, ["as_of"]) for name, df in sections.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("as_of", *R.REPORT_COLUMNS)
