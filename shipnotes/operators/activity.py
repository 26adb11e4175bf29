"""What happened in each repository over time, and who did it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipnotes.config import as_utc
from shipnotes.functions.dates import epoch_micros, utc_date
from shipnotes.functions.labels import has_any_label, label_names
from shipnotes.operators.backfill import RELEASE_TAG_PATTERN
from shipnotes.rules import Rules
from shipnotes.sources.pr_exports import PR_KEY, latest_per_key

DAY_MICROS = 86_400_000_000
COUNTS = ("opened", "merged", "features", "fixes", "reverts", "releases")
# What makes up a PR's condition, besides its draft flag and labels.
CONDITION = ("title", "state", "created_at", "merged_at", "merge_commit_sha", "base_ref")


def monthly_activity(prs: DataFrame, reverts: DataFrame, tags: DataFrame, rules: Rules) -> DataFrame:
    """Counts per repository and UTC month, from the first to the last month with any.

    ``prs`` has one row per PR, ``reverts`` one per revert commit and ``tags`` one
    per tag with the ``author_ts`` of its commit. Events without a time count
    nowhere.
    """

    def events(df: DataFrame, day: Column, **counted: Column | bool) -> DataFrame:
        flags = [F.lit(counted.get(c, False)).cast("int").alias(c) for c in COUNTS]
        return df.select("repo", F.trunc(day, "month").alias("month"), *flags).filter("month is not null")

    def labelled(section: str) -> Column:
        return has_any_label("labels", rules.category_labels((section,)))

    merged = {"merged": True, "features": labelled("merged_features"), "fixes": labelled("merged_fixes")}
    releases = tags.filter(F.col("name").rlike(RELEASE_TAG_PATTERN))
    found = events(prs, utc_date("created_at"), opened=True)
    found = found.union(events(prs, utc_date("merged_at"), **merged))
    found = found.union(events(reverts, F.to_date("author_ts"), reverts=True))
    found = found.union(events(releases, F.to_date("author_ts"), releases=True))
    found = found.groupBy("repo", "month").agg(*[F.sum(c).alias(c) for c in COUNTS])

    # One row per repository and month, so the rows of a repository are few.
    following = F.lead("month").over(Window.partitionBy("repo").orderBy("month"))
    found = found.withColumn("_last", F.coalesce(F.add_months(following, -1), "month"))
    months = F.sequence("month", "_last", F.expr("interval 1 month"))
    filled = found.withColumn("_month", F.explode(months))
    counts = [F.when(F.col("_month") == F.col("month"), F.col(c)).otherwise(0).cast("bigint").alias(c) for c in COUNTS]
    return filled.select("repo", F.col("_month").alias("month"), *counts)


def contributors(prs: DataFrame, details: DataFrame, listed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The authors of the ``listed`` PRs, and whether they had none merged before the release window.

    ``details`` are the raw exports, which name each PR's author. A PR without
    one credits nobody.
    """
    authors = latest_per_key(
        details.select(*PR_KEY, "fetched_at", "pr_id", "author_login"), PR_KEY, ["fetched_at", "pr_id"]
    )
    authors = authors.filter(F.col("author_login").isNotNull()).select(*PR_KEY, "author_login")
    marked = listed.select(*PR_KEY, F.lit(1).alias("_listed"))
    merged = prs.filter(F.col("merged_at").isNotNull()).select(*PR_KEY, utc_date("merged_at").alias("_day"))
    per_author = merged.join(authors, PR_KEY).join(marked, PR_KEY, "left").groupBy("repo", "author_login")
    found = per_author.agg(F.count("_listed").alias("n_prs"), F.min("_day").alias("_first"))
    found = found.filter("n_prs > 0").join(cutoffs.select("repo", "cutoff"), "repo")
    return found.select("repo", "author_login", "n_prs", (F.col("_first") >= F.col("cutoff")).alias("first_time"))


def merge_chances(prs: DataFrame, as_of: datetime) -> DataFrame:
    """How likely a PR of each repository is merged by each age in days, at which any was.

    PRs not merged by ``as_of``, open or closed, count as unfinished: they are at risk up to
    their age then, and nothing is said about later (the Kaplan-Meier estimate). A
    repository has one row for each age at most, so windows over them stay small.
    """
    now = F.lit(round(as_utc(as_of).timestamp() * 1_000_000))
    created, merged_at = epoch_micros("created_at"), epoch_micros("merged_at")
    merged = F.coalesce(merged_at < now, F.lit(False))
    age = F.floor((F.when(merged, merged_at).otherwise(now) - created) / DAY_MICROS)
    ages = prs.filter(created < now).select("repo", F.greatest(age, F.lit(0)).cast("int").alias("age_days"), merged.alias("merged"))
    ages = ages.groupBy("repo", "age_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("merged").alias("merged"))
    by_age = Window.partitionBy("repo").orderBy("age_days")
    ages = ages.withColumn("at_risk", F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("merged") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return ages.withColumn("share_merged", 1 - stay).filter("merged > 0").select("repo", "age_days", "at_risk", "merged", "share_merged")


def state_history(details: DataFrame) -> DataFrame:
    """The periods during which each PR's condition held, from its successive fetches.

    A period starts with the first fetch that shows a condition and ends where
    the next one starts; the last is open. A PR's fetches are few, so windows per
    PR stay balanced however large a repository is.
    """
    fetches = details.select(
        *PR_KEY,
        "fetched_at",
        "pr_id",
        *CONDITION,
        F.coalesce("draft", F.lit(False)).alias("draft"),
        label_names("labels").alias("labels"),
    )
    fetches = latest_per_key(fetches, [*PR_KEY, "fetched_at"], ["pr_id"])
    in_time = Window.partitionBy(*PR_KEY).orderBy("fetched_at")
    fetches = fetches.withColumn("_now", F.struct(*CONDITION, "draft", "labels"))
    fetches = fetches.withColumn("_before", F.lag("_now").over(in_time))
    periods = fetches.filter(~F.col("_now").eqNullSafe(F.col("_before")))
    return periods.select(
        *PR_KEY,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        *CONDITION[:2],
        "draft",
        *CONDITION[2:],
        "labels",
    )
