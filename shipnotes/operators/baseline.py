"""Release baselines: the previous release commit of each planned repository and its day.

A plan names its baseline by an explicit commit SHA, which wins, or by the tag
of the previous version. The cutoff is the UTC calendar day on which that
commit was authored, read from the parsed logs of any branch of the repo.
Plans whose baseline cannot be resolved stay in the output with a null
cutoff, so no repository disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def commit_dates(commits: DataFrame) -> DataFrame:
    """``(repo, sha, author_ts)`` once per commit SHA of a repo, whatever its branches."""
    return commits.groupBy("repo", "sha").agg(F.min("author_ts").alias("author_ts"))


def resolve_release_sha(plans: DataFrame, tags: DataFrame) -> DataFrame:
    """``(repo, branch, sha)`` per plan: the explicit SHA, else the SHA of the named tag."""
    t = tags.select("repo", F.col("name").alias("prev_release_ver"), F.col("sha").alias("_tag_sha"))
    t = t.dropDuplicates(["repo", "prev_release_ver"])
    return plans.join(t, ["repo", "prev_release_ver"], "left").select(
        "repo",
        "branch",
        F.coalesce(F.col("prev_release_sha"), F.col("_tag_sha")).alias("sha"),
    )


def release_cutoffs(plans: DataFrame, tags: DataFrame, commits: DataFrame) -> DataFrame:
    """``(repo, branch, sha, cutoff, resolved)``, one row per plan."""
    resolved = resolve_release_sha(plans, tags)
    wanted = resolved.filter(F.col("sha").isNotNull()).select("repo", "sha").distinct()
    dates = commit_dates(commits.join(wanted, ["repo", "sha"], "left_semi"))
    out = resolved.join(dates, ["repo", "sha"], "left").withColumn(
        "cutoff", F.to_date(F.col("author_ts"))
    )
    return out.select(
        "repo", "branch", "sha", "cutoff", F.col("cutoff").isNotNull().alias("resolved")
    )


def unresolved_baselines(plans: DataFrame, cutoffs: DataFrame, commits: DataFrame) -> DataFrame:
    """The plans without a cutoff, and the first reason that holds.

    ``no_sha_or_tag``: the plan names neither; ``tag_not_found``: it names no
    commit, and a tag the repo lacks; ``commit_not_in_log``: no log of the repo
    has the commit; ``bad_date``: the commit has no readable author date.
    """
    missing = cutoffs.filter(~F.col("resolved")).select("repo", "sha")
    logged = commits.join(missing, ["repo", "sha"], "left_semi").select("repo").distinct()
    out = plans.select("repo", "prev_release_sha", "prev_release_ver").join(missing, "repo")
    out = out.join(logged.withColumn("_logged", F.lit(True)), "repo", "left")
    named = F.col("prev_release_sha").isNotNull() | F.col("prev_release_ver").isNotNull()
    reason = (
        F.when(~named, "no_sha_or_tag")
        .when(F.col("sha").isNull(), "tag_not_found")
        .when(F.col("_logged").isNull(), "commit_not_in_log")
        .otherwise("bad_date")
    )
    return out.withColumn("reason", reason).drop("_logged")


def release_tag_dates(tags: DataFrame, commits: DataFrame) -> DataFrame:
    """Every tag with the UTC author time of its commit and whether any log holds it."""
    shas = commits.select("repo", "sha", "author_ts")
    dates = commit_dates(shas.join(tags.select("repo", "sha").distinct(), ["repo", "sha"], "left_semi"))
    dates = dates.withColumn("in_log", F.lit(True))
    t = tags.dropDuplicates(["repo", "name"])
    return t.join(dates, ["repo", "sha"], "left").select(
        "repo",
        "name",
        "sha",
        "author_ts",
        F.coalesce(F.col("in_log"), F.lit(False)).alias("in_log"),
    )
