"""Which pull request brought a commit, and which changes a revert undid.

A merged PR is linked to its merge commit by SHA. Squashed or rebased merges
lose that link, but their titles name the PR: ``Merge pull request #12 from …``
or ``… (#12)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes.functions.text import strip
from shipnotes.operators.reverts import REVERT_PHRASE

MERGE_TITLE = r"^Merge pull request #([0-9]+) from "
SQUASH_TITLE = r"\(#([0-9]+)\)$"
# The shortest SHA that a revert can name a commit by.
SHORT_SHA = 7


def named_pr(title: Column | str = "title") -> Column:
    """The number of the PR that a commit's title names, or null."""
    c = F.col(title) if isinstance(title, str) else title
    merge = F.regexp_extract(c, MERGE_TITLE, 1)
    number = F.when(merge != "", merge).otherwise(F.regexp_extract(strip(c), SQUASH_TITLE, 1))
    return number.try_cast("bigint")


def commit_prs(commits: DataFrame, prs: DataFrame) -> DataFrame:
    """``(repo, sha, number, link)``: the merged PR behind each commit that has one.

    ``link`` is ``sha`` if the PR's merge commit is the commit itself (of several
    such PRs the least number), else ``title``. ``prs`` has one row per PR.
    """
    merged = prs.filter(F.col("merged_at").isNotNull())
    by_sha = merged.select("repo", F.col("merge_commit_sha").alias("sha"), "number", F.lit("sha").alias("link"))
    named = commits.select("repo", "sha", named_pr().alias("number")).filter(F.col("number").isNotNull())
    by_title = named.join(merged.select("repo", "number"), ["repo", "number"])
    found = by_sha.filter(F.col("sha").isNotNull()).unionByName(by_title.withColumn("link", F.lit("title")))
    # 'sha' sorts before 'title'.
    best = found.groupBy("repo", "sha").agg(F.min(F.struct("link", "number")).alias("best"))
    return best.select("repo", "sha", "best.number", "best.link")


def changelog(commits: DataFrame, cutoffs: DataFrame, prs: DataFrame, reverted: DataFrame) -> DataFrame:
    """The planned branch's commits since the previous release, with the PR that brought each.

    ``cutoffs`` has one row per plan. The previous release's own commit and
    commits without a readable date are left out.
    """
    since = cutoffs.filter("resolved").select("repo", "branch", "cutoff", F.col("sha").alias("baseline"))
    found = commits.join(since, ["repo", "branch"]).filter(
        (F.to_date("author_ts") >= F.col("cutoff")) & (F.col("sha") != F.col("baseline"))
    )
    found = found.select("repo", "sha", "title", "author_ts").dropDuplicates(["repo", "sha"])
    undone = reverted.select("repo", F.col("reverted_sha").alias("sha"), F.lit(True).alias("_undone"))
    out = found.join(commit_prs(found, prs), ["repo", "sha"], "left").join(undone, ["repo", "sha"], "left")
    return out.select(
        "repo",
        "sha",
        "title",
        "author_ts",
        "number",
        F.coalesce("link", F.lit("none")).alias("link"),
        F.coalesce("_undone", F.lit(False)).alias("reverted"),
    )


def undone_commits(commits: DataFrame) -> DataFrame:
    """``(repo, sha, title, revert_sha)``: the commits that reverts name, also by a short SHA.

    Any commit whose title starts with "revert", in any case, counts. A full SHA
    wins over a short one, and a short one that fits several commits names none.
    """
    reverts = commits.filter(F.lower("title").startswith("revert"))
    names = F.regexp_extract_all("message", F.lit(f"{REVERT_PHRASE}([A-Za-z0-9]{{{SHORT_SHA},}})"), F.lit(1))
    names = reverts.select("repo", F.col("sha").alias("revert_sha"), F.explode(names).alias("name")).distinct()
    names = names.withColumn("_start", F.substring("name", 1, SHORT_SHA))
    known = commits.groupBy("repo", "sha").agg(F.min("title").alias("title"))
    known = known.withColumn("_start", F.substring("sha", 1, SHORT_SHA))
    fits = known.join(names, ["repo", "_start"]).filter(F.startswith("sha", "name"))
    one = F.struct((F.col("sha") != F.col("name")).alias("short"), "sha", "title")
    fits = fits.groupBy("repo", "revert_sha", "name").agg(F.min(one).alias("one"), F.count(F.lit(1)).alias("n"))
    fits = fits.filter(~F.col("one.short") | (F.col("n") == 1))
    return fits.select("repo", "one.sha", "one.title", "revert_sha").distinct()


def missed_reverts(commits: DataFrame, prs: DataFrame, listed: DataFrame) -> DataFrame:
    """The ``listed`` PRs with a commit that some revert names, per such commit and revert."""
    undone = undone_commits(commits)
    found = undone.drop("title").join(commit_prs(undone, prs), ["repo", "sha"])
    return found.join(listed.select("repo", "number", strip("title").alias("title")), ["repo", "number"]).select(
        "repo", "number", F.col("sha").alias("undone_sha"), "revert_sha", "title"
    )
