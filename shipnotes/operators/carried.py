"""Which pull requests each commit carried, and what became of them.

One commit can carry several PRs: those that exported links name for it, and the one whose
merge commit it is or that its title names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipnotes.operators.changelog import commit_prs, undone_commits
from shipnotes.operators.release import per_repo
from shipnotes.operators.reverts import revert_commits


def carried_prs(commits: DataFrame, prs: DataFrame, links: DataFrame) -> DataFrame:
    """``(repo, sha, number)``: the merged PRs that each of ``commits`` carried.

    ``prs`` have one row per PR, ``links`` are exported ``(repo, sha, number)``.
    """
    shas = commits.select("repo", "sha").distinct()
    linked = links.select("repo", "sha", "number").join(shas, ["repo", "sha"], "left_semi")
    merged = prs.filter(F.col("merged_at").isNotNull()).select("repo", "number")
    linked = linked.distinct().join(merged, ["repo", "number"], "left_semi").select("repo", "sha", "number")
    own = commit_prs(commits, prs).join(shas, ["repo", "sha"], "left_semi").select("repo", "sha", "number")
    return linked.union(own).distinct()


def trace_reverts(commits: DataFrame, prs: DataFrame, links: DataFrame, listed: DataFrame) -> DataFrame:
    """The PRs that each revert took back, with the commit it undid, and whether the notes still list them.

    A revert names commits by a full or a unique short SHA. Whether it was itself reverted
    plays no part.
    """
    undone = undone_commits(commits)
    shown = listed.select("repo", "number", F.lit(True).alias("listed"))
    found = undone.select("repo", "revert_sha", "sha").join(carried_prs(undone, prs, links), ["repo", "sha"])
    return found.join(shown, ["repo", "number"], "left").select(
        "repo", "revert_sha", F.col("sha").alias("undone_sha"), "number", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def fixes_by_branch(fixes: DataFrame, commits: DataFrame, prs: DataFrame, links: DataFrame) -> DataFrame:
    """Whether each logged branch holds each of ``fixes``, lacks it or reverted it.

    Repositories with one logged branch are left out. A fix is ``reverted`` on a branch if
    every commit there that carried it is named by a revert of the branch.
    """
    branches = commits.select("repo", "branch").distinct()
    several = branches.groupBy("repo").agg(F.collect_list("branch").alias("branches")).filter(F.size("branches") > 1)
    several = per_repo(several, several.count())
    fixes = fixes.select("repo", "number").join(several, "repo")

    undone = revert_commits(commits).select("repo", "branch", F.col("reverted_sha").alias("sha"), F.lit(True).alias("undone"))
    carried = carried_prs(commits, prs, links).join(fixes.select("repo", "number"), ["repo", "number"], "left_semi")
    logged = commits.select("repo", "branch", "sha").distinct().join(carried, ["repo", "sha"])
    logged = logged.join(undone.filter("sha IS NOT NULL").distinct(), ["repo", "branch", "sha"], "left")
    held = logged.groupBy("repo", "number", "branch").agg(F.bool_or(F.col("undone").isNull()).alias("held"))

    grid = fixes.select("repo", "number", F.explode("branches").alias("branch"))
    status = F.when(F.col("held").isNull(), "missing").when(F.col("held"), "held").otherwise("reverted")
    return grid.join(held, ["repo", "number", "branch"], "left").select("repo", "number", "branch", status.alias("status"))
