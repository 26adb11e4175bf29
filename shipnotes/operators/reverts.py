"""Revert detection on parsed commits.

A revert commit has a title starting ``Revert "`` (case-sensitive). It names
one target: on the first message line that contains ``This reverts commit ``,
the run of ASCII letters and digits after the phrase's last occurrence. Only
line feeds split lines, so a carriage return stays part of its line.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes.config import materialize, work_dir

REVERT_PREFIX = 'Revert "'
REVERT_PHRASE = "This reverts commit "

# (?d): only '\n' ends a line; (?m): '^' matches at every line start. The
# greedy '.*' reaches the last occurrence of the phrase on the first line
# that holds it.
REVERT_TARGET_PATTERN = r"(?dm)^.*This reverts commit ([A-Za-z0-9]*)"


def is_revert(title: Column | str = "title") -> Column:
    c = F.col(title) if isinstance(title, str) else title
    return F.coalesce(c.startswith(REVERT_PREFIX), F.lit(False))


def reverted_sha(message: Column | str = "message") -> Column:
    """The SHA a revert names, or null when it names none."""
    c = F.col(message) if isinstance(message, str) else message
    return F.nullif(F.regexp_extract(c, REVERT_TARGET_PATTERN, 1), F.lit(""))


def revert_commits(commits: DataFrame, with_title: bool = False) -> DataFrame:
    """Every revert commit of every logged branch, with the SHA it names."""
    extra = ["title"] if with_title else []
    return commits.filter(is_revert("title")).select(
        "repo",
        "branch",
        "sha",
        "author_local_ts",
        "author_ts",
        reverted_sha("message").alias("reverted_sha"),
        *extra,
    )


def window_reverts(commits: DataFrame, windows: DataFrame) -> DataFrame:
    """Revert commits on a window's branch whose local author day is after its ``cutoff``.

    Null dates are outside every window. Output: the revert columns of
    :func:`revert_commits`, the title and the columns of ``windows``.
    """
    reverts = revert_commits(commits, with_title=True).join(windows, ["repo", "branch"], "inner")
    return reverts.filter(F.to_date("author_local_ts") > F.col("cutoff"))


def detect_reverts(commits: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Distinct ``(repo, reverted_sha)`` named by in-window reverts of the planned branch."""
    w = cutoffs.filter("resolved").select("repo", "branch", "cutoff")
    hits = window_reverts(commits, w).filter(F.col("reverted_sha").isNotNull())
    return hits.select("repo", "reverted_sha").distinct()


def revert_chains(reverts: DataFrame) -> DataFrame:
    """Resolve reverts of reverts: which named commits stay undone.

    ``reverts`` are revert commits ``(repo, sha, reverted_sha)`` of one branch
    per repo. A commit no revert names is not undone; a target is undone when
    some revert naming it is not itself undone. Targets whose status depends
    on a cycle get null.

    The status is settled bottom-up by depth: a revert that nobody reverts is
    effective (depth 0); a target is known once a revert naming it is found
    effective, or all of them are found undone. Each round joins the unsettled
    edges with the statuses settled in the round before, and keeps the edges
    whose revert is still unsettled. The rounds end when nothing new is settled;
    what is left are cycles.
    """
    spark = reverts.sparkSession
    edges = reverts.filter(F.col("reverted_sha").isNotNull())
    edges = edges.select("repo", F.col("sha").alias("rev"), F.col("reverted_sha").alias("target")).distinct()
    pending = edges = materialize(edges)
    named = edges.select("repo", F.col("target").alias("rev")).distinct()
    settled = edges.select("repo", "rev").distinct().join(named, ["repo", "rev"], "left_anti")
    settled = settled.select("repo", F.col("rev").alias("target"), F.lit(False).alias("undone"))

    statuses = f"{work_dir(spark).rstrip('/')}/revert-statuses-{uuid.uuid4().hex}"
    for step in itertools.count():
        path = f"{statuses}/step={step}"
        settled.write.parquet(path)
        settled = spark.read.schema("repo string, target string, undone boolean").parquet(path)
        if settled.isEmpty():
            break
        known = settled.select("repo", F.col("target").alias("rev"), F.col("undone").alias("rev_undone"))
        pending = materialize(pending.join(known, ["repo", "rev"], "left"))
        live, unknown = F.bool_or(~F.col("rev_undone")), F.bool_or(F.col("rev_undone").isNull())
        found = pending.groupBy("repo", "target").agg(F.coalesce(live, F.lit(False)).alias("undone"), unknown.alias("_open"))
        settled = found.filter(F.col("undone") | ~F.col("_open")).drop("_open")
        pending = pending.filter("rev_undone is null").drop("rev_undone")
        pending = pending.join(settled.select("repo", "target"), ["repo", "target"], "left_anti")

    status = spark.read.schema("repo string, target string, undone boolean").parquet(statuses)
    targets = edges.groupBy("repo", "target").agg(F.count(F.lit(1)).alias("n_reverts"))
    out = targets.join(status, ["repo", "target"], "left")
    return out.select("repo", F.col("target").alias("sha"), "n_reverts", "undone")
