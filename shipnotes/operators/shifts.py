"""Months in which the share of reverted pull requests changed for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipnotes.config import materialize
from shipnotes.functions.dates import utc_date


def monthly_reverts(prs: DataFrame, reverts: DataFrame) -> DataFrame:
    """``(repo, month, merged, reverted)``: PRs by the UTC month of their merge, and how many were ever reverted."""
    named = reverts.select("repo", F.col("reverted_sha").alias("merge_commit_sha"), F.lit(1).alias("named"))
    merged = prs.filter(F.col("merged_at").isNotNull()).select("repo", "merge_commit_sha", F.trunc(utc_date("merged_at"), "month").alias("month"))
    merged = merged.join(named.filter("merge_commit_sha IS NOT NULL").distinct(), ["repo", "merge_commit_sha"], "left")
    return merged.groupBy("repo", "month").agg(F.count(F.lit(1)).alias("merged"), F.count("named").alias("reverted"))


def _fit(reverted: Column, merged: Column) -> Column:
    """The log-likelihood of so many reverts if all PRs had the same chance of one."""

    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n / merged)).otherwise(0.0)

    return part(reverted) + part(merged - reverted)


def rate_shifts(months: DataFrame, least: float) -> DataFrame:
    """The months from which a repository's PRs were reverted more or less often than before.

    A run of months is split where two rates explain it best, if they do so by ``least``
    or more than one rate does (twice the gain in log-likelihood; of equal splits the
    earliest). Both parts are then looked at in the same way, until none splits. Every
    round splits all runs of all repositories at once. A repository has one row for each
    month, so the windows stay small.
    """
    runs = months.withColumns({"start": F.lit(None).cast("date"), "score": F.lit(None).cast("double")})
    while True:
        run = Window.partitionBy("repo", "start")
        before = run.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        n, k = F.sum("merged").over(run), F.sum("reverted").over(run)
        runs = runs.withColumns({"n": n, "k": k, "n0": F.sum("merged").over(before), "k0": F.sum("reverted").over(before)})
        gain = _fit(F.col("k0"), F.col("n0")) + _fit(F.col("k") - F.col("k0"), F.col("n") - F.col("n0")) - _fit(F.col("k"), F.col("n"))
        # Rounded, so that equal splits tie whatever the order of summing.
        split = F.struct(F.round(2 * gain, 9).alias("score"), (-F.unix_date("month")).alias("early"), "month")
        runs = runs.withColumn("split", F.max(F.when(F.col("n0") > 0, split)).over(run))
        runs = materialize(runs.withColumn("splits", F.coalesce(F.col("split.score") >= least, F.lit(False))))
        done = runs.filter("splits").isEmpty()
        later = F.col("splits") & (F.col("month") >= F.col("split.month"))
        new = {c: F.when(later, F.col(f"split.{f}")).otherwise(F.col(c)) for c, f in (("start", "month"), ("score", "score"))}
        runs = runs.withColumns(new).select(*months.columns, "start", "score")
        if done:
            break
    rates = runs.groupBy("repo", "start").agg(F.max("score").alias("score"), (F.sum("reverted") / F.sum("merged")).alias("rate_after"))
    rates = rates.withColumn("rate_before", F.lag("rate_after").over(Window.partitionBy("repo").orderBy("start")))
    return rates.filter("start IS NOT NULL").select("repo", F.col("start").alias("month"), "rate_before", "rate_after", "score")
