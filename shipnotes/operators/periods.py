"""Distinct commit authors of any run of months, answered from small stored summaries.

A month's summary holds the exact number of its commits and a HyperLogLog sketch of its
authors. Sketches of several months merge, so an author active in many of them counts
once, and a new period length needs no look at the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.streaming.paths import batches, write_batch

# 2 to this power registers for each sketch: a standard error of 0.8 %. Few authors are counted exactly.
SKETCH_BITS = 14


def monthly_summaries(commits: DataFrame) -> DataFrame:
    """``(repo, month, authors, n_commits)`` for each UTC month with a dated commit that names its author.

    A commit on several branches counts once.
    """
    dated = commits.filter(F.col("author_ts").isNotNull() & F.col("author").isNotNull())
    dated = dated.groupBy("repo", F.trunc(F.to_date("author_ts"), "month").alias("month"), "sha").agg(F.min("author").alias("author"))
    return dated.groupBy("repo", "month").agg(
        F.hll_sketch_agg("author", F.lit(SKETCH_BITS)).alias("authors"), F.count(F.lit(1)).alias("n_commits")
    )


def add_months(commits: DataFrame, store: str) -> str:
    """Add the summaries of months after the last one in ``store``; stored months stay as they are.

    Give it only commits of months that are over: a month is never stored twice.
    """
    months = F.trunc(F.to_date("author_ts"), "month")
    number = F.year(months) * 12 + F.month(months)
    stored = batches(commits.sparkSession, store)
    new = commits.filter(number > stored[-1]) if stored else commits
    last = new.agg(F.max(number)).first()[0]
    if last is not None:
        write_batch(monthly_summaries(new), f"{store.rstrip('/')}/batch={last}")
    return store


def authors_of_periods(spark: SparkSession, store: str, months: int = 12) -> DataFrame:
    """For each repo and month, the authors and commits of the ``months`` up to it, from the ``store`` alone.

    Months without commits between a repo's first and last are included.
    """
    stored = spark.read.parquet(store)
    ends = F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))
    counted = stored.select("repo", F.explode(ends).alias("month"), "authors", "n_commits").groupBy("repo", "month")
    counted = counted.agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors"), F.sum("n_commits").alias("n_commits"))
    whole = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    grid = stored.groupBy("repo").agg(whole.alias("months")).select("repo", F.explode("months").alias("month"))
    none = F.lit(0).cast("bigint")
    return grid.join(counted, ["repo", "month"], "left").select(
        "repo", "month", F.coalesce("n_authors", none).alias("n_authors"), F.coalesce("n_commits", none).alias("n_commits")
    )
