"""Results that must hold whatever the size: positions, long revert chains, flushes, baselines."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipnotes.operators.backfill import merged_in_windows, release_windows, reverted_in_windows
from shipnotes.operators.baseline import release_cutoffs, unresolved_baselines
from shipnotes.operators.ordering import position_within
from shipnotes.operators.render import _wrap_pattern
from shipnotes.operators.reverts import revert_chains
from shipnotes.streaming import commits as C
from shipnotes.streaming import paths as P


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_of_a_large_repository(spark, adaptive):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        rows = spark.range(120_000).select(
            F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("repo"),
            F.col("id").alias("number"),
            F.concat(F.lit("A title that takes some room "), F.sha2(F.col("id").cast("string"), 256)).alias("title"),
        )
        order = [F.xxhash64("number"), "number"]
        got = position_within(rows, ["repo"], order)
        want = F.row_number().over(Window.partitionBy("repo").orderBy(*order))
        assert got.count() == 120_000
        assert got.exceptAll(rows.withColumn("position", want)).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_long_revert_chain(spark):
    n = 66
    reverts = spark.createDataFrame([("r", f"c{i + 1}", f"c{i}") for i in range(n)], "repo string, sha string, reverted_sha string")
    got = {r["sha"]: r["undone"] for r in revert_chains(reverts).collect()}
    assert got == {f"c{i}": (n - i) % 2 == 1 for i in range(n)}


def test_commit_stream_goes_on_after_a_flush(spark, scratch_dir):
    def commits(first, *shas):
        lines = [x for s in shas for x in (f"commit {s}", "Date:   Tue Jun 2 23:11:12 2020 -0700", "", f"    Title {s}", "")]
        return spark.createDataFrame([(first + i, "r", "main", x) for i, x in enumerate(lines)], "line_no long, repo string, branch string, line string")

    # Made-up log lines; the second delivery repeats the end of the first.
    deliveries = [commits(0, "s1", "s2"), commits(5, "s2", "s3", "s4"), commits(20, "s5")]
    for d in deliveries:
        d.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lines")
        C.start_commit_stream(spark, f"{scratch_dir}/lines", f"{scratch_dir}/out").awaitTermination()
        C.flush_commit_stream(spark, f"{scratch_dir}/out")
        C.flush_commit_stream(spark, f"{scratch_dir}/out")
    assert sorted(r["sha"] for r in C.read_commits(spark, f"{scratch_dir}/out").collect()) == ["s1", "s2", "s3", "s4", "s5"]


def test_reasons_of_unresolved_baselines(spark):
    plans = spark.createDataFrame(
        [("a", "m", None, None), ("b", "m", None, "1.0"), ("c", "m", "gone", "1.0"), ("d", "m", "bad", None), ("e", "m", None, "1.0")],
        "repo string, branch string, prev_release_sha string, prev_release_ver string",
    )
    tags = spark.createDataFrame([(r, "1.0", "good") for r in "ce"], "repo string, name string, sha string")
    logged = [("d", "m", "bad", None), ("e", "m", "good", "2020-01-01"), ("c", "m", "good", "2020-01-01")]
    log = spark.createDataFrame(logged, "repo string, branch string, sha string, day string")
    log = log.withColumn("author_ts", F.col("day").cast("timestamp"))
    got = unresolved_baselines(plans, release_cutoffs(plans, tags, log), log).collect()
    assert {r["repo"]: (r["sha"], r["reason"]) for r in got} == {
        "a": (None, "no_sha_or_tag"), "b": (None, "tag_not_found"), "c": ("gone", "commit_not_in_log"), "d": ("bad", "bad_date"),
    }


def test_wrapped_titles_keep_all_text(spark):
    title = "abc def and\u0085more " + "x" * 70
    df = spark.createDataFrame([(title,)], "t string")
    lines = df.select(F.regexp_extract_all("t", F.lit(_wrap_pattern(60)), F.lit(0))).first()[0]
    assert "".join(lines).replace(" ", "") == title.replace(" ", "") and max(map(len, lines)) <= 60


def test_windows_of_many_releases(spark):
    # Made-up tags at uneven distances, some on one day, and PRs and reverts of every day.
    days = sorted((i * i) % 700 for i in range(60))
    day = "timestamp'2020-01-01' + make_interval(0, 0, 0, d)"
    tags = spark.createDataFrame([("r", f"1.{i}.0", d) for i, d in enumerate(days)], "repo string, name string, d int")
    tags = tags.withColumn("author_ts", F.expr(f"{day} + interval 13 hours").cast("timestamp_ntz"))
    plans = spark.createDataFrame([("r", "main")], "repo string, branch string")
    windows = release_windows(tags, plans)
    every = spark.range(720).select(F.lit("r").alias("repo"), F.lit("main").alias("branch"), F.col("id").cast("int").alias("d"))
    prs = every.select("repo", F.col("d").alias("number"), F.expr(f"{day} + interval 12 hours").alias("merged_at"))
    commits = every.select(
        "repo", "branch", F.lit("x").alias("sha"), F.lit('Revert "it"').alias("title"),
        F.format_string("This reverts commit c%d.", "d").alias("message"),
        *[F.expr(day).cast("timestamp_ntz").alias(c) for c in ("author_ts", "author_local_ts")],
    )
    merged = merged_in_windows(prs, windows)
    reverted = reverted_in_windows(commits, windows)
    at = {f"1.{i}.0": d for i, d in enumerate(days)}
    bounds = [(r["release"], (r["start"] - r["first"]).days, (r["end"] - r["first"]).days)
              for r in windows.withColumn("first", F.lit("2020-01-01").cast("date")).collect()]
    assert all(end == at[name] for name, _, end in bounds)
    assert {(r["release"], r["number"]) for r in merged.collect()} == {(n, d) for n, a, b in bounds for d in range(a, b)}
    assert {(r["release"], r["reverted_sha"]) for r in reverted.collect()} == {
        (n, f"c{d}") for n, a, b in bounds for d in range(a + 1, b + 1)
    }


def test_compacted_changes_are_not_read_again(spark, scratch_dir):
    n = P.COMPACT_EVERY + 2
    for b in range(n):
        rows = spark.createDataFrame([(0, b), (b, b)], "k int, v int").distinct()
        P.write_batch(rows, P.batch_dir(scratch_dir, "changes", b))
        P.compact(spark, scratch_dir, "changes", ["k"], b)
    latest = P.read_latest(spark, scratch_dir, "changes", ["k"])
    assert {r["k"]: r["v"] for r in latest.collect()} == {0: n - 1, **{b: b for b in range(1, n)}}
    read = {f.split("/")[-2] for f in latest.inputFiles() if "/changes/" in f}
    assert read == {f"batch={P.COMPACT_EVERY}", f"batch={P.COMPACT_EVERY + 1}"}
