"""Streaming and incremental jobs end where the batch jobs do, whatever the batches and restarts."""

from __future__ import annotations

import glob
import os
import re
import shutil

from pyspark.sql import functions as F

from compare import spark_rows
from shipnotes.plans.context import Workspace
from shipnotes.sources.commit_log import parse_commit_logs
from shipnotes.sources.pr_exports import ingest_pr_exports
from shipnotes.sources.tables import read_table
from shipnotes.streaming import commits as C
from shipnotes.streaming import derived as D
from shipnotes.streaming import label_changes as L
from shipnotes.streaming import snapshot as S


def same(a, b) -> bool:
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def split_files(parts, folder):
    """Write each DataFrame as one Parquet file, with increasing times so the stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(parts):
        tmp = f"{folder}_tmp{i}"
        df.coalesce(1).write.parquet(tmp)
        (src,) = glob.glob(f"{tmp}/*.parquet")
        dst = f"{folder}/{i:03d}.parquet"
        shutil.move(src, dst)
        os.utime(dst, (1_700_000_000 + 10 * i,) * 2)


def test_a_batch_shuffles_lines_only_to_group_them(spark):
    rows = [(n, "r", "main", "commit a" if n % 5 == 0 else "    text") for n in [*range(12), 3, 5, 11]]
    emitted, rest, frontier = C.process_lines(spark.createDataFrame(rows, "line_no long, repo string, branch string, line string"), None, None)
    assert not re.search(r"Exchange hashpartitioning\(repo#\d+, branch#\d+, line_no#", emitted._jdf.queryExecution().toString())
    assert emitted.count() == 2 and sorted(r["line_no"] for r in rest.collect()) == [10, 11]
    assert [r["frontier"] for r in frontier.collect()] == [10]


def test_commit_stream_with_split_lines_redelivery_and_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, root, "log_lines")
    n = lines.agg(F.max("line_no")).first()[0]
    cuts = [0, n // 4, n // 2, 3 * n // 4, n + 1]
    parts = [lines.filter((F.col("line_no") > cuts[i]) & (F.col("line_no") <= cuts[i + 1])) for i in range(4)]
    parts.append(lines.filter(F.col("line_no").between(10, 60)))
    inp, out = f"{scratch_dir}/lines", f"{scratch_dir}/out"
    split_files(parts[:2], inp)
    C.start_commit_stream(spark, inp, out, files_per_batch=1, block_lines=50).awaitTermination()
    # a stop after two files; the restart picks up the rest from the checkpoint
    for i, df in enumerate(parts[2:], start=2):
        split_files([df], f"{scratch_dir}/more{i}")
        shutil.move(f"{scratch_dir}/more{i}/000.parquet", f"{inp}/{i:03d}.parquet")
        os.utime(f"{inp}/{i:03d}.parquet", (1_700_000_000 + 10 * i,) * 2)
    C.start_commit_stream(spark, inp, out, files_per_batch=1, block_lines=50).awaitTermination()
    C.flush_commit_stream(spark, out)
    C.flush_commit_stream(spark, out)
    assert same(C.read_commits(spark, out), parse_commit_logs(spark, root))


def test_snapshot_stream_with_late_and_repeated_rows(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    d, i = read_table(spark, root, "pr_details"), read_table(spark, root, "pr_issues")
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp")
    # newer rows first, older (late) rows after, then a repeat of the newer file
    split_files([d.filter(F.col("fetched_at") >= cut), d.filter(F.col("fetched_at") < cut), d.filter(F.col("fetched_at") >= cut)], f"{scratch_dir}/d")
    split_files([i.filter(F.col("fetched_at") < cut), i.filter(F.col("fetched_at") >= cut)], f"{scratch_dir}/i")
    got = S.run_snapshot_stream(spark, f"{scratch_dir}/d", f"{scratch_dir}/i", f"{scratch_dir}/out", files_per_batch=1)
    assert same(got, ingest_pr_exports(spark, root))


def test_upsert_batches_in_any_order_and_twice(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    d, i = read_table(spark, root, "pr_details"), read_table(spark, root, "pr_issues")
    cut = F.lit("2021-06-01 00:00:00").cast("timestamp")
    batches = {
        "late": (d.filter(F.col("fetched_at") < cut), i.filter(F.col("fetched_at") < cut)),
        "new": (d.filter(F.col("fetched_at") >= cut), i.filter(F.col("fetched_at") >= cut)),
    }
    store = f"{scratch_dir}/store"
    for name in ("new", "late", "new"):
        got = S.upsert_pr_snapshot(spark, store, *batches[name], name)
    assert same(got, ingest_pr_exports(spark, root))


def test_reverted_shas_stream_matches_batch(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Workspace(spark, root)
    out = f"{scratch_dir}/rev"
    hook = D.revert_hook(spark, t.plans, t.tables.repo_tags, out)
    C.start_commit_stream(spark, f"{root}/log_lines.parquet", out, on_commits=hook).awaitTermination()
    C.flush_commit_stream(spark, out, on_commits=hook)
    assert same(D.read_reverted(spark, out), t.reverted)


def test_release_counts_from_streams_in_either_order(spark, data_dir, scratch_dir):
    from shipnotes.operators.release import section_counts

    root = os.path.join(data_dir, "sf0.001")
    ws = Workspace(spark, root)
    want = section_counts(ws.report(), ws.plans)
    lines = read_table(spark, root, "log_lines")
    n = lines.agg(F.max("line_no")).first()[0]
    split_files([lines.filter(F.col("line_no") <= n // 2), lines.filter(F.col("line_no") > n // 2)], f"{scratch_dir}/lines")
    d, i = read_table(spark, root, "pr_details"), read_table(spark, root, "pr_issues")
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp")
    split_files([d.filter(F.col("fetched_at") >= cut), d.filter(F.col("fetched_at") < cut)], f"{scratch_dir}/d")
    split_files([i], f"{scratch_dir}/i")
    job = D.ReleaseCountsJob(spark, root, f"{scratch_dir}/counts")
    # commits first, then the PR exports: baselines and reverts arrive before the PRs they affect
    C.start_commit_stream(spark, f"{scratch_dir}/lines", job.commits_out, files_per_batch=1, on_commits=job.on_commits).awaitTermination()
    C.flush_commit_stream(spark, job.commits_out, on_commits=job.on_commits)
    S.start_snapshot_stream(spark, f"{scratch_dir}/d", f"{scratch_dir}/i", job.snapshot_out, files_per_batch=1, on_batch=job.on_snapshot).awaitTermination()
    assert same(job.counts(), want)


def test_verdict_stream_follows_prs_out_of_the_population(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    ws = Workspace(spark, root)
    d, i = read_table(spark, root, "pr_details"), read_table(spark, root, "pr_issues")
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp")
    # older fetches first: many PRs are open there and closed (or merged long ago) later
    split_files([d.filter(F.col("fetched_at") < cut), d.filter(F.col("fetched_at") >= cut)], f"{scratch_dir}/d")
    split_files([i.filter(F.col("fetched_at") < cut), i.filter(F.col("fetched_at") >= cut)], f"{scratch_dir}/i")
    out = f"{scratch_dir}/verdicts"
    S.start_snapshot_stream(
        spark, f"{scratch_dir}/d", f"{scratch_dir}/i", out, files_per_batch=1, on_batch=D.verdict_hook(ws, out)
    ).awaitTermination()
    first = spark.read.parquet(f"{out}/verdicts/batch=0").filter(F.col("verdict").isNotNull()).select("repo", "number")
    final = D.read_verdicts(spark, out)
    assert first.exceptAll(final.select("repo", "number")).count() > 0
    assert same(final, ws.verdicts.select("repo", "number", "verdict", "ticked_label"))


def test_label_changes_add_up_to_the_plan(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    ws = Workspace(spark, root)
    details, issues = read_table(spark, root, "pr_details"), read_table(spark, root, "pr_issues")
    cut = details.selectExpr("percentile_approx(unix_micros(fetched_at), 0.6)").first()[0]
    early = F.unix_micros("fetched_at") <= cut
    # Late rows and repeats come last and must change nothing.
    split_files([details.filter(early), details.filter(~early), details.filter(early).sample(0.3, seed=1)], f"{scratch_dir}/d")
    split_files([issues.filter(early), issues.filter(~early), issues.filter(early).sample(0.3, seed=1)], f"{scratch_dir}/i")
    out = f"{scratch_dir}/changes"
    S.start_snapshot_stream(
        spark, f"{scratch_dir}/d", f"{scratch_dir}/i", out, files_per_batch=1, on_batch=L.label_change_hook(ws, out)
    ).awaitTermination()

    plan = set()
    feed = sorted(L.read_label_changes(spark, out).collect(), key=lambda r: (r["batch"], r["change"] == "planned"))
    for *action, change, _ in map(tuple, feed):
        assert (tuple(action) in plan) == (change == "withdrawn")
        plan ^= {tuple(action)}
    assert plan == {tuple(r) for r in ws.label_actions.select("repo", "number", "action", "label", "reason").collect()}
    assert {r["batch"] for r in feed} == {0, 1} and any(r["change"] == "withdrawn" for r in feed)
