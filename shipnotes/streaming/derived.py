"""Tables kept current from the snapshot and commit streams: reverted SHAs, verdicts, counts.

Each job hooks into a stream's micro-batches and writes small per-batch
tables beside it; the current answer is a cheap view over those tables, so it
can be read at any time while the streams run.

- Reverted SHAs: every batch of commits adds the revert commits it holds on
  planned branches and the author dates of baseline commits it holds. A
  reverted SHA is in the set once a revert naming it and its repo's
  baseline have both arrived, in either order.
- Label verdicts: every batch of PR changes re-decides the verdict of the PRs
  it touched; a PR that left the audit population gets a tombstone, so the
  view drops it.
- Release counts: every PR's contribution to the five section counts is
  stored per batch. A batch of PR changes recomputes the contributions of
  the PRs it touched; a batch of commits recomputes those of the PRs its new
  baselines or reverts can affect. The counts are the sum of each PR's
  latest contributions, so they rise and fall as PRs change or are found
  reverted.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.functions.dates import instant, utc_date
from shipnotes.functions.labels import has_any_label, has_label
from shipnotes.operators import audit as A
from shipnotes.operators.baseline import resolve_release_sha
from shipnotes.operators.release import per_repo
from shipnotes.operators.reverts import is_revert, reverted_sha
from shipnotes.plans.context import Workspace
from shipnotes.sources.tables import Tables
from shipnotes.streaming import commits as C
from shipnotes.streaming import snapshot as S
from shipnotes.streaming.paths import batch_dir, batches, compact, exists, read_latest, shared_dir, write_batch


def _batch_name(batch_id: int) -> str:
    return f"flush{batch_id}" if batch_id < 0 else str(batch_id)


def revert_hook(spark: SparkSession, plans: DataFrame, tags: DataFrame, out: str):
    """A commit hook that records revert candidates and baseline dates of each batch."""
    shas = resolve_release_sha(plans, tags).filter(F.col("sha").isNotNull()).persist()
    n_plans = plans.count()

    def hook(commits: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        reverts = (
            commits.filter(is_revert("title"))
            .join(per_repo(plans.select("repo", "branch"), n_plans), ["repo", "branch"], "inner")
            .select("repo", reverted_sha("message").alias("reverted_sha"), F.to_date("author_local_ts").alias("day"))
            .filter(F.col("reverted_sha").isNotNull())
        )
        write_batch(reverts, f"{out.rstrip('/')}/reverts/batch={name}")
        base = commits.join(per_repo(shas.select("repo", "sha"), n_plans), ["repo", "sha"], "inner").select(
            "repo", "author_ts"
        )
        write_batch(base, f"{out.rstrip('/')}/baselines/batch={name}")

    return hook


def read_reverted(spark: SparkSession, out: str) -> DataFrame:
    """The reverted SHAs known so far: in-window reverts of repos whose baseline has arrived."""
    reverts = spark.read.parquet(f"{out.rstrip('/')}/reverts")
    cutoffs = (
        spark.read.parquet(f"{out.rstrip('/')}/baselines")
        .groupBy("repo")
        .agg(F.to_date(F.min("author_ts")).alias("cutoff"))
        .filter(F.col("cutoff").isNotNull())
    )
    return (
        reverts.join(cutoffs, "repo", "inner")
        .filter(F.col("day") > F.col("cutoff"))
        .select("repo", "reverted_sha")
        .distinct()
    )


def stream_reverted_shas(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s log lines to the end, keeping the reverted-SHA set; return it."""
    t = Tables(spark, root)
    out = shared_dir(spark, f"reverted-stream-{uuid.uuid4().hex}")
    hook = revert_hook(spark, t.release_plans, t.repo_tags, out)
    C.start_commit_stream(spark, f"{root.rstrip('/')}/log_lines.parquet", out, on_commits=hook).awaitTermination()
    C.flush_commit_stream(spark, out, on_commits=hook)
    return read_reverted(spark, out)


def verdict_hook(ws: Workspace, out: str):
    """A snapshot hook that re-decides the verdict of every PR a batch changed."""
    cutoffs = ws.cutoffs.select("repo", "branch", "sha", "cutoff", "resolved").persist()
    plans = ws.plans.select("repo").distinct().persist()
    rules = ws.rules

    def hook(changes: DataFrame, batch_id: int) -> None:
        prs = S.state_to_snapshot(changes)
        pop = A.audit_population(prs, plans, cutoffs, ws.n_plans)
        v = A.with_verdicts(A.with_evidence(pop, rules)).select("repo", "number", "verdict", "ticked_label")
        keys = changes.select("repo", "number")
        rows = keys.join(v, ["repo", "number"], "left")
        write_batch(rows, batch_dir(out, "verdicts", batch_id))
        compact(changes.sparkSession, out, "verdicts", ["repo", "number"], batch_id)

    return hook


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """Current verdicts: the latest decision per PR, tombstones left out."""
    latest = read_latest(spark, out, "verdicts", ["repo", "number"])
    return latest.filter(F.col("verdict").isNotNull()).select("repo", "number", "verdict", "ticked_label")


def stream_label_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the PR exports under ``root`` to the end, keeping verdicts current; return them."""
    ws = Workspace(spark, root)
    out = shared_dir(spark, f"verdict-stream-{uuid.uuid4().hex}")
    S.start_snapshot_stream(
        spark,
        f"{root.rstrip('/')}/pr_details.parquet",
        f"{root.rstrip('/')}/pr_issues.parquet",
        out,
        on_batch=verdict_hook(ws, out),
    ).awaitTermination()
    return read_verdicts(spark, out)


CONTRIBUTION_KEY = ["repo", "number", "section"]


class ReleaseCountsJob:
    """Section counts kept current from a snapshot stream and a commit stream.

    Both streams' hooks run in the driver; a lock makes each refresh see one
    consistent state of the snapshot, the cutoffs and the reverted set.
    """

    def __init__(self, spark: SparkSession, root: str, base: str, as_of: datetime = config.DEFAULT_AS_OF):
        self.spark = spark
        self.base = base.rstrip("/")
        self.snapshot_out = f"{self.base}/snapshot"
        self.commits_out = f"{self.base}/commits"
        ws = Workspace(spark, root, as_of=as_of)
        self.ws = ws
        self.rules = ws.rules
        self.plans = ws.plans.select("repo").distinct().persist()
        self.revert_hook = revert_hook(spark, ws.plans, ws.tables.repo_tags, self.base)
        self.lock = threading.Lock()

    # current state ----------------------------------------------------------
    def _snapshot(self) -> DataFrame | None:
        if not exists(self.spark, f"{self.snapshot_out}/changes"):
            return None
        return S.read_snapshot(self.spark, self.snapshot_out).drop("body")

    def _cutoffs(self) -> DataFrame:
        if not exists(self.spark, f"{self.base}/baselines"):
            return self.spark.createDataFrame([], "repo string, cutoff date")
        return (
            self.spark.read.parquet(f"{self.base}/baselines")
            .groupBy("repo")
            .agg(F.to_date(F.min("author_ts")).alias("cutoff"))
            .filter(F.col("cutoff").isNotNull())
        )

    def _reverted(self) -> DataFrame:
        if not exists(self.spark, f"{self.base}/reverts"):
            return self.spark.createDataFrame([], "repo string, reverted_sha string")
        return read_reverted(self.spark, self.base)

    # contributions ----------------------------------------------------------
    def contributions(self, keys: DataFrame, prs: DataFrame) -> DataFrame:
        """``(repo, number, section, n)`` for each key: five rows, zeros included."""
        joined = keys.select("repo", "number").distinct().join(prs, ["repo", "number"], "left")
        planned = joined.join(self.plans.withColumn("_planned", F.lit(True)), "repo", "left")
        cut = self._cutoffs()
        rev = self._reverted().select("repo", F.col("reverted_sha").alias("merge_commit_sha"), F.lit(True).alias("_rev")).distinct()
        df = planned.join(cut, "repo", "left").join(rev, ["repo", "merge_commit_sha"], "left")
        labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
        on = F.coalesce(F.col("_planned"), F.lit(False))
        wip = on & F.coalesce(F.col("state") == "open", F.lit(False)) & has_label(labels, config.WIP_LABEL)
        old = wip & F.coalesce(F.col("created_at") < instant(self.ws.as_of - timedelta(days=365)), F.lit(False))
        surv = (
            on
            & F.col("merged_at").isNotNull()
            & F.col("cutoff").isNotNull()
            & F.coalesce(utc_date("merged_at") >= F.col("cutoff"), F.lit(False))
            & F.col("_rev").isNull()
        )
        kinds = self.rules.category_kinds(("merged_features",))
        n_features = sum((has_any_label(labels, lab).cast("int") for _, _, _, lab in kinds), F.lit(0))
        fix = has_any_label(labels, self.rules.category_labels(("merged_fixes",)))
        unknown = ~has_any_label(labels, self.rules.category_labels())

        def n(cond: F.Column, value: F.Column | None = None) -> F.Column:
            return F.when(cond, value if value is not None else F.lit(1)).otherwise(F.lit(0)).cast("bigint")

        rows = F.array(
            F.struct(F.lit("wip_features").alias("section"), n(wip).alias("n")),
            F.struct(F.lit("merged_features").alias("section"), n(surv, n_features).alias("n")),
            F.struct(F.lit("merged_fixes").alias("section"), n(surv & fix).alias("n")),
            F.struct(F.lit("dontknow").alias("section"), n(surv & unknown).alias("n")),
            F.struct(F.lit("old_prs").alias("section"), n(old).alias("n")),
        )
        return df.select("repo", "number", F.inline(rows))

    def _refresh(self, keys: DataFrame, prs: DataFrame) -> None:
        """Store the contributions of ``keys`` as the next batch; a replay stores the same values again."""
        batch_id = max(batches(self.spark, f"{self.base}/contributions"), default=-1) + 1
        write_batch(self.contributions(keys, prs), batch_dir(self.base, "contributions", batch_id))
        compact(self.spark, self.base, "contributions", CONTRIBUTION_KEY, batch_id)

    # stream hooks -----------------------------------------------------------
    def on_snapshot(self, changes: DataFrame, batch_id: int) -> None:
        with self.lock:
            # The batch holds the whole new state of its PRs, so the snapshot is not read.
            self._refresh(changes.select("repo", "number"), S.state_to_snapshot(changes).drop("body"))

    def on_commits(self, commits: DataFrame, batch_id: int) -> None:
        with self.lock:
            self.revert_hook(commits, batch_id)
            prs = self._snapshot()
            if prs is None:
                return
            name = _batch_name(batch_id)
            new_base = self.spark.read.parquet(f"{self.base}/baselines/batch={name}").select("repo").distinct()
            targets = self.spark.read.parquet(f"{self.base}/reverts/batch={name}").select(
                "repo", F.col("reverted_sha").alias("merge_commit_sha")
            ).distinct()
            affected = prs.join(new_base, "repo", "left_semi").select("repo", "number").unionByName(
                prs.join(targets, ["repo", "merge_commit_sha"], "left_semi").select("repo", "number")
            )
            self._refresh(affected, prs)

    def counts(self) -> DataFrame:
        """Current counts per planned repo and section, zeros included."""
        grid = self.plans.select("repo", F.explode(F.array(*[F.lit(s) for s in config.SECTIONS])).alias("section"))
        if not exists(self.spark, f"{self.base}/contributions"):
            return grid.select("repo", "section", F.lit(0).cast("bigint").alias("n"))
        latest = read_latest(self.spark, self.base, "contributions", CONTRIBUTION_KEY)
        sums = latest.groupBy("repo", "section").agg(F.sum("n").alias("_n"))
        return grid.join(sums, ["repo", "section"], "left").select(
            "repo", "section", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n")
        )


def stream_release_counts(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Stream PR exports and log lines under ``root`` to the end, keeping section counts; return them."""
    base = shared_dir(spark, f"counts-stream-{uuid.uuid4().hex}")
    job = ReleaseCountsJob(spark, root, base, as_of)
    S.start_snapshot_stream(
        spark,
        f"{root.rstrip('/')}/pr_details.parquet",
        f"{root.rstrip('/')}/pr_issues.parquet",
        job.snapshot_out,
        on_batch=job.on_snapshot,
    ).awaitTermination()
    C.start_commit_stream(
        spark, f"{root.rstrip('/')}/log_lines.parquet", job.commits_out, on_commits=job.on_commits
    ).awaitTermination()
    C.flush_commit_stream(spark, job.commits_out, on_commits=job.on_commits)
    return job.counts()
