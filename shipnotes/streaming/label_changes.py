"""What changes in the planned label actions as PR exports stream in.

Planning all labels anew after each export would repeat what is already known. Instead each
micro-batch plans the labels of the PRs it touched, compares them with the plan stored for
these PRs, and writes only the difference: actions newly ``planned``, and earlier ones
``withdrawn``. Whoever applies the feed in order always holds the current plan.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.operators import audit as A
from shipnotes.plans.context import Workspace
from shipnotes.sources.pr_exports import PR_KEY
from shipnotes.streaming import snapshot as S
from shipnotes.streaming.paths import batch_dir, batches, compact, read_latest, shared_dir, write_batch

ACTIONS = "array<struct<action:string,label:string,reason:string>>"


def label_change_hook(ws: Workspace, out: str):
    """A snapshot hook that writes the changed label actions of every PR a batch touched."""
    cutoffs = ws.cutoffs.select("repo", "branch", "sha", "cutoff", "resolved").persist()
    plans = ws.plans.select("repo").distinct().persist()
    rules = ws.rules

    def planned(prs: DataFrame) -> DataFrame:
        population = A.audit_population(prs, plans, cutoffs, ws.n_plans)
        open_prs = population.filter(F.col("state") == "open")
        types = A.type_actions(A.with_verdicts(A.with_evidence(population, rules)))
        ages = A.age_actions(A.labels_old(open_prs, ws.as_of))
        return A.plan_label_actions(A.wip_actions(open_prs), ages, types)

    def hook(changes: DataFrame, batch_id: int) -> None:
        spark, none = changes.sparkSession, F.array().cast(ACTIONS)
        actions = planned(S.state_to_snapshot(changes)).groupBy(*PR_KEY)
        actions = actions.agg(F.array_sort(F.collect_list(F.struct("action", "label", "reason"))).alias("actions"))
        now = changes.select(*PR_KEY).join(actions, PR_KEY, "left").withColumn("actions", F.coalesce("actions", none))
        path = batch_dir(out, "label_plans", batch_id)
        write_batch(now, path)
        now = spark.read.parquet(path)

        if any(b < batch_id for b in batches(spark, f"{out.rstrip('/')}/label_plans")):
            before = read_latest(spark, out, "label_plans", PR_KEY, batch_id - 1).withColumnRenamed("actions", "before")
            now = now.join(before, PR_KEY, "left").withColumn("before", F.coalesce("before", none))
        else:
            now = now.withColumn("before", none)

        def difference(a: str, b: str, change: str) -> DataFrame:
            return now.select(*PR_KEY, F.inline(F.array_except(a, b)), F.lit(change).alias("change"))

        feed = difference("actions", "before", "planned").union(difference("before", "actions", "withdrawn"))
        write_batch(feed, batch_dir(out, "label_changes", batch_id))
        compact(spark, out, "label_plans", PR_KEY, batch_id)

    return hook


def read_label_changes(spark: SparkSession, out: str) -> DataFrame:
    """The feed so far: each ``change`` of an action, with the ``batch`` that made it."""
    columns = [*PR_KEY, "action", "label", "reason", "change", F.col("batch").cast("bigint").alias("batch")]
    return spark.read.parquet(f"{out.rstrip('/')}/label_changes").select(*columns)


def stream_label_changes(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Stream the PR exports under ``root`` to the end and return the feed of label changes."""
    ws = Workspace(spark, root, as_of=as_of)
    out = shared_dir(spark, f"label-changes-{uuid.uuid4().hex}")
    details, issues = (f"{root.rstrip('/')}/{name}.parquet" for name in ("pr_details", "pr_issues"))
    S.start_snapshot_stream(spark, details, issues, out, on_batch=label_change_hook(ws, out)).awaitTermination()
    return read_label_changes(spark, out)
