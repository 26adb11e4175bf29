"""Keep the PR snapshot current while detail and issue exports keep arriving.

The snapshot is a per-PR maximum: the details row with the greatest
``(fetched_at, pr_id)`` and the issue row with the greatest
``(fetched_at, issue_id)``. A maximum is order-insensitive and idempotent,
so late rows cannot overwrite newer state and repeated rows change nothing.

Both exports are read as one stream and reduced by a streaming aggregation
keyed by ``(repo, number)``; Spark's state store keeps the running maxima
and the checkpoint records which input files are committed, so a stopped
job resumes where it stopped. Every micro-batch writes the new state of the
PRs it touched to its own folder of a change log (``changes/batch=<id>``);
replaying a batch after a failure finds that folder, so nothing is written
twice. The current snapshot is the latest change per PR, and a PR whose latest
details row is invalid is listed in the quarantine instead. The log is
compacted every few batches, so a read covers the last compacted state and the
few batches after it, however long the stream has run.

The same change log serves batch upserts: :func:`upsert_pr_snapshot` adds
files to the stream's input folders and runs the stream until it has
consumed them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipnotes.functions.labels import label_names
from shipnotes.sources.pr_exports import PR_KEY, SNAPSHOT_COLUMNS, VALID_STATES
from shipnotes.sources.tables import SCHEMAS
from shipnotes.streaming.paths import batch_dir, compact, read_latest, stream_path, write_batch

_DETAIL_FIELDS = [
    "fetched_at",
    "pr_id",
    "title",
    "state",
    "draft",
    "created_at",
    "merged_at",
    "merge_commit_sha",
    "base_ref",
    "labels",
]
_ISSUE_FIELDS = ["fetched_at", "issue_id", "body"]


def read_export_streams(
    spark: SparkSession, details_path: str, issues_path: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Streams of raw details and issue rows from Parquet files at the two paths."""

    def read(path: str, name: str) -> DataFrame:
        r = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r.parquet(stream_path(path))

    return read(details_path, "pr_details"), read(issues_path, "pr_issues")


def latest_state(details: DataFrame, issues: DataFrame) -> DataFrame:
    """Per PR: ``d`` = the greatest details struct, ``i`` = the greatest issue struct.

    Works on batch and streaming inputs alike. Rows with a null key cannot
    belong to a PR and are left out.
    """
    d = details.filter(
        F.col("repo").isNotNull() & F.col("number").isNotNull() & F.col("fetched_at").isNotNull() & F.col("pr_id").isNotNull()
    ).select(
        "repo",
        "number",
        F.struct(*[label_names("labels").alias("labels") if c == "labels" else F.col(c) for c in _DETAIL_FIELDS]).alias("d"),
        F.lit(None).cast(
            "struct<fetched_at:timestamp,issue_id:bigint,body:string>"
        ).alias("i"),
    )
    i = issues.filter(
        F.col("repo").isNotNull() & F.col("number").isNotNull() & F.col("fetched_at").isNotNull() & F.col("issue_id").isNotNull()
    ).select(
        "repo",
        "number",
        F.lit(None).cast(d.schema["d"].dataType).alias("d"),
        F.struct(*_ISSUE_FIELDS).alias("i"),
    )
    return d.unionByName(i).groupBy(*PR_KEY).agg(F.max("d").alias("d"), F.max("i").alias("i"))


def valid_details() -> F.Column:
    return F.coalesce(F.col("d.state").isin(*VALID_STATES), F.lit(False)) & F.col("d.created_at").isNotNull()


def state_to_snapshot(state: DataFrame) -> DataFrame:
    """Snapshot rows from per-PR state: both parts present and the details valid."""
    ok = state.filter(F.col("d").isNotNull() & F.col("i").isNotNull() & valid_details())
    return ok.select(
        "repo",
        "number",
        F.col("d.title").alias("title"),
        F.coalesce(F.col("i.body"), F.lit("")).alias("body"),
        F.col("d.state").alias("state"),
        F.coalesce(F.col("d.draft"), F.lit(False)).alias("draft"),
        F.col("d.created_at").alias("created_at"),
        F.col("d.merged_at").alias("merged_at"),
        F.col("d.merge_commit_sha").alias("merge_commit_sha"),
        F.col("d.base_ref").alias("base_ref"),
        F.col("d.labels").alias("labels"),
        F.col("d.fetched_at").alias("fetched_at"),
        F.col("i.fetched_at").alias("body_fetched_at"),
    )


def state_to_quarantine(state: DataFrame) -> DataFrame:
    """PRs whose chosen details row cannot enter the snapshot, with the reason."""
    reason = F.when(~F.coalesce(F.col("d.state").isin(*VALID_STATES), F.lit(False)), F.lit("invalid_state")).when(
        F.col("d.created_at").isNull(), F.lit("null_created_at")
    )
    return state.filter(F.col("d").isNotNull()).select(
        F.lit("pr_details").alias("source"),
        "repo",
        "number",
        F.col("d.pr_id").alias("record_id"),
        F.col("d.fetched_at").alias("fetched_at"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def _write_changes(out: str, extra: Callable[[DataFrame, int], None] | None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        path = batch_dir(out, "changes", batch_id)
        write_batch(batch, path)
        compact(batch.sparkSession, out, "changes", PR_KEY, batch_id)
        if extra is not None:
            # Read the written changes back rather than recomputing the batch.
            extra(batch.sparkSession.read.parquet(path), batch_id)

    return sink


def start_snapshot_stream(
    spark: SparkSession,
    details_path: str,
    issues_path: str,
    out: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the snapshot stream; its checkpoint lives in ``out/_checkpoint``.

    ``on_batch`` is called with each micro-batch's changed PR states, after
    they are written, for jobs that derive more tables from the same changes.
    """
    details, issues = read_export_streams(spark, details_path, issues_path, files_per_batch)
    writer = (
        latest_state(details, issues)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
        .foreachBatch(_write_changes(out, on_batch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, out: str) -> DataFrame:
    """The latest change per PR from the change log."""
    return read_latest(spark, out, "changes", PR_KEY)


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The current PR snapshot kept by the stream (same rows and columns as a batch ingest)."""
    return state_to_snapshot(current_state(spark, out)).select(*SNAPSHOT_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return state_to_quarantine(current_state(spark, out))


def run_snapshot_stream(
    spark: SparkSession, details_path: str, issues_path: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Consume everything available at the two paths, then return the snapshot."""
    start_snapshot_stream(spark, details_path, issues_path, out, files_per_batch).awaitTermination()
    return read_snapshot(spark, out)


def _incoming(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/incoming/{table}"


def upsert_pr_snapshot(
    spark: SparkSession, store: str, details: DataFrame, issues: DataFrame, batch_name: str
) -> DataFrame:
    """Merge a batch of new detail and issue rows into the snapshot kept under ``store``.

    The batch is stored as ``incoming/<table>/batch=<batch_name>`` and the
    snapshot stream consumes whatever it has not committed yet, so a batch
    applied again under the same name changes nothing and a stopped run
    resumes from its checkpoint. Late rows lose against newer stored state
    because the merge is a per-PR maximum. Returns the updated snapshot.
    """
    for table, df in (("pr_details", details), ("pr_issues", issues)):
        path = f"{_incoming(store, table)}/batch={batch_name}"
        write_batch(df.select(*SCHEMAS[table].fieldNames()), path)
    start_snapshot_stream(
        spark, _incoming(store, "pr_details"), _incoming(store, "pr_issues"), store
    ).awaitTermination()
    return read_snapshot(spark, store)


def stream_pr_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run the snapshot stream over the exports under ``root`` to the end and return the snapshot.

    The stream's state and change log go to a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    import uuid

    from shipnotes.streaming.paths import shared_dir

    out = shared_dir(spark, f"pr-snapshot-{uuid.uuid4().hex}")
    return run_snapshot_stream(spark, f"{root.rstrip('/')}/pr_details.parquet", f"{root.rstrip('/')}/pr_issues.parquet", out)
