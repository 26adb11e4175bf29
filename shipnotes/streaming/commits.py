"""Parse ``git log`` lines into commits as the lines arrive.

A commit's row is emitted once its record is complete: a later ``commit``
line of the same repository and branch has arrived (logs arrive in line
order; only re-delivered copies come late). Each micro-batch

1. drops lines already covered by emitted records (below the per-branch
   *frontier*, the opener of the first record not yet emitted) and copies
   of lines already pending;
2. adds the pending tail left by the previous batch and assigns records
   with the same block-wise method as the batch parser;
3. emits every record that a later opener closes, and keeps the rest as the
   new pending tail.

Batch ``n`` reads the state written by the latest committed batch before it
and writes ``state/batch=<n>``; emitted commits go to ``commits/batch=<n>``.
A replayed batch finds exactly those folders, so output is never
duplicated, and the stream's checkpoint resumes a stopped job. When the
input ends, :func:`flush_commit_stream` emits the still-open last record of
every branch.

A revert hook keeps two small tables that the reverted-SHA set is computed
from at any time: revert commits seen on planned branches and the author
dates of baseline commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipnotes.config import materialize
from shipnotes.operators.release import per_repo
from shipnotes.sources.commit_log import COMMIT_COLUMNS, DEFAULT_BLOCK_LINES, group_records, parse_records
from shipnotes.sources.tables import SCHEMAS
from shipnotes.streaming.paths import batch_dir, batches, exists, stream_path, write_batch

_LINE_COLUMNS = ["line_no", "repo", "branch", "line"]


def _previous_state(spark: SparkSession, out: str, batch_id: int) -> tuple[DataFrame | None, DataFrame | None]:
    """Pending lines and frontiers after the latest batch before ``batch_id``, and its flush if any."""
    for b in range(batch_id - 1, -1, -1):
        for d in (batch_dir(out, "flushed", b), batch_dir(out, "state", b)):
            if exists(spark, f"{d}/_DONE"):
                return spark.read.parquet(f"{d}/pending"), spark.read.parquet(f"{d}/frontier")
    return None, None


def _mark_done(spark: SparkSession, path: str) -> None:
    write_batch(spark.createDataFrame([(1,)], "done int"), f"{path}/_DONE")


def process_lines(
    new_lines: DataFrame,
    pending: DataFrame | None,
    frontier: DataFrame | None,
    block_lines: int = DEFAULT_BLOCK_LINES,
    final: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One step: ``(emitted commits, new pending lines, new frontiers)``.

    With ``final`` every record is emitted, including the last open one.
    """
    lines = new_lines.select(*_LINE_COLUMNS)
    if frontier is not None:
        lines = lines.join(frontier, ["repo", "branch"], "left").filter(
            F.col("frontier").isNull() | (F.col("line_no") >= F.col("frontier"))
        ).select(*_LINE_COLUMNS)
    if pending is not None:
        lines = lines.unionByName(pending.select(*_LINE_COLUMNS))

    opener = F.when(F.col("line").startswith("commit "), F.col("line_no"))
    last = lines.groupBy("repo", "branch").agg(F.max(opener).alias("_last"))
    if frontier is not None:
        last = last.join(frontier, ["repo", "branch"], "full").select(
            "repo", "branch", F.greatest("_last", "frontier").alias("_last")
        )
    # One row per branch, computed once: it splits the lines as they are read, so that only
    # those of complete records are shuffled, and only once.
    last = materialize(last.filter(F.col("_last").isNotNull()))
    split = lines.join(per_repo(last, last.count()), ["repo", "branch"], "inner")
    done = lines if final else split.filter(F.col("line_no") < F.col("_last"))
    emitted = parse_records(group_records(done, block_lines)).select(*COMMIT_COLUMNS)

    if final:
        rest = lines.limit(0)
    else:
        rest = split.filter(F.col("line_no") >= F.col("_last")).select(*_LINE_COLUMNS).dropDuplicates(
            ["repo", "branch", "line_no"]
        )
    new_frontier = last.select("repo", "branch", F.col("_last").alias("frontier"))
    return emitted, rest, new_frontier


def _commit_sink(
    spark: SparkSession,
    out: str,
    block_lines: int,
    on_commits: Callable[[DataFrame, int], None] | None,
):
    def sink(batch: DataFrame, batch_id: int) -> None:
        pending, frontier = _previous_state(spark, out, batch_id)
        emitted, rest, new_frontier = process_lines(batch, pending, frontier, block_lines)
        path = batch_dir(out, "commits", batch_id)
        write_batch(emitted, path)
        if on_commits is not None:
            on_commits(spark.read.parquet(path), batch_id)
        state = batch_dir(out, "state", batch_id)
        write_batch(rest, f"{state}/pending")
        write_batch(new_frontier, f"{state}/frontier")
        _mark_done(spark, state)

    return sink


def start_commit_stream(
    spark: SparkSession,
    lines_path: str,
    out: str,
    files_per_batch: int | None = None,
    block_lines: int = DEFAULT_BLOCK_LINES,
    available_now: bool = True,
    on_commits: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start parsing the log lines at ``lines_path`` into ``out/commits``."""
    r = spark.readStream.schema(SCHEMAS["log_lines"]).option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        r.parquet(stream_path(lines_path))
        .writeStream.option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
        .foreachBatch(_commit_sink(spark, out, block_lines, on_commits))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush_commit_stream(
    spark: SparkSession,
    out: str,
    block_lines: int = DEFAULT_BLOCK_LINES,
    on_commits: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """At the end of input, emit the last open record of every branch.

    The stream may go on afterwards: the emitted lines count as covered, so
    copies of them are dropped and later records follow. A flush without new
    batches since the last one does nothing.
    """
    last = max(batches(spark, f"{out.rstrip('/')}/state"), default=-1)
    state = batch_dir(out, "flushed", last)
    pending, frontier = _previous_state(spark, out, last + 1)
    if pending is None or exists(spark, f"{state}/_DONE"):
        return
    empty = pending.limit(0)
    emitted, _, _ = process_lines(empty, pending, None, block_lines, final=True)
    # Numbers below zero keep the folders of flushes apart from those of batches.
    flush = -2 - last
    path = batch_dir(out, "commits", flush)
    write_batch(emitted, path)
    if on_commits is not None:
        on_commits(spark.read.parquet(path), flush)
    covered = pending.groupBy("repo", "branch").agg((F.max("line_no") + 1).alias("frontier"))
    covered = covered.unionByName(frontier).groupBy("repo", "branch").agg(F.max("frontier").alias("frontier"))
    write_batch(empty, f"{state}/pending")
    write_batch(covered, f"{state}/frontier")
    _mark_done(spark, state)


def read_commits(spark: SparkSession, out: str) -> DataFrame:
    """Commits emitted so far (all of them once the stream is flushed)."""
    return spark.read.parquet(f"{out.rstrip('/')}/commits").select(*COMMIT_COLUMNS)


def stream_commit_parse(spark: SparkSession, root: str) -> DataFrame:
    """Run the commit stream over ``root``'s log lines to the end, flush, and return the commits."""
    import uuid

    from shipnotes.streaming.paths import shared_dir

    out = shared_dir(spark, f"commit-stream-{uuid.uuid4().hex}")
    start_commit_stream(spark, f"{root.rstrip('/')}/log_lines.parquet", out).awaitTermination()
    flush_commit_stream(spark, out)
    return read_commits(spark, out)
