"""Parse raw ``git log`` text, stored one line per row, into one row per commit.

``log_lines(line_no, repo, branch, line)`` holds the default ``git log``
layout. Ordered by ``line_no`` within ``(repo, branch)``, a line starting
``commit `` opens a record; other lines not starting with a space are headers
when they hold a colon; lines starting with a space are message lines.

The job never puts a whole repository's log into one task, and shuffles the
lines once. Lines are cut into fixed-size blocks of ``line_no`` and
partitioned by ``(repo, branch, block)``; inside a block a running maximum
finds the record each line belongs to, and the lines of each record are
collected within the same partitioning, without another shuffle. Only a
record that runs past the end of its block can have lines in later blocks;
those few pieces (at most one per block boundary) are matched with a small
per-block summary and merged. Records are then parsed with array functions.
Re-delivered lines repeat a ``line_no`` and collapse when a record's lines
are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipnotes.functions.dates import parse_git_date
from shipnotes.functions.text import strip
from shipnotes.sources.tables import Tables

COMMIT_KEY = ["repo", "branch", "sha"]
COMMIT_COLUMNS = [
    "repo",
    "branch",
    "sha",
    "headers",
    "author_local_ts",
    "author_ts",
    "title",
    "message",
]

# Lines per block when assigning lines to records. A block is the unit of
# ordered work, so it bounds the size of one window partition.
DEFAULT_BLOCK_LINES = 1 << 18

_OPENER = "commit "
_INDENT = "    "
_BIG = 1 << 30


def _is_opener(line: Column) -> Column:
    return line.startswith(_OPENER)


def _sorted_lines(col: Column) -> Column:
    return F.array_sort(F.array_distinct(col))


def group_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``(repo, branch, record, lines)``: each ``commit`` record's lines, sorted by ``line_no``.

    ``record`` is the ``line_no`` of the record's ``commit`` line. Lines before
    the first ``commit`` line of their ``(repo, branch)`` belong to no record
    and are dropped.
    """
    part = ["repo", "branch", "block"]
    blocked = lines.select("repo", "branch", "line_no", "line").withColumn(
        "block", F.floor(F.col("line_no") / F.lit(block_lines))
    )
    opener_no = F.when(_is_opener(F.col("line")), F.col("line_no"))
    running = Window.partitionBy(*part).orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Groups within one block; a null _local holds the lines at the block's
    # head, which continue a record opened in an earlier block.
    pieces = (
        blocked.withColumn("_local", F.max(opener_no).over(running))
        .groupBy(*part, "_local")
        .agg(_sorted_lines(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    )

    # Last opener of every block (partially aggregated before the shuffle,
    # so only one row per block and input split moves), and the last opener
    # of all earlier blocks.
    summary = blocked.groupBy(*part).agg(F.max(opener_no).alias("_last"))
    earlier = Window.partitionBy("repo", "branch").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = summary.select(*part, "_last", F.max("_last").over(earlier).alias("_carry"))
    tagged = pieces.join(bounds, part, "inner").withColumn(
        "record", F.coalesce(F.col("_local"), F.col("_carry"))
    ).filter(F.col("record").isNotNull())

    # A record closed inside its block is complete; the block's last record
    # and the head pieces of later blocks are merged per record.
    open_end = F.col("_local").isNull() | (F.col("_local") == F.col("_last"))
    whole = tagged.filter(~open_end).select("repo", "branch", "record", "lines")
    merged = (
        tagged.filter(open_end)
        .groupBy("repo", "branch", "record")
        .agg(_sorted_lines(F.flatten(F.collect_list("lines"))).alias("lines"))
    )
    return whole.unionByName(merged)


def _last_value_per_key(entries: Column) -> Column:
    """Keep, of entries with the same key, only the last one (git's later header wins)."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.filter(entries, lambda x, j: j > i), lambda x: x["key"] == e["key"]
        ),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``(repo, branch, lines ARRAY<STRUCT<line_no, line>>)`` rows, one per record."""
    lines = F.transform(F.col("lines"), lambda x: x["line"])
    rest = F.slice(lines, 2, _BIG)

    header_lines = F.filter(rest, lambda s: ~s.startswith(" ") & s.contains(":"))
    entries = F.transform(
        header_lines,
        lambda s: F.struct(
            F.lower(F.substring_index(s, ":", 1)).alias("key"),
            strip(F.substring(s, F.locate(":", s) + 1, _BIG)).alias("value"),
        ),
    )
    headers = F.map_from_entries(_last_value_per_key(entries))

    body = F.transform(
        F.filter(rest, lambda s: s.startswith(" ")),
        lambda s: F.when(s.startswith(_INDENT), F.substring(s, len(_INDENT) + 1, _BIG)).otherwise(
            s
        ),
    )
    after_title = F.slice(body, 2, _BIG)
    message_lines = F.when(F.get(after_title, 0) == F.lit(""), F.slice(after_title, 2, _BIG)).otherwise(
        after_title
    )

    parsed = records.select(
        "repo",
        "branch",
        F.substring(F.get(lines, 0), len(_OPENER) + 1, _BIG).alias("sha"),
        headers.alias("headers"),
        F.get(body, 0).alias("title"),
        F.array_join(message_lines, "\n").alias("message"),
    )
    local, utc = parse_git_date(F.try_element_at(F.col("headers"), F.lit("date")))
    return parsed.select(
        "repo",
        "branch",
        "sha",
        "headers",
        local.alias("author_local_ts"),
        utc.alias("author_ts"),
        "title",
        "message",
    )


def parse_log_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Commits of every ``(repo, branch)`` in ``lines``: one row per ``commit`` record.

    Columns: repo, branch, sha, headers (lower-cased keys, trimmed values, the
    later of a repeated key), author_local_ts (the written wall clock),
    author_ts (UTC), title (null without message lines) and message (the
    message lines after the title and one following blank line, joined by line
    feeds). Text stays byte-exact, carriage returns included.
    """
    return parse_records(group_records(lines, block_lines))


def parse_commit_logs(spark: SparkSession, root: str) -> DataFrame:
    """The commits table for every repository and branch logged under ``root``."""
    return parse_log_lines(Tables(spark, root).log_lines)


def write_commits(spark: SparkSession, root: str, out: str) -> None:
    """Parse the logs under ``root`` and write the commits table to ``out``."""
    parse_commit_logs(spark, root).write.parquet(out)


def read_git_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Commits from raw ``git log`` text files under ``path/repo=<repo>/branch=<branch>/``.

    Message lines are indented, so ``\\ncommit `` only ever starts a record:
    reading with that line separator gives one row per commit, in any number
    of file splits, and each record is parsed on its own. A repository name
    with a slash is stored URL-encoded in its folder name (``org%2Fapp``),
    which Spark decodes. Only a file's first record keeps its ``commit ``
    prefix; it is stripped so every record looks alike.
    """
    raw = spark.read.option("lineSep", "\ncommit ").text(path)
    text = F.regexp_replace(F.col("value"), r"\Acommit ", "")
    lines = F.split(F.concat(F.lit(_OPENER), text), "\n")
    records = raw.select(
        F.col("repo").cast("string").alias("repo"),
        F.col("branch").cast("string").alias("branch"),
        F.transform(lines, lambda x, i: F.struct(i.cast("long").alias("line_no"), x.alias("line"))).alias("lines"),
    ).filter(F.col("lines")[0]["line"] != F.lit(_OPENER))
    return parse_records(records)

