"""Commit-log parsing: round trips through git's text layout, block boundaries and dirty lines."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from compare import assert_same, duck
from golden import log_text
from shipnotes.plans import reference_sql as ref
from shipnotes.sources.commit_log import parse_log_lines
from shipnotes.sources.tables import read_table

# Made-up commits: a revert with a CR line end, one without a message, one with
# a repeated header and an unparseable date.
COMMITS = [
    ("c1", "Tue Jun 2 23:11:12 2020 -0700", 'Revert "x"', "This reverts commit aa1.\r\nmore"),
    ("c2", "Wed Jun 3 01:00:00 2020 +0530", "Plain", "line one\n\nline three"),
    ("c3", "Feb 30 99:00:00 2021", "Odd date", ""),
]


def lines_df(spark, commits, repo="org/app", branch="main", start=1, lead=()):
    text = list(lead) + log_text(commits)
    rows = [(start + i, repo, branch, line) for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "line_no bigint, repo string, branch string, line string")


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 18])
def test_round_trip_any_block_size(spark, block):
    got = {r.sha: r for r in parse_log_lines(lines_df(spark, COMMITS, lead=["stray line"]), block).collect()}
    assert set(got) == {"c1", "c2", "c3"}
    assert got["c1"].title == 'Revert "x"'
    assert got["c1"].message == "This reverts commit aa1.\r\nmore"
    assert got["c1"].author_local_ts == datetime(2020, 6, 2, 23, 11, 12)
    assert got["c1"].author_ts == datetime(2020, 6, 3, 6, 11, 12)
    assert got["c2"].message == "line one\n\nline three"
    assert got["c2"].author_ts == datetime(2020, 6, 2, 19, 30, 0)
    assert got["c3"].author_ts is None and got["c3"].author_local_ts is None
    assert got["c3"].headers["author"] == "Example Dev <dev@example.org>"


def test_redelivered_lines_count_once(spark):
    df = lines_df(spark, COMMITS)
    twice = df.unionByName(df.filter("line_no between 3 and 9"))
    a = sorted(map(tuple, parse_log_lines(df, 4).collect()), key=lambda r: r[2])
    b = sorted(map(tuple, parse_log_lines(twice, 4).collect()), key=lambda r: r[2])
    assert a == b


def test_commit_without_message_and_repeated_header(spark):
    text = ["commit e1", "Author: A", "Author: B <b@example.org>", "Date:   Mon Jan 6 10:00:00 2020 +0000", ""]
    rows = [(i + 1, "r", "main", line) for i, line in enumerate(text)]
    df = spark.createDataFrame(rows, "line_no bigint, repo string, branch string, line string")
    (row,) = parse_log_lines(df, 2).collect()
    assert row.title is None and row.message == ""
    assert row.headers == {"author": "B <b@example.org>", "date": "Mon Jan 6 10:00:00 2020 +0000"}


def test_small_blocks_match_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = parse_log_lines(read_table(spark, root, "log_lines"), block_lines=97)
    assert_same(df, duck(root), ref.PARSE_COMMIT_LOGS_SQL, "parse_commit_logs")


def test_raw_log_text_files_parse_like_log_lines(spark, scratch_dir):
    from shipnotes.sources.commit_log import read_git_log_text

    folder = os.path.join(scratch_dir, "logs", "repo=org%2Fapp", "branch=main")
    os.makedirs(folder)
    text = "\n".join(log_text(COMMITS))
    with open(os.path.join(folder, "log.txt"), "w") as f:
        f.write(text)
    got = read_git_log_text(spark, os.path.join(scratch_dir, "logs"))
    want = parse_log_lines(lines_df(spark, COMMITS), 5)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert {r.repo for r in got.collect()} == {"org/app"}
