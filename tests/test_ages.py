"""Age labels from the export stream: against reference SQL, in any batches, and as time passes."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from compare import assert_same, duck
from shipnotes.plans import activity_sql as AS
from shipnotes.sources.tables import SCHEMAS
from shipnotes.streaming import ages


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, sample):
    root = os.path.join(data_dir, sample)
    if not os.path.isdir(root):
        pytest.skip("no dirty sample next to the sample tables")
    assert assert_same(ages.stream_age_actions(spark, root), duck(root), AS.STREAM_AGE_ACTIONS_SQL)


def exports(spark, path, *rows):
    """Store made-up exports ``(number, state, fetched)`` of PRs created on 2020-01-01 as one more file."""
    values = ", ".join(f"({n}L, '{s}', timestamp'{f} 00:00:00Z')" for n, s, f in rows)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t(number, state, fetched_at)")
    df = df.selectExpr("*", "number AS pr_id", "'r' AS repo", "timestamp'2020-01-01 00:00:00Z' AS created_at")
    made = [f if f in df.columns else f"CAST(null AS {SCHEMAS['pr_details'][f].dataType.simpleString()}) AS {f}" for f in SCHEMAS["pr_details"].names]
    df.selectExpr(*made).coalesce(1).write.mode("append").parquet(path)


def test_labels_fall_due_without_exports_and_are_corrected(spark, scratch_dir):
    plans = spark.createDataFrame([("r",)], "repo string")
    path, out = f"{scratch_dir}/details", f"{scratch_dir}/out"

    def run(until):
        got = ages.replay_age_actions(spark, path, plans, out, until, files_per_batch=1)
        return {(r["number"], r["action"][0] + r["label"][4]): r["due_at"].timestamp() for r in got.collect()}

    def at(*day):
        return ages.config.as_utc(datetime(*day)).timestamp()

    exports(spark, path, (1, "open", "2020-02-01"), (2, "open", "2020-02-01"))
    exports(spark, path, (3, "open", "2023-05-01"))
    assert run(datetime(2020, 12, 1)) == {}
    # A year has 366 days in 2020, so a limit of 365 days falls due on its last day.
    first = {(1, "a1"): at(2020, 12, 31), (2, "a1"): at(2020, 12, 31)}
    assert run(datetime(2021, 3, 1)) == first
    later = run(datetime(2024, 1, 1))
    second = {(n, a): at(2021, 12, 31) for n in (1, 2) for a in ("a2", "r1")}
    assert later == first | second | {(3, "a2"): at(2023, 5, 1), (3, "r1"): at(2023, 5, 1)}
    # Late exports: PR 1 was closed between its limits, PR 2 before both and reopened after them.
    exports(spark, path, (1, "closed", "2021-06-01"), (2, "closed", "2020-03-01"))
    exports(spark, path, (2, "open", "2022-02-01"), (1, "closed", "2021-06-01"))
    del later[1, "a2"], later[1, "r1"], later[2, "a1"]
    later |= {(2, "a2"): at(2022, 2, 1), (2, "r1"): at(2022, 2, 1)}
    assert run(datetime(2024, 1, 1)) == later == run(datetime(2024, 6, 1))
