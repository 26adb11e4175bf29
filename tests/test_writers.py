"""Jobs that write tables store what the matching query returns, and never replace a folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from compare import spark_rows
from shipnotes.plans import history as H
from shipnotes.plans import label_audit as LA


def same(a, b) -> bool:
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.mark.parametrize(
    ("write", "query"),
    [
        (LA.write_applied_snapshot, LA.apply_label_actions),
        (LA.write_label_actions, LA.plan_label_actions),
        (H.write_pr_export_quality, H.pr_export_quality),
    ],
)
def test_written_table_is_what_the_query_returns(spark, data_dir, scratch_dir, write, query):
    root = os.path.join(data_dir, "sf0.001")
    path = write(spark, root, f"{scratch_dir}/out")
    want = query(spark, root)
    assert want.count() > 0
    assert same(spark.read.parquet(path).select(*want.columns), want)
    with pytest.raises(AnalysisException):
        write(spark, root, f"{scratch_dir}/out")
