"""Defaults shared by the jobs: the audit clock, label names and section names."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The instant every age is measured against unless a caller passes another one.
DEFAULT_AS_OF = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# Label tested to decide that a PR is work in progress, and the label written
# when a draft lacks it. They differ by default, so a rerun finds the same rows.
WIP_LABEL = "wip"
WIP_WRITTEN_LABEL = "status:work-in-progress"

# Age labels written by the audit.
AGE_1Y_LABEL = "age:1year_plus"
AGE_2Y_LABEL = "age:2years_plus"

# Age buckets and their notes, in the wording of the release notes.
OLD_BUCKET = "Old PR"
VERY_OLD_BUCKET = "Very old PR"
OLD_NOTE = "Add label age:1year_plus"
VERY_OLD_NOTE = "Add label age:2years_plus"

# Release-note sections, in document order.
SECTIONS = ("wip_features", "merged_features", "merged_fixes", "dontknow", "old_prs")
MERGED_SECTIONS = ("merged_features", "merged_fixes")

# Audit tables, in document order.
AUDIT_TABLES = ("labels_updated", "labels_mismatched", "labels_missing", "labels_old")


def as_utc(ts: datetime) -> datetime:
    """Return ``ts`` as an aware UTC datetime; a naive value is taken to be UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only when that is unset and
    the master is ``local`` (one machine, so a local folder is shared by every
    executor) does the job take a new scratch folder of its own; on a cluster
    a missing setting is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        path = tempfile.mkdtemp(prefix="shipnotes-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several parts of a plan read (the
    cutoffs, the reverted SHAs, a section's rows before ranking), so the
    expensive inputs behind them are computed once, and a lost executor
    re-reads the checkpoint instead of recomputing the inputs.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
