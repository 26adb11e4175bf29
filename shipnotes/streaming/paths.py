"""Paths used by the streaming jobs, and tables kept as a log of changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches of changes between two compactions: a read covers at most so many besides the base.
COMPACT_EVERY = 16


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The source needs a folder or a glob; wrapping the last character in a
    character class makes a glob that matches exactly the given path.
    """
    p = path.rstrip("/")
    if "*" in p or "[" in p or "?" in p:
        return p
    return p[:-1] + "[" + p[-1] + "]"


def batch_dir(out: str, table: str, batch_id: int) -> str:
    """The folder of one micro-batch's rows of ``table``; a replay finds it written."""
    return f"{out.rstrip('/')}/{table}/batch={batch_id}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """``<spark.checkpoint.dir>/<name>``: a folder every executor can reach."""
    from shipnotes.config import work_dir

    return f"{work_dir(spark).rstrip('/')}/{name}"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def batches(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the ``batch=<number>`` folders in ``path``, ascending."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))


def write_batch(df: DataFrame, path: str) -> None:
    """Write one micro-batch's rows to ``path`` once.

    The rows are written under a hidden name and then renamed, so ``path`` is
    either complete or absent. A replayed batch finds its folder and writes
    nothing; its content would be the same.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return
    parent, name = path.rsplit("/", 1)
    hidden = f"{parent}/.{name}-{uuid.uuid4().hex}"
    df.write.parquet(hidden)
    fs, source = _file_system(spark, hidden)
    if not fs.rename(source, _file_system(spark, path)[1]):
        raise OSError(f"cannot rename {hidden} to {path}")


def latest_change(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch (as a maximum, so it needs no window)."""
    rest = [c for c in changes.columns if c not in keys and c != "batch"]
    best = changes.groupBy(*keys).agg(F.max(F.struct("batch", *rest)).alias("_s"))
    return best.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in rest])


def read_latest(spark: SparkSession, out: str, table: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The latest row per key of the change log ``out/table``, up to batch ``upto``.

    Reads the last compacted base and the batches after it; older batches stay
    in place but are not read.
    """
    root = f"{out.rstrip('/')}/{table}"
    found = [b for b in batches(spark, root) if upto is None or b <= upto]
    base = max((b for b in batches(spark, f"{root}_base") if upto is None or b <= upto), default=None)
    paths = [f"{root}/batch={b}" for b in found if base is None or b > base]
    changes = None
    if paths:
        changes = spark.read.option("basePath", root).parquet(*paths)
    if base is not None:
        old = spark.read.parquet(f"{root}_base/batch={base}").withColumn("batch", F.lit(base))
        changes = old if changes is None else old.unionByName(changes)
    if changes is None:
        raise FileNotFoundError(f"no batches in {root}")
    return latest_change(changes, keys)


def compact(spark: SparkSession, out: str, table: str, keys: list[str], batch_id: int) -> None:
    """After every :data:`COMPACT_EVERY` batches, store the latest row per key as the new base."""
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_batch(read_latest(spark, out, table, keys, batch_id), batch_dir(out, f"{table}_base", batch_id))
