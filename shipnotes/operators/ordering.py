"""Ranks within a group that stay balanced when one group holds most rows.

Release-note tables carry a 1-based ``position`` in a fixed order within each
repository. A window partitioned by repository would put a whole hot
repository into one task, so positions are computed the way a distributed
sort does it: rows are range-partitioned on ``(group, order)``, so a large
group spreads over many contiguous partitions; each partition numbers its own
rows, and a small table of per-partition counts gives every partition the
number of rows of its group that sort before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_within(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    alias: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``alias``: the 1-based rank of each row within ``group`` by ``order``.

    ``order`` should be a total order within a group; rows that tie keep
    distinct, but arbitrary, positions.
    """
    from shipnotes.config import materialize

    order_cols = [_as_col(c) for c in order]
    keys = [F.col(g) for g in group] + order_cols
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    # The partition numbers are stored with the rows: planned a second time, the
    # ranges could be cut elsewhere, and rows and offsets would no longer match.
    local = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part", *group).orderBy(*order_cols)
    local = local.withColumn("_local", F.row_number().over(w))

    counts = local.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = local.join(offsets, ["_part", *group], "inner")
    return out.withColumn(alias, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset"
    )
