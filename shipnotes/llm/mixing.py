"""Mixing of sources to target weights by Poisson replication.

Each source gets a repetition rate, its target share divided by the share it
has. A document's number of copies is drawn from the Poisson distribution with
that mean: a hash of the document gives a uniform number, and the inverse of
the distribution turns it into a count. The draw depends on the document, the
rate and the seed alone, so a task that is repeated draws the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipnotes.config import materialize
from shipnotes.llm.common import table

# Sources whose rates are broadcast; beyond them the join is left to Spark.
BROADCAST_SOURCES = 10_000


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rate: pd.Series) -> pd.Series:
    """The probabilities of at most 0, 1, 2 ... copies, as far as they differ from 1."""

    def steps(mean: float) -> np.ndarray:
        if not mean > 0:
            return np.zeros(0)
        k = np.arange(int(mean + 12 * np.sqrt(mean) + 40))
        logs = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        upto = np.cumsum(np.exp(k * np.log(mean) - mean - logs))
        return upto[: np.searchsorted(upto, 1 - 2.0**-53) + 1]

    return rate.map(steps)


def uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) from a hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def source_rates(
    docs: DataFrame, weights: Mapping[str, float] | None, rows: int | None = None
) -> DataFrame:
    """Each source's mean number of copies, ``rate``, for about ``rows`` documents in all.

    ``weights`` are the sources' target shares up to a common factor; sources it
    doesn't name, null included, have weight 0. Without it all sources weigh the
    same. ``rows`` is by default the number of documents.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    if weights is None:
        weight = F.lit(1.0)
    elif weights:
        known = F.create_map(*[F.lit(x) for k, v in weights.items() for x in (k, float(v))])
        weight = F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    sizes = materialize(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    share = F.col("weight") * F.lit((rows or total["size"]) / total["weight"])
    return sizes.select("source", (share / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    rows: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` replicated to the target weights of their ``source`` and shuffled globally.

    Each row comes back as often as drawn for it, which may be never; its columns
    stay as they are. Exactly repeated rows draw the same number of copies.
    """
    rates = materialize(source_rates(docs, weights, rows).withColumn("_steps", poisson_steps("rate")))
    rates = rates.select(F.col("source").alias("_source"), "_steps")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    mixed = docs.join(rates, docs["source"].eqNullSafe(rates["_source"])).drop("_source")
    key = [F.lit(seed), F.col("doc_id"), F.xxhash64("text")]
    copies = F.size(F.filter("_steps", lambda upto: upto <= F.col("_draw")))
    mixed = mixed.withColumn("_draw", uniform(*key)).withColumn("_copies", copies)
    mixed = mixed.filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    mixed = mixed.withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id", "_draw", "_copy"))
    return mixed.repartition("_place").sortWithinPartitions("_place").select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, replicated so that every source has the same expected share."""
    return mix_sources(table(spark, folder, "documents"))
