"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority among the hashes of its
word shingles. Fingerprints that differ in few bits are found with the
pigeonhole principle: cut into more blocks than bits may differ, two close
fingerprints agree on several whole blocks, so a join on blocks meets every
close pair, and the number of differing bits is then checked.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table, written
from shipnotes.llm.graph import components

BITS = 64
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The majority bits of the XXH64 hashes of all runs of ``words`` words.

    Words are what ASCII white space separates, with A-Z lower-cased. A shorter
    text is one run; a text without words has fingerprint 0. A bit is set if it
    is set in over half the hashes.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    k = min(words, len(found))
    starts = np.concatenate([[0], ends[:-k] + 1]).tolist()
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], "<u8"
    )
    hashed, ones = hashes.view(np.uint8).reshape(-1, 8), np.zeros(BITS, np.int64)
    for i in range(0, len(hashed), 1 << 16):  # bounds the memory of very long texts
        ones += np.unpackbits(hashed[i : i + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, a hash of the ``text`` and its fingerprint as a signed long, for every row."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), compute("text").alias("bits"))


def block_keys(bits: Column, most_differing: int, prints: int) -> Column:
    """The keys under which a fingerprint meets all those within ``most_differing`` bits.

    With ``n`` blocks, close fingerprints agree on ``n - most_differing`` of them
    at least, so each choice of so many blocks is a key. The more fingerprints
    there are, the more blocks are used, so that a key has at least as many
    values as there are fingerprints and chance meetings stay few.
    """
    n = most_differing + 1
    while (n - most_differing) * (BITS // n) < math.log2(max(prints, 2)) and n < BITS:
        n += 1
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    keys = []
    for i, chosen in enumerate(itertools.combinations(masks, n - most_differing)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask
        keys.append(F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(signed)).alias("value")))
    return F.explode(F.array(*keys))


def near_duplicate_groups(docs: DataFrame, words: int = 4, most_differing: int = 4) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``bits`` and ``component_id``, the least ``doc_id`` it is linked to.

    ``first`` is true for one text of each group, one with that least id.

    Documents link if their fingerprints differ in at most ``most_differing``
    bits; groups follow chains of links. Documents with one fingerprint are
    joined as one, so copies never meet in pairs. A null ``doc_id`` is never the
    least unless its whole group has none; repeated rows stay repeated.
    """
    prints = written(with_fingerprints(docs, words), "fingerprints")
    # Rows without an id come last.
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    groups = written(prints.groupBy("bits").agg(F.min(row).alias("least")), "distinct-fingerprints")
    keyed = groups.select("bits", block_keys(F.col("bits"), most_differing, groups.count()).alias("key"))
    keyed = keyed.select("bits", "key.choice", "key.value")
    other = keyed.select(F.col("bits").alias("other"), "choice", "value")
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= most_differing
    links = keyed.join(other, ["choice", "value"]).filter((F.col("bits") < F.col("other")) & close)
    found = components(links.select("bits", "other"))

    linked = groups.join(found, groups["bits"] == found["a"], "left")
    linked = linked.select("bits", "least", F.coalesce("b", "bits").alias("root"))
    least = linked.groupBy("root").agg(F.min("least").alias("least"))
    named = written(linked.select("bits", "root").join(least, "root").select("bits", "least"), "components")
    first = row.eqNullSafe(F.col("least"))
    return prints.join(named, "bits").select(
        "doc_id", "text_hash", "bits", F.col("least.doc_id").alias("component_id"), first.alias("first")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it is in."""
    found = near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = 4, most_differing: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the least ``doc_id``.

    Rows without an id belong to no group and all stay. Rows that share an id but
    not their text are judged each on its own.
    """
    named = docs.filter("doc_id is not null")
    found = near_duplicate_groups(named, words, most_differing).filter("first")
    first = written(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "kept-documents")
    named = named.withColumn("_text_hash", F.xxhash64("text"))
    same = (named["doc_id"] == first["_id"]) & (named["_text_hash"] == first["_hash"])
    kept = named.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
    return kept.unionByName(docs.filter("doc_id is null"))
