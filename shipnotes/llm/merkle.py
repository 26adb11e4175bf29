"""Fingerprints of documents as Merkle trees over sections and paragraphs.

Sections end with a blank line, paragraphs with a line end, and a paragraph is
cut into runs of a few words. Each run has a digest; paragraphs, sections and
the document have digests of those below them. Equal roots mean equal texts, and
where roots differ, the branches that differ show where the texts do.

A fingerprint is text: the root (64 hex digits), a colon, and the digests of the
runs (16 hex digits each), with ``/`` between paragraphs and ``;`` between
sections, from which all other digests follow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipnotes.llm.common import table

SECTION_END = r"(?<=\n\r?\n)"
PARAGRAPH_END = r"(?<=\n)"
RUN = r"\s++|(?:\S++\s*+){1,12}"
LEAF = r"[0-9a-f]{16}"


def _branches(text: Column) -> Column:
    """The digests of all runs, joined with ``/`` between paragraphs and ``;`` between sections."""

    def paragraph(p: Column) -> Column:
        runs = F.regexp_extract_all(p, F.lit(RUN), F.lit(0))
        return F.array_join(F.transform(runs, lambda r: F.lpad(F.lower(F.hex(F.xxhash64(r))), 16, "0")), "")

    def section(s: Column) -> Column:
        return F.array_join(F.transform(F.split(s, PARAGRAPH_END), paragraph), "/")

    return F.array_join(F.transform(F.split(text, SECTION_END), section), ";")


def _root(branches: Column) -> Column:
    """The digest of the section digests, each the digest of its paragraphs' digests."""

    def section(s: Column) -> Column:
        return F.sha2(F.array_join(F.transform(F.split(s, "/"), lambda p: F.sha2(p, 256)), ""), 256)

    return F.sha2(F.array_join(F.transform(F.split(branches, ";"), section), ""), 256)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as ``name``; a null text counts as empty."""
    df = df.withColumn("_branches", _branches(F.coalesce(F.col(text), F.lit(""))))
    return df.withColumn(name, F.concat(_root(F.col("_branches")), F.lit(":"), "_branches")).drop("_branches")


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprints' runs they share, from 0 to 1 (1 if their roots are equal)."""
    runs = [F.array_distinct(F.regexp_extract_all(F.substring_index(x, ":", -1), F.lit(LEAF), F.lit(0))) for x in (a, b)]
    shared = F.size(F.array_intersect(*runs)) * 2.0 / F.greatest(F.size(runs[0]) + F.size(runs[1]), F.lit(1))
    return F.when(a == b, 1.0).otherwise(shared)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """The places (from 0) of the paragraphs of ``a`` that ``b`` lacks; none if the roots are equal."""
    ours, theirs = (F.split(F.substring_index(x, ":", -1), "[/;]") for x in (a, b))
    kept = F.transform(ours, lambda p, i: F.when(~F.array_contains(theirs, p), i))
    return F.when(a == b, F.array().cast("array<int>")).otherwise(F.filter(kept, lambda i: i.isNotNull()))


def _place(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``, found in two steps."""

    def numbers(of: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, of))), ",").cast("array<bigint>")

    step = math.isqrt(len(cuts)) + 1
    parts = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    groups = F.split(F.lit(";".join(",".join(map(str, p)) for p in parts)), ";")
    full = F.size(F.filter(numbers([p[0] for p in parts]), lambda c: c <= key)) - 1
    within = F.split(F.get(groups, full), ",").cast("array<bigint>")
    return full * step + F.size(F.filter(within, lambda c: c <= key))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` for each of ``columns``, from the row with the next ``doc_id``.

    The last row gets the first one's. Null ids come first, and rows that share
    an id follow each other in the order of ``columns``.

    The ids are cut into many ranges, so no task holds more than a few of them,
    and the row that opens a range is also the last of the range before it.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    n = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(n)]
    cuts = docs.select(key.alias("k")).agg(F.percentile_approx("k", shares, 10 * n)).first()[0]
    least = docs.agg(F.min(key)).first()[0]
    cuts = sorted({*(cuts or [0]), least or 0})
    at = _place(F.col("_key"), cuts)
    opens = F.array_contains(F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>"), F.col("_key"))
    before = F.when(F.col("_at") == 1, len(cuts)).otherwise(F.col("_at") - 1)
    own = F.struct(F.col("_at").alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(before.alias("range"), F.lit(True).alias("copy"))
    docs = docs.withColumn("_key", key).withColumns({"_at": at, "_opens": opens})
    docs = docs.withColumn("_in", F.explode(F.when(F.col("_opens"), F.array(own, copy)).otherwise(F.array(own))))
    # The first row of all closes the last range.
    wraps = F.col("_in.copy") & (F.col("_at") == 1)
    docs = docs.withColumns({"_range": F.col("_in.range"), "_copy": F.col("_in.copy"), "_wraps": wraps})
    order = Window.partitionBy("_range").orderBy("_wraps", "_key", *columns)
    docs = docs.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return docs.filter(~F.col("_copy")).drop("_key", "_at", "_opens", "_in", "_range", "_copy", "_wraps")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it differs from an edited text's and the next document's.

    The edited text is the document with the second half of its characters
    replaced by the start of the next document.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs, "text", "fingerprint"), ["text", "fingerprint"])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half)
    docs = docs.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), half)))
    docs = with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
