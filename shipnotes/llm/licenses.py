"""Licence scans by the digests of canonical texts.

Case, punctuation, white space, copyright lines and equivalent spellings don't
change what a licence says, so texts are normalised in all of these before their
digests are compared. A digest stands for an entire text: a document that is a
licence, or a line that is a whole licence notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table, written
from shipnotes.llm.license_texts import LICENSES

# Known digests that are broadcast (about 100 bytes each); beyond them the join is left to Spark.
BROADCAST_DIGESTS = 50_000

# Spellings that mean the same. All are matched from the start of a word.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "https": "http",
    "version ": "",
    "v1": "1",
    "v2": "2",
    "v3": "3",
    "v4": "4",
}
# How the licences themselves go on after "copyright", wherever their lines break.
OWN_WORDS = {w for _, text in LICENSES for w in re.findall(r"copyright[\W_]+(\w+)", text.lower())} - {"c", "yyyy"}
# Lines that only say who holds the copyright, or leave room for it, in canonical form.
COPYRIGHT_LINE = rf"^copyright (?!(?:{'|'.join(sorted(OWN_WORDS))})\b)|^c .*\b(?:19|20)\d\d$|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text that hold letters or digits; a null text has none."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for sign in ("©", "(c) 1", "(c) 2", "copyright (c)"):
        text = F.replace(text, F.lit(sign), F.lit(" copyright copyright " + sign[-1]))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    # With a space before every word, plain replacement finds the starts of words.
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(" " + other), F.lit(" " + usual))
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(COPYRIGHT_LINE))


def digest(lines: Column) -> Column:
    """The digest of canonical lines, wherever they break; null if there are none."""
    return F.when(F.size(lines) > 0, F.unhex(F.sha2(F.array_join(lines, " "), 256)))


def known_digests(spark: SparkSession, licenses: Iterable[tuple[str, str]] = LICENSES) -> DataFrame:
    """One row per known text: its ``digest`` and ``license``, the first in order if several share it."""
    known = spark.createDataFrame(list(licenses), "license string, text string")
    known = known.select(digest(canonical_lines(F.col("text"))).alias("digest"), "license")
    return known.filter("digest is not null").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with the ``license`` its whole ``text`` is, and the ``notices`` among its lines.

    ``license`` is null if the text is no known licence; ``notices`` lists the
    licences that entire lines name, in order, and may be empty. ``text_digest``
    is the digest of the canonical text, null for a text that is null or has
    neither letters nor digits. Repeated rows are scanned alike; existing
    columns with these names are replaced.
    """
    known = written(known, "known-licenses")
    if known.count() <= BROADCAST_DIGESTS:
        known = F.broadcast(known)
    docs = docs.drop("license", "notices", "text_digest")
    lines = docs.select(canonical_lines(F.col("text")).alias("lines"))
    lines = lines.select(digest(F.col("lines")).alias("text_digest"), F.explode("lines").alias("line"))
    lines = lines.select("text_digest", F.unhex(F.sha2("line", 256)).alias("digest")).join(known, "digest")
    # Equal texts hold equal notices, so these are found for each text once.
    notices = lines.groupBy("text_digest").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    notices = written(notices, "license-notices")

    docs = docs.withColumn("text_digest", digest(canonical_lines(F.col("text"))))
    docs = docs.join(known.withColumnRenamed("digest", "text_digest"), "text_digest", "left")
    docs = docs.join(notices, "text_digest", "left")
    return docs.withColumn("notices", F.coalesce("notices", F.array().cast("array<string>")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices among its lines."""
    docs = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"), known_digests(spark))
    return docs.select("doc_id", "license", "notices", F.lower(F.hex("text_digest")).alias("text_digest"))
