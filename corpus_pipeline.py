"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept and the
folder of input tables, and returns the documents it keeps; the last returns the
packed sequences. Results are written as Parquet between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm import language, mixing, packing, simhash
from shipnotes.llm.common import table, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that have no language: a text that is null or has no letter."""
    model = language.learn(docs)
    if model is None:
        # Without any label, a text's language can't be named, but it has one if it has letters.
        return docs.filter(language.has_letters(F.col("text")))
    found = language.identify(docs, model)
    return found.filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return simhash.keep_one(docs, words=4, most_differing=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has the same expected share."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
