"""Token counts kept by content: a text is encoded once, however often it comes back.

Counts are stored under two digests, that of the tokenizer's definition and
that of the text's normalised content. Texts are looked up there first; only
distinct texts that are not found are encoded, and their counts are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import new_folder, table, written
from shipnotes.llm.encoder import SharedTokenizer, drops_white_space, tokenizer_file

STORED = "tokenizer string, content binary, n_tokens bigint"
CONTEXT_TOKENS = 2048


def normalised(text: Column, by_word: bool) -> Column:
    """The text, without differences that cannot change its token count.

    A null text is empty. For tokenizers that drop white space, runs of spaces,
    tabs and line ends become one space, and those at the ends go.
    """
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")) if by_word else text


def content_digest(text: Column, by_word: bool) -> Column:
    return F.unhex(F.sha2(normalised(text, by_word), 256))


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer, store: str) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), the number of tokens of the whole ``text``.

    ``store`` is a folder of known counts; it is created if it is missing, and
    the counts of texts not found there are appended to it. A null text has no
    tokens. Other columns and repeated rows are returned as they are; input
    columns named ``n_tokens`` or ``content`` are replaced.
    """
    spark = docs.sparkSession
    by_word = drops_white_space(tokenizer.definition())
    digest = content_digest(F.col("text"), by_word)
    # An empty append makes the folder readable on its first use.
    spark.createDataFrame([], STORED).write.mode("append").parquet(store)

    def known() -> DataFrame:
        stored = spark.read.schema(STORED).parquet(store)
        # Two runs that met the same new text at the same time both stored it.
        stored = stored.filter(F.col("tokenizer") == tokenizer.digest).groupBy("content")
        return stored.agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokenizer.encoder()
        for b in batches:
            counts = list(encoder.count(b["text"].tolist()))
            yield pd.DataFrame({"tokenizer": tokenizer.digest, "content": b["content"], "n_tokens": counts})

    texts = docs.select(digest.alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    misses = texts.dropDuplicates(["content"]).join(known(), "content", "left_anti")
    misses.mapInPandas(encode, STORED).write.mode("append").parquet(store)

    # Written first, as Spark can only split the rows of a much copied text
    # between tasks if both sides of the join come straight from storage.
    counts = written(known(), "known-counts")
    docs = docs.drop("n_tokens", "content").withColumn("content", digest)
    return docs.join(counts, "content", "left").drop("content")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, store: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens.

    ``store`` names a folder of counts kept between runs; without it, the counts
    are stored for this run alone.
    """
    shared = SharedTokenizer(spark, tokenizer or tokenizer_file("word_bpe_49k.json"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, shared, store or new_folder(spark, "token-counts"))
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )
