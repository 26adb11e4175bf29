"""Counts of texts against plain versions, and votes against known reliabilities and labels."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shipnotes.llm import quality

# Made-up texts.
TEXTS = [
    None, "", " \n\t", "a", "one two three four five " * 2, "a b c d e a b c d e f", "x " * 30, "A#B %% c d e 漢字 É!",
    "line\nline\n\nother\r\nline\r\n line\nline", "w" * 50_000, "a b c d e f g\nb c d e f\x0bh\x1c i",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if n[r] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = r"[#*$%&|<>]"
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(symbols, text)),
        "n_symbol_words": sum(bool(re.search(symbols, w)) for w in words), "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_counts_match_plain_ones():
    rng = random.Random(3)
    made = ["".join(rng.choice(["a ", "b ", "a ", "#", "\n", "é", " ", "."]) for _ in range(rng.randrange(80))) for _ in range(500)]
    for text in TEXTS + made:
        got = dict(zip(quality.COUNTS, quality.text_counts(text), strict=True))
        want = plain(text)
        assert {k: got[k] for k in want} == want, text


def test_votes_are_weighted_by_reliability():
    # Made-up votes: four rules right in 9 of 10 cases, and three that guess.
    rng = np.random.default_rng(5)
    good = rng.random(20_000) < 0.8
    right = rng.random((20_000, 7)) < np.array([0.9] * 4 + [0.5] * 3)
    votes = np.where(right == good[:, None], 1, 2) * (rng.random(right.shape) < 0.9)
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_votes(patterns, n.astype(float))
    assert abs(model.good - 0.8) < 0.03
    assert np.abs(model.votes_for[1, :4] - 0.9).max() < 0.03 and np.abs(model.votes_for[0, :4] - 0.1).max() < 0.05
    assert np.abs(model.votes_for[1, 4:] - model.votes_for[0, 4:]).max() < 0.05
    found = model.probability(votes) >= 0.5
    majority = (votes == 1).sum(axis=1) >= (votes == 2).sum(axis=1)
    assert (found == good).mean() > max(0.93, (majority == good).mean())
    assert np.isfinite(quality.fit_votes(patterns, np.zeros(len(patterns))).probability(patterns)).all()


def test_labelled_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter("quality is not null")
    got = quality.document_quality(spark, root).join(labels.withColumnRenamed("quality", "label"), "doc_id").filter("not base_failed")
    by_label = {r["label"]: r["share"] for r in got.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert by_label[1] > 0.99 and by_label[0] < 0.05


def test_odd_rows_have_a_quality(spark):
    docs = spark.createDataFrame([(t, "x") for t in TEXTS + TEXTS], "text string, quality string")
    found, _ = quality.with_quality(quality.with_counts(docs), quality.standard_rules())
    assert found.filter("quality >= 0 and quality <= 1").count() == 2 * len(TEXTS)
    assert quality.with_quality(quality.with_counts(docs.limit(0)), quality.standard_rules())[0].count() == 0
