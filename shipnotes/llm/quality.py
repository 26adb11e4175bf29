"""Text quality by rules that vote, weighted by how reliable each turns out to be.

No rule decides alone. Each votes for or against a text, or abstains. How often texts
show each combination of votes is counted over the whole collection, and expectation
maximisation finds from these counts alone, without any labels, how each rule votes on
good and on poor texts. A text's votes then give the probability that it is good.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table, written

WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_symbol_words", "n_lines", "n_dup_lines",
    "n_repeat_words", "n_echoes", "n_letters", "n_capitals", "n_stops",
)
_SYMBOLS = b"#*$%&|<>"
_STOPS = b".!?;:"
_SPACES = b" \t\n\r\x0b\x0c"
_NEITHER = bytes(b for b in range(256) if b not in _SYMBOLS + _SPACES)
_ASCII_LETTERS = re.compile(rb"[A-Za-z]+")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many of ``words`` lie in a run of ``window`` words that the text holds twice or more."""
    runs = list(zip(*[words[k:] for k in range(window)]))
    if len(set(runs)) == len(runs):
        return 0
    seen, repeated = set(), set()
    for r in runs:
        (repeated if r in seen else seen).add(r)
    n = end = 0
    for i, r in enumerate(runs):
        if r in repeated:
            n += i + window - max(i, end)
            end = i + window
    return n


def text_counts(text: str | None) -> tuple[int, ...]:
    """The :data:`COUNTS` of a text; a null is an empty one.

    White space is the ASCII kind. An echo is a word that repeats the one before it. Letters beyond ASCII count as letters, and as
    capitals if Unicode has a lower-case form for them.
    """
    text = text or ""
    whole = text.encode("utf-8", "surrogatepass")
    words = whole.split()
    joined = b"".join(words)
    symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
    # With all else deleted, what is left of a word are its symbols.
    symbol_words = len(whole.translate(None, _NEITHER).split()) if symbols else 0
    stops = len(joined) - len(joined.translate(None, _STOPS))
    lines = [x for x in whole.split(b"\n") if x and not x.isspace()]
    # Bytes that continue a character are not characters of their own.
    chars = len(joined.translate(None, bytes(range(0x80, 0xC0))))
    ascii_letters = sum(map(len, _ASCII_LETTERS.findall(joined)))
    capitals = sum(map(str.isupper, text))
    beyond = len(joined.translate(None, bytes(range(0xC0))))
    return (
        len(words), chars, symbols, symbol_words, len(lines), len(lines) - len(set(lines)),
        repeated_words(words), sum(map(bytes.__eq__, words, words[1:])), ascii_letters + beyond, capitals, stops,
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``counts``, a struct of the :data:`COUNTS` of the whole ``text``."""

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return docs.withColumn("counts", count("text"))


@dataclass(frozen=True)
class Rule:
    """Votes for a text where ``share`` lies in ``good``, against it outside ``fair``, else abstains.

    A null share abstains too.
    """

    name: str
    share: Column
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        """1 for the text, 2 against it, 0 for no vote."""
        good, fair = self.share.between(*self.good), self.share.between(*self.fair)
        return F.when(good, 1).when(~fair, 2).otherwise(0)


def standard_rules(counts: str = "counts") -> list[Rule]:
    """Rules on the shares of symbols, repetition and capitals, and on the lengths of words and sentences."""

    def per(a: str, b: str) -> Column:
        return F.try_divide(F.col(f"{counts}.{a}"), F.col(f"{counts}.{b}"))

    return [
        Rule("symbols", per("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        Rule("words with symbols", per("n_symbol_words", "n_words"), (0, 0.02), (0, 0.1)),
        Rule("letters", per("n_letters", "word_chars"), (0.9, 1), (0.85, 1)),
        Rule("capitals", per("n_capitals", "n_letters"), (0, 0.15), (0, 0.4)),
        Rule("word length", per("word_chars", "n_words"), (3, 9), (2, 12)),
        Rule("stops", per("n_stops", "n_words"), (0.01, 0.3), (0.002, 0.6)),
        Rule("repeated lines", per("n_dup_lines", "n_lines"), (0, 0.05), (0, 0.3)),
        Rule("repeated words", per("n_repeat_words", "n_words"), (0, 0.05), (0, 0.2)),
        Rule("echoes", per("n_echoes", "n_words"), (0, 0.05), (0, 0.2)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how often each rule votes for a text: on poor and on good ones."""

    good: float
    votes_for: np.ndarray

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """How likely texts with these rows of votes are good. Abstentions don't count."""
        told = np.log(np.stack([np.ones_like(self.votes_for), self.votes_for, 1 - self.votes_for]))
        by_class = np.log([1 - self.good, self.good]) + sum(told[votes[:, k], :, k] for k in range(votes.shape[1]))
        return 1 / (1 + np.exp(np.clip(by_class[:, 0] - by_class[:, 1], -500, 500)))


def fit_votes(votes: np.ndarray, n: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation maximisation over distinct rows of ``votes``, each cast by ``n`` texts.

    It starts from the majority. Rules are taken to be right more often than not:
    one that votes alike on both kinds of text loses its influence, but none is turned
    round.
    """
    cast, agree = votes > 0, votes == 1
    good = (agree.sum(axis=1) + 1) / (cast.sum(axis=1) + 2)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * n, good * n])
        # One imagined vote for and one against keep chances off 0 and 1.
        chance = (weights @ agree + 1) / (weights @ cast + 2)
        chance[0] = np.minimum(chance[0], chance[1])
        share = float(np.clip(weights[1].sum() / max(n.sum(), 1), 1e-6, 1 - 1e-6))
        model = VoteModel(share, chance)
        before, good = good, model.probability(votes)
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return model


def with_quality(docs: DataFrame, rules: list[Rule]) -> tuple[DataFrame, VoteModel]:
    """``docs`` with ``quality``, the probability that a text is good, and the rules' reliability.

    ``docs`` should be stored rows, as they are read twice. Only the counts of distinct
    rows of votes reach the driver, at most 3 to the number of rules. An existing column
    ``quality`` is replaced. With no rows or no votes at all a text's quality is the share
    of good texts, one half at first.
    """
    pattern = sum((r.vote() * 3**k for k, r in enumerate(rules)), F.lit(0))
    seen = docs.groupBy(pattern.alias("pattern")).count().collect()
    every = np.array(list(itertools.product(range(3), repeat=len(rules))))[:, ::-1]
    n = np.zeros(len(every))
    for r in seen:
        n[r["pattern"]] = r["count"]
    model = fit_votes(every, n)
    chances = F.split(F.lit(",".join(f"{p:.12g}" for p in model.probability(every))), ",").cast("array<double>")
    return docs.withColumn("quality", F.get(chances, pattern)), model


def document_quality(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, and whether it is kept.

    A document is kept if it passes the limits on length and repetition and is good
    with a probability of at least ``least``.
    """
    docs = with_counts(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "counts")
    docs, _ = with_quality(written(docs, "text-counts"), standard_rules())
    docs = docs.select("doc_id", "counts.*", "quality")
    too_repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    docs = docs.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | too_repetitive)
    kept = ~F.col("base_failed") & (F.col("quality") >= least)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select("doc_id", *counts, "base_failed", kept.alias("kept"), "quality")
