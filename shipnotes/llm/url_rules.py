"""Allow and block rules for URLs, matched by a trie.

A rule names a host and the start of a path, like ``example.net/en/``. It fits
its host and all subdomains. The trie's branches are the host's labels from the
last to the first, then the segments of the path, so one walk along a URL meets
every rule that fits it, and the last one met is the longest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table, written

# Rules of one trie. It takes about 1 kB for each in every Python worker.
RULES_PER_TRIE = 100_000
# A match, ordered by how long it is.
MATCH = "struct<labels:int,length:int,verdict:string,rule:string>"


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


class Trie:
    """The rules, by reversed host labels and then by whole path segments.

    A rule's path may end within a segment, so that last part is kept at the
    node of the segments before it and compared as a prefix.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root: dict = {}
        for r in rules:
            node = self.root
            for label in reversed(r.host.split(".")):
                node = node.setdefault(label, {})
            *whole, part = r.path.split("/")
            for segment in whole:
                node = node.setdefault("/" + segment, {})
            ends = node.setdefault("", {})
            # A rule listed under both verdicts blocks.
            if part not in ends or r.verdict == "block":
                ends[part] = r

    def longest(self, host: str, path: str) -> Rule | None:
        """The rule with the most host labels that fits, and of those the longest path."""
        found, node = self._along(self.root, path), self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._along(node, path) or found
        return found

    @staticmethod
    def _along(node: dict, path: str) -> Rule | None:
        found, segments = None, path.split("/")
        for i, segment in enumerate(segments):
            ends = node.get("", {})
            fits = [p for p in ends if segment.startswith(p)]
            if fits:
                found = ends[max(fits, key=len)]
            node = node.get("/" + segment) if i < len(segments) - 1 else None
            if node is None:
                break
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    rest = F.substring_index(F.regexp_extract(url, r"(?s)://(.*)", 1), "/", 1)
    host = F.regexp_extract(rest, r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule] = RULES, default: str = "allow", per_trie: int = RULES_PER_TRIE
) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of ``url``, the ``rule`` that decides and its ``verdict``.

    ``default`` is the verdict where no rule fits, also for a URL that is null or
    has no ``://`` unless a rule fits an empty host. Repeated rows are judged
    alike; input columns with the names of the results are replaced.

    The rules are cut into tries of at most ``per_trie``, a size every worker
    can hold. Each trie is broadcast for a pass of its own, and the longest
    match of all passes decides, so any number of rules may be given.
    """
    spark = pages.sparkSession
    rules = sorted(set(rules), key=lambda r: (r.host, r.path, r.verdict))
    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    pages = pages.withColumn("_best", F.lit(None).cast(MATCH))
    for i in range(0, len(rules), per_trie):
        if i:
            pages = written(pages, "url-matches")
        trie = spark.sparkContext.broadcast(Trie(rules[i : i + per_trie]))
        pages = pages.withColumn("_best", F.greatest("_best", _longest(trie)("host", "path")))
    judged = {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
    return pages.withColumns(judged).drop("_best")


def _longest(trie):
    """A column function: each URL's longest match in one trie."""

    @F.pandas_udf(MATCH)
    def match(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        def rows() -> Iterator[tuple]:
            for h, p in zip(host, path):
                r = trie.value.longest(h, p)
                yield (r.host.count("."), len(r.path), r.verdict, str(r)) if r else (None,) * 4

        out = pd.DataFrame(rows(), columns=["labels", "length", "verdict", "rule"])
        return out.astype({"labels": "Int32", "length": "Int32"})

    return match


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, with the allow or block rule that decides on it."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
