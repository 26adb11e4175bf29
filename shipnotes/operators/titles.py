"""Which pull request a revert took back, told by the title that it quotes.

Titles are compared as sets of words, for quoted ones are often shortened or edited. Two
sets that are similar enough share several of their rarer words, so titles meet only under
those, up to three at once: one word alone may stand in very many titles. Which words are
common is learnt from the titles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipnotes.config import materialize
from shipnotes.functions.dates import epoch_micros, ntz_epoch_micros
from shipnotes.operators.reverts import REVERT_PREFIX

DAY_MICROS = 86_400_000_000
# Words whose counts are broadcast. All others count as rare.
COMMON_WORDS = 10_000
SLACK = 1e-9  # rounding of shares of whole numbers
# The longest quoted titles that meet others under three words, and under two. A longer title
# has more choices of them.
THREE_WORDS_UPTO = 16
TWO_WORDS_UPTO = 64


def quoted_title(title: Column) -> Column:
    """What stands between the first and the last double quote; without a second one, up to the end."""
    return F.regexp_extract(title, r'(?s)^[^"]*"(.*?)(?:"[^"]*)?$', 1)


def title_words(title: Column) -> Column:
    """The distinct words of a title, lower-cased and sorted, with spaces between them; null if it has none."""
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))
    return F.nullif(F.array_join(words, " "), F.lit(""))


def _least_shared(size: Column, least: float) -> Column:
    """How many of its ``size`` words a title shares with any similar one."""
    return F.greatest(F.ceil(least * size - SLACK).cast("int"), F.lit(1))


def _at_once(size: Column, least: float) -> Column:
    """Under how many words at once a quoted title of ``size`` words meets others."""
    most = F.when(size <= THREE_WORDS_UPTO, 3).when(size <= TWO_WORDS_UPTO, 2).otherwise(1)
    return F.least(most, _least_shared(size, least))


def _choices(words: Column, n: int) -> Column:
    """Every choice of ``n`` of the ``words``, in their order, with spaces between them."""
    found = F.transform(words, lambda w, i: F.struct(w.alias("text"), (i + 2).alias("next")))
    for _ in range(n - 1):
        found = F.flatten(
            F.transform(
                found,
                lambda c: F.transform(
                    F.slice(words, c["next"], F.size(words)),
                    lambda w, i: F.struct(F.concat(c["text"], F.lit(" "), w).alias("text"), (c["next"] + i + 1).alias("next")),
                ),
            )
        )
    return F.transform(found, lambda c: c["text"])


def _meeting_places(titles: DataFrame, common: DataFrame, least: float, quoted: bool) -> DataFrame:
    """``titles`` (``repo``, ``words``) under each ``place``, of which two similar ones have one in common.

    Of ``n`` words, a similar title shares ``least * n`` or more, so it has ``k`` of any
    ``n - least * n + k`` of them. The quoted title's length gives ``k``; other titles take
    that of every length they can be similar to.
    """
    each = titles.select("*", F.explode(F.split("words", " ")).alias("word")).join(F.broadcast(common), "word", "left")
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    ranked = each.groupBy("repo", "words").agg(F.transform(rarest, lambda w: w["word"]).alias("w"))
    size = F.size("w")
    if quoted:
        at_once = F.array(_at_once(size, least))
    else:
        sizes = F.sequence(_least_shared(size, least), F.floor(size / least + SLACK).cast("int"))
        at_once = F.array_distinct(F.transform(sizes, lambda n: _at_once(n, least)))
    ranked = ranked.select("repo", "words", size.alias("size"), "w", F.explode(at_once).alias("k"))
    ranked = ranked.withColumn("w", F.slice("w", F.lit(1), F.col("size") - _least_shared(F.col("size"), least) + F.col("k")))
    places = F.when(F.col("k") == 3, _choices(F.col("w"), 3)).when(F.col("k") == 2, _choices(F.col("w"), 2)).otherwise(F.col("w"))
    return ranked.select("repo", "words", "size", F.explode(places).alias("place")).withColumn("place", F.xxhash64("place"))


def similar_titles(quoted: DataFrame, titles: DataFrame, least: float) -> DataFrame:
    """``(repo, quoted, words, score)``: the pairs of word sets that share at least ``least`` of all their words.

    Both inputs have distinct ``repo`` and ``words``.
    """
    counts = titles.select(F.explode(F.split("words", " ")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    ours = _meeting_places(quoted, common, least, True).withColumnsRenamed({"words": "quoted", "size": "quoted_size"})
    # Each title has many places, so neither side is small enough to broadcast.
    met = ours.join(_meeting_places(titles, common, least, False).hint("merge"), ["repo", "place"])
    alike = F.least("size", "quoted_size") >= least * F.greatest("size", "quoted_size") - SLACK
    both = F.size(F.array_intersect(F.split("quoted", " "), F.split("words", " ")))
    score = both / (F.col("quoted_size") + F.col("size") - both)
    return met.filter(alike).select("repo", "quoted", "words", score.alias("score")).filter(F.col("score") >= least).distinct()


def _latest_before(asked: DataFrame, merged: DataFrame) -> DataFrame:
    """``asked`` with ``pr``, the last of ``merged`` with its ``repo`` and ``words`` before its ``at``.

    Both are split by day, so however many PRs share a title, a task reads those of one
    day, or one PR for each day.
    """
    keys = ["repo", "words"]
    rows = merged.select(*keys, F.col("pr.at").alias("at"), "pr").unionByName(asked, allowMissingColumns=True)
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    # At one instant, who asks comes before what was merged.
    order = Window.partitionBy(*keys, "day").orderBy("at", F.col("pr").isNotNull())
    same_day = rows.withColumn("same_day", F.max("pr").over(order.rowsBetween(Window.unboundedPreceding, -1))).filter("pr IS NULL")
    days = rows.groupBy(*keys, "day").agg(F.max("pr").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.max("last").over(earlier)).drop("last")
    found = same_day.join(days, [*keys, "day"]).withColumn("pr", F.coalesce("same_day", "earlier"))
    return found.filter("pr IS NOT NULL").select(*asked.columns, "pr")


def reverts_by_title(reverts: DataFrame, prs: DataFrame, least: float = 0.6) -> DataFrame:
    """The PR whose title each revert quotes best, among those of its repository merged before it.

    ``score`` is the share of all words of both titles that they have in common, at least
    ``least``. Of equally similar PRs the one merged last counts, then the greatest number.
    ``same_commit`` tells whether the revert also names the PR's merge commit. ``reverts`` are
    revert commits with their titles, ``prs`` have one row per PR.
    """
    title = quoted_title(F.col("title"))
    asking = reverts.filter(F.col("author_ts").isNotNull() & ~title.startswith(REVERT_PREFIX)).select(
        "repo", F.col("sha").alias("revert_sha"), "reverted_sha", ntz_epoch_micros("author_ts").alias("at"), title_words(title).alias("quoted")
    )
    asking = asking.dropna(subset=["quoted"]).dropDuplicates(["repo", "revert_sha"])
    pr = F.struct(epoch_micros("merged_at").alias("at"), "number", "merge_commit_sha").alias("pr")
    merged = prs.filter(F.col("merged_at").isNotNull()).select("repo", title_words(F.col("title")).alias("words"), pr)
    merged = materialize(merged.dropna(subset=["words"]))

    quoted = asking.select("repo", F.col("quoted").alias("words")).distinct()
    pairs = materialize(similar_titles(quoted, merged.select("repo", "words").distinct(), least))
    found = _latest_before(asking.join(pairs, ["repo", "quoted"]), merged)
    best = F.max(F.struct("score", "pr.at", "pr.number", "pr.merge_commit_sha", "reverted_sha")).alias("b")
    same = F.coalesce(F.col("b.reverted_sha") == F.col("b.merge_commit_sha"), F.lit(False))
    return found.groupBy("repo", "revert_sha").agg(best).select("repo", "revert_sha", "b.number", "b.score", same.alias("same_commit"))
