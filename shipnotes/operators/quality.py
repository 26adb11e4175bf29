"""Data-quality views over the exports: repeats, gaps, malformed commits and label drift.

These explain why a PR or revert is missing from the notes: an issue record
that never arrived, a merge commit no log holds, a revert with no usable
target, or a label that differs from a rule label only by case or spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.functions.labels import label_names
from shipnotes.functions.text import remove_whitespace
from shipnotes.operators.audit import ticked_types
from shipnotes.operators.reverts import is_revert, reverted_sha
from shipnotes.rules import Rules
from shipnotes.sources.pr_exports import VALID_STATES, latest_per_key

SHA_LENGTH = 40


def commit_log_anomalies(commits: DataFrame) -> DataFrame:
    """One row per commit and anomaly kind that would break or mislead revert detection."""
    target = reverted_sha("message")
    rev = is_revert("title")
    kinds = F.array(
        F.when(F.col("title").isNull(), F.lit("no_message")),
        F.when(F.col("author_ts").isNull(), F.lit("bad_date")),
        F.when(rev & target.isNull(), F.lit("revert_without_target")),
        F.when(rev & (F.length(target) < SHA_LENGTH), F.lit("short_target")),
        F.when(
            F.coalesce(F.lower(F.col("title")).startswith("revert"), F.lit(False)) & ~rev,
            F.lit("unmarked_revert"),
        ),
    )
    return commits.select(
        "repo", "branch", "sha", F.explode(F.array_compact(kinds)).alias("kind")
    )


def vocabulary(rules: Rules) -> list[str]:
    """Every label the jobs match exactly."""
    words = set(rules.type_labels) | {r.label for r in rules.categories}
    words |= {config.WIP_LABEL, config.WIP_WRITTEN_LABEL, config.AGE_1Y_LABEL, config.AGE_2Y_LABEL}
    words |= {f"Severity:{s}" for s, _ in rules.severities}
    return sorted(words)


def _fold(text: str) -> str:
    return "".join(ch for ch in text.lower() if not ch.isspace())


def canonical_label(label: Column, rules: Rules) -> Column:
    """The vocabulary entry that ``label`` misses only by case or whitespace, else null."""
    vocab = vocabulary(rules)
    canonical: dict[str, str] = {}
    for w in vocab:
        canonical.setdefault(_fold(w), w)
    folded = F.create_map(*[x for k, v in canonical.items() for x in (F.lit(k), F.lit(v))])
    return F.when(~label.isin(*vocab), F.try_element_at(folded, F.lower(remove_whitespace(label))))


def label_vocabulary_drift(prs: DataFrame, rules: Rules) -> DataFrame:
    """Labels that equal a vocabulary entry only after lower-casing and removing whitespace."""
    labels = prs.select("repo", "number", F.explode("labels").alias("label"))
    hits = labels.withColumn("canonical", canonical_label(F.col("label"), rules))
    return (
        hits.filter(F.col("canonical").isNotNull())
        .groupBy("repo", "label", "canonical")
        .agg(F.count(F.lit(1)).alias("n_prs"))
    )


def category_hints(prs: DataFrame, rules: Rules) -> DataFrame:
    """The category labels that misspelt ``labels`` or boxes ticked in ``body`` suggest for each PR."""
    meant = F.array_compact(F.transform("labels", lambda x: canonical_label(x, rules)))
    prs = prs.select("repo", "number", meant.alias("_meant"), ticked_types(rules).alias("_ticked"))
    hints = [
        F.struct(
            F.lit(r.label).alias("label"),
            F.lit(r.section).alias("section"),
            F.lit(r.kind).alias("kind"),
            F.array_contains("_meant", r.label).alias("from_label"),
            F.array_contains("_ticked", r.label).alias("from_checkbox"),
        )
        for r in rules.categories
    ]
    return prs.select("repo", "number", F.inline(F.array(*hints))).filter("from_label or from_checkbox")


def label_change_log(details: DataFrame) -> DataFrame:
    """Label additions and removals per PR between successive fetches.

    Fetches of one PR are a small group (a few rows), so ordering them with a
    window per PR stays balanced however skewed repositories are.
    """
    per_fetch = latest_per_key(
        details.select("repo", "number", "fetched_at", "pr_id", label_names("labels").alias("labels")),
        ["repo", "number", "fetched_at"],
        ["pr_id"],
    )
    w = Window.partitionBy("repo", "number").orderBy("fetched_at")
    prev = F.coalesce(F.lag("labels").over(w), F.array().cast("array<string>"))
    steps = per_fetch.withColumn("_prev", prev)
    changes = F.concat(
        F.transform(F.array_except("labels", "_prev"), lambda x: F.struct(x.alias("label"), F.lit("add").alias("change"))),
        F.transform(F.array_except("_prev", "labels"), lambda x: F.struct(x.alias("label"), F.lit("remove").alias("change"))),
    )
    return steps.select("repo", "number", "fetched_at", F.inline(changes))


def pr_export_quality(details: DataFrame, issues: DataFrame) -> DataFrame:
    """Per repository: repeated detail rows, PRs lacking issues, orphan issues, invalid latest fields."""
    copies = details.groupBy("repo", "pr_id", "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    rows = copies.groupBy("repo").agg(
        F.sum("_n").cast("bigint").alias("detail_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("detail_repeats"),
    )
    d_keys = details.select("repo", "number").distinct().withColumn("_d", F.lit(True))
    i_keys = issues.select("repo", "number").distinct().withColumn("_i", F.lit(True))
    keys = d_keys.join(i_keys, ["repo", "number"], "full")
    coverage = keys.groupBy("repo").agg(
        F.count_if(F.col("_d").isNotNull()).alias("prs"),
        F.count_if(F.col("_d").isNotNull() & F.col("_i").isNull()).alias("prs_without_issue"),
        F.count_if(F.col("_d").isNull()).alias("orphan_issues"),
    )
    latest = latest_per_key(
        details.select("repo", "number", "pr_id", "fetched_at", "draft", "labels", "state"),
        ["repo", "number"],
        ["fetched_at", "pr_id"],
    )
    fields = latest.groupBy("repo").agg(
        F.count_if(F.col("draft").isNull()).alias("null_draft"),
        F.count_if(F.col("labels").isNull()).alias("null_labels"),
        F.count_if(~F.coalesce(F.col("state").isin(*VALID_STATES), F.lit(False))).alias("bad_state"),
    )
    out = coverage.join(rows, "repo", "left").join(fields, "repo", "left")
    cols = [
        "detail_rows",
        "detail_repeats",
        "prs",
        "prs_without_issue",
        "orphan_issues",
        "null_draft",
        "null_labels",
        "bad_state",
    ]
    return out.select("repo", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])

