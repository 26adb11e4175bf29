"""Label audit: compare each PR's type labels with the checkboxes ticked in its description.

The audit looks at open PRs and PRs merged since the previous release. For
every type rule it asks whether the rule's checkbox is ticked in the body and
whether the rule's label is present, counts both, and gives a six-way verdict.
All of it is row-local: rules are literal expressions, so the audit is a
single pass over the PR snapshot without joins or shuffles of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.functions.dates import utc_date
from shipnotes.functions.labels import has_label
from shipnotes.functions.text import regex_quote, strip
from shipnotes.operators.release import age_bucket, per_repo
from shipnotes.rules import Rules, TypeRule

VERDICTS = ("matched", "too_many", "conflict", "label_only", "add_label", "missing")

MISMATCH_RESULT = "Label/description mismatch"
LABEL_ONLY_RESULT = "Label without description"
MISSING_RESULT = "No label or description"
WIP_ADDED_RESULT = "WIP label added"
WIP_REMOVED_RESULT = "WIP label removed"


def checkbox_pattern(text: str) -> str:
    """A ticked box for ``text``: ``- [`` optional space ``x`` optional space ``] text `` (any case)."""
    return r"(?iu)- \[ ?x ?\] " + regex_quote(text) + " "


def is_ticked(rule: TypeRule, body: Column | str = "body") -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.coalesce(c.rlike(checkbox_pattern(rule.checkbox_text)), F.lit(False))


def pr_type() -> Column:
    """``Draft PR``, ``Open PR`` or ``MERGED``."""
    draft = F.coalesce(F.col("draft"), F.lit(False))
    return (
        F.when((F.col("state") == "open") & draft, F.lit("Draft PR"))
        .when(F.col("state") == "open", F.lit("Open PR"))
        .otherwise(F.lit("MERGED"))
    )


def as_audited(prs: DataFrame) -> DataFrame:
    """``prs`` with a trimmed ``title`` and their ``pr_type``."""
    return prs.withColumn("title", strip("title")).withColumn("pr_type", pr_type())


def audit_population(
    prs: DataFrame, plans: DataFrame, cutoffs: DataFrame, n_plans: int | None = None
) -> DataFrame:
    """Open PRs of planned repos, plus those merged on or after the resolved cutoff day.

    One scan with an ``OR``: the two parts are disjoint (open PRs are not
    merged), and reverted PRs stay in. Adds ``pr_type`` and keeps the PR's
    other columns; ``title`` is trimmed.
    """
    c = per_repo(
        plans.select("repo").distinct().join(
            cutoffs.filter("resolved").select("repo", "cutoff"), "repo", "left"
        ),
        n_plans,
    )
    merged = F.col("merged_at").isNotNull() & F.col("cutoff").isNotNull() & (
        utc_date("merged_at") >= F.col("cutoff")
    )
    audited = prs.join(c, "repo", "inner").filter((F.col("state") == "open") | merged)
    return as_audited(audited.drop("cutoff"))


def ticked_types(rules: Rules, body: Column | str = "body") -> Column:
    """Labels of the rules whose checkbox is ticked, in rule order."""
    return F.array_compact(F.array(*[F.when(is_ticked(r, body), F.lit(r.label)) for r in rules.types]))


def labelled_types(rules: Rules, labels: Column | str = "labels") -> Column:
    """Rule labels present on the PR, in rule order."""
    return F.array_compact(F.array(*[F.when(has_label(labels, r.label), F.lit(r.label)) for r in rules.types]))


def with_evidence(population: DataFrame, rules: Rules) -> DataFrame:
    """Add ``ticked`` and ``labelled`` arrays and the three counts."""
    df = population.withColumn("ticked", ticked_types(rules)).withColumn(
        "labelled", labelled_types(rules)
    )
    return (
        df.withColumn("n_ticked", F.size("ticked").cast("int"))
        .withColumn("n_labelled", F.size("labelled").cast("int"))
        .withColumn("n_both", F.size(F.array_intersect("ticked", "labelled")).cast("int"))
    )


def type_evidence(evidence: DataFrame, rules: Rules) -> DataFrame:
    """One row per PR and type rule: is it ticked, is it labelled."""
    rows = F.array(
        *[
            F.struct(
                F.lit(r.label).alias("label"),
                F.array_contains("ticked", r.label).alias("ticked"),
                F.array_contains("labelled", r.label).alias("labelled"),
            )
            for r in rules.types
        ]
    )
    return evidence.select("repo", "number", F.inline(rows))


def verdict() -> Column:
    """The six-way verdict from ``n_ticked``, ``n_labelled`` and ``n_both``; first match wins."""
    t, lab, both = F.col("n_ticked"), F.col("n_labelled"), F.col("n_both")
    return (
        F.when(both == 1, F.lit("matched"))
        .when((t > 1) | (lab > 1), F.lit("too_many"))
        .when((t == 1) & (lab == 1), F.lit("conflict"))
        .when(lab == 1, F.lit("label_only"))
        .when(t == 1, F.lit("add_label"))
        .otherwise(F.lit("missing"))
    )


def with_verdicts(evidence: DataFrame) -> DataFrame:
    v = verdict()
    return evidence.withColumn("verdict", v).withColumn(
        "ticked_label", F.when(F.col("verdict") == "add_label", F.get("ticked", 0))
    )


def wip_actions(
    population: DataFrame,
    wip_label: str = config.WIP_LABEL,
    written_label: str = config.WIP_WRITTEN_LABEL,
) -> DataFrame:
    """WIP label changes on open PRs: drafts lacking the tested label gain it; ready PRs lose it."""
    draft = F.coalesce(F.col("draft"), F.lit(False))
    has = has_label("labels", wip_label)
    action = F.when(draft & ~has, F.lit("add")).when(~draft & has, F.lit("remove"))
    return (
        population.filter(F.col("state") == "open")
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .withColumn("label", F.lit(written_label))
    )


def labels_updated(population_verdicts: DataFrame, wip: DataFrame) -> DataFrame:
    wip_rows = wip.select(
        "repo",
        "number",
        "title",
        "pr_type",
        F.when(F.col("action") == "add", F.lit(WIP_ADDED_RESULT))
        .otherwise(F.lit(WIP_REMOVED_RESULT))
        .alias("result"),
    )
    type_rows = population_verdicts.filter(F.col("verdict") == "add_label").select(
        "repo",
        "number",
        "title",
        "pr_type",
        F.concat(F.lit("label '"), F.substring("ticked_label", 6, 1 << 30), F.lit("' added")).alias(
            "result"
        ),
    )
    return wip_rows.unionByName(type_rows)


def labels_mismatched(population_verdicts: DataFrame) -> DataFrame:
    result = F.when(F.col("verdict").isin("too_many", "conflict"), F.lit(MISMATCH_RESULT)).when(
        F.col("verdict") == "label_only", F.lit(LABEL_ONLY_RESULT)
    )
    return (
        population_verdicts.withColumn("result", result)
        .filter(F.col("result").isNotNull())
        .select("repo", "number", "title", "pr_type", "result")
    )


def labels_missing(population_verdicts: DataFrame) -> DataFrame:
    return population_verdicts.filter(F.col("verdict") == "missing").select(
        "repo", "number", "title", "pr_type", F.lit(MISSING_RESULT).alias("result")
    )


def labels_old(population: DataFrame, as_of) -> DataFrame:
    bucket, note = age_bucket(as_of)
    return (
        population.filter(F.col("state") == "open")
        .select("repo", "number", "title", bucket.alias("pr_type"), note.alias("result"))
        .filter(F.col("pr_type").isNotNull())
    )


def age_actions(old: DataFrame) -> DataFrame:
    """Age label changes from ``labels_old`` rows; present labels are not consulted."""
    very_old = F.col("pr_type") == config.VERY_OLD_BUCKET
    acts = F.when(
        very_old,
        F.array(
            F.struct(F.lit("add").alias("action"), F.lit(config.AGE_2Y_LABEL).alias("label")),
            F.struct(F.lit("remove").alias("action"), F.lit(config.AGE_1Y_LABEL).alias("label")),
        ),
    ).otherwise(F.array(F.struct(F.lit("add").alias("action"), F.lit(config.AGE_1Y_LABEL).alias("label"))))
    return old.select("repo", "number", F.inline(acts))


def type_actions(population_verdicts: DataFrame) -> DataFrame:
    return population_verdicts.filter(F.col("verdict") == "add_label").select(
        "repo", "number", F.lit("add").alias("action"), F.col("ticked_label").alias("label")
    )


def plan_label_actions(wip: DataFrame, age: DataFrame, types: DataFrame) -> DataFrame:
    """The full change set, each row tagged with its reason, one row per (PR, action, label)."""
    parts = [
        wip.select("repo", "number", "action", "label", F.lit("wip").alias("reason")),
        age.select("repo", "number", "action", "label", F.lit("age").alias("reason")),
        types.select("repo", "number", "action", "label", F.lit("type").alias("reason")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.dropDuplicates(["repo", "number", "action", "label"])


def apply_label_actions(prs: DataFrame, actions: DataFrame) -> DataFrame:
    """PRs with their labels after the changes: (labels + adds) - removes, distinct and sorted.

    Actions are aggregated per PR first (a handful per PR), then joined on
    ``(repo, number)``; removing an absent label does nothing and applying the
    same changes again gives the same labels.
    """
    per_pr = actions.groupBy("repo", "number").agg(
        F.collect_set(F.when(F.col("action") == "add", F.col("label"))).alias("_adds"),
        F.collect_set(F.when(F.col("action") == "remove", F.col("label"))).alias("_removes"),
    )
    joined = prs.join(per_pr, ["repo", "number"], "left")
    new = F.array_except(
        F.array_union("labels", F.coalesce(F.col("_adds"), F.array().cast("array<string>"))),
        F.coalesce(F.col("_removes"), F.array().cast("array<string>")),
    )
    return joined.withColumn("labels", F.array_sort(F.array_distinct(new))).drop("_adds", "_removes")


def audit_counts(
    plans: DataFrame,
    verdicts: DataFrame,
    updated: DataFrame,
    mismatched: DataFrame,
    missing: DataFrame,
    old: DataFrame,
) -> DataFrame:
    """The five audit totals per planned repo, zeros included (partial aggregation, no skew)."""
    tagged = (
        verdicts.filter(F.col("verdict") == "matched").select("repo", F.lit("matched").alias("t"))
        .unionByName(updated.select("repo", F.lit("updated").alias("t")))
        .unionByName(mismatched.select("repo", F.lit("mismatched").alias("t")))
        .unionByName(missing.select("repo", F.lit("missing").alias("t")))
        .unionByName(old.select("repo", F.lit("old").alias("t")))
    )
    names = ["matched", "updated", "mismatched", "missing", "old"]
    counts = tagged.groupBy("repo").agg(
        *[F.count_if(F.col("t") == n).alias(n) for n in names]
    )
    return plans.select("repo").distinct().join(counts, "repo", "left").select(
        "repo", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
