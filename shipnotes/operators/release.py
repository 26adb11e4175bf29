"""Release-note sections: which PRs a release lists, in which section and order.

Every function takes DataFrames and returns one, so any step can be reused,
tested or swapped. Per-repository tables (cutoffs, plans) have one row per
planned repository; joining the PR tables with them on ``repo`` alone is the
only place a hot repository could concentrate, so those joins are hinted as
broadcasts when the number of plans is known to be small
(:func:`per_repo`), and otherwise left to adaptive skew handling.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes import config
from shipnotes.config import SECTIONS
from shipnotes.functions.dates import epoch_micros, instant, utc_date
from shipnotes.functions.labels import has_any_label, has_label
from shipnotes.functions.text import number_text, strip
from shipnotes.operators.ordering import position_within
from shipnotes.rules import Rules

# Plans at or below this count are broadcast to the PR tables they filter.
BROADCAST_PLANS = 200_000

# A PR without exactly one known severity, and its rank: after all others.
UNMATCHED = "unmatched"
UNMATCHED_RANK = 99


def per_repo(df: DataFrame, n_plans: int | None) -> DataFrame:
    """Hint a per-repository table as a broadcast when its row count is bounded."""
    if n_plans is not None and n_plans <= BROADCAST_PLANS:
        return F.broadcast(df)
    return df


def planned(prs: DataFrame, plans: DataFrame, n_plans: int | None = None) -> DataFrame:
    """PRs of repositories that have a release plan."""
    return prs.join(per_repo(plans.select("repo").distinct(), n_plans), "repo", "left_semi")


def merged_since_cutoff(prs: DataFrame, cutoffs: DataFrame, n_plans: int | None = None) -> DataFrame:
    """PRs merged on or after their repo's resolved cutoff day (UTC), into any branch."""
    c = per_repo(cutoffs.filter("resolved").select("repo", "cutoff"), n_plans)
    return (
        prs.filter(F.col("merged_at").isNotNull())
        .join(c, "repo", "inner")
        .filter(utc_date("merged_at") >= F.col("cutoff"))
        .drop("cutoff")
    )


def _sha_match(prs: DataFrame, reverted: DataFrame, keys: list[str]) -> Column:
    return reduce(
        lambda a, b: a & b,
        [prs[k] == reverted[k] for k in keys],
        prs["merge_commit_sha"] == reverted["reverted_sha"],
    )


def reverted_prs(merged: DataFrame, reverted: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merged PRs whose merge SHA a revert named exactly (semi join)."""
    keys = keys or ["repo"]
    r = reverted.select(*keys, "reverted_sha")
    return merged.join(r, _sha_match(merged, r, keys), "left_semi")


def surviving_prs(merged: DataFrame, reverted: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merged PRs no revert named (anti join); a null merge SHA survives."""
    keys = keys or ["repo"]
    r = reverted.select(*keys, "reverted_sha")
    return merged.join(r, _sha_match(merged, r, keys), "left_anti")


def severity(rules: Rules, labels: Column | str = "labels") -> tuple[Column, Column, Column]:
    """``(severity, severity_rank, severity_invalid)`` from the PR's severity labels.

    Severity labels contain ``Severity`` (case-sensitive). Exactly one gives
    its text after the first nine characters; zero or several give
    ``unmatched``. A candidate outside the vocabulary becomes ``unmatched``
    and is flagged invalid. ``unmatched`` has rank 99, whatever the vocabulary says.
    """
    c = F.col(labels) if isinstance(labels, str) else labels
    sev_labels = F.filter(c, lambda x: x.contains("Severity"))
    candidate = F.when(F.size(sev_labels) == 1, F.substring(F.get(sev_labels, 0), 10, 1 << 30)).otherwise(
        F.lit(UNMATCHED)
    )
    ranks = {k: UNMATCHED_RANK if k == UNMATCHED else v for k, v in rules.severity_rank.items()}
    rank_map = F.create_map(*[x for k, v in ranks.items() for x in (F.lit(k), F.lit(v))])
    rank = F.try_element_at(rank_map, candidate)
    sev = F.when(rank.isNotNull(), candidate).otherwise(F.lit(UNMATCHED))
    return sev, F.coalesce(rank, F.lit(UNMATCHED_RANK)).cast("int"), rank.isNull()


def with_severity(prs: DataFrame, rules: Rules) -> DataFrame:
    sev, rank, invalid = severity(rules)
    return prs.withColumn("severity", sev).withColumn("severity_rank", rank).withColumn(
        "severity_invalid", invalid
    )


def categories(
    prs: DataFrame, rules: Rules, sections: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per PR and category ``(section, kind)`` its labels claim, with the rank.

    The rank is the rule's, or for a rank-less rule (fixes) the PR's severity
    rank, so ``prs`` must carry ``severity_rank``. Categories are generated
    row-locally from literal rules, so this needs no join or shuffle.
    """
    kinds = rules.category_kinds(sections)
    if not kinds:
        return prs.withColumn("section", F.lit(None).cast("string")).limit(0)
    claims = F.array(
        *[
            F.when(
                has_any_label("labels", labels),
                F.struct(
                    F.lit(section).alias("section"),
                    F.lit(kind).alias("kind"),
                    (F.lit(rank) if rank is not None else F.col("severity_rank")).cast("int").alias("rank"),
                ),
            )
            for section, kind, rank, labels in kinds
        ]
    )
    return prs.select("*", F.inline(F.array_compact(claims)))


def uncategorized(prs: DataFrame, rules: Rules, sections: tuple[str, ...] | None = None) -> DataFrame:
    """PRs whose labels hold none of the (selected) category labels."""
    return prs.filter(~has_any_label("labels", rules.category_labels(sections)))


def trimmed_title(col: str = "title") -> Column:
    return strip(col).alias("title")


def order_key() -> Column:
    return number_text("number")


def _ranked(rows: DataFrame, group: list[str], order: list, positioned: bool) -> DataFrame:
    if positioned:
        return position_within(rows, group, order)
    return rows.withColumn("position", F.lit(None).cast("int"))


def merged_features(
    surviving: DataFrame, rules: Rules, group: list[str] | None = None, positioned: bool = True
) -> DataFrame:
    group = group or ["repo"]
    rows = categories(surviving.withColumn("severity_rank", F.lit(None).cast("int")), rules, ("merged_features",))
    rows = rows.select(
        *group,
        "number",
        F.col("kind").alias("type"),
        trimmed_title(),
        F.lit("-").alias("notes"),
        "rank",
    )
    return _ranked(rows, group, ["rank", order_key()], positioned).drop("rank")


def fix_rows(surviving: DataFrame, rules: Rules, group: list[str] | None = None) -> DataFrame:
    """Surviving PRs with a fix or cleanup label, with severity; not yet ordered."""
    group = group or ["repo"]
    fix_labels = rules.category_labels(("merged_fixes",))
    sev, rank, invalid = severity(rules)
    return surviving.filter(has_any_label("labels", fix_labels)).select(
        *group,
        "number",
        trimmed_title(),
        F.lit("Bug Fix").alias("type"),
        sev.alias("severity"),
        rank.alias("severity_rank"),
        invalid.alias("severity_invalid"),
    )


def merged_fixes(
    surviving: DataFrame, rules: Rules, group: list[str] | None = None, positioned: bool = True
) -> DataFrame:
    group = group or ["repo"]
    rows = fix_rows(surviving, rules, group).drop("severity_invalid")
    return _ranked(rows, group, ["severity_rank", order_key()], positioned)


def dontknow(
    surviving: DataFrame,
    rules: Rules,
    sections: tuple[str, ...] | None = None,
    group: list[str] | None = None,
    positioned: bool = True,
) -> DataFrame:
    group = group or ["repo"]
    rows = uncategorized(surviving, rules, sections).select(*group, "number", trimmed_title())
    return _ranked(rows, group, [order_key()], positioned)


def open_wip(prs: DataFrame, wip_label: str = config.WIP_LABEL) -> DataFrame:
    """Open PRs labelled exactly ``wip_label``; the draft flag plays no part."""
    return prs.filter((F.col("state") == "open") & has_label("labels", wip_label))


def wip_features(open_wip_prs: DataFrame, positioned: bool = True, group: list[str] | None = None) -> DataFrame:
    group = group or ["repo"]
    rows = open_wip_prs.select(
        *group, "number", trimmed_title(), F.lit("-").alias("type"), F.lit("-").alias("notes")
    )
    return _ranked(rows, group, [order_key()], positioned)


def age_bucket(as_of: datetime | str, created: Column | str = "created_at") -> tuple[Column, Column]:
    """``(bucket, note)`` for a creation time: older than 730 days, 365 days, or null.

    ``as_of`` is an instant, or the name of a column that has one for each row.
    """
    c = F.col(created) if isinstance(created, str) else created

    def before(days: int) -> Column:
        if isinstance(as_of, str):
            return epoch_micros(c) < epoch_micros(as_of) - days * 86_400_000_000
        return c < instant(config.as_utc(as_of) - timedelta(days=days))

    very_old, old = before(730), before(365)
    bucket = F.when(very_old, F.lit(config.VERY_OLD_BUCKET)).when(old, F.lit(config.OLD_BUCKET))
    note = F.when(very_old, F.lit(config.VERY_OLD_NOTE)).when(old, F.lit(config.OLD_NOTE))
    return bucket, note


def old_prs(
    open_wip_prs: DataFrame, as_of: datetime | str, positioned: bool = True, group: list[str] | None = None
) -> DataFrame:
    group = group or ["repo"]
    bucket, note = age_bucket(as_of)
    rows = open_wip_prs.select(
        *group, "number", trimmed_title(), bucket.alias("type"), note.alias("notes")
    ).filter(F.col("type").isNotNull())
    return _ranked(rows, group, ["notes", order_key()], positioned)


REPORT_COLUMNS = ["repo", "section", "position", "number", "title", "type", "notes", "severity"]


def as_report_rows(df: DataFrame, section: str, extra_keys: list[str] | None = None) -> DataFrame:
    """Shape one section's rows to the common release-report columns."""
    cols = set(df.columns)

    def pick(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast("string")

    keys = extra_keys or []
    return df.select(
        "repo",
        *keys,
        F.lit(section).alias("section"),
        "position",
        "number",
        "title",
        pick("type").alias("type"),
        pick("notes").alias("notes"),
        pick("severity").alias("severity"),
    )


def validate_sections(sections) -> tuple[str, ...]:
    """Check requested section names; reject unknown names and an empty request."""
    requested = tuple(dict.fromkeys(sections))
    if not requested:
        raise ValueError("at least one release-note section must be requested")
    unknown = [s for s in requested if s not in SECTIONS]
    if unknown:
        raise ValueError(f"unknown release-note sections: {', '.join(unknown)}; known: {', '.join(SECTIONS)}")
    return requested


def section_counts(report: DataFrame, plans: DataFrame, sections: tuple[str, ...] = SECTIONS) -> DataFrame:
    """Rows per ``(repo, section)``, with zeros for every planned repo and section."""
    counted = report.groupBy("repo", "section").agg(F.count(F.lit(1)).alias("n"))
    grid = plans.select("repo").distinct().select(
        "repo", F.explode(F.array(*[F.lit(s) for s in sections])).alias("section")
    )
    return grid.join(counted, ["repo", "section"], "left").select(
        "repo", "section", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
