"""Render release notes and label audits as text documents, one per repository.

A document is built as an ordered *line table* ``(repo, key, text)``, never
as one string per repository, so a hot repository's document is produced and
written by many tasks. :func:`write_documents` range-partitions the lines on
``(repo, key)`` and writes ``<path>/repo=<name>/part-*`` text files; read in
file-name order, the parts of a repository give its document.

Tables are drawn as text grids: ``+---+`` borders, a header row, and one row
per record, with the title column wrapped at ``title_width`` characters (at
spaces, long words split) and left-aligned, and the other columns centred.
Column widths are computed per table with one small aggregation joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes.functions.text import number_text
from shipnotes.operators.release import per_repo

TITLE_WIDTH = 60


@dataclass(frozen=True)
class GridColumn:
    header: str
    column: str
    wrap: bool = False
    left: bool = False


def _wrap_pattern(width: int) -> str:
    # Only a line feed ends a line (flag d): titles may hold other line separators.
    return rf"(?d)\S.{{0,{width - 1}}}(?=\s|$)|\S{{{width}}}"


def _center(text: Column, width: Column) -> Column:
    pad = width - F.length(text)
    left = F.floor(pad / 2).cast("int")
    return F.concat(F.repeat(F.lit(" "), left), text, F.repeat(F.lit(" "), (pad - left).cast("int")))


def _cell(text: Column, width: Column, left: bool) -> Column:
    return F.rpad(text, width, " ") if left else _center(text, width)


def _key(block: int | Column, part: int, position: Column | int = 0, sub: Column | int = 0) -> Column:
    def lit(x):
        return x if isinstance(x, Column) else F.lit(x)

    return F.struct(
        lit(block).cast("int").alias("block"),
        F.lit(part).cast("int").alias("part"),
        lit(position).cast("int").alias("position"),
        lit(sub).cast("int").alias("sub"),
    )


def grid_lines(
    rows: DataFrame,
    group: list[str],
    block: Column,
    columns: list[GridColumn],
    title_width: int = TITLE_WIDTH,
    n_groups: int | None = None,
) -> DataFrame:
    """Grid lines ``(*group, key, text)`` for ``rows``, ordered by their ``position`` column.

    ``block`` is the document block of the table (a column of ``rows`` or of
    the group); parts 1 to 3 of the key are top rules and header, body rows,
    and the bottom rule. ``n_groups`` is the number of groups at most: if it is
    small, the widths go to the rows, and a group of any size stays where it is.
    """
    cells = []
    for i, c in enumerate(columns):
        text = F.coalesce(F.col(c.column).cast("string"), F.lit(""))
        if c.wrap:
            segs = F.regexp_extract_all(text, F.lit(_wrap_pattern(title_width)), 0)
            segs = F.when(F.size(segs) == 0, F.array(F.lit(""))).otherwise(segs)
        else:
            segs = F.array(text)
        cells.append(segs.alias(f"_c{i}"))
    prepared = rows.select(*group, block.alias("_block"), "position", *cells)

    # Column widths per table: the header or the longest cell segment.
    widths = prepared.groupBy(*group, "_block").agg(
        *[
            F.greatest(
                F.lit(len(c.header)), F.max(F.array_max(F.transform(f"_c{i}", lambda s: F.length(s))))
            ).alias(f"_w{i}")
            for i, c in enumerate(columns)
        ]
    )
    n_lines = F.greatest(*[F.size(f"_c{i}") for i in range(len(columns))]) if len(columns) > 1 else F.size("_c0")
    body = prepared.join(per_repo(widths, n_groups), [*group, "_block"], "inner").select(
        *group, "_block", "position", *[f"_c{i}" for i in range(len(columns))],
        *[f"_w{i}" for i in range(len(columns))],
        F.posexplode(F.sequence(F.lit(0), n_lines - 1)).alias("_sub", "_ignored"),
    )
    row_text = F.concat(
        F.lit("| "),
        F.concat_ws(
            " | ",
            *[
                _cell(F.coalesce(F.get(f"_c{i}", F.col("_sub")), F.lit("")), F.col(f"_w{i}"), c.left)
                for i, c in enumerate(columns)
            ],
        ),
        F.lit(" |"),
    )
    body_lines = body.select(*group, _key(F.col("_block"), 2, F.col("position"), F.col("_sub")).alias("key"), row_text.alias("text"))
    return body_lines.unionByName(frame_lines(widths, group, columns))


def frame_lines(
    widths: DataFrame, group: list[str], columns: list[GridColumn], empty: bool = False
) -> DataFrame:
    """Top rule, header and rules of each table, from its widths (``_block``, ``_w<i>``).

    An empty table has no body, so its header rule is also its last line.
    """
    rule = F.concat(
        F.lit("+"),
        F.concat_ws("+", *[F.repeat(F.lit("-"), F.col(f"_w{i}") + 2) for i in range(len(columns))]),
        F.lit("+"),
    )
    header = F.concat(
        F.lit("| "),
        F.concat_ws(" | ", *[_cell(F.lit(c.header), F.col(f"_w{i}"), c.left) for i, c in enumerate(columns)]),
        F.lit(" |"),
    )
    b = F.col("_block")
    lines = [
        F.struct(_key(b, 1, 0).alias("key"), rule.alias("text")),
        F.struct(_key(b, 1, 1).alias("key"), header.alias("text")),
        F.struct(_key(b, 1, 2).alias("key"), rule.alias("text")),
    ]
    if not empty:
        lines.append(F.struct(_key(b, 3, 0).alias("key"), rule.alias("text")))
    parts = F.array(*lines)
    return widths.select(*group, F.inline(parts))


def empty_widths(repos: DataFrame, block: int, columns: list[GridColumn]) -> DataFrame:
    """Widths of an empty table (headers only) for every repo in ``repos``."""
    return repos.select(
        "repo", F.lit(block).alias("_block"), *[F.lit(len(c.header)).alias(f"_w{i}") for i, c in enumerate(columns)]
    )


def text_lines(repos: DataFrame, block: int, part: int, texts: list[Column]) -> DataFrame:
    """Fixed lines (headings, footers, blank lines) of one block for every repo row."""
    arr = F.array(*[F.struct(_key(block, part, i).alias("key"), t.alias("text")) for i, t in enumerate(texts)])
    return repos.select("repo", F.inline(arr))


# Release-note document -------------------------------------------------------

_NUM = GridColumn("PR Number", "number")
_TITLE = GridColumn("Title", "title", wrap=True, left=True)
_RELEASE_COLUMNS = {
    "wip_features": [_NUM, _TITLE, GridColumn("Type", "type"), GridColumn("Notes", "notes")],
    "merged_features": [_NUM, _TITLE, GridColumn("Type", "type"), GridColumn("Notes", "notes")],
    "merged_fixes": [_NUM, _TITLE, GridColumn("Type", "type"), GridColumn("Severity", "severity")],
    "dontknow": [_NUM, _TITLE],
    "old_prs": [_NUM, _TITLE, GridColumn("Type", "type"), GridColumn("Notes", "notes")],
}
# Heading, footer text (after the count) and the line for an empty section,
# None meaning the section is left out, "" that the empty table is still shown.
_RELEASE_TEXT = {
    "wip_features": ("Work in Progress PRs", "PRs listed", None),
    "merged_features": ("New (merged) Features & Enhancements", "Features listed", "No new features merged yet for next release."),
    "merged_fixes": ("Bug Fixes (merged)", "Bugs listed", "No new fixes merged yet for next release."),
    "dontknow": ("Uncategorised Merged PRs", "uncategorised issues listed", "No Uncategorised PRs to report."),
    "old_prs": ("Old PRs still open", "Old PRs listed", ""),
}


def release_document_lines(
    report: DataFrame,
    counts: DataFrame,
    sections: tuple[str, ...],
    title_width: int = TITLE_WIDTH,
    n_plans: int | None = None,
) -> DataFrame:
    """Line table of every repo's release-note document from ``release_report`` rows and counts."""
    out = None
    for block, s in enumerate(sections):
        heading, footer, empty = _RELEASE_TEXT[s]
        cols = _RELEASE_COLUMNS[s]
        c = counts.filter(F.col("section") == s).select("repo", "n")
        shown = c.filter(F.col("n") > 0) if empty != "" else c
        lead = [F.lit("")] if block == 0 else []
        parts = [
            text_lines(shown, block, 0, [*lead, F.lit(heading), F.lit("")]),
            grid_lines(report.filter(F.col("section") == s), ["repo"], F.lit(block), cols, title_width, n_plans),
            text_lines(shown, block, 4, [F.concat(F.col("n").cast("string"), F.lit(" " + footer)), F.lit("")]),
        ]
        if empty == "":
            parts.append(frame_lines(empty_widths(c.filter(F.col("n") == 0), block, cols), ["repo"], cols, empty=True))
        elif empty is not None:
            parts.append(text_lines(c.filter(F.col("n") == 0), block, 0, [F.lit(empty), F.lit("")]))
        for p in parts:
            out = p if out is None else out.unionByName(p)
    return out


# Label-audit document --------------------------------------------------------

_AUDIT_COLUMNS = [
    _NUM,
    _TITLE,
    GridColumn("PR Type", "pr_type", left=True),
    GridColumn("Result", "result", left=True),
]
_AUDIT_TEXT = [
    ("labels_updated", ["", "Labels Updated in PRs:", ""], "PRs Updated", ["", "", ""]),
    ("labels_mismatched", ["", "PR with label not matching description:", ""], "PRs found", ["", ""]),
    ("labels_missing", ["PRs without label or description", ""], "Unmatched PRs", [""]),
    ("labels_old", ["Old PRs", ""], "Old PRs", [""]),
]


def audit_positions(table: DataFrame) -> DataFrame:
    """Order an audit table: open PRs first, then by number as text, a WIP row before a type row."""
    from shipnotes.operators.ordering import position_within

    merged_last = (F.col("pr_type") == "MERGED").cast("int")
    wip_first = F.when(F.col("result").startswith("WIP"), 0).otherwise(1)
    return position_within(table, ["repo"], [merged_last, number_text("number"), wip_first, F.col("result")])


def audit_document_lines(
    tables: dict[str, DataFrame], counts: DataFrame, title_width: int = TITLE_WIDTH, n_plans: int | None = None
) -> DataFrame:
    """Line table of every repo's audit document from the four audit tables and ``audit_counts``."""
    title = F.concat(F.lit("Results of "), F.col("repo"), F.lit(" open PR label trawling"))
    head = text_lines(
        counts,
        0,
        0,
        [
            title,
            F.repeat(F.lit("="), F.length(title) + 1),
            F.lit(""),
            F.concat(F.col("matched").cast("string"), F.lit(" PR labels matched ")),
            F.lit(""),
        ],
    )
    out = head
    count_col = {"labels_updated": "updated", "labels_mismatched": "mismatched", "labels_missing": "missing", "labels_old": "old"}
    for i, (name, heading, footer, tail) in enumerate(_AUDIT_TEXT, start=1):
        n = F.col(count_col[name])
        out = out.unionByName(text_lines(counts, i, 0, [F.lit(t) for t in heading]))
        rows = audit_positions(tables[name])
        out = out.unionByName(grid_lines(rows, ["repo"], F.lit(i), _AUDIT_COLUMNS, title_width, n_plans))
        out = out.unionByName(
            frame_lines(empty_widths(counts.filter(n == 0).select("repo"), i, _AUDIT_COLUMNS), ["repo"], _AUDIT_COLUMNS, empty=True)
        )
        out = out.unionByName(
            text_lines(counts, i, 4, [F.concat(n.cast("string"), F.lit(" " + footer)), *[F.lit(t) for t in tail]])
        )
    return out


def write_documents(lines: DataFrame, path: str) -> None:
    """Write ``repo=<name>/part-*`` text files whose parts, in name order, are each document."""
    ordered = lines.repartitionByRange("repo", "key").sortWithinPartitions("repo", "key")
    ordered.select("repo", "text").write.partitionBy("repo").text(path)
