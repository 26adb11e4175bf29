"""Reference SQL (DuckDB dialect) stating what the release-report and audit queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark jobs. Each statement is
self-contained: the shared building blocks below are common table
expressions, and :func:`with_blocks` prefixes the ones a statement uses.
They are written for clarity, not speed; the Spark jobs are the product.

Instants are compared as epoch microseconds and cut to UTC days explicitly,
so the results do not depend on the session time zone.
"""

from __future__ import annotations

# Characters Python's str.strip() removes: ASCII whitespace, U+001C to U+001F,
# U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


AS_OF_US = "epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00')"
DAY_US = "86400000000"

SNAPSHOT_CTE = f"""
_d AS (
  SELECT *, row_number() OVER (PARTITION BY repo, number ORDER BY fetched_at DESC, pr_id DESC) AS _rn
  FROM pr_details
),
_i AS (
  SELECT *, row_number() OVER (PARTITION BY repo, number ORDER BY fetched_at DESC, issue_id DESC) AS _rn
  FROM pr_issues
),
snapshot AS (
  SELECT d.repo, d.number, d.title, coalesce(i.body, '') AS body, d.state,
         coalesce(d.draft, false) AS draft, d.created_at, d.merged_at, d.merge_commit_sha, d.base_ref,
         coalesce(list_sort(list_distinct(list_filter(list_transform(d.labels, lambda x: x.name), lambda x: x IS NOT NULL))),
                  []::VARCHAR[]) AS labels,
         d.fetched_at, i.fetched_at AS body_fetched_at
  FROM _d d JOIN _i i ON d.repo = i.repo AND d.number = i.number AND i._rn = 1
  WHERE d._rn = 1 AND d.state IN ('open', 'closed') AND d.created_at IS NOT NULL
)"""

_DATE_RE = (
    r"^(?i)(mon|tue|wed|thu|fri|sat|sun) (jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +(\d{1,2}) "
    r"(\d{1,2}):(\d{2}):(\d{2}) (\d{4}) ([+-])(\d{2})(\d{2})$"
)

COMMITS_CTE = f"""
_ll AS (SELECT DISTINCT line_no, repo, branch, line FROM log_lines),
_tl AS (
  SELECT *, max(CASE WHEN starts_with(line, 'commit ') THEN line_no END)
              OVER (PARTITION BY repo, branch ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec
  FROM _ll
),
_open AS (
  SELECT repo, branch, rec, substr(line, 8) AS sha FROM _tl WHERE line_no = rec
),
_hl AS (
  SELECT repo, branch, rec, line_no, lower(split_part(line, ':', 1)) AS k,
         {_strip("substr(line, strpos(line, ':') + 1)")} AS v
  FROM _tl
  WHERE rec IS NOT NULL AND line_no <> rec AND NOT starts_with(line, ' ') AND strpos(line, ':') > 0
),
_hlast AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, branch, rec, k ORDER BY line_no DESC) AS _rn FROM _hl
  ) WHERE _rn = 1
),
_hdr AS (
  SELECT repo, branch, rec, map_from_entries(list({{'k': k, 'v': v}} ORDER BY line_no)) AS headers,
         max(CASE WHEN k = 'date' THEN v END) AS date_text
  FROM _hlast GROUP BY repo, branch, rec
),
_msg AS (
  SELECT repo, branch, rec,
         list(CASE WHEN starts_with(line, '    ') THEN substr(line, 5) ELSE line END ORDER BY line_no) AS m
  FROM _tl WHERE rec IS NOT NULL AND starts_with(line, ' ')
  GROUP BY repo, branch, rec
),
_parts AS (
  SELECT o.repo, o.branch, o.sha, coalesce(h.headers, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS headers,
         m.m[1] AS title,
         CASE WHEN m.m IS NULL THEN []::VARCHAR[]
              WHEN len(m.m) >= 2 AND m.m[2] = '' THEN m.m[3:]
              ELSE m.m[2:] END AS rest,
         regexp_extract(h.date_text, '{_DATE_RE}', ['wd', 'mon', 'd', 'hh', 'mi', 'ss', 'yy', 'sg', 'oh', 'om']) AS p,
         regexp_matches(h.date_text, '{_DATE_RE}') AS date_ok
  FROM _open o LEFT JOIN _hdr h USING (repo, branch, rec) LEFT JOIN _msg m USING (repo, branch, rec)
),
_dated AS (
  SELECT *, CASE WHEN date_ok AND TRY_CAST(p.ss AS INT) < 60 THEN try_strptime(printf('%04d-%02d-%02d %02d:%s:%s',
              TRY_CAST(p.yy AS INT),
              list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p.mon)),
              TRY_CAST(p.d AS INT), TRY_CAST(p.hh AS INT), p.mi, p.ss), '%Y-%m-%d %H:%M:%S') END AS local_ts,
         (CASE WHEN p.sg = '-' THEN -1 ELSE 1 END) * (TRY_CAST(p.oh AS INT) * 60 + TRY_CAST(p.om AS INT)) AS off_min
  FROM _parts
),
commits AS (
  SELECT repo, branch, sha, headers, local_ts AS author_local_ts,
         local_ts - to_minutes(off_min) AS author_ts, title, array_to_string(rest, chr(10)) AS message
  FROM _dated
)"""

CUTOFFS_CTE = """
_tags AS (SELECT DISTINCT repo, name, sha FROM repo_tags),
_rsha AS (
  SELECT p.repo, p.branch, coalesce(p.prev_release_sha, t.sha) AS sha
  FROM release_plans p LEFT JOIN _tags t ON t.repo = p.repo AND t.name = p.prev_release_ver
),
_cdates AS (SELECT repo, sha, min(author_ts) AS author_ts FROM commits GROUP BY repo, sha),
cutoffs AS (
  SELECT r.repo, r.branch, r.sha, CAST(c.author_ts AS DATE) AS cutoff, c.author_ts IS NOT NULL AS resolved
  FROM _rsha r LEFT JOIN _cdates c ON c.repo = r.repo AND c.sha = r.sha
)"""

REVERTS_CTE = """
revert_commits AS (
  SELECT repo, branch, sha, author_local_ts, author_ts, title, message,
         nullif(regexp_extract(message, '(?m)^.*This reverts commit ([A-Za-z0-9]*)', 1), '') AS reverted_sha
  FROM commits WHERE starts_with(title, 'Revert "')
),
reverted AS (
  SELECT DISTINCT r.repo, r.reverted_sha
  FROM revert_commits r JOIN cutoffs c ON c.repo = r.repo AND c.branch = r.branch
  WHERE c.resolved AND CAST(r.author_local_ts AS DATE) > c.cutoff AND r.reverted_sha IS NOT NULL
),
merged AS (
  SELECT s.* FROM snapshot s JOIN cutoffs c ON c.repo = s.repo
  WHERE c.resolved AND s.merged_at IS NOT NULL AND CAST(timezone('UTC', s.merged_at) AS DATE) >= c.cutoff
),
reverted_prs AS (
  SELECT m.* FROM merged m
  WHERE EXISTS (SELECT 1 FROM reverted r WHERE r.repo = m.repo AND r.reverted_sha = m.merge_commit_sha)
),
surviving AS (
  SELECT m.* FROM merged m
  WHERE NOT EXISTS (SELECT 1 FROM reverted r WHERE r.repo = m.repo AND r.reverted_sha = m.merge_commit_sha)
)"""

_SEVERITY = """
CASE WHEN len(list_filter(labels, lambda x: contains(x, 'Severity'))) = 1
     THEN substr(list_filter(labels, lambda x: contains(x, 'Severity'))[1], 10) ELSE 'unmatched' END"""

SEVERITY_CTE = f"""
_cand AS (SELECT s.*, {_SEVERITY} AS _cand FROM snapshot s),
pr_severity AS (
  SELECT c.repo, c.number, coalesce(r.severity, 'unmatched') AS severity,
         CASE WHEN r.severity <> 'unmatched' THEN r.rank ELSE 99 END AS severity_rank,
         r.severity IS NULL AS severity_invalid
  FROM _cand c LEFT JOIN severity_ranks r ON r.severity = c._cand
)"""

SECTIONS_CTE = f"""
_kinds AS (
  SELECT section, kind, min(rank) AS rank, list(label) AS labels FROM category_rules GROUP BY section, kind
),
categorized AS (
  SELECT s.repo, s.number, k.section, k.kind, coalesce(k.rank, v.severity_rank) AS rank
  FROM surviving s JOIN _kinds k ON list_has_any(s.labels, k.labels)
  JOIN pr_severity v ON v.repo = s.repo AND v.number = s.number
),
wip_open AS (
  SELECT s.* FROM snapshot s
  WHERE s.state = 'open' AND list_contains(s.labels, 'wip') AND s.repo IN (SELECT repo FROM release_plans)
),
sec_wip AS (
  SELECT repo, number, {_strip("title")} AS title, '-' AS type, '-' AS notes,
         CAST(row_number() OVER (PARTITION BY repo ORDER BY CAST(number AS VARCHAR)) AS INT) AS position
  FROM wip_open
),
sec_features AS (
  SELECT c.repo, c.number, c.kind AS type, {_strip("s.title")} AS title, '-' AS notes,
         CAST(row_number() OVER (PARTITION BY c.repo ORDER BY c.rank, CAST(c.number AS VARCHAR)) AS INT) AS position
  FROM categorized c JOIN surviving s USING (repo, number) WHERE c.section = 'merged_features'
),
sec_fixes AS (
  SELECT s.repo, s.number, {_strip("s.title")} AS title, 'Bug Fix' AS type, v.severity, v.severity_rank,
         CAST(row_number() OVER (PARTITION BY s.repo ORDER BY v.severity_rank, CAST(s.number AS VARCHAR)) AS INT) AS position
  FROM surviving s JOIN pr_severity v USING (repo, number)
  WHERE list_has_any(s.labels, (SELECT list(label) FROM category_rules WHERE section = 'merged_fixes'))
),
sec_dontknow AS (
  SELECT repo, number, {_strip("title")} AS title,
         CAST(row_number() OVER (PARTITION BY repo ORDER BY CAST(number AS VARCHAR)) AS INT) AS position
  FROM surviving s
  WHERE NOT list_has_any(s.labels, (SELECT list(label) FROM category_rules))
),
_old AS (
  SELECT repo, number, {_strip("title")} AS title,
         CASE WHEN epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US} THEN 'Very old PR'
              WHEN epoch_us(created_at) < {AS_OF_US} - 365 * {DAY_US} THEN 'Old PR' END AS type,
         CASE WHEN epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US} THEN 'Add label age:2years_plus'
              WHEN epoch_us(created_at) < {AS_OF_US} - 365 * {DAY_US} THEN 'Add label age:1year_plus' END AS notes
  FROM wip_open
),
sec_old AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY repo ORDER BY notes, CAST(number AS VARCHAR)) AS INT) AS position
  FROM _old WHERE type IS NOT NULL
),
report AS (
  SELECT repo, 'wip_features' AS section, position, number, title, type, notes, NULL::VARCHAR AS severity FROM sec_wip
  UNION ALL SELECT repo, 'merged_features', position, number, title, type, notes, NULL FROM sec_features
  UNION ALL SELECT repo, 'merged_fixes', position, number, title, type, NULL, severity FROM sec_fixes
  UNION ALL SELECT repo, 'dontknow', position, number, title, NULL, NULL, NULL FROM sec_dontknow
  UNION ALL SELECT repo, 'old_prs', position, number, title, type, notes, NULL FROM sec_old
)"""


def _tick(text_col: str) -> str:
    # '- [' optional space 'x' optional space '] ' + text + ' ', any case, anywhere in the body.
    return (
        "regexp_matches(s.body, '(?i)- \\[ ?x ?\\] ' || regexp_escape(" + text_col + ") || ' ')"
    )


AUDIT_CTE = f"""
population AS (
  SELECT s.*, {_strip("s.title")} AS trimmed_title,
         CASE WHEN s.state = 'open' AND s.draft THEN 'Draft PR' WHEN s.state = 'open' THEN 'Open PR' ELSE 'MERGED' END AS pr_type
  FROM snapshot s JOIN cutoffs c ON c.repo = s.repo
  WHERE s.state = 'open'
     OR (c.resolved AND s.merged_at IS NOT NULL AND CAST(timezone('UTC', s.merged_at) AS DATE) >= c.cutoff)
),
evidence AS (
  SELECT s.repo, s.number, t.position, t.label, {_tick("t.checkbox_text")} AS ticked,
         list_contains(s.labels, t.label) AS labelled
  FROM population s CROSS JOIN type_rules t
),
counts AS (
  SELECT repo, number,
         CAST(count(*) FILTER (WHERE ticked) AS INT) AS n_ticked,
         CAST(count(*) FILTER (WHERE labelled) AS INT) AS n_labelled,
         CAST(count(*) FILTER (WHERE ticked AND labelled) AS INT) AS n_both,
         coalesce(list(label ORDER BY position) FILTER (WHERE ticked), []::VARCHAR[]) AS ticked
  FROM evidence GROUP BY repo, number
),
verdicts AS (
  SELECT *, CASE WHEN n_both = 1 THEN 'matched'
                 WHEN n_ticked > 1 OR n_labelled > 1 THEN 'too_many'
                 WHEN n_ticked = 1 AND n_labelled = 1 THEN 'conflict'
                 WHEN n_labelled = 1 THEN 'label_only'
                 WHEN n_ticked = 1 THEN 'add_label'
                 ELSE 'missing' END AS verdict
  FROM counts
),
pv AS (
  SELECT p.repo, p.number, p.trimmed_title AS title, p.pr_type, p.state, p.draft, p.labels, p.created_at,
         v.verdict, CASE WHEN v.verdict = 'add_label' THEN v.ticked[1] END AS ticked_label
  FROM population p JOIN verdicts v USING (repo, number)
),
wip_actions AS (
  SELECT repo, number, pr_type,
         CASE WHEN draft AND NOT list_contains(labels, 'wip') THEN 'add' ELSE 'remove' END AS action,
         'status:work-in-progress' AS label
  FROM pv WHERE state = 'open' AND (draft <> list_contains(labels, 'wip'))
),
labels_updated AS (
  SELECT repo, number, title, pr_type,
         CASE WHEN action = 'add' THEN 'WIP label added' ELSE 'WIP label removed' END AS result
  FROM wip_actions JOIN pv USING (repo, number, pr_type)
  UNION ALL
  SELECT repo, number, title, pr_type, 'label ''' || substr(ticked_label, 6) || ''' added' FROM pv WHERE verdict = 'add_label'
),
labels_mismatched AS (
  SELECT repo, number, title, pr_type,
         CASE WHEN verdict = 'label_only' THEN 'Label without description' ELSE 'Label/description mismatch' END AS result
  FROM pv WHERE verdict IN ('too_many', 'conflict', 'label_only')
),
labels_missing AS (
  SELECT repo, number, title, pr_type, 'No label or description' AS result FROM pv WHERE verdict = 'missing'
),
labels_old AS (
  SELECT repo, number, title,
         CASE WHEN epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US} THEN 'Very old PR' ELSE 'Old PR' END AS pr_type,
         CASE WHEN epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US} THEN 'Add label age:2years_plus'
              ELSE 'Add label age:1year_plus' END AS result
  FROM pv WHERE state = 'open' AND epoch_us(created_at) < {AS_OF_US} - 365 * {DAY_US}
),
age_actions AS (
  SELECT repo, number, 'add' AS action, 'age:2years_plus' AS label FROM labels_old WHERE pr_type = 'Very old PR'
  UNION ALL SELECT repo, number, 'remove', 'age:1year_plus' FROM labels_old WHERE pr_type = 'Very old PR'
  UNION ALL SELECT repo, number, 'add', 'age:1year_plus' FROM labels_old WHERE pr_type = 'Old PR'
),
type_actions AS (
  SELECT repo, number, 'add' AS action, ticked_label AS label FROM pv WHERE verdict = 'add_label'
),
label_actions AS (
  SELECT repo, number, action, label, min(reason) AS reason FROM (
    SELECT repo, number, action, label, 'wip' AS reason FROM wip_actions
    UNION ALL SELECT repo, number, action, label, 'age' FROM age_actions
    UNION ALL SELECT repo, number, action, label, 'type' FROM type_actions
  ) GROUP BY repo, number, action, label
)"""

BLOCKS = {
    "snapshot": SNAPSHOT_CTE,
    "commits": COMMITS_CTE,
    "cutoffs": CUTOFFS_CTE,
    "reverts": REVERTS_CTE,
    "severity": SEVERITY_CTE,
    "sections": SECTIONS_CTE,
    "audit": AUDIT_CTE,
}
_ORDER = ["snapshot", "commits", "cutoffs", "reverts", "severity", "sections", "audit"]
_NEEDS = {
    "snapshot": [],
    "commits": [],
    "cutoffs": ["commits"],
    "reverts": ["snapshot", "commits", "cutoffs"],
    "severity": ["snapshot"],
    "sections": ["reverts", "severity"],
    "audit": ["snapshot", "cutoffs"],
}


def with_blocks(blocks: list[str], select: str) -> str:
    """``WITH <blocks and what they need> <select>``."""
    need: set[str] = set()

    def add(b: str) -> None:
        if b not in need:
            need.add(b)
            for d in _NEEDS[b]:
                add(d)

    for b in blocks:
        add(b)
    ctes = ",".join(BLOCKS[b] for b in _ORDER if b in need)
    return f"WITH {ctes}\n{select}"


INGEST_PR_EXPORTS_SQL = with_blocks(["snapshot"], "SELECT * FROM snapshot")
PARSE_COMMIT_LOGS_SQL = with_blocks(["commits"], "SELECT * FROM commits")
RESOLVE_RELEASE_CUTOFFS_SQL = with_blocks(["cutoffs"], "SELECT repo, sha, cutoff, resolved FROM cutoffs")
DETECT_REVERTS_SQL = with_blocks(["reverts"], "SELECT * FROM reverted")
MERGED_SINCE_CUTOFF_SQL = with_blocks(["reverts"], "SELECT repo, number, merged_at, merge_commit_sha FROM merged")
REVERTED_PRS_SQL = with_blocks(["reverts"], "SELECT repo, number, merged_at, merge_commit_sha FROM reverted_prs")
SURVIVING_MERGED_PRS_SQL = with_blocks(
    ["reverts"],
    f"SELECT repo, number, {_strip('title')} AS title, merged_at, merge_commit_sha, labels FROM surviving",
)
PR_SEVERITY_SQL = with_blocks(["severity"], "SELECT * FROM pr_severity")
CATEGORIZE_MERGED_SQL = with_blocks(["sections"], "SELECT * FROM categorized")
WIP_FEATURES_SQL = with_blocks(["sections"], "SELECT * FROM sec_wip")
MERGED_FEATURES_SQL = with_blocks(["sections"], "SELECT * FROM sec_features")
MERGED_FIXES_SQL = with_blocks(["sections"], "SELECT * FROM sec_fixes")
DONTKNOW_SQL = with_blocks(["sections"], "SELECT * FROM sec_dontknow")
OLD_PRS_SQL = with_blocks(["sections"], "SELECT repo, number, title, type, notes, position FROM sec_old")
RELEASE_REPORT_SQL = with_blocks(["sections"], "SELECT * FROM report")
RELEASE_COUNTS_SQL = with_blocks(
    ["sections"],
    """SELECT p.repo, s.section, CAST(count(r.repo) AS BIGINT) AS n
FROM (SELECT DISTINCT repo FROM release_plans) p
CROSS JOIN (SELECT unnest(['wip_features', 'merged_features', 'merged_fixes', 'dontknow', 'old_prs']) AS section) s
LEFT JOIN report r ON r.repo = p.repo AND r.section = s.section
GROUP BY p.repo, s.section""",
)
AGE_BUCKETS_SQL = with_blocks(
    ["snapshot"],
    f"""SELECT repo, number, created_at,
  CASE WHEN epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US} THEN 'Very old PR' ELSE 'Old PR' END AS bucket,
  CASE WHEN epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US} THEN 'Add label age:2years_plus'
       ELSE 'Add label age:1year_plus' END AS note
FROM snapshot
WHERE state = 'open' AND repo IN (SELECT repo FROM release_plans)
  AND epoch_us(created_at) < {AS_OF_US} - 365 * {DAY_US}""",
)
AUDIT_POPULATION_SQL = with_blocks(
    ["audit"], "SELECT repo, number, trimmed_title AS title, pr_type FROM population"
)
TICKED_TYPES_SQL = with_blocks(["audit"], "SELECT repo, number, ticked FROM counts")
TYPE_EVIDENCE_SQL = with_blocks(["audit"], "SELECT repo, number, label, ticked, labelled FROM evidence")
EVIDENCE_COUNTS_SQL = with_blocks(["audit"], "SELECT repo, number, n_ticked, n_labelled, n_both FROM counts")
LABEL_VERDICTS_SQL = with_blocks(["audit"], "SELECT repo, number, verdict, ticked_label FROM pv")
LABELS_UPDATED_SQL = with_blocks(["audit"], "SELECT * FROM labels_updated")
LABELS_MISMATCHED_SQL = with_blocks(["audit"], "SELECT * FROM labels_mismatched")
LABELS_MISSING_SQL = with_blocks(["audit"], "SELECT * FROM labels_missing")
LABELS_OLD_SQL = with_blocks(["audit"], "SELECT * FROM labels_old")
WIP_ACTIONS_SQL = with_blocks(["audit"], "SELECT * FROM wip_actions")
AGE_ACTIONS_SQL = with_blocks(["audit"], "SELECT * FROM age_actions")
TYPE_ACTIONS_SQL = with_blocks(["audit"], "SELECT * FROM type_actions")
PLAN_LABEL_ACTIONS_SQL = with_blocks(["audit"], "SELECT * FROM label_actions")
LABEL_AUDIT_SQL = with_blocks(
    ["audit"],
    """SELECT repo, 'labels_updated' AS audit_table, number, title, pr_type, result FROM labels_updated
UNION ALL SELECT repo, 'labels_mismatched', number, title, pr_type, result FROM labels_mismatched
UNION ALL SELECT repo, 'labels_missing', number, title, pr_type, result FROM labels_missing
UNION ALL SELECT repo, 'labels_old', number, title, pr_type, result FROM labels_old""",
)
AUDIT_COUNTS_SQL = with_blocks(
    ["audit"],
    """SELECT p.repo,
  (SELECT count(*) FROM pv WHERE pv.repo = p.repo AND verdict = 'matched') AS matched,
  (SELECT count(*) FROM labels_updated x WHERE x.repo = p.repo) AS updated,
  (SELECT count(*) FROM labels_mismatched x WHERE x.repo = p.repo) AS mismatched,
  (SELECT count(*) FROM labels_missing x WHERE x.repo = p.repo) AS missing,
  (SELECT count(*) FROM labels_old x WHERE x.repo = p.repo) AS old
FROM (SELECT DISTINCT repo FROM release_plans) p""",
)
APPLY_LABEL_ACTIONS_SQL = with_blocks(
    ["audit"],
    """SELECT s.repo, s.number,
  list_sort(list_distinct(list_filter(list_concat(s.labels, coalesce(a.adds, [])), lambda x: NOT list_contains(coalesce(a.removes, []), x)))) AS labels
FROM snapshot s LEFT JOIN (
  SELECT repo, number, list(label) FILTER (WHERE action = 'add') AS adds,
         list(label) FILTER (WHERE action = 'remove') AS removes
  FROM label_actions GROUP BY repo, number
) a USING (repo, number)""",
)

AUDIT_AFTER_APPLY_SQL = with_blocks(
    ["audit"],
    f""", _applied AS (
  SELECT s.repo, s.number,
    list_sort(list_distinct(list_filter(list_concat(s.labels, coalesce(a.adds, [])),
      lambda x: NOT list_contains(coalesce(a.removes, []), x)))) AS new_labels
  FROM snapshot s LEFT JOIN (
    SELECT repo, number, list(label) FILTER (WHERE action = 'add') AS adds,
           list(label) FILTER (WHERE action = 'remove') AS removes
    FROM label_actions GROUP BY repo, number
  ) a USING (repo, number)
),
_ev2 AS (
  SELECT p.repo, p.number, {_tick("t.checkbox_text").replace("s.body", "p.body")} AS ticked,
         list_contains(n.new_labels, t.label) AS labelled
  FROM population p JOIN _applied n USING (repo, number) CROSS JOIN type_rules t
),
_c2 AS (
  SELECT repo, number,
         count(*) FILTER (WHERE ticked) AS n_ticked,
         count(*) FILTER (WHERE labelled) AS n_labelled,
         count(*) FILTER (WHERE ticked AND labelled) AS n_both
  FROM _ev2 GROUP BY repo, number
)
SELECT repo,
  CASE WHEN n_both = 1 THEN 'matched'
       WHEN n_ticked > 1 OR n_labelled > 1 THEN 'too_many'
       WHEN n_ticked = 1 AND n_labelled = 1 THEN 'conflict'
       WHEN n_labelled = 1 THEN 'label_only'
       WHEN n_ticked = 1 THEN 'add_label'
       ELSE 'missing' END AS verdict,
  count(*) AS n
FROM _c2 GROUP BY 1, 2""",
)

RELEASE_REPORT_SECTIONS_SQL = with_blocks(
    ["sections"],
    f""", _feature_labels AS (SELECT list(label) AS l FROM category_rules WHERE section = 'merged_features'),
_dk AS (
  SELECT repo, number, {_strip("title")} AS title,
         CAST(row_number() OVER (PARTITION BY repo ORDER BY CAST(number AS VARCHAR)) AS INT) AS position
  FROM surviving s WHERE NOT list_has_any(s.labels, (SELECT l FROM _feature_labels))
)
SELECT repo, 'wip_features' AS section, position, number, title, type, notes, NULL::VARCHAR AS severity FROM sec_wip
UNION ALL SELECT repo, 'merged_features', position, number, title, type, notes, NULL FROM sec_features
UNION ALL SELECT repo, 'dontknow', position, number, title, NULL, NULL, NULL FROM _dk""",
)
