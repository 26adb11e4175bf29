"""Reference SQL (DuckDB dialect) for the revert-history, backfill and export-quality jobs.

Built from the same blocks as :mod:`shipnotes.plans.reference_sql`; tests
compare each statement with its Spark job over the same tables.
"""

from __future__ import annotations

from shipnotes.plans.reference_sql import AS_OF_US, DAY_US, _strip, with_blocks

_WS_ALL = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

REVERT_COMMITS_SQL = with_blocks(
    ["reverts"],
    "SELECT repo, branch, sha, author_local_ts, author_ts, reverted_sha FROM revert_commits",
)

_TAG_DATES = """
_shas AS (SELECT repo, sha, min(author_ts) AS author_ts FROM commits GROUP BY repo, sha),
tag_dates AS (
  SELECT t.repo, t.name, t.sha, s.author_ts, s.sha IS NOT NULL AS in_log
  FROM (SELECT DISTINCT repo, name, sha FROM repo_tags) t LEFT JOIN _shas s ON s.repo = t.repo AND s.sha = t.sha
)"""

RELEASE_TAG_DATES_SQL = with_blocks(["commits"], "," + _TAG_DATES + "\nSELECT * FROM tag_dates")

_BACKFILL = f"""
_rel AS (
  SELECT *, lag(author_ts) OVER (PARTITION BY repo ORDER BY author_ts, name) AS prev_ts
  FROM tag_dates WHERE regexp_matches(name, '^v?[0-9]+\\.[0-9]+\\.[0-9]+$') AND author_ts IS NOT NULL
),
windows AS (
  SELECT r.repo, p.branch, r.name AS release, CAST(r.prev_ts AS DATE) AS wstart, CAST(r.author_ts AS DATE) AS wend
  FROM _rel r JOIN release_plans p ON p.repo = r.repo WHERE r.prev_ts IS NOT NULL
),
bf_merged AS (
  SELECT s.*, w.release FROM snapshot s JOIN windows w ON w.repo = s.repo
  WHERE s.merged_at IS NOT NULL AND CAST(timezone('UTC', s.merged_at) AS DATE) >= w.wstart
    AND CAST(timezone('UTC', s.merged_at) AS DATE) < w.wend
),
bf_reverted AS (
  SELECT DISTINCT w.repo, w.release, r.reverted_sha
  FROM revert_commits r JOIN windows w ON w.repo = r.repo AND w.branch = r.branch
  WHERE CAST(r.author_local_ts AS DATE) > w.wstart AND CAST(r.author_local_ts AS DATE) <= w.wend
    AND r.reverted_sha IS NOT NULL
),
bf_surv AS (
  SELECT m.* FROM bf_merged m WHERE NOT EXISTS (
    SELECT 1 FROM bf_reverted r WHERE r.repo = m.repo AND r.release = m.release AND r.reverted_sha = m.merge_commit_sha)
),
_bk AS (SELECT section, kind, min(rank) AS rank, list(label) AS labels FROM category_rules GROUP BY section, kind)
SELECT repo, release, 'merged_features' AS section,
       CAST(row_number() OVER (PARTITION BY repo, release ORDER BY k.rank, CAST(number AS VARCHAR)) AS INT) AS position,
       number, {_strip("title")} AS title, k.kind AS type, NULL::VARCHAR AS severity
FROM bf_surv s JOIN _bk k ON k.section = 'merged_features' AND list_has_any(s.labels, k.labels)
UNION ALL
SELECT s.repo, release, 'merged_fixes',
       CAST(row_number() OVER (PARTITION BY s.repo, release ORDER BY v.severity_rank, CAST(s.number AS VARCHAR)) AS INT),
       s.number, {_strip("s.title")}, 'Bug Fix', v.severity
FROM bf_surv s JOIN pr_severity v ON v.repo = s.repo AND v.number = s.number
WHERE list_has_any(s.labels, (SELECT list(label) FROM category_rules WHERE section = 'merged_fixes'))
UNION ALL
SELECT repo, release, 'dontknow',
       CAST(row_number() OVER (PARTITION BY repo, release ORDER BY CAST(number AS VARCHAR)) AS INT),
       number, {_strip("title")}, NULL, NULL
FROM bf_surv s WHERE NOT list_has_any(s.labels, (SELECT list(label) FROM category_rules))"""

RELEASE_REPORT_BACKFILL_SQL = with_blocks(["reverts", "severity"], "," + _TAG_DATES + "," + _BACKFILL)

REVERTED_PR_DETAILS_SQL = with_blocks(
    ["reverts"],
    f"""SELECT DISTINCT p.repo, p.number, p.merge_commit_sha, r.sha AS revert_sha, r.title AS revert_title,
  r.author_ts AS revert_author_ts,
  CAST((epoch_us(r.author_ts) - epoch_us(p.merged_at)) AS DOUBLE) / {DAY_US} AS days_to_revert
FROM reverted_prs p
JOIN revert_commits r ON r.repo = p.repo AND r.reverted_sha = p.merge_commit_sha
JOIN cutoffs c ON c.repo = r.repo AND c.branch = r.branch
WHERE c.resolved AND CAST(r.author_local_ts AS DATE) > c.cutoff""",
)

REVERT_RATE_BY_REPO_SQL = with_blocks(
    ["reverts"],
    """SELECT c.repo,
  (SELECT count(*) FROM merged m WHERE m.repo = c.repo) AS merged,
  (SELECT count(*) FROM reverted_prs m WHERE m.repo = c.repo) AS reverted,
  CASE WHEN (SELECT count(*) FROM merged m WHERE m.repo = c.repo) > 0
       THEN (SELECT count(*) FROM reverted_prs m WHERE m.repo = c.repo)::DOUBLE
            / (SELECT count(*) FROM merged m WHERE m.repo = c.repo) END AS rate
FROM cutoffs c WHERE c.resolved""",
)

SEVERITY_MIX_BY_REPO_SQL = with_blocks(
    ["sections"],
    """SELECT f.repo, f.severity, min(f.severity_rank) AS severity_rank, count(*) AS n,
  count(*) FILTER (WHERE v.severity_invalid) AS invalid
FROM sec_fixes f JOIN pr_severity v USING (repo, number)
GROUP BY f.repo, f.severity""",
)

LABEL_VOCABULARY_DRIFT_SQL = with_blocks(
    ["snapshot"],
    f""", _vocab AS (
  SELECT DISTINCT label AS w FROM type_rules
  UNION SELECT label FROM category_rules
  UNION SELECT unnest(['wip', 'status:work-in-progress', 'age:1year_plus', 'age:2years_plus'])
  UNION SELECT 'Severity:' || severity FROM severity_ranks
),
_canon AS (
  SELECT lower(regexp_replace(w, '{_WS_ALL}', '', 'g')) AS f, min(w) AS canonical FROM _vocab GROUP BY 1
),
_labels AS (SELECT repo, number, unnest(labels) AS label FROM snapshot)
SELECT l.repo, l.label, c.canonical, count(*) AS n_prs
FROM _labels l JOIN _canon c ON c.f = lower(regexp_replace(l.label, '{_WS_ALL}', '', 'g'))
WHERE l.label NOT IN (SELECT w FROM _vocab)
GROUP BY l.repo, l.label, c.canonical""",
)

COMMIT_LOG_ANOMALIES_SQL = with_blocks(
    ["commits"],
    """, _rv AS (
  SELECT *, coalesce(starts_with(title, 'Revert "'), false) AS is_rev,
         nullif(regexp_extract(message, '(?m)^.*This reverts commit ([A-Za-z0-9]*)', 1), '') AS target
  FROM commits
)
SELECT repo, branch, sha, 'no_message' AS kind FROM _rv WHERE title IS NULL
UNION ALL SELECT repo, branch, sha, 'bad_date' FROM _rv WHERE author_ts IS NULL
UNION ALL SELECT repo, branch, sha, 'revert_without_target' FROM _rv WHERE is_rev AND target IS NULL
UNION ALL SELECT repo, branch, sha, 'short_target' FROM _rv WHERE is_rev AND length(target) < 40
UNION ALL SELECT repo, branch, sha, 'unmarked_revert' FROM _rv WHERE starts_with(lower(title), 'revert') AND NOT is_rev""",
)

UNMATCHED_MERGE_COMMITS_SQL = with_blocks(
    ["reverts"],
    """SELECT m.repo, m.number, m.merge_commit_sha, m.base_ref,
  CASE WHEN m.merge_commit_sha IS NULL THEN 'no_sha' ELSE 'not_in_log' END AS reason
FROM merged m
WHERE m.merge_commit_sha IS NULL
   OR NOT EXISTS (SELECT 1 FROM commits c WHERE c.repo = m.repo AND c.sha = m.merge_commit_sha)""",
)

_OLD = f"epoch_us(created_at) < {AS_OF_US} - 365 * {DAY_US}"
_VERY_OLD = f"epoch_us(created_at) < {AS_OF_US} - 730 * {DAY_US}"

OPEN_PR_AGING_REPORT_SQL = with_blocks(
    ["snapshot"],
    f"""SELECT p.repo,
  count(s.number) AS n_open,
  count(s.number) FILTER (WHERE s.draft) AS n_draft,
  count(s.number) FILTER (WHERE list_contains(s.labels, 'wip')) AS n_wip,
  count(s.number) FILTER (WHERE {_OLD} AND NOT ({_VERY_OLD})) AS n_old,
  count(s.number) FILTER (WHERE {_VERY_OLD}) AS n_very_old,
  min(s.created_at) AS oldest_created_at
FROM (SELECT DISTINCT repo FROM release_plans) p
LEFT JOIN snapshot s ON s.repo = p.repo AND s.state = 'open'
GROUP BY p.repo""",
)

LABEL_CHANGE_LOG_SQL = """WITH _f AS (
  SELECT repo, number, fetched_at,
         coalesce(list_sort(list_distinct(list_filter(list_transform(labels, lambda x: x.name), lambda x: x IS NOT NULL))),
                  []::VARCHAR[]) AS labels,
         row_number() OVER (PARTITION BY repo, number, fetched_at ORDER BY pr_id DESC) AS _rn
  FROM pr_details
),
_s AS (
  SELECT repo, number, fetched_at, labels,
         coalesce(lag(labels) OVER (PARTITION BY repo, number ORDER BY fetched_at), []::VARCHAR[]) AS prev
  FROM _f WHERE _rn = 1
),
_added AS (SELECT repo, number, fetched_at, unnest(labels) AS label, prev FROM _s),
_removed AS (SELECT repo, number, fetched_at, unnest(prev) AS label, labels FROM _s)
SELECT repo, number, fetched_at, label, 'add' AS change FROM _added WHERE NOT list_contains(prev, label)
UNION ALL
SELECT repo, number, fetched_at, label, 'remove' FROM _removed WHERE NOT list_contains(labels, label)"""

PR_EXPORT_QUALITY_SQL = """WITH _repos AS (SELECT repo FROM pr_details UNION SELECT repo FROM pr_issues),
_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, number ORDER BY fetched_at DESC, pr_id DESC) AS _rn FROM pr_details
  ) WHERE _rn = 1
),
_dn AS (SELECT DISTINCT repo, number FROM pr_details),
_in AS (SELECT DISTINCT repo, number FROM pr_issues)
SELECT r.repo,
  (SELECT count(*) FROM pr_details d WHERE d.repo = r.repo) AS detail_rows,
  (SELECT count(*) FROM pr_details d WHERE d.repo = r.repo)
    - (SELECT count(*) FROM (SELECT DISTINCT pr_id, fetched_at FROM pr_details d WHERE d.repo = r.repo)) AS detail_repeats,
  (SELECT count(*) FROM _dn WHERE _dn.repo = r.repo) AS prs,
  (SELECT count(*) FROM _dn WHERE _dn.repo = r.repo
     AND NOT EXISTS (SELECT 1 FROM _in WHERE _in.repo = _dn.repo AND _in.number = _dn.number)) AS prs_without_issue,
  (SELECT count(*) FROM _in WHERE _in.repo = r.repo
     AND NOT EXISTS (SELECT 1 FROM _dn WHERE _in.repo = _dn.repo AND _in.number = _dn.number)) AS orphan_issues,
  (SELECT count(*) FROM _latest l WHERE l.repo = r.repo AND l.draft IS NULL) AS null_draft,
  (SELECT count(*) FROM _latest l WHERE l.repo = r.repo AND l.labels IS NULL) AS null_labels,
  (SELECT count(*) FROM _latest l WHERE l.repo = r.repo AND (l.state IS NULL OR l.state NOT IN ('open', 'closed'))) AS bad_state
FROM _repos r"""

AGE_LABEL_MISMATCH_SQL = with_blocks(
    ["snapshot"],
    f""", _b AS (
  SELECT repo, number,
         CASE WHEN {_VERY_OLD} THEN 'Very old PR' WHEN {_OLD} THEN 'Old PR' END AS bucket,
         list_contains(labels, 'age:1year_plus') AS has_1y, list_contains(labels, 'age:2years_plus') AS has_2y
  FROM snapshot WHERE state = 'open' AND repo IN (SELECT repo FROM release_plans)
)
SELECT * FROM _b
WHERE has_1y <> coalesce(bucket = 'Old PR', false) OR has_2y <> coalesce(bucket = 'Very old PR', false)""",
)

OFF_BRANCH_MERGES_SQL = with_blocks(
    ["reverts"],
    """SELECT s.repo, s.number, s.base_ref, p.branch AS plan_branch
FROM surviving s JOIN release_plans p ON p.repo = s.repo WHERE s.base_ref <> p.branch""",
)

