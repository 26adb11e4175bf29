"""Reference SQL (DuckDB dialect) for the jobs about changes, their authors and missed reverts.

Built from the same blocks as :mod:`shipnotes.plans.reference_sql`; tests
compare each statement with its Spark job over the same tables.
"""

from __future__ import annotations

from shipnotes.plans.history_sql import _TAG_DATES, _WS_ALL
from shipnotes.plans.reference_sql import _SEVERITY, AS_OF_US, DAY_US, _strip, with_blocks

# For commits c(repo, sha, title): the merged PR behind each.
_COMMIT_PRS = f"""
_merged_prs AS (SELECT * FROM _d WHERE _rn = 1 AND merged_at IS NOT NULL),
_titles AS (
  SELECT DISTINCT repo, sha, title,
    TRY_CAST(CASE WHEN regexp_matches(title, '^Merge pull request #[0-9]+ from ')
      THEN regexp_extract(title, '^Merge pull request #([0-9]+) from ', 1)
      ELSE regexp_extract({_strip("title")}, '\\(#([0-9]+)\\)$', 1) END AS BIGINT) AS named
  FROM commits
),
_commit_pr AS (
  SELECT t.repo, t.sha, coalesce(s.number, n.number) AS number,
    CASE WHEN s.number IS NOT NULL THEN 'sha' WHEN n.number IS NOT NULL THEN 'title' ELSE 'none' END AS link
  FROM _titles t
  LEFT JOIN (SELECT repo, merge_commit_sha, min(number) AS number FROM _merged_prs GROUP BY ALL) s
    ON s.repo = t.repo AND s.merge_commit_sha = t.sha
  LEFT JOIN _merged_prs n ON n.repo = t.repo AND n.number = t.named
)"""

# The commits that reverts name, also by a short SHA.
_UNDONE = """
_named AS (
  SELECT DISTINCT repo, sha AS revert_sha,
    unnest(regexp_extract_all(message, 'This reverts commit ([A-Za-z0-9]{7,})', 1)) AS name
  FROM commits WHERE starts_with(lower(title), 'revert')
),
_shas AS (SELECT DISTINCT repo, sha FROM commits),
_undone AS (
  SELECT n.repo, n.revert_sha, s.sha FROM _named n JOIN _shas s ON s.repo = n.repo AND s.sha = n.name
  UNION
  SELECT n.repo, n.revert_sha, min(s.sha) FROM _named n JOIN _shas s ON s.repo = n.repo AND starts_with(s.sha, n.name)
  WHERE NOT EXISTS (SELECT 1 FROM _shas e WHERE e.repo = n.repo AND e.sha = n.name)
  GROUP BY n.repo, n.revert_sha, n.name HAVING count(*) = 1
)"""

RELEASE_CHANGELOG_SQL = with_blocks(
    ["reverts"],
    f""", {_COMMIT_PRS}
SELECT c.repo, c.sha, c.title, c.author_ts, p.number, p.link,
  EXISTS (SELECT 1 FROM reverted r WHERE r.repo = c.repo AND r.reverted_sha = c.sha) AS reverted
FROM commits c JOIN cutoffs k ON k.repo = c.repo AND k.branch = c.branch JOIN _commit_pr p ON p.repo = c.repo AND p.sha = c.sha
WHERE k.resolved AND CAST(c.author_ts AS DATE) >= k.cutoff AND c.sha <> k.sha""",
)

MISSED_REVERTS_SQL = with_blocks(
    ["reverts"],
    f""", {_COMMIT_PRS}, {_UNDONE}
SELECT DISTINCT s.repo, s.number, u.sha AS undone_sha, u.revert_sha, {_strip("s.title")} AS title
FROM _undone u JOIN _commit_pr p ON p.repo = u.repo AND p.sha = u.sha
JOIN surviving s ON s.repo = p.repo AND s.number = p.number""",
)

NEWSLETTER_DIGEST_SQL = with_blocks(
    ["reverts"],
    f""", {_TAG_DATES},
_events AS (
  SELECT repo, timezone('UTC', created_at) AS t, 'opened' AS e FROM snapshot
  UNION ALL SELECT repo, timezone('UTC', merged_at), 'merged' FROM snapshot
  UNION ALL SELECT repo, timezone('UTC', merged_at), 'features' FROM snapshot
    WHERE list_has_any(labels, (SELECT list(label) FROM category_rules WHERE section = 'merged_features'))
  UNION ALL SELECT repo, timezone('UTC', merged_at), 'fixes' FROM snapshot
    WHERE list_has_any(labels, (SELECT list(label) FROM category_rules WHERE section = 'merged_fixes'))
  UNION ALL SELECT r.repo, r.author_ts, 'reverts' FROM revert_commits r JOIN release_plans USING (repo, branch)
  UNION ALL SELECT repo, author_ts, 'releases' FROM tag_dates WHERE regexp_full_match(name, 'v?[0-9]+\\.[0-9]+\\.[0-9]+')
),
_monthly AS (
  SELECT repo, CAST(date_trunc('month', t) AS DATE) AS month, e FROM _events
  WHERE t IS NOT NULL AND repo IN (SELECT repo FROM release_plans)
),
_months AS (
  SELECT repo, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM _monthly GROUP BY repo
)
SELECT m.repo, m.month, {", ".join(f"count(*) FILTER (WHERE e = '{c}') AS {c}" for c in ("opened", "merged", "features", "fixes", "reverts", "releases"))}
FROM _months m LEFT JOIN _monthly USING (repo, month) GROUP BY m.repo, m.month""",
)

RELEASE_CONTRIBUTORS_SQL = with_blocks(
    ["reverts"],
    """, _by AS (
  SELECT s.repo, s.number, s.merged_at, d.author_login
  FROM snapshot s JOIN _d d ON d._rn = 1 AND d.repo = s.repo AND d.number = s.number
)
SELECT b.repo, b.author_login, count(*) AS n_prs,
  NOT EXISTS (SELECT 1 FROM _by e JOIN cutoffs c ON c.repo = e.repo
    WHERE e.repo = b.repo AND e.author_login = b.author_login
      AND CAST(timezone('UTC', e.merged_at) AS DATE) < c.cutoff) AS first_time
FROM _by b JOIN surviving s ON s.repo = b.repo AND s.number = b.number
WHERE b.author_login IS NOT NULL GROUP BY b.repo, b.author_login""",
)

UNCATEGORISED_PR_HINTS_SQL = with_blocks(
    ["sections", "audit"],
    f""", _vocab AS (
  SELECT DISTINCT label AS w FROM type_rules
  UNION SELECT label FROM category_rules
  UNION SELECT unnest(['wip', 'status:work-in-progress', 'age:1year_plus', 'age:2years_plus'])
  UNION SELECT 'Severity:' || severity FROM severity_ranks
),
_canon AS (SELECT lower(regexp_replace(w, '{_WS_ALL}', '', 'g')) AS f, min(w) AS canonical FROM _vocab GROUP BY 1),
_labels AS (SELECT repo, number, unnest(labels) AS label FROM surviving),
_hints AS (
  SELECT repo, number, canonical AS label, true AS from_label, false AS from_checkbox
  FROM _labels JOIN _canon ON f = lower(regexp_replace(label, '{_WS_ALL}', '', 'g'))
  WHERE label NOT IN (SELECT w FROM _vocab)
  UNION ALL SELECT repo, number, label, false, true FROM evidence WHERE ticked
)
SELECT h.repo, h.number, h.label, c.section, c.kind, bool_or(from_label) AS from_label, bool_or(from_checkbox) AS from_checkbox
FROM _hints h JOIN sec_dontknow USING (repo, number) JOIN category_rules c ON c.label = h.label
GROUP BY h.repo, h.number, h.label, c.section, c.kind""",
)

_PERIODS = """
_f AS (
  SELECT repo, number, fetched_at, {
      'title': title, 'state': state, 'draft': coalesce(draft, false), 'created_at': created_at, 'merged_at': merged_at,
      'merge_commit_sha': merge_commit_sha, 'base_ref': base_ref,
      'labels': coalesce(list_sort(list_distinct(list_filter(list_transform(labels, lambda x: x.name), lambda x: x IS NOT NULL))),
                         []::VARCHAR[])} AS c,
    row_number() OVER (PARTITION BY repo, number, fetched_at ORDER BY pr_id DESC) AS _rn
  FROM pr_details
),
_s AS (
  SELECT *, row_number() OVER w AS i, lag(c) OVER w AS before FROM _f WHERE _rn = 1
  WINDOW w AS (PARTITION BY repo, number ORDER BY fetched_at)
),
periods AS (
  SELECT repo, number, fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY repo, number ORDER BY fetched_at) AS valid_to,
    c.title, c.state, c.draft, c.created_at, c.merged_at, c.merge_commit_sha, c.base_ref, c.labels
  FROM _s WHERE i = 1 OR c IS DISTINCT FROM before
)"""

PR_STATE_HISTORY_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

# The sections of :data:`reference_sql.SECTIONS_CTE`, for rows that also have a time t.
RELEASE_REPORT_AS_OF_SQL = with_blocks(
    ["reverts"],
    f""", {_TAG_DATES}, {_PERIODS},
_times AS (SELECT unnest(generate_series(TIMESTAMP '2016-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS t),
_since AS (
  SELECT p.repo, p.branch, t, (
    SELECT CAST(max(author_ts) AS DATE) FROM tag_dates g
    WHERE g.repo = p.repo AND g.author_ts <= t AND regexp_full_match(name, 'v?[0-9]+\\.[0-9]+\\.[0-9]+')
  ) AS since
  FROM release_plans p, _times
),
_then AS (
  SELECT s.t, s.since, p.*, {_strip("title")} AS shown_title, CAST(number AS VARCHAR) AS n
  FROM _since s JOIN periods p ON p.repo = s.repo
   AND timezone('UTC', valid_from) <= t AND (valid_to IS NULL OR timezone('UTC', valid_to) > t)
),
_undone AS (
  SELECT DISTINCT s.t, r.repo, r.reverted_sha FROM revert_commits r JOIN _since s USING (repo, branch)
  WHERE r.author_ts <= t AND CAST(r.author_local_ts AS DATE) > since
),
_stay AS (
  SELECT * FROM _then h WHERE CAST(timezone('UTC', merged_at) AS DATE) >= since
    AND NOT EXISTS (SELECT 1 FROM _undone u WHERE u.t = h.t AND u.repo = h.repo AND u.reverted_sha = h.merge_commit_sha)
),
_wip AS (
  SELECT *, CASE WHEN timezone('UTC', created_at) < t - INTERVAL 730 DAY THEN 'Very old PR'
    WHEN timezone('UTC', created_at) < t - INTERVAL 365 DAY THEN 'Old PR' END AS age
  FROM _then WHERE state = 'open' AND list_contains(labels, 'wip')
),
_kinds AS (SELECT section, kind, min(rank) AS rank, list(label) AS labels FROM category_rules GROUP BY section, kind),
_ranked AS (SELECT *, {_SEVERITY} AS candidate FROM _stay),
_rows AS (
  SELECT t, repo, 'wip_features' AS section, number, shown_title, '-' AS type, '-' AS notes, NULL AS severity, 0 AS first, n FROM _wip
  UNION ALL
  SELECT t, repo, 'old_prs', number, shown_title, age, CASE age WHEN 'Old PR' THEN 'Add label age:1year_plus' ELSE 'Add label age:2years_plus' END,
    NULL, CASE age WHEN 'Old PR' THEN 1 ELSE 2 END, n FROM _wip WHERE age IS NOT NULL
  UNION ALL
  SELECT t, repo, 'merged_features', number, shown_title, kind, '-', NULL, k.rank, n
  FROM _stay s JOIN _kinds k ON k.section = 'merged_features' AND list_has_any(s.labels, k.labels)
  UNION ALL
  SELECT t, repo, 'merged_fixes', number, shown_title, 'Bug Fix', NULL, coalesce(r.severity, 'unmatched'),
    CASE WHEN r.severity <> 'unmatched' THEN r.rank ELSE 99 END, n
  FROM _ranked s LEFT JOIN severity_ranks r ON r.severity = candidate
  WHERE list_has_any(labels, (SELECT list(label) FROM category_rules WHERE section = 'merged_fixes'))
  UNION ALL
  SELECT t, repo, 'dontknow', number, shown_title, NULL, NULL, NULL, 0, n
  FROM _stay WHERE NOT list_has_any(labels, (SELECT list(label) FROM category_rules))
)
SELECT timezone('UTC', t) AS as_of, repo, section,
  CAST(row_number() OVER (PARTITION BY t, repo, section ORDER BY first, n) AS INT) AS position,
  number, shown_title AS title, type, notes, severity
FROM _rows""",
)


_WORDS = "list_sort(list_distinct(regexp_extract_all(lower({}), '[\\p{{L}}\\p{{Nd}}]+')))".format

REVERTS_BY_TITLE_SQL = with_blocks(
    ["reverts"],
    f""", _quotes AS (
  SELECT DISTINCT repo, sha, author_ts, reverted_sha, substr(title, 9) AS rest FROM revert_commits WHERE author_ts IS NOT NULL
),
_asked AS (
  SELECT *, {_WORDS("CASE WHEN contains(rest, chr(34)) THEN regexp_extract(rest, '(?s)^(.*)\x22', 1) ELSE rest END")} AS q
  FROM _quotes WHERE NOT starts_with(rest, 'Revert "')
),
_titled AS (SELECT repo, number, merged_at, merge_commit_sha, {_WORDS("title")} AS w FROM _d WHERE _rn = 1 AND merged_at IS NOT NULL),
_scored AS (
  SELECT a.repo, a.sha, a.reverted_sha, t.*, len(list_intersect(q, w)) / len(list_distinct(list_concat(q, w))) AS score
  FROM _asked a JOIN _titled t ON t.repo = a.repo AND timezone('UTC', t.merged_at) < a.author_ts
  WHERE len(q) > 0 AND len(w) > 0
)
SELECT repo, sha AS revert_sha, number, score, coalesce(reverted_sha = merge_commit_sha, false) AS same_commit
FROM _scored WHERE score >= 0.6
QUALIFY row_number() OVER (PARTITION BY repo, sha ORDER BY score DESC, merged_at DESC, number DESC) = 1""",
)

TIME_TO_MERGE_SQL = with_blocks(
    ["snapshot"],
    f""", _ages AS (
  SELECT repo, coalesce(epoch_us(merged_at) < {AS_OF_US}, false) AS done,
    greatest(0, (CASE WHEN done THEN epoch_us(merged_at) ELSE {AS_OF_US} END - epoch_us(created_at)) // {DAY_US}) AS age
  FROM snapshot WHERE epoch_us(created_at) < {AS_OF_US} AND repo IN (SELECT repo FROM release_plans)
),
_steps AS (
  SELECT e.repo, e.age, (SELECT count(*) FROM _ages a WHERE a.repo = e.repo AND a.age >= e.age) AS at_risk, count(*) AS merged
  FROM _ages e WHERE done GROUP BY e.repo, e.age
)
SELECT repo, CAST(age AS INT) AS age_days, at_risk, merged,
  1 - product(1 - merged / at_risk) OVER (PARTITION BY repo ORDER BY age) AS share_merged
FROM _steps""",
)

# Exact numbers; the job's authors are approximate.
CONTRIBUTORS_OF_PERIOD_EXACT_SQL = with_blocks(
    ["commits"],
    """, _by AS (
  SELECT DISTINCT repo, sha, headers['author'] AS author, CAST(date_trunc('month', author_ts) AS DATE) AS m
  FROM commits WHERE author_ts IS NOT NULL AND headers['author'] IS NOT NULL
),
_months AS (SELECT repo, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM _by GROUP BY repo)
SELECT k.repo, month, count(DISTINCT author) AS n_authors, count(DISTINCT sha) AS n_commits
FROM _months k LEFT JOIN _by b ON b.repo = k.repo AND m <= month AND m > month - INTERVAL 12 MONTH
GROUP BY k.repo, month""",
)

# The merged PRs that each commit carried, by exported links and by the change log's rules.
_CARRIED = f"""{_COMMIT_PRS},
carried AS (
  SELECT c.repo, c.sha, l.number FROM commits c JOIN commit_prs l USING (repo, sha) JOIN _merged_prs m USING (repo, number)
  UNION SELECT repo, sha, number FROM _commit_pr WHERE number IS NOT NULL
)"""

TRACE_REVERTS_SQL = with_blocks(
    ["reverts"],
    f""", {_CARRIED}, {_UNDONE}
SELECT DISTINCT u.repo, u.revert_sha, u.sha AS undone_sha, c.number,
  EXISTS (SELECT 1 FROM surviving s WHERE s.repo = c.repo AND s.number = c.number) AS listed
FROM _undone u JOIN carried c ON c.repo = u.repo AND c.sha = u.sha""",
)

FIXES_BY_BRANCH_SQL = with_blocks(
    ["reverts"],
    f""", {_CARRIED},
_fixes AS (
  SELECT s.repo, s.number, b.branch FROM snapshot s JOIN (
    SELECT repo, branch FROM (SELECT repo, branch, count(*) OVER (PARTITION BY repo) AS n FROM (SELECT DISTINCT repo, branch FROM commits)) WHERE n > 1
  ) b ON b.repo = s.repo
  WHERE merged_at IS NOT NULL AND list_has_any(labels, (SELECT list(label) FROM category_rules WHERE section = 'merged_fixes'))
),
_landed AS (
  SELECT DISTINCT l.repo, l.branch, k.number, EXISTS (
    SELECT 1 FROM revert_commits r WHERE r.repo = l.repo AND r.branch = l.branch AND r.reverted_sha = l.sha) AS undone
  FROM commits l JOIN carried k ON k.repo = l.repo AND k.sha = l.sha
)
SELECT f.repo, f.number, f.branch,
  CASE WHEN count(l.number) = 0 THEN 'missing' WHEN bool_and(l.undone) THEN 'reverted' ELSE 'held' END AS status
FROM _fixes f LEFT JOIN _landed l ON l.repo = f.repo AND l.branch = f.branch AND l.number = f.number
GROUP BY f.repo, f.number, f.branch""",
)

STREAM_AGE_ACTIONS_SQL = f"""WITH {_PERIODS},
_due AS (
  SELECT repo, number, days, min(greatest(valid_from, created_at + to_hours(24 * days))) AS due_at
  FROM periods, (SELECT unnest([365, 730]) AS days)
  WHERE state = 'open' AND repo IN (SELECT repo FROM release_plans)
    AND greatest(valid_from, created_at + to_hours(24 * days)) < coalesce(valid_to, 'infinity')
    AND greatest(valid_from, created_at + to_hours(24 * days)) < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY ALL
)
SELECT repo, number, 'add' AS action, 'age:2years_plus' AS label, due_at FROM _due WHERE days = 730
UNION ALL SELECT repo, number, 'remove', 'age:1year_plus', due_at FROM _due WHERE days = 730
UNION ALL SELECT repo, number, 'add', 'age:1year_plus', due_at FROM _due d WHERE days = 365
  AND NOT EXISTS (SELECT 1 FROM _due e WHERE e.days = 730 AND e.repo = d.repo AND e.number = d.number AND e.due_at <= d.due_at)"""
