"""Revert history, backfill and export-quality jobs against reference SQL, brute force and bounds."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from shipnotes.operators.reverts import revert_chains
from shipnotes.plans import history as H
from shipnotes.plans import history_sql as HS

EXACT = [n[:-4].lower() for n in dir(HS) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    assert_same(getattr(H, name)(spark, root), duck(root), getattr(HS, name.upper() + "_SQL"), name)


def brute_force_undone(edges):
    """Fixed point of undone(t) = some revert r of t with undone(r) false; None where unsettled."""
    targets = {t for _, t in edges}
    status = {}
    reverts_of = {}
    for r, t in edges:
        reverts_of.setdefault(t, set()).add(r)
    changed = True
    while changed:
        changed = False
        for t in targets:
            if t in status:
                continue
            states = [status.get(r, False if r not in targets else None) for r in reverts_of[t]]
            if any(s is False for s in states):
                status[t], changed = True, True
            elif all(s is True for s in states):
                status[t], changed = False, True
    return {t: status.get(t) for t in targets}


def test_revert_chains_match_brute_force(spark):
    # Made-up revert graph: a chain, a revert of a revert, two reverts of one commit and a cycle.
    edges = [("r1", "a"), ("r2", "r1"), ("r3", "r2"), ("r4", "b"), ("r5", "r4"), ("r6", "b"), ("c1", "c2"), ("c2", "c1"), ("r7", "c1"), ("d1", "d2"), ("d2", "d1")]
    df = spark.createDataFrame([("org/app", r, t) for r, t in edges], "repo string, sha string, reverted_sha string")
    got = {r.sha: (r.n_reverts, r.undone) for r in revert_chains(df).collect()}
    want = brute_force_undone(edges)
    assert {k: v[1] for k, v in got.items()} == want
    assert got["b"][0] == 2
    assert want["a"] is True and want["r1"] is False and want["b"] is True
    assert want["c1"] is True and want["c2"] is False
    assert want["d1"] is None and want["d2"] is None


def test_revert_chains_on_sample(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duck(root)
    from shipnotes.plans.reference_sql import with_blocks

    sql = with_blocks(
        ["reverts"],
        "SELECT r.sha, r.reverted_sha FROM revert_commits r JOIN release_plans p USING (repo, branch) "
        "WHERE r.reverted_sha IS NOT NULL AND r.repo = ?",
    )
    got = H.revert_chains(spark, root).collect()
    for repo in {r.repo for r in got}:
        edges = sorted(set(con.execute(sql, [repo]).fetchall()))
        want = brute_force_undone(edges)
        mine = {r.sha: r.undone for r in got if r.repo == repo}
        assert mine == want, repo


def _exact_quantile_bounds(values, q):
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    s = sorted(values)
    return s[lo - 1], s[hi - 1]


def test_approx_age_quantiles_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duck(root)
    from shipnotes.plans.reference_sql import SNAPSHOT_CTE

    as_of = datetime(2027, 1, 1, tzinfo=timezone.utc).timestamp() * 1e6
    ages = con.sql(
        f"WITH {SNAPSHOT_CTE} SELECT repo, ({as_of} - epoch_us(created_at)) / 86400e6 FROM snapshot "
        "WHERE state = 'open' AND repo IN (SELECT repo FROM release_plans)"
    ).fetchall()
    by_repo: dict[str, list[float]] = {}
    for repo, a in ages:
        by_repo.setdefault(repo, []).append(a)
    rows = H.approx_open_pr_age_quantiles(spark, root).collect()
    assert {r.repo for r in rows} == set(by_repo)
    for r in rows:
        vals = by_repo[r.repo]
        assert r.n_open == len(vals)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo, hi = _exact_quantile_bounds(vals, q)
            assert lo - 1e-6 <= got <= hi + 1e-6, (r.repo, q, got, lo, hi)


def test_approx_authors_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from shipnotes.plans.context import Workspace

    ws = Workspace(spark, root)
    c = ws.cutoffs.filter("resolved").select("repo", "cutoff")
    since = ws.commits.join(c, "repo").filter(F.to_date("author_ts") >= F.col("cutoff"))
    exact = {
        (r.repo, r.branch): (r.n, r.a)
        for r in since.groupBy("repo", "branch")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.try_element_at("headers", F.lit("author"))).alias("a"))
        .collect()
    }
    got = {(r.repo, r.branch): (r.n_commits, r.approx_authors) for r in H.approx_distinct_commit_authors(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (n, a) in exact.items():
        assert got[k][0] == n
        tol = 1 if a < 20 else 0.05 * a
        assert abs(got[k][1] - a) <= tol, (k, got[k], a)


def test_pr_export_quality_counts_repeats(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no dirty sample")
    assert_same(H.pr_export_quality(spark, root), duck(root), HS.PR_EXPORT_QUALITY_SQL, "pr_export_quality")


def test_duckdb_available():
    assert duckdb.__version__
