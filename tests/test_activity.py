"""Change logs, authors, monthly counts, label hints and PR periods against reference SQL and small cases."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, duck_rows
from shipnotes.config import as_utc
from shipnotes.operators.activity import state_history
from shipnotes.operators.asof import release_days, reports_as_of
from shipnotes.operators.baseline import release_tag_dates
from shipnotes.operators.changelog import commit_prs, undone_commits
from shipnotes.operators.patterns import label_gaps, label_rules
from shipnotes.operators.periods import add_months, authors_of_periods
from shipnotes.operators.shifts import rate_shifts
from shipnotes.operators.titles import _meeting_places, reverts_by_title, similar_titles
from shipnotes.plans import activity as A
from shipnotes.plans import activity_sql as AS
from shipnotes.plans.context import Workspace

EXACT = [n[:-4].lower() for n in dir(AS) if n.endswith("_SQL") and hasattr(A, n[:-4].lower())]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, data_dir, name, sample):
    root = os.path.join(data_dir, sample)
    if not os.path.isdir(root):
        pytest.skip("no dirty sample next to the sample tables")
    rows = assert_same(getattr(A, name)(spark, root), duck(root), getattr(AS, name.upper() + "_SQL"), name)
    assert rows or sample == "odd"


def test_a_commit_belongs_to_the_pr_of_its_sha_or_title(spark):
    # Made-up commits and PRs.
    titles = {
        "a": "Merge pull request #1 from x/y",
        "b": "Fix it (#2) ",
        "c": "Merge pull request #9 from x/y (#2)",
        "d": "Fix (#2) again",
        "e": "By hand (#1)",
        "f": None,
        "g": "Not merged (#4)",
    }
    commits = spark.createDataFrame([("r", s, t) for s, t in titles.items()], "repo string, sha string, title string")
    prs = [("r", 1, "z", "2026-01-01"), ("r", 2, None, "2026-01-01"), ("r", 4, "f", None)]
    prs += [("r", n, "e", "2026-01-01") for n in (7, 5)] + [("other", 9, "c", "2026-01-01")]
    prs = spark.createDataFrame(prs, "repo string, number bigint, merge_commit_sha string, merged_at string")
    got = {r["sha"]: (r["number"], r["link"]) for r in commit_prs(commits, prs).collect() if r["sha"] in titles and r["repo"] == "r"}
    assert got == {"a": (1, "title"), "b": (2, "title"), "e": (5, "sha")}


def test_reverts_name_commits_by_full_or_unique_short_sha(spark):
    # Made-up commits: one SHA starts with another, and two share their first eight characters.
    rows = [("abcdefg", "one", ""), ("abcdefgh1", "two", ""), ("12345678a", "three", ""), ("12345678b", "four", "")]
    rows += [
        ("r1", "revert one", "This reverts commit abcdefg."),
        ("r2", "REVERT two", "This reverts commit abcdefgh, and\nThis reverts commit 12345678a"),
        ("r3", "Revert", "This reverts commit 12345678 and This reverts commit abcdef."),
        ("r4", "Undo", "This reverts commit abcdefg."),
    ]
    commits = spark.createDataFrame([("r", *x) for x in rows], "repo string, sha string, title string, message string")
    got = {(r["revert_sha"], r["title"]) for r in undone_commits(commits.union(commits)).collect()}
    assert got == {("r1", "one"), ("r2", "two"), ("r2", "three")}


def test_a_condition_that_returns_opens_a_new_period(spark):
    # Made-up fetches, out of order and with a repeat.
    fetches = [(3, "a", None), (1, "a", False), (2, "b", False), (4, "a", False), (1, "a", False)]
    rows = ", ".join(
        f"('r', 1L, {n}L, timestamp'2026-01-0{n}', '{t}', 'open', {'null' if d is None else d})" for n, t, d in fetches
    )
    df = spark.sql(
        f"""SELECT *, timestamp'2026-01-01' created_at, null::timestamp merged_at, null::string merge_commit_sha,
        'main' base_ref, null::array<struct<name:string>> labels
        FROM VALUES {rows} AS t(repo, number, pr_id, fetched_at, title, state, draft)"""
    )
    got = state_history(df).orderBy("valid_from").collect()
    assert [(r["title"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got] == [
        ("a", 1, 2),
        ("b", 2, 3),
        ("a", 3, None),
    ]


def test_later_exports_and_commits_change_no_past_report(spark, data_dir):
    ws = Workspace(spark, os.path.join(data_dir, "sf0.01"))
    times = [as_utc(datetime(2021, 7, 14, 5)), as_utc(datetime(2024, 3, 1))]
    tags = release_tag_dates(ws.tables.repo_tags, ws.commit_index)
    known = ws.tables.pr_details.filter(F.col("fetched_at") <= times[0])
    # Commit times are stored as UTC wall clocks.
    commits = ws.commit_index.filter("author_ts <= timestamp_ntz'2021-07-14 05:00:00'")

    def report(details, commits, times):
        days = release_days(ws.plans, tags, times)
        found = reports_as_of(state_history(details), commits, days, times, ws.rules).filter(F.col("as_of") == times[0])
        return sorted(map(str, found.collect()))

    full = report(ws.tables.pr_details, ws.commit_index, times)
    assert full == report(known, commits, times[:1]) and len({r.split("section=")[1].split(",")[0] for r in full}) == 5


@pytest.mark.parametrize("months", [1, 12])
def test_authors_of_periods_are_close_to_exact(spark, data_dir, scratch_dir, months):
    root = os.path.join(data_dir, "sf0.01")
    exact = duck_rows(duck(root), AS.CONTRIBUTORS_OF_PERIOD_EXACT_SQL.replace("12 MONTH", f"{months} MONTH"))[1]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in A.contributors_of_period(spark, root, months).collect()}
    assert got.keys() == {r[:2] for r in exact}
    for repo, month, authors, commits in exact:
        found, n = got[repo, month]
        assert n == commits and abs(found - authors) <= max(0.05 * authors, 1)


def test_new_months_leave_stored_ones_alone(spark, scratch_dir):
    # Made-up commits; the last ones lie 20 months later.
    rows = [("r", f"{m}-{i}", f"A{i % 300} <a>", f"2020-{m:02}-03 10:00:00") for m in (1, 2) for i in range(1000)]
    old = spark.createDataFrame(rows, "repo string, sha string, author string, author_ts string")
    new = spark.createDataFrame([("r", "z", "B <b>", "2021-10-05 01:00:00"), ("s", "y", None, "2021-10-05 01:00:00")], old.schema)
    old, new = (df.withColumn("author_ts", F.col("author_ts").cast("timestamp_ntz")) for df in (old, new))
    add_months(old, f"{scratch_dir}/months")
    files = set(spark.read.parquet(f"{scratch_dir}/months").inputFiles())
    add_months(old.union(new), f"{scratch_dir}/months")
    add_months(old.union(new), f"{scratch_dir}/months")
    assert len(set(spark.read.parquet(f"{scratch_dir}/months").inputFiles()) - files) == 1
    got = {r["month"].strftime("%Y-%m"): (r["n_authors"], r["n_commits"]) for r in authors_of_periods(spark, f"{scratch_dir}/months", 3).collect()}
    assert len(got) == 22 and got["2021-10"] == (1, 1) and got["2020-12"] == (0, 0)
    assert got["2020-02"][1] == got["2020-03"][1] == 2000 and abs(got["2020-03"][0] - 300) < 9


def test_reverts_take_the_best_title_merged_before_them(spark):
    # Made-up titles from few words, many of them equal, and times within three days, many of them equal.
    rng = random.Random(11)

    def title():
        return " ".join(rng.choice(["Fix", "the", "ß-case", "API", "in", "core2", "tests", "now"]) for _ in range(rng.randrange(0, 7)))

    def time(h):
        return f"2024-01-0{1 + h // 24} {h % 24:02}:00:00"

    prs = [("r", n, title() if n % 3 else "Fix the API", rng.randrange(72), f"c{n % 50}") for n in range(400)]
    reverts = [("r", f"s{i}", f'Revert "{title()}"' + " again" * (i % 2), rng.randrange(72), f"c{i % 50}") for i in range(200)]
    pr_df = spark.createDataFrame([(r, n, t, time(h) + "Z", c) for r, n, t, h, c in prs], "repo string, number long, title string, merged_at string, merge_commit_sha string")
    rv_df = spark.createDataFrame([(r, s, t, time(h), c) for r, s, t, h, c in reverts], "repo string, sha string, title string, author_ts string, reverted_sha string")
    pr_df = pr_df.withColumn("merged_at", F.col("merged_at").cast("timestamp"))
    got = reverts_by_title(rv_df.withColumn("author_ts", F.col("author_ts").cast("timestamp_ntz")), pr_df).collect()

    def words(t):
        return set(t.lower().replace("-", " ").split())

    want = {}
    for _, sha, t, h, named in reverts:
        quoted = words(t.split('"')[1])
        found = [(len(quoted & words(p[2])) / len(quoted | words(p[2])), p[3], p[1], p[4] == named) for p in prs if p[3] < h and quoted and words(p[2])]
        if found and max(found)[0] >= 0.6:
            want[sha] = (max(found)[2], max(found)[0], max(found)[3])
    assert {r["revert_sha"]: (r["number"], r["score"], r["same_commit"]) for r in got} == want and len(want) > 50


def test_similar_titles_of_any_length_meet_and_few_others_do(spark):
    # Made-up titles of few different words, some very long; quoted ones lack or add some.
    rng = random.Random(5)
    all_words = [f"w{i:03}" for i in range(120)]
    titles = {frozenset(rng.sample(all_words, rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 12, 18, 40, 66, 90]))) for _ in range(500)}
    quoted = {frozenset({w for w in t if rng.random() < 0.8} | {rng.choice(all_words)}) for t in titles}
    ours, theirs = (
        spark.createDataFrame([("r", " ".join(sorted(t))) for t in found], "repo string, words string") for found in (quoted, titles)
    )
    want = {(" ".join(sorted(q)), " ".join(sorted(t))) for q in quoted for t in titles if len(q & t) / len(q | t) >= 0.6}
    got = similar_titles(ours, theirs, 0.6).collect()
    assert {(r["quoted"], r["words"]) for r in got} == want and len(got) == len(want) > 300

    short = [df.filter(F.size(F.split("words", " ")).between(4, 12)) for df in (ours, theirs)]
    counts = theirs.select(F.explode(F.split("words", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    met = _meeting_places(short[0], counts, 0.6, True).join(_meeting_places(short[1], counts, 0.6, False).drop("words"), ["repo", "place"])
    assert met.count() < 0.1 * short[0].count() * short[1].count()


def test_revert_rates_shift_where_two_rates_fit_best(spark):
    # Made-up months: none, one and two lasting changes, and noise.
    rng = random.Random(2)
    rates = {"steady": [0.1] * 60, "once": [0.02] * 30 + [0.3] * 30, "twice": [0.3] * 20 + [0.0] * 20 + [0.4] * 20, "one month": [0.5]}
    months = {r: [(m, n := rng.randrange(5, 40), sum(rng.random() < p for _ in range(n))) for m, p in enumerate(ps)] for r, ps in rates.items()}

    def fit(rows):
        n, k = sum(r[1] for r in rows), sum(r[2] for r in rows)
        return sum(x * math.log(x / n) for x in (k, n - k) if x)

    def splits(rows):
        found = [(round(2 * (fit(rows[:i]) + fit(rows[i:]) - fit(rows)), 9), -i) for i in range(1, len(rows))]
        if not found or max(found)[0] < 10.8:
            return []
        i = -max(found)[1]
        return [*splits(rows[:i]), rows[i][0], *splits(rows[i:])]

    rows = [(r, f"{2016 + m // 12}-{m % 12 + 1:02}-01", n, k) for r, found in months.items() for m, n, k in found]
    df = spark.createDataFrame(rows, "repo string, month string, merged long, reverted long").withColumn("month", F.col("month").cast("date"))
    got = rate_shifts(df, 10.8).orderBy("month").collect()
    for repo, found in months.items():
        assert [(r["month"].year - 2016) * 12 + r["month"].month - 1 for r in got if r["repo"] == repo] == splits(found)
    assert [r["rate_before"] < r["rate_after"] for r in got if r["repo"] == "twice"] == [False, True]
    assert rate_shifts(df.limit(0), 10.8).count() == 0


def test_label_rules_match_a_count_of_all_sets(spark):
    # Made-up labels: "c" mostly comes with "a" and "b".
    rng = random.Random(4)
    prs = []
    for n in range(1, 400):
        labels = {x for x in "abdé" if rng.random() < 0.4}
        labels |= {"c"} if {"a", "b"} <= labels and rng.random() < 0.8 or rng.random() < 0.1 else set()
        prs.append(("r", n, sorted(labels)))
    df = spark.createDataFrame(prs, "repo string, number long, labels array<string>")

    def count(labels, rest):
        return sum(set(labels) <= set(p[2]) for p in prs if (p[1] % 5 == 0) == rest)

    want = {}
    learnt = sum(p[1] % 5 != 0 for p in prs)
    for size in range(1, 5):
        for given in combinations("abcdé", size):
            for x in set("abcdé") - set(given):
                both, n, held = count((*given, x), False), count(given, False), count(given, True)
                if both >= 0.02 * learnt and both >= 0.6 * n:
                    want[given, x] = (both / learnt, both / n, held, count((*given, x), True) / held if held else None)
    rules = label_rules(df, 0.02, 0.6)
    got = {(tuple(r["given"]), r["expected"]): tuple(r)[2:] for r in rules.collect()}
    assert got.keys() == want.keys() and (("a", "b"), "c") in got
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    gaps = {(r["number"], r["label"]): r["confidence"] for r in label_gaps(df, rules).collect()}
    lacking = {}
    for _, n, labels in prs:
        for (given, x), (_, confidence, *_) in want.items():
            if set(given) <= set(labels) and x not in labels:
                lacking[n, x] = max(confidence, lacking.get((n, x), 0))
    assert gaps == pytest.approx(lacking)


def test_history_is_written(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = A.write_pr_state_history(spark, root, f"{scratch_dir}/history")
    assert spark.read.parquet(path).count() == A.pr_state_history(spark, root).count() > 0
