"""Class-based scores: counts against plain ones, and held-out text against the base."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipnotes.llm import brown


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check_base(rows, texts, training):
    c = Counter(w for t, used in zip(texts, training) if used for w in words(t))
    n, v = sum(c.values()), len(c)
    for r, t in zip(rows, texts):
        found = words(t)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(c[w] > 0 for w in found), n)
        assert r["base_score"] == pytest.approx(sum(log10((c[w] + 1) / (n + v + 1)) for w in found), rel=1e-9, abs=1e-9)
        assert np.isfinite(r["score"]) and r["score"] <= 1e-9


@pytest.mark.parametrize("held", [0, 5, 1000])
def test_counts_match_plain_ones(spark, held):
    texts = [None, "", "A b  a\tB c", "ÉÉ éé x y \x1c", "new words only", "a b", "a b", "d " * 5000] * 2
    training = [i % 3 != 1 for i in range(len(texts))]
    # Columns named like parts of the work are kept as they are, those named like results replaced.
    rows = [(i, t, used, "x", None if i % 2 else 2**62 + i, "y") for i, (t, used) in enumerate(zip(texts, training))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean, word string, items long, score string")
    got = sorted(brown.score_texts(docs, held=held).collect(), key=lambda r: r["doc_id"])
    check_base(got, texts, training)
    assert [(r["word"], r["items"]) for r in got] == [(r[3], r[4]) for r in rows]
    none = brown.score_texts(docs.withColumn("training", F.lit(False)), held=held).collect()
    assert {(r["n_known"], r["base_score"]) for r in none} == {(0, 0.0)}
    assert brown.score_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("held", [0, 3, 1000])
def test_class_scores_match_a_plain_version(spark, held):
    rng = np.random.default_rng(1)
    kinds = ["the a one this".split(), [f"noun{i}" for i in range(30)], [f"verb{i}" for i in range(20)]]
    texts = [" ".join(rng.choice(kinds[i % 3]) for i in range(rng.integers(0, 40))) for _ in range(60)]
    training = [i % 4 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumn("training", F.col("doc_id") % 4 != 1)
    classed = brown.classed_texts(docs, "training", held)
    found = {r["kept"]["doc_id"]: r["classes"] for r in classed.rows.collect()}
    pairs = {(w, c) for i, t in enumerate(texts) for w, c in zip(words(t), found[i], strict=True)}
    cls = dict(pairs)
    assert len(cls) == len(pairs)  # one class a word
    # Count steps and words by dictionaries, and multiply the probabilities of every step and word.
    k, used = brown.class_count(classed.distinct - 1), [words(t) for t, u in zip(texts, training) if u]
    c = Counter(w for t in used for w in t)
    step = Counter((cls[a], cls[b]) for t in used for a, b in zip([None, *t], t))
    before, after = Counter(), Counter()
    for (a, b), n in step.items():
        before[a] += n
        after[b] += n
    size = Counter()
    for w in c:
        size[cls[w]] += c[w] + 1
    # One more word, the unknown one, counts in a single class.
    (spare,) = [i for i, n in enumerate(classed.sizes) if n != size[i]]
    size[spare] += 1
    assert classed.sizes[spare] == size[spare] and {cls[w] for w in cls if w not in c} <= {spare}
    got = {r["doc_id"]: r["score"] for r in brown.score_texts(docs, held=held).collect()}
    for i, t in enumerate(texts):
        want = 0.0
        for a, b in zip([None, *words(t)], words(t)):
            usual = (after[cls[b]] + 1) / (sum(c.values()) + k)
            want += log10((step[cls[a], cls[b]] + k * usual) / (before[cls[a]] + k))
            want += log10((c[b] + 1) / size[cls[b]])
        assert got[i] == pytest.approx(want, rel=1e-9)


def test_rarer_words_take_the_most_probable_class(spark):
    rng = np.random.default_rng(2)
    common, k = [f"c{i}" for i in range(12)], 6
    texts = ["", "r0", *(" ".join(rng.choice([*common, *common, f"r{i % 9}"], 30)) for i in range(90))]
    cls = {None: 0, **{w: 1 + i % 4 for i, w in enumerate(common)}}
    items = brown.Items((w.encode(), i) for i, w in enumerate(common, 1))
    found = brown.as_items(spark.createDataFrame([(t,) for t in texts], "text string"), items)
    step = rng.integers(1, 500, (k, k)).astype(float)
    got = {r["word"]: r for r in brown.rarer_words(found, np.array([*cls.values(), k - 1]), step).collect()}
    p, size = np.log(brown.likely(step)), np.log(step.sum(axis=0))
    places = [(w, a, b) for t in map(words, texts) for a, w, b in zip([None, *t], t, t[1:]) if w[0] == "r"]
    assert {w: r["n"] for w, r in got.items()} == Counter(w for w, _, _ in places)
    for w, r in got.items():
        near = [(cls.get(a, k - 1), cls.get(b, k - 1)) for x, a, b in places if x == w]
        value = {c: sum(p[a, c] + p[c, b] - size[c] for a, b in near) - np.log(k) * (c < k - 1) for c in range(1, k)}
        assert value[r["class"]] == pytest.approx(max(value.values()))


def test_exchange_finds_words_used_alike():
    rng = np.random.default_rng(0)
    groups = [range(1, 60, 2), range(2, 60, 2)]  # two kinds of words that take turns
    text = np.array([rng.choice(groups[i % 2]) if i % 11 else 0 for i in range(60_000)])
    k = 32
    classes = np.minimum(np.arange(60), k - 1)
    for _ in range(3):
        near = np.zeros((60, 2 * k))
        np.add.at(near, (text[1:], classes[text[:-1]]), 1)
        np.add.at(near, (text[:-1], k + classes[text[1:]]), 1)
        classes = brown.exchange(near, classes)
    assert not set(classes[1::2]) & set(classes[2::2])


def test_held_out_documents_are_more_probable_by_classes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    truth = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = sorted(brown.document_scores(spark, root).collect(), key=lambda r: r["doc_id"])
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in truth]
    assert [r["held_out"] for r in got] == [zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2 for r in got] and any(held)
    check_base(got, [truth[r["doc_id"]] for r in got], [not r["held_out"] for r in got])
    out = [r for r in got if r["held_out"]]
    n = sum(r["n_tokens"] for r in out)
    assert sum(r["score"] for r in out) / n > sum(r["base_score"] for r in out) / n + 0.1


def test_neighbours_match_plain_counts(spark):
    # Counts on both sides of 256 and 65,536, added up from several tasks.
    texts = ["a b c " * n + "d" for n in (1, 200, 30_000, 50_000)] + ["", "e"]
    items = brown.Items((bytes([97 + i]), i + 1) for i in range(20))
    classes, k = np.array([0, *(1 + i % 3 for i in range(20)), 3]), 4
    found = brown.as_items(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), items)
    want = np.zeros((len(classes), 2 * k))
    for t in map(words, texts):
        row = [0, *(items[w.encode()] if w else 0 for w in t)]
        for a, b in zip(row, row[1:]):
            want[b, classes[a]] += 1
            want[a, k + classes[b]] += 1
    assert (brown.neighbours(found, classes, k) == want).all()
    step = brown.class_steps(found, k, lambda b: classes[brown.numbers(b.column("items"), len(classes) - 1)[0]])
    assert (step == brown.steps(want, classes)).all()


def test_rarer_words_are_shuffled_once_without_a_row_for_each_class_beside_them(spark):
    texts = brown.as_items(spark.createDataFrame([("a b a",)], "text string"), brown.Items({b"a": 1}))
    found = brown.rarer_words(texts, np.array([0, 1, 2]), np.ones((3, 3)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan and "Generate" not in plan
