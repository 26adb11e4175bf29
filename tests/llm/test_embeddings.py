"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shipnotes.llm import embeddings


def plain(vectors, cosine=0.95):
    """Links and groups of (id, vector) rows by comparing all pairs."""
    ok = [
        i for i, (_, v) in enumerate(vectors)
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    links = np.zeros((len(vectors), len(vectors)), bool)
    for d in {len(vectors[i][1]) for i in ok}:
        rows = np.array([i for i in ok if len(vectors[i][1]) == d])
        v = np.array([vectors[i][1] for i in rows], np.float64)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        links[np.ix_(rows, rows)] = v @ v.T >= cosine
    np.fill_diagonal(links, False)
    group = np.arange(len(vectors))
    while True:
        now = np.array([min([group[i], *group[links[i]]]) for i in range(len(group))])
        if (now == group).all():
            break
        group = now
    ids = [i for i, _ in vectors]
    least = [min((ids[k] for k in np.flatnonzero(group == g) if ids[k] is not None), default=None) for g in group]
    return sorted(zip(map(str, ids), links.sum(axis=1).tolist(), map(str, least)))


def found(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    rows = embeddings.link_embeddings(df).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    return sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"])) for r in rows)


def as_float(v):
    return np.asarray(v, np.float32).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        (9, [1.0, 0.0]), (3, [2.0, 0.1]), (4, [1.0, 0.4]), (5, [0.7, 0.5]), (6, [-1.0, 0.0]), (7, None), (8, []),
        (10, [0.0, 0.0]), (11, [nan, 1.0]), (12, [inf, 1.0]), (13, [None, 1.0]), (14, [1.0]), (15, [3.0]),
        (None, [-2.0, 0.0]), (16, [1e-30, 1e-30]), (9, [1.0, 0.0]),
    ]
    vectors = [(i, v and [x if x is None else as_float([x])[0] for x in v]) for i, v in vectors]
    assert found(spark, vectors) == plain(vectors)
    assert found(spark, []) == []


@pytest.mark.parametrize("spread", [0.01, 0.03])
def test_dense_groups_match_brute_force(spark, spread):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((3, 32)) / np.sqrt(32)
    centres[2] = centres[1] + 0.06 * rng.standard_normal(32)
    groups = [c + spread * rng.standard_normal((n, 32)) for c, n in zip(centres, (900, 700, 500))]
    others = rng.standard_normal((1500, 32))
    copies = others[:200] + 0.15 * rng.standard_normal((200, 32))
    vectors = [(int(i), as_float(v)) for i, v in enumerate(np.concatenate([*groups, others, copies]))]
    got, want = found(spark, vectors), plain(vectors)
    assert len(got) == len(want)
    assert sum(a[1] for a in got) >= 0.9999 * sum(b[1] for b in want)
    assert all(a[1] <= b[1] for a, b in zip(got, want))
    assert np.mean([a == b for a, b in zip(got, want)]) > 0.99


def pairs_at_the_threshold(n, size=64, cosine=0.9501):
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, n, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= np.einsum("ij,ij->i", a, b)[:, None] * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + np.sqrt(1 - cosine**2) * b


@pytest.mark.parametrize("cells", [128, 512, 4096])
def test_linked_vectors_meet_however_many_cells_there_are(cells):
    space = embeddings.Space(64, cells, 0.95)
    (home, visits), (other_home, other_visits) = map(space.places, pairs_at_the_threshold(5000))
    met = [h in w or g in v for h, v, g, w in zip(home, visits, other_home, other_visits)]
    assert np.mean(met) >= 0.9998


def test_table_with_hundreds_of_cells_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 16)
    vectors = [(i, as_float(v)) for i, v in enumerate(np.concatenate(pairs_at_the_threshold(2500)))]
    assert found(spark, vectors) == plain(vectors)


def test_sample_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    vectors = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = embeddings.embedding_links(spark, root).collect()
    assert sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"])) for r in got) == plain(vectors)
