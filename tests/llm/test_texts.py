"""Token counts, packing, SimHash groups and fingerprints against plain versions of each."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipnotes.llm import merkle, mixing, packing, simhash, token_counts
from shipnotes.llm.common import new_folder
from shipnotes.llm.encoder import Encoder, SharedTokenizer, read_definition, tokenizer_file

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Made-up texts with what could trip up a tokenizer or a splitter.
ODD = [
    None, "", " ", "\n\n", "a", "Don't  stop\tNOW!!", "x\u00a0y\u2003z", "e\u0301 \u0301a ΑΣ ΣΑΣ. İi",
    "<|endoftext|> and<|endoftext|>more <|EndOfText|>", "1,234.5 € 🙂🙂 漢字かな", "a\x1cb\x85c\x0bd\x0ce",
    "Don't  stop\tNOW!!", "Don't stop NOW!!", "word " * 9000, "w" * 30_000, "naïve ﬁancé ½",
]


def rows(texts):
    return [(i, t, "en", "s", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def definition():
    return read_definition(tokenizer_file("word_bpe_49k.json"))


def plain_encoder(definition):
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(definition)
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_librarys_ids(name):
    definition = read_definition(tokenizer_file(name))
    plain, encoder = plain_encoder(definition), Encoder(definition, most_words=3)
    assert encoder.by_word == (name == "word_bpe_49k.json")
    for texts in (ODD, ODD[::-1], []):
        want = [plain(t) for t in texts]
        assert [ids.tolist() for ids in encoder.encode(texts)] == want
        assert list(encoder.count(texts)) == [len(ids) for ids in want]


def test_token_counts_are_stored_and_used_again(spark, definition):
    tokenizer = SharedTokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    store, plain = new_folder(spark, "counts"), plain_encoder(definition)
    docs = spark.createDataFrame(rows(ODD), DOCS).withColumn("content", F.lit("kept out"))
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, tokenizer, store).collect()}
    assert got == {i: len(plain(t)) for i, t in enumerate(ODD)}
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("content").distinct().count() < len(ODD)
    # A stored count is believed, and only new texts are added.
    before = stored.count()
    more = spark.createDataFrame(rows(["a", "quite new"]), DOCS)
    assert {r["n_tokens"] for r in token_counts.count_tokens(more, tokenizer, store).collect()} == {1, 2}
    assert spark.read.parquet(store).count() == before + 1
    empty = token_counts.count_tokens(docs.limit(0), tokenizer, new_folder(spark, "counts"))
    assert empty.count() == 0


def test_packing_keeps_every_token_in_place(spark, definition):
    plain = plain_encoder(definition)
    texts = ODD + [None] * 5
    docs = spark.createDataFrame([*rows(texts), (None, "no id", None, None, None)], DOCS)
    got = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert len(by_doc) == len(texts) + 1
    for i, t in enumerate(texts):
        ids, at = [*plain(t), 1], 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            part = np.array(ids[at : at + 4096], "<u4")
            assert (r["piece"], r["start"], r["length"]) == (k, at, len(part))
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
            at += len(part)
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert len(by_sequence) <= -(-sum(r["length"] for r in got) // 4096) + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 400, 3000)
    capacity = packing.Capacity(tokens=1000, documents=6, attention=300_000, rule=rule)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in range(sequence.max() + 1):
        mine = lengths[sequence == s]
        assert 0 < len(mine) <= 6 and mine.sum() <= 1000 and (mine.astype(int) ** 2).sum() <= 300_000
        order = np.argsort(offset[sequence == s])
        assert offset[sequence == s][order].tolist() == [0, *np.cumsum(mine[order])[:-1]]
    if rule == "norm":
        full, _ = packing.best_fit(rng.integers(1, 400, 3000), packing.Capacity(tokens=1000))
        assert full.max() + 1 <= 1.01 * 3000 * 200 / 1000 + 10


def plain_fingerprint(text, words=4):
    from xxhash import xxh64_intdigest

    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [found[i : i + words] for i in range(max(len(found) - words + 1, 1))] if found else []
    hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(30):
        base = [rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(rng.choice([3, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            base[rng.randrange(len(base))] = "edited"
            texts.append("  ".join(base))
    docs = spark.createDataFrame(rows(texts)[::-1], DOCS)
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["bits"] % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert len(set(group)) < len(set(prints)) < len(texts)
    twice = docs.union(docs).union(spark.createDataFrame([(None, "x", "en", "s", 1)] * 2, DOCS))
    kept = [r["doc_id"] for r in simhash.keep_one(twice).collect()]
    assert Counter(kept) == {**dict.fromkeys(group, 1), None: 2}


def test_texts_that_share_an_id_are_judged_apart(spark):
    # Made-up texts: number 1 has a copy of text "a", and number 2 two texts of its own.
    texts = [(1, "a"), (2, "a"), (2, "b b b b b"), (2, "c d e f g"), (2, "b b b b b"), (3, "c d e f g")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], DOCS)
    kept = sorted((r["doc_id"], r["text"]) for r in simhash.keep_one(docs).collect())
    assert kept == [(1, "a"), (2, "b b b b b"), (2, "c d e f g")]


@pytest.mark.parametrize("prints", [2, 10**5, 10**7, 10**11])
def test_close_fingerprints_share_a_key(spark, prints):
    rng = random.Random(prints)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    pairs = []
    for _ in range(200):
        a = rng.getrandbits(64)
        pairs.append((signed(a), signed(a ^ sum(1 << b for b in rng.sample(range(64), 4)))))
    df = spark.createDataFrame(pairs, "a bigint, b bigint").withColumn("n", F.monotonically_increasing_id())
    keys = [df.select("n", simhash.block_keys(F.col(c), 4, prints).alias("key")) for c in "ab"]
    assert keys[0].join(keys[1], ["n", "key"]).select("n").distinct().count() == len(pairs)


def test_fingerprints_follow_the_text(spark):
    texts = [t or "" for t in ODD] + ["One two.\nThree four.\n\nFive six.", "One two.\nThree 4.\n\nFive six."]
    docs = spark.createDataFrame(rows(texts)[::-1], DOCS).repartition(3)
    out = merkle.with_next(merkle.with_fingerprint(docs, "text", "print"), ["text", "print"])
    got = sorted(out.collect(), key=lambda r: r["doc_id"])
    assert [r["next_text"] for r in got] == texts[1:] + texts[:1]
    assert [r["next_print"] for r in got[:-1]] == [r["print"] for r in got[1:]]
    prints = {r["print"] for r in got}
    assert len(prints) == len(set(texts)) == len({p[:64] for p in prints})
    a, b = (F.lit(r["print"]) for r in got[-2:])
    same, near, where = spark.range(1).select(
        merkle.likeness(a, a), merkle.likeness(a, b), merkle.edited_paragraphs(a, b)
    ).first()
    # The blank line between the sections is a paragraph of its own.
    assert (same, where) == (1.0, [1]) and 0 < near < 1


def test_next_rows_with_odd_ids(spark):
    docs = spark.createDataFrame([(None, "n"), (5, "b"), (5, "a"), (-3, "m"), (2**62, "z")], "doc_id bigint, text string")
    got = {r["text"]: r["next_text"] for r in merkle.with_next(docs, ["text"]).collect()}
    assert got == {"n": "m", "m": "a", "a": "b", "b": "z", "z": "n"}
    assert merkle.with_next(docs.limit(0), ["text"]).count() == 0
    assert merkle.with_next(docs.limit(1), ["text"]).first()["next_text"] is not None


def test_document_fingerprints(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    ids, nears = sorted(texts), []
    for r in merkle.document_fingerprints(spark, root).collect():
        t = texts[r["doc_id"]]
        after = texts[ids[(ids.index(r["doc_id"]) + 1) % len(ids)]]
        half = len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert r["n_chars"] == len(t)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (t == edited)
        nears.append((r["near_edited"], r["near_next"]))
    assert len(nears) == len(ids) and all(0 <= x <= 1 for n in nears for x in n)
    assert np.mean([a > b for a, b in nears]) > 0.9


def test_mixing_reaches_the_target_shares(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 3 < 2, "big").when(F.col("id") % 30 == 2, F.lit(None)).otherwise("small").alias("source"),
        F.lit(1).alias("rate"),
    )
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3}, rows=40_000)
    assert mixed.columns == docs.columns
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes.keys() == {"big", "small"}
    assert abs(sizes["big"] - 10_000) < 500 and abs(sizes["small"] - 30_000) < 1000
    copies = Counter(r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count().collect())
    mean = 30_000 / 18_000
    for k in (1, 2, 3, 4):  # the Poisson distribution
        want = 18_000 * np.exp(-mean) * mean**k / np.prod(range(1, k + 1))
        assert abs(copies[k] - want) < 5 * np.sqrt(want)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(
        map(tuple, mixing.mix_sources(docs.repartition(5), {"big": 1, "small": 3}, rows=40_000).collect()), key=str
    )
    equal = {r["source"]: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert all(abs(n - 20_000) < 900 for n in equal.values()) and None in equal
    assert mixing.mix_sources(docs.limit(0)).count() == mixing.mix_sources(docs, {}).count() == 0


def test_large_repetition_rates(spark):
    df = spark.createDataFrame([(2000.0,), (0.0,)], "rate double").select(mixing.poisson_steps("rate").alias("s"))
    steps = [np.array(r["s"]) for r in df.collect()]
    many = next(s for s in steps if len(s))
    p = np.diff(many, prepend=0)
    k = np.arange(len(p))
    assert abs((p * k).sum() - 2000) < 1e-3 and abs((p * (k - 2000) ** 2).sum() - 2000) < 0.1


def test_large_ids_stay_exact_beside_missing_ones(spark):
    ids = [None, 2**62 + 1, 2**62 + 3, -(2**61) - 1]
    docs = spark.createDataFrame([(i, f"text number {k}") for k, i in enumerate(ids)], "doc_id bigint, text string").coalesce(1)
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    prints = simhash.with_fingerprints(docs, 4).collect()
    for found in (packed, prints):
        assert sorted(str(r["doc_id"]) for r in found) == sorted(map(str, ids))
