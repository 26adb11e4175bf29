"""URL rules, licence scans and language identification."""

from __future__ import annotations

import os
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shipnotes.llm import language, licenses, url_rules
from shipnotes.llm.license_texts import LICENSES
from shipnotes.llm.url_rules import Rule

URLS = [
    None, "", "no scheme", "http://", "http://net", "http://NET/", "HTTP://a.Example.NET/en/x?q=/de/", "x://example.net/en",
    "http://example.net/EN/", "http://example.com/de/", "http://sub.example.com/de/1#x", "http://notexample.com/de/",
    "http://a.org/fr/", "http://org/fr/x/y", "http://example.org?x=/fr/", "http://a.net#/en/", "a://b://net/",
    "http://example.com//de/", "http://d.example.com/docs/intro", "http://d.example.com/doc", "http://.net/",
    "http://ÉXAMPLE.net/é",
]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), rest[:end]


def plain_rule(rules, host, path):
    fits = [
        (r.host.count("."), len(r.path), r.verdict, str(r))
        for r in rules
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    return max(fits)[2:] if fits else ("allow", None)


@pytest.mark.parametrize("per_trie", [2, 100])
def test_url_rules_match_brute_force(spark, per_trie):
    more = [Rule("block", "example.com", "/do"), Rule("allow", "example.com", "/docs"), Rule("allow", "net", "/")]
    more += [Rule("allow", "d.example.com", "/docs/in"), Rule("block", "example.com", "/docs/intro")]
    for rules in (url_rules.RULES, [*url_rules.RULES, *more]):
        pages = spark.createDataFrame(list(enumerate(URLS)), "rule long, url string")
        got = {r["url"]: r for r in url_rules.judge_urls(pages.withColumn("x", F.lit(1)), rules, per_trie=per_trie).collect()}
        assert len(got) == len(URLS)
        for url in URLS:
            host, path = plain_parts(url)
            verdict, rule = plain_rule(rules, host, path)
            r = got[url]
            assert (r["host"], r["path"], r["verdict"], r["rule"]) == (host, path, verdict, rule), url
    assert url_rules.judge_urls(pages, [], default="block").filter("verdict = 'block'").count() == len(URLS)
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_licenses_are_found_whatever_their_spelling(spark):
    mit = next(t for name, t in LICENSES if name == "MIT")
    texts = [
        (1, "Copyright (c) 2031 A Holder\n\n" + mit.upper().replace("\n", "\n  ")),
        (2, mit.replace("sublicense", "sub-licence").replace(",", "").replace("\n", " ")),
        (3, mit + "\nAnd one more condition."),
        (4, "Some words.\n* Licensed under the Apache Licence, version 2.0\nMore words.\nReleased under the MIT License."),
        (5, "We say that it is licensed under the Apache License, Version 2.0."),
        (6, "Copyright 2031 A Holder"), (7, None), (8, ""), (9, "!!!\n\n"), (None, "released under the MIT licence"),
        (10, "© A Holder\n" + mit.replace("\n", " ").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")),
    ]
    docs = spark.createDataFrame(texts + texts[:1], "doc_id long, text string").withColumn("license", F.lit("?"))
    got = licenses.scan_licenses(docs, licenses.known_digests(spark)).collect()
    assert len(got) == len(texts) + 1
    found = {r["doc_id"]: (r["license"], r["notices"]) for r in got}
    assert found[1][0] == found[2][0] == found[10][0] == "MIT"
    assert found[3] == (None, []) and found[4] == (None, ["Apache-2.0", "MIT"]) and found[5] == (None, [])
    assert found[None] == ("MIT", ["MIT"])
    for i in (6, 7, 8, 9):
        assert found[i] == (None, [])
    assert {r["text_digest"] for r in got if r["doc_id"] in (6, 7, 8, 9)} == {None}
    assert licenses.scan_licenses(docs.limit(0), licenses.known_digests(spark)).count() == 0
    everything = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(LICENSES)], "doc_id long, text string")
    named = licenses.scan_licenses(everything, licenses.known_digests(spark)).collect()
    assert {r["doc_id"]: r["license"] for r in named} == {i: name for i, (name, _) in enumerate(LICENSES)}


@pytest.mark.parametrize(
    "header",
    [
        "Copyright A Holder and contributors. All rights reserved.",
        "Copyright A Holder, 2020",
        "(c) A Holder 2020",
        "MIT License\n\nCopyright A Holder",
        "© 2020-2031 Ünal & Co.",
    ],
)
def test_copyright_lines_of_any_form_are_left_out(spark, header):
    known = licenses.known_digests(spark)
    texts = [(name, f"{header}\n\n{text}") for name, text in LICENSES[:1]]
    docs = spark.createDataFrame(texts, "name string, text string")
    assert [r["license"] for r in licenses.scan_licenses(docs, known).collect()] == ["MIT"]


def test_long_licenses_are_found_in_full(spark):
    folder = files("shipnotes.llm") / "standard_licenses"
    full = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir()}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(full)
    texts = list(full.items())
    apache, gpl = full["Apache-2.0"], full["GPL-2.0-only"]
    texts += [
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2031 A Holder")),
        ("Apache-2.0", apache.split("APPENDIX")[0].replace("   ", "")),
        ("GPL-2.0-only", gpl.split("How to Apply")[0]),
        ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330").replace("02110-1301", "02111-1307")),
        (None, apache.replace("perpetual", "revocable")),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = licenses.scan_licenses(docs, licenses.known_digests(spark)).collect()
    assert {r["doc_id"]: r["license"] for r in got} == {i: name for i, (name, _) in enumerate(texts)}


def test_languages_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = language.document_languages(spark, root)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held = got.join(truth, "doc_id").filter("held_out")
    assert held.count() > 150
    assert held.filter("lang = lang_pred").count() / held.count() > 0.97
    assert got.filter("score < 0 or score > 1").count() == 0


def test_languages_of_odd_rows(spark):
    # Made-up texts in made-up languages.
    texts = [("aba bab abba " * 5, "en"), ("kik kok kuk " * 5, "de"), ("oeo eoe oee " * 5, "fr"), ("zzy yyz zyz", "xx")]
    rows = [*(texts * 8), ("aba", None), (None, "en"), ("", "en"), ("12 $!", "fr"), ("漢字", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("score", F.lit("old"))
    model = language.learn(docs)
    assert model.families == ("germanic", "romance", "xx") and model.pairs == (("de", "en"),)
    got = language.identify(docs, model).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["text"] in (None, "", "12 $!"):
            assert (r["lang_pred"], r["score"]) == ("und", 0.0)
        elif r["lang"]:
            assert r["lang_pred"] == r["lang"]
    assert language.learn(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}
    one = language.learn(docs.filter("lang = 'en'"))
    assert language.identify(docs, one).filter("lang_pred = 'en'").count() == len(rows) - 3


def test_languages_are_learnt_from_few_much_copied_texts(spark):
    # Made-up texts: thousands of copies of one for each of two related languages.
    copies = spark.range(6000).selectExpr("if(id % 2 = 0, 'aba bab abba', 'kik kok kuk') AS text", "if(id % 2 = 0, 'nl', 'de') AS lang")
    more = spark.createDataFrame([("oeo eoe", "fr"), ("ele lel", "es")], "text string, lang string")
    got = language.identify(copies.union(more), language.learn(copies.union(more)))
    assert got.filter("lang = lang_pred").count() == 6002


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_pass_the_language_stage(spark, lang):
    rows = [(1, "some words", lang), (2, None, lang), (3, "12 $!", lang), (4, "漢字", None), (None, "more words", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {tuple(r) for r in got} == {rows[0], rows[3], rows[4]} and len(got) == 3
