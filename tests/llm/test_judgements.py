import os

import numpy as np
from pyspark.sql import functions as F

from ferrysync.llm.language import LanguageModel, document_languages, fit_languages, language_of
from ferrysync.llm.url_trust import COMMON_TRUST, FOLLOW, RULES, STEPS, host_scores, judged_urls


def test_urls_are_split_and_ruled(spark):
    urls = {None: ("", "", None), "no scheme/fr/": ("", "", None), "": ("", "", None),
            "http://Example.ORG/es/1?x#y": ("example.org", "/es/1", "example.org/es/"),
            "http://a.example.org/en/17": ("a.example.org", "/en/17", "example.org/en/1"),
            "http://a.example.org/en/27": ("a.example.org", "/en/27", "org/"),
            "https://x.com/fr/://z": ("x.com", "/fr/://z", "com/fr/"), "https://x.com/de/#a": ("x.com", "/de/", "com/de/"),
            "https://x.com?q=/fr/": ("x.com", "", None), "https://notcom/fr/": ("notcom", "/fr/", None),
            "https://ÄB.net/De": ("Äb.net", "/De", None), "https://m.casino-win.net/en/": ("m.casino-win.net", "/en/", None)}
    rows = [(i, u, None if i % 2 else "<a href='/x'>") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("rule", F.lit("own"))
    verdicts = {h + p: v for h, p, v in RULES}
    for r in judged_urls(pages).collect():
        assert (r.host, r.path, r.rule) == urls[rows[r.page_id][1]]
        assert r.verdict == verdicts.get(r.rule, "block" if "casino" in r.host else "allow")
    assert judged_urls(pages.limit(0)).collect() == []


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = lambda host: f'<p><a class="x" href="http://{host}/a">x</a>'
    pages = [(1, "http://casino.net/", ""), (2, "http://helper.net/", link("casino.net")), (3, "http://plain.net/", ""),
             (4, "http://good.org/", link("friend.net")), (5, "http://friend.net/", "")]
    got = judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.host: r.verdict for r in got.collect()} == {
        "casino.net": "block", "helper.net": "block", "plain.net": "allow", "good.org": "allow", "friend.net": "allow"}


def test_other_hosts_do_not_change_a_verdict(spark):
    mixed = ["http://mixed.com/fr/1", "http://mixed.com/de/1", "http://mixed.com/en/1"]
    blocked = ["http://bad.com/de/1", "http://bad.com/de/2", "http://bad.com/en/1"]
    for others in ([], [f"http://h{i}.org/" for i in range(30)], [f"http://h{i}.com/de/" for i in range(30)]):
        pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(mixed + blocked + others)],
                                      "page_id long, url string, html string")
        got = {r.page_id: r.verdict for r in judged_urls(pages).where("page_id < 6").collect()}
        assert got == {0: "allow", 1: "block", 2: "allow", 3: "block", 4: "block", 5: "block"}


def test_host_scores_match_matrix_powers(spark):
    rng = np.random.default_rng(1)
    n, seeds = 12, rng.random((12, 2))
    weight = rng.integers(0, 4, (n, n)) * (1 - np.eye(n, dtype=int))
    weight[3] = 0
    links = [(str(i), str(j), int(weight[i, j])) for i in range(n) for j in range(n) if weight[i, j]]
    got = host_scores(spark.createDataFrame([(str(i), *map(float, s)) for i, s in enumerate(seeds)],
                                            "host string, trust double, distrust double"),
                      spark.createDataFrame(links, "source string, target string, weight long"))
    got = {r.host: (r.trust, r.distrust) for r in got.collect()}
    for k, (w, seed) in enumerate(((weight, COMMON_TRUST + (1 - COMMON_TRUST) * seeds[:, 0]), (weight.T, seeds[:, 1]))):
        share, score = w / np.maximum(w.sum(axis=1, keepdims=True), 1), seed
        for _ in range(STEPS):
            score = (1 - FOLLOW) * seed + FOLLOW * score @ share
        assert np.allclose([got[str(i)][k] for i in range(n)], score)


def test_languages_of_held_out_documents(spark, tables_mid):
    rows = document_languages(spark, tables_mid)
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet").select("doc_id", "lang")
    held = rows.where("held_out").join(docs, "doc_id").where("lang is not null").toPandas()
    assert len(held) > 200
    assert (held.lang == held.lang_pred).mean() > 0.97
    assert held.accepted.mean() > 0.99
    assert rows.count() == docs.count()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "ein Haus und ein Baum"), (5, "x" * 100_000)],
                                 "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    model = fit_languages(docs)
    assert isinstance(model, LanguageModel)
    got = docs.select(language_of("text", model).alias("m")).select("m.*").collect()
    assert [r.lang for r in got] == ["und"] * 5 and [r.accepted for r in got] == [False] * 3 + [True] * 2
