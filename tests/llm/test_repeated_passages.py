from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrysync.llm import repeated_passages
from ferrysync.llm.repeated_passages import SuffixFamily, anchor_runs, cut_repeated_passages, differing_runs, without_repeats


def expected(texts, n=400):
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + n] for r in raws for i in range(len(r) - n + 1))
    out = []
    for r in raws:
        keep = np.ones(len(r), bool)
        for i in range(len(r) - n + 1):
            if counts[r[i:i + n]] > 1:
                keep[i:i + n] = False
        spans = int(np.count_nonzero(np.diff(np.r_[True, keep].astype(int)) == -1))
        out.append((len(r), spans, np.frombuffer(r, "uint8")[keep].tobytes()))
    return out


def sample_texts():
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(2, 9))) for _ in range(300)]
    make = lambda n: " ".join(rng.choice(words, n))
    passages = [make(90) for _ in range(4)] + [make(60)]
    texts = []
    for i in range(40):
        p = str(passages[i % 5])
        if i % 3 == 0:  # a near copy
            at = int(rng.integers(len(p)))
            p = p[:at] + "#" + p[at + 1:]
        texts.append(make(int(rng.integers(1, 80))) + p[int(rng.integers(100)):] + make(int(rng.integers(1, 80))))
    return texts + [None, "", "short", texts[0], texts[0], "x" * 399, "y" * 400, "z" * 401, "ab" * 700, texts[1] + texts[1],
                    "q" * 400, "q" * 400, make(5000)]


@pytest.mark.parametrize("suffixes,runs", [(300_000, 256), (2_000, 3)])
def test_cut_matches_brute_force(spark, monkeypatch, suffixes, runs):
    monkeypatch.setattr(repeated_passages, "TASK_SUFFIXES", suffixes)
    monkeypatch.setattr(repeated_passages, "BATCH_RUNS", runs)
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(0))
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in without_repeats(docs.repartition(3)).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_notice_in_many_differing_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TASK_SUFFIXES", 2_000)
    rng = np.random.default_rng(5)
    make = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    notice = make(900)
    texts = [make(500) + notice + make(500) for _ in range(60)]
    texts += [texts[0][300:1000] + make(300), make(300) + texts[1][1000:1700]]  # repeats across the notice's edges
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in without_repeats(docs.repartition(3)).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_runs_of_one_anchor_are_dealt_over_tasks(spark):
    runs = spark.range(20_000).selectExpr("IF(id < 10, 2L, 1L) AS anchor", "id AS content", "100 AS strings",
                                          "named_struct('text_key', id, 'start', 0) AS at")
    parts = differing_runs(runs).groupBy("anchor", "part").agg(F.sum("strings").alias("n")).collect()
    assert max(r.n for r in parts) < 100_000 and sum(r.n for r in parts) == 2_000_000
    assert [(r.part, r.n) for r in parts if r.anchor == 2] == [(0, 1_000)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_string_belongs_to_one_run():
    raw = "".join(sample_texts()[:5]).encode()
    runs = anchor_runs(raw)
    assert [r[2] for r in runs] == list(np.cumsum([0] + [r[3] for r in runs])[:-1])
    assert sum(r[3] for r in runs) == len(raw) - 399


def test_levels_stay_geometric():
    family = SuffixFamily()
    for i in range(40):
        family.add([bytes([i]) * 400 + bytes(range(100))])
        sizes = [len(level) for level in family.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_remaining_text_has_no_long_repeats(spark, tmp_path):
    passage = "".join(f"é{i} " for i in range(120))
    texts = ["a" + passage, "b " + passage + "end", None, "x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_removed, r.text) for r in cut_repeated_passages(spark, str(tmp_path)).collect()}
    size = len(passage.encode())
    assert got == {0: (size, "a"), 1: (size, "b end"), 2: (0, ""), 3: (0, "x")}
