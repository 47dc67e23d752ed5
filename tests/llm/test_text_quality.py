import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ferrysync.llm.text_quality import LONGEST, PASSAGE, WINDOW, document_quality, judged_texts, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(words, size):
    """Words in windows of ``size`` that occur twice or more."""
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    count = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(size)})


def longest_repeat(words):
    size = PASSAGE - 1
    while covered(words, size + 1):
        size += 1
    return size if size >= PASSAGE else 0


def plain_counts(text):
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated_lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    repeated = covered(words, WINDOW)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, repeated,
            len(words) < 20 or 100 * repeated > 30 * len(words))


def test_repeats_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        texts = [[b"%d" % x for x in rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))] for _ in range(4)]
        assert list(repeats(texts)) == [(covered(t, WINDOW), covered(t, PASSAGE), longest_repeat(t)) for t in texts]


def test_counts_of_documents_match_plain_rules(spark, tables_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_mid}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_quality(spark, tables_mid).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_good_documents_are_kept(spark, tables_mid):
    good = spark.read.parquet(f"{tables_mid}/labels.parquet").where("quality = 1")
    rows = document_quality(spark, tables_mid).join(good, "doc_id").where("NOT base_failed")
    assert rows.count() > 100 and rows.where("NOT kept").count() <= 0.01 * rows.count()


def test_unusual_texts(spark):
    prose = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(LONGEST + 1))
    texts = {None: False, "": False, " \t\n\x0b\x0c\r": False, "few words": False, prose: True, prose.replace(" ", "\n"): True,
             "a " * 50_000: False, "é   " * 30: False, f"{passage} {prose} {passage}": False,
             f"{passage[:-4]} {prose} {passage[:-4]}": True, "x" * 300_000 + " " + prose: True, "<a>\n\n b\n<a>\n" + prose: True}
    rows = [(i, t) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("own")).withColumn("lines", F.lit(1))
    got = judged_texts(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1]
        assert r.kept == texts[text], (text or "")[:80]
        if len(text or "") < 20_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text)
    assert judged_texts(docs.limit(0)).collect() == []
