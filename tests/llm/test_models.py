import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferrysync.llm.language_model import CLASSES, fit_masked_model, text_scores, train_network
from ferrysync.llm.personal_data import KINDS, base_spans, find_personal_data, fit_spans, luhn, personal_spans, redacted

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = (lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
             lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)), lambda s: 8 <= len(digits(s)) <= 15)
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid[k](m[0])]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text("a1.@-_+", max_size=60), st.text("0192 .+()-", max_size=70), st.text("a.@é \n" + "1" * 3, max_size=200)))
def test_base_spans_match_the_plain_patterns(text):
    assert base_spans(text) == plain_spans(text)


def test_long_texts_keep_their_addresses():
    text = "x" * 300 + "@a.b " + "y" * 200_000 + "@" + "1" * 50_000 + " é@a.b z@c.d"
    assert base_spans(text) == plain_spans(text[:305]) + [(0, len(text) - 5, len(text))]


def test_addresses_with_thousands_of_zeros():
    text = "0" * 5_000 + ".0.0.1 and 1.2.3." + "0" * 6_000 + "256"
    assert base_spans(text) == [(1, 0, 5_006)]


@pytest.fixture(scope="module")
def weights(spark, tables_mid):
    return fit_spans(spark.read.parquet(f"{tables_mid}/documents.parquet"))


def test_other_spellings_are_added_and_clean_text_is_left(spark, weights):
    # Numbers and addresses made up for this test.
    texts = {"call (437) 555-0689 now": ["phone:5:19"], "pay 4111.1111.1111.1111 to": ["card:4:23"],
             "mail a.b@mail.example.com": ["email:5:25"], "in 2024 there were 1500 of 12": [], "ratio 3.14159265": [],
             "4111111111111112 is no card": [], None: [], "": [], "v 1.2.3.400": [], "call +1 (437) 555-0689.": ["phone:5:22"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = docs.select("id", personal_spans("text", weights).alias("s"), redacted("text", weights).alias("r")).collect()
    assert {r.id: list(r.s["all"]) for r in rows} == dict(enumerate(texts.values()))
    assert rows[0].r == "call <phone> now" and rows[4].r == "ratio 3.14159265" and rows[6].r is None


def test_repeated_rows_empty_tables_and_columns_of_other_names(spark, weights):
    text = "0" * 5_000 + ".0.0.1 or a.b@mail.example.com"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    docs = docs.withColumns({"s": F.lit("own"), "base": F.lit(1), "all": F.lit(2)})
    found = docs.select("doc_id", personal_spans("text", weights).alias("found"), redacted("text", weights).alias("clean"))
    assert sorted((r.doc_id, list(r.found["base"]), r.clean) for r in found.collect()) == [
        (1, ["email:5010:5030", "ip:0:5006"], "<ip> or <email>")] * 2 + [(2, [], None)]
    assert fit_spans(docs.limit(0)) == {} and found.limit(0).collect() == []


def test_documents_keep_all_base_spans(spark, tables_mid):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_mid}/documents.parquet").collect()}
    rows = find_personal_data(spark, tables_mid).collect()
    assert len(rows) == len(texts)
    added = 0
    for r in rows:
        base = plain_spans(texts[r.doc_id])
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == i for s in base) for i in range(4)]
        spans = r.spans.split(",") if r.spans else []
        assert {f"{KINDS[k]}:{a}:{b}" for k, a, b in base} <= set(spans)
        added += len(spans) - len(base)
    assert added <= 0.01 * len(rows)


def test_network_learns_the_counts():
    rng = np.random.default_rng(2)
    after = rng.permutation(CLASSES)
    counts = np.zeros((CLASSES,) * 3)
    for left in range(CLASSES):
        counts[left, after[left], :] = 5
    found = train_network(counts)
    assert np.allclose(np.exp(found).sum(axis=1), 1)
    assert (found.argmax(axis=1) == after[:, None]).mean() > 0.95


def test_scores_tell_prose_from_noise(spark, tables_mid):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet").select("doc_id", "text")
    model = fit_masked_model(docs)
    noise = docs.withColumn("text", F.reverse("text"))
    mean = lambda d: d.select(text_scores("text", model).alias("s")).agg(F.sum("s.log_likelihood") / F.sum("s.n_tokens")).first()[0]
    assert mean(docs) > mean(noise) + 1
    odd = spark.createDataFrame([(None,), ("",), ("zzzqqq",), ("a " * 50_000,)], "text string")
    got = [tuple(r.s) for r in odd.select(text_scores("text", model).alias("s")).collect()]
    assert got[:2] == [(0, 0.0)] * 2 and got[2][0] == 1 and got[2][1] < 0 and got[3][0] == 50_000
    assert fit_masked_model(docs.limit(0)).words == []
