"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte n-grams; a linear
layer turns it into one score per language. Embeddings and layer are trained
together by stochastic gradient descent on a bounded sample. A text whose best
score is below what right predictions reach on held-back texts is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import in_short_batches, table

#: Labelled texts per language that the classifier is fitted on, and languages at most.
SAMPLE_PER_LANGUAGE, LANGUAGES = 800, 200
BUCKETS, DIMENSIONS, GRAMS = 4096, 16, (2, 3, 4)
EPOCHS, BATCH, RATE = 30, 64, 2.0
#: Bytes of the extra snippet that every sampled text adds, so that short texts are learned too.
SNIPPET = 80
#: A text without a letter has no language.
UNKNOWN, LETTER = "und", regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each bucket for each language: embedding times layer
    bias: np.ndarray
    temperature: float
    threshold: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        logits = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) @ self.weights + self.bias
        return _softmax(logits / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def gram_counts(text: str) -> np.ndarray:
    """How many byte n-grams of the lower-cased text fall into each bucket."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), "uint8").astype("uint32")
    counts = np.zeros(BUCKETS, "int64")
    for n in GRAMS:
        key = np.full(max(0, len(raw) - n + 1), n, "uint32")
        for i in range(n):
            key = (key ^ raw[i: i + len(key)]) * np.uint32(16777619)
        counts += np.bincount((key ^ key >> np.uint32(15)) % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


def train(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit a model; a fifth of the texts is held back for the temperature and the threshold."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    snippets = [t[(i := int(rng.integers(max(1, len(t) - SNIPPET)))): i + SNIPPET] for t in texts]
    x = np.array([gram_counts(t) for t in (*texts, *snippets)], "float32")
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    y = np.tile(np.searchsorted(languages, labels), 2)
    held = np.tile(rng.random(len(texts)) < 0.2, 2)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype("float32")
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype("float32"), np.zeros(len(languages), "float32")
    fit = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        rng.shuffle(fit)
        for at in range(0, len(fit), BATCH):
            rows = fit[at: at + BATCH]
            mean = x[rows] @ embedding
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            rate = RATE * (1 - epoch / EPOCHS) / len(rows)
            step = x[rows].T @ (error @ layer.T)
            layer -= rate * mean.T @ error
            bias -= rate * error.sum(axis=0)
            embedding -= rate * BUCKETS / 8 * step  # a gram is a small share of its text
    weights = embedding @ layer
    check = np.flatnonzero(held) if held.any() else np.arange(len(y))
    logits = x[check] @ weights + bias
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-12).mean() for t in (0.5, 1, 1.5, 2, 3, 5)}
    temperature = min(loss, key=loss.get)
    best = _softmax(logits / temperature)
    right = best.max(axis=1)[best.argmax(axis=1) == y[check]]
    return LanguageModel(languages, weights, bias, temperature, float(right.min()) if len(right) else 0.0)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on at most ``SAMPLE_PER_LANGUAGE`` texts of each label, drawn by a hash of their ids."""
    rows = in_short_batches(labelled).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) * F.col("count") < F.lit(SAMPLE_PER_LANGUAGE << 30)
    sample = (rows.join(F.broadcast(counts), "lang").where(draw).orderBy(F.xxhash64("id"))
              .limit(2 * SAMPLE_PER_LANGUAGE * LANGUAGES).select("text", "lang").collect())
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else LanguageModel(
        [UNKNOWN], np.zeros((BUCKETS, 1), "float32"), np.zeros(1, "float32"), 1.0, 0.0)


def language_of(text: str, model: LanguageModel) -> Column:
    """Language, score and acceptance of the texts in column ``text``; ``und``, 0 and false without a letter."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if text is None or not LETTER.search(text):
                out.append((UNKNOWN, 0.0, False))
                continue
            scores = model.scores(gram_counts(text)[None])[0]
            best = int(scores.argmax())
            out.append((model.languages[best], float(scores[best]), bool(scores[best] >= model.threshold)))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return predict(text)


def held_out(id_col: str) -> Column:
    """A third of the ids, which the classifier never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learned from the labels of two thirds of them."""
    docs = table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
