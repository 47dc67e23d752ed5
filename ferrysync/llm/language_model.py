"""Document scores from a masked language model that sees both neighbours of every word.

Words belong to classes: the most frequent ones have a class each, the others
share classes by their endings. A small network, trained in numpy, predicts the
class of a masked word from the classes on both sides; the word then follows
from its frequency within the class. The network learns from the counts of all
(left, masked, right) class triples of the corpus, so nothing is sampled and
the driver sees a table whose size depends on the number of classes only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import in_short_batches, staged, table

#: Classes in all (0 stands for the ends of a text), those of single words, and words with a frequency of their own.
CLASSES, SINGLE, WORDS = 64, 40, 20_000
EMBEDDING, HIDDEN, STEPS, RATE = 16, 48, 400, 0.02
#: Words that a task counts or remembers before it starts anew.
WORD_MEMO = 300_000


def ending_class(word: str) -> int:
    return SINGLE + crc32(word[-2:].encode()) % (CLASSES - SINGLE)


class WordIds(dict):
    """Ids of words: the frequent ones by rank, all others by the class of their ending."""

    def __missing__(self, word: str) -> int:
        if len(self) > WORD_MEMO:
            for other in [w for w, i in self.items() if i >= WORDS]:
                del self[other]
        self[word] = WORDS + ending_class(word)
        return self[word]

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, words), "int32", len(words))


class MaskedModel(NamedTuple):
    words: list[str]  # frequent words by rank
    class_of: np.ndarray  # of each id
    word_log: np.ndarray  # log-probability of each id's word within its class
    class_log: np.ndarray  # log-probability of a class between two others: [left, masked, right]


def _ids(words: list[str]) -> WordIds:
    return WordIds((w, i) for i, w in enumerate(words))


def _classes(words: list[str]) -> np.ndarray:
    """Class of every id: frequent words, room for words up to ``WORDS``, then one id for each class."""
    first = [1 + i if i < SINGLE - 1 else ending_class(w) for i, w in enumerate(words)]
    return np.array(first + [0] * (WORDS - len(words)) + list(range(CLASSES)), "int32")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every lower-cased word occurs in column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for rows in batches:
            for text in rows["text"]:
                counts.update((text or "").lower().split())
            if len(counts) > WORD_MEMO:
                yield pd.DataFrame(list(counts.items()), columns=["word", "n"])
                counts = Counter()
        yield pd.DataFrame(list(counts.items()), columns=["word", "n"])

    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def context_counts(texts: DataFrame, words: list[str]) -> np.ndarray:
    """How often every class stands between two others in column ``text``: ``[left, masked, right]``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, class_of, counts = _ids(words), _classes(words), np.zeros(CLASSES ** 3, "int64")
        for rows in batches:
            keys = [np.zeros(0, "int64")]
            for text in rows["text"]:
                c = np.pad(class_of[ids.of(text)], 1).astype("int64")
                keys.append((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:])
            counts += np.bincount(np.concatenate(keys), minlength=CLASSES ** 3)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"key": seen, "n": counts[seen]})

    found = texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES ** 3)
    counts[found["key"].to_numpy("int64")] = found["n"]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def train_network(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Log-probabilities ``[left, masked, right]`` of a network fitted to ``counts`` by gradient descent."""
    rng = np.random.default_rng(seed)
    target = counts.transpose(0, 2, 1).reshape(-1, CLASSES)
    weight = target.sum(axis=1, keepdims=True) / max(1, counts.sum())
    target = target / max(1, counts.sum())
    left, right = np.divmod(np.arange(CLASSES ** 2), CLASSES)
    shapes = [(CLASSES, EMBEDDING), (CLASSES, EMBEDDING), (2 * EMBEDDING, HIDDEN), (1, HIDDEN), (HIDDEN, CLASSES), (1, CLASSES)]
    params = [rng.normal(0, 0.3, s) for s in shapes]
    mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 2):
        before, after, w1, b1, w2, b2 = params
        seen = np.hstack([before[left], after[right]])
        hidden = np.tanh(seen @ w1 + b1)
        logits = hidden @ w2 + b2
        logits -= logits.max(axis=1, keepdims=True)
        logp = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        if step > STEPS:
            return logp.reshape(CLASSES, CLASSES, CLASSES).transpose(0, 2, 1)
        error = np.exp(logp) * weight - target
        back = error @ w2.T * (1 - hidden ** 2)
        inputs = (back @ w1.T).reshape(CLASSES, CLASSES, 2 * EMBEDDING)
        grads = [inputs[:, :, :EMBEDDING].sum(axis=1), inputs[:, :, EMBEDDING:].sum(axis=0), seen.T @ back,
                 back.sum(axis=0, keepdims=True), hidden.T @ error, error.sum(axis=0, keepdims=True)]
        for p, g, m, s in zip(params, grads, mean, square):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= RATE * (1 - step / (STEPS + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-9)


def fit_masked_model(docs: DataFrame, text_col: str = "text") -> MaskedModel:
    """Fit the model to every text of ``docs``."""
    texts = in_short_batches(docs).select(F.col(text_col).alias("text"))
    counts = staged(word_counts(texts), "words")
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    words, class_of = [r.word for r in top], _classes([r.word for r in top])
    # Words beyond the frequent ones count as often as they do on average.
    total, kinds = counts.agg(F.sum("n"), F.count("*")).first()
    contexts = context_counts(texts, words)
    in_class = np.maximum(contexts.sum(axis=(0, 2)), 1)
    own = np.array([r.n for r in top], float)
    known = np.bincount(class_of[: len(top)], own, minlength=CLASSES)
    repeats = max(1.0, ((total or 0) - own.sum()) / max(1, kinds - len(top)))  # mean count of such a word
    rare = np.minimum(repeats, np.maximum(in_class - known, 0.5))
    each = np.concatenate([own, np.ones(WORDS - len(top)), rare])
    return MaskedModel(words, class_of, np.log(np.minimum(1, each / in_class[class_of])), train_network(contexts))


def text_scores(text: str, model: MaskedModel) -> F.Column:
    """Number of words and summed log-probability of the texts in column ``text``; 0 and 0 for a text without words."""
    @F.pandas_udf("n_tokens long, log_likelihood double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = _ids(model.words)
        for texts in batches:
            out = []
            for text in texts:
                at = ids.of(text)
                c = np.pad(model.class_of[at], 1)
                out.append((len(at), float(model.word_log[at].sum() + model.class_log[c[:-2], c[1:-1], c[2:]].sum())))
            yield pd.DataFrame(out, columns=["n_tokens", "log_likelihood"])

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every text of ``documents`` is, each word judged by both its neighbours.

    The mean per word is null for a text without words.
    """
    docs = table(spark, tables_dir, "documents")
    model = fit_masked_model(docs)
    return (docs.select("doc_id", text_scores("text", model).alias("s")).select("doc_id", "s.*")
            .withColumn("mean_log_likelihood", F.expr("try_divide(log_likelihood, n_tokens)")))
