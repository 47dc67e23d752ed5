"""Quality rules for texts: plain counts and repetition within a text, found with suffix arrays of its words.

The suffixes of a text are sorted by doubling: ranks by the first word, then by
two, four and so on, until no two are equal. Neighbours in that order give the
longest common prefixes. A stretch of suffixes that share a prefix which their
neighbours outside it lack is an interval, and its prefix a repeated passage;
it is maximal if the words before it differ, too. A text fails if such passages
cover too much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import in_short_batches, table

WHITE_SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
#: Words of a window whose repetition the plain rule counts, the fewest words of a text, and the largest share of repeated words.
WINDOW, FEWEST_WORDS, MOST_REPEATED = 8, 20, 0.30
#: Words of a passage that counts as repeated, the largest share of words in such passages, and the longest one allowed.
PASSAGE, MOST_COVERED, LONGEST = 5, 0.30, 60


def _sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; the last ranks are all different.

    ``words`` holds the numbers of words of several texts, equal only within a text, and ``ends`` where each one's text ends.
    """
    n = len(words)
    kind = "int32" if n < 2**31 - 1 else "int64"
    at, key, rank, levels, width = np.arange(n), words.astype("int64"), np.zeros(n, kind), [], 0
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        place = np.arange(len(at))
        old = rank[at]
        begins = lambda x: np.maximum.accumulate(np.where(np.diff(x, prepend=x[0] - 1) != 0, place, 0))
        first = begins(key)
        rank = rank.copy()
        rank[at] = old + (first - begins(old))
        levels.append(rank)
        tied = np.bincount(first, minlength=len(at))[first] > 1
        at, width = at[tied], max(1, 2 * width)
        after = at + width
        inside = after < ends[at]
        key = rank[at].astype("int64") * (n + 1) + np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
    return levels


def _common_prefixes(levels: list[np.ndarray], order: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Words that each suffix shares with the one before it in ``order``; 0 where they are fewer than ``least``."""
    shared = np.zeros(len(order), "int64")
    start = min(max(least, 1).bit_length() - 1, len(levels) - 1)
    pair = 1 + np.flatnonzero(levels[start][order[1:]] == levels[start][order[:-1]])
    a, b, length = order[pair - 1].astype("int64"), order[pair].astype("int64"), np.zeros(len(pair), "int64")
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        inside = (x < ends[a]) & (y < ends[b])
        same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        length[same] += 1 << k
    shared[pair] = np.where(length >= least, length, 0)
    return shared


def _maximal_repeats(order: np.ndarray, shared: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of maximal repeated passages, from the intervals of common prefixes.

    ``before`` tells the word before each suffix, and a number of its own at the
    start of a text. A start is named once, with the longest passage that
    starts there; the intervals around it are shorter and lie within.
    """
    starts, lengths = [], []
    open_: list[tuple[int, list[int], int | None]] = []  # length, starts, the word before all of them if it is one
    after = np.append(shared[1:], 0)
    run = np.flatnonzero((shared > 0) | (after > 0))
    for at, word, height in zip(order[run].tolist(), before[run].tolist(), after[run].tolist()):
        if not open_ or height > open_[-1][0]:
            open_.append((height, [at], word))
            continue
        length, inside, same = open_.pop()
        inside.append(at)
        same = same if same == word else None
        while height < length:
            if same is None:
                starts += inside
                lengths += [length] * len(inside)
            if open_ and open_[-1][0] >= height:
                length, inside, other = open_.pop()
                same = same if same == other else None
            else:
                length, inside = height, []
        if length:
            open_.append((length, inside, same))
    return np.array(starts, "int64"), np.array(lengths, "int64")


def repeats(texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """For every list of words: words in repeated windows, words in repeated passages, and the longest passage's words."""
    sizes = np.array([len(t) for t in texts], "int64")
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], "int64")
    text, ends = np.repeat(np.arange(len(texts)), sizes), np.repeat(np.cumsum(sizes), sizes)
    starts = lengths = np.zeros(0, "int64")
    if len(words):
        levels = _sorted_suffixes(text * len(numbers) + words, ends)
        order = np.argsort(levels[-1])
        first = np.diff(text, prepend=-1) != 0
        before = np.where(first, -1 - np.arange(len(words)), np.roll(words, 1))
        starts, lengths = _maximal_repeats(order, _common_prefixes(levels, order, ends, PASSAGE), before[order])
    longest = np.zeros(len(texts), "int64")
    np.maximum.at(longest, text[starts], lengths)

    def covered(least: int) -> np.ndarray:
        edges = np.zeros(len(words) + 1, "int64")
        np.add.at(edges, starts[lengths >= least], 1)
        np.add.at(edges, (starts + lengths)[lengths >= least], -1)
        return np.bincount(text, np.cumsum(edges)[:-1] > 0, len(texts)).astype("int64")

    return zip(covered(WINDOW).tolist(), covered(PASSAGE).tolist(), longest.tolist())


def repetition_of(text: str) -> Column:
    """Repetition within each text of column ``text``: ``n_words``, ``n_repeat_words``, ``n_passage_words`` and ``longest_repeat``.

    Words are what white space of ASCII parts. ``n_repeat_words`` counts those
    in windows of ``WINDOW`` words that the text holds twice or more,
    ``n_passage_words`` those in maximal repeated passages of ``PASSAGE`` words
    or more, whose longest one has ``longest_repeat`` words. Every occurrence
    counts, the first included.
    """
    @F.pandas_udf("n_words long, n_repeat_words long, n_passage_words long, longest_repeat long")
    def find(texts: pd.Series) -> pd.DataFrame:
        words = [(t or "").encode().split() for t in texts]
        return pd.DataFrame([(len(w), *found) for w, found in zip(words, repeats(words))],
                            columns=["n_words", "n_repeat_words", "n_passage_words", "longest_repeat"])

    return find(text)


def judged_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text and whether it is ``kept``, one row per input row; other columns are ignored.

    ``word_chars`` counts the characters of words, ``n_symbols`` those of
    ``SYMBOLS``, and ``n_dup_lines`` lines with a word that equal an earlier
    line. A text fails the plain rules (``base_failed``) with fewer than
    ``FEWEST_WORDS`` words or a share of repeated words above
    ``MOST_REPEATED``. Of the others it fails if repeated passages cover more
    than ``MOST_COVERED`` of its words or the longest has over ``LONGEST``
    words. A null text counts as empty and fails; equal texts get equal
    verdicts. An empty table gives an empty result.
    """
    without = lambda text, signs: F.length(text) - F.length(F.translate(text, signs, ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    rows = (in_short_batches(docs).select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("found", repetition_of("text")).withColumn("lines", lines))
    share = lambda words, most: F.col(words) > most * F.col("n_words")
    return (rows.select("doc_id", "found.n_words", (F.length("text") - without("text", WHITE_SPACE)).cast("long").alias("word_chars"),
                        without("text", SYMBOLS).cast("long").alias("n_symbols"),
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                        "found.n_repeat_words", "found.n_passage_words", "found.longest_repeat")
            .withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                        | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~share("n_passage_words", MOST_COVERED)
                        & (F.col("longest_repeat") <= LONGEST)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` the quality rules keep, with the counts behind each verdict."""
    return judged_texts(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_passage_words", "longest_repeat")
