"""Byte-level BPE encoding and decoding on padded matrices.

Texts are split by the vocabulary's pattern, and each distinct word of a batch
is encoded once. Words of similar length form the rows of a padded matrix of
token ids. In every round each row merges its leftmost pair of lowest rank and
closes the gap; rows without a known pair are finished and leave the matrix.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import in_short_batches, table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers, matrix cells at once, and the width from which rows are merged one by one.
WORD_MEMO, CELLS, WIDE = 300_000, 1 << 20, 512
NONE = np.int32(2**31 - 1)


class PairTable:
    """Ranks of mergeable token pairs in an open-addressing hash table that looks up whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[w[:i]] << 32 | ranks[w[i:]], r) for w, r in ranks.items() for i in range(1, len(w))
                 if w[:i] in ranks and w[i:] in ranks]
        keys, values = np.array(pairs, "int64").reshape(-1, 2).T
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, "int64")
        self.values = np.full(1 << self.bits, NONE, "int32")
        at, self.probes = self._home(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[at] == -1)
            free = free[np.unique(at[free], return_index=True)[1]]
            self.keys[at[free]], self.values[at[free]] = keys[free], values[free]
            rest = np.ones(len(keys), bool)
            rest[free] = False
            keys, values, at = keys[rest], values[rest], (at[rest] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype("int64")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NONE``; ids below 0 are padding."""
        keys = np.ascontiguousarray(left.astype("int64") << 32 | right)
        at = self._home(keys)
        out = np.where(self.keys[at] == keys, self.values[at], NONE)
        flat, keys, at, step = out.ravel(), keys.ravel(), at.ravel(), 0
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        while len(open_) and step < self.probes:
            step += 1
            spot = (at[open_] + step) & ((1 << self.bits) - 1)
            hit = self.keys[spot] == keys[open_]
            flat[open_[hit]] = self.values[spot[hit]]
            open_ = open_[~hit & (self.keys[spot] != -1)]
        flat[(left.ravel() < 0) | (right.ravel() < 0)] = NONE
        return flat.reshape(left.shape)


def _close_gap(rows: np.ndarray, at: np.ndarray, blank: int) -> np.ndarray:
    """Remove the element at position ``at`` of every row."""
    if len(rows) == 1:
        rows[0, at[0]: -1] = rows[0, at[0] + 1:]
        rows[0, -1] = blank
        return rows
    steps = np.arange(rows.shape[1])
    moved = np.take_along_axis(rows, np.minimum(steps + (steps >= at[:, None]), rows.shape[1] - 1), axis=1)
    moved[:, -1] = blank
    return moved


class ByteBpe:
    """A vocabulary of byte strings with merge ranks, as read from a rank file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.words = {rank: word for word, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], "int32")
        self.pairs = PairTable(self.ranks)
        self.known: dict[str, bytes] = {}  # ids of words, for all tasks that a Python worker runs
        self.split = regex.compile(PATTERN).findall

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of every word as little-endian unsigned 32-bit integers."""
        done, buckets = {}, {}
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                done[word] = np.array([self.ranks[raw]], "<u4").tobytes()
            else:
                buckets.setdefault((len(raw) - 1).bit_length(), []).append((word, raw))
        for bits, rows in buckets.items():
            step = 1 if 1 << bits > WIDE else CELLS >> bits
            for i in range(0, len(rows), step):
                self._merge(rows[i: i + step], done)
        return done

    def _merge(self, rows: list[tuple[str, bytes]], done: dict[str, bytes]) -> None:
        width = max(len(raw) for _, raw in rows)
        padded = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in rows), "uint8").reshape(-1, width)
        size = np.array([len(raw) for _, raw in rows])
        ids = np.where(np.arange(width) < size[:, None], self.bytes[padded], np.int32(-1))
        ranks, which = self.pairs.ranks(ids[:, :-1], ids[:, 1:]), np.arange(len(rows))
        while len(which):
            at = ranks.argmin(axis=1)
            line = np.arange(len(at))
            least = ranks[line, at]
            ended = least == NONE
            if ended.any():
                for i in np.flatnonzero(ended):
                    done[rows[which[i]][0]] = ids[i, : size[i]].astype("<u4").tobytes()
                ids, ranks, which, size, at, least = (x[~ended] for x in (ids, ranks, which, size, at, least))
                if not len(which):
                    return
                line = np.arange(len(at))
            ids[line, at] = least
            ids, ranks, size = _close_gap(ids, at + 1, -1), _close_gap(ranks, at, NONE), size - 1
            last = np.minimum(at, ranks.shape[1] - 1)
            ranks[line, last] = self.pairs.ranks(ids[line, at], ids[line, np.minimum(at + 1, width - 1)])
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.pairs.ranks(ids[inner, at[inner] - 1], ids[inner, at[inner]])


@cache
def vocabulary(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)


def encoded(text: str, rank_file: str) -> F.Column:
    """Token ids of the texts in column ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = vocabulary(rank_file)
        for texts in batches:
            split = [bpe.split(t or "") for t in texts]
            if len(bpe.known) > WORD_MEMO:
                bpe.known = {}
            known = bpe.known
            known |= bpe.encode_words(list(set().union(*split).difference(known)))
            yield pd.Series([b"".join(map(known.__getitem__, words)) for words in split])

    return encode(text)


def decoded(ids: str, rank_file: str) -> F.Column:
    """The bytes that the token ids in column ``ids`` stand for."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        word = vocabulary(rank_file).words.__getitem__
        for rows in batches:
            yield pd.Series([b"".join(map(word, np.frombuffer(ids, "<u4").tolist())) for ids in rows])

    return decode(ids)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text of ``documents`` with the multilingual byte-level vocabulary and decode it again.

    Returns the number of tokens and the SHA-256 of the ids and of the decoded bytes.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = in_short_batches(table(spark, tables_dir, "documents")).select("doc_id", encoded("text", rank_file).alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded("ids", rank_file), 256)
                      .alias("decoded_sha256"))
