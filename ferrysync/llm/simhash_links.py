"""Near-duplicate texts by SimHash, found through segment bit counts.

A 64-bit fingerprint is mapped to the number of ones in each of its segments.
One differing bit changes one count by one, so the Manhattan distance of two
count vectors never exceeds the number of differing bits. Fingerprints are laid
out on the grid of their counts; grid cells within the allowed Manhattan
distance are joined, and the pairs that this lower bound leaves are verified by
counting the bits in which they differ.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferrysync.llm.shared import in_short_batches, local_roots, smallest_ids, staged, table

#: Segments of 16 bits: three span the grid, the last one orders the fingerprints of a cell.
SEGMENTS = 4
#: Fingerprints of one cell that a task holds together; a fuller cell is split.
CELL_ROWS = 4096
HASH_SEED = 42
#: The bits of every byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1, bitorder="little").astype("int64")


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxh64_intdigest(line, HASH_SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(line, "uint8") == 32)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(line)]
        hashes = [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:])]
    octets = np.array(hashes, "<u8").view("uint8").reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("bv,vi->bi", np.bincount(octets.ravel(), minlength=2048).reshape(8, 256), BITS)
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle_words: int) -> F.Column:
    """A column of SimHash fingerprints of the texts in column ``text``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(F.col(text).cast("binary"))


def _linked(a: np.ndarray, b: np.ndarray, most: int):
    """Positions of the pairs of two fingerprint arrays that differ in ``most`` bits or fewer."""
    tile = max(1, (1 << 18) // max(1, len(b)))
    for at in range(0, len(a), tile):
        i, j = np.nonzero(np.bitwise_count(a[at: at + tile, None] ^ b[None, :]) <= most)
        if len(i):
            yield i + at, j


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints with ``max_bits`` differing bits or fewer into groups.

    ``prints`` has distinct fingerprints ``fp``. Of the pairs found together
    only as many are returned as connect their group.
    """
    ones = [F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(0xFFFF)).alias(f"c{i}") for i in range(SEGMENTS)]
    grid = [f"c{i}" for i in range(SEGMENTS - 1)]
    counted = prints.select("fp", *ones)
    # At most 17 ** 3 cells exist, whatever the number of fingerprints.
    sizes = counted.groupBy(*grid).agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))
    cells = staged(counted.join(F.broadcast(sizes), grid)
                   .groupBy(*grid, F.expr("pmod(xxhash64(fp), parts)").alias("part"))
                   .agg(F.sort_array(F.collect_list(F.struct(f"c{SEGMENTS - 1}", "fp"))).alias("rows"))
                   .select(*grid, "part", F.col(f"rows.c{SEGMENTS - 1}").alias("ones"), F.col("rows.fp").alias("fps")),
                   "cells")
    steps = [d for d in product(range(-max_bits, max_bits + 1), repeat=SEGMENTS - 1)
             if sum(map(abs, d)) <= max_bits and d >= (0,) * (SEGMENTS - 1)]
    moves = F.array(*[F.struct(*[F.lit(x).alias(f"d{i}") for i, x in enumerate(d)]) for d in steps])
    left = (cells.withColumn("move", F.explode(moves))
            .select(*[(F.col(c) + F.col(f"move.d{i}")).alias(c) for i, c in enumerate(grid)],
                    F.expr(" + ".join(f"abs(move.d{i})" for i in range(SEGMENTS - 1))).alias("moved"),
                    F.col("part").alias("part_a"), F.col("ones").alias("ones_a"), F.col("fps").alias("fps_a"))
            .where(" AND ".join(f"{c} BETWEEN 0 AND 16" for c in grid)))
    met = left.join(cells, grid).where("moved > 0 OR part_a <= part")

    def verify(batches):
        for batch in batches:
            x = y = np.zeros(0, "int64")
            for r in batch.itertuples():
                a, b = np.asarray(r.fps_a, "int64"), np.asarray(r.fps, "int64")
                ones_a, ones_b = np.asarray(r.ones_a), np.asarray(r.ones)
                for n in np.unique(ones_a):
                    p, q = np.searchsorted(ones_a, [n, n + 1])
                    s, t = np.searchsorted(ones_b, [n - max_bits + r.moved, n + max_bits - r.moved + 1])
                    for i, j in _linked(a[p:q].view("uint64"), b[s:t].view("uint64"), max_bits):
                        x, y = local_roots(np.concatenate([x, a[p + i]]), np.concatenate([y, b[s + j]]))
            yield pd.DataFrame({"a": x, "b": y})

    return met.select("moved", "ones_a", "fps_a", "ones", "fps").mapInPandas(verify, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` differing bits or fewer.

    Texts are split into words at ASCII white space, with A-Z lower-cased; a
    text shorter than a shingle is one shingle. Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (smallest id
    reachable, its own included), one row per input row; other columns are
    ignored. Null, empty and blank texts have fingerprint zero and are linked
    like any other. Equal fingerprints are compared once. A group without any
    id has a null ``component_id``. An empty table gives an empty result.
    """
    rows = staged(in_short_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                              fingerprints(text_col, shingle_words).alias("fp")), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("id"))
    found = smallest_ids(prints.withColumnRenamed("fp", "node"), linked_fingerprints(prints, max_bits))
    return rows.join(found.withColumnRenamed("node", "fp"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of every group, all its columns unchanged.

    Rows that share an id are one document; so are those without an id.
    """
    groups = simhash_groups(docs, shingle_words, max_bits, id_col, text_col)
    stay = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(stay, docs[id_col].eqNullSafe(stay["doc_id"]), "left_semi")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 4-word shingles, fingerprints at most 4 bits apart."""
    return simhash_groups(table(spark, tables_dir, "documents"))
