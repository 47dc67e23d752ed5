"""Compression of vectors to short codes, with nearest entries found through pivots.

Vectors become whole numbers and are cut into parts; each part is replaced by
the nearest entry of its position's codebook, and the entries move to the mean
of their parts, round by round. The distances from every part to a few fixed
pivots are computed once. In each round the distances from pivots to entries
give lower bounds by the triangle inequality: entries are tried in the order of
their bounds, and those whose bound exceeds the best distance so far are never
evaluated. All sums and distances that decide are exact whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import staged, table
from ferrysync.llm.whole_vectors import SUMS, as_digits, finite_vectors, long_or_none, scaled, summed, widest

#: Whole steps of a component's unit, parts of a vector, entries of a codebook, rounds, and pivots of each part position.
STEPS, PARTS, ENTRIES, ROUNDS, PIVOTS = 4096, 8, 16, 6, 4
#: Rounding that the bounds allow for, relative to the distances.
SLACK = 1e-12

Codebooks = np.ndarray  # part, entry, position within the part; whole numbers


def _parts(vectors: pd.Series, size: int) -> np.ndarray:
    """Whole vectors as row, part and position within the part."""
    room = math.sqrt(2**61 / (4 * PARTS * size))  # the squares of differences then fit 64 bits, summed over all parts
    return scaled(vectors, STEPS, PARTS * size, room).reshape(-1, PARTS, size)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances from each row of ``x`` to each of ``points``, rounded to doubles."""
    return np.sqrt(np.array([((x - p) ** 2).sum(axis=1) for p in points]).astype(float)).T


def pivots_of(entries: np.ndarray) -> np.ndarray:
    """``PIVOTS`` of the entries, each as far as can be from those before it."""
    chosen = [0]
    apart = _distances(entries, entries)
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(apart[:, chosen].min(axis=1).argmax()))
    return entries[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each row of ``x`` (the lowest of equally near ones) and its squared distance."""
    from_pivots = _distances(entries, pivots)
    bounds = np.zeros((len(x), len(entries)))
    for a, b in zip(to_pivots.T, from_pivots.T):
        np.maximum(bounds, np.abs(a[:, None] - b) - SLACK * (a[:, None] + b), out=bounds)
    order = bounds.argsort(axis=1, kind="stable")
    rows = np.arange(len(x))
    index = order[:, 0].copy()
    best = ((x - entries[index]) ** 2).sum(axis=1)
    for rank in range(1, len(entries)):
        entry = order[rows, rank]
        near = bounds[rows, entry] ** 2 * (1 - SLACK) <= best[rows].astype(float)
        rows, entry = rows[near], entry[near]  # the entries that follow in a row's order have no smaller bounds
        if not len(rows):
            break
        distance = ((x[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], entry[better]
    return index, best


def _assigned(rows: pd.DataFrame, books: Codebooks, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their entries and their squared distances."""
    x = _parts(rows["vector"], books.shape[2])
    to_pivots = np.stack(rows["to_pivots"]).reshape(len(rows), PARTS, -1)
    for part in range(PARTS):
        kind = object if object in (x.dtype, books.dtype) else x.dtype
        own = x[:, part].astype(kind)
        yield own, *nearest(own, to_pivots[:, part], books[part].astype(kind), pivots[part].astype(kind))


def _moved(rows: DataFrame, books: Codebooks, pivots: np.ndarray) -> Codebooks:
    """The codebooks after one round: each entry at the mean of its parts, rounded down; unused ones stay."""
    entries, size = books.shape[1:]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((PARTS, entries, size + 1), object)
        for batch in batches:
            for part, (x, index, _) in enumerate(_assigned(batch, books, pivots)):
                sums = np.zeros((entries, size + 1), x.dtype)
                np.add.at(sums, index, np.hstack([np.ones((len(x), 1), x.dtype), x]))
                totals[part] += sums
        yield as_digits(totals.ravel())

    totals = summed(rows.select("vector", "to_pivots").mapInPandas(add, SUMS))
    moved = books.astype(object)
    for part in range(PARTS):
        for entry in range(entries):
            at = (part * entries + entry) * (size + 1)
            if totals[at]:
                moved[part, entry] = [totals[at + 1 + k] // totals[at] for k in range(size)]
    return _narrowed(moved)


def _narrowed(whole: np.ndarray) -> np.ndarray:
    """64-bit integers where the squares of differences fit them, as for the vectors."""
    room = math.sqrt(2**61 / (4 * PARTS * max(1, whole.shape[-1])))
    return whole.astype("int64") if all(abs(v) < room for v in whole.ravel().tolist()) else whole.astype(object)


def coded_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> tuple[DataFrame, Codebooks]:
    """A code of ``PARTS`` bytes for every vector, and the codebooks that it refers to.

    Returns ``vec_id``, ``label``, ``code`` (an entry's index for each part, two
    hex digits each) and ``error`` (squared distance between the whole vector
    and what its code stands for; null where a long can't hold it), one row per
    vector; other columns are ignored. Vectors that are null or hold null or
    non-finite components are left out and count nowhere. Components that a
    vector lacks are 0, also those that fill up the last parts where the length
    is no multiple of ``PARTS``. The codebooks start as the vectors with the
    smallest ids, of equal ids the smaller vectors; there are fewer entries
    than ``ENTRIES`` if there are fewer vectors. Repeated rows all count and
    get equal codes. An empty table gives an empty result.
    """
    rows = finite_vectors(vectors, id_col, vector_col, F.col(label_col).alias("label"))
    size = max(1, math.ceil(widest(rows) / PARTS))
    first = [r.vector for r in rows.orderBy("id", "vector").limit(ENTRIES).select("vector").collect()]
    books = _narrowed(_parts(pd.Series(first, dtype=object), size).transpose(1, 0, 2))
    pivots = np.stack([pivots_of(entries) for entries in books]) if first else books

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _parts(batch["vector"], size)
            kind = object if object in (x.dtype, pivots.dtype) else x.dtype
            near = np.hstack([_distances(x[:, part].astype(kind), pivots[part].astype(kind)) for part in range(PARTS)])
            yield batch.assign(to_pivots=list(near))

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    rows = staged(rows.mapInPandas(measure, f"id {kinds['id']}, vector array<double>, label {kinds['label']}, "
                                            "to_pivots array<double>"), "measured-vectors")
    for _ in range(ROUNDS if first else 0):
        books = _moved(rows, books, pivots)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, index, distance = zip(*_assigned(batch, books, pivots))
            codes = np.stack(index, axis=1).astype("uint8")
            yield pd.DataFrame({"vec_id": batch["id"], "label": batch["label"], "code": [c.tobytes().hex() for c in codes],
                                "error": pd.array(list(long_or_none(sum(distance))), "Int64")})

    return rows.mapInPandas(encode, f"vec_id {kinds['id']}, label {kinds['label']}, code string, error long"), books


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors of ``embeddings`` with their errors, also summed over each label."""
    coded, books = coded_vectors(table(spark, tables_dir, "embeddings"))
    coded = staged(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
