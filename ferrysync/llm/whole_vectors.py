"""Vectors as whole numbers, and exact sums of whole numbers over all rows of a table.

Arrays of 64-bit integers serve as long as every result fits them; wider
values are kept as Python's integers, which have no bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a digit. A long holds the sum of that digit over eight million tasks.
DIGIT = 40
SUMS = "cell long, digit int, total long"


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id``, ``vector`` and the columns ``others`` of rows whose vector is not null and has finite components only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others))


def widest(vectors: DataFrame) -> int:
    """Components of the longest vector."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def scaled(vectors: Iterable, scale: int, width: int, room: float) -> np.ndarray:
    """``floor(scale * component)`` of all vectors as rows of ``width``; components that a vector lacks are 0.

    The rows are 64-bit integers if none is larger than ``room``, else Python's.
    """
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    small = np.abs(rows).max(initial=0) * scale < room
    if small:
        return np.floor(rows * scale).astype("int64")
    parts = [[value.as_integer_ratio() for value in row] for row in rows.tolist()]
    return np.array([[scale * a // b for a, b in row] for row in parts], object).reshape(rows.shape)


def as_digits(totals: Iterable[int]) -> pd.DataFrame:
    """Whole numbers of any size, one for each cell, as rows of ``SUMS``."""
    rows = []
    for cell, value in enumerate(totals):
        value, digit = int(value), 0
        while not -(1 << DIGIT) < value < 1 << DIGIT:
            rows.append((cell, digit, value & ((1 << DIGIT) - 1)))
            value, digit = value >> DIGIT, digit + 1
        rows.append((cell, digit, value))
    return pd.DataFrame(rows, columns=["cell", "digit", "total"])


def summed(parts: DataFrame) -> dict[int, int]:
    """The exact sum of every cell over all rows of ``SUMS``; there are as many cells as the caller names, whatever the rows."""
    totals: dict[int, int] = defaultdict(int)
    for cell, digit, total in parts.groupBy("cell", "digit").agg(F.sum("total")).collect():
        totals[cell] += total << (DIGIT * digit)
    return totals


def long_or_none(values: Iterable[int]) -> Iterator[int | None]:
    """The values, and None for those that a long can't hold."""
    return (int(v) if -(1 << 63) <= v < 1 << 63 else None for v in values)
