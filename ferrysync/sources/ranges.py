"""Read a source in disjoint ascending ranges of a key, with one scan of its data.

Spark finds the range bounds from a sample of bounded size, so the key may have
any type that can be ordered, and moves every row once to the range it falls in.
Ranges cover every value, NULL included: no row is lost at a range edge or
doubled, whatever their number. A database table is read in ranges by
``JdbcEndpoint.read``, where each range is a query of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = "_row_position"


def in_key_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """``df`` with one partition for each of ``ranges`` ascending ranges of ``key``.

    Rows with a NULL key come first. A key need not be unique, and a value that
    very many rows hold spans several ranges, so no task gets all of them.
    """
    return (df.withColumn(ROW, F.monotonically_increasing_id())
            .repartitionByRange(max(1, ranges), F.col(f"`{key}`"), F.col(ROW)).drop(ROW))


def ranges_for_batch(df: DataFrame, batch: int) -> int:
    """How many ranges give about ``batch`` rows each."""
    return max(1, math.ceil(df.count() / batch))
