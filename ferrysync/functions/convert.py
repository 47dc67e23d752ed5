"""Opt-in value conversions of the readers, as column expressions.

* ``bytes_to_text`` turns a byte-valued cell back into text without altering
  any character; bytes that are not valid UTF-8 are flagged, not replaced.
* ``timestamp_to_text`` renders wall-clock time to the whole second, cutting
  the fraction (never rounding) and applying no time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_SECONDS = "yyyy-MM-dd HH:mm:ss"


def bytes_to_text(column: Column) -> Column:
    """Bytes reinterpreted as UTF-8 text, exactly; NULL stays NULL."""
    return column.cast("string")


def is_text(column: Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(column.cast("string"))


def timestamp_to_text(column: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the stored wall-clock time; the fraction is cut."""
    return F.date_format(column, WHOLE_SECONDS)


def text_to_bytes(column: Column) -> Column:
    """UTF-8 bytes of a text value."""
    return F.encode(column, "UTF-8")


def text_from_bytes(df, columns: list[str]):
    """Decode byte-valued columns to text; rows holding bytes that are not UTF-8 get ``_reason``.

    Valid bytes decode to exactly the characters they encode (no
    normalization, no trimming); invalid ones are reported with the reason
    ``not_text`` rather than replaced.
    """
    decoded = df.select(*[bytes_to_text(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns],
                        *[is_text(F.col(c)).alias(f"_ok_{c}") for c in columns])
    bad = F.lit(False)
    for c in columns:
        bad = bad | ~F.coalesce(F.col(f"_ok_{c}"), F.lit(True))
    return (decoded.withColumn("_reason", F.when(bad, F.lit("not_text")))
            .drop(*[f"_ok_{c}" for c in columns]))
