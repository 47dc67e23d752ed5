"""Conform source rows to a target's declared column types and defaults.

A database coerces each bound value into its column type and fills unlisted
columns with their defaults. Here the coercion is ``try_cast``: a non-NULL
value that comes out NULL cannot be held by the target, and its row is set
aside with the reason ``bad_type`` instead of being loaded with a lost value.
Fractional numbers going into integer columns round halves away from zero,
as database casts do, rather than truncating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType)

from .constraints import REASON, TargetSpec

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (DecimalType, DoubleType, FloatType)


def convert(column: Column, source: DataType, target: DataType) -> Column:
    """A value converted the way a target column would store it; NULL if it cannot."""
    if source == target:
        return column
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        column = F.round(column, 0)
    return column.try_cast(target)


def conform(df: DataFrame, spec: TargetSpec, fill_defaults: bool = True,
            keep: list[str] | None = None) -> DataFrame:
    """Rows in target column order and types, with a ``_reason`` for bad values.

    Target columns the source does not supply take their declared default (or
    NULL; a callable default builds a column, such as the current time); generated columns are left out for the target to fill. An existing
    ``_reason`` is kept when already set, and ``keep`` names helper columns
    carried through unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out, bad = [], []
    for field in spec.schema.fields:
        name = field.name
        if name in types:
            value = convert(F.col(f"`{name}`"), types[name], field.dataType)
            bad.append(F.col(f"`{name}`").isNotNull() & value.isNull())
            out.append(value.alias(name))
        elif name in spec.generated:
            continue
        elif fill_defaults:
            default = spec.defaults.get(name)
            value = default() if callable(default) else F.lit(default)
            out.append(value.cast(field.dataType).alias(name))
    reason = F.lit(None).cast("string")
    if bad:
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        reason = F.when(any_bad, F.lit("bad_type")).otherwise(reason)
    if REASON in df.columns:
        reason = F.coalesce(F.col(REASON), reason)
    return df.select(*out, *(keep or []), reason.alias(REASON))
