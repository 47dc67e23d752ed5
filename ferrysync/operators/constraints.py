"""Target declarations and the row checks they imply.

Spark schemas carry no keys, NOT NULL promises or length limits, yet a loader
has to know them to predict which rows a constrained target refuses. A
``TargetSpec`` declares them once; the operators derive every check from it as
plain column expressions, so the checks run inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REASON = "_reason"


@dataclass(frozen=True)
class UniqueKey:
    """A unique key over one or more columns.

    ``fold_case`` compares text after lower-casing, as a case-insensitive
    collation does. A key value with any NULL part never collides, unless
    ``nulls_distinct`` is off: then NULL parts compare equal, as grouping does.
    """

    columns: tuple[str, ...]
    fold_case: bool = False
    nulls_distinct: bool = True

    @property
    def name(self) -> str:
        return "_".join(self.columns)

    def value(self) -> Column:
        parts = [F.lower(F.col(c)) if self.fold_case else F.col(c) for c in self.columns]
        if not self.nulls_distinct:
            return F.struct(*parts)
        if len(parts) == 1:
            return parts[0]
        all_present = F.lit(True)
        for c in self.columns:
            all_present = all_present & F.col(c).isNotNull()
        return F.when(all_present, F.struct(*parts))


@dataclass(frozen=True)
class TargetSpec:
    """Columns, types and constraints of a load target."""

    schema: StructType
    keys: tuple[UniqueKey, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    generated: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def primary(self) -> UniqueKey | None:
        return self.keys[0] if self.keys else None

    def without_keys(self) -> "TargetSpec":
        return TargetSpec(self.schema, (), self.not_null, self.max_length,
                          self.defaults, self.generated)


def key_column(key: UniqueKey) -> str:
    return f"_k_{key.name}"


def with_key_values(df: DataFrame, keys: tuple[UniqueKey, ...]) -> DataFrame:
    """Add one comparable value column per unique key."""
    return df.select("*", *[k.value().alias(key_column(k)) for k in keys])


def violation_reason(spec: TargetSpec, columns: list[str] | None = None) -> Column:
    """The first constraint a row breaks: 'not_null', then 'too_long'; else NULL.

    Lengths are counted in characters, blanks included, so a Chinese name
    counts one per character.
    """
    present = set(columns) if columns is not None else set(spec.columns)
    nulls = [F.col(c).isNull() for c in spec.not_null if c in present]
    longs = [F.char_length(F.col(c)) > F.lit(n) for c, n in spec.max_length.items() if c in present]
    reason = F.lit(None).cast("string")
    if longs:
        reason = F.when(_any(longs), F.lit("too_long")).otherwise(reason)
    if nulls:
        reason = F.when(_any(nulls), F.lit("not_null")).otherwise(reason)
    return reason


def missing_required(spec: TargetSpec, supplied: list[str]) -> list[str]:
    """NOT NULL target columns that the load neither supplies nor defaults."""
    return [c for c in spec.not_null
            if c not in supplied and c not in spec.defaults and c not in spec.generated]


def tag_violations(df: DataFrame, spec: TargetSpec) -> DataFrame:
    """Add the ``_reason`` column for NOT NULL and length violations."""
    return df.withColumn(REASON, violation_reason(spec, df.columns))


def _any(conditions: list[Column]) -> Column:
    """OR of the conditions; an unknown part never makes the row violate."""
    out = F.coalesce(conditions[0], F.lit(False))
    for c in conditions[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out
