"""Column selection and mapping between a reader and a writer.

Readers list the columns they read (``[]`` or ``['*']`` for all); writers list
the target columns the values go to, by position. Which names resolve depends
on the source's quoting rules:

* ``insensitive`` -- names are matched ignoring case (MySQL, files);
* ``fold_lower`` -- unquoted names fold to lower case (PostgreSQL);
* ``exact`` -- quoted names must match exactly (Oracle).

Every check here runs on schemas only, so a width or name error surfaces
before any pre-load step or write.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_$#]*$")


class MappingError(ValueError):
    """A column list that cannot be applied; raised before any write."""


def is_wildcard(columns) -> bool:
    return not columns or any(c.strip() == "*" for c in columns)


def resolve_name(name: str, available: list[str], rule: str = "insensitive") -> str:
    """The source column an identifier names, under a quoting rule."""
    if rule == "exact":
        if name in available:
            return name
    elif rule == "fold_lower":
        if name.lower() in available:
            return name.lower()
    else:
        matches = [c for c in available if c.lower() == name.lower()]
        if len(matches) == 1:
            return matches[0]
    raise MappingError(f"column {name!r} does not exist; available: {available}")


def project(df: DataFrame, columns, rule: str = "insensitive") -> DataFrame:
    """Select the reader's columns in the listed order.

    A list that is empty or contains ``*`` anywhere keeps every column in
    ordinal order. Entries that are not plain identifiers are SQL expressions
    (``upper(username) as username_upper``).
    """
    if is_wildcard(columns):
        return df.select(*df.columns)
    out = []
    for entry in columns:
        entry = entry.strip()
        if _IDENT.match(entry):
            source = resolve_name(entry, df.columns, rule)
            out.append(F.col(f"`{source}`").alias(source if rule != "fold_lower" else entry.lower()))
        else:
            out.append(F.expr(entry))
    return df.select(*out)


def check_widths(reader_columns: list[str], writer_columns: list[str]) -> None:
    """Positional mapping needs one writer column per reader column."""
    if not writer_columns:
        raise MappingError("writer column list is empty")
    if len(reader_columns) != len(writer_columns):
        raise MappingError(
            f"column count mismatch: reader has {len(reader_columns)}, "
            f"writer has {len(writer_columns)}")


def map_by_position(df: DataFrame, writer_columns: list[str]) -> DataFrame:
    """The i-th source value goes to the i-th writer column."""
    check_widths(df.columns, writer_columns)
    return df.toDF(*writer_columns)


def inherit_columns(df: DataFrame, writer_columns) -> DataFrame:
    """A writer with no list, or ``*``, takes the reader's names; a list wins."""
    if is_wildcard(writer_columns):
        return df
    return map_by_position(df, list(writer_columns))


def match_target_names(names: list[str], target_columns: list[str]) -> list[str]:
    """Writer names matched to target columns ignoring letter case."""
    return [resolve_name(n, target_columns, "insensitive") for n in names]


def resolve_wildcard(source_columns: list[str], target_columns: list[str]) -> str:
    """How a wildcard source maps onto a target: 'by_name' or 'by_position'.

    By name when the target has every source name ignoring case, else by
    position when the widths agree; otherwise the mapping fails.
    """
    lowered = {c.lower() for c in target_columns}
    if all(c.lower() in lowered for c in source_columns):
        return "by_name"
    if len(source_columns) == len(target_columns):
        return "by_position"
    raise MappingError(
        f"cannot map {len(source_columns)} source columns onto target columns {target_columns}")


def apply_wildcard(df: DataFrame, target_columns: list[str]) -> DataFrame:
    """Rename and reorder a wildcard source into target column order."""
    how = resolve_wildcard(df.columns, target_columns)
    if how == "by_position":
        return df.toDF(*target_columns)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{by_lower[t.lower()]}`").alias(t)
                       for t in target_columns if t.lower() in by_lower])
