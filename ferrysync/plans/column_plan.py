"""Find the column types that a target table needs for a source's values, before the table exists."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.files import read_table

#: Rows that are searched for a repeated value before all rows are.
SEARCHED_FIRST = 100_000
OTHER_TYPES = {T.DoubleType: "DOUBLE PRECISION", T.FloatType: "REAL", T.TimestampNTZType: "TIMESTAMP"}
NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)

TARGET_COLUMN_PLAN = ("table_name string, column_name string, position int, nullable boolean, can_be_key boolean, max_chars int, "
                      "max_bytes int, whole_digits int, fraction_digits int")


def repeating_columns(df: DataFrame, columns: list[str]) -> set[str]:
    """Those of ``columns`` in which a value occurs twice; NULL counts as no value."""
    if not columns:
        return set()
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("string").alias("v"))
                                 for i, c in enumerate(columns)])).alias("x")
    found = df.select(values).select("x.*").where("v IS NOT NULL").groupBy("i", "v").count().where("count > 1")
    return {columns[r.i] for r in found.select("i").distinct().collect()}


def column_widths(df: DataFrame, table_name: str) -> DataFrame:
    """One row for each column of ``df``: whether it has NULLs or can be the key, and the widths that hold every value.

    Texts get characters and UTF-8 bytes, whole and decimal numbers the digits
    before and after the point. Columns that repeat a value within some rows
    are ruled out as keys by these; only the others are compared over all rows.
    """
    spark, aggregates = df.sparkSession, []
    for i, field in enumerate(df.schema.fields):
        column, none = F.col(f"`{field.name}`"), F.lit(None).cast("int")
        chars = size = whole = fraction = none
        if isinstance(field.dataType, T.StringType):
            chars, size = F.max(F.char_length(column)), F.max(F.octet_length(column))
        elif isinstance(field.dataType, NUMBERS):
            whole, fraction = map(F.max, _digits(column, field.dataType))
        aggregates += [(F.count(F.when(column.isNull(), 1)) > 0).alias(f"null{i}"), chars.alias(f"chars{i}"), size.alias(f"bytes{i}"),
                       whole.alias(f"whole{i}"), fraction.alias(f"fraction{i}")]
    found = df.agg(*aggregates).first()
    full = [c for i, c in enumerate(df.columns) if not found[f"null{i}"]]
    likely = [c for c in full if c not in repeating_columns(df.limit(SEARCHED_FIRST), full)]
    keys = set(likely) - repeating_columns(df, likely)
    rows = [(table_name, c, i + 1, found[f"null{i}"], c in keys, *[found[f"{w}{i}"] for w in ("chars", "bytes", "whole", "fraction")])
            for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, TARGET_COLUMN_PLAN)


def _digits(number: Column, kind: T.DataType) -> tuple[Column, Column]:
    """Digits before the point without leading zeros, and after it without trailing ones."""
    places = kind.scale if isinstance(kind, T.DecimalType) else 0
    size = F.abs(number.cast(f"decimal(38,{places})"))
    whole = F.floor(size).cast("decimal(38,0)")
    fraction = F.substring_index(F.to_char(size % F.lit(Decimal(1)), F.lit("0." + "9" * places)), ".", -1) if places else F.lit("")
    return (F.char_length(F.ltrim(whole.cast("string"), F.lit("0"))),
            F.when(number.isNotNull(), F.char_length(F.rtrim(fraction, F.lit("0")))))


def create_statement(plan: list, schema: T.StructType, table_name: str) -> str:
    """A statement that creates a table for the columns of ``column_widths``; the first column that can be the key is it."""
    lines, key = [], next((r.column_name for r in plan if r.can_be_key), None)
    for r, field in zip(plan, schema.fields):
        if isinstance(field.dataType, T.StringType):
            kind = f"VARCHAR({max(1, r.max_chars or 0)})"
        elif isinstance(field.dataType, NUMBERS):
            kind = f"DECIMAL({max(1, (r.whole_digits or 0) + (r.fraction_digits or 0))}, {r.fraction_digits or 0})"
        else:
            kind = OTHER_TYPES.get(type(field.dataType), field.dataType.simpleString().upper())
        lines.append(f'"{r.column_name}" {kind}{"" if r.nullable else " NOT NULL"}')
    if key:
        lines.append(f'PRIMARY KEY ("{key}")')
    return f'CREATE TABLE "{table_name}" ({", ".join(lines)})'


def target_column_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column widths and possible keys of the third database's users and of the account extract."""
    return reduce(DataFrame.unionByName, [column_widths(read_table(spark, tables_dir, t), t) for t in ("ora_users", "cons_accounts")])
