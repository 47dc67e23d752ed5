"""Declared schemas and constraints of the tables the jobs load.

Spark schemas carry types only; the keys, NOT NULL promises, length limits
and defaults below are what the relational targets enforce.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ..operators.constraints import TargetSpec, UniqueKey
from ..session import new_work_dir
from ..sinks.files import FileTarget
from ..sources.files import table_path

USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("status", T.ByteType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Users target: id primary key; username and email unique ignoring case.
USERS_KEYS = (UniqueKey(("id",)), UniqueKey(("username",), True), UniqueKey(("email",), True))
USERS_NOT_NULL = ("username", "email", "password", "created_at", "updated_at")
# Character limits of the users target's text columns.
USERS_MAX_LENGTH = {"username": 50, "email": 100, "password": 255, "full_name": 100, "phone": 20}

USERS_TARGET = TargetSpec(USERS_SCHEMA, USERS_KEYS, USERS_NOT_NULL, USERS_MAX_LENGTH)

# A backup copy of users: only id is unique, limits as the users target.
USERS_BACKUP = TargetSpec(USERS_SCHEMA, (UniqueKey(("id",)),), USERS_NOT_NULL, USERS_MAX_LENGTH)

# Users keyed on id alone, no other constraint.
USERS_BY_ID = TargetSpec(USERS_SCHEMA, (UniqueKey(("id",)),))

PG_USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

# Line items: one row per (order, line number); a NULL part counts as a value.
LINEITEM_TARGET = TargetSpec(LINEITEM_SCHEMA, (UniqueKey(("l_orderkey", "l_linenumber"), nulls_distinct=False),))


def file_target(spark: SparkSession, label: str, spec: TargetSpec, name: str,
                base: str | None = None, fmt: str = "parquet") -> FileTarget:
    """A file target in a fresh folder under the checkpoint root.

    ``base`` is an existing table the target starts from; it is read in place
    and never modified.
    """
    return FileTarget(spark, new_work_dir(spark, label), spec, name=name, fmt=fmt, base=base)


def seeded_target(spark: SparkSession, tables_dir: str, table: str, spec: TargetSpec,
                  label: str) -> FileTarget:
    """A target whose first version is an existing table of the tables folder."""
    return file_target(spark, label, spec, name=table, base=table_path(tables_dir, table))
