"""Reader-side jobs: projections, filters, free queries, scans and previews.

Each job function takes ``(spark, tables_dir)`` and returns the rows the
reader delivers. Reads stay lazy, so filters and column lists reach the
Parquet scan. The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.convert import timestamp_to_text
from ..operators.conform import conform
from ..operators.constraints import REASON, TargetSpec, UniqueKey
from ..operators.mapping import inherit_columns, map_by_position
from ..session import new_work_dir
from ..sources.files import TableCatalog, read_table
from ..sources.incremental import newer_than
from ..sources.ranges import in_key_ranges
from ..sources.reader import ReaderSpec, load_source


def _read(spark: SparkSession, tables_dir: str, spec: ReaderSpec) -> DataFrame:
    return load_source(TableCatalog(spark, tables_dir), spec)


PROJECT_COLUMNS_SQL = """
SELECT full_name, id, upper(username) AS username_upper FROM app_users
"""


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reordered subset of user columns plus one expression column."""
    return _read(spark, tables_dir, ReaderSpec(
        table="app_users", columns=["full_name", "id", "upper(username) as username_upper"]))


EXPAND_WILDCARD_SQL = "SELECT * FROM pg_users"


def expand_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A column list containing '*' anywhere reads every column in table order."""
    return _read(spark, tables_dir, ReaderSpec(table="pg_users", columns=["email", "*"],
                                               name_rule="fold_lower"))


FILTER_WHERE_SQL = """
SELECT id, phone FROM app_users WHERE status = 1 AND phone LIKE '138%'
"""


def filter_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows for which a raw SQL predicate is true; unknown drops the row."""
    return _read(spark, tables_dir, ReaderSpec(
        table="app_users", columns=["id", "phone"], where="status = 1 and phone like '138%'"))


SQL_WITH_WHERE_SQL = """
SELECT id, username, status FROM app_users
WHERE (status = 0 OR status = 2) AND created_at >= TIMESTAMP '2025-01-01 00:00:00'
"""


def sql_with_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reader filter applied to a free query with OR, on a column it does not select."""
    return _read(spark, tables_dir, ReaderSpec(
        table="app_users",
        select_sql="select id, username, status from app_users where status = 0 or status = 2",
        where="created_at >= '2025-01-01 00:00:00'"))


MAP_COLUMNS_SQL = 'SELECT "ID" AS id, "NAME" AS username, "EMAIL" AS email FROM ora_users'


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns onto differently named writer columns, by position."""
    src = _read(spark, tables_dir, ReaderSpec(table="ora_users", columns=["ID", "NAME", "EMAIL"],
                                              name_rule="exact"))
    return map_by_position(src, ["id", "username", "email"])


INHERIT_COLUMNS_SQL = "SELECT username, id, status FROM app_users"


def inherit_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A writer list of '*' takes the reader's names and order."""
    src = _read(spark, tables_dir, ReaderSpec(table="app_users", columns=["username", "id", "status"]))
    return inherit_columns(src, ["*"])


PG_NAME_FOLDING_SQL = "SELECT id, username, email, age FROM pg_users"


def pg_name_folding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unquoted mixed-case names fold to lower case before they resolve."""
    return _read(spark, tables_dir, ReaderSpec(table="pg_users", columns=["ID", "UserName", "EMAIL", "Age"],
                                               name_rule="fold_lower"))


ORA_QUOTED_SCAN_SQL = 'SELECT "ID", "NAME", "EMAIL", "AGE" FROM ora_users'


def ora_quoted_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive quoted names; the number column keeps its exact decimal type."""
    return _read(spark, tables_dir, ReaderSpec(table="ora_users", columns=["ID", "NAME", "EMAIL", "AGE"],
                                               name_rule="exact"))


TIMESTAMP_TO_TEXT_SQL = """
SELECT id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at FROM app_users
"""


def timestamp_to_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation times as whole-second text."""
    users = read_table(spark, tables_dir, "app_users")
    return users.select("id", timestamp_to_text(F.col("created_at")).alias("created_at"))


# Target of the conversion job: age must fit a one-byte integer, status defaults to 1.
CONFORM_TARGET = TargetSpec(
    T.StructType([T.StructField("id", T.LongType()), T.StructField("username", T.StringType()),
                  T.StructField("email", T.StringType()), T.StructField("age", T.ByteType()),
                  T.StructField("status", T.ByteType()),
                  T.StructField("created_at", T.TimestampNTZType())]),
    (UniqueKey(("id",)),), defaults={"status": 1})

CONFORM_TO_TARGET_SQL = """
SELECT id, username, email, CAST(age AS TINYINT) AS age, CAST(1 AS TINYINT) AS status, created_at
FROM pg_users WHERE age IS NULL OR age BETWEEN -128 AND 127
"""


def conform_pg_users(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) pg_users rows conformed to the narrow target."""
    src = _read(spark, tables_dir, ReaderSpec(table="pg_users",
                                              columns=["id", "username", "email", "age", "created_at"]))
    tagged = conform(src, CONFORM_TARGET)
    accepted = tagged.where(F.col(REASON).isNull()).drop(REASON)
    return accepted, tagged.where(F.col(REASON).isNotNull())


def conform_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the narrow target can hold, converted to its types; the rest are written aside with a reason."""
    accepted, rejected = conform_pg_users(spark, tables_dir)
    rejected.write.parquet(new_work_dir(spark, "conform-rejects"))
    return accepted


SOURCE_COUNT_SQL = "SELECT count(*) AS n FROM app_users WHERE status = 0"


def source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows a job filtered on ``status = 0`` would move."""
    src = _read(spark, tables_dir, ReaderSpec(table="app_users", where="status = 0"))
    return src.agg(F.count(F.lit(1)).alias("n"))


TABLE_PROFILE_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 1) AS active,
       count(*) FILTER (WHERE status = 0) AS inactive,
       min(created_at) AS earliest, max(created_at) AS latest
FROM app_users
"""


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, active and disabled rows and the span of creation times, in one pass."""
    users = read_table(spark, tables_dir, "app_users")
    return users.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("status") == 1).alias("active"),
                     F.count_if(F.col("status") == 0).alias("inactive"),
                     F.min("created_at").alias("earliest"), F.max("created_at").alias("latest"))


ORDERED_PAGE_SQL = "SELECT id, username FROM app_users ORDER BY id LIMIT 100 OFFSET 200"


def ordered_page(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 100) -> DataFrame:
    """One page of users in ascending id order (a preview, never a full scan).

    Spark plans this as a top-k of ``page * size`` rows per partition, so it
    sorts nothing beyond the page.
    """
    users = read_table(spark, tables_dir, "app_users")
    return users.select("id", "username").orderBy("id").offset((page - 1) * size).limit(size)


INCREMENTAL_SCAN_SQL = """
SELECT id, username, email, max(id) OVER () AS next_mark FROM app_users WHERE id > 500
"""


def incremental_scan(spark: SparkSession, tables_dir: str, mark: int = 500) -> DataFrame:
    """Users after a stored id mark, capped at the mark the scan returns."""
    users = read_table(spark, tables_dir, "app_users").select("id", "username", "email")
    rows, next_mark = newer_than(users, "id", mark)
    return rows.withColumn("next_mark", F.lit(next_mark).cast("bigint"))


SQL_SOURCE_QUERY = """
select left(org_no, 5) as region, count(*) as accounts,
       count(distinct cons_id) as distinct_accounts, sum(contract_cap) as contract_cap
from cons_accounts group by left(org_no, 5)
"""
SQL_SOURCE_SQL = SQL_SOURCE_QUERY


def sql_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A free query as the source: accounts grouped by region on Spark SQL."""
    return _read(spark, tables_dir, ReaderSpec(table="cons_accounts", select_sql=SQL_SOURCE_QUERY))


KEY_RANGE_SCAN_SQL = "SELECT cons_id, org_no, status_code FROM cons_accounts"


def key_range_scan(spark: SparkSession, tables_dir: str, ranges: int = 8) -> DataFrame:
    """The account extract read as disjoint ranges of its repeating id."""
    accounts = read_table(spark, tables_dir, "cons_accounts").select("cons_id", "org_no", "status_code")
    return in_key_ranges(accounts, "cons_id", ranges)


KEY_RANGE_SCAN_TEXT_KEY_SQL = "SELECT cons_id, org_no FROM cons_accounts"


def key_range_scan_text_key(spark: SparkSession, tables_dir: str, ranges: int = 8) -> DataFrame:
    """The account extract read as ranges of a skewed text key, NULL range included."""
    accounts = read_table(spark, tables_dir, "cons_accounts").select("cons_id", "org_no")
    return in_key_ranges(accounts, "org_no", ranges)
