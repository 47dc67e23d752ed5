"""Pre-flight checks a team runs before loading users into the constrained target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import case_insensitive_collisions as collisions
from ..operators.quality import limit_violations as violations
from ..sources.files import read_table
from .tables import USERS_SCHEMA, USERS_TARGET

CHECKED_COLUMNS = ["username", "email", "password", "full_name", "phone", "created_at", "updated_at"]

LIMIT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    + (f"count(*) FILTER (WHERE {c} IS NULL)" if c in USERS_TARGET.not_null else "CAST(0 AS BIGINT)")
    + " AS nulls, "
    + (f"count(*) FILTER (WHERE length({c}) > {USERS_TARGET.max_length[c]})"
       if c in USERS_TARGET.max_length else "CAST(0 AS BIGINT)")
    + " AS too_long FROM app_users"
    for c in CHECKED_COLUMNS)


def limit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, source values breaking the users target's NOT NULL or length limits."""
    return violations(read_table(spark, tables_dir, "app_users"), USERS_TARGET, CHECKED_COLUMNS)


CASE_INSENSITIVE_COLLISIONS_SQL = """
SELECT key_column, folded_value, list_sort(list(id)) AS ids FROM (
  SELECT 'username' AS key_column, lower(username) AS folded_value, id FROM app_users WHERE username IS NOT NULL
  UNION ALL
  SELECT 'email', lower(email), id FROM app_users WHERE email IS NOT NULL)
GROUP BY key_column, folded_value HAVING count(*) >= 2
"""


def case_insensitive_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source users whose username or email would collide under case-insensitive keys."""
    return collisions(read_table(spark, tables_dir, "app_users"), "id", ["username", "email"])


USERS_VALUE_COLUMNS = [f.name for f in USERS_SCHEMA.fields if f.name != "id"]

CHANGE_PREVIEW_SQL = f"""
WITH j AS (
  SELECT s.id AS sid, t.id AS tid,
         {' AND '.join(f's.{c} IS NOT DISTINCT FROM t.{c}' for c in USERS_VALUE_COLUMNS)} AS same
  FROM app_users s FULL OUTER JOIN app_users_target t ON s.id = t.id),
c AS (
  SELECT CASE WHEN tid IS NULL THEN 'insert' WHEN sid IS NULL THEN 'target_only'
              WHEN same THEN 'unchanged' ELSE 'update' END AS change FROM j)
SELECT k.change, count(c.change) AS rows
FROM (VALUES ('insert'), ('update'), ('unchanged'), ('target_only')) AS k(change)
LEFT JOIN c ON c.change = k.change GROUP BY k.change
"""

CHANGES = ["insert", "update", "unchanged", "target_only"]


def change_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users a keyed load would insert, update, leave unchanged, or leave target-only.

    One full outer join on id (unique on both sides, so no key is skewed),
    null-safe comparison of the other eight columns, and a grouped count;
    all four kinds appear, with zero when absent.
    """
    src = read_table(spark, tables_dir, "app_users").alias("s")
    tgt = read_table(spark, tables_dir, "app_users_target").alias("t")
    joined = src.join(tgt, F.col("s.id") == F.col("t.id"), "full_outer")
    same = F.lit(True)
    for c in USERS_VALUE_COLUMNS:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    change = (F.when(F.col("t.id").isNull(), "insert").when(F.col("s.id").isNull(), "target_only")
              .when(same, "unchanged").otherwise("update"))
    counted = joined.select(change.alias("change")).groupBy("change").agg(F.count(F.lit(1)).alias("rows"))
    kinds = spark.createDataFrame([(c,) for c in CHANGES], "change string")
    return (kinds.join(F.broadcast(counted), "change", "left")
            .select("change", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
