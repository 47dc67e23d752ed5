"""Load sales tables: one from a query over several tables, and several that depend on one another."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.constraints import TargetSpec, UniqueKey
from ..operators.quality import ErrorLimit
from ..sinks.files import FileTarget
from ..sources.files import read_table
from ..sources.reader import ReaderSpec
from .documents import run_document
from .sync import SyncJob, WriterSpec, run_sync
from .tables import file_target

CUSTOMER_SALES_SQL = """
SELECT c.c_custkey AS id, c.c_name AS name, n.n_name AS nation, coalesce(o.orders, 0) AS orders, o.amount, o.last_order
FROM customer c
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN (SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS amount, max(o_orderdate) AS last_order
           FROM orders GROUP BY o_custkey) o ON o.o_custkey = c.c_custkey
"""

CUSTOMER_SALES = TargetSpec(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("nation", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("last_order", T.TimestampNTZType())]), (UniqueKey(("id",)),))

_ENDPOINT = {"host": "localhost", "port": 3306, "username": "", "password": "", "database": "sales"}
CUSTOMER_SALES_DOCUMENT = json.dumps({"job": {"content": [{
    "reader": {"name": "mysqlreader", "parameter": _ENDPOINT | {"table": "customer", "selectSql": CUSTOMER_SALES_SQL}},
    "writer": {"name": "mysqlwriter", "parameter": _ENDPOINT | {
        "table": "customer_sales", "columns": ["*"], "writeMode": "replace",
        "preSql": ["truncate table customer_sales"]}}}]}})


def customer_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales job document into an emptied target keyed on the customer; the target as read back."""
    target = file_target(spark, "customer-sales", CUSTOMER_SALES, name="customer_sales")
    report = run_document(spark, tables_dir, CUSTOMER_SALES_DOCUMENT, target)
    if report.outcome != "succeeded" or not report.matched:
        raise RuntimeError(f"customer sales load failed: {report.reason or 'counts do not reconcile'}")
    return target.read()


REGION_SALES_SQL = """
SELECT l.* FROM lineitem l WHERE l_orderkey IN (
  SELECT o_orderkey FROM orders WHERE o_custkey IN (
    SELECT c_custkey FROM customer WHERE c_nationkey IN (
      SELECT n_nationkey FROM nation WHERE n_regionkey IN (SELECT r_regionkey FROM region WHERE r_name = 'EUROPE'))))
"""

#: Each table of the copy with the column that names its parent, and the parent's column.
DEPENDENT_TABLES = (("customer", "c_nationkey", "n_nationkey"), ("orders", "o_custkey", "c_custkey"),
                    ("lineitem", "l_orderkey", "o_orderkey"))


def copy_region(spark: SparkSession, tables_dir: str, region: str, targets: dict[str, FileTarget]) -> dict[str, int]:
    """Copy one region's customers, their orders and line items into emptied targets, parents first; the rows of each.

    Each table takes the rows whose parent was copied. The targets change
    together: if a load fails, its counts differ or a row lacks its parent, all
    of them get their former rows back.
    """
    before = {name: target.current_paths() for name, target in targets.items()}
    nations = read_table(spark, tables_dir, "nation").join(
        read_table(spark, tables_dir, "region").where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey"), "left_semi")
    parents, copied = nations, {}
    try:
        for name, column, key in DEPENDENT_TABLES:
            rows = read_table(spark, tables_dir, name).join(parents.select(key), F.col(column) == F.col(key), "left_semi")
            job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], write_mode="insert", pre_sql=[f"truncate table {targets[name].name}"]),
                          error_limit=ErrorLimit(0, 0.0), strict=True)
            report = run_sync(spark, job, rows, targets[name])
            if report.outcome != "succeeded":
                raise RuntimeError(f"copy of {name} failed: {report.reason}")
            held = targets[name].read()
            if not held.join(parents.select(key), F.col(column) == F.col(key), "left_anti").isEmpty():
                raise RuntimeError(f"the copy of {name} holds rows without a parent")
            parents, copied[name] = held, report.written
    except Exception:
        for name, paths in before.items():
            if targets[name].current_paths() != paths:
                targets[name].restore(paths)
        raise
    return copied


def region_sales_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items of Europe's customers, as read back from the regional copy of three tables."""
    targets = {name: file_target(spark, f"region-{name}", TargetSpec(read_table(spark, tables_dir, name).schema), name=name)
               for name, _, _ in DEPENDENT_TABLES}
    copy_region(spark, tables_dir, "EUROPE", targets)
    return targets["lineitem"].read()
