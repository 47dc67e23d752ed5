"""Copy recent orders into a renamed target, replacing its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.constraints import TargetSpec, UniqueKey
from ..operators.quality import ErrorLimit
from ..sources.files import TableCatalog
from ..sources.reader import ReaderSpec
from .sync import SyncJob, WriterSpec, run_sync
from .tables import file_target

ORDERS_COPY = TargetSpec(
    T.StructType([T.StructField("id", T.LongType()), T.StructField("customer_id", T.LongType()),
                  T.StructField("amount", T.DoubleType())]),
    (UniqueKey(("id",)),), ("id",))

RECENT_ORDERS = "o_orderkey > 1000 and o_orderdate >= '1998-01-01 00:00:00'"

ORDERS_RECENT_COPY_SQL = """
SELECT o_orderkey AS id, o_custkey AS customer_id, o_totalprice AS amount
FROM orders
WHERE o_orderkey > 1000 AND o_orderdate >= TIMESTAMP '1998-01-01 00:00:00'
"""


def orders_recent_copy_job() -> SyncJob:
    return SyncJob(
        reader=ReaderSpec(table="orders", columns=["o_orderkey", "o_custkey", "o_totalprice"],
                          where=RECENT_ORDERS),
        writer=WriterSpec(columns=["id", "customer_id", "amount"], write_mode="insert",
                          pre_sql=["truncate table orders_copy"]),
        error_limit=ErrorLimit(0, 0.0),
        strict=True,
    )


def orders_recent_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter orders, rename its columns by position, overwrite the target, read it back.

    The run reconciles source and target counts strictly: a mismatch fails
    the job instead of returning a partial target.
    """
    target = file_target(spark, "orders-copy", ORDERS_COPY, name="orders_copy")
    report = run_sync(spark, orders_recent_copy_job(), TableCatalog(spark, tables_dir), target)
    if report.outcome != "succeeded":
        raise RuntimeError(f"orders copy failed: {report.reason}")
    return target.read()
