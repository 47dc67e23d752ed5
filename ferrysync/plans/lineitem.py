"""Keyed loads of the line-item table, and their throughput.

Line items are keyed on (order, line number), and the key repeats in the
input; a replace load keeps, per key, the last row in ship-date order, ties
broken by the remaining columns, as a row-by-row replace would leave it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import ErrorLimit
from ..session import default_parallelism, new_work_dir
from ..sinks.files import FileTarget
from ..sources.files import TableCatalog, table_path
from ..sources.reader import ReaderSpec
from .sync import SyncJob, WriterSpec, run_sync
from .tables import LINEITEM_SCHEMA, LINEITEM_TARGET

LINEITEM_COLUMNS = [f.name for f in LINEITEM_SCHEMA.fields]
KEY = ["l_orderkey", "l_linenumber"]

_LAST_FIRST = ", ".join(["l_shipdate DESC NULLS LAST"] +
                        [f"{c} DESC NULLS LAST" for c in LINEITEM_COLUMNS if c != "l_shipdate"])
REPLACE_COMPOSITE_KEY_SQL = f"""
SELECT {', '.join(LINEITEM_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY {_LAST_FIRST}) AS rn
  FROM lineitem) WHERE rn = 1
"""


def lineitem_job(mode: str) -> SyncJob:
    writer_columns = LINEITEM_COLUMNS if mode != "update" else LINEITEM_COLUMNS
    return SyncJob(reader=ReaderSpec(table="lineitem", columns=["*"]),
                   writer=WriterSpec(columns=list(writer_columns), write_mode=mode, update_key=KEY),
                   error_limit=ErrorLimit(-1, 0.0), order_by=["l_shipdate"], order_unique=False)


def replace_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace-load line items into an empty target keyed on (order, line number)."""
    target = FileTarget(spark, new_work_dir(spark, "lineitem-replace"), LINEITEM_TARGET, name="lineitem_target")
    report = run_sync(spark, lineitem_job("replace"), TableCatalog(spark, tables_dir), target)
    if report.outcome != "succeeded":
        raise RuntimeError(f"line-item replace failed: {report.reason}")
    return target.read()


def sync_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per second of append, replace and update loads of line items.

    Append goes into an empty target; replace and update go into a target
    that already holds the table. Timing covers the load only (session
    start-up excluded), from the first read to the last commit.
    """
    rows = []
    cores = default_parallelism(spark)
    for mode in ("append", "replace", "update"):
        base = None if mode == "append" else table_path(tables_dir, "lineitem")
        target = FileTarget(spark, new_work_dir(spark, f"lineitem-{mode}"), LINEITEM_TARGET,
                            name="lineitem_target", base=base)
        job = lineitem_job("insert" if mode == "append" else mode)
        if mode == "append":
            job.writer.columns = ["*"]
            target.spec = LINEITEM_TARGET.without_keys()
        started = time.monotonic()
        report = run_sync(spark, job, TableCatalog(spark, tables_dir), target)
        seconds = time.monotonic() - started
        if report.outcome != "succeeded":
            raise RuntimeError(f"line-item {mode} failed: {report.reason}")
        rows.append((mode, report.source_rows, seconds, report.source_rows / seconds if seconds else 0.0, cores))
    return spark.createDataFrame(rows, "mode string, rows bigint, seconds double, rows_per_second double, cores int")
