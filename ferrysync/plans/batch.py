"""Run all submitted job documents as one batch, in which a bad document stops nothing.

Every document is validated before any table is read. Each valid one then runs
as a Spark job into a table of its own, which starts empty and takes every
row. What came of each document is kept with the reason of its failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.jobdoc import check_document, parse_document
from ..operators.constraints import TargetSpec
from ..operators.mapping import check_widths, is_wildcard
from ..operators.quality import ErrorLimit
from ..session import new_work_dir
from ..sinks.files import FileTarget
from ..sources.files import TableCatalog, read_table
from ..sources.reader import load_source
from .documents import job_from_document
from .sync import SyncReport, run_sync

OUTCOMES = ("job_id bigint, outcome string, source_rows bigint, written bigint, target_rows bigint, reason string")


def run_into_new_table(spark: SparkSession, catalog: TableCatalog, body: str) -> SyncReport:
    """Run one valid document into a new table with the writer's columns and without keys or limits."""
    job, table, _ = job_from_document(parse_document(body))
    job.reader.table = job.reader.table.lower()
    try:
        source = load_source(catalog, job.reader)
        names = source.columns if is_wildcard(job.writer.columns) else job.writer.columns
        check_widths(source.columns, names)
    except Exception as exc:
        return SyncReport(outcome="failed", reason=str(exc).splitlines()[0])
    schema = T.StructType([T.StructField(name, field.dataType) for name, field in zip(names, source.schema.fields)])
    job.writer.columns, job.writer.write_mode = list(names), "insert"  # no row can meet another one
    job.error_limit = ErrorLimit(-1, 0.0)
    return run_sync(spark, job, source, FileTarget(spark, new_work_dir(spark, "batch"), TargetSpec(schema), name=table))


def run_batch(spark: SparkSession, tables_dir: str, documents: list[tuple[int, str | None]]) -> DataFrame:
    """Outcome, counts and reason of every document ``(job_id, body)``, in the order given; counts only where it succeeded."""
    problems = [check_document(body) for _, body in documents]
    catalog, rows = TableCatalog(spark, tables_dir), []
    for (job_id, body), problem in zip(documents, problems):
        report = SyncReport(outcome="invalid", reason=problem) if problem else run_into_new_table(spark, catalog, body)
        done = report.outcome == "succeeded"
        counts = (report.source_rows, report.written, report.target_rows) if done else (None,) * 3
        rows.append((job_id, report.outcome, *counts, report.reason))
    return spark.createDataFrame(rows, OUTCOMES)


def run_job_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly batch of all submitted documents; the reasons of failures are kept beside the batch's tables."""
    documents = [tuple(r) for r in read_table(spark, tables_dir, "job_docs").select("job_id", "body").orderBy("job_id").collect()]
    log = new_work_dir(spark, "batch-outcomes")
    run_batch(spark, tables_dir, documents).write.parquet(log)
    return spark.read.schema(OUTCOMES).parquet(log).drop("reason")
