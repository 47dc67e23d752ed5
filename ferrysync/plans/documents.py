"""Jobs over submitted job documents: validate, redact, and run them.

``run_document`` is the entry point a scheduler calls with one document: it
validates the document before any connection, binds its reader and writer,
runs the sync and returns the run report. Here the reader's table is bound to
the tables folder (a file endpoint standing in for the named database) and
the writer to a file target, because no database server is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..fs import exists
from ..functions.jobdoc import (channels, check_document, database_endpoint, database_reader, document_problem,
                                load_statements, parse_document, redacted, run_plan)
from ..operators.constraints import TargetSpec
from ..operators.quality import ErrorLimit
from ..session import new_work_dir
from ..sinks.files import FileTarget
from ..sinks.jdbc import JdbcTarget
from ..sources.files import TableCatalog, read_table, table_path
from ..sources.ranges import in_key_ranges, ranges_for_batch
from ..sources.reader import ReaderSpec, load_source
from .accounts import CONS_TARGET
from .sync import SyncJob, SyncReport, WriterSpec, run_sync
from .tables import USERS_TARGET
from .users import GENERATED_ID_TARGET

# Reader quoting rules: backticks ignore case, unquoted names fold to lower
# case, double quotes match exactly.
NAME_RULES = {"mysqlreader": "insensitive", "postgresqlreader": "fold_lower", "oraclereader": "exact"}

# Constraints of targets known to this deployment, by table name.
KNOWN_TARGETS = {"app_users_target": USERS_TARGET, "cons_accounts": CONS_TARGET}


def validate_job_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted document marked valid or invalid, with the first broken rule."""
    docs = read_table(spark, tables_dir, "job_docs")
    problem = document_problem(F.col("body"))
    return docs.select("job_id", "file_name", problem.isNull().alias("valid"), problem.alias("reason"))


def redact_job_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A loggable copy of every document, every password value masked."""
    docs = read_table(spark, tables_dir, "job_docs")
    return docs.select("job_id", redacted(F.col("body")).alias("redacted"))


def job_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every valid document will read and how it will write, with all defaults filled in."""
    docs = read_table(spark, tables_dir, "job_docs").where(document_problem(F.col("body")).isNull())
    return docs.select("job_id", run_plan(F.col("body")).alias("plan")).select("job_id", "plan.*")


def staged_load_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's target would be loaded from a staging table, on every database and in every write mode.

    One row per statement, in order; those between the first and the last are
    one transaction. The target's columns are the writer's, else the reader's,
    else those of the reader's table; a document has no rows if that is unknown.
    """
    docs = read_table(spark, tables_dir, "job_docs").where(document_problem(F.col("body")).isNull())
    text = F.ltrim(F.col("body"), F.lit("\ufeff"))
    names = docs.select(F.lower(F.get_json_object(text, "$.job.content[0].reader.parameter.table"))).distinct()
    tables = {name: read_table(spark, tables_dir, name).columns for (name,) in names.collect()
              if name and exists(spark, table_path(tables_dir, name))}
    return docs.select("job_id", F.explode(load_statements(F.col("body"), tables)).alias("s")).select("job_id", "s.*")


def job_from_document(doc: dict) -> tuple[SyncJob, str, dict]:
    """The sync job a valid document describes, its writer table and the reader parameters."""
    entry = doc["job"]["content"][0]
    reader, writer = entry["reader"], entry["writer"]
    rp, wp = reader["parameter"], writer["parameter"]
    limit = doc["job"].get("setting", {}).get("errorLimit", {}) or {}
    job = SyncJob(
        reader=ReaderSpec(table=rp["table"], columns=list(rp.get("columns") or []), where=rp.get("where") or None,
                          select_sql=rp.get("selectSql") or None, name_rule=NAME_RULES[reader["name"]]),
        writer=WriterSpec(columns=list(wp.get("columns") or []), write_mode=wp.get("writeMode", "insert"),
                          pre_sql=list(wp.get("preSql") or []), post_sql=list(wp.get("postSql") or [])),
        error_limit=ErrorLimit(int(limit.get("record", 0)), float(limit.get("percentage", 0.0))),
    )
    return job, wp["table"], rp


def _bind_target(spark: SparkSession, tables_dir: str, table: str, source: DataFrame, job: SyncJob) -> FileTarget:
    """A file target for the writer table: a known constrained table, or one shaped like the source."""
    name = table.lower()
    if name in KNOWN_TARGETS:
        spec = KNOWN_TARGETS[name]
        explicit = [c.lower() for c in job.writer.columns if c != "*"]
        if name == "app_users_target" and explicit and "id" not in explicit:
            spec = GENERATED_ID_TARGET
        return FileTarget(spark, new_work_dir(spark, f"doc-{name}"), spec, name=table,
                          base=table_path(tables_dir, name))
    names = job.writer.columns if job.writer.columns and "*" not in job.writer.columns else source.columns
    types = {f.name: f.dataType for f in source.schema.fields}
    pairs = list(zip(source.columns, names)) if len(names) == len(source.columns) else []
    schema = T.StructType([T.StructField(t, types[s]) for s, t in pairs] or
                          [T.StructField(n, T.StringType()) for n in names])
    return FileTarget(spark, new_work_dir(spark, f"doc-{name}"), TargetSpec(schema), name=table)


def run_document(spark: SparkSession, tables_dir: str, body: str, target: FileTarget | None = None) -> SyncReport:
    """Validate one job document, bind its endpoints, run it and return the report.

    The writer's table is ``target``, or one made for the document.
    """
    problem = check_document(body)
    if problem:
        report = SyncReport(outcome="invalid", reason=problem)
        return report
    job, writer_table, rp = job_from_document(parse_document(body))
    catalog = TableCatalog(spark, tables_dir)
    job.reader.table = job.reader.table.lower()
    try:
        source = load_source(catalog, job.reader)
    except Exception as exc:
        return SyncReport(outcome="failed", reason=f"source: {exc}")
    key = rp.get("primaryKey") or rp.get("orderBy") or "id"
    if rp.get("useCursor") and key in source.columns:
        source = in_key_ranges(source, key, ranges_for_batch(source, int(rp.get("batchSize", 20000))))
    target = target or _bind_target(spark, tables_dir, writer_table, source, job)
    job.order_by = [c for c in ("id", "cons_id") if c in source.columns][:1] or None
    job.order_unique = job.order_by == ["id"]
    return run_sync(spark, job, source, target)


def run_between_databases(spark: SparkSession, body: str, spec: TargetSpec) -> SyncReport:
    """Run one job document from the database that its reader names to the one that its writer names.

    The source database applies the reader's query and filter, and the job's
    channels say how many tasks read and write. ``spec`` declares the target
    table. Both databases' JDBC drivers must be on the classpath.
    """
    problem = check_document(body)
    if problem:
        return SyncReport(outcome="invalid", reason=problem)
    document = parse_document(body)
    job, table, _ = job_from_document(document)
    target = JdbcTarget(spark, database_endpoint(document["job"]["content"][0]["writer"]), table, spec,
                        write_partitions=channels(document))
    try:
        source = database_reader(document).read(spark)
    except Exception as exc:
        return SyncReport(outcome="failed", reason=f"source: {exc}")
    return run_sync(spark, job, source, target)


REPORT_SCHEMA = ("job_id bigint, file_name string, valid boolean, reason string, outcome string, "
                 "source_rows bigint, rejected bigint, written bigint, target_rows bigint")


def run_job_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every submitted document and report each run.

    Documents are job definitions (a small table of configuration), so they
    are read on the driver; each valid one then runs as an ordinary Spark
    job over its tables.
    """
    rows = []
    for doc in read_table(spark, tables_dir, "job_docs").orderBy("job_id").collect():
        report = run_document(spark, tables_dir, doc["body"])
        valid = report.outcome != "invalid"
        rows.append((doc["job_id"], doc["file_name"], valid, report.reason, report.outcome,
                     report.source_rows, report.rejected, report.written, report.target_rows))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
