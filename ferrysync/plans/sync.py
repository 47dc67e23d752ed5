"""One table synchronization job, from source rows to a reconciled target.

``run_sync`` composes the operators in a fixed order::

    source (table or query, filter, columns)
      -> map onto target columns (by name or position; width checked first)
      -> conform to target types and defaults, tag rows the target refuses
      -> count source rows and rejects; apply the error limit
      -> pre-load statements, in order; the first failure stops the job
      -> load by mode: insert, replace or update (keyed, set-based)
      -> count and reconcile the target
      -> post-load statements, only after a successful load
      -> run report

Catalyst plans the reads and transformations and executors move the rows;
only schemas, counts and the report reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import conform
from ..operators.constraints import REASON, TargetSpec, violation_reason, with_key_values
from ..operators.keyed import BROADCAST_KEYS, ORD, admit_inserts, evict, needs_row_ids, replace_survivors, with_order
from ..operators.mapping import (MappingError, check_widths, is_wildcard, match_target_names,
                                 resolve_wildcard)
from ..operators.quality import ErrorLimit, fingerprint
from ..operators.update import apply_updates
from ..sources.files import TableCatalog
from ..sources.reader import ReaderSpec, load_source

WRITE_MODES = ("insert", "replace", "update")


@dataclass
class WriterSpec:
    columns: list[str] = field(default_factory=list)
    write_mode: str = "insert"
    pre_sql: list[str] = field(default_factory=list)
    post_sql: list[str] = field(default_factory=list)
    update_key: list[str] | None = None


@dataclass
class SyncJob:
    reader: ReaderSpec
    writer: WriterSpec
    error_limit: ErrorLimit = field(default_factory=ErrorLimit)
    order_by: list[str] | None = None
    order_unique: bool = True
    strict: bool = False
    #: Compare the rows of a database target with what the load should leave, at the price of reading it twice.
    verify: bool = False
    snapshot: bool = False
    rejects_dir: str | None = None
    #: Gets all rejected rows of an insert-mode load before it writes.
    before_insert: Callable[[DataFrame], None] | None = None


@dataclass
class SyncReport:
    outcome: str = "succeeded"
    reason: str | None = None
    source_rows: int = 0
    rejected: int = 0
    written: int = 0
    target_before: int = 0
    target_after_hooks: int = 0
    target_rows: int = 0
    elapsed_ms: int = 0
    statements: list[tuple[str, int, str, int | None]] = field(default_factory=list)
    statements_run: int = 0
    truncated: bool = False
    post_run: bool = False
    matched: bool | None = None
    mapping: str | None = None
    rejects: DataFrame | None = None
    accepted: DataFrame | None = None

    @property
    def rows_per_second(self) -> float:
        return self.written / (self.elapsed_ms / 1000.0) if self.elapsed_ms > 0 else 0.0

    def to_df(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The report as one row with the requested columns."""
        types = {
            "outcome": T.StringType(), "reason": T.StringType(), "source_rows": T.LongType(),
            "rejected": T.LongType(), "written": T.LongType(), "target_before": T.LongType(),
            "target_rows": T.LongType(), "elapsed_ms": T.LongType(), "statements_run": T.IntegerType(),
            "truncated": T.BooleanType(), "post_run": T.BooleanType(), "matched": T.BooleanType(),
            "rows_per_second": T.DoubleType(), "mapping": T.StringType(), "total": T.LongType(),
        }
        values = {"total": self.source_rows, "rows_per_second": self.rows_per_second}
        row = tuple(values.get(c, getattr(self, c, None)) for c in columns)
        schema = T.StructType([T.StructField(c, types[c]) for c in columns])
        return spark.createDataFrame([row], schema)


def column_pairs(source_columns: list[str], writer_columns, target_columns: list[str]) -> tuple[list[tuple[str, str]], str]:
    """(source column, target column) pairs of a job; fails before any write.

    A writer list of ``*`` (or none) inherits the reader's names: they map by
    name when the target has them all, else by position when widths agree.
    An explicit list maps by position, each name matched to a target column
    ignoring letter case.
    """
    if is_wildcard(writer_columns):
        how = resolve_wildcard(source_columns, target_columns)
        if how == "by_position":
            return list(zip(source_columns, target_columns)), how
        by_lower = {c.lower(): c for c in source_columns}
        return [(by_lower[t.lower()], t) for t in target_columns if t.lower() in by_lower], how
    check_widths(source_columns, list(writer_columns))
    names = match_target_names(list(writer_columns), target_columns)
    return list(zip(source_columns, names)), "by_position"


def map_to_target(df: DataFrame, writer_columns, target_columns: list[str]) -> tuple[DataFrame, str]:
    """Source rows renamed to target columns, carrying any helper columns along."""
    data = [c for c in df.columns if not c.startswith("_")]
    pairs, how = column_pairs(data, writer_columns, target_columns)
    helpers = [c for c in df.columns if c.startswith("_")]
    return df.select(*[F.col(f"`{s}`").alias(t) for s, t in pairs], *helpers), how


def prepare(source: DataFrame, job: SyncJob, spec: TargetSpec) -> tuple[DataFrame, str]:
    """Mapped, conformed rows with ``_reason`` and ``_ord``, still lazy.

    A source that already carries ``_ord`` (an order the reader knows but
    does not deliver as a column) keeps it.
    """
    mapped, how = map_to_target(source, job.writer.columns, spec.columns)
    mode = job.writer.write_mode
    carried = mapped.select(ORD) if ORD in mapped.columns else None
    conformed = conform(mapped, spec, fill_defaults=(mode != "update"), keep=[ORD] if carried else [])
    if mode != "update":
        conformed = conformed.withColumn(
            REASON, F.coalesce(F.col(REASON), violation_reason(spec, conformed.columns)))
    if carried is not None:
        return conformed, how
    order_by = job.order_by or ([k for k in spec.primary().columns] if spec.primary() else [])
    order_by = [c for c in order_by if c in conformed.columns]
    unique = job.order_unique and bool(order_by)
    row_ids = needs_row_ids(mode, spec.keys, unique)
    conformed = with_order(conformed, order_by, unique, row_ids)
    return conformed, how


def unique_order_keys(job: SyncJob, spec: TargetSpec) -> tuple:
    """Keys that are exactly the job's declared-unique order column, compared as is.

    Rows are ordered by that column and its values tell rows apart, so the
    candidates of one load never repeat a value of such a key.
    """
    order_by = job.order_by or (list(spec.primary().columns) if spec.primary() else [])
    if not job.order_unique or len(order_by) != 1:
        return ()
    return tuple(k for k in spec.keys if k.columns == tuple(order_by) and not k.fold_case)


def with_checked_order(job: SyncJob, source: DataFrame, spec: TargetSpec) -> SyncJob:
    """The job, no longer relying on its order column where the source repeats a value of it.

    Keyed loads decide by the order of the rows; where the column that is
    declared unique is not, rows need ids of their own to be told apart.
    """
    order_by = job.order_by or (list(spec.primary().columns) if spec.primary() else [])
    if not job.order_unique or job.writer.write_mode == "update" or not spec.keys or ORD in source.columns:
        return job
    mapped, _ = map_to_target(source, job.writer.columns, spec.columns)
    order_by = [c for c in order_by if c in mapped.columns]
    if not order_by or (mapped.groupBy(*order_by).count().agg(F.max("count")).first()[0] or 0) > 1:
        return replace(job, order_unique=False)
    return job


def run_sync(spark: SparkSession, job: SyncJob, source: TableCatalog | DataFrame, target) -> SyncReport:
    """Run one job against a target and return its report.

    The target is any object with ``spec``, ``read()``, ``count()``,
    ``commit(df)``, ``append(df)`` and ``execute(statement)``: a file target
    or a relational target reached through JDBC. Failures are reported in the
    report's ``outcome`` and ``reason``; a failure raised before a write
    leaves the target as it was.
    """
    report = SyncReport()
    mode = job.writer.write_mode
    spec: TargetSpec = target.spec
    if mode not in WRITE_MODES:
        return _fail(report, f"unknown write mode {mode!r}")
    started = time.monotonic()
    report.target_before = target.count()
    try:
        src = source if isinstance(source, DataFrame) else load_source(source, job.reader)
        job = with_checked_order(job, src, spec)
        tagged, report.mapping = prepare(src, job, spec)
        source_ordered = ORD in src.columns
    except (MappingError, ValueError) as exc:
        report.mapping = "failed"
        report.target_rows = report.target_before
        return _fail(report, str(exc))
    except Exception as exc:
        report.target_rows = report.target_before
        return _fail(report, f"source: {exc}")
    if job.snapshot or needs_row_ids(mode, spec.keys, job.order_unique):
        # Row ids depend on partitioning, and a snapshot must not change
        # between the count and the write: materialize once.
        tagged = tagged.checkpoint()

    counts = tagged.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col(REASON).isNotNull()).alias("bad")).first()
    report.source_rows, report.rejected = int(counts["n"]), int(counts["bad"])
    rejects = tagged.where(F.col(REASON).isNotNull())
    report.rejects = rejects
    valid = tagged.where(F.col(REASON).isNull()).drop(REASON)

    if mode != "update" and job.error_limit.exceeded(report.rejected, report.source_rows - report.rejected):
        _record_rejects(job, report)
        report.target_rows = report.target_before
        return _fail(report, "error limit exceeded")

    before = target.saved_state() if job.writer.pre_sql and hasattr(target, "restore") else None
    if not _run_statements(target, "pre", job.writer.pre_sql, report):
        if before is not None and target.saved_state() != before:
            target.restore(before)
        report.target_rows = target.count()
        return report
    report.target_after_hooks = target.count() if job.writer.pre_sql else report.target_before

    keys = spec.keys
    current = target.read()
    verify, expected = job.verify or (job.strict and hasattr(target, "endpoint")), None
    stated = [c for c in spec.columns if c not in spec.generated]  # the others get their values from the target
    after = lambda old, new: fingerprint(old.select(*stated).unionByName(new.select(*stated))) if verify else None
    try:
        if mode == "insert" and not keys:
            if job.before_insert:
                job.before_insert(rejects)
            expected = after(current, valid)
            target.append(valid.select(*[c for c in spec.columns if c in valid.columns]))
            report.written = report.source_rows - report.rejected
            report.accepted = valid
        elif mode == "insert":
            cand = with_key_values(valid, keys)
            # An empty target blocks nothing; the unique order column holds
            # no value twice, so its key needs no count among the candidates.
            existing = with_key_values(current, keys) if report.target_after_hooks else None
            accepted, dups = admit_inserts(cand, keys, existing,
                                           distinct_keys=() if source_ordered else unique_order_keys(job, spec))
            dups = dups.withColumn(REASON, F.lit("duplicate"))
            n_dups = dups.count()
            report.rejected += n_dups
            report.rejects = rejects.unionByName(dups.select(*rejects.columns))
            written = report.source_rows - report.rejected
            if job.error_limit.exceeded(report.rejected, written):
                _record_rejects(job, report)
                return _fail_load(target, before, report, "error limit exceeded")
            if job.before_insert:
                job.before_insert(report.rejects)
            expected = after(current, accepted)
            target.append(accepted.select(*[c for c in spec.columns if c in accepted.columns]))
            report.written = written
            report.accepted = accepted
        elif mode == "replace":
            cand = with_key_values(valid, keys)
            survivors = (replace_survivors(cand, keys, distinct_keys=() if source_ordered
                                           else unique_order_keys(job, spec)) if keys else cand)
            # Eviction needs only the incoming key values: a pass over the key
            # columns alone, combined map-side.
            kept = current
            if keys and (verify or not hasattr(target, "apply_replace")):
                kept = evict(with_key_values(current, keys), cand, keys, reload=report.source_rows > BROADCAST_KEYS)
            cols = [c for c in spec.columns if c not in spec.generated or c in cand.columns]
            expected = after(kept, survivors)
            if hasattr(target, "apply_replace"):
                target.apply_replace(cand, survivors, keys)
            else:
                target.commit(kept.select(*cols).unionByName(survivors.select(*cols), allowMissingColumns=True))
            report.written = report.source_rows - report.rejected
            report.accepted = valid
        else:
            key_cols = job.writer.update_key or list(spec.primary().columns)
            new_target, bad, changes = apply_updates(current, valid, key_cols, spec)
            bad = bad.checkpoint()
            n_bad = bad.count()
            report.rejected += n_bad
            report.rejects = rejects.unionByName(bad.select(*rejects.columns), allowMissingColumns=True)
            written = report.source_rows - report.rejected
            if job.error_limit.exceeded(report.rejected, written):
                _record_rejects(job, report)
                return _fail_load(target, before, report, "error limit exceeded")
            expected = after(new_target, new_target.limit(0))
            if hasattr(target, "apply_update"):
                target.apply_update(changes, key_cols)
            else:
                target.commit(new_target)
            report.written = written
    except Exception as exc:
        return _fail_load(target, before, report, f"load: {exc}")
    report.elapsed_ms = max(1, int((time.monotonic() - started) * 1000))

    _record_rejects(job, report)
    report.target_rows = target.count()
    if mode == "insert":
        report.matched = (report.source_rows == report.written + report.rejected
                          and report.target_rows - report.target_after_hooks == report.written)
    elif hasattr(target, "committed_rows"):
        # A file target is read back and compared with the surviving rows that went into its write.
        report.matched = (report.source_rows == report.written + report.rejected
                          and report.target_rows == target.committed_rows)
    if verify:
        report.matched = report.matched is not False and fingerprint(target.read().select(*stated)) == expected
    if job.strict and not report.matched:
        report.outcome, report.reason = "failed", "counts do not reconcile"  # the rows are in the target
        return report

    if _run_statements(target, "post", job.writer.post_sql, report):
        report.post_run = bool(job.writer.post_sql)
    report.target_rows = target.count() if job.writer.post_sql else report.target_rows
    return report


def _run_statements(target, phase: str, statements, report: SyncReport) -> bool:
    for position, statement in enumerate(statements or [], start=1):
        report.statements_run += 1
        try:
            result = target.execute(statement)
        except Exception as exc:
            report.statements.append((phase, position, statement, None))
            written = report.written  # rows that a load has committed stay, whatever follows it
            _fail(report, f"{phase}-load statement {position} failed: {statement}: {exc}").written = written
            return False
        report.statements.append((phase, position, statement, result))
        if statement.strip().lower().startswith("truncate"):
            report.truncated = True
    return True


def _record_rejects(job: SyncJob, report: SyncReport) -> None:
    if job.rejects_dir and report.rejects is not None:
        report.rejects.drop(ORD).write.mode("errorifexists").parquet(job.rejects_dir)


def _fail(report: SyncReport, reason: str) -> SyncReport:
    report.outcome = "failed"
    report.reason = reason
    report.written = 0
    return report


def _fail_load(target, before, report: SyncReport, reason: str) -> SyncReport:
    """Fail after the pre-load statements; a target that keeps versions gets back the rows it had before them."""
    if before is not None:
        target.restore(before)
    report.target_rows = target.count()
    return _fail(report, reason)


def statements_df(spark: SparkSession, report: SyncReport) -> DataFrame:
    schema = "phase string, position int, statement string, result bigint"
    return spark.createDataFrame(report.statements, schema)


__all__ = ["ReaderSpec", "WriterSpec", "SyncJob", "SyncReport", "ErrorLimit", "run_sync",
           "map_to_target", "statements_df"]
