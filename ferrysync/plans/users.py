"""Loads of the users table into its constrained target.

The target holds three unique keys (id, and username and email compared
ignoring case), NOT NULL columns and length limits. Each job here is one
``run_sync`` call with settings taken from the nightly and ad hoc jobs that
move users, plus the checks a team runs around them.

Targets are file targets that start from the existing target table in place
(never modifying it); every load writes a new version beside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.constraints import REASON, TargetSpec, UniqueKey, with_key_values
from ..operators.keyed import ORD, replace_survivors
from ..operators.quality import ErrorLimit, error_limit_checks
from ..session import new_work_dir
from ..sinks.bucketed import BucketedTarget
from ..sinks.files import FileTarget
from ..sinks.rejects import RejectStore
from ..sources.files import TableCatalog, read_table, table_path
from ..sources.ranges import in_key_ranges, ranges_for_batch
from ..sources.reader import ReaderSpec, load_source
from .sync import SyncJob, SyncReport, WriterSpec, run_sync, statements_df
from .tables import USERS_BACKUP, USERS_KEYS, USERS_MAX_LENGTH, USERS_NOT_NULL, USERS_SCHEMA, USERS_TARGET

TARGET_TABLE = "app_users_target"
USERS_COLUMNS = [f.name for f in USERS_SCHEMA.fields]

# Error limit of the sample jobs: no rejected row, and at most 2% of rows written.
SAMPLE_LIMIT = ErrorLimit(0, 0.02)
NO_LIMIT = ErrorLimit(-1, 0.0)


def users_target(spark: SparkSession, tables_dir: str, label: str, spec: TargetSpec = USERS_TARGET) -> FileTarget:
    """A users target starting from the existing target table, read in place."""
    return FileTarget(spark, new_work_dir(spark, label), spec, name=TARGET_TABLE,
                      base=table_path(tables_dir, TARGET_TABLE))


def empty_target(spark: SparkSession, label: str, spec: TargetSpec, name: str = TARGET_TABLE) -> FileTarget:
    return FileTarget(spark, new_work_dir(spark, label), spec, name=name)


def users_job(mode: str, limit: ErrorLimit = NO_LIMIT, where: str | None = None,
              pre: list[str] | None = None, post: list[str] | None = None) -> SyncJob:
    """Every app_users column by wildcard, rows taken in ascending id."""
    return SyncJob(reader=ReaderSpec(table="app_users", columns=["*"], where=where),
                   writer=WriterSpec(columns=["*"], write_mode=mode, pre_sql=pre or [], post_sql=post or []),
                   error_limit=limit, order_by=["id"])


def _run(spark, tables_dir, job, target, source=None) -> SyncReport:
    job.rejects_dir = f"{target.path}/_rejects/run-{uuid.uuid4().hex[:12]}"
    return run_sync(spark, job, source if source is not None else TableCatalog(spark, tables_dir), target)


def _require(report: SyncReport, what: str) -> SyncReport:
    if report.outcome != "succeeded":
        raise RuntimeError(f"{what} failed: {report.reason}")
    return report


# -- insert mode -----------------------------------------------------------

def insert_load(spark: SparkSession, tables_dir: str) -> tuple[SyncReport, FileTarget]:
    """Append users in insert mode, setting single refused rows aside."""
    target = users_target(spark, tables_dir, "users-insert")
    report = _require(_run(spark, tables_dir, users_job("insert"), target), "insert load")
    return report, target


def append_insert_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after an insert-mode append: old rows plus the accepted ones."""
    return insert_load(spark, tables_dir)[1].read()


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an insert-mode load refuses, each with the first reason that applies."""
    report, _ = insert_load(spark, tables_dir)
    return report.rejects.select("id", F.col(REASON).alias("reason"))


# Limit settings weighed against the same load: (record, percentage).
LIMIT_SETTINGS = [ErrorLimit(0, 0.02), ErrorLimit(-1, 0.02), ErrorLimit(-1, 0.5),
                  ErrorLimit(1000000, 0.0), ErrorLimit(-1, 0.0)]


def error_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rejects of the insert load breach each limit setting."""
    report, _ = insert_load(spark, tables_dir)
    counts = spark.createDataFrame([(report.rejected, report.source_rows - report.rejected)],
                                   "rejected bigint, written bigint")
    return error_limit_checks(counts, LIMIT_SETTINGS)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source, written and target counts of the insert load, with a match flag."""
    report, _ = insert_load(spark, tables_dir)
    matched = (report.source_rows == report.written + report.rejected
               and report.target_rows - report.target_before == report.written)
    schema = ("source_rows bigint, written bigint, rejected bigint, target_before bigint, "
              "target_after bigint, matched boolean")
    return spark.createDataFrame([(report.source_rows, report.written, report.rejected,
                                   report.target_before, report.target_rows, matched)], schema)


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters and throughput of the insert load."""
    report, _ = insert_load(spark, tables_dir)
    return report.to_df(spark, ["total", "written", "rejected", "elapsed_ms", "rows_per_second"])


# -- replace mode ----------------------------------------------------------

def replace_load(spark: SparkSession, tables_dir: str, target: FileTarget | None = None,
                 limit: ErrorLimit = NO_LIMIT, pre=None, post=None) -> tuple[SyncReport, FileTarget]:
    target = target or users_target(spark, tables_dir, "users-replace")
    return _run(spark, tables_dir, users_job("replace", limit, pre=pre, post=post), target), target


def write_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace mode: each row deletes every target row it collides with, then is inserted."""
    report, target = replace_load(spark, tables_dir)
    _require(report, "replace load")
    return target.read()


def target_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the target after the replace load, counted unfiltered."""
    report, target = replace_load(spark, tables_dir)
    _require(report, "replace load")
    return target.read().agg(F.count(F.lit(1)).alias("n"))


def keyed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the replace load, every incoming row that should survive is in the target."""
    report, target = replace_load(spark, tables_dir)
    _require(report, "replace load")
    expected = replace_survivors(with_key_values(report.accepted, USERS_KEYS), USERS_KEYS).select(*USERS_COLUMNS)
    present = _present(expected, target.read())
    counts = expected.agg(F.count(F.lit(1)).alias("expected")).crossJoin(
        present.agg(F.count(F.lit(1)).alias("present")))
    return counts.select("expected", "present", (F.col("expected") - F.col("present")).alias("missing"),
                         (F.col("expected") == F.col("present")).alias("matched"))


def _present(expected: DataFrame, target: DataFrame) -> DataFrame:
    """Expected rows found in the target with all values equal (NULL equal to NULL).

    Joined on id, which both sides hold once, then compared null-safely.
    """
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in USERS_COLUMNS])
    joined = expected.join(t, expected["id"] == t["_t_id"], "inner")
    same = F.lit(True)
    for c in USERS_COLUMNS:
        same = same & joined[c].eqNullSafe(joined[f"_t_{c}"])
    return joined.where(same).select(*USERS_COLUMNS)


def rerun_is_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeating the replace load on its own result changes nothing."""
    report, target = replace_load(spark, tables_dir)
    _require(report, "replace load")
    first_path = target.current_path()
    _require(replace_load(spark, tables_dir, target)[0], "second replace load")
    second = target.read()
    first = spark.read.parquet(first_path).select(*USERS_COLUMNS)
    changed = first.exceptAll(second).count() + second.exceptAll(first).count()
    schema = "rows_after_first bigint, rows_after_second bigint, changed bigint"
    return spark.createDataFrame([(first.count(), second.count(), changed)], schema)


LIMIT_BREACH_KEEPS_TARGET_SQL = f"SELECT * FROM {TARGET_TABLE}"


def limit_breach_keeps_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A replace load whose rejects breach the limit leaves the target as it was."""
    report, target = replace_load(spark, tables_dir, limit=SAMPLE_LIMIT)
    if report.outcome != "failed":
        raise RuntimeError("the error limit was expected to stop this load")
    return target.read()


def self_overwrite_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace-load into a target folder that the same job reads for its collision test.

    The target's current rows live in its own folder; the load reads them and
    writes the next version beside them, switching only once it is complete.
    """
    target = empty_target(spark, "users-self", USERS_TARGET)
    target.commit(read_table(spark, tables_dir, TARGET_TABLE))
    report, _ = replace_load(spark, tables_dir, target)
    _require(report, "replace load")
    return target.read()


# -- reloads with pre- and post-load statements -----------------------------

RELOAD_PRE = [f"select count(*) from {TARGET_TABLE}", f"truncate table {TARGET_TABLE}"]
RELOAD_POST = [f"select count(*) from {TARGET_TABLE}"]
RELOAD_COLUMNS = ["outcome", "source_rows", "rejected", "written", "target_before", "target_rows"]


def reload_replace(spark: SparkSession, tables_dir: str, limit: ErrorLimit = SAMPLE_LIMIT,
                   where: str | None = None, source: DataFrame | None = None) -> tuple[SyncReport, FileTarget]:
    """The nightly reload: count, truncate, replace-load, count again."""
    target = users_target(spark, tables_dir, "users-reload")
    job = users_job("replace", limit, where=where, pre=RELOAD_PRE, post=RELOAD_POST)
    return _run(spark, tables_dir, job, target, source), target


def users_reload_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the nightly users reload."""
    return reload_replace(spark, tables_dir)[0].to_df(spark, RELOAD_COLUMNS)


def users_by_id_ranges(spark: SparkSession, tables_dir: str, batch: int = 20000) -> DataFrame:
    """app_users read as disjoint ascending id ranges of about ``batch`` rows."""
    users = read_table(spark, tables_dir, "app_users")
    return in_key_ranges(users, "id", ranges_for_batch(users, batch))


def users_reload_by_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly reload with its source read in id ranges; same report as one scan."""
    source = users_by_id_ranges(spark, tables_dir)
    return reload_replace(spark, tables_dir, source=source)[0].to_df(spark, RELOAD_COLUMNS)


EMPTY_SOURCE_RELOAD_SQL = f"""
SELECT 'succeeded' AS outcome, CAST(0 AS BIGINT) AS source_rows, CAST(0 AS BIGINT) AS rejected,
       CAST(0 AS BIGINT) AS written, count(*) AS target_before, CAST(0 AS BIGINT) AS target_rows
FROM {TARGET_TABLE}
"""


def empty_source_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reload whose filter selects nothing still truncates and finishes cleanly."""
    report, _ = reload_replace(spark, tables_dir, where="created_at < '2000-01-01 00:00:00'")
    return report.to_df(spark, RELOAD_COLUMNS)


def hook_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each pre- and post-load statement of the reload returned, in order."""
    report, _ = reload_replace(spark, tables_dir, limit=NO_LIMIT)
    return statements_df(spark, report)


FAILING_PRE = [f"select count(*) from {TARGET_TABLE}", "delete from no_such_table",
               f"truncate table {TARGET_TABLE}"]


HOOK_FAILURE_ABORTS_SQL = f"""
SELECT 'failed' AS outcome, 2 AS statements_run, false AS truncated, CAST(0 AS BIGINT) AS written,
       false AS post_run, count(*) AS target_rows FROM {TARGET_TABLE}
"""


def hook_failure_aborts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A failing pre-load statement stops the job: nothing after it runs."""
    report, target = replace_load(spark, tables_dir, pre=FAILING_PRE, post=RELOAD_POST)
    schema = ("outcome string, statements_run int, truncated boolean, written bigint, "
              "post_run boolean, target_rows bigint")
    return spark.createDataFrame([(report.outcome, report.statements_run, report.truncated, report.written,
                                   report.post_run, target.count())], schema)


def pre_sql_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate in a pre-load step, then insert the active users."""
    target = users_target(spark, tables_dir, "users-pre")
    job = users_job("insert", NO_LIMIT, where="status = 1", pre=[f"truncate table {TARGET_TABLE}"])
    _require(_run(spark, tables_dir, job, target), "pre-load reload")
    return target.read()


BACKUP_COLUMNS = ["outcome", "source_rows", "rejected", "written", "target_rows"]


# Backup copy: a row is refused for a NULL in a NOT NULL column, an over-long
# value or a repeated id; any refusal fails the whole job under the limit.
USERS_BACKUP_INSERT_SQL = """
WITH r AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE username IS NULL OR email IS NULL OR password IS NULL OR created_at IS NULL OR updated_at IS NULL OR length(username) > 50 OR length(email) > 100 OR length(password) > 255 OR length(full_name) > 100 OR length(phone) > 20 OR id IN (SELECT id FROM app_users GROUP BY id HAVING count(*) > 1))
           AS rejected
  FROM app_users)
SELECT CASE WHEN rejected > 0 THEN 'failed' ELSE 'succeeded' END AS outcome, n AS source_rows, rejected,
       CASE WHEN rejected > 0 THEN 0 ELSE n END AS written, CASE WHEN rejected > 0 THEN 0 ELSE n END AS target_rows
FROM r
"""


def users_backup_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every user by wildcard into an empty backup table, allowing no rejects."""
    target = empty_target(spark, "users-backup", USERS_BACKUP, name="users_backup")
    report = _run(spark, tables_dir, users_job("insert", SAMPLE_LIMIT), target)
    return report.to_df(spark, BACKUP_COLUMNS)


# Target of the three-column reload: it assigns ids and fills the rest by default.
GENERATED_ID_TARGET = TargetSpec(
    USERS_SCHEMA, (UniqueKey(("username",), True), UniqueKey(("email",), True)), USERS_NOT_NULL,
    USERS_MAX_LENGTH, defaults={"status": 1, "created_at": F.localtimestamp, "updated_at": F.localtimestamp},
    generated=("id",))


def users_incremental_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload username, email and password of recent users; the target assigns ids.

    Writer names match target columns ignoring case, the filter names columns
    the query omits, and rows apply in ascending source id, which the reader
    knows although it does not deliver it.
    """
    catalog = TableCatalog(spark, tables_dir)
    reader = ReaderSpec(table="app_users", select_sql="select username, email, password from app_users",
                        where="id > 100 and created_at >= '2024-01-01 00:00:00'")
    source = load_source(catalog, reader).orderBy("id").withColumn(ORD, F.monotonically_increasing_id())
    source = source.checkpoint()
    target = FileTarget(spark, new_work_dir(spark, "users-incr"), GENERATED_ID_TARGET, name=TARGET_TABLE,
                        base=table_path(tables_dir, TARGET_TABLE))
    job = SyncJob(reader=reader, writer=WriterSpec(columns=["username", "EMAIL", "PASSWORD"],
                                                   write_mode="replace", pre_sql=RELOAD_PRE[:]),
                  error_limit=ErrorLimit(0, 0.0))
    report = _run(spark, tables_dir, job, target, source)
    return report.to_df(spark, BACKUP_COLUMNS)


# -- update mode -----------------------------------------------------------

UPDATE_COLUMNS = ["id", "full_name", "phone", "status", "updated_at"]


def update_load(spark: SparkSession, tables_dir: str, target: FileTarget | None = None) -> tuple[SyncReport, FileTarget]:
    target = target or users_target(spark, tables_dir, "users-update")
    job = SyncJob(reader=ReaderSpec(table="app_users", columns=UPDATE_COLUMNS),
                  writer=WriterSpec(columns=UPDATE_COLUMNS, write_mode="update", update_key=["id"]),
                  error_limit=NO_LIMIT, order_by=["id"])
    return _run(spark, tables_dir, job, target), target


WRITE_UPDATE_SQL = """
WITH j AS (
  SELECT t.*, s.id AS sid, s.full_name AS s_full_name, s.phone AS s_phone, s.status AS s_status,
         s.updated_at AS s_updated_at,
         s.id IS NOT NULL AND s.updated_at IS NOT NULL AND coalesce(length(s.phone) <= 20, true)
           AND coalesce(length(s.full_name) <= 100, true) AS ok
  FROM app_users_target t LEFT JOIN app_users s ON s.id = t.id)
SELECT id, username, email, password,
       CASE WHEN ok THEN s_full_name ELSE full_name END AS full_name,
       CASE WHEN ok THEN s_phone ELSE phone END AS phone,
       CASE WHEN ok THEN s_status ELSE status END AS status,
       created_at,
       CASE WHEN ok THEN s_updated_at ELSE updated_at END AS updated_at
FROM j
"""


def write_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update mode keyed on id: matched rows change only in the listed columns."""
    report, target = update_load(spark, tables_dir)
    _require(report, "update load")
    return target.read()


LOGIN_COLUMNS = ["id", "username", "email", "updated_at"]


def users_login_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after changed usernames and emails were carried in by id, but for values that another row holds."""
    target = users_target(spark, tables_dir, "users-logins")
    job = SyncJob(reader=ReaderSpec(table="app_users", columns=LOGIN_COLUMNS),
                  writer=WriterSpec(columns=LOGIN_COLUMNS, write_mode="update", update_key=["id"]),
                  error_limit=NO_LIMIT, order_by=["id"])
    _require(_run(spark, tables_dir, job, target), "login update")
    return target.read()


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the insert load refused, counted per reason: the operator's first look at a failed load."""
    report, _ = insert_load(spark, tables_dir)
    return report.rejects.groupBy(F.col(REASON).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


# -- bulk loads --------------------------------------------------------------

BULK_COPY_SCHEMA = ("source_rows bigint, rejected bigint, written bigint, target_rows bigint, seconds double, "
                    "rows_per_second double, cores int")


def bulk_users_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy ``bulk_users`` into an emptied users target in replace mode and report its rows per second."""
    target = empty_target(spark, "users-bulk-copy", USERS_TARGET)
    job = SyncJob(reader=ReaderSpec(table="bulk_users", columns=["*"]),
                  writer=WriterSpec(columns=["*"], write_mode="replace", pre_sql=[f"truncate table {TARGET_TABLE}"]),
                  error_limit=NO_LIMIT, order_by=["id"])
    report = _require(_run(spark, tables_dir, job, target), "bulk users copy")
    row = (report.source_rows, report.rejected, report.written, report.target_rows, report.elapsed_ms / 1000.0,
           report.rows_per_second, spark.sparkContext.defaultParallelism)
    return spark.createDataFrame([row], BULK_COPY_SCHEMA)


# -- rejected rows -----------------------------------------------------------

def users_reject_store(spark: SparkSession) -> RejectStore:
    """An empty store for users that a load rejects, with their reasons."""
    schema = StructType([*USERS_SCHEMA.fields, StructField("reason", StringType())])
    return RejectStore(spark, new_work_dir(spark, "users-rejects"), TargetSpec(schema), name="users_rejects")


def replay_rejects(store: RejectStore, target: FileTarget) -> DataFrame:
    """Load the rows of ``store`` into ``target`` once more, by ascending id: ``outcome`` and ``reason`` of each id.

    Loaded rows leave the store in the moment that they enter the target.
    """
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], write_mode="insert"), error_limit=NO_LIMIT,
                  order_by=["id"], before_insert=lambda rejects: store.keep_only(rejects, target))
    report = _require(run_sync(store.spark, job, store.read().select(*USERS_COLUMNS), target), "replay of rejected users")
    loaded = report.accepted.select("id", F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("reason"))
    return loaded.unionByName(report.rejects.select("id", F.lit("rejected").alias("outcome"), F.col(REASON).alias("reason")))


def patch_users(users: DataFrame, target: BucketedTarget) -> DataFrame:
    """Replace changed users in a large target; every row that left or entered it, as ``change``, id, username and email.

    Only the parts of the target that hold a touched key are rewritten and
    compared. If the load fails, the target stays as it was.
    """
    before = target.current_paths()
    job = SyncJob(reader=ReaderSpec(table="users", columns=["*"]),
                  writer=WriterSpec(columns=["*"], write_mode="replace"), error_limit=NO_LIMIT, order_by=["id"])
    _require(run_sync(users.sparkSession, job, users, target), "users patch")
    return target.changes_since(before).select("change", "id", "username", "email")


def bulk_users_load(spark: SparkSession, users: DataFrame, mode: str = "insert",
                    target: FileTarget | None = None) -> tuple[SyncReport, FileTarget]:
    """Load a users DataFrame into a constrained users target, empty unless given.

    The bulk copy that user-table throughput is quoted on: every column by
    wildcard, rows taken in ascending id, all three unique keys enforced.
    """
    target = target or empty_target(spark, f"users-bulk-{mode}", USERS_TARGET)
    job = SyncJob(reader=ReaderSpec(table="users", columns=["*"]),
                  writer=WriterSpec(columns=["*"], write_mode=mode), error_limit=NO_LIMIT, order_by=["id"])
    return _require(run_sync(spark, job, users, target), f"bulk users {mode}"), target
