"""Jobs over the utility account extract.

The extract was paged without a snapshot, so rows repeat exactly and some
account ids arrive in several differing versions. These jobs find both,
reduce the extract to one row per account with a fixed choice, and run the
nightly keyed reload and its resumable incremental form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.constraints import TargetSpec, UniqueKey
from ..operators.keyed import last_per_key
from ..operators.quality import ErrorLimit
from ..session import new_work_dir
from ..sinks.files import FileTarget
from ..sources.files import TableCatalog, read_table, table_path
from ..sources.incremental import MARKS_SCHEMA, MarkStore, parse_mark
from ..sources.reader import ReaderSpec
from .sync import SyncJob, SyncReport, WriterSpec, run_sync
from .tables import file_target

# The 41 columns of the account extract, in table order.
CONS_COLUMNS = [
    "cons_id", "cust_id", "cons_no", "cons_name", "cust_query_no", "tmp_pay_rela_no", "orgn_cons_no",
    "cons_sort_code", "elec_addr", "trade_code", "elec_type_code", "contract_cap", "run_cap",
    "shift_no", "lode_attr_code", "volt_code", "hec_industry_code", "holiday", "build_date",
    "ps_date", "cancel_date", "due_date", "notify_mode", "settle_mode", "status_code", "org_no",
    "rrio_code", "chk_cycle", "last_chk_date", "checker_no", "poweroff_code", "transfer_code",
    "mr_sect_no", "note_type_code", "tmp_flag", "tmp_date", "ppm_flag", "ppm_type", "user_type",
    "urban_rural_flag", "market_prop_sort",
]
_DOUBLE = {"contract_cap", "run_cap"}
_INT = {"chk_cycle"}
_LONG = {"cons_id", "cust_id"}
_TIME = {"build_date", "ps_date", "cancel_date", "due_date", "last_chk_date", "tmp_date"}


def _type(name: str) -> T.DataType:
    if name in _LONG:
        return T.LongType()
    if name in _DOUBLE:
        return T.DoubleType()
    if name in _INT:
        return T.IntegerType()
    if name in _TIME:
        return T.TimestampNTZType()
    return T.StringType()


CONS_SCHEMA = T.StructType([T.StructField(c, _type(c)) for c in CONS_COLUMNS])
CONS_TARGET = TargetSpec(CONS_SCHEMA, (UniqueKey(("cons_id",)),))
CONS_TARGET_NAME = "c_cons"

# Region whose offices the nightly job purges after loading.
PURGED_REGION = "31805"
PURGE_STATEMENT = f"delete from {CONS_TARGET_NAME} where left(org_no, 5) = '{PURGED_REGION}'"

KEPT_COLUMNS = ["cons_id", "org_no", "status_code", "run_cap", "last_chk_date"]

_ALL = ", ".join(CONS_COLUMNS)
_LATEST_FIRST = ", ".join(["last_chk_date DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in CONS_COLUMNS])
DEDUPED_ACCOUNTS_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY cons_id ORDER BY {_LATEST_FIRST}) AS rn
  FROM cons_accounts) WHERE rn = 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT cons_id, status_code, run_cap, last_chk_date, copies FROM (
  SELECT *, count(*) AS copies FROM cons_accounts GROUP BY ALL) WHERE copies > 1
"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, all 41 columns equal (NULL equal to NULL)."""
    accounts = read_table(spark, tables_dir, "cons_accounts")
    counted = accounts.groupBy(*CONS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select("cons_id", "status_code", "run_cap",
                                                     "last_chk_date", "copies")


CONFLICTING_VERSIONS_SQL = """
SELECT cons_id, count(*) AS versions, sum(copies) AS rows FROM (
  SELECT *, count(*) AS copies FROM cons_accounts GROUP BY ALL)
GROUP BY cons_id HAVING count(*) >= 2
"""


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids delivered in two or more differing versions."""
    accounts = read_table(spark, tables_dir, "cons_accounts")
    distinct_rows = accounts.groupBy(*CONS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("cons_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("bigint").alias("rows"))
            .where(F.col("versions") >= 2))


def dedupe_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account: latest ``last_chk_date`` (NULL earliest), then the greatest row."""
    return last_per_key(accounts.select(*CONS_COLUMNS), ["cons_id"], ["last_chk_date"])


DEDUPE_BY_KEY_SQL = f"SELECT {', '.join(KEPT_COLUMNS)} FROM ({DEDUPED_ACCOUNTS_SQL})"


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract reduced to one row per account before a keyed load."""
    return dedupe_accounts(read_table(spark, tables_dir, "cons_accounts")).select(*KEPT_COLUMNS)


def nightly_reload_job(writer_columns: list[str] | None = None) -> SyncJob:
    """Truncate, replace-load keyed on cons_id, then purge one region's offices."""
    return SyncJob(
        reader=ReaderSpec(table="cons_accounts", columns=list(CONS_COLUMNS)),
        writer=WriterSpec(columns=list(writer_columns or CONS_COLUMNS), write_mode="replace",
                          pre_sql=[f"truncate table {CONS_TARGET_NAME}"], post_sql=[PURGE_STATEMENT]),
        error_limit=ErrorLimit(0, 0.0),
        order_by=["last_chk_date"], order_unique=False,
    )


def run_nightly_reload(spark: SparkSession, tables_dir: str) -> tuple[SyncReport, FileTarget]:
    target = file_target(spark, "cons-nightly", CONS_TARGET, name=CONS_TARGET_NAME)
    report = run_sync(spark, nightly_reload_job(), TableCatalog(spark, tables_dir), target)
    return report, target


CONS_NIGHTLY_RELOAD_SQL = f"""
SELECT * FROM ({DEDUPED_ACCOUNTS_SQL}) WHERE (left(org_no, 5) = '{PURGED_REGION}') IS NOT TRUE
"""


def cons_nightly_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly account reload; returns the target as read back."""
    report, target = run_nightly_reload(spark, tables_dir)
    if report.outcome != "succeeded":
        raise RuntimeError(f"nightly reload failed: {report.reason}")
    return target.read()


# The submitted accounts job leaves three columns out of its writer list.
WIDTH_CHECK_WRITER = [c for c in CONS_COLUMNS if c not in ("ppm_flag", "ppm_type", "user_type")]


def cons_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 41-to-38 column job fails in planning: no truncate, no row written."""
    target = file_target(spark, "cons-width", CONS_TARGET, name=CONS_TARGET_NAME)
    report = run_sync(spark, nightly_reload_job(WIDTH_CHECK_WRITER), TableCatalog(spark, tables_dir), target)
    schema = "reader_columns int, writer_columns int, outcome string, truncated boolean, written bigint"
    return spark.createDataFrame([(len(CONS_COLUMNS), len(WIDTH_CHECK_WRITER), report.outcome,
                                   report.truncated, report.written)], schema)


def resume_accounts(spark: SparkSession, accounts: DataFrame, marks: MarkStore, target: FileTarget,
                    job_name: str = "cons_nightly", stop_at: int | None = None) -> SyncReport:
    """Load accounts newer than the saved cons_id mark, upserting by key; save the next mark.

    ``stop_at`` ends the run early after the accounts up to that id, as a
    stopped run would; the mark saved then lets the next run resume exactly.
    The mark is saved only after the target version is committed.
    """
    mark = parse_mark(marks.latest(job_name, "cons_id"), "int")
    newer = accounts if mark is None else accounts.where(F.col("cons_id") > F.lit(mark))
    if stop_at is not None:
        newer = newer.where(F.col("cons_id") <= F.lit(stop_at))
    upper = newer.agg(F.max("cons_id")).first()[0]
    if upper is None:
        return SyncReport()
    newer = newer.where(F.col("cons_id") <= F.lit(upper))
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(write_mode="replace"),
                  error_limit=ErrorLimit(-1, 0.0), order_by=["last_chk_date"], order_unique=False)
    report = run_sync(spark, job, newer.select(*CONS_COLUMNS), target)
    if report.outcome == "succeeded":
        marks.save(job_name, "cons_id", upper)
    return report


def reload_region(accounts: DataFrame, target: FileTarget, region: str) -> int:
    """Replace one region's accounts in ``target`` by those of ``accounts``, in one version; the rows loaded.

    An account belongs to the region whose code its ``org_no`` starts with.
    Accounts gone from the region vanish, accounts that moved into it move, and
    all other rows stay. If the region's rows read back are not as many as were
    loaded, the target gets its earlier rows back and the reload fails.
    """
    inside = F.coalesce(F.col("org_no").startswith(region), F.lit(False))
    incoming = dedupe_accounts(accounts.where(inside)).checkpoint()
    loaded, before = incoming.count(), target.current_paths()
    moved = incoming.select(F.col("cons_id").alias("moved_id"))
    kept = target.read().where(~inside).join(moved, F.col("cons_id").eqNullSafe(F.col("moved_id")), "left_anti")
    target.commit(kept.unionByName(incoming))
    found = target.read().where(inside).count()
    if found != loaded:
        target.restore(before)
        raise RuntimeError(f"region {region} holds {found} accounts after a load of {loaded}")
    return loaded


def marks_store(spark: SparkSession, tables_dir: str, label: str) -> MarkStore:
    """A mark store that starts from the saved marks table."""
    return MarkStore(spark, FileTarget(spark, new_work_dir(spark, label), TargetSpec(MARKS_SCHEMA),
                                       name="sync_marks", base=table_path(tables_dir, "sync_marks")))


CONS_RESUME_AFTER_STOP_SQL = f"""
SELECT {', '.join(KEPT_COLUMNS)} FROM ({DEDUPED_ACCOUNTS_SQL})
WHERE cons_id > coalesce((
  SELECT CAST(trim(mark_value) AS BIGINT) FROM (
    SELECT mark_value, row_number() OVER (ORDER BY saved_at DESC, mark_id DESC) AS rn
    FROM sync_marks WHERE run_status = 'success' AND mark_value IS NOT NULL
      AND job_name = 'cons_nightly' AND mark_column = 'cons_id') WHERE rn = 1), -9223372036854775807)
"""


def cons_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the account load from its last successful mark; newer accounts upserted by key."""
    accounts = read_table(spark, tables_dir, "cons_accounts")
    target = file_target(spark, "cons-resume", CONS_TARGET, name=CONS_TARGET_NAME)
    report = resume_accounts(spark, accounts, marks_store(spark, tables_dir, "cons-marks"), target)
    if report.outcome != "succeeded":
        raise RuntimeError(f"account resume failed: {report.reason}")
    return target.read().select(*KEPT_COLUMNS)


POST_SQL_PURGE_SQL = f"""
SELECT cons_id, org_no FROM cons_accounts WHERE (left(org_no, 5) = '{PURGED_REGION}') IS NOT TRUE
"""


def post_sql_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the whole extract to a key-less target, then purge one region after the load."""
    target = file_target(spark, "cons-purge", TargetSpec(CONS_SCHEMA), name=CONS_TARGET_NAME)
    job = SyncJob(reader=ReaderSpec(table="cons_accounts", columns=["*"]),
                  writer=WriterSpec(columns=["*"], write_mode="insert", post_sql=[PURGE_STATEMENT]),
                  error_limit=ErrorLimit(0, 0.0))
    report = run_sync(spark, job, TableCatalog(spark, tables_dir), target)
    if report.outcome != "succeeded":
        raise RuntimeError(f"account load failed: {report.reason}")
    return target.read().select("cons_id", "org_no")
