"""File targets, pre- and post-load statements, error limits and column mapping."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrysync.operators.constraints import TargetSpec, UniqueKey
from ferrysync.operators.mapping import MappingError, project, resolve_wildcard
from ferrysync.operators.quality import ErrorLimit
from ferrysync.plans.sync import SyncJob, WriterSpec, run_sync
from ferrysync.session import new_work_dir
from ferrysync.sinks.files import FileTarget
from ferrysync.sources.reader import ReaderSpec


def small_target(spark, rows=((1, "a"), (2, "b"))):
    spec = TargetSpec(spark.createDataFrame([], "id long, name string").schema)
    target = FileTarget(spark, new_work_dir(spark, "t"), spec, name="t")
    if rows:
        target.commit(spark.createDataFrame(list(rows), "id long, name string"))
    return target


def test_failed_write_leaves_previous_version(spark):
    target = small_target(spark)
    bad = spark.createDataFrame([(3, "c")], "id long, name string").withColumn(
        "id", F.when(F.col("id") == 3, F.raise_error("stop")).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception):
        target.commit(bad)
    assert sorted(target.read().collect()) == [(1, "a"), (2, "b")]
    target.commit(spark.createDataFrame([(9, "z")], "id long, name string"))
    assert target.read().collect() == [(9, "z")]


def test_append_keeps_earlier_rows_without_rewriting(spark):
    target = small_target(spark)
    target.append(spark.createDataFrame([(3, "c")], "id long, name string"))
    assert sorted(target.read().collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(target.current_paths()) == 2


def test_statements(spark):
    target = small_target(spark, ((1, "a"), (2, None), (3, "ab")))
    assert target.execute("select count(*) from t") == 3
    target.execute("delete from t where left(name, 1) = 'a'")
    assert target.read().collect() == [(2, None)]          # NULL predicate keeps the row
    target.execute("TRUNCATE TABLE t;")
    assert target.count() == 0
    with pytest.raises(LookupError):
        target.execute("delete from no_such_table")


def test_failing_pre_statement_stops_the_job(spark):
    target = small_target(spark)
    source = spark.createDataFrame([(5, "e")], "id long, name string")
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], pre_sql=[
        "select count(*) from t", "delete from missing", "truncate table t"], post_sql=["select count(*) from t"]),
        error_limit=ErrorLimit(-1, 0.0))
    report = run_sync(spark, job, source, target)
    assert (report.outcome, report.statements_run, report.truncated, report.post_run) == ("failed", 2, False, False)
    assert sorted(target.read().collect()) == [(1, "a"), (2, "b")]


def test_width_mismatch_fails_before_any_statement(spark):
    target = small_target(spark)
    source = spark.createDataFrame([(5, "e", 1)], "id long, name string, extra int")
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["id", "name"], pre_sql=["truncate table t"]))
    report = run_sync(spark, job, source, target)
    assert report.outcome == "failed" and not report.truncated and report.statements_run == 0
    assert target.count() == 2


# (written, errors, record, percentage, exceeded), by the limit's definition;
# the last row differs from a rule that skips the share test when nothing is written.
LIMIT_CASES = [
    (99, 1, 0, 0.02, True),
    (7, 3, 3, 0.0, False),
    (100, 2, -1, 0.02, False),
    (98, 2, -1, 0.02, True),
    (0, 5, -1, 0.02, True),
    (0, 0, 0, 0.02, False),
]


@pytest.mark.parametrize("written,errors,record,percentage,exceeded", LIMIT_CASES)
def test_error_limit(written, errors, record, percentage, exceeded):
    assert ErrorLimit(record, percentage).exceeded(errors, written) is exceeded


def test_breached_limit_leaves_target_intact(spark):
    target = small_target(spark)
    source = spark.createDataFrame([(5, None)], "id long, name string")
    spec = TargetSpec(target.spec.schema, not_null=("name",))
    target.spec = spec
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], pre_sql=["truncate table t"]),
                  error_limit=ErrorLimit(0, 0.02))
    report = run_sync(spark, job, source, target)
    assert report.outcome == "failed" and report.rejected == 1 and not report.truncated
    assert target.count() == 2


def test_name_rules(spark):
    df = spark.createDataFrame([(1, "x")], "ID long, NAME string")
    assert project(df, ["ID", "NAME"], "exact").columns == ["ID", "NAME"]
    with pytest.raises(MappingError):
        project(df, ["name"], "exact")
    low = spark.createDataFrame([(1, "x")], "id long, username string")
    assert project(low, ["ID", "UserName"], "fold_lower").columns == ["id", "username"]
    assert project(low, ["username", "*"]).columns == ["id", "username"]


def test_wildcard_resolution():
    src = ["id", "username", "email"]
    assert resolve_wildcard(src, ["EMAIL", "ID", "USERNAME"]) == "by_name"
    assert resolve_wildcard(src, ["a", "b", "c"]) == "by_position"
    with pytest.raises(MappingError):
        resolve_wildcard(src, ["a", "b"])


def test_csv_target_round_trip_keeps_odd_text(spark):
    # Made-up values exercising quoting, blanks, tabs, NULL versus empty text and micro-seconds.
    import datetime as dt
    rows = [(1, 'a,"b"', " lead", dt.datetime(2024, 1, 1, 0, 0, 0, 1)), (2, "", None, None),
            (3, "tab\there", "多字节 😀", dt.datetime(2025, 12, 31, 23, 59, 59, 999999)), (4, "\\N?", "line\nbreak", None)]
    schema = "id long, a string, b string, ts timestamp_ntz"
    spec = TargetSpec(spark.createDataFrame([], schema).schema)
    target = FileTarget(spark, new_work_dir(spark, "csv"), spec, name="c", fmt="csv")
    target.commit(spark.createDataFrame(rows, schema))
    assert sorted(target.read().collect()) == sorted(rows)


def test_interrupted_version_is_never_read(spark):
    schema = T.StructType([T.StructField("n", T.LongType())])
    target = FileTarget(spark, new_work_dir(spark, "versions"), TargetSpec(schema), name="t")
    target.commit(spark.range(3).withColumnRenamed("id", "n"))
    # A newer version folder whose load never committed: data files, no marker.
    spark.range(100, 105).withColumnRenamed("id", "n").write.parquet(f"{target.path}/v000002")
    os.remove(f"{target.path.removeprefix('file:')}/v000002/_SUCCESS")
    assert sorted(r.n for r in target.read().collect()) == [0, 1, 2]
    assert target.version_count() == 1
    target.append(spark.range(7, 8).withColumnRenamed("id", "n"))
    assert sorted(r.n for r in target.read().collect()) == [0, 1, 2, 7]
    assert target.current_path().endswith("v000003")


def test_a_row_lost_after_the_write_does_not_reconcile(spark):
    class Leaking(FileTarget):
        def commit(self, df):
            path = super().commit(df)
            if not path.endswith("v000001"):
                rows = self.committed_rows
                super().commit(self.read().where("id <> 2"))
                self.committed_rows = rows
            return path

    spec = TargetSpec(spark.createDataFrame([], "id long, name string").schema, (UniqueKey(("id",)),))
    source = spark.createDataFrame([(2, "new"), (3, "c")], "id long, name string")
    for kind, matched in ((FileTarget, True), (Leaking, False)):
        for mode in ("replace", "update"):
            target = kind(spark, new_work_dir(spark, "t"), spec, name="t")
            target.commit(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"))
            job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], write_mode=mode))
            assert run_sync(spark, job, source, target).matched is matched, (kind, mode)
