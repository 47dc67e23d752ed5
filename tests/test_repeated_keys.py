"""Loads whose source repeats keys, and loads that fail after their pre-load statements."""

from datetime import datetime

import pytest
from ferrysync.operators.constraints import TargetSpec, UniqueKey
from ferrysync.operators.quality import ErrorLimit
from ferrysync.plans.streams import stream_users_upsert
from ferrysync.plans.sync import SyncJob, WriterSpec, run_sync
from ferrysync.session import new_work_dir
from ferrysync.sinks.files import FileTarget
from ferrysync.sources.incremental import parse_mark
from ferrysync.sources.reader import ReaderSpec

SCHEMA = "id long, at timestamp_ntz, name string"


def target(spark, keys=(("id",),), rows=()):
    schema = spark.createDataFrame([], SCHEMA).schema
    spec = TargetSpec(schema=schema, keys=tuple(UniqueKey(k) for k in keys))
    made = FileTarget(spark, new_work_dir(spark, "repeated"), spec, name="t")
    if rows:
        made.commit(spark.createDataFrame(list(rows), SCHEMA))
    return made


def load(spark, rows, to, mode, limit=-1, **writer):
    job = SyncJob(reader=ReaderSpec(table="t"), writer=WriterSpec(columns=["*"], write_mode=mode, **writer),
                  error_limit=ErrorLimit(limit, 0.0))
    return run_sync(spark, job, spark.createDataFrame(rows, SCHEMA), to)


T1, T2 = datetime(2024, 1, 1, 0, 0, 0, 100), datetime(2024, 1, 1, 0, 0, 0, 200)


@pytest.mark.parametrize("mode,rejected", [("insert", 1), ("replace", 0)])
def test_a_repeated_id_stays_once(spark, mode, rejected):
    to = target(spark)
    report = load(spark, [(1, T1, "a"), (1, T1, "b"), (2, T1, "c")], to, mode)
    assert (report.outcome, report.rejected) == ("succeeded", rejected)
    assert sorted(r.id for r in to.read().collect()) == [1, 2]


def test_key_parts_a_hundred_microseconds_apart_differ(spark):
    to = target(spark, keys=(("id",), ("at", "name")))
    load(spark, [(1, T1, "a"), (2, T2, "a")], to, "replace")
    assert to.count() == 2


def test_a_failed_load_gives_back_what_a_truncate_took(spark):
    to = target(spark, rows=[(7, T1, "old")])
    report = load(spark, [(1, T1, "a"), (1, T1, "b")], to, "insert", limit=0, pre_sql=["truncate table t"])
    assert (report.outcome, report.written, report.target_rows) == ("failed", 0, 1)
    assert [r.id for r in to.read().collect()] == [7]


def test_a_failed_last_statement_keeps_the_count_of_written_rows(spark):
    report = load(spark, [(1, T1, "a")], target(spark), "insert", post_sql=["select no_such_column from t"])
    assert (report.outcome, report.written, report.target_rows) == ("failed", 1, 1)


def test_updates_match_null_key_parts_and_add_a_new_key_once(spark):
    to = target(spark, keys=(("id", "name"),), rows=[(1, T1, None), (2, T1, "x")])
    load(spark, [(1, T2, None), (3, T1, "y"), (3, T2, "y")], to, "update")
    assert sorted(((r.id, r["at"]) for r in to.read().collect())) == [(1, T2), (2, T1), (3, T2)]


def test_upserts_keep_to_the_first_number_of_buckets(spark):
    to = target(spark)
    to.upsert_by_key(spark.createDataFrame([(i, T1, "a") for i in range(20)], SCHEMA), ["id"], buckets=8)
    to.upsert_by_key(spark.createDataFrame([(i, T2, "b") for i in range(20)], SCHEMA), ["id"], buckets=5)
    assert to.count() == 20 and {r.name for r in to.read().collect()} == {"b"}


def test_the_stream_reads_a_table_of_part_files(spark, tables):
    folder = new_work_dir(spark, "tables")
    for name, parts in (("app_users", 3), ("app_users_target", 1)):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    got = {r.id for r in stream_users_upsert(spark, folder).collect()}
    assert got == {r.id for r in stream_users_upsert(spark, tables).collect()}


def test_time_marks_keep_their_fraction():
    assert parse_mark(str(T1), "timestamp") == T1
    assert parse_mark(" 2024-01-01 00:00:00 ", "timestamp") == datetime(2024, 1, 1)
