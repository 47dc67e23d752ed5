"""The job batch, column plans, exported files, and copies of dependent or keyless tables."""

import json
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ferrysync.operators.constraints import TargetSpec
from ferrysync.plans.batch import run_batch, run_job_batch
from ferrysync.plans.column_plan import column_widths, create_statement, target_column_plan
from ferrysync.plans.documents import validate_job_docs
from ferrysync.plans.repair import group_differences, reload_differing_groups
from ferrysync.plans.sales import REGION_SALES_SQL, copy_region, region_sales_copy
from ferrysync.plans.tables import file_target

from oracle import assert_matches


def body(reader=None, writer=None, **more):
    # Connection values made up for this test.
    at = {"host": "h", "port": 1, "username": "u", "password": "p", "database": "d", "table": "NATION"}
    return json.dumps({"job": {"content": [{"reader": {"name": "mysqlreader", "parameter": at | (reader or {})},
                                            "writer": {"name": "mysqlwriter", "parameter": at | {"table": "copy"} | (writer or {})}}]} | more})


def test_a_bad_document_stops_nothing(spark, tables):
    documents = {
        "not json": ("invalid", None, None, None),
        body(): ("succeeded", 25, 25, 25),
        body({"where": "n_nationkey < 10"}, {"preSql": ["truncate table copy"], "postSql": ["delete from copy where n_nationkey < 4"],
                                              "writeMode": "update"}): ("succeeded", 10, 10, 6),
        body({"selectSql": "select n_name from nation where n_nationkey = 1 or n_nationkey = 2", "where": "n_nationkey > 1"},
             {"columns": ["name"], "writeMode": "replace"}): ("succeeded", 1, 1, 1),
        body({"table": "no_such_table"}): ("failed", None, None, None),
        body({"columns": ["n_name"]}, {"columns": ["a", "b"]}): ("failed", None, None, None),
        body(writer={"preSql": ["select nothing from copy"]}): ("failed", None, None, None),
        body(writer={"postSql": ["delete from other"]}): ("failed", None, None, None),
    }
    rows = run_batch(spark, tables, [*enumerate(documents), (99, body())]).collect()
    assert [tuple(r)[1:5] for r in rows] == [*documents.values(), ("succeeded", 25, 25, 25)]
    assert all((r.reason is None) == (r.outcome == "succeeded") for r in rows)


def test_the_batch_runs_every_submitted_document(spark, tables):
    rows = run_job_batch(spark, tables).collect()
    valid = {r.job_id: r.valid for r in validate_job_docs(spark, tables).collect()}
    assert {r.job_id for r in rows} == set(valid) and all((r.outcome == "invalid") != valid[r.job_id] for r in rows)


def test_column_widths(spark):
    rows = [(1, "é", Decimal("0.5000000000"), None, 7, 1.5), (2, "abc", Decimal("-120.0000000001"), None, -1000, 1.5),
            (3, " ", Decimal("0"), None, 0, None), (4, "abc", None, None, 7, 2.5)]
    df = spark.createDataFrame(rows, "id long, a string, n decimal(38,10), none string, k int, x double")
    got = [tuple(r)[1:] for r in column_widths(df, "t").orderBy("position").collect()]
    assert got == [("id", 1, False, True, None, None, 1, 0), ("a", 2, False, False, 3, 3, None, None),
                   ("n", 3, True, False, None, None, 3, 10), ("none", 4, True, False, None, None, None, None),
                   ("k", 5, False, False, None, None, 4, 0), ("x", 6, True, False, None, None, None, None)]


def test_planned_tables_take_all_values(spark, tables):
    plan = target_column_plan(spark, tables)
    for name in ("ora_users", "cons_accounts"):
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        columns = plan.where(F.col("table_name") == name).orderBy("position").collect()
        assert [c.column_name for c in columns] == table.columns
        db = duckdb.connect()
        db.execute(create_statement(columns, table.schema, name))
        db.execute(f"insert into {name} select * from '{tables}/{name}.parquet'")
        assert db.execute(f"select * from {name} except all select * from '{tables}/{name}.parquet'").fetchall() == []
    keys = {(r.table_name, r.column_name) for r in plan.where("can_be_key").collect()}
    assert ("ora_users", "ID") in keys and not any(t == "cons_accounts" for t, _ in keys)


def test_region_copy(spark, tables):
    assert_matches(region_sales_copy(spark, tables), tables, REGION_SALES_SQL)


def test_a_failed_load_gives_all_three_tables_back(spark, tables, monkeypatch):
    make = lambda name: file_target(spark, f"r-{name}", TargetSpec(spark.read.parquet(f"{tables}/{name}.parquet").schema), name=name)
    targets = {name: make(name) for name in ("customer", "orders", "lineitem")}
    for name, target in targets.items():
        target.commit(spark.read.parquet(f"{tables}/{name}.parquet").limit(3))

    def stop(df, included=None):
        raise RuntimeError("stopped")

    monkeypatch.setattr(targets["lineitem"], "append", lambda df, included=None: stop(df) if included is None else
                        type(target).append(targets["lineitem"], df, included))
    with pytest.raises(RuntimeError):
        copy_region(spark, tables, "EUROPE", targets)
    assert [t.count() for t in targets.values()] == [3, 3, 3]


def test_keyless_copies_are_compared_row_by_row(spark):
    schema = "g string, x int"
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 1), (None, 5), (None, 6), ("c", 1)]
    copy = [("a", 1), ("a", None), ("a", None), ("b", 1), (None, 5), (None, 5), (None, 5)]
    source = spark.createDataFrame(rows, schema)
    target = file_target(spark, "keyless", TargetSpec(source.schema), name="t")
    target.commit(spark.createDataFrame(copy, schema))
    found = {r.part: tuple(r)[1:] for r in reload_differing_groups(source, target, F.col("g")).collect()}
    assert found == {"a": (3, 3, 1, 1, False), "b": (1, 1, 0, 0, True), None: (2, 3, 1, 2, False), "c": (1, 0, 1, 0, False)}
    assert target.read().exceptAll(source).isEmpty() and target.count() == 7
    assert group_differences(source, target.read(), F.col("g")).where("NOT matched").isEmpty()
