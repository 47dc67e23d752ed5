"""Queries, ranges, options and transactions for databases, checked as text and, where the dialect allows, by DuckDB."""

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.types import DecimalType, StructField, StructType
from ferrysync.operators.constraints import TargetSpec, UniqueKey
from ferrysync.operators.quality import ErrorLimit
from ferrysync.plans.sync import SyncJob, WriterSpec, run_sync
from ferrysync.session import new_work_dir
from ferrysync.sinks.files import FileTarget
from ferrysync.sources.database import (bounds_query, keys_query, literal,
                                        page_order, page_query, range_predicates, with_filter)
from ferrysync.sources.reader import ReaderSpec


def document(vendor, reader, channel=3):
    # Connection values made up for this test.
    at = {"host": "db.test", "port": 4000, "username": "sync", "password": "not-a-password", "table": "users",
          **({"service": "crm"} if vendor == "oracle" else {"database": "crm"})}
    return {"job": {"content": [{"reader": {"name": f"{vendor}reader", "parameter": {**at, **reader}},
                                 "writer": {"name": f"{vendor}writer", "parameter": at}}], "setting": {"speed": {"channel": channel}}}}


T = "create table t as select * from (values (1, 'a', 10), (2, 'b', 20), (3, 'a', 30), (4, null, 40)) v(id, name, n)"


@pytest.mark.parametrize("query,where,rows", [
    ("select id from t where name = 'a' or name = 'b'", "n > 15", [2, 3]),
    ("select id from t", "n > 15", [2, 3, 4]),
    ("select id from t order by id desc;", "n > 15", [4, 3, 2]),
    ("select id from t where name in (select name from t where n = 10) order by (n)", "n > 15", [3]),
    ("select id from (select * from t where n > 15) where name = ' where ' or id < 4", "name = 'a'", [3]),
    ("select id, ' order by ' as x from t", "id = 4", [4]),
    ("select max(id) as top from t group by name", "top < 4", [2, 3]),
    ("with s as (select id from t) select id from s", "id < 2", [1]),
    ("select id from t union all select 9", "id > 3", [4, 9]),
])
def test_a_filter_on_a_free_query(query, where, rows):
    db = duckdb.connect()
    db.execute(T)
    got = [r[0] for r in db.execute(with_filter(query, where)).fetchall()]
    assert (got if "order by id" in query else sorted(got)) == rows


KEYS = {
    "BIGINT": [1, 2, 2, 3, 2**62, -5, None] * 5 + list(range(100)),
    "VARCHAR": ["", "a", "A", "o'neil", "back\\slash", "中", "a b ", None] * 8 + ["hot"] * 60,
    "TIMESTAMP": [dt.datetime(2024, 1, 1, 0, 0, 0, i) for i in range(50)] + [None, dt.datetime(1999, 12, 31, 23, 59, 59)] * 3,
    "DATE": [dt.date(2024, 1, 1 + i % 28) for i in range(60)] + [None],
    "DECIMAL(38,10)": [Decimal("0.0000000001") * i for i in range(40)] + [Decimal("12345678901234567890.5"), None],
    "DOUBLE": [i / 7 for i in range(40)] + [None, -1e300, 1e300],
    "INTEGER": [None] * 5,
}


@pytest.mark.parametrize("kind", KEYS)
def test_ranges_hold_every_row_once(kind):
    db = duckdb.connect()
    db.execute(f"create table t (k {kind})")
    db.executemany("insert into t values (?)", [(v,) for v in KEYS[kind]])
    bounds = [r[0] for r in db.execute(bounds_query("postgresql", "select k from t", "k", 6, share=1)).fetchall()]
    predicates = range_predicates("postgresql", "k", bounds)
    counts = [db.execute(f"select count(*) from t where {p}").fetchone()[0] for p in predicates]
    once = " + ".join(f"coalesce(({p})::int, 0)" for p in predicates)
    assert db.execute(f"select count(*) from t where {once} <> 1").fetchone()[0] == 0
    assert sum(counts) == len(KEYS[kind]) and (len(counts) == 6 or kind == "INTEGER")


def test_literals_and_samples():
    assert literal("mysql", "a\\'b") == "'a\\\\''b'" and literal("oracle", "a\\'b") == "'a\\''b'"
    assert "RAND() < 0.01" in bounds_query("mysql", "q", "k", 4) and "DBMS_RANDOM.VALUE < 0.01" in bounds_query("oracle", "q", "k", 4)
    with pytest.raises(ValueError):
        literal("mysql", b"x")


def test_pages_are_ordered_by_a_declared_key():
    db = duckdb.connect()
    db.execute("create table a (x int, y int, z int unique, primary key (y, x))")
    db.execute("create table b (x int, y int unique)")
    db.execute("create table c (x int unique, y int unique)")
    keys = lambda table: db.execute(keys_query("postgresql", table, "main")).fetchall()
    assert page_order(keys("a")) == ["y", "x"] and page_order(keys("b")) == ["y"]
    for rows in (keys("c"), []):
        with pytest.raises(ValueError):
            page_order(rows)
    db.execute("insert into b select i, 10 - i from range(10) r(i)")
    assert db.execute(page_query("postgresql", "select * from b", ["y"], 3, 1)).fetchall() == [(6, 4), (5, 5), (4, 6)]
    assert page_query("oracle", "q", ["ID"], 5, 2).endswith('ORDER BY "ID" OFFSET 10 ROWS FETCH NEXT 5 ROWS ONLY')


class Recorder:
    """Stands in for a connection: notes the statements of each transaction."""
    log: list = []

    def __init__(self, spark, endpoint):
        pass

    def execute(self, statement):
        self.log.append(statement)
        return 7 if "COUNT" in statement.upper() else None

    def transaction(self, statements):
        self.log.append(list(statements))

    def preview(self, statements):
        self.log.append(("undone", *statements))
        return 0

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        pass


def load(spark, target, rows, mode, pre=(), limit=-1):
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], write_mode=mode, pre_sql=list(pre)),
                  error_limit=ErrorLimit(limit, 0.0), order_by=["id"])
    return run_sync(spark, job, spark.createDataFrame(rows, "id long, name string"), target)


def test_changed_or_lost_rows_do_not_reconcile(spark):
    class InPlace(FileTarget):
        """Applies loads in place, as a database does, and then alters the rows."""
        change = "true"

        def __getattribute__(self, name):
            if name == "committed_rows":
                raise AttributeError(name)
            return super().__getattribute__(name)

        def apply_replace(self, accepted, survivors, keys):
            held = self.read().join(accepted.select("id"), "id", "left_anti").unionByName(survivors.select("id", "name"))
            self.commit(held.selectExpr("id", f"IF({self.change}, name, 'x') AS name").where("id < 5"))

    spec = TargetSpec(spark.createDataFrame([], "id long, name string").schema, (UniqueKey(("id",)),))
    for change, top, matched in (("true", 4, True), ("id <> 2", 4, False), ("true", 5, False)):
        target = InPlace(spark, new_work_dir(spark, "in-place"), spec, name="t")
        target.commit(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"))
        target.change = change
        job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], write_mode="replace"), order_by=["id"], verify=True)
        report = run_sync(spark, job, spark.createDataFrame([(2, "n"), (top, "c")], "id long, name string"), target)
        assert report.outcome == "succeeded" and report.matched is matched, (change, top)
