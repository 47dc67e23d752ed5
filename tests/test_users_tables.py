"""The users jobs on the small tables, against the row-by-row model."""

import duckdb
import pytest

from ferrysync.plans import users

import simulate
from oracle import rows_of


def table(tables, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def model(tables):
    src, tgt = table(tables, "app_users"), table(tables, "app_users_target")
    return {"insert": simulate.insert(tgt, src), "replace": simulate.replace(tgt, src),
            "update": simulate.update(tgt, src, ["full_name", "phone", "status", "updated_at"])}


def test_append_and_rejects(spark, tables, model):
    want, rejected = model["insert"]
    assert rows_of(users.append_insert_mode(spark, tables)) == simulate.as_tuples(want)
    assert sorted(tuple(r) for r in users.reject_rows(spark, tables).collect()) == sorted(rejected)
    stats = users.reconcile_counts(spark, tables).first()
    assert stats.matched and stats.rejected == len(rejected)


def test_replace(spark, tables, model):
    want, _ = model["replace"]
    assert rows_of(users.write_replace(spark, tables)) == simulate.as_tuples(want)
    assert rows_of(users.self_overwrite_safe(spark, tables)) == simulate.as_tuples(want)
    assert users.rerun_is_noop(spark, tables).first().changed == 0
    assert users.keyed_reconcile(spark, tables).first().matched


def test_update(spark, tables, model):
    want, _ = model["update"]
    assert rows_of(users.write_update(spark, tables)) == simulate.as_tuples(want)


def test_reload_by_ranges_equals_one_scan(spark, tables):
    assert users.users_reload_by_key_range(spark, tables).collect() == users.users_reload_replace(spark, tables).collect()


def test_reload_statements(spark, tables):
    rows = users.hook_results(spark, tables).collect()
    assert [(r.phase, r.position) for r in rows] == [("pre", 1), ("pre", 2), ("post", 1)]
    assert rows[0].result == len(table(tables, "app_users_target")) and rows[1].result is None
