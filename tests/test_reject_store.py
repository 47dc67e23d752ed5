"""Rejected rows that are loaded once more after what blocked them is gone."""

import pytest
from pyspark.sql import functions as F

from ferrysync.plans.users import replay_rejects, users_reject_store
from ferrysync.sinks.files import FileTarget
from ferrysync.streaming.upsert import upsert_batches

from test_keyed_loads import frame, got_rows, load, user
from test_repeated_keys import SCHEMA, T1, T2, target
from test_repeated_keys import load as load_small

import simulate

TARGET = [user(90, "a", "x"), user(91, "b", "y"), user(92, "c", "z")]
INCOMING = [user(1, "A", "m1"), user(2, "b", "m2"), user(3, "a", "m3"), user(4, None, "m4"), user(5, "new", "m5")]


def rejected_load(spark):
    report, to = load(spark, TARGET, INCOMING, "insert")
    store = users_reject_store(spark)
    store.keep(report.rejects)
    to.execute("delete from users where id in (90, 92)")
    return store, to


def outcome(df):
    return sorted((tuple(r) for r in df.collect()))


def test_freed_rows_are_loaded_once(spark):
    store, to = rejected_load(spark)
    assert sorted((r.id, r.reason) for r in store.read().collect()) == [
        (1, "duplicate"), (2, "duplicate"), (3, "duplicate"), (4, "not_null")]
    left = [(2, "rejected", "duplicate"), (3, "rejected", "duplicate"), (4, "rejected", "not_null")]
    assert outcome(replay_rejects(store, to)) == [(1, "loaded", None), *left]
    assert got_rows(to.read()) == simulate.as_tuples([TARGET[1], INCOMING[0], INCOMING[4]])
    assert sorted(r.id for r in store.read().collect()) == [2, 3, 4]
    assert outcome(replay_rejects(store, to)) == left and to.count() == 3


def test_a_stop_between_the_writes_loses_nothing(spark, monkeypatch):
    store, to = rejected_load(spark)

    def stop(self, df, included=None):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(to), "append", stop)
        patch.setattr(type(store), "append", FileTarget.append)
        with pytest.raises(RuntimeError):
            replay_rejects(store, to)
    assert store.count() == 4 and to.count() == 2
    again = FileTarget(spark, to.path, to.spec, name=to.name)
    load_count = again.append(frame(spark, [user(50, "other", "load")]))  # a load in between takes another version
    assert load_count and store.count() == 4
    assert (1, "loaded", None) in outcome(replay_rejects(store, again))
    assert store.count() == 3 and again.count() == 4


def test_a_statement_that_fails_after_a_truncate_keeps_the_rows(spark):
    to = target(spark, rows=[(7, T1, "old")])
    report = load_small(spark, [(1, T1, "a")], to, "insert", pre_sql=["truncate table t", "delete from missing"])
    assert (report.outcome, report.target_rows) == ("failed", 1) and [r.id for r in to.read().collect()] == [7]


def test_a_replayed_batch_with_null_keys_changes_nothing(spark):
    to = target(spark)
    apply = upsert_batches(to, ["id"], ["at"])
    batch = spark.createDataFrame([(None, T1, "a"), (None, T2, "b"), (1, T1, "c")], SCHEMA)
    for _ in range(2):
        apply(batch, 0)
        assert sorted((r.id is None, r.name) for r in to.read().collect()) == [(False, "c"), (True, "b")]
