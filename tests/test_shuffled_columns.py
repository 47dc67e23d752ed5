"""Keyed loads send key values, not whole rows of a large target, through a shuffle."""

import pytest
from pyspark.sql import functions as F

from ferrysync.operators.constraints import TargetSpec, UniqueKey, with_key_values
from ferrysync.operators.keyed import ORD, admit_inserts, evict
from ferrysync.operators.update import apply_updates

KEYS = (UniqueKey(("id",)), UniqueKey(("name",)))


@pytest.fixture
def large_tables(spark):
    """Joins as Spark plans them for tables too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def shuffles_with(df, column: str) -> int:
    """Number of shuffles in the plan of ``df`` that carry ``column``."""
    def count(node) -> int:
        output, children = node.output(), node.children()
        own = node.nodeName() == "Exchange" and column in [output.apply(i).name() for i in range(output.size())]
        return own + sum(count(children.apply(i)) for i in range(children.size()))
    return count(df._jdf.queryExecution().executedPlan())


def rows_of(spark, rows, keys=KEYS):
    return with_key_values(spark.createDataFrame(rows, "id long, name string, held string"), keys)


def test_a_small_replace_load_shuffles_no_target_row(spark, large_tables):
    target = rows_of(spark, [(i, f"n{i}", "x") for i in range(9)] + [(None, "n20", "x"), (None, "n3", "x")])
    kept = evict(target, rows_of(spark, [(1, "n3", "y")]), KEYS)
    assert shuffles_with(kept, "held") == 0
    assert sorted(r.name for r in kept.collect()) == ["n0", "n2", "n20", "n4", "n5", "n6", "n7", "n8"]


def test_a_reload_by_one_key_shuffles_no_target_row(spark, large_tables):
    target = rows_of(spark, [(i, f"n{i}", "x") for i in range(9)] + [(None, "none", "x")], KEYS[:1])
    kept = evict(target, rows_of(spark, [(i, "", "y") for i in range(8)], KEYS[:1]), KEYS[:1], reload=True)
    assert shuffles_with(kept, "held") == 0
    assert sorted(r.name for r in kept.collect()) == ["n8", "none"]


def test_an_update_shuffles_only_unlisted_columns_of_the_target(spark, large_tables):
    schema = "a long, b int, listed string, other string"
    target = spark.createDataFrame([(1, 1, "old", "p"), (1, 1, "old", "q"), (1, None, "old", "r"), (2, 1, "old", "s")], schema)
    incoming = spark.createDataFrame([(1, 1, "early", 1), (1, 1, None, 2), (1, None, "new", 1), (3, 1, "new", 1)],
                                     f"a long, b int, listed string, {ORD} int")
    updated, rejected, changes = apply_updates(target, incoming, ["a", "b"], TargetSpec(target.schema))
    assert shuffles_with(updated, "listed") == 0
    assert sorted(map(tuple, updated.collect()), key=repr) == [
        (1, 1, None, "p"), (1, 1, None, "q"), (1, None, "new", "r"), (2, 1, "old", "s"), (3, 1, "new", None)]
    assert rejected.count() == 0
    assert sorted(map(tuple, changes.collect()), key=repr) == [(1, 1, None), (1, None, "new"), (3, 1, "new")]


def test_an_insert_load_shuffles_whole_rows_once(spark, large_tables):
    plans = []
    target = rows_of(spark, [(1, "a", "x"), (2, "b", "x")])
    rows = rows_of(spark, [(1, "c", "y"), (3, "b", "y"), (None, "a", "y"), (4, "d", "y")]).select("*", F.col("id").alias(ORD))
    accepted, refused = admit_inserts(rows, KEYS, target, checkpoint=lambda df: plans.append(df) or df.checkpoint())
    assert shuffles_with(plans[0], "held") == 1
    assert [r.id for r in accepted.collect()] == [4]
    assert sorted(r.name for r in refused.collect()) == ["a", "b", "c"]
