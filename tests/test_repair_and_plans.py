"""Repair of faulty copies, and the queries that readers send to their databases."""

import json

import pytest
from pyspark.sql import types as T
from ferrysync.operators.constraints import TargetSpec
from ferrysync.plans.documents import staged_load_statements, validate_job_docs
from ferrysync.plans.repair import copy_faults, repair_copy
from ferrysync.plans.tables import file_target

PAIRS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_repair_makes_the_copy_equal(spark):
    source = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], PAIRS)
    target = file_target(spark, "copy", TargetSpec(PAIRS), name="copy")
    target.commit(spark.createDataFrame([(2, None), (3, "C"), (3, "c"), (4, "d"), (9, "x")], PAIRS))
    faults = repair_copy(source, target, "id")
    assert {tuple(r) for r in faults.collect()} == {(1, "missing"), (3, "repeated"), (3, "different"), (9, "extra")}
    assert sorted(map(tuple, target.read().collect())) == sorted(map(tuple, source.collect()))
    assert copy_faults(source, target.read(), "id").isEmpty()


def test_every_valid_document_has_load_statements(spark, tables):
    valid = {r.job_id for r in validate_job_docs(spark, tables).where("valid").collect()}
    rows = staged_load_statements(spark, tables).collect()
    assert {r.job_id for r in rows} == valid
    assert {(r.database, r.write_mode) for r in rows} == {(d, m) for d in ("mysql", "postgresql", "oracle")
                                                          for m in ("insert", "replace", "update")}
    assert all(r.statement.startswith("CREATE TABLE") for r in rows if r.position == 1)
