"""Generated users: shape, determinism, and bulk loads into the users target."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ferrysync.plans.users import bulk_users_load
from ferrysync.sources.generate import generate_users

NOW = dt.datetime(2026, 1, 1, 8, 30, 0)


def test_rows_follow_the_documented_formats(spark):
    rows = generate_users(spark, 3000, seed=3, now=NOW).collect()
    assert [r.id for r in sorted(rows)] == list(range(1, 3001))
    for r in rows:
        padded = f"{r.id:010d}"
        assert r.username == f"user_{padded}"
        assert r.email == f"user_{padded}@example.com"
        assert r.full_name == f"User {padded}"
        assert re.fullmatch(r"[A-Za-z0-9]{12}", r.password)
        assert re.fullmatch(r"138[1-9]\d{7}", r.phone)
        assert r.status in (0, 1)
        assert r.created_at == NOW and r.updated_at == NOW
    active = sum(r.status for r in rows) / len(rows)
    assert 0.87 < active < 0.93
    assert len({r.password for r in rows}) == len(rows)


def test_rows_do_not_depend_on_partitioning(spark):
    one = generate_users(spark, 500, seed=9, now=NOW, num_partitions=1).collect()
    many = generate_users(spark, 500, seed=9, now=NOW, num_partitions=7).collect()
    other_seed = generate_users(spark, 500, seed=10, now=NOW).collect()
    assert sorted(one) == sorted(many)
    assert sorted(one) != sorted(other_seed)


def test_empty_and_single(spark):
    assert generate_users(spark, 0, now=NOW).count() == 0
    assert [r.id for r in generate_users(spark, 1, now=NOW).collect()] == [1]


def test_bulk_loads_keep_every_generated_row(spark):
    users = generate_users(spark, 2000, seed=5, now=NOW)
    report, target = bulk_users_load(spark, users, "insert")
    assert (report.source_rows, report.written, report.rejected, report.target_rows) == (2000, 2000, 0, 2000)
    report, target = bulk_users_load(spark, users, "replace", target=target)
    assert (report.written, report.target_rows) == (2000, 2000)
    changed = users.withColumn("status", F.lit(0).cast("tinyint"))
    report, target = bulk_users_load(spark, changed, "update", target=target)
    assert report.target_rows == 2000
    assert sorted(target.read().collect()) == sorted(changed.collect())
