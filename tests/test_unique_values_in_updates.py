"""Updates that change unique values, against a target that applies them one by one."""

import random

import pytest

from ferrysync.operators import contested
from ferrysync.operators.quality import ErrorLimit
from ferrysync.plans.sync import SyncJob, WriterSpec, run_sync
from ferrysync.plans.tables import USERS_TARGET
from ferrysync.plans.users import users_login_update
from ferrysync.session import new_work_dir
from ferrysync.sinks.files import FileTarget
from ferrysync.sources.reader import ReaderSpec

import simulate
from test_keyed_loads import frame, got_rows, load, user

LISTED = ["username", "email", "updated_at"]


def one_by_one(target, incoming):
    """The target after updates by id in the given order, and the id and reason of each refused one."""
    rows, refused = {r["id"]: dict(r) for r in target}, []
    for new in incoming:
        changed = dict(rows.get(new["id"], {"id": new["id"], "password": None, "created_at": None}), **{c: new[c] for c in LISTED})
        why = simulate.violation(changed)
        if why is None and any(simulate.keys(changed) & simulate.keys(r) for i, r in rows.items() if i != new["id"]):
            why = "duplicate"
        if why:
            refused.append((new["id"], why))
        else:
            rows[new["id"]] = changed
    return simulate.as_tuples(list(rows.values())), sorted(refused)


def update(spark, target_rows, incoming):
    target = FileTarget(spark, new_work_dir(spark, "logins"), USERS_TARGET, name="users")
    target.commit(frame(spark, target_rows))
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["id", *LISTED], write_mode="update", update_key=["id"]),
                  error_limit=ErrorLimit(-1, 0.0), order_by=["id"])
    report = run_sync(spark, job, frame(spark, incoming).select("id", *LISTED), target)
    return got_rows(target.read()), sorted((r.id, r._reason) for r in report.rejects.collect())


@pytest.mark.parametrize("one_task", [100_000, 3, 0])
def test_random_updates_match_one_by_one(spark, monkeypatch, one_task):
    monkeypatch.setattr(contested, "ONE_TASK", one_task)
    rng = random.Random(one_task)
    for size in (4, 12) if one_task else (6,):
        names = [f"n{i}" for i in range(size + 2)]
        free, mails = rng.sample(names, size), rng.sample(names, size)
        target = [user(i, u, e) for i, (u, e) in enumerate(zip(free, mails))]
        spell = lambda x: x.upper() if rng.random() < 0.3 else x
        incoming = [user(i, spell(rng.choice(names)) if rng.random() < 0.9 else None, spell(rng.choice(names)))
                    for i in range(size + 1) if rng.random() < 0.9]
        assert update(spark, target, incoming) == one_by_one(target, incoming)


@pytest.mark.parametrize("one_task", [100_000, 2])
def test_values_move_along_chains(spark, monkeypatch, one_task):
    monkeypatch.setattr(contested, "ONE_TASK", one_task)
    target = [user(i, f"u{i}", f"m{i}") for i in range(6)]
    down = [user(i, f"u{i - 1}" if i else "free", f"m{i}") for i in range(6)]  # each value was given up before
    up = [user(i, f"u{i + 1}", f"m{i}") for i in range(6)]  # each value but the last is given up too late
    for incoming, refused in ((down, 0), (up, 5)):
        got = update(spark, target, incoming)
        assert got == one_by_one(target, incoming) and len(got[1]) == refused


def test_many_inserts_in_rounds_match_one_task(spark, monkeypatch):
    monkeypatch.setattr(contested, "ONE_TASK", 5)
    incoming = [user(i, f"u{(i + 1) // 2}" if i % 4 else "hot", f"m{i // 2}") for i in range(1, 40)]
    report, target = load(spark, [user(100, "u3", "x")], incoming, "insert")
    want, rejected = simulate.insert([user(100, "u3", "x")], incoming)
    assert got_rows(target.read()) == simulate.as_tuples(want)
    assert sorted((r.id, r._reason) for r in report.rejects.collect()) == sorted(rejected)


def test_logins_of_the_users_table(spark, tables):
    rows = lambda name: [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").orderBy("id").collect()]
    want, _ = one_by_one(rows("app_users_target"), rows("app_users"))
    assert got_rows(users_login_update(spark, tables)) == want
