"""Insert, replace and update loads against a row-by-row model."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrysync.operators.keyed import admit_inserts, evict, replace_survivors, with_order
from ferrysync.operators.constraints import UniqueKey, with_key_values
from ferrysync.plans.sync import SyncJob, WriterSpec, run_sync
from ferrysync.plans.tables import USERS_SCHEMA, USERS_TARGET
from ferrysync.operators.quality import ErrorLimit
from ferrysync.session import new_work_dir
from ferrysync.sinks.files import FileTarget
from ferrysync.sources.reader import ReaderSpec

import simulate
from oracle import normalize

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456)
ABC_KEYS = (UniqueKey(("id",)), UniqueKey(("username",), True), UniqueKey(("email",), True))


def user(i, u, e, **extra):
    row = {"id": i, "username": u, "email": e, "password": "pw", "full_name": None, "phone": None,
           "status": 1, "created_at": T0, "updated_at": T0}
    row.update(extra)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in simulate.USERS_COLUMNS) for r in rows], USERS_SCHEMA)


def got_rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.select(*simulate.USERS_COLUMNS).collect()), key=repr)


def load(spark, target_rows, incoming, mode, limit=ErrorLimit(-1, 0.0)):
    target = FileTarget(spark, new_work_dir(spark, "test-target"), USERS_TARGET, name="users")
    if target_rows:
        target.commit(frame(spark, target_rows))
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=["*"], write_mode=mode), error_limit=limit,
                  order_by=["id"])
    report = run_sync(spark, job, frame(spark, incoming), target)
    return report, target


# The three replace cases of a target with keys (id, username, email).
REPLACE_CASES = [
    ([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], [(1, "b", "z")], [(1, "b", "z")]),
    ([(1, "a", "x")], [(1, "b", "y"), (2, "b", "z")], [(2, "b", "z")]),
    ([(1, "a", None)], [(2, "b", None)], [(1, "a", None), (2, "b", None)]),
]


@pytest.mark.parametrize("target_rows,incoming,expected", REPLACE_CASES)
def test_replace_evicts_on_any_key(spark, target_rows, incoming, expected):
    schema = "id long, username string, email string"
    t = with_key_values(spark.createDataFrame(target_rows, schema), ABC_KEYS)
    i = with_order(with_key_values(spark.createDataFrame(incoming, schema), ABC_KEYS), ["id"], True)
    out = evict(t, i, ABC_KEYS).select("id", "username", "email").unionByName(
        replace_survivors(i, ABC_KEYS).select("id", "username", "email"))
    assert sorted(out.collect()) == sorted(expected)


def test_insert_rejected_row_does_not_block_later_rows(spark):
    # A(1,x,p) accepted; B(2,x,q) refused (username x); C(3,y,q) shares only
    # the refused row's email, so it is accepted.
    schema = "id long, username string, email string"
    cand = with_order(with_key_values(spark.createDataFrame(
        [(1, "x", "p"), (2, "X", "q"), (3, "y", "Q")], schema), ABC_KEYS), ["id"], True)
    accepted, dups = admit_inserts(cand, ABC_KEYS, None)
    assert sorted(r.id for r in accepted.collect()) == [1, 3]
    assert [r.id for r in dups.collect()] == [2]


def test_insert_chain_needs_several_rounds(spark):
    # Each row collides with the next through alternating keys, so acceptance
    # alternates along the chain.
    rows = [(i, f"u{(i + 1) // 2}", f"e{i // 2}") for i in range(1, 12)]
    cand = with_order(with_key_values(spark.createDataFrame(rows, "id long, username string, email string"),
                                      ABC_KEYS), ["id"], True)
    accepted, dups = admit_inserts(cand, ABC_KEYS, None)
    taken, want = set(), []
    for i, u, e in rows:
        ks = {("u", u.lower()), ("e", e.lower()), ("i", i)}
        if not ks & taken:
            taken |= ks
            want.append(i)
    assert sorted(r.id for r in accepted.collect()) == want


ODD_INCOMING = [
    user(5, "Ann", "ann@x"), user(6, "ANN", "other@x"),         # username differs only in case
    user(7, None, "n@x"),                                        # NULL username: not_null
    user(8, "b" * 51, "long@x"),                                 # over-long username
    user(9, "ok ", "ok@x"), user(10, "ok", "ok2@x"),             # trailing blank keeps them apart
    user(11, "zed", "ann@x"),                                    # email of an earlier incoming row
    user(12, "tgt", "new@x"),                                    # username already in the target
    user(1, "fresh", "fresh@x"),                                 # id already in the target
    user(13, "名字", "中文@x", full_name="张" * 100),              # 100 characters is within the limit
]
ODD_TARGET = [user(1, "one", "one@x"), user(2, "TGT", "two@x"), user(3, "three", None)]


@pytest.mark.parametrize("mode", ["insert", "replace"])
def test_loads_match_row_by_row_model(spark, mode):
    report, target = load(spark, ODD_TARGET, ODD_INCOMING, mode)
    want, rejected = getattr(simulate, mode)(ODD_TARGET, ODD_INCOMING)
    assert got_rows(target.read()) == simulate.as_tuples(want)
    assert report.rejected == len(rejected)
    got_rejects = sorted((r.id, r._reason) for r in report.rejects.collect())
    assert got_rejects == sorted(rejected)


def test_update_changes_listed_columns_and_null_overwrites(spark):
    target_rows = [user(1, "a", "a@x", phone="111"), user(2, "b", "b@x", phone="222")]
    incoming = [user(1, "a", "a@x", phone=None, full_name="New"), user(2, "b", "b@x", phone="9" * 21),
                user(3, "c", "c@x")]
    target = FileTarget(spark, new_work_dir(spark, "test-update"), USERS_TARGET, name="users")
    target.commit(frame(spark, target_rows))
    cols = ["id", "full_name", "phone", "status", "updated_at"]
    job = SyncJob(reader=ReaderSpec(), writer=WriterSpec(columns=cols, write_mode="update", update_key=["id"]),
                  error_limit=ErrorLimit(-1, 0.0), order_by=["id"])
    report = run_sync(spark, job, frame(spark, incoming).select(*cols), target)
    want, rejected = simulate.update(target_rows, incoming, cols[1:])
    assert got_rows(target.read()) == simulate.as_tuples(want)
    assert report.rejected == rejected == 2
    # A second run changes nothing.
    run_sync(spark, job, frame(spark, incoming).select(*cols), target)
    assert got_rows(target.read()) == simulate.as_tuples(want)


names = st.sampled_from(["a", "A", "b", "B", "c", None])
mails = st.sampled_from(["x", "X", "y", "z", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), names, mails), max_size=6),
       st.lists(st.tuples(st.integers(1, 8), names, mails), max_size=8))
def test_random_loads_match_model(spark, target_rows, incoming_rows):
    def dedupe(rows, unique_keys):
        seen, out = set(), []
        for i, u, e in rows:
            row = user(i, u or f"u{i}", e or f"m{i}")
            ks = simulate.keys(row) if unique_keys else {("id", i)}
            if ks & seen:
                continue
            seen |= ks
            out.append(row)
        return out
    tgt = dedupe(target_rows, True)
    inc = dedupe(incoming_rows, False)
    for mode in ("insert", "replace"):
        _, target = load(spark, tgt, inc, mode)
        want, _ = getattr(simulate, mode)(tgt, inc)
        assert got_rows(target.read()) == simulate.as_tuples(want), mode


def test_hot_key_held_by_a_third_of_rows(spark):
    # One email value is shared by every third incoming row; the other keys are distinct.
    incoming = [user(i, f"name{i}", "hot@x" if i % 3 == 0 else f"m{i}@x") for i in range(1, 301)]
    target_rows = [user(1000, "t", "HOT@x"), user(1001, "u", "keep@x")]
    for mode in ("insert", "replace"):
        report, target = load(spark, target_rows, incoming, mode)
        want, rejected = getattr(simulate, mode)(target_rows, incoming)
        assert got_rows(target.read()) == simulate.as_tuples(want), mode
        assert report.rejected == len(rejected), mode


# A composite primary key whose parts may be NULL (such rows never collide on
# it), plus two single-column keys, one compared ignoring case.
PAIR_KEYS = (UniqueKey(("a", "b")), UniqueKey(("u",), True), UniqueKey(("e",)))
small = st.one_of(st.none(), st.integers(1, 3))
letters = st.one_of(st.none(), st.sampled_from(["p", "P", "q"]))


def _brute_evict(target_rows, incoming_rows):
    def values(r):
        a, b, u, e = r
        out = set()
        if a is not None and b is not None:
            out.add(("ab", a, b))
        if u is not None:
            out.add(("u", u.lower()))
        if e is not None:
            out.add(("e", e))
        return out
    taken = set().union(*[values(r) for r in incoming_rows]) if incoming_rows else set()
    return sorted((r for r in target_rows if not values(r) & taken), key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(small, small, letters, letters), max_size=7),
       st.lists(st.tuples(small, small, letters, letters), max_size=5))
def test_evict_matches_brute_force(spark, target_rows, incoming_rows):
    # Target primary values are unique where fully present, as a target holds them.
    seen, unique_target = set(), []
    for r in target_rows:
        if r[0] is not None and r[1] is not None and (r[0], r[1]) in seen:
            continue
        seen.add((r[0], r[1]))
        unique_target.append(r)
    schema = "a int, b int, u string, e string"
    t = with_key_values(spark.createDataFrame(unique_target, schema), PAIR_KEYS)
    i = with_key_values(spark.createDataFrame(incoming_rows, schema), PAIR_KEYS)
    for reload in (False, True):
        got = sorted((tuple(r) for r in evict(t, i, PAIR_KEYS, reload).select("a", "b", "u", "e").collect()), key=repr)
        assert got == _brute_evict(unique_target, incoming_rows), reload
