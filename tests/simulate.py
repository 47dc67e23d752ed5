"""Row-by-row model of a constrained target, for comparison.

These apply one incoming row at a time, exactly as a database applies a
batch, so the set-based Spark operators can be checked against them.
"""

from __future__ import annotations

USERS_COLUMNS = ["id", "username", "email", "password", "full_name", "phone", "status", "created_at", "updated_at"]
NOT_NULL = ["username", "email", "password", "created_at", "updated_at"]
MAX_LENGTH = {"username": 50, "email": 100, "password": 255, "full_name": 100, "phone": 20}


def keys(row: dict) -> set:
    out = {("id", row["id"])} if row["id"] is not None else set()
    for c in ("username", "email"):
        if row[c] is not None:
            out.add((c, row[c].lower()))
    return out


def violation(row: dict) -> str | None:
    if any(row.get(c) is None for c in NOT_NULL):
        return "not_null"
    if any(row.get(c) is not None and len(row[c]) > n for c, n in MAX_LENGTH.items()):
        return "too_long"
    return None


def insert(target: list[dict], incoming: list[dict]) -> tuple[list[dict], list[tuple]]:
    taken = set().union(*[keys(r) for r in target]) if target else set()
    out, rejected = list(target), []
    for row in sorted(incoming, key=lambda r: r["id"]):
        why = violation(row)
        if why is None and keys(row) & taken:
            why = "duplicate"
        if why:
            rejected.append((row["id"], why))
            continue
        taken |= keys(row)
        out.append(row)
    return out, rejected


def replace(target: list[dict], incoming: list[dict]) -> tuple[list[dict], list[tuple]]:
    out, rejected = list(target), []
    for row in sorted(incoming, key=lambda r: r["id"]):
        why = violation(row)
        if why:
            rejected.append((row["id"], why))
            continue
        mine = keys(row)
        out = [r for r in out if not (keys(r) & mine)]
        out.append(row)
    return out, rejected


def update(target: list[dict], incoming: list[dict], listed: list[str]) -> tuple[list[dict], int]:
    by_id = {r["id"]: dict(r) for r in target}
    rejected = 0
    for row in sorted(incoming, key=lambda r: r["id"]):
        if row["id"] not in by_id:
            rejected += 1
            continue
        new = dict(by_id[row["id"]])
        for c in listed:
            new[c] = row[c]
        if violation(new):
            rejected += 1
            continue
        by_id[row["id"]] = new
    return list(by_id.values()), rejected


def as_tuples(rows: list[dict]) -> list[tuple]:
    return sorted((tuple(r[c] for c in USERS_COLUMNS) for r in rows), key=repr)
