"""Keyed load semantics as set operations: insert, replace, update, upsert.

A database applies a batch row by row; these operators compute the same end
state with joins and grouped aggregates, so nothing is applied one row at a
time and no key group is ever collected into one task.

Rows carry an order column (``_ord``) that says which incoming row is
"later". It must be unique per row; ``with_order`` builds it.

Skew: a key value may be shared by a large share of the incoming rows. Every
grouping here is a partial (map-side combined) aggregate, and group results
are joined back on ``(key, _ord)`` pairs rather than on the key alone, so a
hot key never lands in a single join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from . import contested
from .constraints import UniqueKey, key_column
from .contested import ORD

# Up to this many key values, a per-round lookup side is broadcast; above it
# the join shuffles and adaptive execution splits any skewed partition.
BROADCAST_KEYS = 100_000
# The same for bare key values of the rows that a small load displaces in a large target.
BROADCAST_VALUES = 1_000_000


def with_order(df: DataFrame, order_by: list[str], unique: bool, row_ids: bool = False) -> DataFrame:
    """Add ``_ord``: the order columns, with ties broken on the remaining columns.

    When the order columns are declared unique (a primary key), ``_ord`` is
    just their value. Otherwise ties break on the remaining columns in table
    order, so only exact repeats tie. ``row_ids`` adds a row id as the last
    part to separate even those; callers must then materialize the result
    (checkpoint) before relying on it, as row ids depend on partitioning.
    """
    if unique and len(order_by) == 1:
        return df.withColumn(ORD, F.col(order_by[0]))
    rest = [c for c in df.columns if c not in order_by and not c.startswith("_")]
    parts = [F.col(f"`{c}`") for c in order_by + rest]
    if row_ids:
        parts.append(F.monotonically_increasing_id())
    return df.withColumn(ORD, F.struct(*parts))


def needs_row_ids(mode: str, keys: tuple[UniqueKey, ...], order_unique: bool) -> bool:
    """Whether exact repeats must be told apart: only when several keys are compared row to row."""
    if order_unique or not keys:
        return False
    return mode == "insert" or (mode == "replace" and len(keys) > 1)


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def _flag_group_extreme(df: DataFrame, keys: tuple[UniqueKey, ...], agg) -> Column:
    """Join each key's group extreme of ``_ord`` back; true where the row is it for every key."""
    flags = []
    for k in keys:
        kc = key_column(k)
        flag = f"_x_{k.name}"
        ext = (df.where(F.col(kc).isNotNull()).groupBy(kc)
               .agg(agg(ORD).alias(ORD)).withColumn(flag, F.lit(True)))
        df = df.join(ext, [kc, ORD], "left")
        flags.append(F.col(kc).isNull() | F.col(flag).isNotNull())
    return df, _all(flags)


def _value_hashes(keys: tuple[UniqueKey, ...]) -> Column:
    """A hash of the row's value of each key, NULL where it has none."""
    return F.array(*[F.when(F.col(key_column(k)).isNotNull(), F.xxhash64(F.lit(i), F.col(key_column(k)))) for i, k in enumerate(keys)])


def repeated_values(df: DataFrame, keys: tuple[UniqueKey, ...]) -> DataFrame:
    """``_hash`` of every key value that more than one row holds, besides a few that only share their hash."""
    return (df.select(F.explode(_value_hashes(keys)).alias("_hash")).where("_hash IS NOT NULL")
            .groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))


def replace_survivors(incoming: DataFrame, keys: tuple[UniqueKey, ...],
                      checkpoint=lambda df: df.checkpoint(),
                      distinct_keys: tuple[UniqueKey, ...] = ()) -> DataFrame:
    """Incoming rows that no later incoming row shares any key with.

    In a row-by-row replace, a row stays unless a later row deletes it, and a
    later row deletes it exactly when they share a key (NULLs never collide).
    ``distinct_keys`` are keys whose values the caller guarantees are not
    repeated among the incoming rows; they cannot delete anything.

    With several keys, one aggregate over the hashes of their values finds
    those that more than one row holds. Only the rows with such values are
    compared, and those that lose to a later one are removed with one
    anti-join on ``_ord``. The two small sides are broadcast when their counted
    size allows it.
    """
    cols = incoming.columns
    counted = [k for k in keys if k not in distinct_keys]
    if not counted:
        return incoming
    types = {f.name: f.dataType for f in incoming.schema.fields}
    if len(keys) == 1:
        # One key: the latest row per key value, reduced map-side.
        kc = key_column(keys[0])
        keyed = incoming.where(F.col(kc).isNotNull()).groupBy(kc)
        order_type = types[ORD]
        data = [c for c in cols if not c.startswith("_")]
        helpers = {c for c in cols if c.startswith("_")}
        if (isinstance(order_type, StructType) and set(data) <= set(order_type.fieldNames())
                and helpers <= {ORD, kc}):
            # The order value holds every data column, so the greatest one
            # is the row itself: only it travels through the shuffle.
            latest = keyed.agg(F.max(ORD).alias(ORD)).select(
                *[F.col(f"`{ORD}`.`{c}`").alias(c) if c in data else F.col(f"`{c}`") for c in cols])
        else:
            row = F.struct(*[F.col(f"`{c}`") for c in cols])
            latest = keyed.agg(F.max_by(row, F.col(ORD)).alias("_r")).select("_r.*")
        return latest.unionByName(incoming.where(F.col(kc).isNull()))
    repeated = checkpoint(repeated_values(incoming, counted))
    n_repeated = repeated.count()
    if not n_repeated:
        return incoming
    hashes = _value_hashes(counted)
    values = F.explode(F.arrays_zip(hashes.alias("_hash"), F.array(*[
        as_text(F.col(key_column(k)), types[key_column(k)]) for k in counted]).alias("_value"))).alias("_kv")
    suspects = (incoming.select(ORD, values).select(ORD, "_kv.*")
                .join(F.broadcast(repeated) if n_repeated <= BROADCAST_KEYS else repeated, "_hash", "left_semi"))
    last = suspects.groupBy("_hash", "_value").agg(F.max(ORD).alias("_last"))
    losers = suspects.join(last, ["_hash", "_value"]).where(F.col(ORD) != F.col("_last")).select(ORD).distinct()
    losers = checkpoint(losers)
    side = F.broadcast(losers) if losers.count() <= BROADCAST_KEYS else losers
    return incoming.join(side, ORD, "left_anti")


def evict(target: DataFrame, incoming: DataFrame, keys: tuple[UniqueKey, ...], reload: bool = False,
          checkpoint=lambda df: df.checkpoint()) -> DataFrame:
    """Target rows that share no key with any incoming row.

    Every accepted incoming row evicts its victims, even one that a later row
    evicts in turn, so the anti-joins use all incoming rows.

    With several keys, the target rows are identified by their primary (first)
    key, which the target holds unique: the evicted primary values are found
    by semi-joins of narrow key projections, one per key, and the target's
    full rows pass through a single anti-join on that value. Incoming and
    evicted values are broadcast unless they are many, so that a small load
    shuffles no row of a large target. Target rows whose primary value is NULL
    are checked key by key.

    In a ``reload`` most target rows are expected to go by their primary value.
    Only the keys of the others are then compared with the incoming ones.
    """
    pk = key_column(keys[0])
    if len(keys) == 1:
        return without_matches(target, incoming, pk) if reload else _evict_by_each_key(target, incoming, keys)
    identified = target.where(F.col(pk).isNotNull())
    few = F.broadcast if not reload and incoming.count() <= BROADCAST_VALUES else lambda df: df
    unidentified = _evict_by_each_key(target.where(F.col(pk).isNull()), incoming, keys, few)
    if reload:
        rest = checkpoint(identified.select(*map(key_column, keys)).join(incoming.select(pk), pk, "left_anti"))
        few = F.broadcast if rest.count() <= BROADCAST_KEYS else lambda df: df
        stay = rest
        for kc in map(key_column, keys[1:]):
            taken = incoming.select(kc).join(few(rest.select(kc)), kc, "left_semi").distinct()
            stay = stay.join(taken, kc, "left_anti")
        return identified.join(few(stay.select(pk)), pk, "left_semi").unionByName(unidentified)
    hit = None
    for k in keys:
        kc = key_column(k)
        wanted = incoming.where(F.col(kc).isNotNull()).select(kc).distinct()
        found = (identified.select(pk) if kc == pk else identified.select(pk, kc).where(F.col(kc).isNotNull()))
        found = found.join(few(wanted), kc, "left_semi").select(pk)
        hit = found if hit is None else hit.unionByName(found)
    hit = checkpoint(hit)
    side = F.broadcast(hit) if hit.count() <= BROADCAST_VALUES else hit
    return identified.join(side, pk, "left_anti").unionByName(unidentified)


def without_matches(target: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """Target rows whose value of ``column`` no incoming row holds; a NULL matches nothing.

    Where most rows of the target go, only the values of the column are
    compared in a shuffle, and the few rows that stay are then picked out.
    """
    gone = incoming.select(column)
    stay = target.select(column).where(F.col(column).isNotNull()).join(gone, column, "left_anti")
    if stay.count() > BROADCAST_KEYS:
        return target.join(gone, column, "left_anti")
    return target.join(F.broadcast(stay), column, "left_semi").unionByName(target.where(F.col(column).isNull()))


def _evict_by_each_key(target: DataFrame, incoming: DataFrame, keys: tuple[UniqueKey, ...], hint=lambda df: df) -> DataFrame:
    out = target
    for k in keys:
        kc = key_column(k)
        incoming_keys = incoming.where(F.col(kc).isNotNull()).select(kc).distinct()
        out = out.join(hint(incoming_keys), kc, "left_anti")
    return out


def last_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str], nulls_distinct: bool = True) -> DataFrame:
    """One row per key: the greatest by the order columns, then by all columns.

    Rows with a NULL in their key all stay, unless ``nulls_distinct`` is off:
    then NULL is a key value like any other. In the order columns NULLs sort
    lowest, and exact repeats collapse. Uses a grouped max over a
    struct, which Spark combines map-side, so repeated keys never gather in
    one place before being reduced.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order_cols]
    # The ordering value holds every column, so the greatest one is the row.
    position = {c: i for i, c in enumerate(order_cols + rest)}
    ordered = F.struct(*[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order_cols + rest)])
    with_key = df.where(_all([F.col(c).isNotNull() for c in key_cols])) if nulls_distinct else df
    kept = (with_key.groupBy(*key_cols).agg(F.max(ordered).alias("_m"))
            .select(*[F.col(f"_m.o{position[c]}").alias(c) for c in cols]))
    if not nulls_distinct:
        return kept
    null_keys = df.where(~_all([F.col(c).isNotNull() for c in key_cols]))
    return kept.unionByName(null_keys)


def upsert(target: DataFrame, incoming: DataFrame, key_cols: list[str]) -> DataFrame:
    """Each incoming row replaces the target row with its key, or is added; a NULL in a key equals a NULL."""
    key = F.struct(*key_cols)
    keys = incoming.select(key.alias("_key_parts")).distinct()
    kept = target.withColumn("_key_parts", key).join(keys, "_key_parts", "left_anti").drop("_key_parts")
    return kept.unionByName(incoming.select(*target.columns))


def admit_inserts(candidates: DataFrame, keys: tuple[UniqueKey, ...], target: DataFrame | None,
                  checkpoint=lambda df: df.checkpoint(),
                  distinct_keys: tuple[UniqueKey, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into (accepted, duplicate) as an insert-mode load does.

    Rows are taken in ``_ord`` order; a row is refused if any of its keys
    equals one already in the target or in an earlier accepted row. Because
    refused rows do not block later ones, acceptance is a greedy pass. Only
    rows holding a key value that another candidate also holds take part in
    it; those values are found with map-side combined counts, and every other
    row not in the target is accepted at once.

    One task makes the pass over the keys of these rows as long as they are
    few. More of them are first decided in rounds: a row whose ``_ord`` is the
    least among the undecided rows of every one of its key groups is accepted,
    and undecided rows sharing a key with it are refused. ``distinct_keys``
    names keys whose values the caller guarantees are not repeated among the
    candidates (the unique order column); they are checked against the
    target only, not counted. Pass ``target=None`` for an empty target.
    """
    cols = candidates.columns
    if target is not None:
        # Only key values are looked up; the whole rows pass one join on their order.
        taken = None
        for k in keys:
            kc = key_column(k)
            held = target.where(F.col(kc).isNotNull()).select(kc).distinct()
            found = candidates.select(F.struct(ORD).alias("_row"), kc).join(held, kc, "left_semi").select("_row")
            taken = found if taken is None else taken.unionByName(found)
        marked = candidates.withColumn("_row", F.struct(ORD)).join(taken.distinct().withColumn("_taken", F.lit(True)), "_row", "left")
        # One materialized pass: later steps read these rows instead of
        # repeating the target lookups.
        marked = checkpoint(marked.select(*cols, F.col("_taken").isNotNull().alias("_in_target")))
        free = marked.where(~F.col("_in_target")).select(*cols)
        target_dups = marked.where(F.col("_in_target")).select(*cols)
    else:
        # Nothing to look up: later steps read the candidates' own plan,
        # the counts below only their key columns.
        free, target_dups = candidates, candidates.where(F.lit(False))

    # Key values held by more than one free row, for all counted keys in one aggregation.
    counted = [k for k in keys if k not in distinct_keys]
    if not counted:
        return free, target_dups
    repeated = checkpoint(repeated_values(free, counted))
    n_repeated = repeated.count()
    if not n_repeated:
        return free, target_dups

    types = {f.name: f.dataType for f in free.schema.fields}
    text = {k.name: as_text(F.col(key_column(k)), types[key_column(k)]) for k in counted}
    flagged, conflicts = free.withColumn("_hashes", _value_hashes(counted)), []
    lookup = F.broadcast(repeated) if n_repeated <= BROADCAST_KEYS else repeated
    for i, k in enumerate(counted):
        flag = f"_s_{k.name}"
        flagged = (flagged.withColumn("_own", F.col("_hashes")[i])
                   .join(lookup.withColumn(flag, F.lit(True)), F.col("_own") == F.col("_hash"), "left").drop("_own", "_hash"))
        conflicts.append(F.col(flag).isNotNull())
    in_conflict = _any(conflicts)
    accepted = [flagged.where(~in_conflict).select(*cols)]
    conflicting = checkpoint(flagged.where(in_conflict).select(*cols, F.monotonically_increasing_id().alias("_event")))

    remaining, n_remaining, won_events = conflicting, conflicting.count(), []
    while n_remaining > contested.ONE_TASK:
        ranked, least = _flag_group_extreme(remaining, keys, F.min)
        winners = checkpoint(ranked.where(least).select(*cols, "_event"))
        won_events.append(winners.select("_event"))
        accepted.append(winners.select(*cols))
        n_winners = winners.count()
        rest = remaining.join(winners.select("_event"), "_event", "left_anti")
        for k in keys:
            kc = key_column(k)
            won = winners.where(F.col(kc).isNotNull()).select(kc)
            if n_winners <= BROADCAST_KEYS:
                won = F.broadcast(won)
            rest = rest.join(won, kc, "left_anti")
        remaining = checkpoint(rest)
        n_remaining = remaining.count()

    # Few enough for one task, which takes only their keys.
    events = remaining.select(F.col("_event").alias("event"), F.col("_event").cast("string").alias("row"),
                              F.array(*text.values()).alias("values"), ORD)
    refused = checkpoint(contested.refused_in_one_task(events)).withColumnRenamed("event", "_event")
    decided = remaining.join(F.broadcast(refused), "_event", "left_anti")
    won = decided.select("_event")
    for events in won_events:
        won = won.unionByName(events)
    lost = conflicting.join(won, "_event", "left_anti")
    accepted.append(decided.select(*cols))
    out = accepted[0]
    for part in accepted[1:]:
        out = out.unionByName(part)
    return out, target_dups.unionByName(lost.select(*cols))


def as_text(column: Column, data_type: DataType) -> Column:
    """A key value as text that is equal exactly when the values are: structs as JSON of their parts' text, others cast."""
    if isinstance(data_type, StringType):
        return column
    if isinstance(data_type, StructType):
        parts = F.struct(*[column[f.name].cast("string").alias(f.name) for f in data_type.fields])
        return F.when(column.isNotNull(), F.to_json(parts))
    return column.cast("string")


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out
