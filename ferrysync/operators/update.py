"""Update-mode loads: matched rows change only in the listed columns.

An incoming row whose key is in the target sets the listed columns to its
values, NULL included (values are chosen by a match flag, never coalesced),
and leaves the others. Its row is judged after the change: if the changed row
would break a target constraint, the incoming row is rejected and changes
nothing. That includes unique keys besides the one that rows are matched by: a
value that another row holds at that moment is refused as ``duplicate``. A row
with a new key becomes an insert, which is rejected when the target requires
columns it does not carry. When several valid rows share a key, the latest by
``_ord`` wins, as a row-by-row load would leave it.

The per-key choice is a map-side combined aggregate. The target is read for
judging a row only where a column that the load does not list has a
constraint, and of the matched rows only such columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .constraints import REASON, TargetSpec, UniqueKey, violation_reason
from .contested import refused_by_unique_keys
from .keyed import ORD, as_text, without_matches

KEY = "_key_parts"


def _key_texts(df: DataFrame, keys: list[UniqueKey]) -> Column:
    """The row's value of each key as text."""
    types = df.select(*[k.value().alias(str(i)) for i, k in enumerate(keys)]).schema
    return F.array(*[as_text(k.value(), t.dataType) for k, t in zip(keys, types)])


def _refuse_held_values(judged: DataFrame, target: DataFrame, keys: list[UniqueKey], listed: list[str]) -> DataFrame:
    """``judged`` with the reason ``duplicate`` for valid rows that would take a value another row holds.

    ``_own`` has the key values that the matched row has now. Only rows that an
    incoming one gives another value take part.
    """
    values = _key_texts(judged, keys)
    valid = judged.where(F.col(REASON).isNull())
    change = F.struct(ORD, *listed).alias("_change")
    moved = valid.where(~F.col("_own").eqNullSafe(values)).select(F.col(KEY).alias("_moved")).distinct().checkpoint()
    if moved.isEmpty():
        return judged
    row = lambda df: as_text(F.col(KEY), df.schema[KEY].dataType)
    events = (valid.join(moved, F.col(KEY).eqNullSafe(F.col("_moved")), "left_semi")
              .select(F.monotonically_increasing_id().alias("event"), KEY, change, ORD, row(judged).alias("row"), values.alias("values"))
              .checkpoint())
    holders = target.select(row(target).alias("row"), _key_texts(target, keys).alias("values"))
    refused = events.join(refused_by_unique_keys(events.drop(KEY, "_change"), holders), "event", "left_semi")
    refused = refused.select(KEY, "_change", F.lit("duplicate").alias("_held")).distinct().checkpoint()
    return (judged.withColumn("_change", F.struct(ORD, *listed)).join(refused, [KEY, "_change"], "left")
            .withColumn(REASON, F.coalesce(REASON, "_held")).drop("_held", "_change"))


def apply_updates(target: DataFrame, incoming: DataFrame, key_cols: list[str],
                  spec: TargetSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new target, rejected incoming rows with ``_reason``, winning incoming row per key).

    The winning rows hold the key and listed columns; a database target
    can merge them in place instead of taking the whole new target.
    """
    # Keys are compared as a whole, so that a NULL part equals a NULL part.
    target = target.withColumn(KEY, F.struct(*key_cols))
    incoming = incoming.withColumn(KEY, F.struct(*key_cols))
    listed = [c for c in incoming.columns if c not in key_cols and not c.startswith("_")]
    others = [f for f in spec.schema.fields if f.name not in key_cols and f.name not in listed]
    carried = [f.name for f in others if f.name in target.columns]
    claimed = [k for k in spec.keys if set(k.columns) & set(listed)]
    judged = incoming
    if claimed or {*spec.not_null, *spec.max_length} & {f.name for f in others}:
        own = _key_texts(target, claimed) if claimed else F.lit(None)
        judged = incoming.join(target.select(KEY, own.alias("_own"), *carried), KEY, "left")
        judged = judged.withColumns({f.name: F.lit(None).cast(f.dataType) for f in others if f.name not in target.columns})
    judged = judged.withColumn(REASON, violation_reason(spec, judged.columns))
    if claimed:
        judged = _refuse_held_values(judged, target, claimed, listed)

    order = judged.schema[ORD].dataType
    whole = isinstance(order, StructType) and set(listed) <= set(order.fieldNames())  # then the order holds all new values
    payload = F.struct(F.col(ORD).alias("o"), *([] if whole else listed))
    winners = judged.where(F.col(REASON).isNull()).groupBy(KEY).agg(F.max(payload).alias("_w"))
    new = {c: F.col(f"_w.o.{c}" if whole else f"_w.{c}") for c in listed} | {c: F.col(f"{KEY}.{c}") for c in key_cols}
    # Of a matched row, the target gives only what the load does not list.
    changed = target.select(KEY, *carried).join(winners, KEY, "right")
    updated = (changed.select(*[new.get(c, F.col(c)).alias(c) for c in target.columns if c != KEY])
               .unionByName(without_matches(target, winners, KEY).drop(KEY)))

    rejected = judged.where(F.col(REASON).isNotNull()).select(*[c for c in incoming.columns if c not in (KEY, REASON)], REASON)
    changes = winners.select(*[new[c].alias(c) for c in [*key_cols, *listed]])
    return updated, rejected, changes
