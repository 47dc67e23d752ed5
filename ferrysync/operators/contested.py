"""Which changes of a load are refused because another row holds a value that must be unique.

Changes apply in order, and each one depends on those before it: a row may
take a value that an earlier change gave up, but not one that is given up
later. Only changes that touch a value which two rows want or hold can be
refused. As long as those are few, one task goes through them in order;
more of them are settled in rounds, each of which decides every change that no
undecided earlier one can affect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORD = "_ord"
#: Changes that one task goes through in order; more are settled in rounds until so many are left.
ONE_TASK = 100_000
CHANGES = "event long, row string, values array<string>"


def _refuse_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events that are refused, from holders (event -1) and then events in order."""
    holder: dict[tuple[int, str], str] = {}
    held: dict[str, list[tuple[int, str]]] = {}
    for batch in batches:
        refused = []
        for event, row, values in zip(batch["event"].tolist(), batch["row"], batch["values"]):
            wanted = [(key, value) for key, value in enumerate(values) if value is not None]
            if event >= 0 and any(holder.get(w, row) != row for w in wanted):
                refused.append(event)
                continue
            for old in held.get(row, ()):
                if holder.get(old) == row:
                    del holder[old]
            held[row] = wanted
            holder.update(dict.fromkeys(wanted, row))
        yield pd.DataFrame({"event": refused}, dtype="int64")


def refused_in_one_task(events: DataFrame, holders: DataFrame | None = None) -> DataFrame:
    """``event`` of every refused change; see ``refused_changes``. All rows go to one task, so they must be few."""
    rows = events.select("event", "row", "values", ORD)
    if holders is not None:
        rows = rows.unionByName(holders.select(F.lit(-1).cast("long").alias("event"), "row", "values"), allowMissingColumns=True)
    return (rows.repartition(1).sortWithinPartitions(F.col("event") >= 0, ORD).select("event", "row", "values")
            .mapInPandas(_refuse_in_order, "event long"))


def _each_value(df: DataFrame, values: str, *columns) -> DataFrame:
    return df.select(*columns, F.posexplode(values).alias("key", "value")).where("value IS NOT NULL")


def refused_changes(events: DataFrame, holders: DataFrame) -> DataFrame:
    """``event`` of every change that would take a value which another row then holds.

    ``events`` has a number ``event``, the order ``_ord``, the changed ``row``
    and its new ``values``, one for each unique key, NULL where there is none.
    ``holders`` has the rows and their values before the first change; rows
    outside it hold nothing. Both must stay the same whenever they are read.
    """
    refused = []
    left = events.select("event", ORD, "row", "values")
    while left.count() > ONE_TASK:
        held = _each_value(holders.join(left.select("row").distinct().withColumn("open", F.lit(True)), "row", "left"),
                           "values", F.col("row").alias("holder"), "open")
        wanted = _each_value(left, "values", "event", "row")
        taken = wanted.join(held, ["key", "value"]).where("row <> holder").groupBy("event").agg(F.bool_or(F.col("open").isNull()).alias("stays"))
        marked = left.join(taken, "event", "left").checkpoint()
        # What a row without further changes holds, it keeps.
        refused.append(marked.where("stays").select("event"))
        waiting = marked.where("stays IS NULL OR NOT stays")
        touched = (_each_value(waiting, "values", "event", ORD)
                   .unionByName(_each_value(waiting.join(holders.withColumnRenamed("values", "own"), "row"), "own", "event", ORD))
                   .unionByName(waiting.select("event", ORD, F.lit(-1).alias("key"), F.col("row").alias("value"))))
        first = touched.groupBy("key", "value").agg(F.min(ORD).alias(ORD)).withColumn("first", F.lit(True))
        later = (touched.join(first, ["key", "value", ORD], "left").where("first IS NULL").select("event").distinct()
                 .withColumn("later", F.lit(True)))
        decided = waiting.join(later, "event", "left").checkpoint()
        ready = decided.where("later IS NULL")
        refused.append(ready.where("stays IS NOT NULL").select("event"))
        changed = ready.where("stays IS NULL").select("row", "values")
        holders = holders.join(changed.select("row"), "row", "left_anti").unionByName(changed).checkpoint()
        left = decided.where("later").select("event", ORD, "row", "values")
    refused.append(refused_in_one_task(left, holders))
    out = refused[0]
    for part in refused[1:]:
        out = out.unionByName(part)
    return out


def refused_by_unique_keys(events: DataFrame, holders: DataFrame) -> DataFrame:
    """As ``refused_changes``, where ``holders`` is the whole target: only rows that touch a contested value are looked at."""
    wanted = _each_value(events, "values", "row").distinct()
    held = _each_value(holders, "values", "row").join(wanted.select("key", "value").distinct(), ["key", "value"], "left_semi")
    touched = wanted.unionByName(held.select("row", "key", "value")).checkpoint()
    contested = (touched.groupBy("key", "value").agg(F.min("row").alias("one"), F.max("row").alias("other"))
                 .where("one <> other").select("key", "value"))
    rows = touched.join(contested, ["key", "value"], "left_semi").select("row").distinct().checkpoint()
    return refused_changes(events.join(rows, "row", "left_semi").checkpoint(), holders.join(rows, "row", "left_semi").checkpoint())
