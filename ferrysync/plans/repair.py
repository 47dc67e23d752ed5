"""Check a finished copy of a table against its source and repair what differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.files import FileTarget


def copy_faults(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row ``(key, fault)`` per fault of ``copy``; ``key`` is unique and never NULL in ``source``.

    ``missing`` keys are only in the source and ``extra`` ones only in the
    copy; ``repeated`` keys occur more than once in the copy; a copied row of a
    ``different`` key has another value in some column (NULL equals NULL).
    """
    values = F.struct(*[F.col(c) for c in source.columns if c != key])
    both = (copy.select(key, values.alias("copied"), F.lit(True).alias("in_copy"))
            .join(source.select(key, values.alias("right"), F.lit(True).alias("in_source")), key, "full_outer"))
    differs = F.col("in_copy") & F.col("in_source") & ~F.col("copied").eqNullSafe(F.col("right"))
    found = both.groupBy(key).agg(F.count("in_copy").alias("copies"), F.count("in_source").alias("sources"),
                                  F.bool_or(differs).alias("differs"))
    faults = F.array(F.when(F.col("copies") == 0, "missing"), F.when(F.col("copies") > 1, "repeated"),
                     F.when(F.col("sources") == 0, "extra"), F.when(F.col("differs"), "different"))
    return found.select(key, F.explode(F.array_compact(faults)).alias("fault"))


def repair_copy(source: DataFrame, target: FileTarget, key: str) -> DataFrame:
    """Replace the faulty rows of ``target`` by those of ``source`` in one version; the faults found before.

    The repaired copy is checked again. If that finds a fault, the copy gets
    its earlier rows back and the repair fails.
    """
    source = source.select(*target.spec.columns)
    faults = copy_faults(source, target.read(), key).checkpoint()
    before, keys = target.current_paths(), faults.select(key).distinct()
    target.commit(target.read().join(keys, key, "left_anti").unionByName(source.join(keys, key, "left_semi")))
    if not copy_faults(source, target.read(), key).isEmpty():
        target.restore(before)
        raise RuntimeError(f"the repaired copy {target.name} still differs from its source")
    return faults


def group_differences(source: DataFrame, copy: DataFrame, group: Column) -> DataFrame:
    """For every ``part`` of a table without a key, how many rows its copy has ``lost`` and has in ``surplus``.

    Rows are equal if all columns are, NULL included, and count as often as
    they occur. Parts whose number of rows and sum of row hashes agree are
    equal; only the rows of the others are compared one with another.
    """
    columns = [F.col(f"`{c}`") for c in source.columns]
    summed = lambda df, name: (df.groupBy(group.alias("part"))
                               .agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"{name}_sum")))
    left, right = summed(source, "source"), summed(copy.select(*source.columns), "copy").withColumnRenamed("part", "copy_part")
    parts = left.join(right, F.col("part").eqNullSafe(F.col("copy_part")), "left").fillna(0, ["copy_rows"]).checkpoint()
    unequal = (F.col("source_rows") != F.col("copy_rows")) | ~F.col("source_sum").eqNullSafe(F.col("copy_sum"))
    open_ = parts.where(unequal).select(F.col("part").alias("open"))
    rows = (source.withColumn("_side", F.lit(1)).unionByName(copy.select(*source.columns).withColumn("_side", F.lit(-1)))
            .join(F.broadcast(open_) if open_.count() < 10_000 else open_, group.eqNullSafe(F.col("open")), "left_semi"))
    balance = rows.groupBy(*columns).agg(F.sum("_side").alias("more"))
    found = balance.groupBy(group.alias("of")).agg(F.sum(F.greatest("more", F.lit(0))).alias("lost"),
                                                   F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("surplus"))
    return (parts.join(found, F.col("part").eqNullSafe(F.col("of")), "left").fillna(0, ["lost", "surplus"])
            .select("part", "source_rows", "copy_rows", "lost", "surplus", ((F.col("lost") == 0) & (F.col("surplus") == 0)).alias("matched")))


def reload_differing_groups(source: DataFrame, target: FileTarget, group: Column) -> DataFrame:
    """Reload the parts of ``target`` that differ from ``source`` in any row, in one version; the differences found before.

    The copy is checked again. If that finds a difference, it gets its earlier
    rows back and the reload fails.
    """
    source = source.select(*target.spec.columns)
    found = group_differences(source, target.read(), group).checkpoint()
    before, bad = target.current_paths(), found.where("NOT matched").select(F.col("part").alias("bad"))
    inside = group.eqNullSafe(F.col("bad"))
    target.commit(target.read().join(bad, inside, "left_anti").unionByName(source.join(bad, inside, "left_semi")))
    if not group_differences(source, target.read(), group).where("NOT matched").isEmpty():
        target.restore(before)
        raise RuntimeError(f"the reloaded copy {target.name} still differs from its source")
    return found
