"""Data-quality checks of a load: error limits, constraint pre-flight, collisions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .constraints import TargetSpec


@dataclass(frozen=True)
class ErrorLimit:
    """How many rejected rows a job tolerates.

    ``record`` is a count (``-1`` for no count limit, ``0`` for none allowed);
    ``percentage`` is a share of rows written (``0`` for no share limit). Both
    tests are strict. Rejects with nothing written breach any share limit.
    """

    record: int = 0
    percentage: float = 0.0

    def exceeded(self, rejected: int, written: int) -> bool:
        if self.record >= 0 and rejected > self.record:
            return True
        if self.percentage > 0:
            if written == 0:
                return rejected > 0
            return rejected / written > self.percentage
        return False


def error_limit_checks(counts: DataFrame, limits: list[ErrorLimit]) -> DataFrame:
    """One row per limit setting with ``exceeded``, from a one-row (rejected, written) frame.

    The test is an expression over the counts, so it runs where the counts
    are, next to the limits given as a tiny literal table.
    """
    spark = counts.sparkSession
    settings = spark.createDataFrame([(l.record, float(l.percentage)) for l in limits],
                                     "record bigint, percentage double")
    r, w, rec, pct = F.col("rejected"), F.col("written"), F.col("record"), F.col("percentage")
    by_count = (rec >= 0) & (r > rec)
    by_share = (pct > 0) & (((w == 0) & (r > 0)) | ((w > 0) & (r / w > pct)))
    return (settings.crossJoin(F.broadcast(counts.select("rejected", "written")))
            .select("record", "percentage", "rejected", "written",
                    (by_count | by_share).alias("exceeded")))


def limit_violations(df: DataFrame, spec: TargetSpec, columns: list[str]) -> DataFrame:
    """Per column, values a target would refuse: NULLs in NOT NULL columns, over-long text.

    One aggregation pass over the source computes every count, then the
    columns are unpivoted into rows.
    """
    aggs = []
    for c in columns:
        nulls = F.count_if(F.col(c).isNull()) if c in spec.not_null else F.lit(0).cast("bigint")
        limit = spec.max_length.get(c)
        longs = (F.count_if(F.char_length(F.col(c)) > F.lit(limit)) if limit is not None
                 else F.lit(0).cast("bigint"))
        aggs += [nulls.alias(f"{c}__nulls"), longs.alias(f"{c}__long")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__long`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, nulls, too_long)")


def case_insensitive_collisions(df: DataFrame, id_col: str, key_columns: list[str]) -> DataFrame:
    """Values shared by two or more rows once folded to lower case, per key column.

    NULLs never collide; blanks and other characters stay significant. The
    ids of the rows sharing a value are listed in ascending order.
    """
    parts = []
    for c in key_columns:
        parts.append(df.where(F.col(c).isNotNull())
                     .select(F.lit(c).alias("key_column"), F.lower(F.col(c)).alias("folded_value"),
                             F.col(id_col).alias("_id")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # Count first (combined map-side), then gather ids only for the shared values.
    shared = (stacked.groupBy("key_column", "folded_value").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).drop("_n"))
    return (stacked.join(shared, ["key_column", "folded_value"], "left_semi")
            .groupBy("key_column", "folded_value")
            .agg(F.sort_array(F.collect_list("_id")).alias("ids")))


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Number of rows and the sum of their hashes, which tells two tables apart whatever the order of their rows."""
    hashes = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.sum(hashes)).first()
    return int(rows), int(total or 0)
