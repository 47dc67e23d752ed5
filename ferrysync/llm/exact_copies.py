"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition reduces its rows to a run of digests with the best
document of each. Runs then meet in rounds: in each round the runs of
neighbouring lanes are merged digest by digest, so that after a few rounds one
run is left, spread over all tasks by digest. Every level keeps one row per
digest, whatever the number of copies, and no task sees a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import table

#: Runs merged into one in each round, as a power of two, and the lanes that runs start in.
FAN_IN_BITS, LANE_BITS = 3, 6
#: The characters that do not count: ASCII white space.
BLANKS = "[\\x20\\x09-\\x0D]"


def text_digests(text: str) -> dict[str, F.Column]:
    """What identifies a text without its white space: its SHA-256, its length and an unrelated second hash.

    Texts count as equal only if all three agree, so a collision of one digest is found out.
    """
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, "")
    return {"text_sha256": F.sha2(bare, 256), "bare_length": F.length(bare), "check": F.xxhash64(bare)}


def merge_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The best document and the number of rows of every key: most characters first, then the smallest id."""
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    runs = (rows.withColumn("lane", F.spark_partition_id().bitwiseAND((1 << LANE_BITS) - 1))
            .groupBy("lane", *keys).agg(best.alias("best"), F.count("*").alias("size")))
    for _ in range(0, LANE_BITS, FAN_IN_BITS):
        runs = (runs.withColumn("lane", F.shiftright("lane", FAN_IN_BITS))
                .repartition("lane", *keys).sortWithinPartitions("lane", *keys)
                .groupBy("lane", *keys).agg(F.min("best").alias("best"), F.sum("size").alias("size")))
    return runs.select(*keys, F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of those whose texts are equal but for ASCII white space.

    The text with the most characters stays, then the one with the smallest
    id. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space), one row per input row;
    other columns are ignored. A null text counts as empty, and all empty texts
    are equal. A null id loses every tie. Rows that repeat an id and its text
    are one document and are judged alike. An empty table gives an empty result.
    """
    digests = text_digests(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                       *[c.alias(name) for name, c in digests.items()])
    return (rows.join(merge_runs(rows, list(digests)), list(digests))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all its columns unchanged."""
    digests = {f"_{name}": c for name, c in text_digests(text_col).items()}
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                       *[c.alias(name) for name, c in digests.items()])
    keep = merge_runs(rows, list(digests))
    return (rows.join(keep, list(digests)).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .dropDuplicates(list(digests)).select("_row.*"))


def exact_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among ``documents``, white space aside."""
    return exact_copies(table(spark, tables_dir, "documents"))
