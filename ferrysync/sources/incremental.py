"""Incremental reads: rows strictly after a saved mark, and the next mark.

A job that resumes reads the mark its last successful run saved, reads only
newer rows, and saves the next mark only after its write succeeded, so a run
stopped at any point resumes without losing or doubling rows.

The scan's upper bound is fixed when the run starts (the greatest key at that
moment), so rows arriving during the run wait for the next one, and both
bounds are literals that reach the file scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keyed import last_per_key
from ..sinks.files import FileTarget

MARKS_SCHEMA = T.StructType([
    T.StructField("mark_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("mark_column", T.StringType()),
    T.StructField("mark_value", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
    T.StructField("run_status", T.StringType()),
])

_BLANKS = r"^\s+|\s+$"


def latest_marks(marks: DataFrame) -> DataFrame:
    """Per (job, column), the mark of the latest successful run.

    Failed runs never move a mark, even when saved later; NULL marks are
    ignored; ties on ``saved_at`` go to the greater ``mark_id``; surrounding
    white space is removed from the value.
    """
    ok = (marks.where((F.col("run_status") == "success") & F.col("mark_value").isNotNull())
          .select("job_name", "mark_column", "saved_at", "mark_id", "mark_value"))
    kept = last_per_key(ok, ["job_name", "mark_column"], ["saved_at", "mark_id"])
    return kept.select("job_name", "mark_column",
                       F.regexp_replace("mark_value", _BLANKS, "").alias("mark_value"), "saved_at")


def read_mark(marks: DataFrame, job: str, column: str) -> str | None:
    """The saved mark of one job and column, or None; a one-row lookup."""
    row = (latest_marks(marks).where((F.col("job_name") == job) & (F.col("mark_column") == column))
           .select("mark_value").first())
    return None if row is None else row[0]


def newer_than(df: DataFrame, column: str, mark) -> tuple[DataFrame, object]:
    """Rows with ``column`` strictly after ``mark`` up to the bound fixed now, and that bound.

    Returns the rows and the next mark (the greatest selected value, or the
    old mark when nothing is newer). A mark of None selects every non-NULL row.
    """
    after = df if mark is None else df.where(F.col(column) > F.lit(mark))
    upper = after.agg(F.max(column)).first()[0]
    if upper is None:
        return after.limit(0), mark
    return after.where(F.col(column) <= F.lit(upper)), upper


def parse_mark(value: str | None, kind: str):
    if value is None:
        return None
    value = value.strip()
    if kind == "timestamp":
        return datetime.fromisoformat(value)
    return int(value)


class MarkStore:
    """Saved marks kept as a file target of mark rows, appended one per run."""

    def __init__(self, spark: SparkSession, target: FileTarget):
        self.spark = spark
        self.target = target

    def read(self) -> DataFrame:
        return self.target.read()

    def latest(self, job: str, column: str) -> str | None:
        return read_mark(self.read(), job, column)

    def save(self, job: str, column: str, value, status: str = "success") -> None:
        current = self.read()
        next_id = (current.agg(F.max("mark_id")).first()[0] or 0) + 1
        text = str(value)  # a time keeps its fraction
        row = self.spark.createDataFrame(
            [(next_id, job, column, text, datetime.now(), status)], MARKS_SCHEMA)
        self.target.append(row)

    def save_many(self, job: str, column: str, marks: DataFrame, status: str = "success") -> None:
        """Save a sequence of marks in one append: ``marks`` has ``seq`` (1, 2, ...) and ``value``.

        Mark ids continue the store's and follow ``seq``, so the latest mark
        is the one with the greatest ``seq``.
        """
        start = self.read().agg(F.max("mark_id")).first()[0] or 0
        rows = marks.select(
            (F.lit(start) + F.col("seq")).cast("bigint").alias("mark_id"), F.lit(job).alias("job_name"),
            F.lit(column).alias("mark_column"), F.col("value").cast("string").alias("mark_value"),
            F.lit(datetime.now()).cast("timestamp_ntz").alias("saved_at"), F.lit(status).alias("run_status"))
        self.target.append(rows)
