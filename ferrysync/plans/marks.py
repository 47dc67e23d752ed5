"""Incremental users jobs driven by saved high-water marks.

A restarted run resumes from the mark of the latest successful run, reads
only rows after it, writes them, and saves the next mark only once the write
has committed. A run stopped anywhere therefore leaves either the old mark
(and the old target version) or the new one, never a mark ahead of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sinks.files import FileTarget
from ..sources.files import read_table, table_path
from ..sources.incremental import MARKS_SCHEMA, MarkStore, latest_marks as latest, newer_than, parse_mark
from ..operators.constraints import TargetSpec
from .tables import USERS_BY_ID

LATEST_MARKS_SQL = r"""
SELECT job_name, mark_column, regexp_replace(mark_value, '^\s+|\s+$', '', 'g') AS mark_value, saved_at
FROM (SELECT *, row_number() OVER (PARTITION BY job_name, mark_column ORDER BY saved_at DESC, mark_id DESC) AS rn
      FROM sync_marks WHERE run_status = 'success' AND mark_value IS NOT NULL)
WHERE rn = 1
"""


def latest_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incremental job and mark column, the mark a restarted run resumes from."""
    return latest(read_table(spark, tables_dir, "sync_marks"))


def marks_store(spark: SparkSession, tables_dir: str, label: str = "marks") -> MarkStore:
    """A mark store that starts from the saved marks table (read in place)."""
    return MarkStore(spark, FileTarget(spark, new_work_dir(spark, label), TargetSpec(MARKS_SCHEMA),
                                       name="sync_marks", base=table_path(tables_dir, "sync_marks")))


USERS_INCREMENTAL_BY_TIME_SQL = f"""
WITH m AS (SELECT CAST(mark_value AS TIMESTAMP) AS t FROM ({LATEST_MARKS_SQL})
           WHERE job_name = 'users_incremental' AND mark_column = 'updated_at')
SELECT id, username, updated_at, max(updated_at) OVER () AS next_mark
FROM app_users, m WHERE updated_at > m.t
"""


def users_incremental_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users changed after the last successful time mark, with the next mark."""
    mark = parse_mark(marks_store(spark, tables_dir).latest("users_incremental", "updated_at"), "timestamp")
    users = read_table(spark, tables_dir, "app_users").select("id", "username", "updated_at")
    rows, next_mark = newer_than(users, "updated_at", mark)
    return rows.withColumn("next_mark", F.lit(next_mark).cast("timestamp_ntz"))


def resume_users(spark: SparkSession, users: DataFrame, marks: MarkStore, target: FileTarget,
                 job_name: str = "users_incremental", stop_at: int | None = None) -> tuple[int | None, int, int | None]:
    """Upsert users newer than the saved id mark; save the next mark after the write.

    Returns (resume_from, rows_loaded, next_mark). ``stop_at`` ends the run
    after the ids up to that value, as a stop would.
    """
    mark = parse_mark(marks.latest(job_name, "id"), "int")
    rows, upper = newer_than(users, "id", mark)
    if stop_at is not None and upper is not None and upper != mark and upper > stop_at:
        rows, upper = newer_than(rows.where(F.col("id") <= F.lit(stop_at)), "id", mark)
    rows = rows.checkpoint()
    loaded = rows.count()
    if loaded == 0:
        return mark, 0, mark
    target.upsert_by_key(rows, ["id"])
    marks.save(job_name, "id", upper)
    return mark, loaded, upper


USERS_RESUME_AFTER_STOP_SQL = f"""
WITH m AS (SELECT max(CAST(mark_value AS BIGINT)) AS m FROM ({LATEST_MARKS_SQL})
           WHERE job_name = 'users_incremental' AND mark_column = 'id'),
n AS (SELECT id FROM app_users, m WHERE m.m IS NULL OR id > m.m)
SELECT (SELECT m FROM m) AS resume_from, (SELECT count(*) FROM n) AS rows_loaded,
       coalesce((SELECT max(id) FROM n), (SELECT m FROM m)) AS next_mark
"""


def users_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the incremental users load from its last successful id mark."""
    target = FileTarget(spark, new_work_dir(spark, "users-resume"), USERS_BY_ID, name="app_users_target",
                        base=table_path(tables_dir, "app_users_target"))
    users = read_table(spark, tables_dir, "app_users")
    resume_from, loaded, next_mark = resume_users(spark, users, marks_store(spark, tables_dir), target)
    return spark.createDataFrame([(resume_from, loaded, next_mark)],
                                 "resume_from bigint, rows_loaded bigint, next_mark bigint")


def number_rows(df: DataFrame, key: str) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row in ascending key order.

    The rows are range-partitioned and sorted by key; each partition's row
    count is gathered (one number per partition, never the rows) to give its
    starting offset. This is the distributed form of numbering a sorted table.
    """
    spark = df.sparkSession
    ordered = (df.repartitionByRange(key).sortWithinPartitions(key)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint()
    sizes = sorted((r["_part"], r["n"], r["lo"]) for r in
                   ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_local").alias("lo")).collect())
    offsets, running = [], 0
    for part, n, lo in sizes:
        offsets.append((part, running, lo))
        running += n
    table = spark.createDataFrame(offsets, "_part int, _start bigint, _lo bigint")
    return (ordered.join(F.broadcast(table), "_part")
            .withColumn("_pos", F.col("_start") + (F.col("_local") - F.col("_lo")) + 1)
            .drop("_part", "_local", "_start", "_lo"))


INCREMENTAL_ROUNDS_UNTIL_EMPTY_SQL = """
SELECT CAST(ceil(count(*) / 20000.0) + 1 AS BIGINT) AS rounds, count(*) AS rows_loaded, max(id) AS final_mark
FROM app_users
"""


def incremental_rounds_until_empty(spark: SparkSession, tables_dir: str, round_size: int = 20000) -> DataFrame:
    """Move app_users in rounds of the next ``round_size`` ids above the mark until a round is empty.

    Round ``r`` holds the rows at positions ``(r - 1) * round_size + 1`` to
    ``r * round_size`` in id order, which are exactly the ``round_size``
    smallest ids above the mark the previous round left. Instead of one scan
    and one commit per round, every row's round is computed in one distributed
    pass from its position, the rows of all rounds are committed to the
    target as one version, and then each round's mark (its greatest id) is
    saved, in round order, in one append to the marks store. A stop before
    the commit leaves the target and the marks as they were; marks are saved
    only after the rows are in. The first round that reads nothing ends the
    job and counts as a round.
    """
    users = read_table(spark, tables_dir, "app_users")
    numbered = number_rows(users, "id").withColumn("_round", (F.floor((F.col("_pos") - 1) / round_size) + 1)
                                                  .cast("bigint"))
    target = FileTarget(spark, new_work_dir(spark, "users-rounds"), USERS_BY_ID, name="users_copy")
    target.append(numbered.drop("_pos", "_round"))
    per_round = numbered.groupBy(F.col("_round").alias("seq")).agg(F.max("id").alias("value"))
    marks = MarkStore(spark, FileTarget(spark, new_work_dir(spark, "rounds-marks"), TargetSpec(MARKS_SCHEMA),
                                        name="sync_marks"))
    marks.save_many("users_rounds", "id", per_round)
    summary = (marks.read().where(F.col("job_name") == "users_rounds")
               .agg(F.count(F.lit(1)).alias("n"), F.max_by(F.col("mark_value"), F.col("mark_id")).alias("last"))
               .first())
    loaded = target.count()
    final = int(summary["last"]) if summary["last"] is not None else None
    return spark.createDataFrame([(summary["n"] + 1, loaded, final)],
                                 "rounds bigint, rows_loaded bigint, final_mark bigint")


EVENTS_INCREMENTAL_FEED_SQL = f"""
SELECT e.* FROM events e
WHERE e.event_id > coalesce((SELECT max(CAST(mark_value AS BIGINT)) FROM ({LATEST_MARKS_SQL})
                             WHERE job_name = 'events_feed' AND mark_column = 'event_id'), -1)
"""


def events_incremental_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append events after the feed's last successful event_id mark; save the next mark after the write."""
    events = read_table(spark, tables_dir, "events")
    store = marks_store(spark, tables_dir, "events-marks")
    mark = parse_mark(store.latest("events_feed", "event_id"), "int")
    rows, upper = newer_than(events, "event_id", mark)
    target = FileTarget(spark, new_work_dir(spark, "events-feed"), TargetSpec(events.schema), name="events_copy")
    target.append(rows)
    if upper is not None and upper != mark:
        store.save("events_feed", "event_id", upper)
    return target.read()
