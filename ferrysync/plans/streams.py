"""Streaming form of the users upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import fs
from ..session import new_work_dir
from ..sinks.files import FileTarget
from ..sources.files import table_path
from ..streaming.upsert import run_stream_upsert
from .tables import USERS_BY_ID, USERS_SCHEMA

STREAM_USERS_UPSERT_SQL = """
SELECT * FROM app_users
UNION ALL
SELECT * FROM app_users_target WHERE id NOT IN (SELECT id FROM app_users)
"""


def users_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 1) -> DataFrame:
    """Users rows read as a stream of Parquet files from a folder."""
    return (spark.readStream.schema(USERS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", pattern).parquet(folder))


def stream_users_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a users target current by streaming app_users and upserting each row by id."""
    target = FileTarget(spark, new_work_dir(spark, "users-stream"), USERS_BY_ID, name="app_users_target",
                        base=table_path(tables_dir, "app_users_target"))
    source = table_path(tables_dir, "app_users")
    # A table is one file or a folder of part files.
    folder, pattern = (source, "*.parquet") if fs.is_dir(spark, source) else source.rsplit("/", 1)
    stream = users_stream(spark, folder, pattern, files_per_batch=64)
    checkpoint = new_work_dir(spark, "users-stream-checkpoint")
    run_stream_upsert(spark, stream, target, ["id"], ["updated_at"], checkpoint)
    return target.read()
