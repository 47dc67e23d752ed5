"""File sources: tables stored as Parquet (or CSV/JSON) folders.

Reads stay lazy, so Catalyst pushes the reader's filter and column list into
the scan (``PushedFilters`` and a pruned ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from .. import fs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, schema=None) -> DataFrame:
    """Read one table of a tables folder (``<dir>/<name>.parquet``)."""
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class TableCatalog:
    """Resolves table names of a job to DataFrames over one tables folder.

    ``views()`` registers every name a free query may use as a temporary
    view, so ``selectSql`` runs on Spark SQL over the same files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.tables_dir, name)

    def named_in(self, query: str) -> list[str]:
        """Tables of the folder whose names occur in a query as words, in the folder's spelling."""
        words = set(re.findall(r"\w+", query.lower()))
        names = [n.removesuffix(".parquet") for n in fs.list_names(self.spark, self.tables_dir) if n.endswith(".parquet")]
        return [n for n in names if n.lower() in words]

    def register(self, names) -> None:
        for n in names:
            self.table(n).createOrReplaceTempView(n)
