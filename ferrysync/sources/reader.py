"""Build a job's source DataFrame from its reader settings.

The reader either names a table with a column list, or gives a free query
(``select_sql``) that replaces both. Its filter (``where``) always applies,
to the table before projection or to the query's output. Spark resolves a
filter column the query does not select through the query's plain
projection, and an ``OR`` inside the query stays grouped, because the filter
is a separate plan node rather than spliced text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.mapping import project
from .files import TableCatalog


@dataclass
class ReaderSpec:
    table: str | None = None
    columns: list[str] = field(default_factory=list)
    where: str | None = None
    select_sql: str | None = None
    name_rule: str = "insensitive"
    views: list[str] = field(default_factory=list)


def load_source(catalog: TableCatalog, spec: ReaderSpec) -> DataFrame:
    """The rows a reader delivers, still lazy so Catalyst can push work down."""
    if spec.select_sql and spec.select_sql.strip():
        names = list(spec.views) + ([spec.table] if spec.table else []) + catalog.named_in(spec.select_sql)
        catalog.register(dict.fromkeys(names))
        df = catalog.spark.sql(spec.select_sql)
        if spec.where and spec.where.strip():
            df = df.where(F.expr(spec.where))
        return df
    if not spec.table:
        raise ValueError("a reader needs a table or a query")
    df = catalog.table(spec.table)
    if spec.where and spec.where.strip():
        df = df.where(F.expr(spec.where))
    return project(df, spec.columns, spec.name_rule)
