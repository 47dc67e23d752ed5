"""What a job's reader asks its database for, and how that is split over tasks.

A reader's query, filter included, is sent to the database as it is; Spark
reads its result in ranges of a key, each range one query. The database itself
samples the key and orders the bounds, so ranges follow its own collation and
type rules: together they hold every value once, NULL included. Nothing here
opens a connection but ``DatabaseReader.read``.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from .jdbc import JdbcEndpoint, quote_name

#: The share of rows that range bounds are drawn from, and what draws it in each database.
SAMPLE = 0.01
RANDOM = {"mysql": "RAND()", "postgresql": "RANDOM()", "oracle": "DBMS_RANDOM.VALUE"}
#: Digits of Spark's widest number, and its type for an Oracle number without a stated precision.
DIGITS, FREE_NUMBER = 38, DecimalType(38, 10)

_TEXT = re.compile(r"'(?:[^']|'')*'|\"[^\"]*\"|`[^`]*`|--[^\n]*|/\*.*?\*/", re.DOTALL)
_BRACKETS = re.compile(r"\([^()]*\)")
_SHAPED = re.compile(r"^\s*with\b|\b(distinct|group\s+by|having|union|intersect|except|minus|limit|offset|fetch|window|over)\b", re.IGNORECASE)


def with_filter(query: str, where: str | None) -> str:
    """A free query with the reader's filter.

    The filter joins the conditions of a plain selection, each side in
    brackets, so it may use columns that the query leaves out. Where the query
    groups, limits or combines rows, the filter applies to what it returns.
    """
    query = query.strip().rstrip(";").rstrip()
    if not where or not where.strip():
        return query
    # Texts and brackets, from the innermost, are blanked out, so that what is left are the query's own words in their places.
    blank = lambda m: "~" * len(m[0])
    shape, before = _TEXT.sub(blank, query), None
    while shape != before:
        before, shape = shape, _BRACKETS.sub(blank, shape)
    if _SHAPED.search(shape):
        return f"SELECT * FROM ({query}) q WHERE {where}"
    order = re.search(r"\border\s+by\b", shape, re.IGNORECASE)
    end = order.start() if order else len(query)
    found = re.search(r"\bwhere\b", shape[:end], re.IGNORECASE)
    rest = f" {query[end:]}" if order else ""
    if not found:
        return f"{query[:end].rstrip()} WHERE {where}{rest}"
    return f"{query[:found.start()]}WHERE ({query[found.end():end].strip()}) AND ({where}){rest}"


def literal(vendor: str, value) -> str:
    """A key value as the database's SQL writes it."""
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S.%f}'"
    if isinstance(value, dt.date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, str):
        text = value.replace("\\", "\\\\") if vendor == "mysql" else value
        return "'" + text.replace("'", "''") + "'"
    if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
        return format(value, "f") if isinstance(value, Decimal) else repr(value)
    raise ValueError(f"a key of type {type(value).__name__} can't be read in ranges")


def range_predicates(vendor: str, key: str, bounds: list) -> list[str]:
    """Conditions that together hold every value of ``key`` once, NULL in the first; ``bounds`` ascend as the database orders them."""
    name, marks = quote_name(vendor, key), [literal(vendor, b) for b in bounds]
    if not marks:
        return ["1 = 1"]
    between = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(marks, marks[1:])]
    return [f"{name} < {marks[0]} OR {name} IS NULL", *between, f"{name} >= {marks[-1]}"]


def bounds_query(vendor: str, query: str, key: str, ranges: int, share: float = SAMPLE) -> str:
    """Where ``ranges`` ranges of about equal size begin but for the first, from a sample of the query's rows."""
    name = quote_name(vendor, key)
    drawn = f" AND {RANDOM[vendor]} < {share}" if share < 1 else ""
    return (f"SELECT MIN(k) AS bound FROM (SELECT {name} AS k, NTILE({ranges}) OVER (ORDER BY {name}) AS part "
            f"FROM ({query}) q WHERE {name} IS NOT NULL{drawn}) s WHERE part > 1 GROUP BY part ORDER BY MIN(k)")


def number_type(whole_digits: int | None, fraction_digits: int | None) -> str:
    """The Spark type that holds numbers of so many digits before and after the point; text where none does."""
    whole, fraction = whole_digits or 0, fraction_digits or 0
    return f"DECIMAL({DIGITS}, {fraction})" if whole + fraction <= DIGITS else "STRING"


def number_digits_query(query: str, columns: list[str]) -> str:
    """The most digits before and after the point of each number column that an Oracle query returns."""
    names = [quote_name("oracle", c) for c in columns]
    parts = [f"MAX(LENGTH(TO_CHAR(TRUNC(ABS({n})), 'TM9'))) AS w{i}, "
             f"MAX(LENGTH(TO_CHAR(ABS({n}) - TRUNC(ABS({n})), 'TM9')) - 1) AS f{i}" for i, n in enumerate(names)]
    return f"SELECT {', '.join(parts)} FROM ({query}) q"


def keys_query(vendor: str, table: str, schema: str | None = None) -> str:
    """Name, kind (P for primary, U for unique) and columns in order of the keys that a table declares."""
    name = literal(vendor, table)
    if vendor == "oracle":
        return ("SELECT c.constraint_name AS name, c.constraint_type AS kind, k.column_name AS col FROM all_constraints c "
                "JOIN all_cons_columns k ON k.owner = c.owner AND k.constraint_name = c.constraint_name "
                f"WHERE c.constraint_type IN ('P', 'U') AND c.table_name = {name} ORDER BY c.constraint_name, k.position")
    home = literal(vendor, schema) if schema else {"mysql": "DATABASE()", "postgresql": "CURRENT_SCHEMA()"}[vendor]
    return ("SELECT c.constraint_name AS name, LEFT(c.constraint_type, 1) AS kind, k.column_name AS col "
            "FROM information_schema.table_constraints c JOIN information_schema.key_column_usage k "
            "ON k.constraint_name = c.constraint_name AND k.table_schema = c.table_schema AND k.table_name = c.table_name "
            f"WHERE c.constraint_type IN ('PRIMARY KEY', 'UNIQUE') AND c.table_name = {name} AND c.table_schema = {home} "
            "ORDER BY c.constraint_name, k.ordinal_position")


def page_order(keys: list[tuple[str, str, str]]) -> list[str]:
    """Columns that order a table's pages, from the rows of ``keys_query``: its primary key, else its only unique key."""
    primary = [column for _, kind, column in keys if kind == "P"]
    unique = {name for name, kind, _ in keys if kind == "U"}
    if primary:
        return primary
    if len(unique) != 1:
        raise ValueError(f"pages need an order: the table has no primary key and {len(unique)} unique keys")
    return [column for _, kind, column in keys if kind == "U"]


def page_query(vendor: str, query: str, order: list[str], size: int, page: int) -> str:
    """Page ``page``, counted from 0, of the query's rows."""
    rows = (f"LIMIT {size} OFFSET {page * size}" if vendor != "oracle"
            else f"OFFSET {page * size} ROWS FETCH NEXT {size} ROWS ONLY")
    return f"SELECT * FROM ({query}) q ORDER BY {', '.join(quote_name(vendor, c) for c in order)} {rows}"


@dataclass(frozen=True)
class DatabaseReader:
    """One reader: its database, the query it sends, the key that splits the read and the number of ranges."""

    endpoint: JdbcEndpoint
    query: str
    key: str | None = None
    ranges: int = 4
    fetch_size: int = 10_000
    numbers: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Settings of Spark's database source, whatever the range."""
        types = {"customSchema": ", ".join(f"`{c}` {t}" for c, t in self.numbers.items())} if self.numbers else {}
        return {**self.endpoint.options(), "fetchsize": str(self.fetch_size), **types}

    def _ask(self, spark: SparkSession, query: str) -> list:
        return spark.read.format("jdbc").options(**self.endpoint.options()).option("dbtable", f"({query}) a").load().collect()

    def predicates(self, ask) -> list[str]:
        """One condition for each range; ``ask`` runs a query and returns its rows. Few rows are sampled whole."""
        if not self.key or self.ranges < 2:
            return ["1 = 1"]
        bounds = []
        for share in (SAMPLE, 1):
            if len(bounds) < self.ranges - 1:
                bounds = [row[0] for row in ask(bounds_query(self.endpoint.kind, self.query, self.key, self.ranges, share))]
        return range_predicates(self.endpoint.kind, self.key, bounds)

    def with_wide_numbers(self, schema: StructType, ask) -> DatabaseReader:
        """This reader with a type for each Oracle number without a stated precision, as wide as its values need.

        ``schema`` is what Spark takes the query's columns for: such numbers
        get ten places after the point there, which cuts small fractions and
        has no room for the largest ids.
        """
        free = [f.name for f in schema.fields if f.dataType == FREE_NUMBER]
        if self.endpoint.kind != "oracle" or not free:
            return self
        digits = list(ask(number_digits_query(self.query, free))[0])
        types = {name: number_type(*digits[2 * i: 2 * i + 2]) for i, name in enumerate(free)}
        return replace(self, numbers=types)

    def read(self, spark: SparkSession) -> DataFrame:
        """The query's rows, one task for each range."""
        ask = lambda query: self._ask(spark, query)
        rows = lambda reader, predicates: spark.read.jdbc(self.endpoint.url, f"({self.query}) q", predicates=predicates,
                                                          properties=reader.options())
        typed = self.with_wide_numbers(rows(self, ["1 = 0"]).schema, ask) if self.endpoint.kind == "oracle" else self
        return rows(typed, self.predicates(ask))
