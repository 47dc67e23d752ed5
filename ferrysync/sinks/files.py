"""File targets that change only by complete versions.

A file target is a folder of numbered version folders (``v000001`` ...). A
load writes a whole new version next to the old one; the version becomes live
only once Spark's job commit has written its ``_SUCCESS`` marker. Readers
always read the newest committed version, so

* a failed or interrupted load leaves the previous version live and whole;
* a job may read the target (for collision tests) while writing its next
  version, since the old folder is never touched;
* a task retried by Spark cannot double rows, because only the committed
  output of the job counts.

A target may start from an existing table (``base``), which is read in place
and never written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import fs
from ..operators.constraints import TargetSpec

_VERSION = re.compile(r"^v(\d{6})$")
_USED = re.compile(r"^v(\d{6})\b")
_BUCKET = re.compile(r"^bucket=(\d+)$")
_TRUNCATE = re.compile(r"^truncate\s+(?:table\s+)?([\w.`\"]+)$", re.IGNORECASE)
_DELETE = re.compile(r"^delete\s+from\s+([\w.`\"]+)(?:\s+where\s+(.+))?$", re.IGNORECASE | re.DOTALL)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


@dataclass
class FileTarget:
    spark: SparkSession
    path: str
    spec: TargetSpec
    name: str = "target"
    fmt: str = "parquet"
    base: str | None = None
    base_fmt: str = "parquet"
    reserved: str | None = None

    # -- versions -------------------------------------------------------
    def _versions(self) -> list[int]:
        """Numbers of all version folders, committed or not, ascending; one listing."""
        found = (_VERSION.match(entry) for entry in fs.list_dirs(self.spark, self.path))
        return sorted(int(m.group(1)) for m in found if m)

    def _committed(self, number: int) -> bool:
        return fs.exists(self.spark, f"{self.path}/v{number:06d}/_SUCCESS")

    def _next_path(self) -> str:
        """Where the next version goes: no number that a version, a failed load or a reservation has used."""
        if self.reserved:
            out, self.reserved = self.reserved, None
            return out
        names = fs.list_names(self.spark, self.path) if fs.exists(self.spark, self.path) else []
        used = (_USED.match(name) for name in names)
        return f"{self.path}/v{max((int(m.group(1)) for m in used if m), default=0) + 1:06d}"

    def reserve(self) -> str:
        """The folder that the next load will write; no other load ever gets it."""
        out = self._next_path()
        fs.mkdirs(self.spark, self.path)
        fs.write_text(self.spark, f"{out}.reserved", "")
        self.reserved = out
        return out

    def current_path(self) -> str | None:
        """The newest committed version, found from the newest down.

        Only versions above the live one (a failed or running load) are
        checked besides it, so a target's read cost does not grow with its
        history.
        """
        for number in reversed(self._versions()):
            if self._committed(number):
                return f"{self.path}/v{number:06d}"
        return self.base

    def current_paths(self) -> list[str]:
        """Folders that make up the live version: its own data plus appended-to parts.

        A version written in key buckets contributes one folder per bucket.
        """
        current = self.current_path()
        if current is None:
            return []
        if current == self.base:
            return [current]
        listed = fs.read_text(self.spark, f"{current}.includes") or ""
        own = [f"{current}/{d}" for d in fs.list_dirs(self.spark, current) if _BUCKET.match(d)] or [current]
        return [line for line in listed.splitlines() if line] + own

    def _bucket_folders(self) -> dict[int, str] | None:
        """Bucket number to folder of the live version, or None if it is not bucketed."""
        paths = self.current_paths()
        if not paths:
            return {}
        found = {}
        for p in paths:
            m = _BUCKET.match(p.rsplit("/", 1)[-1])
            if not m:
                return None
            found[int(m.group(1))] = p
        return found

    def upsert_by_key(self, df: DataFrame, key_cols: list[str], buckets: int = 64) -> str:
        """Each row replaces the live row with its key, or is added; rewrites only touched buckets.

        Rows are kept in ``buckets`` folders by a hash of the key. An upsert
        reads and rewrites only the buckets its rows fall in; the new version
        lists the untouched bucket folders of the previous one as included.
        The first upsert into a target that is not bucketed yet rewrites it
        whole, in buckets. Their number is kept with the target, and later
        upserts go by it whatever ``buckets`` says.
        """
        from ..operators.keyed import upsert

        fs.mkdirs(self.spark, self.path)
        stored = fs.read_text(self.spark, f"{self.path}/_buckets")
        if stored is None:
            fs.write_text(self.spark, f"{self.path}/_buckets", str(buckets))
        buckets = int(stored or buckets)
        where = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets))
        folders = self._bucket_folders()
        incoming = df.select(*self.spec.columns)
        if folders is None:
            merged, keep = upsert(self.read(), incoming, key_cols), []
        else:
            touched = sorted(r[0] for r in incoming.select(where.alias("b")).distinct().collect())
            old_paths = [folders[b] for b in touched if b in folders]
            old = (self.spark.read.parquet(*old_paths).select(*self.spec.columns) if old_paths
                   else self.spark.createDataFrame([], self.spec.schema))
            merged = upsert(old, incoming, key_cols)
            keep = [p for b, p in sorted(folders.items()) if b not in touched]
        out = self._next_path()
        fs.mkdirs(self.spark, self.path)
        fs.write_text(self.spark, f"{out}.includes", "".join(f"{p}\n" for p in keep), overwrite=True)
        (self._ordered(merged).withColumn("bucket", where).hint("rebalance", "bucket")  # splits large buckets
         .write.partitionBy("bucket").mode("errorifexists").parquet(out))
        return out

    def version_count(self) -> int:
        return sum(1 for n in self._versions() if self._committed(n))

    # -- reading --------------------------------------------------------
    def _options(self, fmt: str) -> dict[str, str]:
        return dict(CSV_OPTIONS) if fmt == "csv" else {}

    def read(self) -> DataFrame:
        paths = self.current_paths()
        if not paths:
            return self.spark.createDataFrame([], self.spec.schema)
        parts = []
        for fmt, group in self._by_format(paths):
            reader = self.spark.read.format(fmt).options(**self._options(fmt))
            df = reader.schema(self.spec.schema).load(group) if fmt == "csv" else reader.load(group)
            parts.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                     for f in self.spec.schema.fields]))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _by_format(self, paths: list[str]):
        base = [p for p in paths if p == self.base]
        own = [p for p in paths if p != self.base]
        if base and self.base_fmt != self.fmt:
            return [(self.base_fmt, base)] + ([(self.fmt, own)] if own else [])
        return [(self.fmt, paths)]

    def count(self) -> int:
        return self.read().count()

    # -- writing --------------------------------------------------------
    def _ordered(self, df: DataFrame) -> DataFrame:
        """Rows in target column order; generated columns filled with fresh ids.

        A generated id is the live maximum plus a distinct positive offset, so
        it never repeats an existing id.
        """
        for name in self.spec.generated:
            if name not in df.columns:
                df = df.withColumn(name, F.lit(None).cast("bigint"))
            if not df.where(F.col(name).isNull()).take(1):
                continue
            start = (self.read().agg(F.max(name)).first()[0] or 0) + 1
            df = df.withColumn(name, F.coalesce(F.col(name), F.lit(start) + F.monotonically_increasing_id()))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.spec.schema.fields])

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; it is live once the write commits.

        ``committed_rows`` then says how many rows went into the write.
        """
        seen = Observation()
        ordered = self._ordered(df).observe(seen, F.count(F.lit(1)).alias("rows"))
        out = self._next_path()
        ordered.write.format(self.fmt).options(**self._options(self.fmt)).mode("errorifexists").save(out)
        self.committed_rows = seen.get["rows"]
        return out

    def saved_state(self) -> list[str]:
        """What ``restore`` needs to bring the live rows back."""
        return self.current_paths()

    def restore(self, paths: list[str]) -> str:
        """Make the rows in ``paths``, the folders of an earlier version, live again without copying them."""
        return self.append(self.spark.createDataFrame([], self.spec.schema), included=paths)

    def append(self, df: DataFrame, included: list[str] | None = None) -> str:
        """Add rows without rewriting the live data: the new version lists it as included."""
        included = self.current_paths() if included is None else included
        out = self._next_path()
        fs.mkdirs(self.spark, self.path)
        ordered = self._ordered(df)
        fs.write_text(self.spark, f"{out}.includes", "\n".join(included) + "\n", overwrite=True)
        ordered.write.format(self.fmt).options(**self._options(self.fmt)).mode("errorifexists").save(out)
        return out

    def execute(self, statement: str) -> int | None:
        """Run one pre- or post-load statement against this target.

        ``truncate [table] T`` commits an empty version; ``delete from T
        [where p]`` rewrites without the rows for which ``p`` is true; any
        other statement runs on Spark SQL with the target visible under its
        name. A single integer result is returned, else None.
        """
        text = statement.strip().rstrip(";").strip()
        m = _TRUNCATE.match(text)
        if m:
            self._check_name(m.group(1))
            self.truncate()
            return None
        m = _DELETE.match(text)
        if m:
            self._check_name(m.group(1))
            self.delete_where(m.group(2) or "true")
            return None
        self.read().createOrReplaceTempView(self.name)
        rows = self.spark.sql(text).take(2)
        if len(rows) == 1 and len(rows[0]) == 1 and isinstance(rows[0][0], int):
            return int(rows[0][0])
        return None

    def _check_name(self, name: str) -> None:
        if name.strip("`\"").lower() != self.name.lower():
            raise LookupError(f"table {name!r} does not exist")

    def truncate(self) -> None:
        self.commit(self.spark.createDataFrame([], self.spec.schema))

    def delete_where(self, predicate: str) -> None:
        """Remove rows for which the predicate is true; NULL keeps the row."""
        current = self.read()
        self.commit(current.where(~F.coalesce(F.expr(predicate), F.lit(False))))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a delimited-text folder written by a file target, with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
