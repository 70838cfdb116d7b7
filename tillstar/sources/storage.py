"""Warehouse table storage: Parquet folders named through Spark's catalog.

Each write of a table goes to a new version folder, ``<root>/<name>/v<time>-<id>``,
so a failed or interrupted write never damages the table readers use.  A
small manifest (itself written by Spark, one file per commit) records which
version of each table is current, which tables were removed and which build
stages finished.  One commit may switch several tables, and readers that go
through the manifest see all of them switched or none.  For SQL, each name is
also a catalog view, repointed after the commit.

Only version folders written by this ``TableStore`` object are ever removed.
"""

from __future__ import annotations

import re
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.session import settings

MANIFEST_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("rows", T.LongType()),
])

# Files that a task keeps open when it writes a table in partitions: with one at a time it would have to sort its rows
# first, and put those that exceed its memory on disk.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def database_name(text: str) -> str:
    """A catalog database name made from arbitrary text."""
    return re.sub(r"[^0-9a-zA-Z_]", "_", text).lower()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of all files that match ``pattern``, in order."""
    p, fs = _fs_path(spark, pattern)
    return sorted(st.getPath().getParent().toString() for st in fs.globStatus(p) or [])


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of the files under ``paths``, as one text.

    Two runs see the same fingerprint only if no input file changed in between.
    """
    parts = []
    for path in paths:
        p, fs = _fs_path(spark, path)
        it = fs.listFiles(p, True)
        files = []
        while it.hasNext():
            st = it.next()
            files.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        parts.append(f"{path}=" + ",".join(sorted(files)))
    return "|".join(parts)


class TableStore:
    """Named, versioned Parquet tables under ``root``, exposed as views in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database_name(database)
        self._made: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    # Writing --------------------------------------------------------------------------------

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet current, version of ``name``; returns its folder."""
        path = self.new_path(name)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with settings(self.spark, OPEN_FILES):
            writer.parquet(path)
        self._made.add(path)
        return path

    def read_path(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    # Naming ---------------------------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def point(self, name: str, path: str) -> None:
        """Make ``name`` read ``path``: a single catalog operation."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM parquet.`{path}`")

    def unname(self, name: str) -> None:
        """Remove table ``name``; its files go too if this store wrote them and no other name has them."""
        paths = {n: path for n, (path, _) in self.latest("table").items()}
        removed = paths.pop(name, None)
        if removed:
            self.record("table", {name: None})
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        if removed and removed not in paths.values():
            self.discard(removed)

    def record(self, kind: str, entries: dict[str, str | None], fingerprint: str = "",
               rows: dict[str, int] | None = None) -> None:
        """Append manifest entries for several names in one commit (one Spark write).

        ``rows`` optionally records a row count per name.
        """
        seq = time.time_ns()
        now = datetime.now(timezone.utc).isoformat()
        counts = rows or {}
        data = [(kind, n, p, fingerprint, seq, now, counts.get(n)) for n, p in entries.items()]
        (self.spark.createDataFrame(data, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_manifest"))

    def manifest(self) -> DataFrame:
        path = f"{self.root}/_manifest"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)

    def _latest_entries(self, kind: str, fingerprint: str | None):
        entries = self.manifest().where(F.col("kind") == kind)
        if fingerprint is not None:
            entries = entries.where(F.col("fingerprint") == fingerprint)
        return (entries.groupBy("name").agg(F.max_by(F.struct("path", "fingerprint", "rows"), "seq").alias("e"))
                .select("name", "e.path", "e.fingerprint", "e.rows").collect())

    def latest(self, kind: str, fingerprint: str | None = None) -> dict[str, tuple[str, str]]:
        """For each name of ``kind`` (recorded with ``fingerprint``, if given) that wasn't removed: its latest
        (path, fingerprint)."""
        return {r["name"]: (r["path"], r["fingerprint"]) for r in self._latest_entries(kind, fingerprint)
                if r["path"] is not None}

    def latest_rows(self, kind: str, fingerprint: str | None = None) -> dict[str, int | None]:
        """For each name of ``kind``: the row count of its latest entry."""
        return {r["name"]: r["rows"] for r in self._latest_entries(kind, fingerprint)}

    def publish(self, entries: dict[str, str], fingerprint: str = "") -> None:
        """Record ``entries`` as the current tables together, then repoint each name."""
        self.record("table", entries, fingerprint)
        for name, path in entries.items():
            self.point(name, path)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of ``name``, make it current, and return it read back."""
        path = self.write(name, df, partition_by)
        self.publish({name: path})
        return self.table(name)

    def part(self, path: str, column: str, value: str) -> str:
        """The folder of partition ``column=value`` of the version at ``path``; an absent one is made, without rows."""
        part = f"{path}/{column}={value}"
        if not path_exists(self.spark, part):
            schema = self.read_path(path).drop(column).schema
            self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(part)
        return part

    def publish_part(self, name: str, path: str, column: str, value: str, columns: list[str]) -> DataFrame:
        """Name one partition (``column=value``) of the version at ``path`` and return its ``columns``.

        An absent partition (no row had that value) is stored as an empty
        folder with the table's schema, so the name always resolves.
        """
        self.publish({name: self.part(path, column, value)})
        return self.table(name).select(*columns)

    def table(self, name: str) -> DataFrame:
        """The current rows of ``name``."""
        current = self.latest("table").get(name)
        if current is None:
            raise KeyError(f"no table {name} under {self.root}")
        return self.read_path(current[0])

    # Tables in parts -----------------------------------------------------------------------------

    def write_parts(self, name: str, df: DataFrame, part: Column, gather: bool = True) -> dict[str, str]:
        """Write ``df`` in a folder for each value of ``part``, not yet current: each folder with its value.

        Without ``gather`` rows are written where they are, which suits rows just read from such folders.
        """
        rows = df.withColumn("__part", part)
        path = self.write(name, rows.hint("rebalance", "__part") if gather else rows, ["__part"])
        return {folder: folder.rpartition("=")[2] for folder in matching_folders(self.spark, f"{path}/__part=*/*.parquet")}

    def commit_parts(self, name: str, added: dict[str, str], removed: list[str]) -> None:
        """Add folders to table ``name`` and take others out, in one commit."""
        if added or removed:
            self.record(f"part of {name}", {**{path: path for path in added}, **{path: None for path in removed}})

    def parts(self, name: str) -> dict[str, str]:
        """The current folders of table ``name``, each with its part's value."""
        return {path: path.rpartition("=")[2] for path in self.latest(f"part of {name}")}

    def read_parts(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # Cleaning up ----------------------------------------------------------------------------

    def discard(self, path: str) -> bool:
        """Remove a version folder, but only one this store wrote in this run."""
        if path not in self._made:
            return False
        p, fs = _fs_path(self.spark, path)
        fs.delete(p, True)
        self._made.discard(path)
        return True


def write_by_id_range(store: TableStore, name: str, df: DataFrame, column: str, bound: int) -> DataFrame:
    """Store ``df`` as table ``name`` in two partitions by ``id_range``.

    ``id_range`` is 0 for ``column < bound`` and 1 for ``column >= bound``: the
    ranges are contiguous and half-open, so the bound itself goes to range 1.
    Returns the stored rows read back; a filter on ``id_range`` reads one folder.
    """
    ranged = df.withColumn("id_range", F.when(F.col(column) < F.lit(bound), 0).otherwise(1).cast("int"))
    return store.replace(name, ranged, ["id_range"]).select(*ranged.columns)


# Month groups of the date dimension: January-April, May-August, September-December.
MONTH_GROUPS = {1: (1, 2, 3, 4), 2: (5, 6, 7, 8), 3: (9, 10, 11, 12)}


def month_group(month_col: str = "month") -> F.Column:
    """1, 2 or 3 for the month's group; any other month fails the query with an error."""
    m = F.col(month_col)
    expr = F.when(m.isin(*MONTH_GROUPS[1]), 1).when(m.isin(*MONTH_GROUPS[2]), 2).when(m.isin(*MONTH_GROUPS[3]), 3)
    return expr.otherwise(F.raise_error(F.concat(F.lit("month outside 1-12: "),
                                                 F.coalesce(m.cast("string"), F.lit("null"))))).cast("int")


def write_by_month_group(store: TableStore, name: str, df: DataFrame, month_col: str = "month") -> DataFrame:
    """Store ``df`` as table ``name`` in one partition per month group; a month outside 1-12 fails the write."""
    grouped = df.withColumn("month_group", month_group(month_col))
    return store.replace(name, grouped, ["month_group"]).select(*grouped.columns)
