"""Reading and writing the operational databases, and failing over between copies.

The two source systems live in relational databases reached over JDBC; a
standby copy (a replica, or an exported folder) can stand in when the primary
is down.  ``first_available`` takes candidate readers in order of preference
and returns the first whose schema resolves: resolving a JDBC relation opens a
connection, and resolving a file relation lists its folder, so a dead primary
is detected at planning time, before any task runs.

JDBC scans are split into parallel range reads when a numeric partition
column and its bounds are given, so one table is not read through a single
connection.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class JdbcConnection:
    """A database URL and its connection properties (user, password, driver, ...)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def jdbc_scan(spark: SparkSession, conn: JdbcConnection, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A whole table; with a partition column and bounds, read as ``num_partitions`` range queries."""
    reader = (spark.read.format("jdbc").option("url", conn.url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).options(**conn.properties))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC scan needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_append(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000) -> None:
    """Append rows to an existing table."""
    (df.write.format("jdbc").option("url", conn.url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**conn.properties).mode("append").save())


def jdbc_overwrite(df: DataFrame, conn: JdbcConnection, table: str, column_types: str | None = None) -> None:
    """Replace a table; its DDL comes from the frame (``column_types`` overrides column types)."""
    writer = df.write.format("jdbc").option("url", conn.url).option("dbtable", table).options(**conn.properties)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("overwrite").save()


class NoSourceAvailable(RuntimeError):
    """Every candidate copy of a table failed to open."""


def first_available(candidates: list[tuple[str, Callable[[], DataFrame]]]) -> tuple[str, DataFrame]:
    """The first candidate (label, reader) whose relation resolves, with its label.

    Raises ``NoSourceAvailable`` listing every failure when none does.
    """
    failures = []
    for label, read in candidates:
        try:
            df = read()
            df.schema  # resolving the relation is what touches the database or folder
            return label, df
        except Exception as exc:  # any failure to open moves on to the next copy
            failures.append(f"{label}: {type(exc).__name__}: {str(exc).splitlines()[0][:200]}")
    raise NoSourceAvailable("no copy of the table could be read; " + "; ".join(failures))


def jdbc_failover_scan(spark: SparkSession, conns: list[JdbcConnection], table: str, **scan_options
                       ) -> DataFrame:
    """``table`` from the first of ``conns`` (primary first) that accepts a connection."""
    return first_available([(c.url, lambda c=c: jdbc_scan(spark, c, table, **scan_options)) for c in conns])[1]


def folder_failover_scan(spark: SparkSession, folders: list[str], table: str) -> tuple[str, DataFrame]:
    """A source table read with its declared schema from the first folder that holds it."""
    schema = SOURCE_SCHEMAS[table]

    def reader(folder: str) -> Callable[[], DataFrame]:
        return lambda: spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table}.parquet")

    return first_available([(f, reader(f)) for f in folders])
