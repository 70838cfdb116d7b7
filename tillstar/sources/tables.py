"""Reading the six source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillstar.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless ``actual`` has exactly the declared column names and types (nullability aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")


def read_table(spark: SparkSession, source_dir: str, name: str, *, verify: bool = False) -> DataFrame:
    """Read one source table with its declared schema.

    With ``verify`` the stored schema is compared with the declared one first
    (a footer read, no data scan) and a mismatch raises ``SchemaMismatch``.
    """
    declared = SOURCE_SCHEMAS[name]
    path = table_path(source_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned on ``key`` over every core when its scan yields fewer splits than cores.

    A table stored as a few large row groups is read by as many tasks as it
    has row groups; spreading it once lets every later step use the whole
    cluster.  Hashing on the id keeps the split deterministic on retry.  A
    table already read in at least one split per core is returned unchanged,
    so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


@dataclass(frozen=True)
class Sources:
    """The raw tables of both operational systems."""

    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    inv_products: DataFrame
    depots: DataFrame
    stock: DataFrame


def read_sources(spark: SparkSession, source_dir: str, *, verify: bool = False) -> Sources:
    def r(name: str) -> DataFrame:
        return read_table(spark, source_dir, name, verify=verify)

    return Sources(products=r("src_products"), stores=r("src_stores"), sales=spread(r("src_sales"), "sale_id"),
                   inv_products=r("inv_products"), depots=r("inv_depots"), stock=r("inv_stock"))
