"""Loading tables under column types declared beforehand, so that no build changes a type unnoticed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources.storage import TableStore
from tillstar.sources.tables import SchemaMismatch


def as_declared(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """``df`` with the declared columns, in their order and types.

    A column too many or too few raises ``SchemaMismatch``.  A value that its declared type can't hold exactly fails the
    query that computes it: none is cut, rounded or turned into null.
    """
    if set(df.columns) != set(declared.names):
        raise SchemaMismatch(f"{table}: columns {df.columns} differ from declared {declared.names}")

    def column(field: T.StructField) -> Column:
        value, given, wanted = df[field.name], df.schema[field.name].dataType, field.dataType
        if given == wanted:
            return value
        typed = value.try_cast(wanted)
        refusal = F.concat(F.lit(f"{table}.{field.name} can't hold as {wanted.simpleString()}: "), value.cast("string"))
        return F.when(typed.try_cast(given).eqNullSafe(value), typed).otherwise(F.raise_error(refusal)).cast(wanted).alias(field.name)

    return df.select(*[column(f) for f in declared.fields])


def load_typed(store: TableStore, tables: dict[str, DataFrame], declared: dict[str, T.StructType], prefix: str = "",
               partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Replace the stored ``tables`` (named with ``prefix``) in one commit and return them read back.

    All are written before any is named, so a value that doesn't fit leaves every earlier table as it was.
    """
    paths = {name: store.write(f"{prefix}{name}", as_declared(df, declared[name], name), (partition_by or {}).get(name))
             for name, df in tables.items()}
    store.publish({f"{prefix}{name}": path for name, path in paths.items()})
    return {name: store.spark.read.schema(declared[name]).parquet(path).select(*declared[name].names)
            for name, path in paths.items()}


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """What each column holds: ``table_name, column_name, position, data_type, row_count, null_count, distinct_values``.

    Every table is read once.  Its values are counted by column before they are exchanged, so a frequent value moves once a task.
    """
    def counted(name: str, df: DataFrame) -> DataFrame:
        values = df.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in df.columns])).alias("at", "value"))
        return (values.groupBy("at", "value").agg(F.count(F.lit(1)).alias("rows")).groupBy("at")
                .agg(F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
                     F.count("value").alias("distinct_values"))
                .select(F.lit(name).alias("table_name"), (F.col("at") + 1).alias("position"), "row_count", "null_count", "distinct_values"))

    found = reduce(DataFrame.unionByName, [counted(name, df) for name, df in tables.items()])
    columns = [(name, f.name, i, f.dataType.simpleString()) for name, df in tables.items() for i, f in enumerate(df.schema.fields, 1)]
    listed = found.sparkSession.createDataFrame(columns, "table_name string, column_name string, position int, data_type string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_values")]
    return listed.join(found, ["table_name", "position"], "left").select("table_name", "column_name", "position", "data_type", *counts)
