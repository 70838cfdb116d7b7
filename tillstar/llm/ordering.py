"""Running totals over whole tables without putting a group into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def slices_for(rows: int) -> int:
    """The square root of the row count: as many slices as rows in a slice, however hot one group is."""
    return max(1, math.isqrt(rows))


def running_total(rows: DataFrame, groups: list[str], order: str, ties: list[str], value: Column, name: str, slices: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row and all rows before it in its group.

    Rows are ordered by the column ``order``, which lies in [0, 1) and spreads them about evenly, then by ``ties``.
    Each group is cut along that order into ``slices``; a slice's rows are added up in one task, and the totals of
    the slices before it come from a small table. Group columns must not be null. ``rows`` is read twice.
    """
    cut = rows.withColumn("_slice", F.floor(F.col(order) * slices).cast("int")).withColumn("_value", value)
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cut.groupBy(*groups, "_slice").agg(F.sum("_value").alias("_total"))
        .select(*groups, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*groups, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.withColumn("_within", F.sum("_value").over(within))
        .join(before, [*groups, "_slice"])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_slice", "_value", "_within", "_before")
    )
