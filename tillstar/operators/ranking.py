"""Numbering the rows of large groups without bringing a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import computed_once, small_join


def number_rows(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place in its ``group``, from 1, in the given ``order``.

    Rows are range-partitioned by group and order, so a large group lies in several neighbouring parts.  Each
    part is numbered on its own; the rows of the parts before it are then added, from a table of one row per
    group and part.
    """
    parts = computed_once(rows.repartitionByRange(F.col(group), *order).withColumn("__part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"))
              .select(group, "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    within = parts.withColumn("__within", F.row_number().over(Window.partitionBy(group, "__part").orderBy(*order)))
    return (small_join(within, before, [group, "__part"], null_safe=True)
            .withColumn(name, F.col("__before") + F.col("__within")).drop("__part", "__within", "__before"))
