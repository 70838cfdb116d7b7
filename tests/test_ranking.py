"""Numbering rows within groups that lie in several partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators.ranking import number_rows


def test_numbers_equal_those_of_one_window(spark):
    # Made-up groups: one holds most rows, one is null, and values repeat.
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, "cold").alias("town"),
                                    (F.col("id") % 7).alias("units"), "id")
    order = [F.desc("units"), F.asc("id")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_rows(rows, "town", order, "place")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = rows.withColumn("place", F.row_number().over(Window.partitionBy("town").orderBy(*order)))
    assert sorted(got.select("id", "place").collect()) == sorted(want.select("id", "place").collect())


def test_no_rows_give_no_numbers(spark):
    rows = spark.createDataFrame([], "town string, id long")
    assert number_rows(rows, "town", [F.asc("id")], "place").collect() == []
