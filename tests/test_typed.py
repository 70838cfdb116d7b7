"""Loads under declared column types: exact values or none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tillstar.sources.storage import TableStore
from tillstar.sources.tables import SchemaMismatch
from tillstar.sources.typed import as_declared, describe_columns, load_typed

DECLARED = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("price", T.DecimalType(6, 2)), T.StructField("day", T.DateType())])


def test_values_are_typed_exactly_and_columns_ordered(spark):
    loose = spark.createDataFrame([("2022-01-05", 12.34, 7), (None, None, None)], "day string, price double, id long")
    typed = as_declared(loose, DECLARED, "t")
    assert [f.dataType for f in typed.schema] == [f.dataType for f in DECLARED]
    assert [tuple(r) for r in typed.collect()] == [(7, Decimal("12.34"), dt.date(2022, 1, 5)), (None, None, None)]


@pytest.mark.parametrize("row", [(1 << 40, 1.0, "2022-01-05"), (1, 12.345, "2022-01-05"), (1, 12345.0, "2022-01-05"), (1, 1.0, "05/01/2022")])
def test_a_value_that_does_not_fit_stops_the_load_and_keeps_earlier_tables(spark, tmp_path, row):
    store = TableStore(spark, str(tmp_path), f"typed_{tmp_path.name}")
    good, bad = (spark.createDataFrame([r], "id long, price double, day string") for r in ((1, 1.5, "2022-01-05"), row))
    load_typed(store, {"a": good, "b": good}, {"a": DECLARED, "b": DECLARED})
    with pytest.raises(Exception, match="can't hold as"):
        load_typed(store, {"a": good.limit(0), "b": bad}, {"a": DECLARED, "b": DECLARED})
    assert store.table("a").count() == store.table("b").count() == 1


def test_other_columns_are_refused(spark):
    with pytest.raises(SchemaMismatch):
        as_declared(spark.createDataFrame([(1, 2)], "id int, cost int"), DECLARED, "t")


def test_columns_are_described_with_exact_counts(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, None)], "n int, t string")
    found = {tuple(r) for r in describe_columns({"some": rows, "none": rows.limit(0)}).collect()}
    assert found == {("some", "n", 1, "int", 3, 0, 2), ("some", "t", 2, "string", 3, 1, 1), ("none", "n", 1, "int", 0, 0, 0), ("none", "t", 2, "string", 0, 0, 0)}
