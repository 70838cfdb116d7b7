"""Leftover products, demand forecasts, sale tracing, merges and backups on small rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.jobs import storage
from tillstar.plans import audits, reports
from tillstar.schemas import SRC_PRODUCTS, SRC_SALES, SRC_STORES
from tillstar.sources.storage import TableStore

CATALOGUE = "product_id long, product_name string, price decimal(10,2), manufacturer string, category string"


def _products(spark, rows):
    return spark.createDataFrame([(i, name, Decimal(price), maker, None) for i, name, price, maker in rows], CATALOGUE)


def test_leftovers_match_by_id_then_by_the_closest_price(spark):
    inventory = _products(spark, [(1, "Milk", "1.00", "A"), (2, "BREAD  white ", "5.00", None), (3, "Bread white", "9.00", "B"),
                                  (4, "Cheese", "2.00", "A"), (5, "Paired", "1.00", "A")])
    warehouse = _products(spark, [(1, "Other", "4.00", "A"), (10, "bread white", "4.00", None), (11, "Bread White", "6.00", None),
                                  (12, "Bread white", "7.00", None), (13, "Cheese", "2.00", "C"), (14, "Paired", "1.00", "A")])
    pairs = spark.createDataFrame([(5, 14)], "inv_product_id long, product_id long")
    found = {r[0]: tuple(r)[1:] for r in audits.match_leftover_products(inventory, warehouse, pairs).collect()}
    assert found == {1: (1, "id", Decimal("-3.00")), 2: (10, "text", Decimal("1.00")), 3: (None, None, None), 4: (None, None, None)}


def test_later_sales_never_change_a_forecast(spark):
    stores = spark.createDataFrame([(1, "Chain", "Town"), (2, "Chain", "Village"), (3, "Chain", "No depot")], SRC_STORES)
    depots = spark.createDataFrame([(1, "Town"), (2, "Town"), (3, "Village")], "depot_id long, location string")
    early = [(1, dt.date(2020, 10, 5), 8), (1, dt.date(2021, 10, 5), 10), (2, dt.date(2021, 11, 5), 4), (3, dt.date(2021, 10, 1), 99)]
    late = [(1, dt.date(2022, 10, 1), 7), (1, dt.date(2023, 1, 1), 50)]
    schema, first = "store_id long, sale_date date, quantity int", dt.date(2022, 10, 1)
    before = reports.forecast_town_demand(spark.createDataFrame(early, schema), stores, depots, first).collect()
    after = reports.forecast_town_demand(spark.createDataFrame(early + late, schema), stores, depots, first).collect()
    assert {(r.location, r.month): r.forecast_quantity for r in before} == {(r.location, r.month): r.forecast_quantity for r in after}
    october = next(r for r in after if (r.location, r.month) == ("Town", 10))
    # Last year 10, two years ago 8, and 10 of all 14 units of the last twelve months on October's 10.
    assert october.actual_quantity == 7 and abs(october.forecast_quantity - (10 + 8 + 100 / 14) / 3) < 1e-9
    assert len(after) == 6 and all(r.forecast_quantity >= 0 for r in after)


def test_each_sale_is_traced_to_one_outcome(spark):
    schema = "sale_id long, product_id long, store_id long, quantity int, amount decimal(18,2), sale_date date, discount_pct int"
    day, price = dt.date(2022, 1, 1), Decimal("2.00")
    clean = spark.createDataFrame([(1, 1, 1, 1, price, day, None), (2, 1, 1, 1, price, day, None), (3, 2, None, 1, price, day, 5),
                                   (4, 3, 1, 1, price, day, 5), (5, 4, 1, 1, price, day, 5)], schema)
    placed, fact, held = (spark.createDataFrame([(i,) for i in ids], "sale_id long") for ids in ([1, 4, 5], [1, 1], [4]))
    assert sorted(tuple(r) for r in audits.trace_sales(clean, placed, fact, held).collect()) == [
        (1, 1, "published", 2), (2, 1, "repeat", 0), (3, 3, "no_depot", 0), (4, 4, "quarantined", 0), (5, 5, "unpublished", 0)]


def test_a_merge_rewrites_only_parts_with_replaced_sales(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), "merge_test")
    products, stores = spark.createDataFrame([], SRC_PRODUCTS), spark.createDataFrame([], SRC_STORES)
    day = dt.date(2022, 1, 1)

    def sales(ids):
        return spark.createDataFrame([(i, group, 1, 1, 1.0, day, None) for i, group in ids], SRC_SALES)

    storage.load_deduplicated_sales(store, "sales", sales([(i, i) for i in range(100, 200)]), products, stores)
    before = set(store.parts("sales"))
    added = storage.merge_sales_batch(store, "sales", sales([(300, 300), (301, 150)]), products, stores)
    assert before < set(store.parts("sales")) and added.count() == 101
    grown = set(store.parts("sales"))
    replaced = storage.merge_sales_batch(store, "sales", sales([(50, 150)]), products, stores)
    assert len(grown - set(store.parts("sales"))) == 1
    assert replaced.count() == 101 and replaced.where(F.col("product_id") == 150).first()["sale_id"] == 50
    current = store.parts("sales")
    storage.merge_sales_batch(store, "sales", sales([(50, 150), (300, 300)]), products, stores)
    assert store.parts("sales") == current


def test_backups_are_complete_and_kept(spark, sf_small):
    for _ in range(2):
        assert all(r.row_count > 0 and r.differing_rows == 0 for r in storage.backup_warehouse(spark, sf_small).collect())
