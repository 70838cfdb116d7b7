"""Report ordering, parameters and the depot set-up helper."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstar.jobs import reports
from tillstar.plans import warehouse as wh
from tillstar.sources.tables import read_sources


def test_monthly_totals_come_in_month_order(spark, sf_small):
    months = [r["month"] for r in reports.monthly_totals(spark, sf_small).collect()]
    assert months == sorted(months) and len(months) == 12


def test_best_sellers_largest_first_with_ties_broken(spark, sf_small):
    rows = reports.best_sellers(spark, sf_small).collect()
    keys = [(-r["total_quantity_sold"], r["product_id"], r["store_name"], r["location"]) for r in rows]
    assert rows and keys == sorted(keys)
    assert {r["year"] for r in rows} == {2022}


def test_top_products_hold_at_most_ten_per_town(spark, sf_small):
    top = reports.top_products_by_depot_town(spark, sf_small)
    per_town = top.groupBy("location").count().collect()
    assert per_town and all(r["count"] <= 10 for r in per_town)


def test_low_stock_filters_one_town_below_the_threshold(spark, sf_small):
    town = reports.depot_locations(spark, sf_small).agg(F.max("location")).first()[0]
    rows = reports.low_stock(spark, sf_small, location=town, below=120).collect()
    assert all(r["warehouse_location"] == town and r["total_quantity"] < 120 for r in rows)


def test_depots_from_stores_number_towns_in_order(spark, sf_small):
    depots = wh.depots_from_stores(read_sources(spark, sf_small).stores).orderBy("depot_id").collect()
    towns = [r["location"] for r in depots]
    assert towns == sorted(set(towns)) and [r["depot_id"] for r in depots] == list(range(1, len(towns) + 1))
