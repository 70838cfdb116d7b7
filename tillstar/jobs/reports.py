"""Report jobs: the standard reports with their default parameters, and related outputs.

Reports read the stored fact, so each starts from a short lineage.  Those published together share the
totals by outlet and day that are stored beside the published fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.context import Job
from tillstar.jobs.warehouse import published_or_built, published_summaries
from tillstar.plans import reports as rp
from tillstar.plans import supply
from tillstar.plans import warehouse as wh
from tillstar.plans.summaries import dated_sales, single_sales


def store_month_averages(spark: SparkSession, source_dir: str, month: int = 3) -> DataFrame:
    """Mean quantity and amount per sale for each outlet in one month (default March), years pooled."""
    b = Job(spark, source_dir, "store_month_averages").build
    return rp.store_month_averages(single_sales(b.fact), b.dim_store, month)  # the fact is stored by month


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and amount per calendar month, years pooled, in month order."""
    return rp.monthly_totals(Job(spark, source_dir, "monthly_totals").build.fact)


def best_sellers(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """Units per product and outlet in one year (default 2022), largest first."""
    b = Job(spark, source_dir, "best_sellers").build
    return rp.best_sellers(dated_sales(b.fact, b.dim_date), b.dim_product, b.dim_store, year)


def low_stock(spark: SparkSession, source_dir: str, location: str | None = None, below: int = 200) -> DataFrame:
    """Stock under 200 at one depot town (default: the lowest town name), one row per sale."""
    b = Job(spark, source_dir, "low_stock").build
    return rp.low_stock(single_sales(b.fact), b.dim_stock, b.dim_product, b.dim_depot, location, below)


def chain_quarter_average(spark: SparkSession, source_dir: str, store_name: str | None = None) -> DataFrame:
    """Mean amount per month, October to December, for one chain (default: the lowest chain name)."""
    b = Job(spark, source_dir, "chain_quarter_average").build
    return rp.chain_quarter_average(single_sales(b.fact), b.dim_store, store_name)


def depot_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The depot towns to choose from in the low-stock report."""
    return rp.depot_locations(Job(spark, source_dir, "depot_locations").sources.depots)


def store_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chain names to choose from in the chain quarter report."""
    return rp.store_names(Job(spark, source_dir, "store_names").lazy_build.dim_store)


def monthly_totals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, amount and rows per year and month."""
    b = Job(spark, source_dir, "monthly_totals_by_year").build
    return rp.monthly_totals_by_year(single_sales(b.fact), b.dim_date)


def chain_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, total and mean amount per chain and month of each year."""
    b = Job(spark, source_dir, "chain_month_trend").build
    return rp.chain_month_trend(single_sales(b.fact), b.dim_store, b.dim_date)


def top_products_by_depot_town(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with most units sold in each depot town."""
    b = Job(spark, source_dir, "top_products_by_depot_town").build
    return rp.top_products_by_depot_town(b.fact, b.dim_product, b.dim_depot)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, units and amount per day of week, Sunday = 0."""
    b = Job(spark, source_dir, "sales_by_weekday").build
    return rp.sales_by_weekday(single_sales(b.fact), b.dim_date)


def category_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, amount and distinct products per category and year."""
    b = Job(spark, source_dir, "category_year_totals").build
    return rp.category_year_totals(b.fact, b.dim_product, b.dim_date)


def manufacturer_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, amount and rows per manufacturer, X and X Co. counted as one."""
    b = Job(spark, source_dir, "manufacturer_sales_totals").build
    return rp.manufacturer_sales_totals(b.fact, b.dim_product)


def depot_stock_summary(spark: SparkSession, source_dir: str, below: int = 200) -> DataFrame:
    """Per depot: stock batches, distinct products, units on hand and batches under the threshold."""
    b = Job(spark, source_dir, "depot_stock_summary").lazy_build
    return rp.depot_stock_summary(b.stock, b.sources.depots, below)


def star_join_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact flattened with product, outlet and date attributes."""
    b = Job(spark, source_dir, "star_join_sales").build
    return rp.star_join_sales(b.fact, b.dim_product, b.dim_store, b.dim_date)


def standard_reports(tables: dict[str, DataFrame], summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five standard reports with their default parameters, over the warehouse tables and the fact's summaries."""
    products, stores, depots = (tables[t] for t in ("dim_product", "dim_store", "dim_depot"))
    days, fact = summaries["outlet_days"], tables["fact_sales"]
    return {
        "store_month_averages": rp.store_month_averages(days, stores),
        "monthly_totals": rp.monthly_totals(days),
        "best_sellers": rp.best_sellers(dated_sales(fact, tables["dim_date"]), products, stores),
        "low_stock": rp.low_stock(single_sales(fact), tables["dim_stock"], products, depots),
        "chain_quarter_average": rp.chain_quarter_average(days, stores),
    }


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five standard reports over the published warehouse, and return their row counts.

    Where no warehouse is published yet, one is built and published first.
    """
    job = Job(spark, source_dir, "publish_reports")
    tables = published_or_built(job)
    counts = []
    for name, df in standard_reports(tables, published_summaries(job, tables)).items():
        stored = job.store.replace(f"report_{name}", df)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def chain_share_by_town(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each chain's share of the units and amount sold in every town and year."""
    b = Job(spark, source_dir, "chain_share_by_town").lazy_build
    return rp.chain_share_by_town(b.dedup_sales, b.dim_store)


def materialize_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the monthly totals report as a table and serve it from storage."""
    job = Job(spark, source_dir, "materialize_report")
    return job.store.replace("report_monthly_totals", rp.monthly_totals(job.build.fact)).orderBy("month")


def stock_expiry_by_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock batches, products and units per depot town and month of expiry, to plan clearance."""
    b = Job(spark, source_dir, "stock_expiry_by_depot").build
    return rp.stock_expiry_by_depot(b.stock, b.dim_depot)


def depot_sell_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per depot town and product against units on hand, ranked within each town."""
    b = Job(spark, source_dir, "depot_sell_through").build
    return rp.depot_sell_through(b.sales_depot, b.stock, b.dim_depot)


def discount_band_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and amount per chain and discount band."""
    b = Job(spark, source_dir, "discount_band_totals").build
    return rp.discount_band_totals(b.sales_depot, b.dim_store)


def forecast_town_demand(spark: SparkSession, source_dir: str, first_month: dt.date = dt.date(2022, 10, 1)) -> DataFrame:
    """Units each depot town is expected to sell in ``first_month`` and the two months after it, beside actual sales."""
    s = Job(spark, source_dir, "forecast_town_demand").sources
    return rp.forecast_town_demand(wh.dedup_dated(s.sales, s.products, s.stores), wh.build_dim_store(s.stores), s.depots, first_month)


def plan_depot_transfers(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Moves of stock to depots that hold less of a product than they sold in the last ``days``, from depots that hold more."""
    job = Job(spark, source_dir, "plan_depot_transfers")
    s = job.sources
    sold = supply.depot_sales(wh.dedup_dated(s.sales, s.products, s.stores), s.stores, s.depots)
    return supply.plan_depot_transfers(sold, s.sales.select(F.max("sale_date")).scalar(), job.lazy_build.stock, s.depots, days)


def discount_effect_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean units of discounted and undiscounted sales per category and quarter, and their ratio."""
    job = Job(spark, source_dir, "discount_effect_by_category")
    s = job.sources
    return rp.discount_effect_by_category(wh.dedup_dated(s.sales, s.products, s.stores), job.lazy_build.dim_product)
