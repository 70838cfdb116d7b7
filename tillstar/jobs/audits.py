"""Audit jobs: source integrity, duplicate records, text forms, reconciliation, arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.context import Job
from tillstar.jobs.warehouse import published_or_built
from tillstar.operators.sampling import inject_duplicates, relabel_sample, sample_rows
from tillstar.plans import audits as au
from tillstar.plans import supply
from tillstar.plans import warehouse as wh


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row, per checked key."""
    return au.check_unique_keys(Job(spark, source_dir, "check_unique_keys").sources)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose reference names no row of the referenced table."""
    return au.check_foreign_keys(Job(spark, source_dir, "check_foreign_keys").sources)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows missing a value the warehouse requires."""
    return au.check_not_null_sources(Job(spark, source_dir, "check_not_null").sources)


def check_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values too long or too large for the warehouse's declared widths."""
    return au.check_widths(Job(spark, source_dir, "check_widths").sources)


def count_rows_by_natural_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-key values held by two or more rows, for products, outlets and sales."""
    return au.count_rows_by_natural_key(Job(spark, source_dir, "count_rows_by_natural_key").sources)


def unmatched_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows whose product is not in the warehouse catalogue, with the reason."""
    return au.unmatched_stock(Job(spark, source_dir, "unmatched_stock").lazy_build)


def sales_without_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated sales lost for lack of a depot in their outlet's town, per town."""
    b = Job(spark, source_dir, "sales_without_depot").lazy_build
    lost = wh.sales_without_depot(b.dedup_sales, b.sources.stores, b.sources.depots)
    return au.sales_without_depot_by_town(lost)


def duplicate_product_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue records merged into one product, with the sales each record carried."""
    return au.duplicate_product_groups(Job(spark, source_dir, "duplicate_product_groups").sources)


def duplicate_store_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlet records merged exactly, and near-duplicates that exact comparison keeps apart."""
    return au.duplicate_store_groups(Job(spark, source_dir, "duplicate_store_groups").sources.stores)


def repeat_purchase_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales kept by the dated dedup but merged by the undated one, per year and month."""
    return au.repeat_purchase_audit(Job(spark, source_dir, "repeat_purchase_audit").lazy_build.clean_sales)


def format_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale amount as money text with thousands separators and two decimals."""
    return au.format_amounts(Job(spark, source_dir, "format_amounts").sources.sales)


def parse_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money text (as formatted from each sale) read back as a decimal amount."""
    sales = Job(spark, source_dir, "parse_money").sources.sales
    return au.parse_amounts(au.format_amounts(sales))


def discount_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct discount spelling, what it parses to, and how many sales use it."""
    return au.discount_text_profile(Job(spark, source_dir, "discount_text_profile").sources.sales)


def normalize_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names made to end in Co."""
    return au.normalize_manufacturer(Job(spark, source_dir, "normalize_manufacturer").sources.products)


def stock_date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How stock dates are written, per column and form."""
    return au.stock_date_format_profile(Job(spark, source_dir, "stock_date_format_profile").sources.stock)


def catalog_reconciliation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the inventory catalogue lines up with the warehouse catalogue."""
    return au.catalog_reconciliation_summary(Job(spark, source_dir, "catalog_reconciliation_summary").lazy_build)


def sales_of_relabelled_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose product carries a different id in the inventory system."""
    b = Job(spark, source_dir, "sales_of_relabelled_products").lazy_build
    rekeyed = wh.rekey_sales_products(b.sources.sales, b.sources.products)
    return au.sales_of_relabelled_products(rekeyed, b.crosswalk)


def town_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per outlet town: outlets, serving depot and deduplicated sales."""
    b = Job(spark, source_dir, "town_coverage").lazy_build
    return au.town_coverage(b.dedup_sales, b.dim_store, b.sources.stores, b.sources.depots)


def late_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales recorded after later-dated sales had arrived, with their lag in days."""
    return au.late_sales(Job(spark, source_dir, "late_sales").sources.sales)


def approx_distinct_products_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products per canonical outlet and year."""
    s = Job(spark, source_dir, "approx_distinct_products_per_store").sources
    rekeyed = wh.rekey_sales_stores(wh.rekey_sales_products(s.sales, s.products), s.stores)
    return au.approx_distinct_products_per_store(rekeyed)


def approx_amount_quantiles_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile sale amount per chain."""
    b = Job(spark, source_dir, "approx_amount_quantiles_by_chain").build
    return au.approx_amount_quantiles_by_chain(b.fact, b.dim_store)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products each holding at least one percent of all sales."""
    s = Job(spark, source_dir, "approx_top_products").sources
    return au.approx_top_products(wh.rekey_sales_products(s.sales, s.products))


# Sampling -----------------------------------------------------------------------------------

def sample_sales(spark: SparkSession, source_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """A repeatable random sample of ``n`` sales, chosen by ``seed``."""
    return sample_rows(Job(spark, source_dir, "sample_sales").sources.sales, n, seed, "sale_id")


def inject_duplicate_sales(spark: SparkSession, source_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """All sales plus copies of ``n`` sampled sales under new ids above the highest."""
    return inject_duplicates(Job(spark, source_dir, "inject_duplicate_sales").sources.sales, n, seed, "sale_id")


def rekey_catalog_sample(spark: SparkSession, source_dir: str, n: int = 30, seed: int = 42) -> DataFrame:
    """The warehouse catalogue with ``n`` sampled products moved to new ids; ``original_id`` keeps the old."""
    dim = Job(spark, source_dir, "rekey_catalog_sample").lazy_build.dim_product
    return relabel_sample(dim, n, seed, "product_id", "original_id")


def price_drift_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue records whose price or manufacturer text differs between the two systems for the same name."""
    s = Job(spark, source_dir, "price_drift_audit").sources
    return au.price_drift_audit(s.products, s.inv_products)


def match_leftover_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse product, by id or by text and price, of each inventory product that exact matching leaves unpaired."""
    b = Job(spark, source_dir, "match_leftover_products").lazy_build
    return au.match_leftover_products(b.sources.inv_products, b.dim_product, b.crosswalk)


def trace_sales_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every till sale in the published warehouse, so that its totals can be reconciled with the tills."""
    job = Job(spark, source_dir, "trace_sales_to_warehouse")
    fact, held = published_or_built(job)["fact_sales"], job.store.latest("quarantine").get("quarantine_fact_sales")
    return au.trace_sales(job.lazy_build.clean_sales, job.build.sales_depot, fact, job.store.read_path(held[0]) if held else None)


def find_miskeyed_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose amount per unit is ten times or a tenth of what is usual for their product, as misplaced decimal points make it."""
    s = Job(spark, source_dir, "find_miskeyed_amounts").sources
    return au.find_miskeyed_amounts(wh.rekey_sales_products(s.sales, s.products))


def build_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One common id for all catalogue records of a product in both systems."""
    s = Job(spark, source_dir, "build_product_master").sources
    return au.build_product_master(s.products, s.inv_products)


def trace_batches_to_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outlets that may have sold from each stock batch, so that a recall reaches them all."""
    job = Job(spark, source_dir, "trace_batches_to_outlets")
    s = job.sources
    sold = supply.depot_sales(wh.dedup_dated(s.sales, s.products, s.stores), s.stores, s.depots)
    return supply.trace_batches_to_outlets(sold, job.lazy_build.stock)
