"""The warehouse build: from the two raw source systems to six star-schema tables.

Every step is a pure ``DataFrame -> DataFrame`` function, so Catalyst sees each
plan whole.  ``Build`` strings them together as one lazy plan; the staged
build (``tillstar.plans.staged``) runs the same steps as stored stages, so
later steps start from a short lineage that survives executor loss.

Plan shape for the fact (``explain`` it with ``Build(...).fact``):

* outlets, depots and calendar days are small, fixed-size tables: broadcast
  after a bounded row count, so the sales are never shuffled to meet them;
* catalogue remapping and stock grow with the data: joined with
  ``lookup_join`` (broadcast when proven small, else hot-key split + shuffle);
* the undated dedup is the one full shuffle of the sales, a hash aggregation
  keyed on all five sale columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillstar.functions import day_of_week, parse_percent, parse_stock_date, to_money
from tillstar.operators.dedup import UNDATED_KEY, dedup_sales, dedup_sales_dated, keep_lowest
from tillstar.operators.identity import PRODUCT_KEY, STORE_KEY, canonical_ids, id_map, repoint, survivors
from tillstar.operators.joins import keyed_join, lookup_join, small_join
from tillstar.sources.tables import Sources

SALE_COLUMNS = ["sale_id", "product_id", "store_id", "quantity", "amount", "sale_date", "discount"]
DEPOT_SALE_COLUMNS = ["sale_id", "product_id", "store_id", "date_id", "month", "depot_id",
                      "quantity", "amount", "discount_pct"]
FACT_COLUMNS = ["sale_id", "product_id", "store_id", "date_id", "month", "depot_id", "stock_id",
                "quantity", "amount", "discount_pct"]


# Catalogue and outlets ---------------------------------------------------------------

def product_ids(products: DataFrame, pick: str = "min") -> DataFrame:
    """``product_id, canonical_id, group_size`` for every catalogue record."""
    return canonical_ids(products, "product_id", PRODUCT_KEY, pick).select(
        "product_id", "canonical_id", "group_size")


def store_ids(stores: DataFrame) -> DataFrame:
    """``store_id, canonical_id, group_size`` for every outlet record."""
    return canonical_ids(stores, "store_id", STORE_KEY).select("store_id", "canonical_id", "group_size")


def build_dim_product(products: DataFrame) -> DataFrame:
    """One row per distinct product (name, price, manufacturer, category): its lowest-id record."""
    return survivors(products, "product_id", PRODUCT_KEY)


def build_dim_store(stores: DataFrame) -> DataFrame:
    """One row per chain and town: its lowest-id outlet record."""
    return survivors(stores, "store_id", STORE_KEY)


def build_dim_depot(depots: DataFrame) -> DataFrame:
    """The inventory system's depots, unchanged (uniqueness is checked when stored)."""
    return depots.select("depot_id", "location")


def depots_from_stores(stores: DataFrame) -> DataFrame:
    """One depot per distinct outlet town, numbered 1, 2, ... in town order.

    For setting up an inventory system that has no depot list yet.  Only the
    distinct towns (a few hundred, bounded by geography) reach the single
    ordered window that numbers them.
    """
    towns = stores.where(F.col("location").isNotNull()).select("location").distinct()
    numbered = towns.withColumn("depot_id", F.row_number().over(Window.orderBy("location")).cast("long"))
    return numbered.select("depot_id", "location")


# Sales ---------------------------------------------------------------------------------

def rekey_sales_products(sales: DataFrame, products: DataFrame, pick: str = "min") -> DataFrame:
    """Sales pointing at the surviving record of their product; unknown or null ids unchanged."""
    return repoint(sales, "product_id", id_map(products, "product_id", PRODUCT_KEY, pick), "product_id")


def rekey_sales_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales pointing at the surviving record of their outlet; unknown or null ids unchanged."""
    return repoint(sales, "store_id", id_map(stores, "store_id", STORE_KEY), "store_id")


def clean_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Rekeyed sales with ``amount`` in cents (half-up) and ``discount_pct`` parsed from text."""
    return clean_columns(rekey_sales_stores(rekey_sales_products(sales, products), stores))


def clean_columns(rekeyed: DataFrame) -> DataFrame:
    return rekeyed.select("sale_id", "product_id", "store_id", "quantity",
                          to_money("amount").alias("amount"), "sale_date",
                          parse_percent("discount").alias("discount_pct"))


def rekeyed_raw_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales with both references rekeyed but amount and discount still raw."""
    return rekey_sales_stores(rekey_sales_products(sales, products), stores)


def dedup_dated(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Rekeyed raw sales deduplicated with the date in the key."""
    return dedup_sales_dated(rekeyed_raw_sales(sales, products, stores))


def build_dim_date(sales: DataFrame) -> DataFrame:
    """One row per day with any sale, numbered 1, 2, ... in date order, with calendar parts.

    The distinct days are found with a partial aggregation; only they (bounded
    by the calendar: at most 366 per year of history) reach the single ordered
    window that numbers them.
    """
    days = sales.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    numbered = days.withColumn("date_id", F.row_number().over(Window.orderBy("sale_date")).cast("int"))
    return numbered.select("date_id", "sale_date",
                           F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                           F.dayofmonth("sale_date").alias("day"),
                           day_of_week("sale_date").alias("day_of_week"))


def store_depots(stores: DataFrame, depots: DataFrame) -> DataFrame:
    """``store_id, location, depot_id``: each outlet record with the depot of its town (exact text)."""
    return stores.select("store_id", "location").join(depots.select("location", "depot_id"), "location")


def attach_sales_depot(deduped: DataFrame, dim_date: DataFrame, stores: DataFrame,
                       depots: DataFrame) -> DataFrame:
    """Deduplicated sales with ``date_id``, ``month`` and the depot of their outlet's town.

    Sales with a null or unknown outlet, or whose town has no depot, are dropped.
    """
    dated = small_join(deduped, dim_date.select("sale_date", "date_id", "month"), ["sale_date"], "inner")
    placed = small_join(dated, store_depots(stores, depots).select("store_id", "depot_id"),
                        ["store_id"], "inner")
    return placed.select(*DEPOT_SALE_COLUMNS)


def sales_without_depot(deduped: DataFrame, stores: DataFrame, depots: DataFrame) -> DataFrame:
    """Deduplicated sales that find no depot, with their outlet's town (null if the outlet is unknown)."""
    served = store_depots(stores, depots).select("store_id").distinct()
    lost = lookup_join(deduped, served, ["store_id"], "left_anti")
    towns = stores.select("store_id", "location")
    return small_join(lost, towns, ["store_id"], "left")


# Inventory -----------------------------------------------------------------------------

def product_crosswalk(inv_products: DataFrame, dim_product: DataFrame, null_safe: bool = False) -> DataFrame:
    """``inv_product_id, product_id`` pairs with equal name, price, manufacturer and category.

    Plain equality: a null attribute matches nothing unless ``null_safe``.
    """
    inv = inv_products.select(F.col("product_id").alias("inv_product_id"), *PRODUCT_KEY)
    wh = dim_product.select("product_id", *PRODUCT_KEY)
    joined = keyed_join(inv, wh, PRODUCT_KEY, "inner", null_safe=null_safe)
    return joined.select("inv_product_id", "product_id")


def rekey_stock_products(stock: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Stock rows with inventory product ids translated to warehouse ids where paired."""
    return repoint(stock, "product_id", crosswalk, "inv_product_id", "product_id")


def remap_inventory_ids(inv_products: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The inventory catalogue under warehouse ids where paired; ``original_id`` keeps the old id."""
    with_orig = inv_products.withColumn("original_id", F.col("product_id"))
    remapped = repoint(with_orig, "product_id", crosswalk, "inv_product_id", "product_id")
    return remapped.select("product_id", "original_id", *PRODUCT_KEY)


def build_dim_stock(stock: DataFrame) -> DataFrame:
    """The stock dimension: dates parsed from any of the three exact text forms, else null."""
    return stock.select("stock_id", parse_stock_date("produced_on").alias("produced_on"),
                        parse_stock_date("expires_on").alias("expires_on"), "available_qty")


def attach_stock(sales_depot: DataFrame, stock: DataFrame) -> DataFrame:
    """Each sale once per stock row of its product in its depot; null ``stock_id`` if none."""
    batches = stock.select("product_id", "depot_id", "stock_id")
    joined = lookup_join(sales_depot, batches, ["product_id", "depot_id"], "left")
    return joined.select(*FACT_COLUMNS)


def place_sales(clean: DataFrame, dim_date: DataFrame, stores: DataFrame, depots: DataFrame, stock: DataFrame,
                deduped: Observation) -> DataFrame:
    """Cleaned sales deduplicated, as ``attach_sales_depot`` has them, each with the ``batches`` that ``attach_stock`` finds.

    An outlet decides the depot, so sales can be deduplicated where their depot's stock of the product is: one shuffle
    serves both, however large the stock.  ``deduped`` observes the ``rows`` that deduplication leaves.
    """
    homes = store_depots(stores, depots).select("store_id", "depot_id").where("store_id is not null")
    first = homes.groupBy("store_id").agg(F.min("depot_id").alias("first"))
    # A sale of an outlet with several depots goes to each of them, but counts once.
    served = homes.distinct().join(first, "store_id").select(
        "store_id", "depot_id", (~F.col("depot_id").eqNullSafe(F.col("first"))).alias("again"))
    held = ["product_id", "depot_id"]
    kept = keep_lowest(small_join(clean, served, ["store_id"], "left"), [*UNDATED_KEY, "depot_id", "again"], together=held)
    kept = kept.observe(deduped, F.count_if(~F.coalesce("again", F.lit(False))).alias("rows"))
    dated = small_join(kept, dim_date.select("sale_date", "date_id", "month"), ["sale_date"], "inner")
    placed = small_join(dated, homes, ["store_id", "depot_id"], "inner", null_safe=True)
    batches = stock.groupBy(*held).agg(F.collect_list(F.struct("stock_id")).alias("batches"))
    return placed.join(batches.hint("shuffle_hash"), held, "left").select(*DEPOT_SALE_COLUMNS, "batches")


def stocked_sales(placed: DataFrame) -> DataFrame:
    """The fact's rows from ``place_sales``: each sale once per batch; null ``stock_id`` if none."""
    return placed.select(*DEPOT_SALE_COLUMNS, F.inline_outer("batches")).select(*FACT_COLUMNS)


# The whole build -------------------------------------------------------------------------

@dataclass
class Build:
    """All warehouse frames for one set of sources as one lazy plan, each built at most once.

    Jobs that need stored tables use the staged build (``tillstar.plans.staged``);
    this form serves jobs that look at one intermediate step.
    """

    sources: Sources
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: build_dim_product(self.sources.products))

    @property
    def dim_store(self) -> DataFrame:
        return self._get("dim_store", lambda: build_dim_store(self.sources.stores))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.sources.sales))

    @property
    def dim_depot(self) -> DataFrame:
        return self._get("dim_depot", lambda: build_dim_depot(self.sources.depots))

    @property
    def clean_sales(self) -> DataFrame:
        s = self.sources
        return self._get("clean_sales", lambda: clean_sales(s.sales, s.products, s.stores))

    @property
    def dedup_sales(self) -> DataFrame:
        return self._get("dedup_sales", lambda: dedup_sales(self.clean_sales))

    @property
    def sales_depot(self) -> DataFrame:
        s = self.sources
        return self._get("sales_depot", lambda: attach_sales_depot(self.dedup_sales, self.dim_date, s.stores,
                                                                   s.depots))

    @property
    def crosswalk(self) -> DataFrame:
        return self._get("crosswalk", lambda: product_crosswalk(self.sources.inv_products, self.dim_product))

    @property
    def stock(self) -> DataFrame:
        """Stock rows with warehouse product ids (dates still text)."""
        return self._get("stock", lambda: rekey_stock_products(self.sources.stock, self.crosswalk))

    @property
    def dim_stock(self) -> DataFrame:
        return self._get("dim_stock", lambda: build_dim_stock(self.stock))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: attach_stock(self.sales_depot, self.stock))

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_product": self.dim_product, "dim_store": self.dim_store, "dim_date": self.dim_date,
                "dim_depot": self.dim_depot, "dim_stock": self.dim_stock, "fact_sales": self.fact}
