"""Reports over the warehouse tables.

Reports by day and outlet take the fact's rows or its stored summary (``plans/summaries.py``).  All others
first aggregate the fact on
its own keys (ids and dates), with map-side partial aggregation, and only then
join the dimensions for names and calendar parts, so a hot product or outlet
never reaches a join as millions of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import ensure_suffix, mean_half_up, parse_percent, parse_stock_date
from tillstar.operators.joins import lookup_join, small_join
from tillstar.operators.ranking import number_rows
from tillstar.plans.summaries import MONEY_SUM

REPEATS = 4_096  # copies of a row made at once


def _lowest(df: DataFrame, column: str) -> Column:
    """The lowest value of ``column`` (binary text order) as a scalar subquery."""
    return df.select(F.min(column)).scalar()


def _param(value, df: DataFrame, column: str) -> Column:
    return F.lit(value) if value is not None else _lowest(df, column)


def store_month_averages(days: DataFrame, dim_store: DataFrame, month: int = 3) -> DataFrame:
    """Mean quantity and amount per sale for each outlet in one calendar month, years pooled.

    ``store_id, store_name, avg_quantity_sold, avg_price``; means are exact and
    rounded half-up to cents.
    """
    per_store = (days.where(F.col("month") == month).groupBy("store_id")
                 .agg(F.sum("quantity").alias("q"), F.sum("amount").alias("a"), F.sum("sales").alias("n")))
    named = small_join(per_store, dim_store.select("store_id", "store_name"), ["store_id"], "inner")
    return named.select("store_id", "store_name",
                        mean_half_up(F.col("q"), F.col("n")).alias("avg_quantity_sold"),
                        mean_half_up(F.col("a"), F.col("n")).alias("avg_price"))


def monthly_totals(days: DataFrame) -> DataFrame:
    """Units (``total_amount_sold``) and amount per calendar month, years pooled, in month order."""
    return (days.where(F.col("date_id").isNotNull()).groupBy("month")
            .agg(F.sum("quantity").cast("long").alias("total_amount_sold"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
            .orderBy(F.asc_nulls_last("month")))


def monthly_totals_by_year(days: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units, amount and row count per year and month."""
    per_day = (days.groupBy("date_id").agg(F.sum("quantity").alias("q"), F.sum("amount").alias("a"),
                                           F.sum("sales").alias("n")))
    dated = small_join(per_day, dim_date.select("date_id", "year", "month"), ["date_id"], "inner")
    return (dated.groupBy("year", "month")
            .agg(F.sum("q").cast("long").alias("total_quantity"),
                 F.sum("a").cast(MONEY_SUM).alias("total_amount"),
                 F.sum("n").cast("long").alias("sales")))


def best_sellers(years: DataFrame, dim_product: DataFrame, dim_store: DataFrame, year: int = 2022) -> DataFrame:
    """Units per product and outlet (chain and town) in one year, largest first; no limit."""
    per_pair = years.where(F.col("year") == year).select("product_id", "store_id", "year", F.col("quantity").alias("q"))
    named = lookup_join(per_pair, dim_product.select("product_id", "product_name"), ["product_id"], "inner")
    placed = small_join(named, dim_store.select("store_id", "store_name", "location"), ["store_id"], "inner")
    return (placed.groupBy("product_id", "product_name", "store_name", "location", "year")
            .agg(F.sum("q").cast("long").alias("total_quantity_sold"))
            .select("product_id", "product_name", "total_quantity_sold", "store_name", "location",
                    F.col("year").cast("int").alias("year"))
            .orderBy(F.desc_nulls_first("total_quantity_sold"), F.asc_nulls_last("product_id"),
                     F.asc_nulls_last("store_name"), F.asc_nulls_last("location")))


def low_stock(draws: DataFrame, dim_stock: DataFrame, dim_product: DataFrame, dim_depot: DataFrame,
              location: str | None = None, below: int = 200) -> DataFrame:
    """Stock under ``below`` at one depot town, one row per sale that drew on it.

    ``total_quantity`` is that stock row's ``available_qty`` (not a sum).  The
    default town is the lowest depot location.
    """
    depot = dim_depot.where(F.col("location") == _param(location, dim_depot, "location"))
    sold = small_join(draws.where(F.col("stock_id").isNotNull()).select("stock_id", "product_id", "depot_id", "sales"),
                      depot.select("depot_id", F.col("location").alias("warehouse_location")),
                      ["depot_id"], "inner")
    low = dim_stock.where(F.col("available_qty") < below).select(
        "stock_id", F.col("available_qty").alias("total_quantity"))
    with_qty = lookup_join(sold, low, ["stock_id"], "inner")
    named = lookup_join(with_qty, dim_product.select("product_id", "product_name"), ["product_id"], "inner")
    columns = ["stock_id", "product_name", "total_quantity", "warehouse_location"]
    # A row a sale, in steps: one array for all sales of a batch could outgrow a task.
    steps = named.select(*columns, "sales", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sales") - 1, F.lit(REPEATS).cast("long"))).alias("_at"))
    return steps.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("sales") - F.col("_at"), F.lit(REPEATS))))).select(*columns)


def chain_quarter_average(days: DataFrame, dim_store: DataFrame, store_name: str | None = None,
                          months: tuple[int, int] = (10, 12)) -> DataFrame:
    """Unrounded mean amount per month in ``months`` (inclusive) for one chain, outlets and years pooled."""
    lo, hi = months
    chain = _param(store_name, dim_store, "store_name")
    outlets = dim_store.where(F.col("store_name") == chain).select("store_id")
    per_store = (days.where(F.col("month").between(lo, hi)).groupBy("store_id", "month")
                 .agg(F.sum("amount").alias("a"), F.sum("sales").alias("n")))
    picked = small_join(per_store, outlets, ["store_id"], "inner")
    return (picked.groupBy("month").agg(F.sum("a").alias("a"), F.sum("n").alias("n"))
            .select(chain.alias("store"), "month",
                    (F.col("a").cast("double") / F.col("n")).alias("avg_sales")))


def depot_locations(depots: DataFrame) -> DataFrame:
    """The distinct depot towns (choices for the low-stock report)."""
    return depots.select("location").distinct()


def store_names(dim_store: DataFrame) -> DataFrame:
    """The distinct chain names (choices for the chain quarter report)."""
    return dim_store.select("store_name").distinct()


def chain_month_trend(days: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Row count, total and mean amount (half-up to cents) per chain, year and month."""
    per_store_day = days.select("store_id", "date_id", F.col("sales").alias("n"), F.col("amount").alias("a"))
    chained = small_join(per_store_day, dim_store.select("store_id", "store_name"), ["store_id"], "inner")
    dated = small_join(chained, dim_date.select("date_id", "year", "month"), ["date_id"], "inner")
    totals = (dated.groupBy("store_name", "year", "month")
              .agg(F.sum("n").cast("long").alias("sales"), F.sum("a").cast(MONEY_SUM).alias("total_amount")))
    return totals.select("store_name", "year", "month", "sales", "total_amount",
                         mean_half_up(F.col("total_amount"), F.col("sales")).alias("avg_amount"))


def top_products_by_depot_town(fact: DataFrame, dim_product: DataFrame, dim_depot: DataFrame,
                               top: int = 10) -> DataFrame:
    """The ``top`` products by units sold in each depot town; ties by lower product id."""
    # Towns are looked up first, as totals per depot would be almost as many as those per town, and be shuffled too.
    towns = small_join(fact.select("depot_id", "product_id", "quantity"), dim_depot.select("depot_id", "location"), ["depot_id"], "inner")
    per_town = towns.groupBy("location", "product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))
    known = lookup_join(per_town, dim_product.select("product_id", "product_name"), ["product_id"], "inner")
    # rank <= top lets Spark keep only the top rows per town before the shuffle.
    w = Window.partitionBy("location").orderBy(F.desc("total_quantity"), F.asc("product_id"))
    ranked = known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("location", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                         "total_quantity")


def sales_by_weekday(days: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Row count, units and amount per day of week (0 = Sunday)."""
    per_day = (days.groupBy("date_id").agg(F.sum("sales").alias("n"), F.sum("quantity").alias("q"),
                                           F.sum("amount").alias("a")))
    dated = small_join(per_day, dim_date.select("date_id", "day_of_week"), ["date_id"], "inner")
    return (dated.groupBy("day_of_week")
            .agg(F.sum("n").cast("long").alias("sales"), F.sum("q").cast("long").alias("quantity"),
                 F.sum("a").cast(MONEY_SUM).alias("amount")))


def category_year_totals(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units, amount and distinct products per product category (null its own group) and year."""
    per_day = (fact.groupBy("product_id", "date_id")
               .agg(F.sum("quantity").alias("q"), F.sum("amount").alias("a")))
    dated = small_join(per_day, dim_date.select("date_id", "year"), ["date_id"], "inner")
    per_year = dated.groupBy("product_id", "year").agg(F.sum("q").alias("q"), F.sum("a").alias("a"))
    known = lookup_join(per_year, dim_product.select("product_id", "category"), ["product_id"], "inner")
    return (known.groupBy("category", "year")
            .agg(F.sum("q").cast("long").alias("quantity"), F.sum("a").cast(MONEY_SUM).alias("amount"),
                 F.count(F.lit(1)).cast("long").alias("products")))


def manufacturer_sales_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, amount and rows per manufacturer, with ``X`` and ``X Co.`` counted as one company."""
    per_product = (fact.groupBy("product_id")
                   .agg(F.sum("quantity").alias("q"), F.sum("amount").alias("a"), F.count(F.lit(1)).alias("n")))
    known = lookup_join(per_product, dim_product.select("product_id", "manufacturer"), ["product_id"], "inner")
    return (known.groupBy(ensure_suffix("manufacturer").alias("manufacturer"))
            .agg(F.sum("q").cast("long").alias("quantity"), F.sum("a").cast(MONEY_SUM).alias("amount"),
                 F.sum("n").cast("long").alias("sales")))


def depot_stock_summary(stock: DataFrame, depots: DataFrame, below: int = 200) -> DataFrame:
    """Per depot with stock: batches, distinct products, units on hand and batches under ``below``."""
    per_product = (stock.groupBy("depot_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("b"), F.sum("available_qty").alias("u"),
                        F.count(F.when(F.col("available_qty") < below, 1)).alias("l")))
    placed = small_join(per_product, depots.select("depot_id", "location"), ["depot_id"], "inner")
    return (placed.groupBy("depot_id", "location")
            .agg(F.sum("b").cast("long").alias("batches"),
                 F.count("product_id").cast("long").alias("products"),
                 F.sum("u").cast("long").alias("units"),
                 F.sum("l").cast("long").alias("low")))


def star_join_sales(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                    dim_date: DataFrame) -> DataFrame:
    """The fact flattened with product, outlet and date attributes (rows finding all three)."""
    p = lookup_join(fact, dim_product.select("product_id", "product_name", "category"), ["product_id"], "inner")
    s = small_join(p, dim_store.select("store_id", "store_name", "location"), ["store_id"], "inner")
    d = small_join(s, dim_date.select("date_id", "sale_date", "year", F.col("month").alias("date_month")),
                   ["date_id"], "inner")
    return d.select("sale_id", "stock_id", "product_id", "product_name", "category", "store_id", "store_name",
                    "location", "sale_date", "year", F.col("date_month").alias("month"), "quantity", "amount",
                    "discount_pct")


# Stock and discount views --------------------------------------------------------------------

def stock_expiry_by_depot(stock: DataFrame, dim_depot: DataFrame) -> DataFrame:
    """Stock batches per depot town and month of expiry: ``location, expiry_month, batches, products, units``.

    ``stock`` holds stock rows with warehouse product ids and raw date texts;
    ``expiry_month`` is the first day of the expiry month (null when the text
    is not a date).  Units sum the non-null ``available_qty``.
    """
    dated = stock.select("depot_id", "product_id", "available_qty",
                         F.trunc(parse_stock_date("expires_on"), "month").alias("expiry_month"))
    per_depot = (dated.groupBy("depot_id", "expiry_month")
                 .agg(F.count(F.lit(1)).alias("batches"), F.count_distinct("product_id").alias("products"),
                      F.sum("available_qty").cast("long").alias("units")))
    placed = small_join(per_depot, dim_depot.select("depot_id", "location"), ["depot_id"], "inner")
    return placed.select("location", "expiry_month", "batches", "products", "units")


def depot_sell_through(sales_depot: DataFrame, stock: DataFrame, dim_depot: DataFrame) -> DataFrame:
    """Units sold per depot town and product against units on hand, ranked within each town.

    ``location, product_id, units_sold, units_on_hand, sell_rank``: sales are
    the deduplicated sales placed in the depot (each counted once, whatever
    its stock rows); units on hand sum that product's stock rows in the depot
    (null when it holds none).  Rank 1 sold most; ties go to the lower product id.
    """
    sold = (sales_depot.where(F.col("product_id").isNotNull())
            .groupBy("depot_id", "product_id").agg(F.sum("quantity").cast("long").alias("units_sold")))
    on_hand = (stock.where(F.col("product_id").isNotNull() & F.col("depot_id").isNotNull())
               .groupBy("depot_id", "product_id").agg(F.sum("available_qty").cast("long").alias("units_on_hand")))
    both = lookup_join(sold, on_hand, ["depot_id", "product_id"], "left")
    placed = small_join(both, dim_depot.select("depot_id", "location"), ["depot_id"], "inner")
    ranked = number_rows(placed, "location", [F.desc_nulls_first("units_sold"), F.asc("product_id")], "sell_rank")
    return ranked.select("location", "product_id", "units_sold", "units_on_hand", F.col("sell_rank").cast("int"))


def discount_band(pct: Column) -> Column:
    """``unknown`` (no parsable discount), ``none`` (0 or less), ``1-10``, ``11-25`` or ``over 25``."""
    return (F.when(pct.isNull(), "unknown").when(pct <= 0, "none").when(pct <= 10, "1-10")
            .when(pct <= 25, "11-25").otherwise("over 25"))


def discount_band_totals(sales_depot: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sales, units and amount per chain and discount band, over the deduplicated depot-placed sales."""
    per_store = (sales_depot.groupBy("store_id", discount_band(F.col("discount_pct")).alias("band"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("amount").alias("a")))
    named = small_join(per_store, dim_store.select("store_id", "store_name"), ["store_id"], "inner")
    return (named.groupBy("store_name", "band")
            .agg(F.sum("n").cast("long").alias("sales"), F.sum("q").cast("long").alias("units"),
                 F.sum("a").cast(MONEY_SUM).alias("amount")))


def chain_share_by_town(sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Units and amount per town, year and chain, and their shares of the town's year (null where that is 0).

    Sales are added up per outlet and year first, so the shares are taken over a few rows for each town.
    """
    per_store = (sales.groupBy("store_id", F.year("sale_date").alias("year"))
                 .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))
    named = small_join(per_store, dim_store, ["store_id"], "inner")
    chains = (named.groupBy("location", "year", "store_name")
              .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    town = Window.partitionBy("location", "year")
    shares = [F.try_divide(F.col(c).cast("double"), F.sum(c).over(town).cast("double")).alias(f"{c}_share")
              for c in ("quantity", "amount")]
    return chains.select("location", "year", "store_name", "quantity", "amount", *shares)


def forecast_town_demand(sales: DataFrame, dim_store: DataFrame, depots: DataFrame, first_month: dt.date) -> DataFrame:
    """Units that each depot town will sell in ``first_month`` and the two months after it, beside those it did sell.

    ``location, year, month, actual_quantity, forecast_quantity``, for towns with sales before ``first_month``.
    The forecast is the mean of three figures: the town's units in the same month one year and two years
    earlier, and the town's share of the last twelve months' units applied to all towns' units of that month one
    year earlier.  The share steadies towns with few sales.  Without sales two years earlier, the other two count.
    """
    first = F.lit(first_month)
    per_store = (sales.where(F.col("sale_date").isNotNull()).groupBy("store_id", F.trunc("sale_date", "month").alias("sold"))
                 .agg(F.sum("quantity").alias("units")))
    towns = dim_store.select("store_id", "location").join(depots.select("location").distinct(), "location")
    ahead = small_join(per_store, towns, ["store_id"], "inner").withColumn(
        "target", F.explode(F.sequence(first, F.add_months(first, 2), F.expr("interval 1 month"))))

    def units(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0))

    sold = F.col("sold")
    known = (ahead.groupBy("location", "target")
             .agg(F.min("sold").alias("begins"), units(sold == F.col("target")).cast("long").alias("actual_quantity"),
                  units(sold == F.add_months("target", -12)).alias("last_year"),
                  units(sold == F.add_months("target", -24)).alias("year_before"),
                  units((sold < first) & (sold >= F.add_months(first, -12))).alias("twelve_months"))
             .where(F.col("begins") < first))
    all_towns = Window.partitionBy("target")
    share = F.try_divide(F.col("twelve_months"), F.sum("twelve_months").over(all_towns))
    pooled = F.coalesce(share * F.sum("last_year").over(all_towns), F.lit(0.0))
    older = (F.sum("year_before").over(all_towns) > 0).cast("int")
    mean = (F.col("last_year") + pooled + older * F.col("year_before")) / (2 + older)
    return known.select("location", F.year("target").alias("year"), F.month("target").alias("month"), "actual_quantity",
                        F.greatest(mean, F.lit(0.0)).alias("forecast_quantity"))


def discount_effect_by_category(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean units per discounted (1 to 100 percent) and undiscounted (0 or none keyed) sale, per category, year and quarter.

    Sales with any other discount are left out.  ``units_ratio`` above 1 means that discounted sales sell more units each.
    """
    percent = parse_percent("discount")
    cut = F.when(percent.between(1, 100), True).when(F.col("discount").isNull() | (percent == 0), False)
    per_product = (sales.withColumn("cut", cut).where("cut is not null")
                   .groupBy("product_id", F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"), "cut")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")))
    known = lookup_join(per_product, dim_product.select("product_id", "category"), ["product_id"], "inner")
    sums = [F.coalesce(F.sum(F.when(F.col("cut") == kind, F.col(c))), F.lit(0)).cast("long").alias(f"{c}_{name}")
            for kind, name in ((True, "cut"), (False, "full")) for c in ("n", "q")]
    mean = {name: F.when(F.col(f"n_{name}") > 0, F.col(f"q_{name}") / F.col(f"n_{name}")) for name in ("cut", "full")}
    return known.groupBy("category", "year", "quarter").agg(*sums).select(
        "category", "year", "quarter", F.col("n_cut").alias("discounted_sales"), F.col("n_full").alias("undiscounted_sales"),
        mean["cut"].alias("discounted_units"), mean["full"].alias("undiscounted_units"),
        F.when(mean["full"] != 0, mean["cut"] / mean["full"]).alias("units_ratio"))
