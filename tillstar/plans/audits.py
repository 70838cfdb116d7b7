"""Audits of the raw sources and of the build's intermediate steps.

These size the data-quality problems the build fixes (duplicate records,
dangling references, malformed text) and account for every row the build
drops or merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import date_form, ensure_suffix, format_money, loose_text, parse_money, parse_percent
from tillstar.operators.checks import check_foreign_key, check_not_null, check_unique, check_width
from tillstar.operators.components import lowest_linked
from tillstar.operators.dedup import UNDATED_KEY
from tillstar.operators.identity import PRODUCT_KEY, STORE_KEY
from tillstar.operators.joins import keyed_join, lookup_join, small_join
from tillstar.plans.warehouse import Build, product_ids, store_ids
from tillstar.schemas import AMOUNT_LIMIT, DISCOUNT_WIDTH, NAME_WIDTH, STOCK_DATE_WIDTH
from tillstar.sources.tables import Sources

MONEY_SUM = "decimal(28,2)"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Source integrity --------------------------------------------------------------------------

def check_unique_keys(src: Sources) -> DataFrame:
    """Repeated non-null values of the primary keys and of the depot town and stock placement keys."""
    return _union([
        check_unique(src.products, ["product_id"], "src_products.product_id"),
        check_unique(src.stores, ["store_id"], "src_stores.store_id"),
        check_unique(src.sales, ["sale_id"], "src_sales.sale_id"),
        check_unique(src.inv_products, ["product_id"], "inv_products.product_id"),
        check_unique(src.depots, ["depot_id"], "inv_depots.depot_id"),
        check_unique(src.stock, ["stock_id"], "inv_stock.stock_id"),
        check_unique(src.depots, ["location"], "inv_depots.location"),
        check_unique(src.stock, ["product_id", "depot_id"], "inv_stock.product_id,depot_id"),
    ])


def check_foreign_keys(src: Sources) -> DataFrame:
    """Rows whose non-null reference names no row of the referenced table."""
    return _union([
        check_foreign_key(src.sales, "src_sales", "product_id", src.products, "product_id", "sale_id"),
        check_foreign_key(src.sales, "src_sales", "store_id", src.stores, "store_id", "sale_id"),
        check_foreign_key(src.stock, "inv_stock", "product_id", src.inv_products, "product_id", "stock_id"),
        check_foreign_key(src.stock, "inv_stock", "depot_id", src.depots, "depot_id", "stock_id"),
    ])


# Columns each table must fill for the warehouse.
REQUIRED_COLUMNS = {
    "src_sales": (["product_id", "store_id", "quantity", "amount", "sale_date"], "sale_id"),
    "src_products": (["product_name", "price"], "product_id"),
    "src_stores": (["store_name", "location"], "store_id"),
    "inv_stock": (["product_id", "depot_id", "available_qty"], "stock_id"),
}


def check_not_null_sources(src: Sources) -> DataFrame:
    """Rows missing a value the warehouse requires, one row per row and column."""
    tables = {"src_sales": src.sales, "src_products": src.products, "src_stores": src.stores,
              "inv_stock": src.stock}
    return _union([check_not_null(tables[t], t, cols, rid) for t, (cols, rid) in REQUIRED_COLUMNS.items()])


def check_widths(src: Sources) -> DataFrame:
    """Text over the declared widths and amounts too large for ``numeric(10,2)``."""
    names = {c: NAME_WIDTH for c in ("product_name", "manufacturer", "category")}
    return _union([
        check_width(src.products, "src_products", "product_id", names),
        check_width(src.inv_products, "inv_products", "product_id", names),
        check_width(src.stores, "src_stores", "store_id", {"store_name": NAME_WIDTH, "location": NAME_WIDTH}),
        check_width(src.depots, "inv_depots", "depot_id", {"location": NAME_WIDTH}),
        check_width(src.sales, "src_sales", "sale_id", {"discount": DISCOUNT_WIDTH}, {"amount": AMOUNT_LIMIT}),
        check_width(src.stock, "inv_stock", "stock_id",
                    {"produced_on": STOCK_DATE_WIDTH, "expires_on": STOCK_DATE_WIDTH}),
    ])


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in cols])


def count_rows_by_natural_key(src: Sources) -> DataFrame:
    """Natural-key values held by two or more rows in products, outlets and sales.

    Keys are compared column by column; only repeated ones are written as text.
    """
    sales_key = ["product_id", "store_id", "quantity", "amount", "sale_date", "discount"]

    def repeats(table: str, df: DataFrame, key: list[str]) -> DataFrame:
        counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
        return counted.select(F.lit(table).alias("table_name"), _key_text(key).alias("key_text"), "rows")

    return _union([repeats("src_products", src.products, PRODUCT_KEY), repeats("src_stores", src.stores, STORE_KEY),
                   repeats("src_sales", src.sales, sales_key)])


def price_drift_audit(products: DataFrame, inv_products: DataFrame) -> DataFrame:
    """Catalogue records whose price or manufacturer differs from every record of that name in the other system.

    Records are matched on the name together with one further value at a time, so a name that many records share
    never pairs them all.
    """
    columns = ["product_id", "product_name", "price", "manufacturer"]
    systems = {"sales": products.select(*columns), "inventory": inv_products.select(*columns)}

    def drifted(system: str, other: str) -> DataFrame:
        found = lookup_join(systems[system], systems[other].select("product_name").distinct(), ["product_name"], "left_semi")
        for flag, extra in (("__price", ["price"]), ("__maker", ["manufacturer"]), ("__both", ["price", "manufacturer"])):
            key = ["product_name", *extra]
            held = systems[other].select(*key).distinct().withColumn(flag, F.lit(True))
            found = lookup_join(found, held, key, "left", null_safe=True)
        return found.where(F.col("__both").isNull()).select(
            F.lit(system).alias("system"), *columns, F.col("__price").isNull().alias("price_differs"),
            F.col("__maker").isNull().alias("manufacturer_differs"))

    return drifted("sales", "inventory").unionByName(drifted("inventory", "sales"))


# Duplicate records --------------------------------------------------------------------------

def duplicate_product_groups(src: Sources) -> DataFrame:
    """Catalogue records in duplicate groups, with the number of sales naming each record."""
    groups = product_ids(src.products).where(F.col("group_size") >= 2)
    named = src.sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"))
    joined = lookup_join(groups, named, ["product_id"], "left")
    return joined.select("product_id", "canonical_id", "group_size",
                         F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"))


def duplicate_store_groups(stores: DataFrame) -> DataFrame:
    """Outlets whose chain and town match another's when compared loosely (trimmed, lower-cased).

    ``canonical_id`` is the exact group's lowest id, ``loose_id`` the loose
    group's; ``exact_merge`` marks records that exact comparison merges too.
    The outlet list is a small, fixed-size table, so windows are cheap here.
    """
    exact = Window.partitionBy(*STORE_KEY)
    loose = Window.partitionBy("__ln", "__ll")
    keyed = stores.withColumn("__ln", loose_text("store_name")).withColumn("__ll", loose_text("location"))
    marked = keyed.select(
        "store_id",
        F.min("store_id").over(exact).alias("canonical_id"),
        F.min("store_id").over(loose).alias("loose_id"),
        (F.count(F.lit(1)).over(exact) >= 2).alias("exact_merge"),
        F.count(F.lit(1)).over(loose).alias("__loose_size"))
    return marked.where(F.col("__loose_size") >= 2).drop("__loose_size")


def repeat_purchase_audit(clean: DataFrame) -> DataFrame:
    """Sales kept when the date joins the dedup key but merged when it does not, per year and month.

    Both dedups are decided with one shuffle: rows are partitioned by the
    five-column key, which also groups the dated (six-column) key.
    """
    by_key = clean.repartition(*UNDATED_KEY)
    undated = Window.partitionBy(*UNDATED_KEY)
    dated = Window.partitionBy(*UNDATED_KEY, "sale_date")
    marked = (by_key.withColumn("__min_undated", F.min("sale_id").over(undated))
              .withColumn("__min_dated", F.min("sale_id").over(dated)))
    extra = marked.where((F.col("sale_id") == F.col("__min_dated"))
                         & (F.col("sale_id") != F.col("__min_undated")))
    return (extra.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").cast(MONEY_SUM).alias("amount")))


# Text forms -------------------------------------------------------------------------------

def format_amounts(sales: DataFrame) -> DataFrame:
    """``sale_id, amount, amount_text``: money text with thousands separators and two decimals."""
    return sales.select("sale_id", "amount", format_money("amount").alias("amount_text"))


def parse_amounts(formatted: DataFrame) -> DataFrame:
    """``sale_id, amount_text, amount``: money text read back as ``decimal(18,2)``."""
    return formatted.select("sale_id", "amount_text", parse_money("amount_text").alias("amount"))


def discount_text_profile(sales: DataFrame) -> DataFrame:
    """Each distinct discount text (null included), what it parses to, and how many sales use it."""
    return (sales.groupBy("discount").agg(F.count(F.lit(1)).alias("sales"))
            .select("discount", parse_percent("discount").alias("discount_pct"), "sales"))


def normalize_manufacturer(products: DataFrame) -> DataFrame:
    """``product_id, manufacturer, manufacturer_norm``: names made to end in ``Co.``."""
    return products.select("product_id", "manufacturer", ensure_suffix("manufacturer").alias("manufacturer_norm"))


def fill_null_amounts(sales: DataFrame) -> DataFrame:
    """``sale_id, amount_in, amount``: missing amounts replaced with zero, nothing else changed."""
    return sales.select("sale_id", F.col("amount").alias("amount_in"),
                        F.col("amount")).na.fill(0.0, subset=["amount"])


def stock_date_format_profile(stock: DataFrame) -> DataFrame:
    """How many stock dates of each column are written in each form (iso, dmy_slash, dmy_dash, null, invalid)."""
    long = stock.select(F.explode(F.array(
        F.struct(F.lit("produced_on").alias("column_name"), date_form("produced_on").alias("form")),
        F.struct(F.lit("expires_on").alias("column_name"), date_form("expires_on").alias("form")))).alias("d"))
    return long.groupBy("d.column_name", "d.form").agg(F.count(F.lit(1)).alias("rows"))


# Inventory reconciliation ------------------------------------------------------------------

def unmatched_stock(build: Build) -> DataFrame:
    """Stock rows whose (rekeyed) product is not in the warehouse catalogue, with the reason."""
    src = build.sources
    missing = lookup_join(build.stock, build.dim_product.select("product_id"), ["product_id"], "left_anti")
    inv_ids = src.inv_products.select(F.col("product_id"), F.lit(True).alias("__known"))
    tagged = lookup_join(missing, inv_ids, ["product_id"], "left")
    reason = (F.when(F.col("product_id").isNull(), "null_product")
              .when(F.col("__known").isNull(), "unknown_product").otherwise("no_match"))
    return tagged.select("stock_id", "product_id", "depot_id", reason.alias("reason"))


def catalog_reconciliation_summary(build: Build) -> DataFrame:
    """Counts of paired (same or new id), inventory-only, warehouse-only and shared-id-unpaired products."""
    cw = build.crosswalk
    inv = build.sources.inv_products.select("product_id")
    dim = build.dim_product.select("product_id")
    inv_unpaired = inv.join(cw.select(F.col("inv_product_id").alias("product_id")), "product_id", "left_anti")
    dim_unpaired = dim.join(cw.select("product_id"), "product_id", "left_anti")
    shared = inv_unpaired.join(dim, "product_id", "left_semi")

    def count(df: DataFrame, status: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("products")).select(F.lit(status).alias("status"), "products")

    return _union([
        count(cw.where(F.col("inv_product_id") == F.col("product_id")), "same_id"),
        count(cw.where(F.col("inv_product_id") != F.col("product_id")), "new_id"),
        count(inv_unpaired, "inventory_only"),
        count(dim_unpaired, "warehouse_only"),
        count(shared, "shared_id_unpaired"),
    ])


def sales_of_relabelled_products(sales_rekeyed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sales of products whose inventory id differs from their warehouse id, with that inventory id."""
    relabelled = crosswalk.where(F.col("inv_product_id") != F.col("product_id"))
    joined = lookup_join(sales_rekeyed.where(F.col("product_id").isNotNull()), relabelled, ["product_id"], "inner")
    return joined.select("sale_id", "product_id", "inv_product_id", "store_id", "quantity", "amount",
                         "sale_date", "discount")


# Depots and towns ---------------------------------------------------------------------------

def sales_without_depot_by_town(lost: DataFrame) -> DataFrame:
    """Deduplicated sales lost for lack of a depot, per outlet town (null for unknown outlets)."""
    return (lost.groupBy("location")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("amount").cast(MONEY_SUM).alias("amount")))


def town_coverage(dedup: DataFrame, dim_store: DataFrame, stores: DataFrame, depots: DataFrame) -> DataFrame:
    """Per outlet town: outlets, the serving depot (lowest id if several) and deduplicated sales."""
    towns = dim_store.groupBy("location").agg(F.count(F.lit(1)).alias("outlets"))
    depot = depots.groupBy("location").agg(F.min("depot_id").alias("depot_id"))
    per_store = dedup.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"))
    placed = small_join(per_store, stores.select("store_id", "location"), ["store_id"], "inner")
    per_town = placed.groupBy("location").agg(F.sum("n").alias("sales"))
    out = towns.join(depot, "location", "left").join(per_town, "location", "left")
    return out.select("location", F.col("outlets").cast("long"), "depot_id",
                      F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"))


# Arrival order ----------------------------------------------------------------------------

# Blocks per group when carrying the running maximum across blocks.
BLOCK_FANOUT = 4096


def late_sales(sales: DataFrame, rows_per_block: int = 2_000_000) -> DataFrame:
    """Sales recorded after later-dated sales had arrived: ``sale_id, sale_date, lag_days``.

    Arrival order is ``sale_id`` order; ``lag_days`` is the latest date among
    all earlier ids minus the sale's own date, kept when at least 1.  The
    running maximum is computed without a global sort: ids are cut into
    equal-width blocks (at most ``rows_per_block`` rows each, since ids are
    unique), each block is ordered within its own task, and the maxima of all
    earlier blocks come from a small per-block table, itself carried forward
    within groups of blocks and then across group maxima, so no ordered
    window ever holds more than one row per group of 4,096 blocks.
    """
    bounds = sales.agg(F.min("sale_id").alias("lo"), F.max("sale_id").alias("hi"),
                       F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["n"] == 0 or bounds["lo"] is None:
        return sales.select("sale_id", "sale_date", F.lit(None).cast("int").alias("lag_days")).limit(0)
    lo, hi, n = int(bounds["lo"]), int(bounds["hi"]), int(bounds["n"])
    width = max(1, min(int(rows_per_block), hi - lo + 1))
    blocked = sales.select("sale_id", "sale_date",
                           F.floor((F.col("sale_id") - F.lit(lo)) / F.lit(width)).cast("long").alias("block"))
    # Latest date of each block, then of all blocks before it (one row per block), in two levels:
    # within groups of BLOCK_FANOUT blocks, and across the (far fewer) group maxima.
    block_max = (blocked.groupBy("block").agg(F.max("sale_date").alias("block_max"))
                 .withColumn("group", F.floor(F.col("block") / BLOCK_FANOUT)))
    earlier = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_group = block_max.withColumn("in_group_max", F.max("block_max").over(earlier))
    group_max = block_max.groupBy("group").agg(F.max("block_max").alias("group_max"))
    earlier_groups = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    group_prior = group_max.select("group", F.max("group_max").over(earlier_groups).alias("groups_max"))
    prior = in_group.join(group_prior, "group").select(
        "block", F.greatest(F.col("in_group_max"), F.col("groups_max")).alias("prior_max"))
    within = Window.partitionBy("block").orderBy("sale_id").rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("run_max", F.max("sale_date").over(within))
    joined = small_join(running, prior, ["block"], "left", max_rows=max(n // width + 2, 1_000_000))
    latest = F.greatest(F.col("run_max"), F.col("prior_max"))
    lag = F.datediff(latest, F.col("sale_date"))
    return joined.select("sale_id", "sale_date", lag.alias("lag_days")).where(F.col("lag_days") >= 1)


# Approximate summaries ------------------------------------------------------------------------

def approx_distinct_products_per_store(sales_rekeyed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per outlet and year, from mergeable HLL sketches.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%, and
    small sets are held exactly before the sketch switches to HLL mode.
    """
    rows = sales_rekeyed.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
    return (rows.groupBy("store_id", F.year("sale_date").alias("year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).cast("double")
                 .alias("products_estimate")))


def approx_amount_quantiles_by_chain(fact: DataFrame, dim_store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per chain (rank error about 1/accuracy)."""
    chained = small_join(fact.select("store_id", "amount"), dim_store.select("store_id", "store_name"),
                         ["store_id"], "inner")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (chained.groupBy("store_name").agg(q.alias("q"))
            .select("store_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(sales_rekeyed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales rows, with their row counts.

    Counting is a partial aggregation, so the staple product costs no skewed
    task; the counts are exact, which is within any approximation bound.
    """
    rows = sales_rekeyed.where(F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales_estimate"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("sales_estimate") >= total * F.lit(share))


def match_leftover_products(inv_products: DataFrame, dim_product: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The warehouse product of each inventory product that the crosswalk leaves unpaired.

    ``inv_product_id, product_id, matched_by, price_gap``: the product with the same id (``id``), else that with
    the closest price among unpaired products whose id the inventory doesn't use and whose name and manufacturer
    agree but for case and spaces (``text``), ties to the lowest id; else nulls.  ``price_gap`` is the inventory
    price less the product's.  Texts are sorted by price, so a product meets only its neighbours in price.
    """
    def spaced(name: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(name, " +", " ")))

    texts = [spaced("product_name").alias("name"), spaced("manufacturer").alias("maker")]
    left = keyed_join(inv_products, crosswalk.select(F.col("inv_product_id").alias("product_id")).distinct(), ["product_id"], "left_anti")
    unused = (keyed_join(dim_product, crosswalk.select("product_id").distinct(), ["product_id"], "left_anti")
              .join(inv_products.select("product_id").distinct(), ["product_id"], "left_anti"))
    offers = unused.groupBy(*texts, "price").agg(F.min("product_id").alias("offer"))
    asked = left.select(*texts, "price", F.col("product_id").alias("inv_product_id"), F.lit(True).alias("asks"))
    together = asked.unionByName(offers, allowMissingColumns=True)
    offer = F.when(F.col("offer").isNotNull(), F.struct("price", "offer"))

    def nearest(order: Column) -> Column:
        seen = Window.partitionBy("name", "maker").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last(offer, ignorenulls=True).over(seen)

    def ranked(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col("price") - F.col(f"{side}.price")).alias("gap"),
                                                        F.col(f"{side}.offer").alias("id"), F.col(f"{side}.price").alias("price")))

    near = (together.withColumn("below", nearest(F.asc("price"))).withColumn("above", nearest(F.desc("price")))
            .where("asks and name is not null")
            .select("inv_product_id", F.least(ranked("below"), ranked("above")).alias("near")))
    same = dim_product.select(F.col("product_id").alias("same_id"), F.col("price").alias("same_price"))
    by_id = left.select(F.col("product_id").alias("inv_product_id"), "price").join(same, F.col("inv_product_id") == F.col("same_id"), "left")
    has_id = F.col("same_id").isNotNull()
    return by_id.join(near, ["inv_product_id"], "left").select(
        "inv_product_id", F.coalesce("same_id", "near.id").alias("product_id"),
        F.when(has_id, "id").when(F.col("near").isNotNull(), "text").alias("matched_by"),
        (F.col("price") - F.when(has_id, F.col("same_price")).otherwise(F.col("near.price"))).cast("decimal(11,2)").alias("price_gap"))


def trace_sales(clean: DataFrame, sales_depot: DataFrame, published_fact: DataFrame, quarantined: DataFrame | None) -> DataFrame:
    """What became of every till sale: ``sale_id, kept_sale_id, outcome, fact_rows``.

    ``kept_sale_id`` is the sale that stands for its group of repeats.  ``outcome`` is ``repeat``, ``no_depot``,
    ``published``, ``quarantined`` (withheld when the warehouse was published) or ``unpublished`` (arrived since then), the
    first that applies; ``fact_rows`` counts the published rows of the sale.
    """
    sales = clean.select("sale_id", *UNDATED_KEY)
    # Few sales repeat: they are shuffled before they are grouped, and only groups of several go on to the join.
    groups = sales.repartition(*UNDATED_KEY).groupBy(*UNDATED_KEY).agg(F.min("sale_id").alias("kept_sale_id"), F.count(F.lit(1)).alias("sales"))
    traced = keyed_join(sales, groups.where("sales > 1").drop("sales"), UNDATED_KEY, "left", null_safe=True)
    traced = traced.withColumn("kept_sale_id", F.coalesce("kept_sale_id", "sale_id"))
    places = [(sales_depot, 0, False), (published_fact, 1, False), *([(quarantined, 0, True)] if quarantined else [])]
    rows = reduce(DataFrame.unionByName, (df.select("sale_id", F.lit(n).alias("n"), F.lit(held).alias("held")) for df, n, held in places))
    placed = rows.groupBy("sale_id").agg(F.sum("n").alias("n"), F.bool_or("held").alias("held"))
    repeat = F.col("sale_id") != F.col("kept_sale_id")
    outcome = (F.when(repeat, "repeat").when(F.col("n").isNull(), "no_depot")
               .when(F.col("n") > 0, "published").when(F.col("held"), "quarantined").otherwise("unpublished"))
    return traced.join(placed, ["sale_id"], "left").select(
        "sale_id", "kept_sale_id", outcome.alias("outcome"),
        F.when(repeat | F.col("n").isNull(), F.lit(0)).otherwise(F.col("n")).cast("long").alias("fact_rows"))


def find_miskeyed_amounts(sales: DataFrame, factor: float = 10.0) -> DataFrame:
    """Sales whose amount per unit is ``factor`` times their product's usual one or more, or as many times less.

    The usual amount is the exact median, which a few wrong amounts don't move.  It is merged from counts of distinct
    amounts, so a product with very many sales takes no more room than it has different amounts.
    """
    sold = sales.where("product_id is not null and quantity > 0 and amount > 0").withColumn("_unit", F.col("amount") / F.col("quantity"))
    usual = sold.groupBy("product_id").agg(F.median("_unit").alias("usual_unit_amount"))
    rated = lookup_join(sold, usual, ["product_id"], "inner").withColumn("factor", F.col("_unit") / F.col("usual_unit_amount"))
    return rated.where((F.col("factor") >= factor) | (F.col("factor") <= 1 / factor)).select(
        "sale_id", "product_id", "quantity", "amount", "usual_unit_amount", "factor")


def build_product_master(products: DataFrame, inv_products: DataFrame) -> DataFrame:
    """Every catalogue record of both systems with its product's common id: ``system, product_id, master_id, records``.

    Records are one product if they share an id, or a price and, but for case and spaces, name and manufacturer, or if a
    chain of such links joins them.
    """
    def plain(text: str) -> Column:
        return F.lower(F.regexp_replace(F.trim(text), " +", " "))

    records = (products.withColumn("system", F.lit("sales")).unionByName(inv_products.withColumn("system", F.lit("inventory"))))
    group = F.when(F.col("price").isNotNull() & F.col("product_name").isNotNull(),
                   F.to_json(F.struct("price", plain("product_name").alias("name"), plain("manufacturer").alias("maker"))))
    own = F.concat(F.lit("id "), F.col("product_id").cast("string"))
    names = lowest_linked(records.select(F.col("product_id").alias("id"), F.coalesce(group, own).alias("group")))
    named = lookup_join(records.select("system", "product_id"), names.select(F.col("id").alias("product_id"), F.col("lowest").alias("master_id")), ["product_id"], "inner")
    sizes = named.groupBy("master_id").agg(F.count(F.lit(1)).alias("records"))
    return lookup_join(named, sizes, ["master_id"], "inner").select("system", "product_id", "master_id", "records")
