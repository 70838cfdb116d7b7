"""Jobs that build the warehouse, step by step or in one run.

Each job takes ``(spark, source_dir)``: the folder holding the six source
tables as ``<name>.parquet``.  Tables a job stores go to the source's table
store under ``spark.checkpoint.dir`` and are returned read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import normalize_date_text
from tillstar.jobs.context import Job
from tillstar.operators.checks import check_not_null, check_unique
from tillstar.plans import validation
from tillstar.plans import warehouse as wh
from tillstar.plans.staged import StagedBuild
from tillstar.plans.summaries import SUMMARIES, summarise
from tillstar.schemas import WAREHOUSE_SCHEMAS
from tillstar.session import parts_in_memory
from tillstar.sources.storage import write_by_month_group
from tillstar.sources.typed import describe_columns, load_typed


def _require_clean(found: DataFrame, what: str) -> None:
    """Fail the job when a check found any violation."""
    sample = found.limit(5).collect()
    if sample:
        raise ValueError(f"{what}: {len(sample)}+ violations, for example {sample[:3]}")


def _drop_staging(job: Job, names: list[str]) -> None:
    for name in names:
        job.store.unname(name)


# Identity -----------------------------------------------------------------------------------

def canonical_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue record id with the id of its group's surviving record and the group size."""
    return wh.product_ids(Job(spark, source_dir, "canonical_product_ids").sources.products)


def canonical_store_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every outlet record id with the id of its chain-and-town group's surviving record."""
    return wh.store_ids(Job(spark, source_dir, "canonical_store_ids").sources.stores)


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge duplicate catalogue records into ``dim_product``; checked, stored and read back."""
    job = Job(spark, source_dir, "build_dim_product")
    dim = wh.build_dim_product(job.sources.products)
    _require_clean(check_unique(dim, ["product_id"], "dim_product.product_id"), "dim_product key")
    _require_clean(check_not_null(dim, "dim_product", ["product_id", "product_name", "price"], "product_id"),
                   "dim_product required columns")
    return job.stage("dim_product", dim)


def build_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge duplicate outlet records into ``dim_store``; checked, stored and read back."""
    job = Job(spark, source_dir, "build_dim_store")
    dim = wh.build_dim_store(job.sources.stores)
    _require_clean(check_unique(dim, ["store_id"], "dim_store.store_id"), "dim_store key")
    _require_clean(check_not_null(dim, "dim_store", ["store_id", "store_name", "location"], "store_id"),
                   "dim_store required columns")
    return job.stage("dim_store", dim)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension, stored in month groups 1-4, 5-8 and 9-12 (other months fail the write)."""
    job = Job(spark, source_dir, "build_dim_date")
    dim = wh.build_dim_date(job.sources.sales)
    return write_by_month_group(job.store, "dim_date", dim).select(*dim.columns)


def write_dates_by_month_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension stored by month group, read back with its ``month_group``."""
    job = Job(spark, source_dir, "write_dates_by_month_group")
    return write_by_month_group(job.store, "dim_date_by_group", wh.build_dim_date(job.sources.sales))


def build_dim_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the depots into ``dim_depot``; fails, writing nothing, if an id or a town repeats."""
    job = Job(spark, source_dir, "build_dim_depot")
    dim = wh.build_dim_depot(job.sources.depots)
    _require_clean(check_unique(dim, ["depot_id"], "dim_depot.depot_id")
                   .unionByName(check_unique(dim, ["location"], "dim_depot.location")), "dim_depot keys")
    return job.stage("dim_depot", dim)


# Sales --------------------------------------------------------------------------------------

def rekey_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales repointed at the surviving record of their product, stored as a staging table."""
    job = Job(spark, source_dir, "rekey_sales_products")
    s = job.sources
    return job.stage("stage_sales_products", wh.rekey_sales_products(s.sales, s.products))


def rekey_sales_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales repointed at the surviving record of their outlet, stored as a staging table."""
    job = Job(spark, source_dir, "rekey_sales_stores")
    s = job.sources
    return job.stage("stage_sales_stores", wh.rekey_sales_stores(s.sales, s.stores))


def rekey_products_to_max_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales repointed at the highest id among their product's duplicate records."""
    s = Job(spark, source_dir, "rekey_products_to_max_id").sources
    return wh.rekey_sales_products(s.sales, s.products, pick="max")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rekeyed sales with amounts in cents and discounts as integer percentages."""
    return Job(spark, source_dir, "clean_sales").lazy_build.clean_sales


def dedup_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales without repeats (date ignored), stored as the deduplicated staging table."""
    job = Job(spark, source_dir, "dedup_sales")
    out = job.stage("stage_sales_dedup", job.lazy_build.dedup_sales)
    _drop_staging(job, ["stage_sales_products", "stage_sales_stores"])
    return out


def dedup_sales_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rekeyed raw sales without repeats, equal sales on different days kept apart."""
    s = Job(spark, source_dir, "dedup_sales_dated").sources
    return wh.dedup_dated(s.sales, s.products, s.stores)


def attach_sales_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated sales with date key and depot, stored as the fact staging table.

    Counts the deduplicated sales dropped because their outlet's town has no depot.
    """
    job = Job(spark, source_dir, "attach_sales_depot")
    b, seen, kept = job.lazy_build, Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    deduped = b.dedup_sales.observe(seen, rows)
    with parts_in_memory(job.sources.sales):
        placed = job.stage("stage_fact", wh.attach_sales_depot(deduped, b.dim_date, job.sources.stores, job.sources.depots)
                           .observe(kept, rows))
    job.note("deduplicated_sales", seen.get["rows"])
    job.note("dropped_without_depot", seen.get["rows"] - kept.get["rows"])
    job.save_notes()
    return placed


# Inventory -------------------------------------------------------------------------------------

def normalize_stock_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with both dates rewritten as dd-MM-yyyy where they were exact ISO or dd/MM/yyyy."""
    job = Job(spark, source_dir, "normalize_stock_dates")
    st = job.sources.stock
    out = st.select("stock_id", "product_id", "depot_id",
                    normalize_date_text("produced_on").alias("produced_on"),
                    normalize_date_text("expires_on").alias("expires_on"), "available_qty")
    return job.stage("stage_stock_dates", out)


def product_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory ids paired with warehouse ids of the same product, stored as a staging table."""
    job = Job(spark, source_dir, "product_crosswalk")
    return job.stage("stage_crosswalk", job.lazy_build.crosswalk)


def rekey_stock_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with product ids translated from inventory to warehouse ids."""
    return Job(spark, source_dir, "rekey_stock_products").lazy_build.stock


def remap_inventory_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inventory catalogue under warehouse ids where paired, keeping the original id."""
    b = Job(spark, source_dir, "remap_inventory_ids").lazy_build
    return wh.remap_inventory_ids(b.sources.inv_products, b.crosswalk)


def build_dim_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock dimension with parsed dates; counts stock with unknown products or depots first."""
    job = Job(spark, source_dir, "build_dim_stock")
    b = job.lazy_build
    refs = {"product_id": b.dim_product.select("product_id"), "depot_id": job.sources.depots.select("depot_id")}
    flagged = validation.flag_violations(b.stock, validation.TableRules(("stock_id",)), refs)
    job.note("stock_unknown_product_or_depot", flagged.where("violation").count())
    out = job.stage("dim_stock", b.dim_stock)
    _drop_staging(job, ["stage_stock_dates", "stage_crosswalk"])
    job.save_notes()
    return out


def attach_stock_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depot-assigned sales linked to the stock rows of their product in their depot."""
    return Job(spark, source_dir, "attach_stock_to_sales").build.fact


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, end to end, stored partitioned by month and sale-id range.

    Reports the rows at each step (raw, deduplicated, placed in a depot, fact
    rows), sale ids held by several stock rows, and fact references that the
    dimensions do not hold.
    """
    job = Job(spark, source_dir, "build_fact_sales")
    w = job.build
    fact = w.fact
    job.note("raw_sales", job.sources.sales.count())
    if "deduplicated_sales" in w.counts:
        job.note("deduplicated_sales", w.counts["deduplicated_sales"])
    job.note("sales_with_depot", w.sales_depot.count())
    job.note("fact_rows", fact.count())
    job.note("repeated_sale_id_rows", validation.repeated_sale_rows(fact))
    for name in validation.FACT_REFERENCES:
        job.note(f"unknown_{name}", w.counts.get(f"unknown_{name}", 0))
    job.store.publish({"fact_sales": w.stage_paths["fact_sales"]}, job.fingerprint)
    job.save_notes()
    return fact


def build_fact_sales_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with equal sales on different days kept apart, stored partitioned by month.

    Reports the rows at each step, and references that the dimensions do not hold.
    """
    job = Job(spark, source_dir, "build_fact_sales_dated")
    b, s = StagedBuild(job.sources, job.store, job.fingerprint).lookups(), job.sources
    deduped, placed = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    kept = wh.clean_columns(wh.dedup_dated(s.sales, s.products, s.stores)).observe(deduped, rows)
    sales = wh.attach_sales_depot(kept, b["dim_date"], s.stores, s.depots).observe(placed, rows)
    fact = job.stage("fact_sales_dated", wh.attach_stock(sales, b["stock"]).select(*wh.FACT_COLUMNS), ["month"])
    job.note("deduplicated_sales", deduped.get["rows"])
    job.note("sales_with_depot", placed.get["rows"])
    job.note("repeated_sale_id_rows", validation.repeated_sale_rows(fact))
    problems = validation.problem_values(fact, validation.RULES["fact_sales"], validation.fact_references(b))
    for name, value in validation.unknown_references(problems).items():
        job.note(name, value)
    job.save_notes()
    return fact


def derive_depots_from_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One depot for each outlet town, for when the inventory system supplies none; stored and read back."""
    job = Job(spark, source_dir, "derive_depots_from_outlets")
    return job.stage("depots_from_outlets", wh.depots_from_stores(job.sources.stores))


# The whole warehouse ------------------------------------------------------------------------------

WAREHOUSE_TABLES = ["dim_product", "dim_store", "dim_date", "dim_depot", "dim_stock", "fact_sales"]
PUBLISHED = "warehouse_"  # begins the stored names of published tables, which only a checked build may replace


def _validate_and_publish(job: Job, staged: StagedBuild, tables: dict[str, DataFrame]) -> DataFrame:
    """Quarantine each table's violating rows, then publish the valid rows of all six tables in one commit.

    The build has flagged the fact's rows already, as it wrote them; their references must name valid rows of the dimensions.
    """
    counts, valid = [], {}
    current: dict[str, str] = {}
    quarantine: dict[str, str] = {}
    for name in WAREHOUSE_TABLES[:-1]:
        flagged = staged.checked(name, tables[name])
        rows, bad = validation.count_violations(flagged)
        counts.append((name, rows, bad))
        current[name], valid[name] = staged.paths[name], tables[name]
        if bad:
            quarantine[f"quarantine_{name}"] = job.store.write(
                f"quarantine_{name}", flagged.where("violation").drop("violation"))
            current[name] = job.store.write(name, flagged.where("not violation").drop("violation"))
            valid[name] = job.store.read_path(current[name]).select(*tables[name].columns)
    # The fact was written with its valid and its violating rows in folders of their own.
    fact = staged.paths["fact_sales"]
    sizes = {r["violation"]: r["count"] for r in job.store.read_path(fact).groupBy("violation").count().collect()}
    counts.append(("fact_sales", sum(sizes.values()), sizes.get("true", 0)))
    current["fact_sales"] = job.store.part(fact, "violation", "false")
    valid["fact_sales"] = job.store.read_path(current["fact_sales"]).select(*tables["fact_sales"].columns)
    if "true" in sizes:
        quarantine["quarantine_fact_sales"] = job.store.part(fact, "violation", "true")
    current |= {name: job.store.write(name, df) for name, df in summarise(valid["fact_sales"]).items()}
    earlier = job.store.latest("quarantine")
    if earlier or quarantine:
        job.store.record("quarantine", {name: quarantine.get(name) for name in {*earlier, *quarantine}}, staged.fingerprint)
    job.store.publish({f"{PUBLISHED}{name}": path for name, path in current.items()}, staged.fingerprint)
    job.save_notes()
    return job.spark.createDataFrame(counts, "table_name string, row_count bigint, violations bigint")


def published_tables(job: Job) -> dict[str, DataFrame]:
    """The six tables of the last published warehouse, all from one commit, with their declared columns."""
    paths = job.store.latest("table")
    missing = [name for name in WAREHOUSE_TABLES if f"{PUBLISHED}{name}" not in paths]
    if missing:
        raise LookupError(f"no warehouse is published for {job.source_dir}")
    return {name: job.store.read_path(paths[f"{PUBLISHED}{name}"][0]).select(*WAREHOUSE_SCHEMAS[name].names)
            for name in WAREHOUSE_TABLES}


def published_summaries(job: Job, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The published fact's summaries; one that an earlier version of the library left out is computed from ``tables``."""
    paths = job.store.latest("table")
    return {name: job.store.read_path(paths[f"{PUBLISHED}{name}"][0]) if f"{PUBLISHED}{name}" in paths
            else summarise(tables["fact_sales"])[name] for name in SUMMARIES}


def published_or_built(job: Job) -> dict[str, DataFrame]:
    """The published tables; where no warehouse is published yet, one is built and published first."""
    try:
        return published_tables(job)
    except LookupError:
        build_warehouse(job.spark, job.source_dir)
        return published_tables(job)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, validate and publish all six tables in one run: ``table_name, row_count, violations``.

    Violating rows go to quarantine tables, and the valid rows of all six tables
    are published together: readers find either the earlier set or the new one.
    """
    job = Job(spark, source_dir, "build_warehouse")
    staged = StagedBuild(job.sources, job.store, job.fingerprint, reuse=False)
    return _validate_and_publish(job, staged, staged.run().tables())


def reload_typed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published warehouse stored anew under its declared column types, with a description of every column.

    A value that doesn't fit its declared type stops the load, and the tables of the last load stay.
    """
    job = Job(spark, source_dir, "reload_typed_warehouse")
    return describe_columns(load_typed(job.store, published_or_built(job), WAREHOUSE_SCHEMAS, "typed_", {"fact_sales": ["month"]}))


def run_partial_build(spark: SparkSession, source_dir: str, stages: list[str]) -> list[str]:
    """Run only the named build stages (and record them); returns the stages computed."""
    job = Job(spark, source_dir, "build_warehouse")
    staged = StagedBuild(job.sources, job.store, job.fingerprint, reuse=True, only=stages)
    staged.run()
    return staged.computed


def resume_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish a stopped build: stages recorded for the same inputs are reused, the rest computed.

    Gives the same tables and result rows as one uninterrupted ``build_warehouse``.
    """
    job = Job(spark, source_dir, "resume_warehouse_build")
    staged = StagedBuild(job.sources, job.store, job.fingerprint, reuse=True)
    tables = staged.run().tables()
    job.note("stages_reused", len(staged.reused))
    job.note("stages_computed", len(staged.computed))
    return _validate_and_publish(job, staged, tables)
