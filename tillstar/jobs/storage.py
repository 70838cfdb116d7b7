"""Jobs at the storage edges: ingestion with quarantine, partitioned writes, table swaps,
incremental loads, failover reads and SQL over the warehouse.

Each job takes ``(spark, source_dir)`` (plus optional parameters) and returns
what it stored, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.context import Job
from tillstar.jobs.warehouse import published_or_built
from tillstar.operators.dedup import UNDATED_KEY
from tillstar.operators.identity import STORE_KEY
from tillstar.operators.joins import computed_once
from tillstar.operators.merge import admit_new, apply_merge, merge_lowest
from tillstar.plans import warehouse as wh
from tillstar.session import parts_in_memory
from tillstar.sources.connectors import folder_failover_scan
from tillstar.sources.ingest import INVENTORY_SYSTEM, SALES_SYSTEM, ingest_system
from tillstar.sources.storage import TableStore, write_by_id_range

# Sale-id bound at which the source system splits its sales table.
SALE_ID_BOUND = 5_500_000
# Parts of the stored deduplicated sales; a merge rewrites only those that hold a replaced sale.
SALE_BUCKETS = 64
# Groups of rows whose checksums are compared first when two tables are compared.
ROW_BUCKETS = 4096


# Ingestion ---------------------------------------------------------------------------------

def ingest_sales_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, outlets and sales checked against the sales system's constraints.

    Each table is stored as ``<table>_accepted`` and ``<table>_quarantine``
    (with a ``reason``); returns the accepted sales.  A stored schema that
    differs from the declared one fails the job before anything is written.
    """
    job = Job(spark, source_dir, "ingest_sales_source")
    return ingest_system(spark, source_dir, SALES_SYSTEM, job.store).accepted["src_sales"]


def ingest_inventory_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory catalogue, depots and stock checked against the inventory system's constraints.

    Returns the accepted stock rows; quarantined rows are stored with a reason.
    """
    job = Job(spark, source_dir, "ingest_inventory_source")
    return ingest_system(spark, source_dir, INVENTORY_SYSTEM, job.store).accepted["inv_stock"]


def failover_scan_sales_source(spark: SparkSession, source_dir: str, table: str = "src_sales",
                               standby_dirs: tuple[str, ...] = ()) -> DataFrame:
    """A sales-system table from the primary copy, else from the first standby that opens, else an error."""
    return folder_failover_scan(spark, [source_dir, *standby_dirs], table)[1]


# Partitioned storage and swaps ----------------------------------------------------------------

def write_sales_by_id_range(spark: SparkSession, source_dir: str, bound: int = SALE_ID_BOUND) -> DataFrame:
    """The raw sales stored in two sale-id ranges split at ``bound`` (the bound goes to range 1)."""
    job = Job(spark, source_dir, "write_sales_by_id_range")
    return write_by_id_range(job.store, "sales_by_id_range", job.sources.sales, "sale_id", bound)


def swap_table(store: TableStore, name: str, new_rows: DataFrame, staging_name: str) -> DataFrame:
    """Replace table ``name`` with ``new_rows`` through a staging name, readers never left without it.

    The new rows are written and named ``staging_name`` first; then ``name`` is
    switched to them in one commit and the staging name removed.
    Readers of ``name`` see the complete old or the complete new rows.
    """
    path = store.write(staging_name, new_rows)
    store.publish({staging_name: path})
    store.publish({name: path})
    store.unname(staging_name)
    return store.table(name)


def swap_in_depot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored deduplicated-sales staging table with its depot-assigned version, same name."""
    job = Job(spark, source_dir, "swap_in_depot_keys")
    b = job.lazy_build
    with parts_in_memory(job.sources.sales):
        staged = job.stage("stage_sales", b.dedup_sales)
    placed = wh.attach_sales_depot(staged, b.dim_date, job.sources.stores, job.sources.depots)
    return swap_table(job.store, "stage_sales", placed, "stage_sales_depot").select(*wh.DEPOT_SALE_COLUMNS)


# Incremental loads ------------------------------------------------------------------------------

def insert_new_outlets(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Append to stored outlet table ``name`` the batch outlets whose chain and town are new.

    A batch outlet is admitted when no stored outlet and no lower-id batch
    outlet has the same ``store_name`` and ``location`` (exact text).  Nothing
    is written when no row is admitted, so re-inserting a batch is a no-op.
    """
    current = store.table(name)
    admitted = admit_new(current, batch.select(*current.columns), STORE_KEY, "store_id")
    path = store.write(f"{name}_admitted", admitted)
    added = store.read_path(path)
    if added.limit(1).count():
        current = store.replace(name, current.unionByName(added))
    store.discard(path)
    return current


def _bucket() -> Column:
    return F.pmod(F.xxhash64("sale_id"), F.lit(SALE_BUCKETS)).cast("int")


def merge_sales_batch(store: TableStore, name: str, raw_batch: DataFrame, products: DataFrame,
                      stores: DataFrame) -> DataFrame:
    """Merge raw sales into the stored deduplicated sales ``name``; returns the table after the merge.

    The batch is cleaned and rekeyed like any sale, then deduplicated against
    the stored survivors: new groups enter, and a batch sale with a lower id
    than a stored survivor replaces it.  The result equals deduplicating all
    sales ever merged; merging the same batch again writes nothing.

    The table is stored in parts by a hash of the sale id.  New sales are added
    as further files, and only parts that hold a replaced sale are rewritten.
    """
    batch = wh.clean_sales(raw_batch, products, stores)
    parts = store.parts(name)
    current = store.read_parts(list(parts), batch.schema)
    with parts_in_memory(raw_batch):
        entering, superseded = map(computed_once, merge_lowest(current, batch, UNDATED_KEY, "sale_id"))
    added = store.write_parts(name, entering, _bucket())
    touched = {str(r[0]) for r in superseded.select(_bucket()).distinct().collect()}  # at most SALE_BUCKETS numbers
    old = [path for path, bucket in parts.items() if bucket in touched]
    if old:
        stays = apply_merge(store.read_parts(old, batch.schema), entering.limit(0), superseded, "sale_id")
        added |= store.write_parts(name, stays, _bucket(), gather=False)
    store.commit_parts(name, added, old)
    return store.read_parts(list(store.parts(name)), batch.schema)


def load_deduplicated_sales(store: TableStore, name: str, raw_sales: DataFrame, products: DataFrame,
                            stores: DataFrame) -> DataFrame:
    """Store the deduplicated form of ``raw_sales`` as table ``name`` (the initial load before merges)."""
    sales = wh.dedup_sales(wh.clean_sales(raw_sales, products, stores))
    with parts_in_memory(raw_sales):
        written = store.write_parts(name, sales, _bucket())
    store.commit_parts(name, written, list(store.parts(name)))
    return store.read_parts(list(store.parts(name)), sales.schema)


# SQL over the warehouse ---------------------------------------------------------------------------

# Example statement: amount and sales per chain and month of one year, the year bound as a parameter.
CHAIN_MONTH_SQL = """
SELECT s.store_name, d.month, count(*) AS sales, sum(f.amount) AS amount
FROM fact_sales f
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_date d ON f.date_id = d.date_id
WHERE d.year = :year
GROUP BY s.store_name, d.month
"""


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose each frame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def sql_over_warehouse_views(spark: SparkSession, source_dir: str, sql: str = CHAIN_MONTH_SQL,
                             args: dict | None = None) -> DataFrame:
    """Run ``sql`` with bound named parameters over the six warehouse tables as views.

    Values are bound by Spark (``:name`` markers), never spliced into the text.
    """
    b = Job(spark, source_dir, "sql_over_warehouse_views").build
    register_views(b.tables())
    return spark.sql(sql, args=args if args is not None else {"year": 2022})


# Backups --------------------------------------------------------------------------------------------

def compare_rows(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """The number of rows in ``right``, and of rows that only one of the tables holds, all columns compared.

    Rows fall into buckets by a hash of all their values.  A bucket with equal counts and checksums (128 bits) on both sides
    holds equal rows; only rows of other buckets are shuffled and compared one by one.
    """
    values = [c for name in left.columns for c in (F.col(name), F.col(name).isNull())]
    first, second, side = F.xxhash64(*values), F.xxhash64(F.lit("second"), *values), F.col("__side")
    both = (left.withColumn("__side", F.lit(1)).unionByName(right.withColumn("__side", F.lit(-1)))
            .withColumn("__bucket", F.pmod(first, F.lit(ROW_BUCKETS))))
    low, high = first.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(first, 32)
    buckets = both.groupBy("__bucket").agg(
        F.count_if(side == -1).alias("rows"), F.sum(side).alias("count"), F.sum(low * side).alias("low"),
        F.sum(high * side).alias("high"), F.bit_xor(second).alias("second"))
    sums = buckets.collect()  # at most ROW_BUCKETS rows
    unequal = [r["__bucket"] for r in sums if r["count"] or r["low"] or r["high"] or r["second"]]
    differing = 0
    if unequal:
        rows = both.where(F.col("__bucket").isin(unequal)).groupBy(*left.columns).agg(F.abs(F.sum("__side")).alias("__only"))
        differing = rows.agg(F.sum("__only")).first()[0]
    return sum(r["rows"] for r in sums), differing


def backup_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save a dated copy of the published warehouse, restore it, and compare: ``table_name, row_count, differing_rows``.

    Each run adds a copy under ``backups/<date and time>`` beside the stored tables and leaves earlier ones as they
    are.  The copy is restored to a folder of its own; ``differing_rows`` counts rows that only the published or
    only the restored table holds, all columns compared.
    """
    job = Job(spark, source_dir, "backup_warehouse")
    taken = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    counts = []
    for name, published in published_or_built(job).items():
        published.write.parquet(f"{job.store.root}/backups/{taken}/{name}", compression="zstd")
        spark.read.parquet(f"{job.store.root}/backups/{taken}/{name}").write.parquet(
            f"{job.store.root}/restored/{taken}/{name}", compression="zstd")
        restored = spark.read.parquet(f"{job.store.root}/restored/{taken}/{name}")
        counts.append((name, *compare_rows(published, restored)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, differing_rows bigint")
