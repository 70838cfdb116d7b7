"""The warehouse build as named, stored stages: built once, reused by every later job.

Each stage (a dimension, the crosswalk, the rekeyed stock, the deduplicated
sales with their depots, the fact) is written as Parquet to a new version
folder of the table store and recorded in its manifest together with a
fingerprint of its inputs: the source files (names, sizes, modification
times) and the library's own code.  A later job over the same inputs and code
reads the recorded stage instead of recomputing it, so reports run over the
stored fact rather than rebuilding it; a changed input file or a new library
version gives a new fingerprint and a fresh build.  A stage written but never
recorded (the run stopped during the write) is never read, so an interrupted
build resumes at the first unrecorded stage.

Row counts that would otherwise need a second pass (the deduplicated sales
inside the depot stage) are observed while the stage is written, with
``DataFrame.observe``, and recorded beside it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar import __version__
from tillstar.plans import validation
from tillstar.plans import warehouse as wh
from tillstar.sources.storage import TableStore, file_fingerprint
from tillstar.sources.tables import Sources, table_path
from tillstar.schemas import SOURCE_SCHEMAS
from tillstar.session import parts_in_memory

# Sale-id bound at which the source system splits its sales table.
SALE_ID_BOUND = 5_500_000

_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def code_digest() -> str:
    """A digest of the library's version and source files: stored stages are only reused by the same code.

    A package imported from a zip has no files to list; there the version alone tells.
    """
    h = hashlib.sha1(__version__.encode())
    for folder, _, files in sorted(os.walk(_PACKAGE_DIR)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode() + f.read())
    return h.hexdigest()[:16]


def build_fingerprint(spark, source_dir: str) -> str:
    """Fingerprint of a build's inputs: the six source tables' files and the library code."""
    files = file_fingerprint(spark, [table_path(source_dir, n) for n in SOURCE_SCHEMAS])
    return hashlib.sha1(f"{code_digest()}|{files}".encode()).hexdigest()


def id_range(sale_id: str = "sale_id", bound: int = SALE_ID_BOUND) -> F.Column:
    """0 below ``bound``, 1 from ``bound`` up (contiguous half-open ranges)."""
    return F.when(F.col(sale_id) < F.lit(bound), 0).otherwise(1).cast("int")


@dataclass
class Warehouse:
    """The six warehouse tables (as stored) and the intermediates later jobs reuse."""

    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame
    dim_depot: DataFrame
    dim_stock: DataFrame
    fact: DataFrame
    sales_depot: DataFrame
    stock: DataFrame
    crosswalk: DataFrame
    stage_paths: dict[str, str]
    counts: dict[str, int]

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_product": self.dim_product, "dim_store": self.dim_store, "dim_date": self.dim_date,
                "dim_depot": self.dim_depot, "dim_stock": self.dim_stock, "fact_sales": self.fact}


class _StageSkipped(Exception):
    """A stage outside the requested subset was reached."""


class StagedBuild:
    """Runs the build stage by stage, reusing stages recorded for the same fingerprint."""

    STAGES = ["dim_product", "dim_store", "dim_date", "dim_depot", "crosswalk", "stock", "dim_stock",
              "sales_depot", "fact_sales"]

    def __init__(self, sources: Sources, store: TableStore, fingerprint: str, reuse: bool = True,
                 only: list[str] | None = None):
        self.sources = sources
        self.store = store
        self.fingerprint = fingerprint
        self.done = store.latest("stage", fingerprint) if reuse else {}
        self.only = set(only) if only else None
        self.computed: list[str] = []
        self.reused: list[str] = []
        self.paths: dict[str, str] = {}
        self._checked: dict[str, DataFrame] = {}

    def checked(self, name: str, dim: DataFrame) -> DataFrame:
        """Dimension ``name`` with its ``violation`` flags, found once."""
        if name not in self._checked:
            self._checked[name] = validation.flag_violations(dim, validation.RULES[name])
        return self._checked[name]

    def stage(self, name: str, make: Callable[[], DataFrame], partition_by: list[str] | None = None,
              observed: dict[str, Observation] | None = None) -> DataFrame:
        if name in self.done:
            self.reused.append(name)
            path = self.done[name][0]
        else:
            if self.only is not None and name not in self.only:
                raise _StageSkipped(name)
            path = self.store.write(f"build_{name}", make(), partition_by)
            rows = {m: int(o.get["rows"]) for m, o in (observed or {}).items()}
            if rows:
                self.store.record("count", {m: "" for m in rows}, self.fingerprint, rows)
            self.store.record("stage", {name: path}, self.fingerprint)
            self.computed.append(name)
        self.paths[name] = path
        return self.store.read_path(path)

    def counts(self) -> dict[str, int]:
        """Counts observed while stages were written, for this fingerprint."""
        rows = self.store.latest_rows("count", self.fingerprint)
        return {name: n for name, n in rows.items() if n is not None}

    def lookups(self) -> dict[str, DataFrame]:
        """The stages that hold no single sales: the dimensions, the crosswalk and the rekeyed stock."""
        src, s = self.sources, self.stage
        found = {"dim_product": s("dim_product", lambda: wh.build_dim_product(src.products)),
                 "dim_store": s("dim_store", lambda: wh.build_dim_store(src.stores)),
                 "dim_date": s("dim_date", lambda: wh.build_dim_date(src.sales)),
                 "dim_depot": s("dim_depot", lambda: wh.build_dim_depot(src.depots))}
        found["crosswalk"] = s("crosswalk", lambda: wh.product_crosswalk(src.inv_products, found["dim_product"]))
        found["stock"] = s("stock", lambda: wh.rekey_stock_products(src.stock, found["crosswalk"]))
        found["dim_stock"] = s("dim_stock", lambda: wh.build_dim_stock(found["stock"]))
        return found

    def run(self) -> Warehouse | None:
        """All stages (reused or computed); ``None`` if a stage outside ``only`` was needed."""
        src = self.sources
        s = self.stage
        try:
            dim_product, dim_store, dim_date, dim_depot, crosswalk, stock, dim_stock = self.lookups().values()
            deduped = Observation("deduplicated_sales")

            def placed() -> DataFrame:
                clean = wh.clean_sales(src.sales, src.products, src.stores)
                return wh.place_sales(clean, dim_date, src.stores, src.depots, stock, deduped)

            with parts_in_memory(src.sales):
                sales_depot = s("sales_depot", placed, observed={"deduplicated_sales": deduped})

            def checked_fact() -> DataFrame:
                """The fact with its violations flagged before the only write, and rows without a known reference counted."""
                dims = {"dim_product": dim_product, "dim_store": dim_store, "dim_date": dim_date, "dim_depot": dim_depot,
                        "dim_stock": dim_stock.select("stock_id", "produced_on", "expires_on", "available_qty")}
                refs = validation.fact_references({n: self.checked(n, d).where("not violation") for n, d in dims.items()})
                rows, rules = wh.stocked_sales(sales_depot), validation.RULES["fact_sales"]
                with parts_in_memory(rows):
                    problems = validation.problem_values(rows, rules, refs)
                unknown = validation.unknown_references(problems)
                self.store.record("count", {name: "" for name in unknown}, self.fingerprint, unknown)
                return validation.flag_violations(rows, rules, refs, problems).withColumn("id_range", id_range())

            fact = s("fact_sales", checked_fact, ["violation", "month", "id_range"])
        except _StageSkipped:
            return None
        return Warehouse(dim_product=dim_product, dim_store=dim_store, dim_date=dim_date, dim_depot=dim_depot,
                         dim_stock=dim_stock.select("stock_id", "produced_on", "expires_on", "available_qty"),
                         fact=fact.select(*wh.FACT_COLUMNS), sales_depot=sales_depot.select(*wh.DEPOT_SALE_COLUMNS),
                         stock=stock, crosswalk=crosswalk, stage_paths=dict(self.paths), counts=self.counts())
