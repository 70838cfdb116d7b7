"""Ingesting the two source systems: declared schemas, source constraints, quarantine.

A relational source enforces keys, required columns, text widths and foreign
keys on insert.  Files do not, so ingestion checks every row against the same
rules and splits each table into accepted rows and quarantined rows, each
quarantined row carrying the reasons it failed.  Every input row lands in
exactly one of the two.

Scale: a repeated key is found with a partially aggregated ``groupBy(key)``
and joined back as a (usually tiny) set of keys, so a key held by millions of
rows never lands in one task; references are checked with ``lookup_join``
(broadcast when the parent is proven small, hot-key split otherwise).  The
flagged rows are written once, partitioned by status, and the accepted and
quarantined tables are the two partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import computed_once, lookup_join
from tillstar.schemas import DISCOUNT_WIDTH, NAME_WIDTH, STOCK_DATE_WIDTH
from tillstar.sources.storage import TableStore
from tillstar.sources.tables import read_table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class SourceRules:
    """The constraints one source table promises."""

    key: str
    required: tuple[str, ...] = ()
    text_widths: tuple[tuple[str, int], ...] = ()
    # column -> (referenced table, its key)
    references: tuple[tuple[str, str, str], ...] = ()


SALES_SYSTEM: dict[str, SourceRules] = {
    "src_products": SourceRules("product_id", ("product_id", "product_name", "price"),
                                (("product_name", NAME_WIDTH), ("manufacturer", NAME_WIDTH),
                                 ("category", NAME_WIDTH))),
    "src_stores": SourceRules("store_id", ("store_id", "store_name", "location"),
                              (("store_name", NAME_WIDTH), ("location", NAME_WIDTH))),
    "src_sales": SourceRules("sale_id", ("sale_id", "quantity", "amount", "sale_date"),
                             (("discount", DISCOUNT_WIDTH),),
                             (("product_id", "src_products", "product_id"),
                              ("store_id", "src_stores", "store_id"))),
}

INVENTORY_SYSTEM: dict[str, SourceRules] = {
    "inv_products": SourceRules("product_id", ("product_id", "product_name", "price")),
    "inv_depots": SourceRules("depot_id", ("depot_id", "location")),
    "inv_stock": SourceRules("stock_id", ("stock_id",),
                             (("produced_on", STOCK_DATE_WIDTH), ("expires_on", STOCK_DATE_WIDTH)),
                             (("product_id", "inv_products", "product_id"),
                              ("depot_id", "inv_depots", "depot_id"))),
}


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` held by more than one row (partial aggregation, no hot task)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)


def flag_rows(df: DataFrame, rules: SourceRules, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``reason`` (null when the row passes): the failed checks, comma-separated."""
    out = df
    checks: list[Column] = []
    for c in rules.required:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null {c}")))
    marker = "__repeated"
    repeated = computed_once(repeated_keys(df, rules.key).withColumn(marker, F.lit(True)))
    out = lookup_join(out, repeated, [rules.key], "left")
    checks.append(F.when(F.col(marker).isNotNull(), F.lit(f"repeated {rules.key}")))
    for c, width in rules.text_widths:
        checks.append(F.when(F.char_length(F.col(c)) > width, F.lit(f"{c} longer than {width}")))
    for c, table, parent_key in rules.references:
        found = f"__found_{c}"
        keys = (parents[table].select(F.col(parent_key).alias(c)).where(F.col(c).isNotNull()).distinct()
                .withColumn(found, F.lit(True)))
        out = lookup_join(out, keys, [c], "left")
        checks.append(F.when(F.col(c).isNotNull() & F.col(found).isNull(), F.lit(f"unknown {c}")))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    reason = F.when(F.size(reasons) > 0, F.array_join(reasons, ", "))
    return out.select(*df.columns, reason.alias("reason"))


@dataclass
class Ingested:
    """Accepted and quarantined rows of each table, as stored."""

    accepted: dict[str, DataFrame]
    quarantined: dict[str, DataFrame]


def ingest_system(spark: SparkSession, source_dir: str, rules: dict[str, SourceRules],
                  store: TableStore) -> Ingested:
    """Read each table with its declared schema (a mismatch raises), check it and store both parts.

    References are checked against the raw referenced tables, as the source
    system's own foreign keys would be.
    """
    raw = {name: read_table(spark, source_dir, name, verify=True) for name in rules}
    accepted: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    for name, table_rules in rules.items():
        flagged = flag_rows(raw[name], table_rules, raw)
        status = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
        path = store.write(f"ingest_{name}", flagged.withColumn("status", status), ["status"])
        columns = raw[name].columns
        accepted[name] = store.publish_part(f"{name}_accepted", path, "status", ACCEPTED, columns)
        quarantined[name] = store.publish_part(f"{name}_quarantine", path, "status", QUARANTINED,
                                               [*columns, "reason"])
    return Ingested(accepted, quarantined)
