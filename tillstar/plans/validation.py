"""Validation of the warehouse tables before they are published.

A relational warehouse rejects bad rows on insert; Parquet accepts anything,
so the build checks every table first.  Each row gets one boolean,
``violation``, true when it fails any check: a null or repeated primary key, a
null required column, text over its declared width, or (for the fact) a
non-null reference missing from its dimension's valid rows.  A row failing
several checks counts once.  Repeated keys and missing references are first
found as a small set of values; only rules that it has values for are then
joined to the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.joins import computed_once, lookup_join
from tillstar.schemas import NAME_WIDTH


@dataclass(frozen=True)
class TableRules:
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    text_widths: tuple[tuple[str, int], ...] = ()
    extra_keys: tuple[tuple[str, ...], ...] = ()
    nullable: tuple[str, ...] = ()  # columns of a key that may be null


RULES: dict[str, TableRules] = {
    "dim_product": TableRules(("product_id",), ("product_name", "price"),
                              (("product_name", NAME_WIDTH), ("manufacturer", NAME_WIDTH),
                               ("category", NAME_WIDTH))),
    "dim_store": TableRules(("store_id",), ("store_name", "location"),
                            (("store_name", NAME_WIDTH), ("location", NAME_WIDTH))),
    "dim_date": TableRules(("date_id",), ("sale_date",), (), (("date_id", "month"),)),
    "dim_depot": TableRules(("depot_id",), ("location",), (("location", NAME_WIDTH),), (("location",),)),
    "dim_stock": TableRules(("stock_id",)),
    "fact_sales": TableRules(("sale_id", "stock_id"), ("quantity", "amount", "date_id"), nullable=("stock_id",)),
}

# The fact's references: column -> (dimension table, its key).
FACT_REFERENCES = {
    "product_id": ("dim_product", "product_id"),
    "store_id": ("dim_store", "store_id"),
    "date_id": ("dim_date", "date_id"),
    "depot_id": ("dim_depot", "depot_id"),
    "stock_id": ("dim_stock", "stock_id"),
}


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def problem_values(df: DataFrame, rules: TableRules, references: dict[str, DataFrame] | None = None) -> DataFrame:
    """Keys that several rows hold and references to nothing: ``rule, first, second, rows``.

    ``rule`` is ``key <number>`` or a referencing column; ``first`` and ``second`` hold the value.  Every row gives one
    entry for each rule, and each referenced key one more.  References are counted before they are shuffled, so a
    frequent value costs no more than a rare one.  Keys hardly repeat: they are shuffled first, as counts for each task's
    rows would fill its memory.
    """
    keys = {f"key {i}": key for i, key in enumerate((rules.key, *rules.extra_keys))}
    checked = {**keys, **{col: (col,) for col in references or {}}}
    whole = all(isinstance(df.schema[c].dataType, T.IntegralType) for columns in checked.values() for c in columns)
    kind = "long" if whole else "string"

    def entry(rule: str, *columns: str) -> Column:
        first, second = [*(F.col(c).cast(kind) for c in columns), F.lit(None).cast(kind)][:2]
        return F.struct(F.lit(rule).alias("rule"), first.alias("first"), second.alias("second"))

    def entries_for(rules: dict[str, tuple[str, ...]]) -> DataFrame:
        return df.select(F.inline(F.array(*(entry(rule, *columns) for rule, columns in rules.items()))),
                         F.lit(1).alias("rows"), F.lit(False).alias("known"))

    value = ["rule", "first", "second"]
    repeated = entries_for(keys).repartition(*value).groupBy(*value).agg(F.sum("rows").alias("rows")).where("rows > 1")
    if not references:
        return computed_once(repeated)
    entries = entries_for({col: (col,) for col in references})
    for col, parent in references.items():
        held = parent.select(F.inline(F.array(entry(col, parent.columns[0]))), F.lit(0).alias("rows"), F.lit(True).alias("known"))
        entries = entries.unionByName(held)
    counted = entries.groupBy(*value).agg(F.sum("rows").alias("rows"), F.bool_or("known").alias("known"))
    missing = counted.where(F.col("first").isNotNull() & ~F.col("known")).drop("known")
    return computed_once(repeated.unionByName(missing))


def flag_violations(df: DataFrame, rules: TableRules, references: dict[str, DataFrame] | None = None,
                    problems: DataFrame | None = None) -> DataFrame:
    """``df`` with a boolean ``violation`` column; ``problems`` are its ``problem_values``, if known already."""
    if problems is None:
        problems = problem_values(df, rules, references)
    found = {r["rule"] for r in problems.select("rule").distinct().collect()}
    conds: list[Column] = []
    out = df

    def mark(rule: str, columns: tuple[str, ...], null_safe: bool) -> None:
        """Add a condition for the rows that hold one of the rule's values; most rules have none, and need no join."""
        nonlocal out
        if rule in found:
            values = problems.where(F.col("rule") == rule).select(
                *(F.col(v).cast(df.schema[c].dataType).alias(c) for v, c in zip(("first", "second"), columns)),
                F.lit(True).alias(f"__{rule}"))
            out = lookup_join(out, values, list(columns), "left", null_safe=null_safe)
            conds.append(F.col(f"__{rule}").isNotNull())

    for i, key in enumerate((rules.key, *rules.extra_keys)):
        conds.append(_any([F.col(k).isNull() for k in key if k not in rules.nullable]))
        mark(f"key {i}", key, bool(rules.nullable))
    for col in references or {}:
        mark(col, (col,), False)
    conds += [F.col(c).isNull() for c in rules.required]
    conds += [F.coalesce(F.char_length(F.col(c)) > w, F.lit(False)) for c, w in rules.text_widths]
    helpers = [c for c in out.columns if c.startswith("__")]
    return out.withColumn("violation", _any(conds)).drop(*helpers)


def fact_references(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimension key columns the fact's references must find."""
    return {col: tables[dim].select(key) for col, (dim, key) in FACT_REFERENCES.items()}


def count_violations(flagged: DataFrame) -> tuple[int, int]:
    """(rows, rows with a violation) in one aggregation."""
    r = flagged.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("violation"), 1)).alias("v")).first()
    return int(r["n"]), int(r["v"])


def unknown_references(problems: DataFrame) -> dict[str, int]:
    """Rows of the fact that refer to nothing, for each referencing column, from its ``problem_values``."""
    rows = {r["rule"]: int(r["n"]) for r in problems.groupBy("rule").agg(F.sum("rows").alias("n")).collect()}
    return {f"unknown_{col}": rows.get(col, 0) for col in FACT_REFERENCES}


def repeated_sale_rows(fact: DataFrame) -> int:
    """Rows of the fact whose ``sale_id`` other rows have too."""
    return int(fact.select("sale_id").repartition("sale_id").groupBy("sale_id").count().where(F.col("count") > 1).agg(F.sum("count").alias("n")).first()["n"] or 0)
