"""Removing repeated sales.

A repeat is a sale equal to another on a set of key columns; the survivor of
each group is the one with the lowest ``sale_id``.  The survivor's remaining
columns are carried with ``min_by``, so the whole dedup is one hash aggregation:
one shuffle, no sort, and groups are spread over all tasks by the hash of every
key column (a hot product does not make a hot group, since amounts and outlets
differ).  Few sales repeat, so rows are shuffled before they are aggregated:
aggregating each input file first would hold nearly all of its rows in memory,
or on disk, and shrink nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sales are repeats when these are equal; the date is ignored, as the warehouse does.
UNDATED_KEY = ["product_id", "store_id", "quantity", "amount", "discount_pct"]
# The stricter key keeps equal sales on different days apart (raw amount and discount text).
DATED_RAW_KEY = ["product_id", "store_id", "quantity", "amount", "sale_date", "discount"]


def keep_lowest(df: DataFrame, key: list[str], id_col: str = "sale_id", together: list[str] | None = None) -> DataFrame:
    """One row per ``key`` group: the row with the lowest ``id_col``; columns in input order.

    Null key values group together.  Idempotent; output ids are a subset of input ids.  Rows with equal ``together``, some
    columns of the key, stay in one task, so that a join on these columns needn't shuffle them again.
    """
    others = [c for c in df.columns if c not in key and c != id_col]
    aggs = [F.min(id_col).alias(id_col)] + [F.min_by(c, id_col).alias(c) for c in others]
    return df.repartition(*(together or key)).groupBy(*key).agg(*aggs).select(*df.columns)


def dedup_sales(clean_sales: DataFrame) -> DataFrame:
    """Cleaned sales without repeats: one per product, outlet, quantity, amount and discount."""
    return keep_lowest(clean_sales, UNDATED_KEY)


def dedup_sales_dated(sales: DataFrame) -> DataFrame:
    """Rekeyed raw sales without repeats, equal sales on different days kept apart."""
    return keep_lowest(sales, DATED_RAW_KEY)
