"""Integrity checks that a relational store would enforce on insert.

Each check returns the violations as rows, so callers can count them, store
them in a quarantine table, or refuse to publish.  Every check is a single pass
over its table (several columns are checked at once by exploding an array of
findings), plus one join for foreign keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join

ROW_COLUMNS = ["table_name", "check", "row_id", "detail"]


def check_unique(df: DataFrame, key: list[str], check_name: str) -> DataFrame:
    """Key values held by more than one row: ``check, key_value, rows``.

    Composite values are joined with ``|``; rows with a null key part are not
    counted (a primary key also needs ``check_not_null``).
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.where(not_null).groupBy(*key).count().where(F.col("count") > 1)
            .select(F.lit(check_name).alias("check"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                    F.col("count").alias("rows")))


def check_foreign_key(child: DataFrame, table_name: str, column: str, parent: DataFrame,
                      parent_key: str, row_id: str) -> DataFrame:
    """Child rows whose non-null ``column`` names no ``parent_key`` of ``parent``."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    missing = lookup_join(child.where(F.col(column).isNotNull()), keys, [column], "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("check"),
                          F.col(row_id).cast("long").alias("row_id"),
                          F.col(column).cast("string").alias("detail"))


def _findings(df: DataFrame, table_name: str, row_id: str,
              tests: list[tuple[str, Column, Column]]) -> DataFrame:
    """Rows for each (check name, failed condition, detail text) that fails, in one pass."""
    found = F.array(*[F.when(failed, F.struct(F.lit(name).alias("check"), detail.alias("detail")))
                      for name, failed, detail in tests])
    return (df.select(F.col(row_id).cast("long").alias("row_id"),
                      F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f"))
            .select(F.lit(table_name).alias("table_name"), F.col("f.check").alias("check"),
                    "row_id", F.col("f.detail").alias("detail")))


def check_not_null(df: DataFrame, table_name: str, columns: list[str], row_id: str) -> DataFrame:
    """One row per row and required column that is null."""
    tests = [(c, F.col(c).isNull(), F.lit(None).cast("string")) for c in columns]
    return _findings(df, table_name, row_id, tests)


def check_width(df: DataFrame, table_name: str, row_id: str, text_limits: dict[str, int] | None = None,
                amount_limits: dict[str, int] | None = None) -> DataFrame:
    """Text longer than its limit (characters), or amounts whose cents value reaches the limit.

    ``detail`` is the length, or the amount rounded to cents, as text.
    """
    tests: list[tuple[str, Column, Column]] = []
    for c, limit in (text_limits or {}).items():
        n = F.char_length(F.col(c))
        tests.append((c, n > limit, n.cast("string")))
    for c, limit in (amount_limits or {}).items():
        cents = F.col(c).try_cast("decimal(38,2)")  # null for infinity and for amounts of over 36 digits
        over = F.coalesce(F.abs(cents) >= limit, F.abs(F.col(c)) >= limit)
        tests.append((c, over, F.coalesce(cents.cast("string"), F.col(c).cast("string"))))
    return _findings(df, table_name, row_id, tests)
