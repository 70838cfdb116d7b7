"""Repeatable sampling and the planting of copies used to exercise deduplication.

A row's place in the sample is decided by a 64-bit hash of the seed and its
id, so the same seed and input give the same rows however the input is split
into partitions.  Taking the n smallest hashes runs as a distributed top-n:
each task keeps n candidates and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """``min(n, rows)`` distinct rows, each row equally likely, chosen by ``seed``."""
    order = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    return df.orderBy(order, F.col(id_col)).limit(int(n))


def _renumbered(sample: DataFrame, base: DataFrame, id_col: str, new_col: str) -> DataFrame:
    """Give the (at most n) sampled rows ids max+1, max+2, ... in ascending old-id order."""
    top = base.select(F.max(id_col)).scalar()
    # The window spans only the sample, whose size is the caller's n.
    rank = F.row_number().over(Window.orderBy(F.col(id_col)))
    return sample.withColumn(new_col, (top + rank).cast("long"))


def inject_duplicates(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """All rows of ``df`` plus copies of ``n`` sampled rows under new ids above the maximum."""
    copies = _renumbered(sample_rows(df, n, seed, id_col), df, id_col, "__new_id")
    copies = copies.withColumn(id_col, F.col("__new_id")).drop("__new_id")
    return df.unionByName(copies.select(*df.columns))


def relabel_sample(df: DataFrame, n: int, seed: int, id_col: str, original_col: str) -> DataFrame:
    """Every row, with ``n`` sampled rows moved to new ids above the maximum; ``original_col`` keeps the old id."""
    picked = _renumbered(sample_rows(df, n, seed, id_col).select(id_col), df, id_col, "__new_id")
    joined = df.join(F.broadcast(picked), id_col, "left")
    return joined.select(F.coalesce(F.col("__new_id"), F.col(id_col)).alias(id_col),
                         F.col(id_col).alias(original_col),
                         *[c for c in df.columns if c != id_col])
