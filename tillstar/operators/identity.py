"""Record identity: canonical ids for duplicate records, and repointing references.

Duplicate catalogue or outlet records share a natural key (all attributes
equal, null equal to null).  Each group keeps one canonical id, by default its
lowest.  The group's id and size come from one aggregation (partial, so a large
group costs no skewed task) and are joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join

PRODUCT_KEY = ["product_name", "price", "manufacturer", "category"]
STORE_KEY = ["store_name", "location"]


def canonical_ids(records: DataFrame, id_col: str, key: list[str], pick: str = "min") -> DataFrame:
    """Every record with ``canonical_id`` (lowest, or highest with ``pick='max'``, id of
    its natural-key group) and ``group_size``.  Nulls in the key group together.
    """
    agg = {"min": F.min, "max": F.max}[pick]
    groups = records.groupBy(*key).agg(agg(id_col).alias("canonical_id"),
                                       F.count(F.lit(1)).alias("group_size"))
    return lookup_join(records, groups, key, "inner", null_safe=True)


def id_map(records: DataFrame, id_col: str, key: list[str], pick: str = "min") -> DataFrame:
    """Pairs ``(id_col, canonical_id)`` for records whose canonical id differs from their own.

    Only these pairs change a reference, so repointing joins against this much
    smaller table; ids missing from it stay as they are.
    """
    return (canonical_ids(records, id_col, key, pick)
            .where(F.col(id_col) != F.col("canonical_id"))
            .select(id_col, "canonical_id"))


def survivors(records: DataFrame, id_col: str, key: list[str]) -> DataFrame:
    """One record per natural-key group: the one with the lowest id, columns unchanged.

    When the key covers every other column (as for catalogue and outlet
    records) the survivor is fully described by the group and its minimum id, so
    one partial aggregation suffices.  Otherwise the surviving ids are joined
    back to pick the rows (ids are unique).
    """
    keep = records.groupBy(*key).agg(F.min(id_col).alias(id_col))
    if set(records.columns) == set(key) | {id_col}:
        return keep.select(*records.columns)
    return lookup_join(records, keep.select(id_col), [id_col], "inner")


def repoint(df: DataFrame, column: str, mapping: DataFrame, map_from: str, map_to: str = "canonical_id"
            ) -> DataFrame:
    """Replace ``column`` by ``mapping``'s ``map_to`` where it matches ``map_from``.

    A null or unmatched value stays as it is; rows are never added or removed
    (``mapping`` holds each ``map_from`` value at most once).  Column order kept.
    """
    m = mapping.select(F.col(map_from).alias("__from"), F.col(map_to).alias("__to"))
    joined = lookup_join(df.withColumn("__from", F.col(column)), m, ["__from"], "left")
    return joined.select(*[F.coalesce(F.col("__to"), F.col(column)).alias(column) if c == column
                           else F.col(c) for c in df.columns])
