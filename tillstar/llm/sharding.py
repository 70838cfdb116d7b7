"""A uniform shuffle of a corpus into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.ordering import running_total, slices_for
from tillstar.llm.text import uniform
from tillstar.operators.joins import computed_once as kept


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, for any number of balls; numpy's own draw ends at a billion."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * (good / total)
    spread = 12 * (mean * (bad / total) * max(1.0, (total - drawn) / max(1, total - 1))) ** 0.5 + 30
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    odds = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(odds)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1], "right"))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard, distributed as in a uniform shuffle of all rows.

    Row sums are the blocks' sizes. Column sums, the shards' sizes, differ by at most one.
    """
    rng = np.random.default_rng(seed)
    rows = sum(blocks)
    room = [rows // shards + (j < rows % shards) for j in range(shards)]
    matrix = []
    for size in blocks:
        left, free, sent = size, sum(room), []
        for j in range(shards):
            free -= room[j]
            sent.append(draw_hypergeometric(rng, room[j], free, left))
            left -= sent[-1]
        room = [a - b for a, b in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, from 0 without gaps).

    Rows are permuted within blocks, dealt to the shards by the communication matrix of the blocks' sizes, and
    permuted again within each shard. The driver handles one count per block; there are as many blocks as rows in a
    block. Shard sizes differ by at most one row. Rows may repeat or have null values, ids included; each gets a slot
    of its own. The same rows and seed give the same shards. Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    copy = Window.partitionBy("doc_id").orderBy(F.xxhash64(*(c for c in docs.columns if c != "doc_id")))
    ids = kept(docs.select("doc_id", F.row_number().over(copy).alias("_copy")))
    blocks = slices_for(ids.count())
    blocked = ids.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_copy"), F.lit(blocks)).cast("int"))
    sizes = {r["_block"]: r["count"] for r in blocked.groupBy("_block").count().collect()}
    matrix = communication_matrix([sizes.get(i, 0) for i in range(blocks)], shards, seed)
    bounds = docs.sparkSession.createDataFrame([(i, [int(x) for x in np.cumsum(sent)]) for i, sent in enumerate(matrix)], "_block int, _ends array<bigint>")
    local = Window.partitionBy("_block").orderBy(uniform(F.lit(seed + 1), F.col("doc_id"), F.col("_copy")), "doc_id", "_copy")
    dealt = kept(
        blocked.withColumn("_place", F.row_number().over(local))
        .join(bounds, "_block")
        .select("doc_id", "_copy", F.size(F.filter("_ends", lambda end: end < F.col("_place"))).alias("shard"))
        .withColumn("_order", uniform(F.lit(seed + 2), F.col("doc_id"), F.col("_copy")))
    )
    placed = running_total(dealt, ["shard"], "_order", ["doc_id", "_copy"], F.lit(1), "slot", blocks).select(F.col("doc_id").alias("_id"), F.col("_copy").alias("_no"), "shard", (F.col("slot") - 1).alias("slot"))
    numbered = docs.select("doc_id", F.row_number().over(copy).alias("_copy"), F.struct(*docs.columns).alias("_row"))
    same = numbered["doc_id"].eqNullSafe(placed["_id"]) & (numbered["_copy"] == placed["_no"])
    return numbered.join(placed, same).select("_row.*", "shard", "slot")
