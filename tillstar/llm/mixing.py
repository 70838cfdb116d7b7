"""Mixing the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.ordering import running_total, slices_for
from tillstar.llm.text import uniform, word_count
from tillstar.operators.joins import computed_once as kept


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """How many words to take from each source: ``source, source_no, source_size, target``.

    The sources, in code-point order with null last, get ``weights`` in turn, and share ``share`` times all words in
    proportion to them. No target exceeds ``repeats`` times its source's size; what is over goes to the others by
    weight. The table has one row per source, so its windows stay small.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("_ratio", "source_no")
    capped, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(capped), F.lit(0))) / F.sum("_weight").over(rest)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
        .withColumn("_most", F.lit(float(repeats)) * F.col("source_size"))
        .withColumn("_ratio", F.col("_most") / F.col("_weight"))
        .withColumn("_level", level)
        # The first source, by size for its weight, that isn't used up sets the level for itself and all after it.
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "source_no", "_level"))).over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least("_most", F.col("_level") * F.col("_weight")), F.col("_most")))
        .select("source", "source_no", "source_size", "target")
    )


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, times``.

    Every source's documents queue in a shuffled order, ``repeats`` times over. A copy's virtual finish time is the
    number of the source's words up to its end, divided by the source's target. All copies are then sorted by finish
    time, and the mix ends where the budget, the sum of all targets, is reached. A source's words miss its target by
    about one document. The same documents and seed give the same mix.

    A null text has size 0, and documents without words are never taken. Rows that share a ``doc_id`` and source count
    as one document. An empty table gives no rows.
    """
    sizes = kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = kept(source_targets(sizes, weights, share, repeats))
    slices = slices_for(sizes.count())
    queued = (
        sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("_order", uniform(F.lit(seed), F.col("doc_id"), F.col("source")))
    )
    ends = running_total(queued, ["source_no"], "_order", ["doc_id"], F.col("size"), "_end", slices)
    copies = kept(
        ends.where((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", (F.col("_end") + F.col("_copy") * F.col("source_size")) / F.col("target"))
        .where("finish < 2").withColumn("_time", F.col("finish") / 2)
        .select("doc_id", "source_no", "size", "_copy", "_time", F.lit(0).alias("_all"))
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = (
        running_total(copies, ["_all"], "_time", ["source_no", "doc_id", "_copy"], F.col("size"), "_until", slices)
        .where(F.col("_until") <= budget)
        .groupBy("doc_id", "source_no").agg(F.count("*").alias("times"))
    )
    same = queued["doc_id"].eqNullSafe(taken["doc_id"]) & (queued["source_no"] == taken["source_no"])
    return queued.join(taken, same, "left").select(
        queued["doc_id"], queued["source"], "size", "source_size", "target", F.coalesce("times", F.lit(0)).alias("times")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``plan_mix`` takes it, with their own columns."""
    taken = plan_mix(docs, **options).where("times > 0")
    copies = taken.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"])
    return docs.join(copies, same).select(*(docs[c] for c in docs.columns))
