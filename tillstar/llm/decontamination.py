"""Finding benchmark items inside documents by MinHash containment search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import SHINGLE, shingles, words
from tillstar.operators.joins import computed_once as kept

BROADCAST_ROWS = 2_000_000


def _small(rows: DataFrame) -> DataFrame:
    """Broadcast only what has been counted; a larger table is left to a shuffled join."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Each item's distinct shingles and its sketch: ``item_id, n_words, shingles, sketch``.

    Items are partitioned by size, in classes up to powers of two. A class keeps as many minimum hashes as make a
    document that holds ``threshold`` of an item's shingles hold one of them for certain: one more than can be missing
    from its largest item. An item of fewer than five words is one shingle of its own length.
    """
    split = items.select("item_id", words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    hashed = split.select("item_id", F.size("_words").alias("n_words"), shingles(F.col("_words")).alias("shingles"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    minima = F.floor((1 - threshold) * largest + 1e-9).cast("int") + 1
    return hashed.withColumn("sketch", F.slice(F.array_sort("shingles"), 1, minima))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The items that documents contain: ``doc_id, item_id, containment``, one row for each pair at or over ``threshold``.

    Containment is the share of an item's distinct five-word shingles that the document has too. A document is a
    candidate for an item if it has one of the item's minimum hashes. Its other shingles of the item are counted in the
    same pass over the documents, so that only hashes of shared shingles ever move, never texts. Items without words and
    null texts match nothing. Repeated rows of an id count once, with the highest containment.
    """
    sketches = kept(item_sketches(items, threshold).withColumn("_item", F.monotonically_increasing_id()))
    widths = [r[0] for r in sketches.where(F.col("n_words") < SHINGLE).select("n_words").distinct().collect()]
    marked = F.transform("shingles", lambda s: F.struct(s.alias("_hash"), F.array_contains("sketch", s).alias("_least")))
    searched = kept(sketches.select("_item", "item_id", F.size("shingles").alias("_size"), F.inline(marked)))
    own = shingles(words(F.col("text")))
    for width in widths:
        own = F.array_union(own, shingles(words(F.col("text")), width))
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), own.alias("_own"))  # before rows multiply
    streamed = numbered.select("doc_id", "_row", F.explode("_own").alias("_hash"))
    shared = streamed.join(_small(searched), "_hash").groupBy("_row", "doc_id", "_item", "item_id", "_size").agg(F.count("*").alias("_n"), F.bool_or("_least").alias("_candidate"))
    return (
        shared.where("_candidate").select("doc_id", "item_id", (F.col("_n") / F.col("_size")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def without_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, with their own columns."""
    found = kept(find_items(docs, items, threshold).select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(_small(found), docs["doc_id"].eqNullSafe(found["_id"]), "left_anti")
