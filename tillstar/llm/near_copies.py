"""Documents that are near copies of each other: a join on the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.text import SHINGLE, Rolling, mix, pieces, split_words, utf8, word_hashes
from tillstar.operators.joins import computed_once as kept

BLOCK = 500  # documents whose pairs are checked in one task
COLUMNS = 4_096  # n-grams counted at once


def bands_and_rows(threshold: float, recall: float) -> tuple[int, int]:
    """The fewest bands that find a pair at ``threshold`` with a chance of ``recall``, for as many rows as 128 hashes allow.

    A band agrees with chance threshold ** rows, so more rows let fewer unlike pairs through and need more bands.
    """
    best = 128, 1
    for rows in range(1, 17):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        if bands * rows <= 128:
            best = bands, rows
    return best


def text_shingles(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and where each text's begin. A shorter text is one shingle of all its words."""
    data, offsets = utf8(texts)
    starts, ends, first = split_words(data, offsets)
    rolling = Rolling(word_hashes(data, starts, ends))
    counts = np.diff(first)
    made = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    until = np.cumsum(made)
    at = np.arange(until[-1] if len(until) else 0) + np.repeat(first[:-1] - until + made, made)
    stop = np.minimum(at + width, np.repeat(first[1:], made))
    return rolling.slices(at, stop), np.append(0, until)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``threshold``, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros(len(held), np.int64)
    shared[held > 1] = np.arange((held > 1).sum())
    owner, column = owner[held[column] > 1], shared[column[held[column] > 1]]  # n-grams of one set alone are in no intersection
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int((held > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, column[b - 1] + 1 - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_key, bands``: a key shared by equal texts, and one hash for each band of MinHash rows."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, bands * rows, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 2 << 20):
                hashed, starts = text_shingles(piece["text"])
                worded = np.diff(starts) > 0
                signed = np.zeros((piece.num_rows, bands), np.uint64)
                for band in range(bands if len(hashed) else 0):
                    for row in range(rows):
                        lowest = np.minimum.reduceat(hashed * factors[band * rows + row], starts[:-1][worded])
                        signed[worded, band] = mix(signed[worded, band] ^ lowest)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(worded * bands)), pa.int32()), pa.array(signed[worded].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["text_key"], lists], ["doc_id", "text_key", "bands"])

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.md5("text").alias("text_key"))
    return keyed.mapInArrow(sign, "doc_id long, text_key string, bands array<long>")


def _check_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """For each distinct text, the links found in each task: ``node, links, lowest``.

    ``members`` has the texts of each candidate group. A group of more than ``BLOCK`` texts is cut into blocks, and each
    two blocks meet in a task of their own; small groups share tasks. ``links`` counts the documents that are linked,
    ``lowest`` names the lowest text that chains of links reach within the task.
    """

    def check(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group", "ascending"), ("node", "ascending")]).combine_chunks()
        first = np.append(True, (np.diff(rows["group"].to_numpy()) != 0) | (np.diff(rows["node"].to_numpy()) != 0))
        rows = rows.filter(pa.array(first)).combine_chunks()  # rows that repeat are in ``copies`` already
        hashed, starts = text_shingles(rows["text"])
        sets = [np.unique(hashed[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        group, node, copies, block = (rows[c].to_numpy() for c in ("group", "node", "copies", "block"))
        left, right = rows["left"][0].as_py(), rows["right"][0].as_py()
        links, lowest = np.zeros(len(node), np.int64), node.copy()
        edges = np.flatnonzero(np.append(True, np.diff(group) != 0))
        for a, b in zip(edges, np.append(edges[1:], len(node))):
            linked = similar(sets[a:b], threshold)
            np.fill_diagonal(linked, False)
            if left != right:
                linked &= block[a:b, None] != block[None, a:b]
            links[a:b] = linked @ copies[a:b]
            names, before = node[a:b], None
            np.fill_diagonal(linked, True)
            while before is None or (names != before).any():
                before, names = names, np.where(linked, names[None, :], np.iinfo(np.int64).max).min(1)
            lowest[a:b] = names
        return pa.table({"node": node, "links": links, "lowest": lowest})

    sizes = members.groupBy("group").count()
    total = members.count()
    cut = kept(sizes.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).select(F.col("group").alias("_group"), "blocks"))
    packs = max(1, total // BLOCK)
    blocked = members.join(cut, F.col("group") == F.col("_group")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = (
        blocked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("block", "_other")).withColumn("right", F.greatest("block", "_other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs))).otherwise(-1 - F.col("group")))
    )
    return met.select("task", "left", "right", "group", "node", "copies", "block", "text").groupBy("task", "left", "right").applyInArrow(check, "node long, links long, lowest long")


def near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Classes of near copies, one row for each row of ``docs``: ``doc_id, class_id, links``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least ``threshold``.
    ``links`` counts a document's links to others, and ``class_id`` is the lowest ``doc_id`` that it reaches over links.

    Equal texts are first made one. MinHash signatures are cut into bands, and texts that agree on a band become
    candidates; the number of bands finds a pair at the threshold with a chance of ``recall``. Candidates that hang
    together are then checked in full, every pair of them, so most pairs that no band found are found as well.

    Documents without words, and null texts, link to nothing. Rows with a null ``doc_id`` get a null class and no links.
    Rows that repeat an id and its text are documents of their own, linked to each other.
    """
    signed = kept(_signatures(docs, *bands_and_rows(threshold, recall)))
    worded = signed.where((F.size("bands") > 0) & F.col("doc_id").isNotNull())
    texts = kept(worded.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.min_by("bands", "doc_id").alias("bands")))
    bands = texts.select("node", F.posexplode("bands").alias("band", "value"))
    leaders = bands.groupBy("band", "value").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = components(bands.join(leaders, ["band", "value"]).select("a", F.col("node").alias("b")))
    members = groups.join(texts.select("node", "copies"), "node").select(F.col("node"), F.col("component").alias("group"), "copies")
    checked = kept(_check_pairs(docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(kept(members), "node"), threshold))
    classes = components(checked.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    linked = checked.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node", "left").select("node", "links", "component")
    known = kept(texts.select("text_key", "node", "copies").join(linked, "node", "left").select(F.col("text_key").alias("_key"), F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    own = signed.select("doc_id", F.when((F.size("bands") > 0) & F.col("doc_id").isNotNull(), F.col("text_key")).alias("text_key"))
    return own.join(known, F.col("text_key") == F.col("_key"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def without_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, the one with the lowest id, with all rows of that id; documents with null ids stay."""
    dropped = kept(near_copies(docs, threshold).where("class_id < doc_id").select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
