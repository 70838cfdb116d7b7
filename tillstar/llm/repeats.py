"""Removing passages that occur earlier in the corpus: what exact deduplication by words and by bytes share.

A window is ``width`` consecutive tokens of one document. Comparing all windows of a corpus would move many times its
size, so each window is represented by its anchor: of the ``gram`` tokens long pieces in it, the one with the lowest hash.
Equal windows have equal anchors in equal places. A run of neighbouring windows with one anchor is a segment.

A piece that stands in very many documents would bring all their different segments to one task. Frequent pieces are
counted first, and a window takes its anchor from its other pieces. A window that has only frequent pieces gets a second
anchor, and its segment meets those with the same tokens from one anchor to the other.

1. Every task lists its segments by hashes, and marks those that equal an earlier one of the task.
2. Segments meet by anchor. Those that equal an earlier one are marked. An anchor left with different segments may still
   have windows in common, so the text of these segments is fetched.
3. An index of these segments finds the windows that occur earlier.
4. All marks are joined to the documents, and the tokens they cover are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import Rolling, pieces
from tillstar.operators.joins import computed_once as kept

DOCS_PER_BUCKET, SEGMENTS_PER_SHARD, PIECE = 4_000, 8_000, 2 << 20
#: A piece is frequent from about this many occurrences; one of SAMPLED is counted. Pieces are told apart by leading bits.
FREQUENT, SAMPLED, LEADING = 4_096, 128, 22
FIELDS = {"anchor": "<u8", "segment": "<u8", "doc": "<i8", "text": "<i4", "start": "<u4", "count": "<u2", "at": "<u2"}
#: Documents may share an id: the hash of its text tells which of them a mark belongs to.
DOCUMENT = ["doc_id", "text_id"]
MARK = "doc_id long, text_id int, start long, count int"


@dataclass(frozen=True)
class Unit:
    """What a token is. ``tokens`` gives, for a batch's texts, a number for each token and where each text starts."""

    width: int
    gram: int
    same_doc: bool  # whether an earlier window of the same document counts
    tokens: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def frequent_grams(unit: Unit, texts: DataFrame) -> np.ndarray:
    """For each value of a gram's leading bits, whether a frequent gram has it.

    The grams are counted in a random sample of all places. It only decides which anchors are used, not what is found.
    """
    share, least = 1 / SAMPLED, max(2, FREQUENT // SAMPLED)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                grams = Rolling(unit.tokens(piece["text"])[0]).windows(unit.gram)
                gram, n = np.unique(grams[draw.random(len(grams), np.float32) < share], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    counted = texts.select("text").mapInArrow(listed, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    leading = counted.where(F.col("n") >= least).select(F.shiftrightunsigned("gram", 64 - LEADING).alias("leading")).distinct()
    frequent = np.zeros(1 << LEADING, bool)
    frequent[leading.toPandas()["leading"].to_numpy(np.int64)] = True
    return frequent


def find_segments(unit: Unit, texts: pa.Array, ids: np.ndarray, text_ids: np.ndarray, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of all texts, as arrays of ``FIELDS``; ``at`` is the anchor's place in the segment."""
    tokens, first = unit.tokens(texts)
    if len(tokens) < unit.width:
        return {k: np.zeros(0, kind) for k, kind in FIELDS.items()}
    rolling = Rolling(tokens)
    grams = rolling.windows(unit.gram)
    place = np.uint64((1 << len(grams).bit_length()) - 1)

    def lowest(order: np.ndarray) -> np.ndarray:
        return lowest_in_window((order & ~place) | np.arange(len(grams), dtype=np.uint64), unit.width - unit.gram + 1)

    best = lowest((grams >> np.uint64(1)) | (frequent[grams >> np.uint64(64 - LEADING)].astype(np.uint64) << np.uint64(63)))
    anchor = (best & place).astype(np.int64)
    only_frequent = best >> np.uint64(63) == 1
    second = np.where(only_frequent, (lowest(~grams) & place).astype(np.int64), anchor) if only_frequent.any() else anchor
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    window = np.flatnonzero(doc[: len(anchor)] == doc[unit.width - 1 :])
    anchor, second = anchor[window], second[window]
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(second) != 0) | (np.diff(window) != 1))) if len(window) else np.zeros(0, np.int64)
    start, count, anchor, second = window[new], np.diff(np.append(new, len(window))), anchor[new], second[new]
    key = rolling.slices(np.minimum(anchor, second), np.maximum(anchor, second) + unit.gram)
    found = key, rolling.slices(start, start + count + unit.width - 1) + (anchor - start).astype(np.uint64), ids[doc[start]], text_ids[doc[start]], start - first[doc[start]], count, anchor - start
    return {k: x.astype(kind) for (k, kind), x in zip(FIELDS.items(), found)}


def equals_earlier(unit: Unit, rows: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each segment equals one that comes earlier in the corpus."""
    order = np.lexsort([rows["start"], rows["doc"], rows["segment"]])
    segment, doc, start = (rows[k][order] for k in ("segment", "doc", "start"))
    first = np.searchsorted(segment, segment)
    later = doc > doc[first]
    if unit.same_doc:
        later |= (doc == doc[first]) & (start > start[first])
    found = np.zeros(len(order), bool)
    found[order] = later
    return found


def _pack(rows: dict[str, np.ndarray], chosen: np.ndarray) -> bytes:
    return b"".join(x[chosen].tobytes() for x in rows.values())


def _unpack(blobs: list[bytes]) -> dict[str, np.ndarray]:
    size, parts = sum(np.dtype(kind).itemsize for kind in FIELDS.values()), {k: [np.zeros(0, kind)] for k, kind in FIELDS.items()}
    for blob in blobs:
        at, n = 0, len(blob) // size
        for k, kind in FIELDS.items():
            parts[k].append(np.frombuffer(blob, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return {k: np.concatenate(x) for k, x in parts.items()}


def _marks(unit: Unit, docs: DataFrame) -> DataFrame:
    """Steps 1 and 2: ``doc_id, text_id, start, count, at, anchor`` for segments; ``anchor`` is null for those that occur earlier."""
    buckets = max(8, docs.count() // DOCS_PER_BUCKET)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_grams(unit, docs))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                rows = find_segments(unit, piece["text"], piece["doc_id"].to_numpy(), piece["text_id"].to_numpy(), frequent.value)
                done = equals_earlier(unit, rows)
                # Segments to compare go where their anchor belongs, marked ones anywhere.
                bucket = np.where(done, rows["segment"] + rows["start"] + rows["doc"].view(np.uint64), rows["anchor"]) % np.uint64(buckets)
                order = np.lexsort([done, bucket])
                cuts = np.flatnonzero(np.append(True, (np.diff(bucket[order]) != 0) | (np.diff(done[order].view(np.int8)) != 0))) if len(order) else []
                chosen = np.split(order, cuts[1:]) if len(order) else []
                yield pa.RecordBatch.from_arrays([pa.array([int(bucket[c[0]]) for c in chosen], pa.int64()), pa.array([bool(done[c[0]]) for c in chosen], pa.bool_()), pa.array([_pack(rows, np.sort(c)) for c in chosen], pa.binary())], ["bucket", "done", "packed"])

    def met(table: pa.Table) -> pa.Table:
        done, packed = np.array(table["done"].to_pylist(), bool), table["packed"].to_pylist()
        rows = _unpack([p for p, d in zip(packed, done) if not d])
        earlier = equals_earlier(unit, rows)
        left = np.flatnonzero(~earlier)
        pairs = np.unique(np.stack([rows["anchor"][left], rows["segment"][left]], 1), axis=0)
        anchors, variants = np.unique(pairs[:, 0], return_counts=True)
        open_ = left[np.isin(rows["anchor"][left], anchors[variants > 1])]
        marked = _unpack([p for p, d in zip(packed, done) if d])
        out = {k: np.concatenate([marked[k], rows[k][earlier], rows[k][open_]]) for k in FIELDS}
        settled = np.arange(len(out["doc"])) < len(out["doc"]) - len(open_)
        return pa.table({"doc_id": out["doc"], "text_id": out["text"], "start": out["start"].astype(np.int64), "count": out["count"].astype(np.int32), "at": out["at"].astype(np.int32), "anchor": pa.array(out["anchor"].view(np.int64), mask=settled)})

    return docs.mapInArrow(listed, "bucket long, done boolean, packed binary").groupBy("bucket").applyInArrow(met, f"{MARK}, at int, anchor long")


def removed_spans(unit: Unit, docs: DataFrame, compare: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``doc_id, text, spans``: the documents with the starts and counts of their windows that occur earlier.

    ``compare`` does step 3. It gets the documents' ``text`` with their open ``segments`` (``start, count, at, anchor``) and
    the number of shards to cut them into by anchor, and returns ``MARK`` for windows that occur earlier. Documents without an
    id have no spans.
    """
    every = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("text_id"))
    texts = every.where("doc_id is not null")
    marks = kept(_marks(unit, texts))
    unsettled = marks.where("anchor is not null")
    shards = max(1, unsettled.count() // SEGMENTS_PER_SHARD)
    segments = unsettled.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "count", "at", "anchor")).alias("segments"))
    found = compare(texts.join(segments, DOCUMENT), shards)
    marked = marks.where("anchor is null").select(*DOCUMENT, "start", "count").unionByName(found)
    spans = marked.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    # In this order, Spark sees that both joins exchange the same texts and does it once.
    return every.where("doc_id is null").unionByName(texts.join(spans, DOCUMENT, "left"), allowMissingColumns=True)


def covered(unit: Unit, spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which tokens of the texts that start at ``first`` lie in a window of their spans."""
    change = np.zeros(first[-1] + 1, np.int64)
    flat = spans.flatten()
    if len(flat):
        doc = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        start, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        begin = np.minimum(first[doc] + start, first[doc + 1])
        np.add.at(change, begin, 1)
        np.add.at(change, np.minimum(begin + count + unit.width - 1, first[doc + 1]), -1)
    return np.cumsum(change[:-1]) > 0

