"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors lie in buckets of like label and length, each with sorted lists of the normed coordinates. An anchor that needs a
certain score can only get it from vectors whose coordinates lie in a range around its own. The ranges of its largest
coordinates are looked up in the lists and intersected; only vectors that are left are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.operators.joins import computed_once as kept

BUCKET_VALUES = 1 << 20  # vector components in a bucket, about
ANCHORS = 2_000  # anchors that travel together, about
TOGETHER = 128  # anchors compared at once
FOCUS = 3  # coordinates of an anchor whose lists are searched
FIRST = 256  # rows of a bucket that give an anchor without a threshold its first one
SHARES = 64  # tasks that list which anchors meet which buckets
LOWEST, HIGHEST = -(1 << 62), 1 << 62
PACKED = "no long, dim int, labels array<long>, least double, most double, data binary"
FOUND = "anchor long, anchor_id long, want_id long, want_score long, vec_id long, score long"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``label``, ``vector`` and ``reach`` as blocks of one dimension, each a single row."""
    made = TaskContext.get().partitionId() << 32
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for dim in np.unique(dims):
            same, step = batch.filter(pa.array(dims == dim)), max(1, BUCKET_VALUES // int(dim))
            for part in (same.slice(at, step) for at in range(0, same.num_rows, step)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
                    out.write_batch(part)
                reach = part["reach"].to_numpy()
                row = {"no": made, "dim": int(dim), "labels": pc.unique(part["label"]).to_pylist(), "least": reach.min(), "most": reach.max(), "data": sink.getvalue().to_pybytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("no", pa.int64()), ("dim", pa.int32()), ("labels", pa.list_(pa.int64())), ("least", pa.float64()), ("most", pa.float64()), ("data", pa.binary())]))
                made += 1


def _unpacked(data: bytes) -> tuple[pa.Table, np.ndarray]:
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    return table, pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)


class Bucket:
    """Vectors of like length, and for each coordinate the order of the normed vectors along it."""

    def __init__(self, data: bytes):
        table, self.vectors = _unpacked(data)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        real = self.vectors.astype(float)
        lengths = np.linalg.norm(real, axis=1)
        self.longest, self.largest = lengths.max(), np.abs(real).max()
        self.normed = real / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        if f not in self.lists:
            order = np.argsort(self.normed[:, f])
            self.lists[f] = order, self.normed[order, f]
        return self.lists[f]

    def possible(self, anchor: np.ndarray, least: int) -> np.ndarray:
        """The rows that can score ``least`` or more with ``anchor``.

        Seen from one coordinate, two vectors are no nearer than the angles of that coordinate: so those may differ by no
        more than the angle that the score allows.
        """
        length = float(np.linalg.norm(anchor))
        if least <= 0 or not length * self.longest:
            return np.arange(len(self.ids)) if least <= 0 else np.zeros(0, int)
        cosine = least / (length * self.longest)
        if cosine > 1 + 1e-9:
            return np.zeros(0, int)
        allowed, ranges = math.acos(min(cosine, 1.0)) + 1e-6, []
        for f in np.argsort(-np.abs(anchor))[:FOCUS]:
            order, values = self.by_coordinate(int(f))
            own = math.acos(max(-1.0, min(1.0, anchor[f] / length)))
            low, high = math.cos(min(math.pi, own + allowed)) - 1e-9, math.cos(max(0.0, own - allowed)) + 1e-9
            first, last = np.searchsorted(values, low, "left"), np.searchsorted(values, high, "right")
            ranges.append((last - first, f, low, high, order[first:last]))
        ranges.sort(key=lambda r: r[0])
        rows = ranges[0][4]
        for _, f, low, high, _ in ranges[1:]:
            rows = rows[(self.normed[rows, f] >= low) & (self.normed[rows, f] <= high)]
        return rows


def best_in_bucket(asked: pa.Table, vectors: np.ndarray, bucket: Bucket, same: bool, k: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its ``wants``, the ``k`` best rows within the wanted scores: anchor row, want, ids, scores.

    ``same`` asks for rows of the anchor's label, otherwise those of other labels count. Rows with the anchor's id don't.
    """
    exact = np.float64 if float(np.abs(vectors).max()) * bucket.largest * vectors.shape[1] < 2**53 else np.int64
    ids, labels, wants = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), asked["wants"].to_pylist()

    def scores(at: slice, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score = (vectors[at].astype(exact) @ bucket.vectors[rows].astype(exact).T).astype(np.int64)
        fits = ((labels[at, None] == bucket.labels[rows]) == same) & (ids[at, None] != bucket.ids[rows])
        return score, fits

    for start in range(0, len(ids), TOGETHER):
        at = slice(start, min(start + TOGETHER, len(ids)))
        least = np.array([min((w["least"] for w in wants[i]), default=HIGHEST) for i in range(at.start, at.stop)])
        most = np.array([max((w["most"] for w in wants[i]), default=LOWEST) for i in range(at.start, at.stop)])
        if (least == LOWEST).any():
            score, fits = scores(at, np.arange(min(FIRST, len(bucket.ids))))
            for i in np.flatnonzero(least == LOWEST):
                seen = {int(v): int(s) for v, s in zip(bucket.ids[: score.shape[1]][fits[i]], score[i][fits[i]])}
                if len(seen) >= k:
                    least[i] = sorted(seen.values())[-k]
        rows = np.unique(np.concatenate([bucket.possible(vectors[i].astype(float), least[i - start]) for i in range(at.start, at.stop)]))
        score, fits = scores(at, rows)
        a, r = np.nonzero(fits & (score >= least[:, None]) & (score <= most[:, None]))
        found, value = bucket.ids[rows[r]], -score[a, r]
        order = np.lexsort([found, value, a])
        a, found, value = a[order], found[order], value[order]
        new = np.append(True, (np.diff(a) != 0) | (np.diff(found) != 0) | (np.diff(value) != 0))[: len(a)]  # repeated rows count once
        a, found, value = a[new], found[new], value[new]
        ends = np.searchsorted(a, np.arange(at.stop - at.start + 1))
        for i in range(at.stop - at.start):
            own, value_i = found[ends[i] : ends[i + 1]], value[ends[i] : ends[i + 1]]
            for w, want in enumerate(wants[start + i]):
                first, last = np.searchsorted(value_i, -want["most"], "left"), np.searchsorted(value_i, -want["least"], "right")
                last = min(last, first + k)
                if last > first:
                    yield start + i, want["id"], want["most"], own[first:last], -value_i[first:last]


def _searched(same: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        no, bucket = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["bucket"][i].as_py() != no:  # the next pairs mostly have the same one
                    no, bucket = batch["bucket"][i].as_py(), Bucket(batch["stored"][i].as_py())
                asked, vectors = _unpacked(batch["asked"][i].as_py())
                names, ids = asked["anchor"].to_numpy(), asked["vec_id"].to_numpy()
                found = list(best_in_bucket(asked, vectors, bucket, same, k))
                if found:
                    times = [len(f[3]) for f in found]
                    rows = np.array([f[0] for f in found])
                    columns = [names[rows], ids[rows], np.array([f[1] for f in found]), np.array([f[2] for f in found])]
                    columns = [*(np.repeat(c, times) for c in columns), *(np.concatenate([f[j] for f in found]) for j in (3, 4))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "anchor_id", "want_id", "want_score", "vec_id", "score"])

    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``k`` best rows of the same label, the ``k`` hardest negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (arrays of integers, as from ``vector_search.quantized``); rows with a
    null in any of them or an empty vector take no part. A negative has another label and scores at most as much as the
    positive and at least ``percent`` of it. Higher inner products come first, ties by smaller id. Only vectors of one
    dimension are compared, and rows with the anchor's own id never; rows that repeat count once. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = vectors.where("vec_id is not null and label is not null and size(vector) > 0").select("vec_id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("_asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    counts = rows.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0)), F.count_if("_asks")).first()
    cuts = rows.withColumn("reach", length).repartitionByRange(max(1, math.ceil(counts[0] / BUCKET_VALUES)), "label", F.desc("reach"), "vec_id")
    buckets = kept(cuts.drop("_asks").sortWithinPartitions("label", F.desc("reach")).mapInArrow(_packed, PACKED))
    stored = buckets.select(F.col("no").alias("bucket"), F.col("data").alias("stored"))

    anchors = kept(rows.where("_asks").select(F.xxhash64("vec_id", "label", "vector").alias("anchor"), "vec_id", "label", "vector").dropDuplicates(["anchor"]))

    def grouped(asked: DataFrame) -> DataFrame:
        groups = max(1, math.ceil(counts[1] / ANCHORS))
        return kept(asked.repartitionByRange(groups, "label", "vec_id").mapInArrow(_packed, PACKED))

    def best(groups: DataFrame, pairs: DataFrame, same: bool) -> DataFrame:
        met = pairs.join(groups.select(F.col("no").alias("group"), F.col("data").alias("asked")), "group").join(stored, "bucket")
        found = met.select("bucket", "stored", "asked").mapInArrow(_searched(same, k), FOUND)
        rank = F.dense_rank().over(Window.partitionBy("anchor", "anchor_id", "want_id", "want_score").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).distinct()

    def want(id: Column, least: Column, most: Column) -> Column:
        return F.struct(id.cast("long").alias("id"), least.cast("long").alias("least"), most.cast("long").alias("most"))

    anyone = F.array(want(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    groups = grouped(anchors.select("*", anyone.alias("wants"), F.lit(0.0).alias("reach")))
    labelled = [t.select("dim", F.explode("labels").alias("label"), F.col("no").alias(name)) for t, name in ((groups, "group"), (buckets, "bucket"))]
    positives = kept(best(groups, labelled[0].join(labelled[1], ["dim", "label"]).select("group", "bucket").distinct(), True))

    score = F.col("score")
    least = score - F.floor(score.cast("decimal(20,0)") * (100 - percent) / 100)  # the least integer that is percent of the score or more
    wants = positives.groupBy("anchor").agg(F.collect_set(want(F.col("vec_id"), least, score)).alias("wants"))
    needed = F.greatest(F.lit(0.0), F.array_min(F.transform("wants", lambda w: w["least"])) / length) * (1 - 1e-9)
    groups = grouped(anchors.join(wants, "anchor").withColumn("reach", F.coalesce(needed, F.lit(0.0))))
    # A bucket is sent only to anchors whose needed score its longest vector can give.
    asking = groups.select("dim", "least", F.col("no").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    offers = buckets.select("dim", "most", F.col("no").alias("bucket"), F.pmod(F.xxhash64("no"), F.lit(SHARES)).cast("int").alias("_share"))
    pairs = asking.join(offers, ["dim", "_share"]).where("most >= least").select("group", "bucket")
    return best(groups, pairs, False).select(
        "anchor_id", F.col("want_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("want_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
