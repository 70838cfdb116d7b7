"""Whitening of embeddings: their leading principal components, found by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.joins import computed_once as kept

BLOCK_VALUES = 1 << 20  # components in a stored block of vectors
BLOCKS = "rows long, kind string, base binary, data binary"
PROBES, DEGREE = 8, 20  # passes that estimate the low end of the spectrum, passes in one filter at most
PRECISION = 2e-14  # residual of a certified component against the largest eigenvalue, times the root of the dimension


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned; ``components`` holds one unit eigenvector a column, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        return (self.eigenvalues / self.trace).tolist() if self.trace else []


def matrix(vectors: pa.Array) -> np.ndarray:
    """Integer vectors of one dimension as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: the least value of each dimension, and what exceeds it in the smallest fitting integers."""
    for batch in batches:
        step = max(1, BLOCK_VALUES // max(1, len(batch.column(0)[0]))) if batch.num_rows else 1
        for at in range(0, batch.num_rows, step):
            x = matrix(batch.column(0).slice(at, step))
            base = x.min(0)
            kind = np.min_scalar_type(int((x - base).max()))
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (len(x), kind.str, base.tobytes(), (x - base).astype(kind).tobytes())], ["rows", "kind", "base", "data"])


def _summed(blocks: DataFrame, kind: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``part(base, rest)``; each task sends one partial sum, and Spark adds them up."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for r in batch.to_pylist():
                value = part(np.frombuffer(r["base"], np.int64), np.frombuffer(r["data"], r["kind"]).reshape(r["rows"], -1)).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["part"])

    parts = blocks.mapInArrow(partial, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows), np.int64 if kind == "long" else float)
    out[[r["at"] for r in rows]] = [r["value"] for r in rows]
    return out


def _least_eigenvalue(multiply: Callable[[np.ndarray], np.ndarray], q: np.ndarray) -> float:
    """A cautious lower bound of the spectrum from a few steps of the Lanczos method."""
    basis, diagonal, beside = [q / np.linalg.norm(q)], [], []
    while len(diagonal) < min(PROBES, len(q)):
        w = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ w)
        for _ in range(2):
            w = w - np.array(basis).T @ (np.array(basis) @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(w / beside[-1])
    found = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, found[0] - beside[-1])


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], d: int, k: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit vectors of a ``d`` x ``d`` matrix known only by its products.

    A block of vectors, half as many again as asked for, is multiplied by a Chebyshev polynomial of the matrix. That
    damps the eigenvalues below the block's least one and lets the others grow. QR and a Rayleigh-Ritz step then turn the
    block into estimates. Vectors whose residual is down to rounding are certified and held fixed; the rest go on.
    """
    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.normal(size=(d, min(d, k + (k + 1) // 2))))[0]
    low = _least_eigenvalue(multiply, rng.normal(size=d)) if block.shape[1] < d else 0.0
    while True:
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, block, product = values[::-1], block @ turn[:, ::-1], product @ turn[:, ::-1]
        residual = np.linalg.norm(product[:, :k] - block[:, :k] * values[:k], axis=0)
        open_ = np.flatnonzero(residual > PRECISION * d**0.5 * values[0])
        if block.shape[1] == d or not len(open_):
            return values[:k], block[:, :k]
        fixed = block[:, : open_[0]]
        high = max(values[-1], 1e-6 * values[0])
        middle, half = (high + min(low, 0.99 * high)) / 2, (high - min(low, 0.99 * high)) / 2
        # Over this degree, the largest eigenvalue would drown the others in rounding.
        growth = np.arccosh(max((values[open_[0]] - middle) / half, 1.0001))
        before, now = block[:, open_[0] :], (product[:, open_[0] :] - middle * block[:, open_[0] :]) / half
        for _ in range(int(np.clip(np.log(1e8) / growth, 1, DEGREE)) - 1):
            now = now - fixed @ (fixed.T @ now)
            before, now = now, 2 * (multiply(now) - middle * now) / half - before
        block = np.linalg.qr(np.hstack([fixed, now]))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has the most frequent dimension (of equally frequent ones the largest); null and empty vectors drop out."""
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return vectors.where(F.size("vector") == sizes["d"] if sizes else F.lit(False))


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all rows of ``vector`` (arrays of longs, as ``usable`` leaves them); None for an empty table.

    Vectors are stored once as blocks of small integers, and every product of their covariance with a block of columns is
    one pass over these. Sums are exact, and each value is centred before it is multiplied, so a large common offset costs
    no precision. Components without variance are left out: there may be fewer than asked for.
    """
    blocks = kept(vectors.select("vector").mapInArrow(_packed, BLOCKS))
    counted = _summed(blocks, "long", lambda base, rest: np.concatenate([[len(rest)], base * len(rest) + rest.sum(0, dtype=np.int64)]))
    if not len(counted):
        return None
    n, sums = int(counted[0]), counted[1:]
    whole, part = np.divmod(sums, n)

    def centred(base: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return rest + ((base - whole) - part / n)

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(base: np.ndarray, rest: np.ndarray) -> np.ndarray:
            x = centred(base, rest)
            return x.T @ (x @ q)

        return _summed(blocks, "double", product).reshape(q.shape) / n

    trace = float(_summed(blocks, "double", lambda base, rest: np.array([(centred(base, rest) ** 2).sum()]))[0]) / n
    if not trace:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    values, found = leading_eigenvectors(multiply, len(sums), min(components, len(sums)))
    real = values > 1e-12 * values[0]
    values, found = values[real], found[:, real]
    found = found * np.sign(found[np.abs(found).argmax(0), np.arange(len(values))])

    def moments(base: np.ndarray, rest: np.ndarray) -> np.ndarray:
        w = centred(base, rest) @ (found / np.sqrt(values))
        return np.vstack([w.T @ w, w.sum(0)])

    seen = _summed(blocks, "double", moments).reshape(len(values) + 1, -1) / n
    error = np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(len(values))).max()
    return Whitening(n, sums, found, values, trace, float(error))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Add ``whitened`` (array<double>, one value a component) and ``deviation`` to rows that ``usable`` left.

    ``deviation`` is the exact sum over dimensions of (n * x - sum)², a decimal of 38 digits. Rows may repeat and may have
    null ids. Columns of ``vectors`` that have these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    at = vectors.columns.index("vector")
    wide = pa.decimal128(38, 0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, part = np.divmod(model.sums, model.n)
        scaled = model.components / np.sqrt(model.eigenvalues)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(at))
                values = (x - whole - part / model.n) @ scaled
                far = x * model.n - model.sums
                if float(np.abs(far).max()) ** 2 * far.shape[1] < 2**62:
                    squares = pa.array((far**2).sum(1)).cast(wide)
                else:
                    squares = pa.array([sum(int(v) ** 2 for v in row) for row in far], wide)
                ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(values.ravel())), squares], [*batch.schema.names, "whitened", "deviation"])

    schema = T.StructType([*vectors.schema, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))])
    return vectors.mapInArrow(apply, schema)
