"""Vectors turned and scaled so that their leading components are uncorrelated with variance 1.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.
Each step is one pass over X, which Spark spreads over its tasks: a task multiplies its
rows with a direction (Xv) and the products with its rows again (Xᵀu).  A product u is as
long as the table, so it is never stored: it is X times a short vector, which is.  From
the passes' sums follow the inner products by which each new vector is freed of all
earlier ones, and a small bidiagonal matrix whose singular vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.storage import stored

BLOCK_ROWS = 4096
# Singular values under this share of the greatest are rounding errors.
NOTHING = 1e-12


@dataclass
class Whitening:
    """Mean, components (one in each row, by falling variance) and the deviation along each."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with a vector of the commonest length (of equal ones the longest) and only finite entries."""
    finite = rows.where((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))))
    lengths = finite.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    length = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    return finite.where(F.size(vector) == (length["length"] if length else 0))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)


def _total(blocks: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all matrices in ``blocks``: every task sends one array of ``length`` numbers to the driver."""
    dims = blocks.dims

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            for block in batch.column(0):
                total += part(np.frombuffer(block.as_buffer()).reshape(-1, dims))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    sums = blocks.frame.mapInArrow(run, "total binary").collect()
    return np.sum([np.frombuffer(r["total"]) for r in sums], axis=0) if sums else np.zeros(length)


@dataclass
class _Blocks:
    frame: DataFrame
    dims: int


def _blocks(rows: DataFrame, vector: str, origin: np.ndarray) -> _Blocks:
    """The vectors less ``origin`` as matrices of a few thousand rows, in as many partitions as tasks run at once, four times over."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = _matrix(batch.column(0).slice(at, BLOCK_ROWS), len(origin)) - origin
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()])], ["block"])

    parts = 4 * rows.sparkSession.sparkContext.defaultParallelism
    blocks = rows.select(F.col(vector).cast("array<double>")).mapInArrow(run, "block binary")
    return _Blocks(stored(blocks.coalesce(parts)), len(origin))


def _bidiagonal(blocks: _Blocks, mean: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors (in columns) and the upper bidiagonal matrix of the centred rows."""
    dims, rng = len(mean), np.random.default_rng(12)
    right, left, across = np.zeros((dims, steps)), np.zeros((dims, steps)), np.zeros((dims, steps))
    matrix, beta, greatest = np.zeros((steps, steps)), 0.0, 0.0
    v = rng.standard_normal(dims)
    for j in range(steps):
        for _ in range(2):
            v = v - right[:, :j] @ (right[:, :j].T @ v)
        right[:, j] = v = v / np.linalg.norm(v)
        if j:
            matrix[j - 1, j] = beta
        # u = Xv - beta * (last u), as X times a short vector.
        short = v - beta * left[:, j - 1] if j else v

        def both(x: np.ndarray, short: np.ndarray = short) -> np.ndarray:
            x = x - mean
            u = x @ short
            return np.append(x.T @ u, u @ u)

        *products, square = _total(blocks, dims + 1, both)
        products = np.array(products)
        overlap = left[:, :j].T @ products
        short, products = short - left[:, :j] @ overlap, products - across[:, :j] @ overlap
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        greatest = max(greatest, alpha, beta)
        if alpha > NOTHING * greatest:
            matrix[j, j] = alpha
            left[:, j], across[:, j] = short / alpha, products / alpha
        v = across[:, j] - alpha * right[:, j]
        for _ in range(2):
            v = v - right[:, : j + 1] @ (right[:, : j + 1].T @ v)
        beta = np.linalg.norm(v)
        if beta <= NOTHING * greatest:
            # All that follows from the first vector is found; another one starts the rest.
            v, beta = rng.standard_normal(dims), 0.0
    return right, matrix


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 8, steps: int | None = None) -> Whitening:
    """Learn mean, components and deviations from all vectors of ``rows``.

    Takes one pass for each of ``steps`` steps, by default as many as the vectors have
    entries; then the components are exact up to rounding, also where variances are equal.
    Fewer steps give approximate ones.  Null and odd vectors take no part, see
    :func:`usable_vectors`; repeated rows count each time.  Directions without variance
    are no components, so an empty table, or equal vectors, have none.
    """
    rows = usable_vectors(rows, vector)
    first = rows.select(F.col(vector).cast("array<double>")).first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    origin = np.array(first[0])
    dims = len(origin)
    # Means and products are taken of differences from one vector, so that a common offset costs no digits.
    blocks = _blocks(rows, vector, origin)
    *sums, count = _total(blocks, dims + 1, lambda x: np.append(x.sum(0), len(x)))
    mean = np.array(sums) / count
    right, matrix = _bidiagonal(blocks, mean, min(steps or dims, dims))
    _, values, turned = np.linalg.svd(matrix)
    found = int(np.sum(values[:components] > NOTHING * max(values[0], 1e-300)))
    axes, deviations = (right @ turned[:found].T).T, values[:found] / np.sqrt(count)

    def moments(x: np.ndarray) -> np.ndarray:
        x = x - mean
        white = x @ (axes / deviations[:, None]).T
        return np.concatenate([[np.sum(x * x)], white.sum(0), (white.T @ white).ravel()])

    spread, *rest = _total(blocks, 1 + found + found**2, moments) / count
    means, products = np.array(rest[:found]), np.array(rest[found:]).reshape(found, found)
    error = np.abs(products - np.outer(means, means) - np.eye(found)).max(initial=0.0)
    return Whitening(int(count), origin + mean, axes, deviations, deviations**2 / spread if found else deviations, float(error))


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """``rows`` with their vectors' place along each component, in units of its deviation, as array ``name``.

    Rows whose vector is null, has another length than the model's or an entry that isn't
    finite are left out.  All other columns stay; one called ``name`` is replaced.
    """
    axes, mean = model.components, model.mean
    scaled = (axes / model.deviations[:, None]).T if len(axes) else np.zeros((len(mean), 0))
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = rows.drop(name).where((F.size(vector) == len(mean)) & (F.size(vector) > 0) & finite)
    at = kept.columns.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (_matrix(batch.column(at), len(mean)) - mean) @ scaled
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, white.ravel())], [*batch.schema.names, name])

    added = T.StructField(name, T.ArrayType(T.DoubleType()))
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, added]))
