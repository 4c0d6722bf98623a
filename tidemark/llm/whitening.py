"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first put on a grid of whole numbers. Sums and products of such
numbers are exact, so the model doesn't depend on how Spark splits the table.
Each task adds up its own rows; only the totals per dimension, or per pair of
dimensions, reach the driver.

The covariance matrix is factored by Cholesky with pivoting. One-sided Jacobi
rotations then make the columns of that triangular factor orthogonal: their
squared norms are the eigenvalues, and the columns at length one the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An entry c becomes floor(GRID * c) + SHIFT.
GRID = 1024
SHIFT = 100_000
COMPONENTS = 8
# Rows worked on at once.
BLOCK_ROWS = 4096
MAX_SWEEPS = 60


def on_grid(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and these as rows of whole numbers."""
    fits = pc.equal(pc.list_value_length(vectors), dimensions).fill_null(False).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(fits)
    entries = vectors.take(pa.array(places)).flatten().cast(pa.float64())
    scaled = np.floor(entries.to_numpy(zero_copy_only=False).reshape(-1, dimensions) * GRID)
    # Null entries have become NaN; entries too large for a whole number count as infinite.
    usable = (np.abs(scaled) < 2.0 ** 62).all(axis=1)
    return places[usable], scaled[usable].astype(np.int64) + SHIFT


def _totals(df: DataFrame, vector: str, dimensions: int, kind: str,
            add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``add(rows)``, a flat array, over all blocks of usable vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                _, rows = on_grid(batch.column(0).slice(first, BLOCK_ROWS), dimensions)
                total = add(rows) if total is None else total + add(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    parts = df.select(F.col(f"`{vector}`")).mapInArrow(run, f"at long, part {'double' if kind == 'double' else 'long'}")
    found = parts.groupBy("at").agg(F.sum(F.col("part").cast(kind)).alias("total")).orderBy("at").toPandas()
    return found["total"].to_numpy()


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns ``L`` with ``L @ L.T == matrix``, as many as the matrix has rank.

    Each step takes the largest entry left on the diagonal; in the order of
    these pivots the rows of ``L`` are lower triangular.
    """
    left = np.diag(matrix).astype(np.float64).copy()
    smallest = left.max(initial=0) * len(matrix) * np.finfo(np.float64).eps
    factor = np.zeros((len(matrix), 0))
    while factor.shape[1] < len(matrix) and left.max() > smallest:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column ** 2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated, two at a time, until all are orthogonal.

    The pairs of a sweep are played like a tournament, so that half as many
    pairs as there are columns are rotated at once.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(columns.shape[1])
    half = len(order) // 2
    for _ in range(MAX_SWEEPS):
        rotated = False
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            rotated |= bool(turn.any())
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros(half), where=turn)
            tan = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.sqrt(1 + slope ** 2)), 0)
            cos = 1 / np.sqrt(1 + tan ** 2)
            columns[:, p], columns[:, q] = cos * (a - tan * b), cos * (tan * a + b)
            order = np.r_[order[:1], order[-1:], order[1:-1]]
        if not rotated:
            break
    return columns[:, :factor.shape[1]]


@dataclass
class Whitening:
    """What a table of vectors gives: their number, sums, and components."""

    n: int
    sums: list[int]  # exact sum of each dimension, on the grid
    components: np.ndarray  # unit vectors in rows, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray  # share of each component in the whole variance

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Distance of each row from the mean."""
        near = np.array([round(Fraction(s, self.n)) for s in self.sums], np.int64)
        rest = np.array([float(Fraction(s, self.n) - int(m)) for s, m in zip(self.sums, near, strict=True)])
        return (rows - near) - rest

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Squared distance of each row from the mean times ``n`` squared, exact."""
        largest = max(self.n * int(np.abs(rows).max(initial=0)), *map(abs, self.sums))
        fits = largest < 2 ** 62 and ((self.centred(rows) * self.n) ** 2).sum(axis=1).max(initial=0) < 2.0 ** 62
        kind = np.int64 if fits else object
        apart = rows.astype(kind) * self.n - np.array(self.sums, kind)
        return [int(d) for d in (apart * apart).sum(axis=1)]


def fit(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all usable vectors; None if there is none.

    Usable vectors have the most frequent length (the longest, if several are
    as frequent) and neither null nor infinite entries. Dimensions without
    variance add no component, so there may be fewer than ``components``.
    """
    lengths = (df.groupBy(F.size(F.col(f"`{vector}`")).alias("size")).count().where("size > 0")
               .orderBy(F.desc("count"), F.desc("size")).head(1))
    if not lengths:
        return None
    dimensions = lengths[0]["size"]
    firsts = _totals(df, vector, dimensions, "decimal(38,0)", lambda rows: np.r_[len(rows), rows.sum(axis=0)])
    n, sums = int(firsts[0]), [int(s) for s in firsts[1:]]
    if not n:
        return None
    # Products of whole distances from the rounded mean are exact; what rounding
    # the mean adds to them is known and taken off.
    near = np.array([round(Fraction(s, n)) for s in sums], np.int64)

    def products(rows: np.ndarray) -> np.ndarray:
        apart = (rows - near).astype(np.float64)
        return (apart.T @ apart)[upper]

    upper = np.triu_indices(dimensions)
    rest = np.array([float(Fraction(s, n) - int(m)) for s, m in zip(sums, near, strict=True)])
    covariance = np.zeros((dimensions, dimensions))
    covariance[upper] = _totals(df, vector, dimensions, "double", products).astype(np.float64) / n
    covariance = covariance + np.triu(covariance, 1).T - np.outer(rest, rest)

    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    values = (rotated ** 2).sum(axis=0)
    top = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, sums, (rotated[:, top] / np.sqrt(values[top])).T, values[top],
                     values[top] / np.trace(covariance) if len(top) else values[top])


def whiten(df: DataFrame, vector: str, model: Whitening, *, to: str = "whitened",
           deviation: str = "deviation") -> DataFrame:
    """Replace the vectors by their whitened components (``array<double>``).

    Adds ``deviation``, the exact squared distance from the mean times the
    square of the number of vectors (``decimal(38,0)``). Rows whose vector isn't
    usable are left out. Columns of ``df`` named like the new ones are replaced.
    """
    rest = [c for c in df.columns if c not in (vector, to, deviation)]
    narrow = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{vector}`").alias("__vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(first, BLOCK_ROWS)
                places, rows = on_grid(block.column(len(rest)), len(model.sums))
                made = model.whitened(rows)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, made.size + 1, max(made.shape[1], 1), dtype=np.int32)
                    if made.shape[1] else np.zeros(len(rows) + 1, np.int32), pa.array(made.ravel()))
                apart = pa.array([str(d) for d in model.deviations(rows)], pa.string()).cast(pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [*[block.column(c).take(pa.array(places)) for c in range(len(rest))], lists, apart],
                    names=[*rest, to, deviation])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
    return narrow.mapInArrow(run, ", ".join([*fields, f"`{to}` array<double>", f"`{deviation}` decimal(38,0)"]))


def identity_error(df: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity: the
    largest difference of an entry."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        made = model.whitened(rows)
        return np.r_[made.sum(axis=0), (made.T @ made).ravel()]

    found = _totals(df, vector, len(model.sums), "double", products).astype(np.float64) / model.n
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())
