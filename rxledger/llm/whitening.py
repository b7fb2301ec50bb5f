"""Whitening of embeddings along their principal components.

The components are eigenvectors of the covariance, which is never formed. A
pass over the vectors multiplies it with a few directions at a time, and the
Jacobi-Davidson method finds the eigenvectors from such products: the best
approximations within a small search space (Rayleigh-Ritz) are each corrected
by a few MINRES steps on the part of the problem they leave unsolved, and the
corrections widen the search space. Approximations are locked once they are
exact to double precision. All corrections share their passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import map_batches, materialize

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000  # entries are rounded down to whole steps of 1 / SCALE and moved above 0
EXACT = 64 * np.finfo(float).eps  # residual of an exact component, over the largest eigenvalue
MINRES_STEPS = 4  # for one round of corrections
MAX_ROUNDS = 100
BLOCK = 1 << 20  # entries worked on at once


@dataclass
class Moments:
    """Number of vectors, and the exact sum of their steps in each dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times each distance from the mean, exact as whole numbers."""
        return self.n * steps - self.sums

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return self.deviations(steps) / self.n


def whole_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``steps``, the entries as whole numbers, of all usable vectors.

    Left out are null vectors, those with a null, infinite or NaN entry, and
    those that have not the most frequent length (of equally frequent ones, the
    longest).
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    found = materialize(
        vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
        .select(F.col(id_col).alias("vec_id"), steps.alias("steps")),
        "vector_steps",
    )
    lengths = found.groupBy(F.size("steps").alias("length")).count()
    length = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return found.filter(F.size("steps") == F.lit(length))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its last column, equally long lists, as a matrix."""
    for batch in batches:
        if batch.num_rows:
            width = len(batch.column(batch.num_columns - 1)[0])
            for start in range(0, batch.num_rows, max(1, BLOCK // width)):
                part = batch.slice(start, max(1, BLOCK // width))
                yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(part.num_rows, width)


def _total(steps: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``function(rows)``, an array of fixed size, over all blocks of rows. Spark adds up the tasks' sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _blocks(batches):
            values = function(rows)
            # Long doubles keep the rounding errors of many blocks from adding up.
            total = values.astype(np.longdouble if kind == "double" else np.int64) if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(values.dtype)])], names=["total"])

    sums = map_batches(steps.select("steps"), add, f"total array<{kind}>").select(F.posexplode("total").alias("place", "value"))
    return np.array([row[1] for row in sorted(sums.groupBy("place").sum("value").collect())])


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit directions that ``new`` adds to ``basis``."""
    for _ in range(2):  # once more, to remove what rounding has left
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        directions, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = directions[:, sizes > 1e-10]
    return new[:, : len(basis) - basis.shape[1]]


def _corrections(product: Callable[[np.ndarray], np.ndarray], vectors: np.ndarray, values: np.ndarray,
                 residuals: np.ndarray, solved: np.ndarray) -> np.ndarray:
    """Approximate solutions of each vector's correction equation, orthogonal to ``solved``.

    MINRES takes the combination of the first few Krylov directions that leaves
    the smallest residual. All equations advance together, one product a step.
    """
    project = lambda x: x - solved @ (solved.T @ x)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=0), 1e-300)
    wanted = -project(residuals)
    directions, images = [unit(wanted)], []
    for _ in range(MINRES_STEPS):
        images.append(project(product(directions[-1]) - directions[-1] * values))
        following = images[-1]
        for direction in directions * 2:
            following = following - direction * (direction * following).sum(axis=0)
        directions.append(unit(following))
    found = np.empty_like(vectors)
    for i in range(vectors.shape[1]):
        weights = np.linalg.lstsq(np.stack([image[:, i] for image in images], axis=1), wanted[:, i], rcond=None)[0]
        found[:, i] = sum(w * d[:, i] for w, d in zip(weights, directions))
    return found


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their eigenvectors, by Jacobi-Davidson.

    ``product`` multiplies the matrix with a block of columns. Raises an error
    if double precision is not reached.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(k + 4, size))))[0]
    images = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ images
        values, within = np.linalg.eigh((small + small.T) / 2)
        values, within = values[::-1], within[:, ::-1]
        vectors = basis @ within[:, :k]
        residuals = images @ within[:, :k] - vectors * values[:k]
        open_ = np.linalg.norm(residuals, axis=0) > EXACT * np.abs(values).max()  # the others are locked
        if not open_.any():
            return values[:k], vectors
        if basis.shape[1] + k > 5 * k:  # start anew from the best approximations
            basis, images = basis @ within[:, : 2 * k], images @ within[:, : 2 * k]
        new = _orthonormal(_corrections(product, vectors[:, open_], values[:k][open_], residuals[:, open_], vectors), basis)
        if not new.shape[1]:  # the search space is the whole space: only rounding errors are left
            return values[:k], vectors
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise RuntimeError("the eigenvectors did not reach double precision")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector along the leading components, each scaled to variance 1.

    One row per usable vector (see :func:`whole_steps`) and component, numbered
    from 1 by falling variance: ``vec_id``, ``component``, ``n`` (vectors used),
    ``deviation`` (squared distance from the mean, times the square of ``n``,
    exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of all coordinates is from
    the identity, at most). Directions without variance are no components, so
    equal vectors and an empty table give an empty result. Rows that repeat an
    id stay rows of their own. Other columns are ignored.
    """
    steps = whole_steps(vectors, id_col, vector_col)
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    counted = _total(steps, lambda rows: np.append(rows.sum(axis=0), len(rows)), "bigint")
    if not len(counted):
        return vectors.sparkSession.createDataFrame([], schema)
    moments = Moments(int(counted[-1]), counted[:-1])
    size = len(moments.sums)

    def product(columns: np.ndarray) -> np.ndarray:
        def multiply(rows: np.ndarray) -> np.ndarray:
            centred = moments.centred(rows)
            return (centred.T @ (centred @ columns)).ravel()

        return _total(steps, multiply, "double").reshape(columns.shape) / moments.n

    values, directions = leading_eigenvectors(product, size, min(components, size))
    varied = values > size * EXACT * values[0]
    if not varied.any():
        return vectors.sparkSession.createDataFrame([], schema)
    values, scaled = values[varied], directions[:, varied] / np.sqrt(values[varied])

    def spread(rows: np.ndarray) -> np.ndarray:
        centred = moments.centred(rows)
        whitened = centred @ scaled
        return np.append((whitened.T @ whitened).ravel(), (centred**2).sum())

    totals = _total(steps, spread, "double") / moments.n
    explained = values / totals[-1]
    error = float(np.abs(totals[:-1].reshape(len(values), -1) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, rows in _blocks(batches):
            apart = moments.deviations(rows)
            if float(np.abs(apart).max()) ** 2 * size >= 2.0**62:  # beyond 64 bits
                apart = apart.astype(object)
            squares = pa.array((apart**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(each), moments.n)), squares.take(each), pa.array((moments.centred(rows) @ scaled).ravel()),
                 pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return map_batches(steps.select(F.col("vec_id").cast("bigint").alias("vec_id"), "steps"), project, schema)
