"""Whitening of embeddings: leading components with unit variance and no correlation.

The components are eigenvectors of the covariance of all vectors, found by a block
Jacobi-Davidson method. The covariance is never formed: every step needs only its product
with a few directions, which is one pass of Spark over the centred vectors, summed over
partitions. The driver holds those directions alone, whatever the number of vectors.

Entries are taken as whole numbers, floor(``SCALE`` * entry) + ``SHIFT``, so that sums and
deviations from the mean are exact.

Defined cases: vectors that are null, or hold null or non-finite entries, are left out;
repeated rows count each time; directions in which the vectors do not vary give no
component; vectors of different lengths are an error; an empty table gives an empty result;
columns other than vec_id and embedding are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.session import materialize_counted

SCALE, SHIFT = 64, 1_000_000
#: Components at most, directions searched beside them, and inner steps per correction.
COMPONENTS, SPARE, INNER_STEPS = 32, 8, 6
#: Directions held before the search restarts from the best ones, per component.
HELD = 4
#: Rows worked on at once.
STEP_ROWS = 10_000
_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``x``, the entries as whole numbers, of all usable vectors."""
    unusable = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & ~unusable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches, with their vectors as rows of a matrix."""
    for batch in batches:
        for begin in range(0, len(batch), STEP_ROWS):
            part = batch.slice(begin, STEP_ROWS)
            sizes = pc.list_value_length(part.column("x"))
            if pc.count_distinct(sizes).as_py() != 1:
                raise ValueError("the vectors differ in length")
            yield part, part.column("x").flatten().to_numpy().reshape(len(part), -1)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of(matrix)`` over all vectors; partitions send one array each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            part = of(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    rows = (vectors.select("x").mapInArrow(partial, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    result = np.zeros(len(rows), np.int64 if kind == "long" else float)
    for place, value in rows:
        result[place] = value
    return result


def _orthonormal(directions: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the directions add to other orthonormal ones."""
    for _ in range(2):
        for other in others:
            directions = directions - other @ (other.T @ directions)
        sizes = np.linalg.norm(directions, axis=0)
        directions = directions[:, sizes > 0] / sizes[sizes > 0]
        left, values, _ = np.linalg.svd(directions, full_matrices=False)
        directions = left[:, values > 1e-8]
    return directions


def _corrections(times: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for several symmetric systems at once: column i of ``times(x)`` near ``wanted``."""
    size = np.linalg.norm(wanted, axis=0)
    v, before = wanted / size, np.zeros_like(wanted)
    x, one, two = (np.zeros_like(wanted) for _ in range(3))
    left, beta = size.copy(), np.zeros_like(size)
    cos, sin, diagonal, corner = -np.ones_like(size), *(np.zeros_like(size) for _ in range(3))
    tiny = np.finfo(float).tiny
    for _ in range(steps):
        y = times(v) - beta * before
        alpha = (v * y).sum(0)
        y -= alpha * v
        beta = np.linalg.norm(y, axis=0)
        # Rotate the next column of the tridiagonal matrix and take its direction in.
        upper, delta = corner, cos * diagonal + sin * alpha
        gamma, corner, diagonal = sin * diagonal - cos * alpha, sin * beta, -cos * beta
        length = np.maximum(np.hypot(gamma, beta), tiny)
        cos, sin = gamma / length, beta / length
        one, two = two, (v - upper * one - delta * two) / length
        x += cos * left * two
        left = sin * left
        before, v = v, y / np.maximum(beta, tiny)
    return x


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int,
                       count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric, non-negative operator and their eigenvectors.

    ``times`` applies the operator to the columns of a matrix. The best approximations in
    the directions searched so far are corrected until their residuals are down to rounding
    errors; those that are get locked, largest eigenvalue first, and leave the search.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    searched = _orthonormal(np.random.default_rng(0).normal(size=(size, min(size, count + SPARE))))
    images = times(searched)
    while True:
        inner = searched.T @ images
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        searched, images = searched @ turn, images @ turn
        residuals = images - searched * found
        largest = max(values.max(initial=0), found[0]) if len(found) else 1.0
        done = np.linalg.norm(residuals, axis=0) <= 4 * size * np.finfo(float).eps * largest
        ready = min(int(np.argmin(done)) if not done.all() else len(done), count - len(values))
        locked, values = np.hstack((locked, searched[:, :ready])), np.append(values, found[:ready])
        searched, images, found, residuals = (x[..., ready:] for x in (searched, images, found, residuals))
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_ones = count - len(values)
        if searched.shape[1] > HELD * count:
            searched, images = searched[:, :2 * open_ones + SPARE], images[:, :2 * open_ones + SPARE]
        known = np.hstack((locked, searched[:, :open_ones]))

        def projected(x: np.ndarray, shifts: np.ndarray = found[:open_ones], known: np.ndarray = known) -> np.ndarray:
            x = times(x) - shifts * x
            return x - known @ (known.T @ x)

        wanted = -residuals[:, :open_ones]
        wanted -= known @ (known.T @ wanted)
        wanted = wanted[:, :] + np.finfo(float).tiny
        added = _orthonormal(_corrections(projected, wanted, INNER_STEPS), locked, searched)
        if not added.shape[1]:
            # Rounding has used the corrections up: any new directions will do.
            added = _orthonormal(np.random.default_rng(len(values)).normal(size=(size, SPARE)), locked, searched)
        searched, images = np.hstack((searched, added)), np.hstack((images, times(added)))


@dataclass(frozen=True)
class Whitening:
    """Mean (as count and sums), components as columns, and their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times each entry's distance from the mean, exact."""
        return self.n * x - self.sums


def fit_whitening(vectors: DataFrame, n: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all ``n`` vectors (column x)."""
    sums = _summed(vectors, lambda x: x.sum(0), "long")
    size = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def times(directions: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ directions)
        return _summed(vectors, product, "double").reshape(size, -1) / n

    total = float(_summed(vectors, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0]) / n
    values, found = leading_components(times, size, components)
    varies = values > size * np.finfo(float).eps * max(total, np.finfo(float).tiny)
    values, found = values[varies], found[:, varies]
    error = 0.0
    if len(values):
        scaled = found / np.sqrt(values)
        error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, found, values, values / total if total else values, error)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n (vectors), deviation (sum over dimensions of the squared
    distance from the mean, times n squared; null beyond 63 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of the
    whitened values is from the identity at most).
    """
    vectors, n = materialize_counted(whole_vectors(embeddings), "whole-vectors")
    if not n:
        return embeddings.sparkSession.createDataFrame([], _RESULT)
    fit = fit_whitening(vectors, n, components)
    scaled, count = fit.components / np.sqrt(fit.values), len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            away = fit.deviations(x)
            fits = (np.abs(away).max(1, initial=0).astype(float) ** 2) * x.shape[1] < 2.0**62
            squares = pa.array((away * away).sum(1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(part)), count))
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(rows), n)), squares.take(rows), pa.array(((away / n) @ scaled).ravel()),
                pa.array(np.tile(fit.explained, len(part))), pa.array(np.full(len(rows), fit.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, _RESULT)
