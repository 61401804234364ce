"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

Inertia counts partition the top of the spectrum into intervals, and each interval is solved in its own task. A
quadrature of the resolvent around the interval projects a trial subspace onto its eigenvectors, and Rayleigh-Ritz
extracts them. A task succeeds only when the number of converged eigenpairs matches its interval's inertia count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerwatch.llm.tasks import Columns, map_batches

ZERO_TOLERANCE = 1e-11
"""Eigenvalues below this fraction of the trace are indistinguishable from rounding error and are treated as zero."""

# With 12 nodes on the half circle, each iteration damps components 1.5 radii or more from the centre 17,000-fold.
_NODES, _REACH = 12, 1.5
_MAX_ITERATIONS = 30
_BISECTION_STEPS = 22
_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps


class InertiaCounter:
    """Counts a symmetric matrix's eigenvalues above a shift using Sylvester's law of inertia, without computing them."""

    def __init__(self, matrix: np.ndarray) -> None:
        """Tridiagonalise with Householder reflections, so each count takes linear time and needs no pivoting."""
        submatrix = matrix
        self._diagonal = [matrix[0, 0]]
        self._couplings = [0.0]
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(off_diagonal_sq := reflector @ reflector)
            if off_diagonal_sq > np.finfo(float).tiny:
                reflector[0] += np.copysign(np.sqrt(off_diagonal_sq), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix = submatrix - np.stack((reflector, update), 1) @ np.stack(
                    (update, reflector)
                )
            self._diagonal.append(submatrix[0, 0])

    def above(self, shifts: np.ndarray | float) -> np.ndarray:
        """Count eigenvalues above each shift as the positive pivots in the LDL factorisation of the shifted matrix."""
        pivots = np.ones_like(shifts)
        counts = np.zeros_like(shifts, int)
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._couplings):
            pivots = (
                diagonal
                - shifts
                - off_diagonal_sq
                / np.where(pivots == 0, -(_ROUNDING_TOLERANCE**2), pivots)
            )
            counts += pivots > 0
        return counts

    def within(
        self, centre: np.ndarray | float, radius: np.ndarray | float
    ) -> np.ndarray:
        return self.above(centre - radius) - self.above(centre + radius)


class Interval(NamedTuple):
    """A search interval with ``count`` eigenvalues. The ``subspace`` size also covers weakly damped ones nearby."""

    centre: float
    radius: float
    count: int
    subspace: int


def _bracket_eigenvalues(inertia: InertiaCounter) -> tuple[np.ndarray, np.ndarray]:
    """Bound each eigenvalue of a unit-trace matrix, in descending order, just tightly enough to locate spectral gaps."""
    ranks = np.arange(inertia.above(ZERO_TOLERANCE))
    low = np.full(len(ranks), ZERO_TOLERANCE)
    high = np.full(len(ranks), 2.0)
    for _ in range(_BISECTION_STEPS):
        middle = np.sqrt(low * high)
        is_above = inertia.above(middle) > ranks
        low = np.where(is_above, middle, low)
        high = np.where(is_above, high, middle)
    return low - _ROUNDING_TOLERANCE, high + _ROUNDING_TOLERANCE


def plan_intervals(
    inertia: InertiaCounter, k: int, max_subspace: int
) -> Iterator[Interval]:
    """Yield descending intervals covering the ``k`` largest eigenvalues, each as wide as ``max_subspace`` allows.

    Boundaries lie in spectral gaps, so repeated eigenvalues stay in one interval regardless of their multiplicity.
    """
    low, high = _bracket_eigenvalues(inertia)
    gaps = np.append(np.inf, low) - np.append(high, ZERO_TOLERANCE)
    gaps[-1] = max(gaps[-1], _ROUNDING_TOLERANCE)
    ends, start = np.flatnonzero(gaps > 0), 0
    ends = ends[: ends.searchsorted(k) + 1]
    while len(ends := ends[ends > start]):
        centres = (high[start] + low[ends - 1]) / 2
        radii = high[start] - centres + np.minimum(gaps[start], gaps[ends]) / 2
        subspace_sizes = inertia.within(centres, _REACH * radii)
        best_index = np.flatnonzero(subspace_sizes <= max_subspace).max(initial=0)
        centre = centres[best_index]
        radius = radii[best_index]
        start = ends[best_index]
        yield Interval(
            centre,
            radius,
            int(inertia.within(centre, radius)),
            int(subspace_sizes[best_index]),
        )


def contour_projection(
    matrix: np.ndarray, interval: Interval, basis: np.ndarray
) -> np.ndarray:
    """Integrate the resolvent around the interval by the trapezoid rule, using symmetry to skip the lower half circle."""
    offsets = interval.radius * np.exp(1j * np.pi * (np.arange(_NODES) + 0.5) / _NODES)
    identity = np.eye(len(matrix))
    terms = (
        offset * np.linalg.solve((interval.centre + offset) * identity - matrix, basis)
        for offset in offsets
    )
    return sum(term.real for term in terms) / _NODES


def solve_interval(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval's eigenvalues and their eigenvectors as rows. A residual check rejects spurious Ritz pairs."""
    basis = np.random.default_rng(0).standard_normal((len(matrix), interval.subspace))
    for _ in range(_MAX_ITERATIONS):
        basis, _ = np.linalg.qr(contour_projection(matrix, interval, basis))
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        converged = (abs(values - interval.centre) < interval.radius) & (
            residuals <= _ROUNDING_TOLERANCE
        )
        if converged.sum() == interval.count:
            return values[converged], basis.T[converged]
    raise ArithmeticError(
        f"Only {converged.sum()} eigenpairs were found in {interval}."
    )


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int, max_subspace: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest non-zero eigenvalues in descending order, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. The matrix is broadcast; its size depends only on the dimension.
    """
    if not (k > 0 and (trace := np.trace(covariance)) > 0):
        return np.zeros(0), np.zeros((0, len(covariance)))
    inertia = InertiaCounter(covariance / trace)
    broadcast_matrix = spark.sparkContext.broadcast(covariance / trace)
    intervals = list(plan_intervals(inertia, k, max_subspace))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = solve_interval(
                broadcast_matrix.value, intervals[interval_id]
            )
            yield values, list(vectors)

    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    pairs = sorted(
        map_batches(
            interval_ids, solve_partition, "value double, vector array<double>"
        ).collect(),
        reverse=True,
    )
    broadcast_matrix.destroy()
    if len(pairs) != (
        expected_count := inertia.above(intervals[-1].centre - intervals[-1].radius)
    ):
        raise ArithmeticError(
            f"The intervals gave {len(pairs)} eigenpairs, but {expected_count} eigenvalues reach up to them."
        )
    values, vectors = map(np.array, zip(*pairs[:k]))
    return values * trace, vectors * np.sign(
        np.take_along_axis(vectors, abs(vectors).argmax(1, keepdims=True), 1)
    )
