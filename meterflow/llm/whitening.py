"""Whitening vectors: principal components kept up to date vector by vector, merged, and refined over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import written

EPSILON = np.finfo(np.float64).eps
# Partial results that one task joins at a time.
JOINED_AT_ONCE = 16


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(squares / (poles - x)) = 0, and every pole's distance to every root.

    ``poles`` ascend and ``squares`` are positive, so one root lies above each
    pole and below the next.  A root is sought as a distance from the nearer of
    the two, which keeps it exact where it nearly touches a pole.  Each step
    replaces the sums over the poles on either side by one pole each and solves
    that; a step that leaves the root's bracket is replaced by halving it.
    """
    n = len(poles)
    ends = np.append(poles, poles[-1] + squares.sum() * (1 + 4 * EPSILON))
    half = np.diff(ends) / 2
    from_low = 1 + (squares / (poles - (ends[:-1] + half)[:, None])).sum(axis=1) >= 0
    from_low[-1] = True
    origin = np.where(from_low, ends[:-1], ends[1:])
    gaps = poles - origin[:, None]
    low, high = np.where(from_low, 0, -half), np.where(from_low, half, 0)
    high[-1] *= 2
    below = np.tri(n)
    root = (low + high) / 2
    for _ in range(60):
        apart = gaps - root[:, None]
        terms = squares / apart
        total, total_low = np.einsum("ij->i", terms), np.einsum("ij,ij->i", terms, below)
        slopes = terms / apart
        slope, slope_low = np.einsum("ij->i", slopes), np.einsum("ij,ij->i", slopes, below)
        value = 1 + total
        # What rounding in the terms and in the root itself can make of a sum that should be 0.
        rounding = 1 + total - 2 * total_low + np.abs(root) * slope
        found = np.abs(value) <= 8 * EPSILON * rounding
        if found.all():
            break
        low, high = np.where(value > 0, low, root), np.where(value > 0, root, high)
        to_low, to_high = ends[:-1] - origin - root, ends[1:] - origin - root
        a = (to_low + to_high) * value - to_low * to_high * slope
        b = to_low * to_high * value
        c = value - to_low * slope_low - to_high * (slope - slope_low)
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            trial = root + np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        root = np.where(found, root, np.where((trial > low) & (trial < high), trial, (low + high) / 2))
    return origin + root, gaps - root[:, None]


@dataclass
class Spectrum:
    """Count, sums, and the eigenvalues and eigenvectors of the scatter matrix of the vectors seen so far."""

    count: float
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0.0, np.zeros(size), np.zeros(size), np.eye(size))

    @classmethod
    def unpack(cls, numbers: np.ndarray) -> Spectrum:
        size = int(np.sqrt(len(numbers))) - 1
        return cls(numbers[0], numbers[1 : size + 1], numbers[size + 1 : 2 * size + 1], numbers[2 * size + 1 :].reshape(size, size))

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.count], self.sums, self.values, self.basis.ravel()])

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector: a rank-one update with its distance from the mean so far."""
        if self.count:
            self.update((vector - self.sums / self.count) * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Take in another spectrum: one update for each of its components, one for the distance of the means."""
        for value, direction in zip(other.values, other.basis.T):
            if value > 0:
                self.update(direction * np.sqrt(value))
        total = self.count + other.count
        self.update((self.sums / self.count - other.sums / other.count) * np.sqrt(self.count * other.count / total))
        self.count = total
        self.sums = self.sums + other.sums

    def update(self, vector: np.ndarray) -> None:
        """Eigenvalues and eigenvectors after adding the product of ``vector`` with itself.

        Components that the vector doesn't touch keep their values.  Of
        components with equal values, a reflection leaves a single one that it
        touches.  The others follow from the roots of the secular equation.
        """
        weights = vector @ self.basis
        tolerance = 8 * EPSILON * max(self.values[-1], weights @ weights)
        if tolerance == 0:
            return
        apart = np.flatnonzero(np.diff(self.values) > tolerance) + 1
        if len(apart) < len(self.values) - 1:
            for start, stop in zip([0, *apart], [*apart, len(self.values)]):
                length = np.linalg.norm(weights[start:stop])
                if stop - start > 1 and length > 0:
                    mirror = weights[start:stop] / length
                    sign = 1.0 if mirror[-1] >= 0 else -1.0
                    mirror[-1] += sign
                    mirror /= np.linalg.norm(mirror)
                    part = self.basis[:, start:stop]
                    part -= 2 * np.outer(part @ mirror, mirror)
                    weights[start:stop] = 0
                    weights[stop - 1] = -sign * length
        touched = np.flatnonzero(np.abs(weights) * np.sqrt(weights @ weights) > tolerance)
        if not len(touched):
            return
        poles = self.values[touched]
        roots, distances = secular_roots(poles, weights[touched] ** 2)
        # The weights for which these roots are exact keep the eigenvectors at right angles.
        earlier = np.tri(len(poles), k=-1, dtype=bool).T
        divisors = np.where(earlier, poles[:, None], np.append(poles[1:], 0)[:, None]) - poles
        divisors[-1] = 1
        exact = np.sqrt(np.abs(np.prod(distances / divisors, axis=0))) * np.sign(weights[touched])
        turned = exact / distances
        turned /= np.sqrt((turned**2).sum(axis=1, keepdims=True))
        self.basis[:, touched] = self.basis[:, touched] @ turned.T
        self.values[touched] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]


def _joined(partials: DataFrame, join: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """One result from (part int, numbers binary), one row for each task: a few are joined at a time, in tasks."""

    def run(rows):
        numbers = join([np.frombuffer(one, np.float64) for one in rows.sort_values("of")["numbers"]])
        return rows[["part"]].head(1).assign(numbers=[numbers.tobytes()])

    partials = written(partials, "partial-results")
    while partials.count() > 1:
        grouped = partials.select((F.col("part") / JOINED_AT_ONCE).cast("int").alias("part"), F.col("part").alias("of"), "numbers")
        partials = written(grouped.groupBy("part").applyInPandas(run, "part int, numbers binary"), "partial-results")
    last = partials.first()
    return np.frombuffer(last["numbers"], np.float64).copy() if last else None


def _by_task(vectors: DataFrame, start: Callable[[int], np.ndarray], take: Callable) -> DataFrame:
    """(part, numbers): what ``take`` makes of each task's vectors, batch after batch, from ``start`` on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                size = len(batch.column(0)[0])
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
                state = take(start(size) if state is None else state, rows)
        if state is not None:
            numbers = state.pack() if isinstance(state, Spectrum) else state.ravel()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([numbers.tobytes()])], ["part", "numbers"])

    return vectors.mapInArrow(run, "part int, numbers binary")


def _take_in(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    for row in rows:
        spectrum.add(row)
    return spectrum


def _merge(parts: list[np.ndarray]) -> np.ndarray:
    first, *others = [Spectrum.unpack(numbers.copy()) for numbers in parts]
    for other in others:
        first.merge(other)
    return first.pack()


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components (as columns, by falling variance) of ``rows`` vectors."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance; NaN if there is none."""
        with np.errstate(invalid="ignore"):
            return self.variances / self.variances.sum()

    def whitened(self, vector: Column, count: int) -> Column:
        """Coordinates along the first ``count`` components, scaled to variance one.

        A component without variance has no scale: its coordinate is null.
        """
        count = min(count, len(self.variances))
        mean = self.sums / self.rows
        flat = self.variances[:count] <= len(mean) * EPSILON * self.variances[0]
        turn = self.components[:, :count] / np.sqrt(np.where(flat, 1, self.variances[:count]))

        @F.arrow_udf("array<double>")
        def turned(rows: pa.Array) -> pa.Array:
            found = (rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(mean)) - mean) @ turn
            missing = np.broadcast_to(flat, found.shape).ravel()
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * count
            return pa.ListArray.from_arrays(offsets, pa.array(found.ravel(), mask=missing))

        return turned(vector)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Mean and components of all ``vectors`` (one column, array<double> of one length); None without rows.

    Each task keeps a spectrum and takes in its vectors one by one.  The
    spectra are merged, a few in a task.  A last pass turns all centred
    vectors into the merged components; the covariance there is nearly
    diagonal, and its eigenvectors correct what rounding has left
    (Rayleigh-Ritz).  Tasks and the driver hold numbers for one square matrix,
    however many vectors there are.  Sums of whole numbers are exact below
    2**53.  Vectors must not hold nulls; repeated ones count as often as they
    come.
    """
    merged = _joined(_by_task(vectors, Spectrum.empty, _take_in), _merge)
    if merged is None:
        return None
    spectrum = Spectrum.unpack(merged)
    mean = spectrum.sums / spectrum.count
    basis = np.linalg.qr(spectrum.basis)[0]

    def products(sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
        turned = (rows - mean) @ basis
        return sums + turned.T @ turned

    within = _joined(_by_task(vectors, lambda size: np.zeros((size, size)), products), lambda parts: np.sum(parts, axis=0))
    values, turn = np.linalg.eigh(within.reshape(len(mean), -1) / spectrum.count)
    return Whitening(int(spectrum.count), spectrum.sums, np.maximum(values[::-1], 0), (basis @ turn)[:, ::-1])


def identity_error(whitened: DataFrame, column: str, count: int) -> float | None:
    """How far the covariance of the whitened rows is from the identity, in its worst entry.

    Coordinates that are null for every row take no part; None if all are.
    """
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    at = lambda i: F.get(column, F.lit(i))
    found = whitened.agg(*[F.covar_pop(at(i), at(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found) if value is not None), default=None)
