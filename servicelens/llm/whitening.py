"""Whitening of embeddings by an incremental eigendecomposition.

Each partition holds a mean and the eigendecomposition of its scatter matrix
(covariance times the number of vectors). New vectors come in blocks; a block is
centred and brought into triangular form, whose few rows have the same scatter.
Each row, and the distance between the means, adds a matrix of rank one, whose
new eigenvalues are the roots of a secular equation. The spectra of partitions
are combined in the same way, with one update for every eigenvector of the other.

What rounding has gathered on the way is removed by a last pass over all
vectors: the covariance is projected on the eigenvectors found, and the small
matrix that results is diagonalised (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servicelens.llm.arrow import map_batches, map_columns
from servicelens.llm.stages import written

COMPONENTS = 4
STEPS = 256

_GREATEST = 2.0**40
_BLOCK = 4096
_MERGED_AT_ONCE = 16
_EPSILON = np.finfo(float).eps
_SETTLED = 1e-12  # the last pass makes up for this
_SPECTRUM = "part long, n long, mean array<double>, factor array<double>"
_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass
class Spectrum:
    """The mean of `n` vectors and the eigenvalues (ascending) and eigenvectors (columns) of their scatter matrix."""

    n: int
    mean: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length), np.zeros(length), np.eye(length))

    def absorb(self, n: int, mean: np.ndarray, factor: np.ndarray) -> None:
        """Take in `n` vectors of which the mean is given, and rows that have the same scatter."""
        for row in factor:
            self._update(row, 1)
        self._update(mean - self.mean, self.n * n / (self.n + n))
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def _update(self, change: np.ndarray, weight: float) -> None:
        self.eigenvalues, self.vectors = rank_one_update(self.eigenvalues, self.vectors, change, weight)

    def add(self, vectors: np.ndarray) -> None:
        for at in range(0, len(vectors), _BLOCK):
            block = vectors[at : at + _BLOCK]
            mean = block.mean(axis=0)
            self.absorb(len(block), mean, np.linalg.qr(block - mean, mode="r"))

    def factor(self) -> np.ndarray:
        return (self.vectors * np.sqrt(np.maximum(self.eigenvalues, 0))).T


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding `weight` times the outer product of `change` with itself."""
    z = vectors.T @ change * np.sqrt(weight)
    size = float(z @ z)
    tolerance = 8 * _EPSILON * max(values[-1], size)
    if size <= tolerance:
        return values, vectors
    # Deflation: of equal eigenvalues, turn the eigenvectors so that the change touches only one of them ...
    edges = np.flatnonzero(np.diff(values) > tolerance) + 1
    if len(edges) + 1 < len(values):
        vectors, z = vectors.copy(), z.copy()
        for first, last in zip([0, *edges], [*edges, len(values)]):
            part = z[first:last]
            length = np.linalg.norm(part)
            if last - first > 1 and length > 0:
                mirror = part / length
                mirror[-1] += np.copysign(1.0, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, first:last] -= 2 * np.outer(vectors[:, first:last] @ mirror, mirror)
                part[-1] = -np.copysign(length, part[-1])
                part[:-1] = 0
    # ... and leave alone what it hardly touches.
    touched = np.flatnonzero(np.abs(z) * np.sqrt(size) > tolerance)
    if not len(touched):
        return values, vectors
    roots, turned = _secular(values[touched], z[touched])
    values, vectors = values.copy(), vectors.copy()
    values[touched], vectors[:, touched] = roots, vectors[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(poles) + z z', for ascending poles and no zero in z.

    Each root lies between two poles. It is searched for as a distance from the
    nearer one, so that the differences to all poles stay exact.
    """
    squares = z * z
    ends = np.append(poles[1:], poles[-1] + squares.sum())
    gaps = ends - poles
    middle = 1 + (squares[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0)
    near = middle >= 0  # the root is in the lower half
    origins = np.where(near, poles, ends)
    shifted = poles[:, None] - origins
    below, above = poles - origins, ends - origins
    low, high = np.where(near, 0, -gaps / 2), np.where(near, gaps / 2, 0)
    at = (low + high) / 2
    weights = gaps * np.where(near, squares, np.append(squares[1:], 0))
    for _ in range(60):
        inverse = 1 / (shifted - at)
        value, slope = 1 + squares @ inverse, squares @ (inverse * inverse)
        settled = np.abs(value) <= _SETTLED * (1 + squares @ np.abs(inverse))
        if settled.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # The next point is the root of a function with the same value and slope that has only the two nearest poles.
        left, right = below - at, above - at
        c = np.where(near, value - right * slope + weights / left**2, value - left * slope - weights / right**2)
        a, b = (left + right) * value - left * right * slope, left * right * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = at + step
        at = np.where(settled, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    apart = shifted - at  # pole minus root
    # The z for which these roots are exact gives eigenvectors at right angles.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.abs((apart / between).prod(axis=1))), z)
    turned = exact[:, None] / apart
    return origins + at, turned / np.linalg.norm(turned, axis=0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _spectrum_row(part: int, spectrum: Spectrum) -> dict:
    return {"part": [part], "n": [spectrum.n], "mean": [spectrum.mean], "factor": [spectrum.factor().ravel()]}


def _spectrum(distinct: DataFrame, length: int) -> Spectrum:
    """The spectrum of all vectors: one for each partition, combined a few at a time until one is left."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own, part = Spectrum.empty(length), 0
        for batch in batches:
            if batch.num_rows:
                part = batch.column(0)[0].as_py()
                own.add(_matrix(batch.column(1)).astype(float))
        if own.n:
            yield _spectrum_row(part, own)

    schema = to_arrow_schema(StructType.fromDDL(_SPECTRUM))

    def merge(group: pa.Table) -> pa.Table:
        own, rows = Spectrum.empty(length), group.sort_by("part").to_pylist()
        for row in rows:
            own.absorb(row["n"], np.array(row["mean"]), np.array(row["factor"]).reshape(-1, length))
        return pa.table(_spectrum_row(rows[0]["part"] // _MERGED_AT_ONCE, own), schema)

    found = written(map_batches(distinct.select(F.spark_partition_id().cast("long"), "steps"), fit, _SPECTRUM), "spectra")
    while found.agg(F.max("part")).first()[0] > 0:
        found = written(found.groupBy(F.floor(F.col("part") / _MERGED_AT_ONCE)).applyInArrow(merge, _SPECTRUM), "spectra")
    row = found.first()
    last = Spectrum.empty(length)
    last.absorb(row["n"], np.array(row["mean"]), np.array(row["factor"]).reshape(-1, length))
    return last


def _total(distinct: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what `work` makes of each block of vectors; only the sums come to the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                part = work(_matrix(batch.column(0)))
                sums = part if sums is None else sums + part
        if sums is not None:
            yield {"at": np.arange(sums.size), "value": sums.ravel()}

    sums = map_batches(distinct.select("steps"), add, f"at long, value {kind}").groupBy("at")
    # Whole numbers are added up exactly, whatever their size.
    rows = sums.agg(F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else "value").alias("value")).orderBy("at").collect()
    return np.array([row["value"] for row in rows])


def _deviations(steps: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact squared distance of n times each vector from the sums."""
    greatest = max(int(np.abs(steps).max(initial=0)), 1)
    if steps.shape[1] * greatest * max(greatest, *map(abs, sums)) >= 1 << 62:
        steps = steps.astype(object)
    squares, products = (steps * steps).sum(axis=1).tolist(), (steps @ np.array(sums, steps.dtype)).tolist()
    own = sum(s * s for s in sums)
    return [n * n * square - 2 * n * product + own for square, product in zip(squares, products)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project embeddings on their first principal components, each scaled to variance 1.

    Entries are first rounded down to whole steps of 1/256. Mean and covariance
    are those of the distinct vectors that result. Returns a row for each vector
    and component (numbered from 1 by falling variance): `vec_id`, `component`,
    `n` (distinct vectors), `deviation` (the exact squared distance, in steps,
    of n times the vector from the sum of all), `whitened`, `explained` (the
    component's share of the variance) and `identity_error` (how far the
    covariance of what is returned is from the identity).

    Rows are left out whose vector is null or empty, holds a null or non-finite
    entry or one of 2**32 or more, or has another length than most (of equally
    frequent lengths, the shortest counts). Components without variance are not
    returned, so a table with fewer than two distinct vectors gives no rows.
    Repeated rows and rows without a vec_id are projected like any other. Other
    columns are ignored.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()

    def round_down(ids: pa.Array, column: pa.Array) -> dict:
        sizes = np.diff(column.offsets.to_numpy())
        entries = column.flatten().to_numpy(zero_copy_only=False)  # null becomes NaN
        usable = np.isfinite(entries) & (np.abs(entries) * STEPS < _GREATEST)
        bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~usable], minlength=len(sizes)) > 0
        steps = np.floor(STEPS * np.where(usable, entries, 0)).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return {"vec_id": ids, "steps": pa.ListArray.from_arrays(pa.array(offsets), pa.array(steps)), "usable": ~bad}

    doubles = F.col("embedding").cast("array<double>").alias("embedding")
    rows = embeddings.select("vec_id", doubles).where("size(embedding) > 0")
    vectors = map_columns(rows, round_down, f"vec_id {kind}, steps array<long>, usable boolean").where("usable").drop("usable")
    vectors = written(vectors, "embedding-steps")
    usual = vectors.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    nothing = vectors.sparkSession.createDataFrame([], f"vec_id {kind}, {_RESULT}")
    if usual is None:
        return nothing
    vectors = vectors.where(F.size("steps") == usual["length"])
    distinct = written(vectors.select("steps").distinct(), "distinct-steps")

    n = distinct.count()
    sums = [int(s) for s in _total(distinct, lambda steps: steps.sum(axis=0), "long")]
    mean = np.array([s / n for s in sums])

    def covariance(directions: np.ndarray) -> np.ndarray:
        def products(steps: np.ndarray) -> np.ndarray:
            projected = (steps - mean) @ directions
            return projected.T @ projected

        return _total(distinct, products, "double").reshape(directions.shape[1], -1) / n

    basis = np.linalg.qr(_spectrum(distinct, usual["length"]).vectors)[0]
    small = covariance(basis)
    variances, turned = np.linalg.eigh(small)
    top = [i for i in np.argsort(-variances)[:components] if variances[i] > len(basis) * _EPSILON * np.trace(small)]
    if not top:
        return nothing
    scaled = basis @ turned[:, top] / np.sqrt(variances[top])
    error = float(np.abs(covariance(scaled) - np.eye(len(top))).max())
    explained = variances[top] / np.trace(small)

    def project(ids: pa.Array, column: pa.Array) -> dict:
        steps, count = _matrix(column) if len(column) else np.zeros((0, len(mean)), np.int64), len(top)
        repeat = np.repeat(np.arange(len(steps)), count)
        return {
            "vec_id": ids.take(pa.array(repeat)),
            "component": np.tile(np.arange(1, count + 1), len(steps)),
            "n": np.full(len(repeat), n),
            "deviation": pa.array(_deviations(steps, n, sums), pa.decimal128(38, 0)).take(pa.array(repeat)),
            "whitened": ((steps - mean) @ scaled).ravel(),
            "explained": np.tile(explained, len(steps)),
            "identity_error": np.full(len(repeat), error),
        }

    return map_columns(vectors, project, f"vec_id {kind}, {_RESULT}")


def report(embeddings: DataFrame) -> DataFrame:
    return whiten(embeddings).withColumn("deviation", F.col("deviation").cast("long"))
