"""Principal components and whitening of embedding vectors by shifted CholeskyQR.

The centred vectors form a matrix with many rows and few columns. Each pass
over the table sums up the small Gram matrix of its rows, takes the Cholesky
factor, and divides the rows by it through a triangular solve; after two or
three passes the columns are orthonormal to double precision. The first pass
adds a small shift to the diagonal, so that the factor exists for nearly
dependent columns too. The product R of all factors has the same singular
values and right singular vectors as the whole matrix, so the singular value
decomposition of R gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.vectors import finite_rows, scaled_integers, vector_length

SCALE, OFFSET = 1024, 100_000
LIMIT = 1 << 30
ROUNDING = np.finfo(np.float64).eps / 2
PASSES = 6  # two or three are enough unless columns depend on each other


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    length: int
    count: int
    sums: np.ndarray  # of the integer vectors, by dimension
    directions: np.ndarray  # one unit column for each component, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance

    def deviations(self, integers: np.ndarray) -> np.ndarray:
        """``count * x - sums``, exact."""
        return self.count * integers - self.sums

    def whiten(self, integers: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each divided by its standard deviation; NaN where that is 0."""
        along = self.deviations(integers) / self.count @ self.directions
        return np.divide(along, np.sqrt(self.variances), out=np.full_like(along, np.nan), where=self.variances > 0)


def _summed(table: DataFrame, vector: str, length: int, numbers: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``numbers`` returns for each batch of integer vectors.

    Tasks add up their batches, and Spark adds up the tasks' sums number by number.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + numbers(integer_vectors(batch.column(0), length)[1])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "number"])

    found = table.select(vector).mapInArrow(add, f"place bigint, number {kind}").groupBy("place").agg(F.sum("number"))
    return np.array([number for _, number in sorted(found.collect())])


def integer_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the finite vectors, and ``floor(1024 * component) + 100000`` of each component."""
    rows, values = finite_rows(column, length)
    return rows, scaled_integers(values, SCALE, LIMIT) + OFFSET


def divide_by_factor(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, column by column."""
    solved = np.empty_like(rows)
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def fit_whitening(table: DataFrame, vector: str, components: int = 8) -> Whitening | None:
    """The leading principal components of the column's vectors; None without any vector.

    Vectors that aren't finite, or don't have the most common length, take no
    part. Repeated rows count each time. Each component's largest entry is
    positive. Only sums over the dimensions, or pairs of them, reach the driver.
    """
    length = vector_length(table, vector)
    if not length:
        return None
    totals = _summed(table, vector, length, lambda x: np.array([len(x), *x.sum(axis=0)]), "bigint")
    count, sums = int(totals[0]) if len(totals) else 0, totals[1:]
    if not count:
        return None
    pairs = np.triu_indices(length)
    factors: list[np.ndarray] = []

    def gram(integers: np.ndarray) -> np.ndarray:
        rows = (count * integers - sums) / count
        for factor in factors:
            rows = divide_by_factor(rows, factor)
        return (rows.T @ rows)[pairs]

    combined, spread = np.eye(length), 0.0
    for number in range(PASSES):
        upper = np.zeros((length, length))
        upper[pairs] = _summed(table, vector, length, gram, "double")
        matrix = upper + np.triu(upper, 1).T
        if number == 0:
            spread = np.trace(matrix)
            if not spread:
                break
        shift = 11 * (count * length + length * (length + 1)) * ROUNDING * np.linalg.norm(matrix, 2)
        try:
            factor = np.linalg.cholesky(matrix + (shift * np.eye(length) if number == 0 else 0)).T
        except np.linalg.LinAlgError:  # dependent columns
            factor = np.linalg.cholesky(matrix + shift * np.eye(length)).T
        combined = factor @ combined
        factors.append(factor)
        if number and np.abs(matrix - np.eye(length)).max() < 1e-6:
            break  # this factor has taken away what was left
    _, singular, rows = np.linalg.svd(combined if spread else np.zeros((length, length)))
    largest = rows[np.arange(length), np.abs(rows).argmax(axis=1)]
    directions = (rows * np.sign(largest)[:, None]).T
    singular = np.where(singular > singular[0] * 1e-10, singular, 0)
    variances = singular**2 / count
    explained = variances / variances.sum() if spread else variances
    return Whitening(length, count, sums, directions[:, :components], variances[:components], explained[:components])


def identity_error(table: DataFrame, vector: str, fitted: Whitening) -> float:
    """Largest entry, in absolute value, of the whitened vectors' covariance minus the identity; 0 without components of any variance."""
    used = fitted.variances > 0

    def products(integers: np.ndarray) -> np.ndarray:
        whitened = fitted.whiten(integers)[:, used]
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    n = int(used.sum())
    if not n:
        return 0.0
    found = _summed(table, vector, fitted.length, products, "double") / fitted.count
    covariance = found[n:].reshape(n, n) - np.outer(found[:n], found[:n])
    return float(np.abs(covariance - np.eye(n)).max())


def whiten_vectors(table: DataFrame, vector: str, fitted: Whitening | None, key: str) -> DataFrame:
    """One row for each usable vector and component: the key, ``component`` from 1, ``deviation`` and ``whitened``.

    ``deviation`` is the vector's exact squared distance to the mean, times the
    squared number of vectors; null if a long can't hold it. ``whitened`` is
    null for a component along which nothing varies.
    """
    schema = table.select(key, F.lit(0).alias("component"), F.lit(0).cast("bigint").alias("deviation"), F.lit(0.0).alias("whitened")).schema
    for field in schema.fields[1:]:
        field.nullable = True
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        components = len(fitted.variances)
        for batch in batches:
            rows, integers = integer_vectors(batch.column(1), fitted.length)
            apart = fitted.deviations(integers)
            if apart.size and fitted.length * float(np.abs(apart).max()) ** 2 >= 2.0**63:
                squares = [sum(int(a) ** 2 for a in row) for row in apart]
                deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            else:
                deviation = pa.array((apart**2).sum(axis=1))
            each = pa.array(np.repeat(np.arange(len(rows)), components))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(rows))),
                    deviation.take(each),
                    pa.array(fitted.whiten(integers).ravel(), from_pandas=True),
                ],
                names=[key, "component", "deviation", "whitened"],
            )

    return table.select(key, vector).mapInArrow(whiten, schema)
