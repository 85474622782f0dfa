"""Columns of embedding vectors as number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_length(table: DataFrame, vector: str) -> int:
    """The most common length of the column's vectors, of several the longest; 0 without any."""
    lengths = table.groupBy(F.size(vector).alias("length")).count().where("length > 0")
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def is_finite(vector: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    limit = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & fine


def finite_rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the finite vectors of this length, and these vectors as a matrix of doubles."""
    rows = np.flatnonzero(pc.equal(pc.list_value_length(column), length).fill_null(False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(values).all(axis=1)  # null components have become NaN
    return rows[finite], values[finite]


def scaled_integers(values: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * value)`` as integers; an error beyond ``limit``, where sums of products would no longer be exact."""
    scaled = np.floor(scale * values)
    if scaled.size and np.abs(scaled).max() > limit:
        raise ValueError(f"vector components must lie within {limit / scale:g} of 0")
    return scaled.astype(np.int64)
