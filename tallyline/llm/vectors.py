"""Vectors of whole numbers: from Spark columns, and as matrices."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components below this, divided by the length, have sums of squared differences
# within 64 bits, also of transformed vectors.
_WITHIN_64_BITS = 1 << 26


def scaled_vectors(df: DataFrame, column: str, scale: int) -> DataFrame:
    """``df`` with ``vector``, the ``column``'s components times ``scale``,
    rounded down; without rows whose vector is null or holds null, infinite or
    undefined components."""
    x = F.col(column)
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (
        F.abs(c) < float("inf")))
    return df.where(usable).withColumn("vector", F.transform(
        x, lambda c: F.floor(c.cast("double") * scale)))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row for each vector; short ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return exact(out)


def exact(x: np.ndarray) -> np.ndarray:
    """``x`` as 64-bit integers, or as Python's own where sums of squares might
    need more."""
    peak = max(-int(x.min()), int(x.max())) if x.size else 0
    return x.astype(np.int64 if peak * x.shape[-1] < _WITHIN_64_BITS else object)


def summed_cells(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One task's sum of equally shaped arrays of whole numbers, as rows of
    ``cell, value``, for Spark to add up."""
    total = None
    for part in parts:
        part = part.ravel().astype(object)
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))),
             pa.array([Decimal(v) for v in total.tolist()], pa.decimal128(38, 0))], ["cell", "value"])


CELLS = "cell bigint, value decimal(38,0)"


def collect_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The tasks' sums added up; ``shape`` bounds what comes to the driver."""
    out = np.zeros(shape, object)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        out.flat[cell] = int(value)
    return out
