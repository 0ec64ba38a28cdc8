"""Whitening: vectors in uncorrelated directions, each with variance 1.

Spark adds up the covariance of all different vectors, centred before they are
multiplied. Its eigenvectors are first found in single precision and then
corrected by matrix multiplications in extended precision (Ogita and Aishima's
iteration), each of which doubles the number of right digits. Eigenvalues too
close for the iteration to tell apart are solved again among themselves, in
the few directions that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyline.llm.vectors import CELLS, as_matrix, collect_cells, summed_cells
from tallyline.session import materialize

_HIGH = np.longdouble
_CORRECTIONS = 12
_ROWS_AT_ONCE = 4096


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as
    columns, right to double precision."""
    a = a.astype(_HIGH)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(_HIGH)
    for _ in range(_CORRECTIONS):
        apart = np.eye(len(a), dtype=_HIGH) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(apart))
        # Eigenvalues nearer than this can't be told apart yet.
        close = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(apart))
        gap = values[None, :] - values[:, None]
        told = np.abs(gap) > close
        change = np.where(told, (s + values * apart) / np.where(told, gap, 1), apart / 2)
        x = x + x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for some in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > close) + 1):
            if len(some) > 1:
                x[:, some] = x[:, some] @ _among_themselves(a, x[:, some], values[some].mean())
        if np.abs(change).max() < np.finfo(float).eps / 4:
            break
    # Turning close eigenvectors leaves them slightly oblique.
    for _ in range(3):
        x = x + x @ (np.eye(len(a), dtype=_HIGH) - x.T @ x) / 2
    values = (x * (a @ x)).sum(axis=0) / np.square(x).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def _among_themselves(a: np.ndarray, x: np.ndarray, middle: np.floating) -> np.ndarray:
    """How to turn the close eigenvectors ``x`` into their directions' own."""
    small = x.T @ (a @ x - middle * x)
    size = np.abs(small).max()
    # Equal eigenvalues: any directions do.
    if size <= np.finfo(_HIGH).eps * len(a):
        return np.eye(len(small), dtype=_HIGH)
    return np.linalg.eigh((small / size).astype(float))[1][:, ::-1].astype(_HIGH)


@dataclass
class Whitening:
    """A centre and directions; of a fixed size, whatever they were fitted on."""

    n: int  # different vectors it was fitted on
    sums: np.ndarray  # of their components, exact
    variances: np.ndarray  # along the directions, falling
    directions: np.ndarray  # unit vectors, one a column
    total_variance: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """A row for each vector; 0 along directions without variance."""
        held = self.variances > 0
        centred = x.astype(float) - (self.sums / max(self.n, 1)).astype(float)
        return centred @ (self.directions * np.where(
            held, 1 / np.sqrt(np.where(held, self.variances, 1)), 0))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for k in range(0, len(batch), _ROWS_AT_ONCE):
            yield as_matrix(batch.column(0).slice(k, _ROWS_AT_ONCE), width)


def _component_sums(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return summed_cells(np.r_[len(x), x.sum(axis=0)] for x in _matrices(batches, width))


def _products(centre: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of components, counted from the whole number next to their mean."""
    def products() -> Iterator[np.ndarray]:
        for x in _matrices(batches, len(centre)):
            x = x - centre.astype(x.dtype)
            # Doubles multiply faster, and exactly where sums stay below 2**53.
            exact = float if len(x) * int(np.abs(x).max()) ** 2 < 2 ** 53 else object
            yield (x.astype(exact).T @ x.astype(exact)).astype(np.int64 if exact is float else object)

    return summed_cells(products())


def _whitened_products(whitening: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(whitening.variances) + 1,) * 2)
    for x in _matrices(batches, len(whitening.sums)):
        z = np.c_[whitening.apply(x), np.ones(len(x))]
        total += z.T @ z
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                     ["cell", "value"])


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """The whitening of ``vector`` (array of bigint), each different vector
    counted once, along the ``components`` directions of most variance (all).

    ``identity_error`` is measured: the whitened vectors' covariance, gathered
    once more from all of them, less the identity, at its largest. Shorter
    vectors count as ending in zeros. No vectors give no directions.
    """
    fitted = materialize(vectors.select("vector").distinct(), "different-vectors")
    width = fitted.agg(F.max(F.size("vector"))).first()[0] or 0
    found = collect_cells(fitted.mapInArrow(partial(_component_sums, width), CELLS), (width + 1,))
    n, sums = int(found[0]), found[1:]
    if not n:
        return Whitening(0, np.zeros(0, object), np.zeros(0), np.zeros((0, 0)), 0.0)
    centre = (2 * sums + n) // (2 * n)
    products = collect_cells(fitted.mapInArrow(partial(_products, centre), CELLS), (width, width))
    # What is left of the mean is at most a half, so nothing cancels.
    rest = ((sums - n * centre).astype(_HIGH) / n)
    covariance = products.astype(_HIGH) / n - np.outer(rest, rest)
    values, directions = eigen(covariance)
    values = np.where(values > np.finfo(float).eps * width * values.max(initial=0), values, 0)
    kept = slice(components)
    whitening = Whitening(n, sums, values[kept], directions[:, kept], float(np.trace(covariance)))

    size = len(whitening.variances) + 1
    cells = fitted.mapInArrow(partial(_whitened_products, whitening), "cell bigint, value double")
    total = np.zeros((size, size))
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total.flat[cell] = value / n
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    whitening.identity_error = float(np.abs(covariance - np.diag(whitening.variances > 0)).max(initial=0))
    return whitening


def whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (array of double), their coordinates along
    the directions. A column of this name is replaced; repeated rows are kept."""
    rest = [c for c in vectors.columns if c != "whitened"]
    at = rest.index("vector")
    vectors = vectors.select(*(F.col(f"`{c}`") for c in rest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whitening.apply(as_matrix(batch.column(at), len(whitening.sums)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(rows), pa.list_(pa.float64()))], [*rest, "whitened"])

    return vectors.mapInArrow(run, StructType([
        *vectors.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))
