"""Short codes for vectors: each part is replaced by its nearest codebook entry.

Vectors of whole numbers are cut into equal parts, and each part position has a
codebook that is refined on all vectors. Distances are compared in the
Walsh-Hadamard transform of parts and entries (padded with zeros to a power of
two, p), which multiplies squared distances by p. The transform gathers most of
a difference in its first coefficients, those with few sign changes; so while
squared differences add up in that order, entries whose sum exceeds a distance
already reached are put aside. All sums are whole numbers, so codes and errors
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tallyline.llm.vectors import CELLS, as_matrix, collect_cells, exact, summed_cells

_ROWS_AT_ONCE = 4096


def walsh_hadamard(width: int) -> np.ndarray:
    """The transform's matrix for ``width`` numbers, padded with zeros: one
    column a coefficient, by rising number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (matrix[:, 1:] != matrix[:, :-1]).sum(axis=1)
    return matrix[np.argsort(changes)].T[:width]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (the first on ties) and its squared distance."""
    transform = walsh_hadamard(parts.shape[1])
    a, b = parts @ transform, entries @ transform
    sums = np.square(a[:, :1] - b[:, 0])
    # One entry's whole distance, of the likeliest by the first coefficient.
    likely = sums.argmin(axis=1)
    reached = np.square(a - b[likely]).sum(axis=1)
    part, entry = np.nonzero(sums <= reached[:, None])
    sums = sums[part, entry]
    for k in range(1, a.shape[1]):
        sums = sums + np.square(a[part, k] - b[entry, k])
        left = sums <= reached[part]
        part, entry, sums = part[left], entry[left], sums[left]
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])[:len(parts)]
    least = np.minimum.reduceat(sums, first) if len(parts) else sums
    best = np.flatnonzero(sums == least[part])
    best = best[np.r_[True, part[best][1:] != part[best][:-1]][:len(best)]]
    return entry[best], sums[best] // transform.shape[1]


def _assigned(codebooks: np.ndarray, vectors: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of vectors: their parts, entries' numbers and squared distances."""
    n_parts, _, width = codebooks.shape
    for k in range(0, len(vectors), _ROWS_AT_ONCE):
        parts = as_matrix(vectors.slice(k, _ROWS_AT_ONCE), n_parts * width
                          ).reshape(-1, n_parts, width)
        found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(n_parts)]
        yield parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums_by_entry(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the parts nearest to each entry, and their number."""
    n_parts, _, width = codebooks.shape

    def sums() -> Iterator[np.ndarray]:
        for batch in batches:
            for parts, codes, _ in _assigned(codebooks, batch.column(0)):
                out = np.zeros((*codebooks.shape[:2], width + 1), parts.dtype)
                for p in range(n_parts):
                    np.add.at(out[p], codes[:, p], np.c_[parts[:, p], np.ones(len(parts), np.int64)])
                yield out

    return summed_cells(sums())


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part position, entry, component) for ``vec_id, vector``.

    They start as the parts of the ``entries`` vectors with the smallest ids
    (fewer, if there are no more). Each round moves every entry to the mean,
    rounded down, of all parts nearest to it; an entry without any stays. The
    last part ends in zeros if the length doesn't divide, and so do vectors
    shorter than others. No vectors give codebooks without entries.
    """
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-length // parts))
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries)
    first = pa.array([r.vector for r in first.collect()], pa.list_(pa.int64()))
    codebooks = as_matrix(first, parts * width).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        cells = vectors.select("vector").mapInArrow(partial(_sums_by_entry, codebooks), CELLS)
        found = collect_cells(cells, (*codebooks.shape[:2], width + 1))
        sums, count = found[..., :-1], found[..., -1:]
        codebooks = exact(np.where(count > 0, sums // np.maximum(count, 1), codebooks))
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``codes``, the number (from 0) of each part's nearest
    entry, and ``error``, the squared distances summed over parts (null beyond
    64 bits). Columns of these names are replaced; repeated rows are kept."""
    rest = [c for c in vectors.columns if c not in ("codes", "error")]
    at = rest.index("vector")
    vectors = vectors.select(*(F.col(f"`{c}`") for c in rest))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assigned(codebooks, batch.column(at)))
            codes = [c for _, some, _ in found for c in some.astype(np.int32)]
            errors = [e if e < 1 << 63 else None
                      for _, _, some in found for e in some.sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.list_(pa.int32())), pa.array(errors, pa.int64())],
                [*rest, "codes", "error"])

    return vectors.mapInArrow(encode, StructType([
        *vectors.schema.fields, StructField("codes", ArrayType(IntegerType())),
        StructField("error", LongType())]))
