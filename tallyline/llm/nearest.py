"""Exact top-k search by inner product, with a table of pivot distances.

Vectors get one more coordinate that brings all to the same length, so the
largest inner products belong to the nearest vectors. Each keeps its distances
to a set of pivots; by the triangle inequality, a query's distance to a vector
is at least the largest difference of their distances to a pivot. Groups of
candidates are evaluated in the order of that bound until no other can hold one
of the top k.

Queries and candidates are dealt into blocks, and each pair of blocks is a group
that Spark shuffles to a task; only a block's own top k leaves it. Blocks are of
bounded size, but large, as each row is copied once for every block on the other
side. Components travel in the smallest type that holds them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import materialize

PIVOTS = 32
# Components in a block of candidates and of queries at most, and the fewest rows
# that are worth a block of their own.
BLOCK_CELLS, QUERY_CELLS = 1 << 24, 1 << 22
LEAST_ROWS = 4096
GROUP_ROWS = 512
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; short vectors end in zeros."""
    vectors = rows.column("vector").combine_chunks()
    cells = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), cells.dtype)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = cells
    return rows.column("vec_id").to_numpy(), out


def _distances(x: np.ndarray, extra: np.ndarray, pivots: np.ndarray,
               pivot_extra: np.ndarray) -> np.ndarray:
    """Distances between lengthened vectors and lengthened pivots."""
    square = (np.square(x).sum(axis=1) + extra ** 2)[:, None] \
        + np.square(pivots).sum(axis=1) + pivot_extra ** 2 \
        - 2 * (x @ pivots.T + np.outer(extra, pivot_extra))
    return np.sqrt(np.maximum(square, 0))


def _lengthened_distances(x: np.ndarray, longest: float, pivots: np.ndarray,
                          pivot_extra: np.ndarray) -> np.ndarray:
    """Distances of candidates, of which few at a time are held as doubles."""
    def part(rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(float)
        return _distances(rows, _rest(rows, longest), pivots, pivot_extra)
    return np.concatenate([part(x[at:at + LEAST_ROWS]) for at in range(0, len(x), LEAST_ROWS)])


def _rest(x: np.ndarray, longest: float) -> np.ndarray:
    """The coordinate that brings each vector to the length ``longest``."""
    return np.sqrt(np.maximum(longest ** 2 - np.square(x).sum(axis=1), 0))


def _best(query: np.ndarray, found: np.ndarray, scores: np.ndarray, ids: np.ndarray,
          k: int) -> np.ndarray:
    """Positions of each query's ``k`` largest scores, ties to the smaller id."""
    order = np.lexsort((ids[found], -scores, query))
    starts = np.flatnonzero(np.r_[True, query[order][1:] != query[order][:-1]])[:len(order)]
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


def top_of_block(queries: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, np.ndarray],
                 pivots: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, ...]:
    """The block's best ``k`` for each query: positions of queries and of block
    rows, and their scores. Rows with the query's id are passed over.

    Rows near the same pivot form groups, which share a range of distances to
    every pivot. Groups are evaluated from the best bound on, each for those
    queries alone that could still find one of their best ``k`` in it.
    """
    query_ids, q = queries
    ids, x = block
    qf, pf = q.astype(float), pivots.astype(float)
    # No score, nor a part of its sum, is beyond this. Whole numbers stay exact in
    # floats below 2**24 and in doubles below 2**53.
    most = np.sqrt(np.square(qf).sum(axis=1).max()) * longest
    exact = np.float32 if most < 2 ** 23 else np.float64 if most < 2 ** 52 else np.int64
    none = np.iinfo(np.int64).min if exact is np.int64 else -np.inf
    of_x = _lengthened_distances(x, longest, pf, _rest(pf, longest))
    of_q = _distances(qf, np.zeros(len(q)), pf, _rest(pf, longest))
    near = np.lexsort((of_x.min(axis=1), of_x.argmin(axis=1)))
    groups = [near[at:at + GROUP_ROWS] for at in range(0, len(near), GROUP_ROWS)]
    # By the triangle inequality, no row of a group is nearer to a query than this.
    apart = np.stack([np.maximum(of_q - of_x[g].max(axis=0), of_x[g].min(axis=0) - of_q)
                      .max(axis=1).clip(0) for g in groups], axis=1)
    square = (np.square(qf).sum(axis=1) + longest ** 2)[:, None]
    # The bound on the inner product, with room for rounding.
    bound = (square - apart ** 2) / 2 + 1e-6 * square + 1

    xe, qe = x.astype(exact), q.astype(exact)
    least = np.full(len(q), none, exact)
    query, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, exact)
    kept = 0
    order = np.argsort(-bound.mean(axis=0))
    for g in order:
        open_ = np.flatnonzero(bound[:, g] >= least)
        score = qe[open_] @ xe[groups[g]].T
        score[query_ids[open_][:, None] == ids[groups[g]]] = none
        if len(groups[g]) > k and (least[open_] == none).any():
            least[open_] = np.maximum(least[open_], np.partition(score, -k, axis=1)[:, -k])
        row, column = np.nonzero((score >= least[open_][:, None]) & (score > none))
        query, found = np.r_[query, open_[row]], np.r_[found, groups[g][column]]
        scores = np.r_[scores, score[row, column]]
        # Sorting is worth it once there is something new for many queries.
        if len(query) - kept > len(q) or g == order[-1]:
            best = _best(query, found, scores, ids, k)
            query, found, scores = query[best], found[best], scores[best]
            full = np.flatnonzero(np.bincount(query, minlength=len(q)) == k)
            last = np.searchsorted(query, full, "right") - 1
            least[full] = scores[last]
            kept = len(query)
    return query, found, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest integer
    inner products with ``vectors``, ties to the smaller ``vec_id``.

    Both frames have ``vec_id`` and ``vector`` (array of bigint). Rows with a
    query's own id are not its candidates. Null ids, null vectors and vectors
    with nulls take no part; shorter vectors count as ending in zeros. Equal
    query rows count once, and an id with several query vectors gets the best
    of all of them; repeated candidates are all candidates.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull()))
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"),
               F.col("vector").cast("array<bigint>").alias("vector")]
    vectors = materialize(vectors.where(usable).select(*columns), "vectors")
    queries = materialize(queries.where(usable).select(*columns).distinct(), "query-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = [F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))]
    n, width, *ends, longest = vectors.select(*size, F.sqrt(F.max(square))).first()
    m, query_width, *query_ends = queries.select(*size).first()
    if not n or not m:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(width, query_width, 1)
    pivots = np.zeros((PIVOTS, width), np.int64)
    for row, found in zip(pivots, vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
                          .limit(PIVOTS).collect()):
        row[:len(found.vector)] = found.vector

    ends = [e for e in (*ends, *query_ends) if e is not None]
    kind = next(name for name, bits in (("tinyint", 7), ("smallint", 15), ("int", 31), ("bigint", 63))
                if all(-1 << bits <= e < 1 << bits for e in ends))
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    v_blocks = max(-(-n * width // BLOCK_CELLS), min(tasks, -(-n // LEAST_ROWS)))
    q_blocks = -(-m * width // QUERY_CELLS)

    def dealt(df: DataFrame, own: int, others: int, pair: Callable[[Column, Column], Column]) -> DataFrame:
        """Each row once for every block of the other side, with the ``pair``'s number."""
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        return (df.select("vec_id", F.col("vector").cast(f"array<{kind}>").alias("vector"),
                          block.alias("own"), other)
                .select(pair(F.col("own"), F.col("other")).cast("bigint").alias("pair"), "vec_id", "vector")
                # By number, as Spark would join small groups into one task, however long they take.
                .repartition(2 * v_blocks * q_blocks, "pair"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            (query_ids, q), block = _matrix(left, width), _matrix(right, width)
            for at in range(0, len(q), LEAST_ROWS):
                own = query_ids[at:at + LEAST_ROWS], q[at:at + LEAST_ROWS]
                query, found, scores = top_of_block(own, block, pivots, longest, k)
                parts.append(pa.table({"query_id": own[0][query], "vec_id": block[0][found],
                                       "score": scores.astype(np.int64)}))
        return pa.concat_tables(parts) if parts else FOUND.empty_table()

    sought = dealt(queries, q_blocks, v_blocks, lambda own, other: own * v_blocks + other)
    candidates = dealt(vectors, v_blocks, q_blocks, lambda own, other: other * v_blocks + own)
    found = sought.groupBy("pair").cogroup(candidates.groupBy("pair")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
