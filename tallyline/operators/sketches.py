"""Approximate aggregates with small, mergeable state.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a
  few kilobytes per group, stored as binary, and mergeable with
  ``hll_union_agg`` (per-day sketches give any longer span without
  rereading visits).
* Quantiles use Spark's ``percentile_approx`` summaries.
* Heavy hitters use DataSketches frequent-item sketches (``approx_top_k``),
  which hold a bounded number of counters whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, min_share: float,
                  k: int | None = None) -> DataFrame:
    """Items holding at least ``min_share`` of rows: ``item, count_est``.

    One aggregate keeps up to ``k`` counters (by default 100 for each item
    that can hold the share), which errs by a few ``rows / k`` at most. The
    threshold sits a quarter of ``min_share`` lower, so no such item is missed.
    """
    most = int(1 / min_share)
    k = k or 100 * most
    found = df.agg(F.count(F.lit(1)).alias("n"), F.expr(
        f"approx_top_k(`{column}`, {2 * most}, {k})").alias("top"))
    return (found.select("n", F.inline("top")).where(
        F.col("item").isNotNull() & (F.col("count") >= 0.75 * min_share * F.col("n")))
        .select("item", F.col("count").alias("count_est")))


# log2 of the HLL sketch buckets: about 1.6 % relative standard error.
HLL_LG_K = 12


def distinct_sketch(column, lg_k: int = HLL_LG_K):
    """Aggregate: HLL sketch (binary) of the non-NULL values of ``column``."""
    return F.hll_sketch_agg(column, lg_k)


def merged_estimate(sketch_column):
    """Aggregate: estimated distinct count of the union of sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column, True))
