"""Visits and distinct visitors over every subset of day, province and host.

A ``CUBE`` with a distinct count would write each visit once for each of the
eight subsets. Here visits are first counted by all three dimensions and
address; a coarser subset is then derived from the counts of a finer one, by
address again, so each step reads less than the one before. Because the address
is always part of the shuffle's key, a host or day with a large share of all
visits is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import materialize

DIMENSIONS = ("day", "province", "host")


def visit_cube(visits: DataFrame) -> DataFrame:
    """``day, province, host, visits, visitors``; null stands for "all".

    ``visits`` has the three dimensions and ``ip``. An empty address counts as a
    visit, not as a visitor. No visits give no rows.
    """
    def by(finer: DataFrame, *dims: str) -> DataFrame:
        return finer.groupBy(*dims, "ip").agg(F.sum("n").alias("n"))

    # Written once, as all eight subsets start from it.
    finest = materialize(visits.groupBy(*DIMENSIONS, "ip").agg(F.count(F.lit(1)).alias("n")),
                         "cube")
    day_province = by(finest, "day", "province")
    province_host = by(finest, "province", "host")
    province = by(day_province, "province")
    counted = {
        DIMENSIONS: finest, ("day", "province"): day_province, ("day", "host"): by(finest, "day", "host"),
        ("province", "host"): province_host, ("day",): by(day_province, "day"),
        ("province",): province, ("host",): by(province_host, "host"), (): by(province)}

    out = None
    for dims, counts in counted.items():
        rows = counts.groupBy(*dims).agg(
            F.sum("n").alias("visits"), F.count(F.when(F.col("ip") != "", 1)).alias("visitors"))
        rows = rows.where("visits > 0").select(
            *(F.col(d) if d in dims else F.lit(None).cast(visits.schema[d].dataType).alias(d)
              for d in DIMENSIONS), "visits", "visitors")
        out = rows if out is None else out.unionByName(rows)
    return out
