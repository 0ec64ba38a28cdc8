"""Host recommendations from visit history with implicit-feedback ALS.

Visitors are identified by the ``uid`` in their cookies, or by their IP
when there is none. Visit counts per (visitor, host) are the implicit
ratings for Spark ML's alternating least squares, which factorises the
visitor-host matrix in blocks across the cluster. ALS needs integer ids;
they are dense positions assigned without a single-task window.
Recommendations exclude hosts the visitor already visited.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.ordering import with_position
from tallyline.session import materialize

# The visitor id in a cookie string: the value of the ``uid`` entry.
UID_PATTERN = r"(?:^|;\s*)uid=([^;]*)"


def visitor_id(cookies: str = "cookies", ip: str = "ip"):
    """``uid`` from the cookies, else ``ip:<address>``."""
    uid = F.regexp_extract(F.col(cookies), UID_PATTERN, 1)
    return F.when(uid != "", F.concat(F.lit("uid:"), uid)).otherwise(
        F.concat(F.lit("ip:"), F.col(ip)))


def visit_ratings(visits: DataFrame) -> DataFrame:
    """``visitor, host, visits`` from accepted visits."""
    return (visits.select(visitor_id().alias("visitor"), "host")
            .groupBy("visitor", "host").agg(F.count(F.lit(1)).alias("visits")))


def recommend_hosts(ratings: DataFrame, k: int = 10, rank: int = 16,
                    max_iter: int = 10, reg: float = 0.05, alpha: float = 4.0,
                    seed: int = 7) -> DataFrame:
    """The ``k`` best unvisited hosts per visitor: ``visitor, rank, host, score``.

    Visitors are taken in classes by how many hosts they have visited (up to
    1, 2, 4, ...), and each class is given that many more than ``k`` hosts, so
    ``k`` remain once visited ones are dropped. Only a visitor with fewer
    unvisited hosts gets fewer.
    """
    # Both are read several times, and finding the visits takes longer than that.
    ratings = materialize(ratings, "ratings")
    visitors = with_position(ratings.select("visitor").distinct(),
                             [F.asc("visitor")], "visitor_idx")
    hosts = with_position(ratings.select("host").distinct(),
                          [F.asc("host")], "host_idx")
    indexed = materialize(
        ratings.join(visitors, "visitor").join(hosts, "host")
        .select(F.col("visitor_idx").cast("int").alias("visitor_idx"),
                F.col("host_idx").cast("int").alias("host_idx"),
                F.col("visits").cast("float").alias("visits")), "indexed-ratings")
    model = ALS(userCol="visitor_idx", itemCol="host_idx", ratingCol="visits",
                implicitPrefs=True, rank=rank, maxIter=max_iter, regParam=reg,
                alpha=alpha, seed=seed, coldStartStrategy="drop",
                nonnegative=True).fit(indexed)
    known = indexed.select("visitor_idx", "host_idx")
    visited = materialize(known.groupBy("visitor_idx").agg(
        F.pow(2, F.ceil(F.log2(F.count(F.lit(1))))).cast("int").alias("most")), "visited-hosts")
    classes = [r.most for r in visited.select("most").distinct().orderBy("most").collect()]
    recs = (reduce(DataFrame.unionByName, (
                model.recommendForUserSubset(visited.where(F.col("most") == most), k + most)
                for most in classes))
            .select("visitor_idx", F.posexplode("recommendations").alias("pos", "r"))
            .select("visitor_idx", F.col("r.host_idx").alias("host_idx"),
                    F.col("r.rating").cast("double").alias("score")))
    fresh = recs.join(known, ["visitor_idx", "host_idx"], "left_anti")
    ranked = fresh.withColumn("rank", F.row_number().over(
        Window.partitionBy("visitor_idx").orderBy(F.desc("score"), "host_idx")))
    ranked = ranked.where(F.col("rank") <= k)
    return (ranked.join(visitors.select(F.col("visitor_idx").cast("int")
                                        .alias("visitor_idx"), "visitor"),
                        "visitor_idx")
            .join(hosts.select(F.col("host_idx").cast("int").alias("host_idx"),
                               "host"), "host_idx")
            .select("visitor", F.col("rank").cast("int").alias("rank"), "host",
                    "score"))
