"""Host recommendations: held-out visits are recovered better than chance."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.operators.recommend import recommend_hosts, visitor_id


def test_visitor_id_prefers_uid(spark):
    df = spark.createDataFrame([("uid=abc; sid=1", "1.2.3.4"), ("sid=2", "5.6.7.8"),
                                ("a=1; uid=z", "9.9.9.9")], "cookies string, ip string")
    got = [r[0] for r in df.select(visitor_id()).collect()]
    assert got == ["uid:abc", "ip:5.6.7.8", "uid:z"]


def test_held_out_hosts_are_recommended(spark):
    rng = random.Random(2)
    # Made-up visitors in two taste groups, each visiting hosts of its group.
    groups = {0: ["a%d.example.com" % i for i in range(8)],
              1: ["b%d.example.com" % i for i in range(8)]}
    rows, held_out = [], {}
    for v in range(120):
        g = v % 2
        hosts = rng.sample(groups[g], 6)
        held_out["v%d" % v] = hosts[0]
        rows += [("v%d" % v, h, rng.randint(1, 5)) for h in hosts[1:]]
    ratings = spark.createDataFrame(rows, "visitor string, host string, visits long")
    recs = recommend_hosts(ratings, k=3, rank=4, max_iter=8)
    got = {}
    for r in recs.collect():
        got.setdefault(r["visitor"], []).append(r["host"])
    hits = sum(held_out[v] in hs for v, hs in got.items())
    same_group = sum(all(h[0] == v_host[0] for h in got.get(v, []))
                     for v, v_host in held_out.items())
    # Random choice of 3 among the 11 unvisited hosts hits about 27 %.
    assert hits / len(held_out) > 0.5
    assert same_group / len(held_out) > 0.9
    visited = set((r[0], r[1]) for r in rows)
    assert not any((r["visitor"], r["host"]) in visited for r in recs.collect())
    assert recs.groupBy("visitor").count().agg(F.max("count")).first()[0] <= 3


def test_busy_visitors_get_as_many_hosts_as_others(spark):
    visited = {"v1": 1, "v2": 3, "v3": 12, "v4": 14, "v5": 16}
    rows = [(v, "h%02d" % ((k + n) % 16), 1) for v, n in visited.items() for k in range(n)]
    ratings = spark.createDataFrame(rows, "visitor string, host string, visits long")
    got = recommend_hosts(ratings, k=3, rank=2, max_iter=2).groupBy("visitor").count().collect()
    hosts = len({h for _, h, _ in rows})
    assert {r[0]: r[1] for r in got} == {
        v: min(3, hosts - n) for v, n in visited.items() if n < hosts}


def test_ratings_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(visitor):
        computed.add(1)
        return visitor

    rows = [("v%d" % v, "h%d" % (v + n), 1) for v in range(6) for n in range(3)]
    ratings = spark.createDataFrame(rows, "visitor string, host string, visits long")
    counted = ratings.withColumn("visitor", F.udf(count, "string")("visitor"))
    assert recommend_hosts(counted, k=1, rank=2, max_iter=2).count() == 6
    assert computed.value == len(rows)
