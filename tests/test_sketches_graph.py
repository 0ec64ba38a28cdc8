"""Approximate aggregates and graph components against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyline.operators.graph import connected_components, with_component_size
from tallyline.operators.sketches import heavy_hitters
from tallyline.plans import ledger as ledger_plans
from tallyline.plans import visits as visit_plans


def test_heavy_hitters_against_exact_counts(spark):
    rng = random.Random(3)
    # Skewed made-up items: one holds a third of rows, a few hold 1-3 %.
    items = (["hot"] * 3000 + ["warm%d" % i for i in range(5) for _ in range(200)]
             + ["rare%d" % rng.randrange(4000) for _ in range(5000)])
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    got = {r["item"]: r["count_est"] for r in heavy_hitters(df, "item", 0.01, k=200).collect()}
    exact = Counter(items)
    n = len(items)
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.005 * n
        assert exact[item] - n / 201 <= est <= exact[item]


def test_approx_top_hosts_bounds(spark, small):
    got = {r["host"]: r["count_est"] for r in visit_plans.approx_top_hosts(spark, small).collect()}
    exact = {r["clue"]: r["count"] for r in visit_plans.visits_by_host(spark, small).collect()}
    n = sum(exact.values())
    assert {h for h, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[h] >= 0.005 * n and abs(got[h] - exact[h]) <= 0.005 * n for h in got)


def test_approx_distinct_visitors_within_bounds(spark, small):
    est = {(r["host"], r["day"]): (r["visitors_est"], r["visits"]) for r in
           visit_plans.approx_distinct_visitors_by_host_day(spark, small).collect()}
    exact = {(r["host"], r["day"]): (r["visitors"], r["visits"]) for r in
             visit_plans.distinct_visitors_by_host_day(spark, small).collect()}
    assert set(est) == set(exact)
    rel = []
    for key, (e, visits) in est.items():
        x, v = exact[key]
        assert visits == v
        assert abs(e - x) <= max(2, 0.2 * x)
        if x:
            rel.append(abs(e - x) / x)
    assert sum(rel) / len(rel) <= 0.05


def test_price_quantiles_rank_error(spark, small):
    got = {r["order_month"]: r for r in
           ledger_plans.approx_trade_price_quantiles(spark, small).collect()}
    prices = {}
    for r in ledger_plans.ledger_trades(spark, small).select("order_month", "price").collect():
        prices.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(prices)
    for month, values in prices.items():
        values.sort()
        n = len(values)
        assert got[month]["trades"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[month][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_against_union_find(spark):
    rng = random.Random(11)
    nodes = ["n%03d" % i for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # A hub linked to many nodes, and a long chain.
    edges += [("n000", "n%03d" % i) for i in range(250, 300)]
    edges += [("n%03d" % i, "n%03d" % (i + 1)) for i in range(100, 140)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: (r["component"], r["size"])
           for r in with_component_size(connected_components(ndf, edf)).collect()}
    assert got == union_find(nodes, edges)


def test_transfer_graph_against_union_find(spark, tiny):
    rows = ledger_plans.ledger_valid_rows(spark, tiny).select(
        F.col("fields")[4].alias("a"), F.col("fields")[5].alias("b")).collect()

    def ok(x):
        return x is not None and x not in ("", "dummy")

    nodes = {x for r in rows for x in (r["a"], r["b"]) if ok(x)}
    edges = [(r["a"], r["b"]) for r in rows if ok(r["a"]) and ok(r["b"])]
    got = {r["node"]: (r["component"], r["size"])
           for r in ledger_plans.transfer_graph_components(spark, tiny).collect()}
    assert got == union_find(sorted(nodes), edges)


def test_day_sketches_merge_into_host_totals(spark, small):
    from tallyline.operators.sketches import merged_estimate
    sketches = visit_plans.visitor_sketches_by_host_day(spark, small)
    est = {r[0]: r[1] for r in sketches.groupBy("host").agg(
        merged_estimate("visitor_sketch")).collect()}
    exact = {r[0]: r[1] for r in visit_plans._visits(spark, small).where("ip <> ''")
             .groupBy("host").agg(F.count_distinct("ip")).collect()}
    for host, x in exact.items():
        assert abs(est[host] - x) <= max(2, 0.05 * x)
