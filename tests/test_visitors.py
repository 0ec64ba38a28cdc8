"""Cube, busiest hours and profiles against plain Python, on made-up visits."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tallyline.operators.cube import visit_cube
from tallyline.operators.visitors import (busiest_windows, host_transitions, page_report, visitor_key,
                                          visitor_profiles)
from tallyline.sources.sinks import ensure_database, save_lookup_table

START = dt.datetime(2025, 3, 1)
SPAN = 3600


def test_cube_counts_each_subset(spark):
    rng = random.Random(1)
    # One host and one address hold a third of the visits.
    rows = [(20250301 + rng.randint(0, 2), rng.choice(["", "A", "B"]),
             rng.choice(["hot", rng.choice("xyz")]), rng.choice(["9.9.9.9", "", str(rng.randint(0, 9))]))
            for _ in range(400)]
    visits = spark.createDataFrame(rows, "day bigint, province string, host string, ip string")
    expected = set()
    for kept in itertools.product([True, False], repeat=3):
        groups = {}
        for *dims, ip in rows:
            groups.setdefault(tuple(d if k else None for d, k in zip(dims, kept)), []).append(ip)
        expected |= {(*key, len(ips), len(set(ips) - {""})) for key, ips in groups.items()}
    got = list(map(tuple, visit_cube(visits).collect()))
    assert len(got) == len(expected) and set(got) == expected
    assert visit_cube(visits.where("day = 0")).collect() == []


def test_busiest_windows_begin_at_a_visit_and_exclude_their_end(spark):
    rng = random.Random(4)
    # "hot" has a third of all visits; moments repeat, and some lie exactly an hour apart.
    rows = [(rng.choice(["hot", f"ip{rng.randint(0, 5)}", f"ip{rng.randint(0, 40)}"]),
             START + dt.timedelta(minutes=rng.randint(0, 40) * 15)) for _ in range(900)]
    rows += [("edge", START), ("edge", START + dt.timedelta(seconds=SPAN)),
             ("near", START), ("near", START + dt.timedelta(seconds=SPAN, microseconds=-1))]
    events = spark.createDataFrame(rows, "ip string, at timestamp")
    expected = {}
    for ip in {r[0] for r in rows}:
        own = sorted(t for k, t in rows if k == ip)
        held = [sum(t <= u < t + dt.timedelta(seconds=SPAN) for u in own) for t in own]
        expected[ip] = (len(own), max(held), own[held.index(max(held))])
    got = {r.ip: (r.visits, r.peak, r.peak_start) for r in
           busiest_windows(events, "ip", "at", SPAN).collect()}
    assert got == expected and got["edge"][1] == 1 and got["near"][1] == 2


# Made-up visits: v goes a, b, a within minutes, then a again after more than half an hour.
def test_moves_and_stays(spark):
    minutes = [("v", 0, "a", "/x"), ("v", 10, "b", ""), ("v", 30, "a", "/y?q=/z"), ("v", 61, "a", "/x#f"),
               ("w", 0, "a", "/x"), ("w", 30, "b", "?q")]
    visits = spark.createDataFrame(
        [(f"http://{host}{rest}", host, f"uid={v}", "", START + dt.timedelta(minutes=m), 0, k)
         for k, (v, m, host, rest) in enumerate(minutes)],
        "url string, host string, cookies string, ip string, received_at timestamp, topic_partition int, msg_offset bigint")
    assert {tuple(r) for r in host_transitions(visits, 1800).collect()} == {("a", "b", 2, 2), ("b", "a", 1, 1)}
    assert {tuple(r) for r in page_report(visits, 1800).collect()} == {
        ("a", "/x", 3, 2, 3, 2, 2), ("a", "/y", 1, 1, 0, 1, 0), ("b", "/", 2, 2, 2, 2, 2)}
    assert page_report(visits.where("host = ''"), 1800).collect() == []


@pytest.mark.parametrize("cookies, expected", [
    ("uid=a1", "a1"), ("x=1; uid=a1 ;uid=b", "a1"), ("uid=;uid=b", "1.2.3.4"), ("", "1.2.3.4"),
    ("UID=a;xuid=b", "1.2.3.4"), ("uid=a=b", "a=b")])
def test_visitor_key(spark, cookies, expected):
    row = spark.createDataFrame([(cookies, "1.2.3.4")], "cookies string, ip string")
    assert row.select(visitor_key()).first()[0] == expected


def test_profiles_and_their_lookup(spark):
    at = [START + dt.timedelta(minutes=k) for k in range(5)]
    visits = spark.createDataFrame(
        [(0, 1, at[0], "b", "uid=v", "1.0.0.1"), (0, 2, at[1], "a", "uid=v", "1.0.0.1"),
         (1, 1, at[3], "c", "uid=v", "bad"), (0, 9, at[3], "d", "uid=v", "1.0.0.1"),
         (2, 1, at[4], "a", "", "1.0.0.2")],
        "topic_partition int, msg_offset bigint, received_at timestamp, host string, cookies string, ip string")
    bounds = spark.createDataFrame(
        [(1, 2 ** 24 + 1, "L\tnear\t\t", START), (1, 2 ** 32 - 1, "L\tfar\t\t", START)],
        "release_id int, end_ip bigint, location string, published_at timestamp")
    profiles = visitor_profiles(visits, bounds)
    assert {tuple(r) for r in profiles.collect()} == {
        ("v", at[0], at[3], 4, 4, "a", "c", "far"), ("1.0.0.2", at[4], at[4], 1, 1, "a", "a", "far")}

    ensure_database(spark, "profile_test")
    table = spark.table(save_lookup_table(profiles, "profile_test", "profiles", "visitor", buckets=8))
    found = table.where(F.col("visitor") == "v")
    assert found.count() == 1
    # The plan names the files left only where it keeps their order as well.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plan = table.where(F.col("visitor") == "v")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
