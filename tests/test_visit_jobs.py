"""Visit parsing, geolocation and counters on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyline.operators import geo
from tallyline.operators.visits import (accepted_visits, count_counters,
                                        rejected_messages)

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 3, 5, 12, 0, tzinfo=UTC)
EARLY = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Made-up IP database: four bounds, one release.
BOUNDS = [
    (1, 167772415, "甲国\t北省\t河市\t", EARLY),
    (1, 2130706431, "Farland\tFarland\t\t", EARLY),
    (1, 2147483647, "Loopback\tLoopback\t\t", EARLY),
    (1, 4294967295, "甲国\t南省\t山市\t东区", EARLY),
]
BOUNDS_SCHEMA = "release_id int, end_ip bigint, location string, published_at timestamp"
MESSAGE_SCHEMA = ("topic_partition int, msg_offset bigint, msg_time timestamp, "
                  "value string, received_at timestamp")


def messages(spark, values, at=DAY):
    rows = [(0, i, at, v, at) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_counters_of_three_messages(spark):
    # Made-up visit messages: one repeated, one with an impossible address.
    msgs = messages(spark, ["http://shop.example.com|10.0.0.9|sid=a",
                            "http://shop.example.com|10.0.0.9|sid=a",
                            "http://blog.example.org|300.1.1.1|sid=b"])
    bounds = spark.createDataFrame(BOUNDS, BOUNDS_SCHEMA)
    located = geo.geolocate(accepted_visits(msgs), bounds)
    got = {tuple(r) for r in count_counters(located).collect()}
    assert got == {
        ("", "", 0, 3),
        ("host", "shop.example.com", 0, 2), ("host", "shop.example.com", 20240305, 2),
        ("host", "blog.example.org", 0, 1), ("host", "blog.example.org", 20240305, 1),
        ("province", "北省", 0, 2), ("province", "北省", 20240305, 2),
        ("province", "Loopback", 0, 1), ("province", "Loopback", 20240305, 1),
    }


def test_edge_messages_accept_and_reject(spark):
    values = ["http://a.example.com|10.0.0.9|", "http://a.example.com|10.0.0.9|x||",
              "http://a.example.com|10.0.0.9|x|y", "http://a.example.com||x",
              "nourl|10.0.0.9|x", "http://u@A_b.example.com:81/|10.0.0.9|x", None]
    msgs = messages(spark, values)
    accepted = {r["msg_offset"]: r["host"] for r in accepted_visits(msgs).collect()}
    assert accepted == {1: "a.example.com", 3: "a.example.com", 5: "A_b.example.com"}
    reasons = {r["msg_offset"]: r["reason"] for r in rejected_messages(msgs).collect()}
    assert reasons == {0: "field_count", 2: "field_count", 4: "bad_url",
                       6: "null_value"}


def test_geolocate_boundaries_and_fallback(spark):
    bounds = spark.createDataFrame(BOUNDS, BOUNDS_SCHEMA)
    ips = ["0.0.0.0", "10.0.0.255", "10.0.1.0", "128.0.0.0", "255.255.255.255",
           "300.1.1.1", "1.2.3", "", "1.2.3.999"]
    df = spark.createDataFrame([(ip, DAY) for ip in ips], "ip string, received_at timestamp")
    got = {r["ip"]: (r["province"], r["fallback"])
           for r in geo.geolocate(df, bounds).collect()}
    assert got["0.0.0.0"] == ("北省", False)
    assert got["10.0.0.255"] == ("北省", False)
    assert got["10.0.1.0"] == ("Farland", False)
    assert got["128.0.0.0"] == ("南省", False)
    assert got["255.255.255.255"] == ("南省", False)
    for bad in ("300.1.1.1", "1.2.3", "", "1.2.3.999"):
        assert got[bad] == ("Loopback", True)


def test_release_in_force_at_receive_time(spark):
    later = dt.datetime(2024, 3, 1, tzinfo=UTC)
    bounds = spark.createDataFrame(
        BOUNDS + [(2, 4294967295, "Newland\tNew\t\t", later)], BOUNDS_SCHEMA)
    df = spark.createDataFrame(
        [("200.0.0.1", dt.datetime(2023, 1, 1, tzinfo=UTC)),
         ("200.0.0.1", dt.datetime(2024, 2, 29, tzinfo=UTC)),
         ("200.0.0.1", later), ("200.0.0.1", DAY)],
        "ip string, received_at timestamp")
    got = [(r["release_id"], r["province"])
           for r in geo.geolocate(df, bounds).orderBy("received_at").collect()]
    assert got == [(1, "南省"), (1, "南省"), (2, "New"), (2, "New")]


def test_geolocation_plan_is_a_hash_join(spark, tiny):
    from tallyline.plans.visits import visit_statistics
    plan = visit_statistics(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_geolocation_keeps_row_count(spark, small):
    from tallyline.plans.visits import _visits, enriched_visits
    assert enriched_visits(spark, small).count() == _visits(spark, small).count()


def test_counter_laws(spark, small):
    from tallyline.plans.visits import visit_statistics
    stats = visit_statistics(spark, small)
    sums = {r["category"] + str(r["date"] == 0): r["n"] for r in
            stats.groupBy("category", (F.col("date") == 0).alias("d"))
            .agg(F.sum("count").alias("n")).select(
                "category", F.col("d").alias("date"), "n")
            .withColumn("date", F.when(F.col("date"), 0).otherwise(1)).collect()}
    total = sums["True"]
    assert sums["hostTrue"] == total == sums["provinceTrue"]
    assert sums["hostFalse"] == total == sums["provinceFalse"]


def test_accepted_plus_rejected_is_input(spark, small):
    from tallyline.plans.visits import _visits, visit_rejects
    from tallyline.sources.tables import visit_messages
    n = visit_messages(spark, small).count()
    assert _visits(spark, small).count() + visit_rejects(spark, small).count() == n


def test_shuffled_range_join_matches_broadcast(spark, tiny):
    from tallyline.plans.visits import _visits
    from tallyline.sources.tables import ip_bounds

    from .helpers import bag
    visits, bounds = _visits(spark, tiny), ip_bounds(spark, tiny)
    broadcast = geo.geolocate(visits, bounds)
    shuffled = geo.geolocate(visits, bounds, max_broadcast_rows=0)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert bag(shuffled.collect()) == bag(broadcast.collect())
