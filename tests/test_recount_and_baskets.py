"""Counter corrections and items bought together, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from tallyline.operators.ledger import dedup_statements
from tallyline.operators.recount import correct_provinces, newest_release
from tallyline.operators.visits import count_counters
from tallyline.sources.sinks import KeyedStore

AT = dt.datetime(2025, 3, 1, 12)
BOUNDS = "release_id int, end_ip bigint, location string, published_at timestamp"


@pytest.fixture()
def bounds(spark):
    # 0.0.0.0-0.0.0.9 moves from A to B; everything else is in C.
    return spark.createDataFrame(
        [(1, 9, "L\tA", AT), (1, 2 ** 32 - 1, "L\tC", AT),
         (2, 9, "L\tB", AT + dt.timedelta(days=9)), (2, 2 ** 32 - 1, "L\tC", AT + dt.timedelta(days=9))],
        BOUNDS)


def test_corrections_remove_empty_counters_and_happen_once(spark, scratch, bounds):
    visits = spark.createDataFrame(
        [("0.0.0.1", "A"), ("0.0.0.1", "A"), ("0.0.0.2", "A"), ("9.9.9.9", "C"), ("bad", "C")],
        "ip string, province string").selectExpr(
            "*", "'h' AS host", "20250301L AS day", "timestamp'2025-03-01 12:00:00' AS received_at")
    store = KeyedStore(spark, scratch, ["category", "clue", "date"])
    with pytest.raises(ValueError):
        correct_provinces(store, visits, bounds)
    store.write_batch(count_counters(visits), 0)

    changes = correct_provinces(store, visits.drop("province"), bounds)
    assert {tuple(r) for r in changes.collect()} == {
        ("province", clue, date, old, new) for date in (0, 20250301)
        for clue, old, new in (("A", 3, 0), ("B", 0, 3))}
    corrected = {tuple(r) for r in store.read().select("category", "clue", "date", "count").collect()}
    assert corrected == {("", "", 0, 5)} | {
        (category, clue, date, n) for date in (0, 20250301)
        for category, clue, n in (("host", "h", 5), ("province", "B", 3), ("province", "C", 2))}

    assert correct_provinces(store, visits.drop("province"), bounds).isEmpty()
    assert store.committed_batches() == [0, 1]
    # Snapshots leave removed counters out, and later batches may bring them back.
    store.compact()
    assert store.read().where("clue = 'A'").isEmpty()
    store.write_batch(count_counters(visits.limit(1), ["province"]), 2)
    assert store.read().where("clue = 'A'").first()["count"] == 1


def test_newest_release_by_time_then_id(spark):
    rows = [(3, 1, "", AT), (1, 1, "", AT + dt.timedelta(1)), (2, 1, "", AT + dt.timedelta(1))]
    assert [r.release_id for r in newest_release(spark.createDataFrame(rows, BOUNDS)).collect()] == [2]
    assert newest_release(spark.createDataFrame([], BOUNDS)).collect() == []


def test_rows_are_dealt_by_size_before_transactions_are_sorted(spark):
    lines = spark.createDataFrame([], "file_name string, line_no bigint, value string, landed_at timestamp")
    plan = dedup_statements(lines.coalesce(1))._jdf.queryExecution().analyzed().toString()
    # Below the aggregation, so that no task sorts more than a part of bounded size.
    assert -1 < plan.find("Aggregate [order_num") < plan.find("RebalancePartitions")
