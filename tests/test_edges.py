"""Edge cases: empty input, keys with commas, empty increments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyline.operators import geo, ledger
from tallyline.operators.visits import (accepted_visits, count_counters,
                                        merge_counters)

from .helpers import bag

MESSAGE_SCHEMA = ("topic_partition int, msg_offset bigint, msg_time timestamp, "
                  "value string, received_at timestamp")
BOUNDS_SCHEMA = "release_id int, end_ip bigint, location string, published_at timestamp"


def test_no_accepted_visit_gives_no_counter(spark):
    at = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    # Made-up messages that are all rejected.
    msgs = spark.createDataFrame([(0, 1, at, "nourl|1.2.3.4|c", at), (0, 2, at, None, at)],
                                 MESSAGE_SCHEMA)
    bounds = spark.createDataFrame([(1, 4294967295, "a\tb\t\t", at)], BOUNDS_SCHEMA)
    stats = count_counters(geo.geolocate(accepted_visits(msgs), bounds))
    assert stats.count() == 0


def test_merging_an_empty_delta_changes_nothing(spark):
    current = spark.createDataFrame([("", "", 0, 3), ("host", "h", 0, 2)],
                                    "category string, clue string, date bigint, count bigint")
    empty = current.limit(0)
    assert bag(merge_counters(current, empty).collect()) == bag(current.collect())
    assert bag(merge_counters(current, current).collect()) == bag(
        [("", "", 0, 6), ("host", "h", 0, 4)])


def test_comma_inside_account_stays_one_key(spark):
    t = "\t"
    # Made-up statement lines for two accounts, one with a comma in it.
    lines = [t.join(["transfer", "交易付款", f"T{i}", "M", acct, "b", amt, "0", "0", "x",
                     "2024-05-01 10:00:00"])
             for i, (acct, amt) in enumerate([("a,b@example.com", "1.5"),
                                              ("a,b@example.com", "2"),
                                              ("a", "7")])]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)],
                               "file_name string, line_no bigint, value string")
    got = {(r[0], r[1]): r[2] for r in
           ledger.trade_amount_monthly(ledger.finance(df)).collect()}
    assert got == {("a,b@example.com", 202405): Decimal("3.5"),
                   ("a", 202405): Decimal("7")}


def test_leading_space_category_is_not_a_trade(spark):
    t = "\t"
    # Made-up statement line whose category has a stray leading space.
    line = t.join(["transfer", " 交易付款", "T1", "M", "a", "b", "5", "0", "0", "x",
                   "2024-05-01 10:00:00"])
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, value string")
    assert ledger.trade_amount_monthly(ledger.finance(df)).count() == 0
    cats = ledger.category_monthly_totals(ledger.finance(df)).collect()
    assert [r["category"] for r in cats] == [" 交易付款"]
