"""Streams read and keep all their input: tables in parts, old segments, and
messages that come again, or late."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tallyline.operators import ledger as ledger_rows
from tallyline.plans import ledger, streams
from tallyline.sources.tables import ip_bounds, visit_messages
from tallyline.streaming import visits as jobs

from .helpers import bag


@pytest.fixture(scope="module")
def in_parts(spark, tiny, tmp_path_factory):
    """The smallest tables, each stored as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in ("visit_messages", "ip_bounds"):
        (spark.read.parquet(f"{tiny}/{table}.parquet").repartition(3)
         .write.parquet(f"{folder}/{table}.parquet"))
    return folder


@pytest.mark.parametrize("query", [
    streams.stream_source, streams.stream_rejects, streams.stream_visit_enrich,
    streams.stream_daily_counts, streams.stream_dedup_messages, streams.visit_analytics_job])
def test_table_of_part_files(spark, tiny, in_parts, query):
    whole = bag(query(spark, tiny).collect())
    assert whole and bag(query(spark, in_parts).collect()) == whole


def message(offset, value, day, hour=0):
    return (0, offset, None, value, dt.datetime(2025, 3, day, hour))


def test_a_sibling_table_is_not_read(spark, tiny, scratch):
    for name in ("visit_messages.parquet", "visit_messages.parquet_old", "visit_messages.parquets"):
        visit_messages(spark, tiny).write.parquet(f"{scratch}/{name}")
    assert streams.stream_source(spark, scratch).count() == visit_messages(spark, tiny).count()


def test_restart_leaves_input_for_the_second_run(spark, tiny, monkeypatch):
    left = []
    stop = jobs.stop_after

    def watched(query, store, batches):
        stop(query, store, batches)
        left.append(streams.RESTART_SEGMENTS - len(store.committed_batches()))

    monkeypatch.setattr(jobs, "stop_after", watched)
    got = streams.stream_restart(spark, tiny)
    assert bag(got.collect()) == bag(streams.stream_visit_statistics(spark, tiny).collect())
    assert left[0] >= 1


def test_files_with_a_bad_line_are_refused_whole(spark):
    def line(file, no, amount="5", time="2025-01-31 10:00:00", order="1"):
        fields = ["transfer", "c", order, "", "a", "b", amount, "", "5", "", time]
        return file, no, "\t".join(fields), dt.datetime(2025, 1, 1)

    # "short" has a line with too few fields, which refuses nothing.
    rows = [line("good", 1), line("good", 2), ("short", 1, "a\tb", dt.datetime(2025, 1, 1)),
            line("short", 2), line("late", 1), line("late", 3, time="31.01.2025"), line("late", 2, "1,000"),
            line("Good", 1, time="x"), ("empty", 1, "", dt.datetime(2025, 1, 1))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string, landed_at timestamp")
    names = ledger.run_ledger_job(spark, lines, "refuse_case", on_error="refuse")
    loaded = spark.table(names["finance"]).select("file_name", "line_no").collect()
    assert sorted(map(tuple, loaded)) == [("good", 1), ("good", 2), ("short", 2)]
    assert sorted(map(tuple, spark.table(names["refused_files"]).collect())) == [
        ("Good", 1, "bad_time"), ("late", 2, "bad_amount")]
    assert [r.price for r in spark.table(names["trade_amount_monthly"]).collect()] == []


def test_ledger_job_can_fail_on_a_bad_line(spark):
    fields = ["transfer", "c", "1", "", "a", "b", "5", "", "5", "", "not a time"]
    lines = spark.createDataFrame([("f", 1, "\t".join(fields), dt.datetime(2025, 1, 1))],
                                  "file_name string, line_no bigint, value string, landed_at timestamp")
    assert ledger_rows.rejects(lines).count() == 1
    with pytest.raises(Exception, match="f:1"):
        ledger.run_ledger_job(spark, lines, "ledger_fail_case", on_error="fail")
