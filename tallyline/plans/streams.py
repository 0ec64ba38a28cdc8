"""Streaming queries over the visit topic captured in ``visit_messages``.

Each function streams the table from its first row through the job with an
``availableNow`` trigger (or the job's own trigger), waits until the input
is consumed, and returns what the job's sink holds. Checkpoints and sinks
live in a new folder under the shared root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.geo import geolocate
from tallyline.operators.visits import MESSAGE_KEY, accepted_visits, count_counters
from tallyline.plans import visits as _visit_sql
from tallyline.session import work_dir
from tallyline.sources import tables
from tallyline.sources.sinks import KeyedStore
from tallyline.streaming import visits as jobs
from tallyline.streaming.source import file_topic, table_topic

COUNTER_KEY = ["category", "clue", "date"]

# Trigger of the enrichment job: one micro-batch every ten seconds.
ENRICH_TRIGGER = {"processingTime": "10 seconds"}
# Segments, and so at most micro-batches, of the topic that is read in two runs.
RESTART_SEGMENTS = 6
# When the counters pass to a query with a new checkpoint.
HANDOVER = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "stream-source")
    jobs.run_until_done(jobs.start_source_copy(
        spark, table_topic(folder), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "stream-rejects")
    jobs.run_until_done(jobs.start_rejects(
        spark, table_topic(folder), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def stream_visit_enrich(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "stream-enrich")
    query = jobs.start_enrich(spark, table_topic(folder),
                              tables.ip_bounds(spark, folder), f"{base}/out",
                              f"{base}/checkpoint", trigger=ENRICH_TRIGGER)
    jobs.run_until_done(query)
    return spark.read.parquet(f"{base}/out")


def _run_counters(spark: SparkSession, folder: str, purpose: str) -> DataFrame:
    base = work_dir(spark, purpose)
    store = KeyedStore(spark, f"{base}/counters", COUNTER_KEY)
    counts = jobs.counter_stream(spark, table_topic(folder), tables.ip_bounds(spark, folder))
    jobs.run_until_done(jobs.start_counter_sink(counts, store, f"{base}/checkpoint"))
    return store.read() if store.committed_batches() else _no_counters(spark)


def _no_counters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "category string, clue string, date bigint, count bigint")


def stream_visit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Running counters in update mode; the latest value of every key."""
    return _run_counters(spark, folder, "stream-statistics")


def stream_counter_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Counters upserted into the keyed store; its snapshot after the run."""
    return _run_counters(spark, folder, "stream-counter-sink")


def stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Count the topic in several micro-batches, stop after the second, and
    start again from the checkpoint with the rest of the input to come."""
    base = work_dir(spark, "stream-restart")
    (tables.visit_messages(spark, folder).repartitionByRange(RESTART_SEGMENTS, "received_at")
     .write.parquet(f"{base}/topic"))
    topic = file_topic(f"{base}/topic", max_files_per_trigger=1)
    store = KeyedStore(spark, f"{base}/counters", COUNTER_KEY)
    bounds = tables.ip_bounds(spark, folder)
    jobs.stop_after(jobs.start_counter_sink(
        jobs.counter_stream(spark, topic, bounds), store, f"{base}/checkpoint"), store, 2)
    jobs.run_until_done(jobs.start_counter_sink(
        jobs.counter_stream(spark, topic, bounds), store, f"{base}/checkpoint"))
    return store.read() if store.committed_batches() else _no_counters(spark)


def stream_counter_handover(spark: SparkSession, folder: str,
                            cut: dt.datetime = HANDOVER) -> DataFrame:
    """Go on counting from stored counters with a new checkpoint.

    The counter table holds the messages received before ``cut``, but the
    checkpoint that led to it is gone. The rest of the topic is streamed, and
    the totals are those of one uninterrupted count.
    """
    base = work_dir(spark, "stream-handover")
    store = KeyedStore(spark, f"{base}/counters", COUNTER_KEY)
    messages, bounds = tables.visit_messages(spark, folder), tables.ip_bounds(spark, folder)
    store.write_batch(count_counters(geolocate(accepted_visits(
        messages.where(F.col("received_at") < F.lit(cut))), bounds)), 0)
    jobs.run_until_done(jobs.start_counter_sink(
        jobs.counter_stream(spark, table_topic(folder), bounds, since=cut), store,
        f"{base}/new-checkpoint"))
    return store.read()


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "stream-daily")
    store = KeyedStore(spark, f"{base}/counters", COUNTER_KEY)
    counts = jobs.daily_counter_stream(spark, table_topic(folder),
                                       tables.ip_bounds(spark, folder))
    jobs.run_until_done(jobs.start_counter_sink(counts, store,
                                                f"{base}/checkpoint"))
    return store.read() if store.committed_batches() else _no_counters(spark)


def stream_geo_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Province counters; every micro-batch rereads the IP database."""
    base = work_dir(spark, "stream-geo-refresh")
    store = KeyedStore(spark, f"{base}/counters", COUNTER_KEY)
    process = jobs.geo_refresh_batch(lambda: tables.ip_bounds(spark, folder), store)
    jobs.run_until_done(jobs.start_foreach_batch(
        spark, table_topic(folder), process, f"{base}/checkpoint"))
    return store.read() if store.committed_batches() else _no_counters(spark)


def visit_analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole visit application; returns the final counter table."""
    base = work_dir(spark, "visit-application")
    store = KeyedStore(spark, f"{base}/counters", COUNTER_KEY)
    process = jobs.visit_application_batch(
        lambda: tables.ip_bounds(spark, folder), store,
        log_path=f"{base}/log", rejects_path=f"{base}/rejects")
    jobs.run_until_done(jobs.start_foreach_batch(
        spark, table_topic(folder), process, f"{base}/checkpoint"))
    return store.read() if store.committed_batches() else _no_counters(spark)


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "stream-dedup")
    jobs.run_until_done(jobs.start_foreach_batch(
        spark, table_topic(folder), jobs.dedup_batch(f"{base}/out"),
        f"{base}/checkpoint"))
    kept = jobs.kept_messages(spark, f"{base}/out").read()
    if kept is None:
        return spark.createDataFrame([], "topic_partition int, msg_offset bigint, "
                                         "msg_time timestamp, value string, "
                                         "received_at timestamp")
    return kept.select(*MESSAGE_KEY, "msg_time", "value", "received_at")


def stream_hourly_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hourly windows from the append sink plus, at the end of the
    table, the windows still open in the aggregation state."""
    base = work_dir(spark, "stream-hourly")
    counts = jobs.hourly_host_stream(spark, table_topic(folder))
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start(f"{base}/out"))
    jobs.run_until_done(query)
    closed = spark.read.schema("host string, window_start timestamp, count bigint") \
        .parquet(f"{base}/out")
    return closed.unionByName(jobs.open_windows(spark, f"{base}/checkpoint"))


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print the first three raw messages of every micro-batch; also keep
    them in a table (``batch_id, value``) for inspection."""
    base = work_dir(spark, "stream-preview")

    store = KeyedStore(spark, f"{base}/out", ["batch_id"])

    def preview(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("value").limit(3)
        rows.show(3, truncate=80)
        store.write_batch(rows, batch_id)

    jobs.run_until_done(jobs.start_foreach_batch(
        spark, table_topic(folder), preview, f"{base}/checkpoint"))
    if not store.committed_batches():
        return spark.createDataFrame([], "value string, batch_id int")
    return spark.read.parquet(f"{base}/out/batches").where(
        F.col("batch_id").isin(store.committed_batches()))


# ------------------------------------------------------------ reference SQL
# A stream over the whole table ends in the same state as the batch query.


STREAM_SOURCE_SQL = """SELECT topic_partition, msg_offset, value, received_at
FROM visit_messages"""

STREAM_REJECTS_SQL = _visit_sql.VISIT_REJECTS_SQL

STREAM_VISIT_ENRICH_SQL = "WITH " + _visit_sql.GEOLOCATED_VISITS_CTE + """
SELECT topic_partition, msg_offset, received_at, url, ip, cookies, host, day,
  country, province, city, county FROM geo"""

STREAM_VISIT_STATISTICS_SQL = _visit_sql.VISIT_STATISTICS_SQL

STREAM_COUNTER_HANDOVER_SQL = _visit_sql.VISIT_STATISTICS_SQL

STREAM_DAILY_COUNTS_SQL = (f"SELECT * FROM ({_visit_sql.VISIT_STATISTICS_SQL}) s "
                           "WHERE date <> 0")

STREAM_GEO_REFRESH_SQL = _visit_sql.VISITS_BY_PROVINCE_SQL

STREAM_DEDUP_MESSAGES_SQL = ("WITH " + _visit_sql.FIRST_DELIVERIES_CTE
                             + "\nSELECT * FROM firsts")
