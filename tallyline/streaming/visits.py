"""Streaming jobs over the visit topic.

All jobs reuse the batch operators: parsing, geolocation and counter
expansion are the same expressions, so a stream and a batch over the same
messages agree for any division into micro-batches.

Restart safety comes from Spark checkpoints (one location per query) plus
idempotent sinks: file sinks commit through their metadata log, and
``foreachBatch`` writers replace the folder of their batch id, so a batch
replayed after a failure overwrites its own earlier attempt.

Counters are kept either as Spark streaming state (update mode, state
store) or, where a batch must see a freshly read IP database, as absolute
values merged per batch in a ``KeyedStore``. Either way a query that starts
with a new checkpoint, after an upgrade or the loss of the old one, goes on
from the counts that its store holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import geo
from tallyline.operators.visits import (ALL_COUNTERS, MESSAGE_KEY,
                                        accepted_visits, classify_messages,
                                        count_counters,
                                        first_deliveries, merge_counters,
                                        rejected_messages, utc_day_key)
from tallyline.sources.sinks import KeyedStore
from tallyline.sources.tables import spread
from tallyline.streaming.source import TopicSource, read_topic

COUNTER_KEY = ("category", "clue", "date")
ENRICHED_COLUMNS = ("topic_partition", "msg_offset", "received_at", "url", "ip",
                    "cookies", "host", "day", "country", "province", "city",
                    "county")

BoundsLoader = Callable[[], DataFrame]

# Snapshot a counter store every this many micro-batches.
SNAPSHOT_EVERY = 20


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def stop_after(query: StreamingQuery, store: KeyedStore, batches: int) -> None:
    """Stop ``query`` once ``store`` has so many batches, as an operator might
    at any moment; its checkpoint says where to go on."""
    while query.isActive and len(store.committed_batches()) < batches:
        query.awaitTermination(0.05)
    query.stop()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query, or drain and stop a timed one."""
    if query.isActive:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    query.awaitTermination()


# ------------------------------------------------------------ pass-through

def start_source_copy(spark: SparkSession, source: TopicSource, out: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy the topic unchanged into a Parquet table (exactly once)."""
    stream = read_topic(spark, source).select(
        "topic_partition", "msg_offset", "value", "received_at")
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(out)


def start_rejects(spark: SparkSession, source: TopicSource, out: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every rejected message with its reason to a quarantine table."""
    stream = rejected_messages(read_topic(spark, source))
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(out)


def enrich(visits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Accepted visits with host, day and location (127.0.0.1 fallback)."""
    located = geo.geolocate(visits, bounds, fallback=True)
    return located.select(*ENRICHED_COLUMNS)


def start_enrich(spark: SparkSession, source: TopicSource, bounds: DataFrame,
                 out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Parse and enrich visits per micro-batch into a Parquet table.

    The IP range table is a static, broadcast side of a stream-static join.
    """
    stream = enrich(accepted_visits(read_topic(spark, source)), bounds)
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(out)


# ---------------------------------------------------------------- counters

def counter_stream(spark: SparkSession, source: TopicSource, bounds: DataFrame,
                   counters=ALL_COUNTERS, since: dt.datetime | None = None) -> DataFrame:
    """Running counters as a streaming aggregation (never expire), of all
    messages or those received from ``since`` on."""
    messages = read_topic(spark, source)
    if since:
        messages = messages.where(F.col("received_at") >= F.lit(since))
    visits = accepted_visits(messages)
    if any(c.startswith("province") for c in counters):
        visits = geo.geolocate(visits, bounds, fallback=True)
    return count_counters(visits, counters)


def start_counter_sink(counts: DataFrame, store: KeyedStore, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Upsert the absolute count of every changed key, per micro-batch, and
    snapshot the store every ``SNAPSHOT_EVERY`` batches so readers never
    scan more than that many batch folders.

    The streaming state counts from the checkpoint's first batch. What the store
    held before that is added to it, always from the same snapshot, so replaying
    a batch or restarting the query adds nothing twice.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        first, place = store.place_of(df, batch_id)
        if first:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            store.write_batch(merge_counters(store.read_keys(df, before_batch=first), df), place)
            df.unpersist()
        else:
            store.write_batch(df, place)
        if (place + 1) % SNAPSHOT_EVERY == 0:
            store.snapshot(place)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def daily_counter_stream(spark: SparkSession, source: TopicSource,
                         bounds: DataFrame) -> DataFrame:
    """Per-day host and province counters keyed by a one-day window.

    Days have no end: a delivery counts for its day however late it comes, so
    the state holds one count for each key and day of the result.
    """
    visits = geo.geolocate(accepted_visits(read_topic(spark, source)), bounds)
    keyed = visits.select(
        "received_at",
        F.explode(F.array(
            F.struct(F.lit("host").alias("category"), F.col("host").alias("clue")),
            F.struct(F.lit("province").alias("category"),
                     F.col("province").alias("clue")))).alias("k"))
    counts = (keyed
              .groupBy(F.col("k.category").alias("category"),
                       F.col("k.clue").alias("clue"),
                       F.window("received_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select("category", "clue",
                         utc_day_key(F.col("w.start")).alias("date"), "count")


# ------------------------------------------------------ per-batch pipelines

def _batch_counters(store: KeyedStore, delta: DataFrame, batch_id: int) -> None:
    """Write previous + delta for the keys ``delta`` touches as batch
    ``batch_id``; snapshot the store every ``SNAPSHOT_EVERY`` batches."""
    delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
    touched = store.read_keys(delta, before_batch=batch_id)
    rows = delta if touched is None else merge_counters(touched, delta)
    store.write_batch(rows, batch_id)
    delta.unpersist()
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        store.snapshot(batch_id)


def geo_refresh_batch(bounds_loader: BoundsLoader, store: KeyedStore,
                      counters=("province",)) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: geolocate with a fresh read of the IP database and
    add the batch's counts to the stored counters."""
    def process(batch: DataFrame, batch_id: int) -> None:
        visits = geo.geolocate(accepted_visits(spread(batch)), bounds_loader())
        _batch_counters(store, count_counters(visits, counters),
                        store.place_of(batch, batch_id)[1])
    return process


def visit_application_batch(bounds_loader: BoundsLoader, store: KeyedStore,
                            log_path: str, rejects_path: str
                            ) -> Callable[[DataFrame, int], None]:
    """foreachBatch body of the whole visit application.

    One pass per micro-batch: quarantine rejects, geolocate accepted visits
    against a fresh read of the IP database, append the visit log, and
    upsert absolute counters. Every output is written under the batch's place
    in the counter store, so replaying a batch rewrites the same files and a new
    checkpoint writes new ones.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch_id = store.place_of(batch, batch_id)[1]
        classified = classify_messages(spread(batch)).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = F.col("reason").isNull()
            (classified.where(~accepted)
             .select(*MESSAGE_KEY, "received_at", "value", "reason")
             .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))
            visits = classified.where(accepted).select(
                *MESSAGE_KEY, "received_at", "url", "ip", "cookies", "host",
                utc_day_key("received_at").alias("day"))
            visits = geo.geolocate(visits, bounds_loader()).persist(
                StorageLevel.MEMORY_AND_DISK)
            (visits.select("url", "ip", "cookies",
                           F.unix_millis("received_at").alias("time"))
             .write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}"))
            _batch_counters(store, count_counters(visits), batch_id)
            visits.unpersist()
        finally:
            classified.unpersist()
    return process


def start_foreach_batch(spark: SparkSession, source: TopicSource,
                        process: Callable[[DataFrame, int], None],
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (read_topic(spark, source).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------- dedup

def kept_messages(spark: SparkSession, path: str) -> KeyedStore:
    """The store of deduplicated messages at ``path``: each message has the row
    of its earliest receipt, in whichever batch that was delivered."""
    return KeyedStore(spark, path, MESSAGE_KEY, least=("received_at", "msg_time", "value"))


def dedup_batch(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body keeping each message once, at its first receipt.

    A batch writes the earliest delivery of each of its messages; readers of
    ``kept_messages`` and its snapshots take the earliest of all batches. So a
    redelivery adds nothing however late it comes, an earlier receipt wins
    even if it is delivered last, and no batch has to read what came before.
    Rows are written under the batch id, so replays change nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        store = kept_messages(batch.sparkSession, out)
        batch_id = store.place_of(batch, batch_id)[1]
        store.write_batch(first_deliveries(spread(batch)), batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            store.snapshot(batch_id)
    return process


# ---------------------------------------------------------- event windows

def hourly_host_stream(spark: SparkSession, source: TopicSource,
                       watermark: str = "2 hours") -> DataFrame:
    """Accepted visits per host in one-hour windows of ``msg_time``."""
    visits = accepted_visits(read_topic(spark, source)).where(
        F.col("msg_time").isNotNull())
    counts = (visits.withWatermark("msg_time", watermark)
              .groupBy("host", F.window("msg_time", "1 hour").alias("window"))
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select("host", F.col("window.start").alias("window_start"),
                         "count")


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state of a stopped query."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.host").alias("host"),
                        F.col("key.window.start").alias("window_start"),
                        F.col("value.count").alias("count"))
