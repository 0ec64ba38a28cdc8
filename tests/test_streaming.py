"""Streams over a topic of several segments, stopped and restarted part-way.

The topic is built from the smallest visit table, cut into segments in
receive order; each micro-batch reads one segment.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tallyline.sources.sinks import KeyedStore
from tallyline.sources.tables import ip_bounds, visit_messages

from .helpers import bag

SEGMENTS = 4


def publish_segments(spark, folder, topic_dir, first, last):
    """Append segments [first, last) of the table to the topic folder."""
    order = Window.orderBy("received_at", "topic_partition", "msg_offset")
    msgs = visit_messages(spark, folder).withColumn(
        "_seg", F.ntile(SEGMENTS).over(order) - 1)
    for seg in range(first, last):
        (msgs.where(F.col("_seg") == seg).drop("_seg").coalesce(1)
         .write.mode("append").parquet(topic_dir))


@pytest.fixture()
def topic(scratch):
    return os.path.join(scratch, "topic")


def test_replayed_batch_changes_nothing(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/kv", ["k"])
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, count long")
    b = spark.createDataFrame([("x", 5)], "k string, count long")
    store.write_batch(a, 0)
    store.write_batch(b, 1)
    before = bag(store.read().collect())
    store.write_batch(b, 1)
    assert bag(store.read().collect()) == before == bag([("x", 5), ("y", 2)])
    store.compact()
    assert bag(store.read().collect()) == before
