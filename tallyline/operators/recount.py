"""Correcting stored province counters after a new IP database release.

Visits are counted in the province that the release in force gave them. When a
newer release is known to be right for older visits too, all of them are located
again and the stored counters are corrected by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators import geo
from tallyline.operators.visits import count_counters
from tallyline.session import materialize
from tallyline.sources.sinks import KeyedStore

PROVINCE_COUNTERS = ("province", "province_day")


def newest_release(bounds: DataFrame) -> DataFrame:
    """The bounds of the release published last; of several, the largest id."""
    newest = bounds.agg(F.max(F.struct("published_at", "release_id")).alias("r")).first()["r"]
    return bounds.where(F.col("release_id") == newest["release_id"]) if newest else bounds


def province_counters(visits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Province counters of ``visits``, all located with the newest release.

    An address is located once a day, not once a visit, which also keeps a busy
    crawler's visits from meeting in one task of the join.
    """
    addresses = visits.groupBy("ip", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("received_at"))
    return count_counters(geo.geolocate(addresses, newest_release(bounds)), PROVINCE_COUNTERS, weight="n")


def counter_changes(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Counters that differ: ``category, clue, date, old_count, new_count``, with 0
    where there is no such counter."""
    none = F.lit(0).cast("bigint")
    key = ["category", "clue", "date"]
    both = (stored.select(*key, F.col("count").alias("old_count"), none.alias("new_count"))
            .unionByName(recounted.select(*key, none.alias("old_count"),
                                          F.col("count").alias("new_count"))))
    return (both.groupBy(*key).agg(F.sum("old_count").alias("old_count"),
                                   F.sum("new_count").alias("new_count"))
            .where("old_count <> new_count"))


def correct_provinces(store: KeyedStore, visits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Correct the province counters in ``store`` and return what changed.

    ``visits`` are all visits that the store has counted. Counters that fall to 0
    are removed. A second run finds nothing to change and writes nothing. Stop the
    stream that writes to the store first, and start it with a new checkpoint, so
    that it goes on from the corrected counters.
    """
    stored = store.read()
    if stored is None:
        raise ValueError(f"no counters are stored in {store.path}")
    changes = materialize(counter_changes(stored.where("category = 'province'"),
                                          province_counters(visits, bounds)), "province-changes")
    if not changes.isEmpty():
        store.write_batch(changes.select(
            *store.keys, F.when(F.col("new_count") > 0, F.col("new_count")).alias("count")),
            store.next_batch_id())
    return changes
