"""Visit sessions: a visitor's visits split by gaps of inactivity.

A visit starts a new session when it is the visitor's first or comes more
than ``gap`` after the visitor's previous visit. A window partitioned by
visitor would put a crawler that makes a third of all visits into one task,
so the visits are range-partitioned on (visitor, time) instead: a busy
visitor spans many partitions. Each partition is sorted and written once;
the row before a partition's first row is that partition's predecessor's
last row (one summary row per partition), and session numbers are running
counts of session starts plus the starts in earlier partitions. Sessions
are then plain partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import materialize

_LOCAL_INDEX_MASK = (1 << 33) - 1


def sessionize(visits: DataFrame, visitor: str = "visitor", ts: str = "received_at",
               gap_seconds: int = 1800, num_partitions: int | None = None
               ) -> DataFrame:
    """Add ``session_id`` (globally unique, in visitor and time order)."""
    spark = visits.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(visitor), F.col(ts)]
    ranged = materialize(
        visits.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    .bitwiseAND(F.lit(_LOCAL_INDEX_MASK))),
        "sessions")
    in_part = Window.partitionBy("_part").orderBy("_local")
    edges = ranged.groupBy("_part").agg(
        F.max_by(F.struct(F.col(visitor).alias("v"), F.col(ts).alias("t")),
                 "_local").alias("_last"))
    # Per partition: the last row of the partition before it.
    before = Window.orderBy("_part")
    edges = edges.select("_part", F.lag("_last").over(before).alias("_edge"))
    staged = ranged.join(F.broadcast(edges), "_part").select(
        "*",
        F.coalesce(F.lag(visitor).over(in_part), F.col("_edge.v")).alias("_pv"),
        F.coalesce(F.lag(ts).over(in_part), F.col("_edge.t")).alias("_pt"))
    # Inside a partition lag() is right except on its first row, where the
    # edge row applies; coalesce handles both because lag() is NULL only there.
    is_start = (F.col("_pv").isNull() | (F.col("_pv") != F.col(visitor))
                | ((F.unix_micros(ts) - F.unix_micros("_pt")) > gap_seconds * 1_000_000))
    flagged = materialize(staged.withColumn("_start", is_start.cast("int"))
                          .drop("_edge", "_pv", "_pt"), "sessions-flagged")
    starts = flagged.groupBy("_part").agg(F.sum("_start").alias("_n"))
    offsets = starts.select("_part", F.coalesce(
        F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (flagged.join(F.broadcast(offsets), "_part")
            .withColumn("session_id",
                        (F.col("_offset") + F.sum("_start").over(running)).cast("bigint"))
            .drop("_part", "_local", "_start", "_offset"))


def session_summary(sessions: DataFrame, visitor: str = "visitor",
                    ts: str = "received_at", host: str = "host") -> DataFrame:
    """One row per session: visitor, start, end, duration, visits, hosts."""
    return (sessions.groupBy("session_id")
            .agg(F.first(visitor).alias("visitor"),
                 F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(F.lit(1)).alias("visits"),
                 F.count_distinct(host).alias("hosts"))
            .select("visitor", "session_start", "session_end",
                    F.expr("(unix_micros(session_end) - unix_micros(session_start))"
                           " div 1000000").alias("duration_seconds"),
                    "visits", "hosts"))
