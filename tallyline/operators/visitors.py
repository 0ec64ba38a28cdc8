"""What visitors do: profiles, busiest hours, moves between hosts, and stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.url import url_path
from tallyline.operators.geo import geolocate
from tallyline.operators.ordering import with_neighbours, with_running_total

UID_ENTRY = "uid="


def visitor_key(cookies: Column | str = "cookies", ip: Column | str = "ip") -> Column:
    """The visitor of a visit: the first ``uid=`` entry of its cookies, or its
    address if there is none or it is empty."""
    cookies = F.col(cookies) if isinstance(cookies, str) else cookies
    entries = F.filter(F.transform(F.split(cookies, ";"), lambda e: F.trim(e)),
                       lambda e: e.startswith(UID_ENTRY))
    uid = F.substring(F.get(entries, 0), len(UID_ENTRY) + 1, 1 << 30)
    return F.coalesce(F.nullif(uid, F.lit("")), F.col(ip) if isinstance(ip, str) else ip)


def visitor_profiles(visits: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row for each visitor: ``visitor, first_seen, last_seen, visits, hosts,
    top_host, last_host, last_province``.

    Visits are reduced by visitor and host, then by visitor, both with partial
    aggregates, so a crawler's visits never meet in one task. Only the last
    visit of each visitor is located.
    """
    by_host = (visits.select(visitor_key().alias("visitor"), "host", "received_at", F.struct(
        "received_at", "topic_partition", "msg_offset", "ip").alias("visit"))
        .groupBy("visitor", "host").agg(
            F.min("received_at").alias("first_seen"), F.count(F.lit(1)).alias("n"),
            F.max("visit").alias("last")))
    profiles = by_host.groupBy("visitor").agg(
        F.min("first_seen").alias("first_seen"), F.sum("n").alias("visits"),
        F.count(F.lit(1)).alias("hosts"),
        F.min(F.struct(-F.col("n"), "host"))["host"].alias("top_host"),
        F.max(F.struct("last", "host")).alias("latest"))
    located = geolocate(profiles.select(
        "*", F.col("latest.last.received_at").alias("last_seen"),
        F.col("latest.last.ip").alias("ip")), bounds, ts_col="last_seen")
    return located.select("visitor", "first_seen", "last_seen", "visits", "hosts", "top_host",
                          F.col("latest.host").alias("last_host"),
                          F.col("province").alias("last_province"))


def busiest_windows(events: DataFrame, key: str, ts: str, seconds: int) -> DataFrame:
    """``key, visits, peak, peak_start``: all events of each key, the most within
    ``seconds`` from one of them on, and the earliest event that begins so many.

    Each event puts two marks on a common time line, ordered by key and time: one
    where its window begins, one where it ends. The running total of events
    between the two is what the window holds. The line is cut into ranges of
    equal size, so a key with a third of all events spans a third of the tasks.
    """
    at = F.unix_micros(ts)
    counts = events.groupBy(F.col(key).alias("of"), at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    begins = counts.select("of", "at", F.lit(1).alias("begins"), "n", F.col("at").alias("start"))
    # Ends come before events of the same moment: these are outside.
    ends = counts.select("of", (F.col("at") + seconds * 1_000_000).alias("at"), F.lit(0).alias("begins"),
                         F.lit(0).cast("bigint").alias("n"), F.col("at").alias("start"))
    marks = with_running_total(begins.unionByName(ends), ["of", "at", "begins"], "n", "before")
    windows = marks.groupBy("of", "start").agg(F.sum("n").alias("n"), F.sum(
        F.when(F.col("begins") == 0, F.col("before")).otherwise(-F.col("before"))).alias("held"))
    best = windows.groupBy("of").agg(
        F.sum("n").alias("visits"), F.max(F.struct("held", (-F.col("start")).alias("early"))).alias("best"))
    return best.select(F.col("of").alias(key), "visits", F.col("best.held").alias("peak"),
                       F.timestamp_micros(-F.col("best.early")).alias("peak_start"))


_VISIT_ORDER = ("received_at", "topic_partition", "msg_offset")


def _soon(earlier: str, later: str, seconds: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) <= seconds * 1_000_000


def host_transitions(visits: DataFrame, seconds: int) -> DataFrame:
    """``from_host, to_host, moves, visitors``: how often a visitor's next visit,
    at most ``seconds`` later, went to another host, and how many visitors did so."""
    own = visits.select(visitor_key().alias("visitor"), "host", *_VISIT_ORDER)
    near = with_neighbours(own, ["visitor", *_VISIT_ORDER], ["visitor", "host", "received_at"])
    moves = near.where((F.col("previous.visitor") == F.col("visitor"))
                       & (F.col("previous.host") != F.col("host"))
                       & _soon("previous.received_at", "received_at", seconds))
    return (moves.groupBy(F.col("previous.host").alias("from_host"), F.col("host").alias("to_host"), "visitor")
            .agg(F.count(F.lit(1)).alias("n")).groupBy("from_host", "to_host")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("visitors")))


def page_report(visits: DataFrame, seconds: int) -> DataFrame:
    """``host, path, views, visitors, entries, exits, bounces`` of every page.

    A stay is a visitor's visits to one host with at most ``seconds`` between
    them, whatever else the visitor does meanwhile. It enters and leaves the host
    at its first and last page, and bounces if they are one visit.
    """
    own = visits.select(visitor_key().alias("visitor"), "host", url_path("url").alias("path"), *_VISIT_ORDER)
    near = with_neighbours(own, ["visitor", "host", *_VISIT_ORDER], ["visitor", "host", "received_at"])

    def other(side: str, earlier: str, later: str) -> Column:
        """Whether the visit on that ``side`` belongs to another stay."""
        return ~F.coalesce((F.col(f"{side}.visitor") == F.col("visitor")) & (F.col(f"{side}.host") == F.col("host"))
                           & _soon(earlier, later, seconds), F.lit(False))

    near = near.select("host", "path", "visitor",
                       other("previous", "previous.received_at", "received_at").alias("enters"),
                       other("next", "received_at", "next.received_at").alias("leaves"))
    # By visitor first, so that a busy page is counted by many tasks.
    return near.groupBy("host", "path", "visitor").agg(
        F.count(F.lit(1)).alias("views"), F.count_if("enters").alias("entries"),
        F.count_if("leaves").alias("exits"), F.count_if(F.col("enters") & F.col("leaves")).alias("bounces")
    ).groupBy("host", "path").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors"),
        *[F.sum(c).alias(c) for c in ("entries", "exits", "bounces")])
