"""IP database ranges and the geolocation range join.

The IP database holds, per release, sorted inclusive upper bounds: a range
starts right after the previous bound of the same release, so ranges never
leave gaps. An address belongs to the range with the smallest bound at or
above it. A visit is looked up in the release in force when it was
received: the one with the latest ``published_at`` at or before
``received_at``, or the earliest release for visits older than all.

Spark has no range join, so the lookup is made an equi-join: every range is
listed once for each /16 prefix (the top ``prefix_bits`` bits) it touches,
which adds at most one row per prefix per release. Visits then join on
(release, prefix) with a ``between`` filter. The range table is a
dimension whose size does not grow with traffic; its row count is checked
before it is broadcast, and above the limit the join is shuffled on the
same key instead (AQE splits skewed prefixes). The release in force is
found the same way: each release is listed once per UTC day its validity
touches, visits join on their day (clamped into the schedule's span) and
the exact validity interval is checked in the join condition, so no
nested-loop join is needed.

Windows over the bounds are partitioned by release: one task per release
orders that release's bounds, which is bounded by the size of one IP
database, not by the visit volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.ip import (LOCATION_PARTS, LOOPBACK_IP, ip_to_long,
                                    location_columns)

# Default limits for broadcasting the release days and the range table. A
# listed range row holds four longs and four short location strings, about
# 100 bytes, so the range limit keeps the broadcast near 300 MB; a real
# IPv4 database (a few hundred thousand ranges per release) stays far below.
MAX_RELEASE_DAYS = 1_000_000
MAX_BROADCAST_RANGE_ROWS = 3_000_000


def distinct_bounds(bounds: DataFrame) -> DataFrame:
    """One row per (release_id, end_ip); rows sharing both are copies."""
    return bounds.dropDuplicates(["release_id", "end_ip"])


def with_range_start(bounds: DataFrame) -> DataFrame:
    """Add ``start_ip``: the previous smaller bound of the release plus 1,
    or 0 for the smallest. Copies of a bound share its start."""
    earlier = (Window.partitionBy("release_id").orderBy("end_ip")
               .rangeBetween(Window.unboundedPreceding, -1))
    return bounds.withColumn(
        "start_ip", F.coalesce(F.max("end_ip").over(earlier) + 1,
                               F.lit(0).cast("bigint")))


def ip_ranges(bounds: DataFrame) -> DataFrame:
    """``release_id, start_ip, end_ip, location`` per bound row."""
    return with_range_start(bounds).select(
        "release_id", "start_ip", "end_ip", "location")


def location_parts(bounds: DataFrame) -> DataFrame:
    """Bounds with country, province, city, county and a space-joined address."""
    parts = location_columns("location")
    return bounds.select(
        "release_id", "end_ip", *parts,
        F.concat_ws(" ", *[F.col(p) for p in LOCATION_PARTS]).alias("address"))


def range_table(bounds: DataFrame) -> DataFrame:
    """The range table of every release with its four location parts."""
    return with_range_start(bounds).select(
        "release_id", "start_ip", "end_ip", *location_columns("location"))


def distinct_ranges(bounds: DataFrame) -> DataFrame:
    """One range per distinct bound, copies dropped in the same window pass
    that computes the starts (a single shuffle by release)."""
    order = Window.partitionBy("release_id").orderBy("end_ip")
    earlier = order.rangeBetween(Window.unboundedPreceding, -1)
    staged = bounds.select(
        "*",
        F.coalesce(F.max("end_ip").over(earlier) + 1,
                   F.lit(0).cast("bigint")).alias("start_ip"),
        F.lag("end_ip").over(order).alias("_previous"))
    return staged.where(F.col("_previous").isNull()
                        | (F.col("_previous") != F.col("end_ip"))).drop("_previous")


def release_schedule(bounds: DataFrame) -> DataFrame:
    """One row per release: ``release_id, published_at, valid_from, valid_to``.

    A release is in force from its ``published_at`` until the next release
    is published; the earliest release also covers everything before it
    (``valid_from`` NULL), the latest everything after (``valid_to`` NULL).
    The window runs over one row per release.
    """
    releases = bounds.groupBy("release_id").agg(
        F.min("published_at").alias("published_at"))
    order = Window.orderBy("published_at", "release_id")
    return releases.select(
        "release_id", "published_at",
        F.when(F.row_number().over(order) > 1, F.col("published_at"))
        .alias("valid_from"),
        F.lead("published_at").over(order).alias("valid_to"))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")


def release_days(bounds: DataFrame) -> DataFrame:
    """Each release once per UTC day of its validity, within the span from
    the first to the last publication: ``_day, _release, _from, _to``."""
    schedule = release_schedule(bounds)
    first = utc_day_number("published_at")
    last = utc_day_number(F.coalesce("valid_to", "published_at"))
    return schedule.select(
        F.explode(F.sequence(first, last)).alias("_day"),
        F.col("release_id").alias("_release"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))


def _bounds_size(bounds: DataFrame) -> tuple[int, int, int]:
    """Rows, releases and days between the first and last publication."""
    row = bounds.agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("release_id").alias("releases"),
                     (utc_day_number(F.max("published_at"))
                      - utc_day_number(F.min("published_at"))).alias("span")).first()
    return int(row["rows"]), int(row["releases"]), int(row["span"] or 0)


def assign_release(df: DataFrame, bounds: DataFrame, ts_col: str,
                   broadcast_days: bool = True) -> DataFrame:
    """Add ``release_id``: the release in force at ``ts_col``."""
    days = release_days(bounds)
    first_day = days.agg(F.min("_day")).scalar()
    last_day = days.agg(F.max("_day")).scalar()
    staged = df.withColumn("_vday", F.least(F.greatest(
        utc_day_number(ts_col), first_day), last_day))
    if broadcast_days:
        days = F.broadcast(days)
    ts = F.col(ts_col)
    cond = ((F.col("_vday") == F.col("_day"))
            & (F.col("_from").isNull() | (ts >= F.col("_from")))
            & (F.col("_to").isNull() | (ts < F.col("_to"))))
    return (staged.join(days, cond, "left")
            .withColumnRenamed("_release", "release_id")
            .drop("_vday", "_day", "_from", "_to"))


def prefixed_ranges(bounds: DataFrame, prefix_bits: int = 16) -> DataFrame:
    """Range table listed once per address prefix each range touches."""
    shift = 32 - prefix_bits
    ranges = distinct_ranges(bounds).select(
        "release_id", "start_ip", "end_ip", *location_columns("location"))
    return ranges.select(
        F.col("release_id").alias("_release"),
        F.explode(F.sequence(F.shiftright("start_ip", shift),
                             F.shiftright("end_ip", shift))).alias("_prefix"),
        F.col("start_ip").alias("_start"), F.col("end_ip").alias("_end"),
        *[F.col(p).alias("_" + p) for p in LOCATION_PARTS])


def geolocate(df: DataFrame, bounds: DataFrame, ip_col: str = "ip",
              ts_col: str = "received_at", fallback: bool = True,
              prefix_bits: int = 16,
              max_broadcast_rows: int = MAX_BROADCAST_RANGE_ROWS) -> DataFrame:
    """Add ip_num, release_id, country, province, city and county.

    With ``fallback`` an address that is not a valid IPv4 takes the location
    of 127.0.0.1 in the same release and ``fallback`` is true; parts are ''
    (never NULL) when the release has no range for the address. Without it
    an invalid address has NULL parts. Row count is unchanged.
    """
    rows, releases, span_days = _bounds_size(bounds)
    shift = 32 - prefix_bits
    out = df.withColumn("ip_num", ip_to_long(ip_col))
    # One row per release and day of the publication span.
    out = assign_release(out, bounds, ts_col,
                         broadcast_days=span_days + releases <= MAX_RELEASE_DAYS)
    lookup: Column = F.col("ip_num")
    if fallback:
        lookup = F.coalesce(lookup, F.lit(LOOPBACK_IP).cast("bigint"))
    out = out.withColumn("_lookup", lookup).withColumn(
        "_prefix_key", F.shiftright("_lookup", shift))
    ranges = prefixed_ranges(bounds, prefix_bits)
    # Upper bound on the listed rows: each release adds at most one row
    # per prefix on top of its bounds.
    if rows + releases * (1 << prefix_bits) <= max_broadcast_rows:
        ranges = F.broadcast(ranges)
    else:
        ranges = ranges.hint("shuffle_merge")
    cond = ((F.col("release_id") == F.col("_release"))
            & (F.col("_prefix_key") == F.col("_prefix"))
            & F.col("_lookup").between(F.col("_start"), F.col("_end")))
    joined = out.join(ranges, cond, "left")
    parts = []
    for p in LOCATION_PARTS:
        value = F.col("_" + p)
        parts.append((F.coalesce(value, F.lit("")) if fallback else value).alias(p))
    keep = [c for c in out.columns if c not in ("_lookup", "_prefix_key")]
    extra = [F.col("ip_num").isNull().alias("fallback")] if fallback else []
    return joined.select(*keep, *extra, *parts)


def coalesce_ranges(bounds: DataFrame) -> DataFrame:
    """Merge consecutive ranges of a release with the same location.

    Gaps-and-islands: a new run starts where the location differs from the
    previous range's; a running sum of those starts numbers the runs.
    """
    ranges = with_range_start(distinct_bounds(bounds))
    order = Window.partitionBy("release_id").orderBy("end_ip")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = ranges.withColumn(
        "_new", F.when(F.lag("location").over(order).eqNullSafe(F.col("location")),
                       0).otherwise(1))
    runs = flagged.withColumn("_run", F.sum("_new").over(running))
    return (runs.groupBy("release_id", "_run")
            .agg(F.min("start_ip").alias("start_ip"),
                 F.max("end_ip").alias("end_ip"),
                 F.first("location").alias("location"),
                 F.count(F.lit(1)).alias("ranges"))
            .drop("_run"))


def release_province_diff(bounds: DataFrame, release_a: int = 1,
                          release_b: int = 2) -> DataFrame:
    """Address intervals whose province differs between two releases.

    The address space is cut at every bound of either release. Each piece
    ends at a bound; its province in a release is that of the release's
    first bound at or above the piece's end, found with a forward
    ``first(ignorenulls)`` over the merged, ordered bounds. Consecutive
    pieces with the same province pair are merged, and pairs that agree are
    dropped. The merged bound list is one IP database's worth of rows.
    """
    b = distinct_bounds(bounds.where(F.col("release_id").isin(release_a, release_b)))
    prov = F.coalesce(F.get(F.split("location", "\t", -1), 1), F.lit(""))
    tagged = (b.select("end_ip",
                       F.when(F.col("release_id") == release_a, prov).alias("_pa"),
                       F.when(F.col("release_id") == release_b, prov).alias("_pb"))
              .groupBy("end_ip")
              .agg(F.max("_pa").alias("_pa"), F.max("_pb").alias("_pb")))
    order = Window.orderBy("end_ip")
    # First non-null at or after a bound = running last non-null when walking
    # the bounds downwards; a running frame keeps this linear.
    ahead = (Window.orderBy(F.desc("end_ip"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = tagged.select(
        "end_ip",
        F.last("_pa", ignorenulls=True).over(ahead).alias("province_1"),
        F.last("_pb", ignorenulls=True).over(ahead).alias("province_2"))
    pieces = pieces.withColumn(
        "start_ip",
        F.coalesce(F.lag("end_ip").over(order) + 1, F.lit(0).cast("bigint")))
    same = (F.lag("province_1").over(order).eqNullSafe(F.col("province_1"))
            & F.lag("province_2").over(order).eqNullSafe(F.col("province_2")))
    runs = (pieces.withColumn("_new", F.when(same, 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    merged = (runs.groupBy("_run")
              .agg(F.min("start_ip").alias("start_ip"),
                   F.max("end_ip").alias("end_ip"),
                   F.first("province_1").alias("province_1"),
                   F.first("province_2").alias("province_2")))
    return (merged.where(~F.col("province_1").eqNullSafe(F.col("province_2")))
            .select("start_ip", "end_ip", "province_1", "province_2"))
