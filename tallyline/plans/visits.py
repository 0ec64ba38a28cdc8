"""Batch queries over the visit topic and the IP database.

Input tables: ``visit_messages`` (raw deliveries) and ``ip_bounds`` (IP
database releases). Each function reads them from ``folder``. The ``*_SQL``
constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.ip import ip_to_long
from tallyline.functions.url import HOST_PATTERN, PATH_PATTERN
from tallyline.operators import cube, geo, recount, visitors
from tallyline.operators.visits import (MESSAGE_KEY, accepted_visits,
                                        classify_messages,
                                        count_counters, first_deliveries,
                                        merge_counters, parsed_visits,
                                        rejected_messages, utc_day_key)
from tallyline.session import materialize, work_dir
from tallyline.sources import tables
from tallyline.sources.day_log import DayLog
from tallyline.sources.sinks import (KeyedStore, append_table, ensure_database,
                                     save_lookup_table)

GEO_PARTS = ("country", "province", "city", "county")

# Parameters of the counter lookup and the merge split.
LOOKUP_CATEGORY, LOOKUP_CLUE, LOOKUP_DATE = "host", "www.hotmall.example.com", 0
MERGE_CUTOFF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_visits(tables.visit_messages(spark, folder))


def enriched_visits(spark: SparkSession, folder: str,
                    fallback: bool = True) -> DataFrame:
    """Accepted visits geolocated in the release in force when received."""
    return geo.geolocate(_visits(spark, folder), tables.ip_bounds(spark, folder),
                         fallback=fallback)


# ---------------------------------------------------------------- parsing

def visit_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with exactly three fields, split into url, ip, cookies."""
    return parsed_visits(tables.visit_messages(spark, folder))


def visit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with their reason, written to a quarantine table."""
    rejects = rejected_messages(tables.visit_messages(spark, folder))
    path = work_dir(spark, "visit-rejects")
    append_table(rejects, path)
    return spark.read.parquet(path)


def url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct parsed URL with its host (NULL if it has none)."""
    parsed = classify_messages(tables.visit_messages(spark, folder))
    return (parsed.where(F.col("reason").isNull()
                         | (F.col("reason") == "bad_url"))
            .select("url", "host").distinct())


def ip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct parsed IP string with its unsigned 32-bit number."""
    ips = visit_parse(spark, folder).select("ip").distinct()
    return ips.select("ip", ip_to_long("ip").alias("ip_num"))


# ------------------------------------------------------------- geolocation

def ip_geolocate(spark: SparkSession, folder: str) -> DataFrame:
    """Location of each accepted visit; invalid IPs get NULL parts."""
    return enriched_visits(spark, folder, fallback=False).select(
        "topic_partition", "msg_offset", "received_at", "ip", "ip_num",
        "release_id", *GEO_PARTS)


def ip_geolocate_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Location of each accepted visit; invalid IPs take 127.0.0.1's."""
    return enriched_visits(spark, folder).select(
        "topic_partition", "msg_offset", "received_at", "ip", "release_id",
        "fallback", *GEO_PARTS)


# ---------------------------------------------------------------- counters

def visits_total(spark: SparkSession, folder: str) -> DataFrame:
    """Overall counter ('', '', 0): all accepted visits, every delivery."""
    return count_counters(_visits(spark, folder), ["total"])


def visits_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """All-time accepted visits per URL host (case kept)."""
    return count_counters(_visits(spark, folder), ["host"])


def visits_by_host_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visits per URL host and UTC receive day."""
    return count_counters(_visits(spark, folder), ["host_day"])


def visits_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """All-time accepted visits per geolocated province."""
    return count_counters(enriched_visits(spark, folder), ["province"])


def visits_by_province_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visits per geolocated province and UTC receive day."""
    return count_counters(enriched_visits(spark, folder), ["province_day"])


def visits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """All-time accepted visits per geolocated country."""
    return count_counters(enriched_visits(spark, folder), ["country"],
                          clue_columns={"country": "country"})


def visit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The five counters in one table, computed with one shuffle."""
    return count_counters(enriched_visits(spark, folder))


def visit_statistics_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The five counters with each topic message counted at its first receipt."""
    firsts = first_deliveries(tables.visit_messages(spark, folder))
    visits = accepted_visits(firsts)
    return count_counters(geo.geolocate(visits, tables.ip_bounds(spark, folder)))


def host_key_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Visits under the key ``all:<host>``."""
    return (_visits(spark, folder)
            .groupBy(F.concat(F.lit("all:"), F.col("host")).alias("key"))
            .agg(F.count(F.lit(1)).alias("count")))


def statistics_lookup(spark: SparkSession, folder: str,
                      category: str = LOOKUP_CATEGORY,
                      clue: str = LOOKUP_CLUE,
                      date: int = LOOKUP_DATE) -> DataFrame:
    """One counter by (category, clue, date), or no row.

    Only the requested counter is computed: host counters filter visits by
    host before counting (with a pushed-down substring test on the raw
    message), and geolocation runs only for province counters.
    """
    messages = tables.visit_messages(spark, folder)
    counter = {"": "total", "host": "host", "province": "province"}.get(category)
    if counter is None:
        return count_counters(_visits(spark, folder).limit(0), ["total"])
    if counter == "host":
        messages = messages.where(F.col("value").contains(clue))
    visits = accepted_visits(messages)
    if date:
        visits = visits.where(F.col("day") == date)
    if counter == "host":
        visits = visits.where(F.col("host") == clue)
    if counter == "province":
        visits = geo.geolocate(visits, tables.ip_bounds(spark, folder))
        visits = visits.where(F.col("province") == clue)
    if counter != "total" and date:
        counter += "_day"
    result = count_counters(visits, [counter])
    return result.where((F.col("category") == category)
                        & (F.col("clue") == clue) & (F.col("date") == date))


def counter_merge(spark: SparkSession, folder: str,
                  cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Counters before ``cutoff`` plus the increments from on or after it."""
    visits = enriched_visits(spark, folder)
    at = F.lit(cutoff)
    current = count_counters(visits.where(F.col("received_at") < at))
    delta = count_counters(visits.where(F.col("received_at") >= at))
    return merge_counters(current, delta)


def distinct_visitors_by_host_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty visitor IP strings and visits per host and day."""
    visits = _visits(spark, folder)
    return (visits.groupBy("host", "day")
            .agg(F.count_distinct(F.when(F.col("ip") != "", F.col("ip")))
                 .alias("visitors"),
                 F.count(F.lit(1)).alias("visits")))


def visit_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: deliveries, accepted, rejected, fallback, redelivered.

    Redeliveries are the rows that are not the first receipt of their
    message: deliveries minus first receipts on that day. Both sides are
    partial aggregations; no window sorts whole messages.
    """
    messages = tables.visit_messages(spark, folder)
    c = classify_messages(messages).withColumn("day", utc_day_key("received_at"))
    accepted = F.col("reason").isNull()
    per_day = c.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & ip_to_long("ip").isNull(), 1)).alias("fallback"))
    # The first receipt of a message is its earliest received_at, so only
    # (key, time) pairs cross the shuffle, never the message bodies.
    firsts = (messages.groupBy(*MESSAGE_KEY)
              .agg(F.min("received_at").alias("received_at")))
    kept = (firsts.groupBy(utc_day_key("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("_kept")))
    return (per_day.join(kept, "day", "left")
            .select("day", "deliveries", "accepted", "rejected", "fallback",
                    (F.col("deliveries") - F.coalesce("_kept", F.lit(0)))
                    .alias("redelivered")))


def visit_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and distinct visitors for every subset of day, province and host."""
    return cube.visit_cube(enriched_visits(spark, folder))


def _first_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visits, each message once."""
    return accepted_visits(first_deliveries(tables.visit_messages(spark, folder)))


# Length of the window in which an address's visits are counted, in seconds.
PEAK_SECONDS = 3600


def ip_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's visits, and its busiest 60 minutes."""
    visits = _first_visits(spark, folder).where(F.col("ip") != "")
    return visitors.busiest_windows(visits, "ip", "received_at", PEAK_SECONDS)


# The longest time between two visits that belong together, in seconds.
STAY_SECONDS = 1800


def host_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How visitors move from one site to the next."""
    return visitors.host_transitions(_first_visits(spark, folder), STAY_SECONDS)


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Views, visitors, entries, exits and bounces of every page."""
    return visitors.page_report(_first_visits(spark, folder), STAY_SECONDS)


PROFILE_DATABASE = "visitors"


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the visitor profile table, laid out for look-ups by visitor."""
    profiles = visitors.visitor_profiles(_first_visits(spark, folder), tables.ip_bounds(spark, folder))
    ensure_database(spark, PROFILE_DATABASE, f"{work_dir(spark, 'warehouse')}/{PROFILE_DATABASE}.db")
    return spark.table(save_lookup_table(profiles, PROFILE_DATABASE, "profiles", "visitor"))


# Inactivity that ends a visit session, in seconds.
SESSION_GAP_SECONDS = 1800


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors' sessions: visits split by 30 minutes without a visit."""
    from tallyline.operators.recommend import visitor_id
    from tallyline.operators.sessions import session_summary, sessionize
    visits = _visits(spark, folder).select(
        visitor_id().alias("visitor"), "received_at", "host")
    return session_summary(sessionize(visits, gap_seconds=SESSION_GAP_SECONDS))


# Days after a visit in which a further visit to the same host counts as a
# return.
RETURN_WINDOW_DAYS = 7


def host_return_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and UTC day: distinct visitors and how many of them visit the
    same host again within the next seven days.

    Visits are first reduced to distinct (host, visitor, day) rows; a visitor
    returns if the next of their days at the host is near enough.
    """
    from tallyline.operators.geo import utc_day_number
    from tallyline.operators.recommend import visitor_id
    days = (_visits(spark, folder)
            .select("host", visitor_id().alias("visitor"), "day",
                    utc_day_number("received_at").alias("day_no"))
            .distinct())
    following = F.lead("day_no").over(Window.partitionBy("host", "visitor").orderBy("day_no"))
    flagged = days.withColumn("_returned", F.when(
        following - F.col("day_no") <= RETURN_WINDOW_DAYS, 1))
    counts = flagged.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count("_returned").alias("returning"))
    return counts.withColumn(
        "return_rate", F.round(F.col("returning") / F.col("visitors"), 6))


# Hosts kept per province and month.
TOP_HOSTS_PER_PROVINCE = 10


def province_top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hosts with most accepted visits per province and UTC month.

    Visits are counted per (province, month, host) with a partial
    aggregate; the filtered ``row_number`` is planned as a per-task top-k
    before the shuffle by (province, month).
    """
    visits = enriched_visits(spark, folder).withColumn(
        "month", (F.col("day") / 100).cast("bigint"))
    counts = visits.groupBy("province", "month", "host").agg(
        F.count(F.lit(1)).alias("visits"))
    order = Window.partitionBy("province", "month").orderBy(
        F.desc("visits"), F.asc("host"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= TOP_HOSTS_PER_PROVINCE)
            .select("province", "month", F.col("rank").cast("int").alias("rank"),
                    "host", "visits"))


# Days in the moving average of the province trend.
TREND_DAYS = 7


def province_visit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visits per province with a trailing 7-day moving average.

    Visits are counted per (province, day) first; the window then runs over
    those daily rows, partitioned by province, with a range frame over
    day numbers, so days without visits count as zero.
    """
    daily = count_counters(enriched_visits(spark, folder), ["province_day"])
    day_no = F.unix_date(F.to_date(F.col("date").cast("string"), "yyyyMMdd"))
    w = (Window.partitionBy("clue").orderBy(day_no)
         .rangeBetween(-(TREND_DAYS - 1), 0))
    return daily.select(
        F.col("clue").alias("province"), F.col("date").alias("day"),
        F.col("count").alias("visits"),
        F.round(F.sum("count").over(w) / F.lit(TREND_DAYS), 6).alias("visits_7d_avg"))


def _log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _visits(spark, folder).select(
        "url", "ip", "cookies", F.unix_millis("received_at").alias("time"))


def visit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append one log row per accepted visit and read the log back."""
    path = work_dir(spark, "visit-log")
    append_table(_log_rows(spark, folder), path)
    return spark.read.parquet(path)


# Batches in which the log is written, and after how many it is compacted.
LOG_BATCHES, COMPACT_EVERY = 8, 3


def visit_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Log the accepted visits batch by batch, rewriting the log as few files per
    day on the way, and read the log."""
    rows = materialize(_log_rows(spark, folder), "visit-log-rows")
    base = work_dir(spark, "visit-log")
    log = DayLog(spark, f"{base}/batches", f"{base}/compacted")
    first, last = rows.agg(F.min("time"), F.max("time")).first()
    first, last = first or 0, last or 0
    step = (last - first) // LOG_BATCHES + 1
    for batch in range(LOG_BATCHES):
        begin = first + batch * step
        log.append(rows.where((F.col("time") >= begin) & (F.col("time") < begin + step)), batch)
        if (batch + 1) % COMPACT_EVERY == 0:
            log.compact()
    log.compact()
    return log.read().select("day", "url", "ip", "cookies", "time")


def province_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Store the visit counters, correct those of provinces by the newest IP
    database release, and return every counter that changed."""
    store = KeyedStore(spark, work_dir(spark, "recounted"), ["category", "clue", "date"])
    store.write_batch(visit_statistics(spark, folder), 0)
    changes = recount.correct_provinces(store, _visits(spark, folder), tables.ip_bounds(spark, folder))
    return changes.select("clue", "date", "old_count", "new_count")


# ------------------------------------------------------------ reference SQL

ACCEPTED_VISITS_CTE = f"""
parsed AS (
  SELECT topic_partition, msg_offset, msg_time, received_at, value,
         string_split(rtrim(value, '|'), '|') AS f
  FROM visit_messages WHERE value IS NOT NULL
),
three AS (
  SELECT *, f[1] AS url, f[2] AS ip, f[3] AS cookies,
         nullif(regexp_extract(f[1], '{HOST_PATTERN}', 1), '') AS host,
         CAST(strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) AS day
  FROM parsed WHERE len(f) = 3
),
visits AS (SELECT * FROM three WHERE host IS NOT NULL)"""

IP_NUMBER_SQL_EXPR = """CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND TRY_CAST(string_split({ip}, '.')[1] AS BIGINT) <= 255
  AND TRY_CAST(string_split({ip}, '.')[2] AS BIGINT) <= 255
  AND TRY_CAST(string_split({ip}, '.')[3] AS BIGINT) <= 255
  AND TRY_CAST(string_split({ip}, '.')[4] AS BIGINT) <= 255
 THEN TRY_CAST(string_split({ip}, '.')[1] AS BIGINT) * 16777216
    + TRY_CAST(string_split({ip}, '.')[2] AS BIGINT) * 65536
    + TRY_CAST(string_split({ip}, '.')[3] AS BIGINT) * 256
    + TRY_CAST(string_split({ip}, '.')[4] AS BIGINT) END"""

GEOLOCATED_VISITS_CTE = ACCEPTED_VISITS_CTE + f""",
rel AS (SELECT release_id, min(published_at) AS published_at
        FROM ip_bounds GROUP BY release_id),
first_rel AS (SELECT release_id FROM rel ORDER BY published_at, release_id LIMIT 1),
bounds AS (SELECT DISTINCT release_id, end_ip, location FROM ip_bounds),
numbered AS (SELECT *, {IP_NUMBER_SQL_EXPR.format(ip='ip')} AS ip_num FROM visits),
released AS (
  SELECT n.*, coalesce(r.release_id, (SELECT release_id FROM first_rel)) AS release_id,
         coalesce(n.ip_num, 2130706433) AS lookup
  FROM numbered n ASOF LEFT JOIN rel r ON n.received_at >= r.published_at
),
located AS (
  SELECT v.*, v.ip_num IS NULL AS fallback, b.location AS location
  FROM released v ASOF LEFT JOIN bounds b
    ON v.release_id = b.release_id AND v.lookup <= b.end_ip
),
geo AS (
  SELECT *,
    coalesce(string_split(location, chr(9))[1], '') AS country,
    coalesce(string_split(location, chr(9))[2], '') AS province,
    coalesce(string_split(location, chr(9))[3], '') AS city,
    coalesce(string_split(location, chr(9))[4], '') AS county
  FROM located
)"""

VISIT_PARSE_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT topic_partition, msg_offset, received_at, url, ip, cookies FROM three"""

VISIT_REJECTS_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT topic_partition, msg_offset, received_at, value,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN len(string_split(rtrim(value, '|'), '|')) <> 3 THEN 'field_count'
       ELSE 'bad_url' END AS reason
FROM visit_messages m
WHERE value IS NULL OR len(string_split(rtrim(value, '|'), '|')) <> 3
   OR nullif(regexp_extract(string_split(rtrim(value, '|'), '|')[1], '{HOST_PATTERN}', 1), '') IS NULL"""

URL_HOST_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT DISTINCT url, host FROM three"""

IP_TO_LONG_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT ip, {IP_NUMBER_SQL_EXPR.format(ip='ip')} AS ip_num FROM (SELECT DISTINCT ip FROM three)"""

IP_GEOLOCATE_SQL = f"""WITH {GEOLOCATED_VISITS_CTE}
SELECT topic_partition, msg_offset, received_at, ip, ip_num, release_id,
  CASE WHEN ip_num IS NULL THEN NULL ELSE country END AS country,
  CASE WHEN ip_num IS NULL THEN NULL ELSE province END AS province,
  CASE WHEN ip_num IS NULL THEN NULL ELSE city END AS city,
  CASE WHEN ip_num IS NULL THEN NULL ELSE county END AS county
FROM geo"""

IP_GEOLOCATE_FALLBACK_SQL = f"""WITH {GEOLOCATED_VISITS_CTE}
SELECT topic_partition, msg_offset, received_at, ip, release_id, fallback,
  country, province, city, county FROM geo"""


def _counter_sql(cte: str, parts: list[str]) -> str:
    return f"WITH {cte}\n" + "\nUNION ALL\n".join(parts)


_TOTAL = ("SELECT '' AS category, '' AS clue, CAST(0 AS BIGINT) AS date, "
          "count(*) AS count FROM {src} HAVING count(*) > 0")
_BY = ("SELECT '{cat}' AS category, {col} AS clue, CAST(0 AS BIGINT) AS date, "
       "count(*) AS count FROM {src} GROUP BY {col}")
_BY_DAY = ("SELECT '{cat}' AS category, {col} AS clue, day AS date, "
           "count(*) AS count FROM {src} GROUP BY {col}, day")

VISITS_TOTAL_SQL = _counter_sql(ACCEPTED_VISITS_CTE, [_TOTAL.format(src="visits")])
VISITS_BY_HOST_SQL = _counter_sql(
    ACCEPTED_VISITS_CTE, [_BY.format(cat="host", col="host", src="visits")])
VISITS_BY_HOST_DAY_SQL = _counter_sql(
    ACCEPTED_VISITS_CTE, [_BY_DAY.format(cat="host", col="host", src="visits")])
VISITS_BY_PROVINCE_SQL = _counter_sql(
    GEOLOCATED_VISITS_CTE, [_BY.format(cat="province", col="province", src="geo")])
VISITS_BY_PROVINCE_DAY_SQL = _counter_sql(
    GEOLOCATED_VISITS_CTE, [_BY_DAY.format(cat="province", col="province", src="geo")])
VISITS_BY_COUNTRY_SQL = _counter_sql(
    GEOLOCATED_VISITS_CTE, [_BY.format(cat="country", col="country", src="geo")])
VISIT_STATISTICS_SQL = _counter_sql(GEOLOCATED_VISITS_CTE, [
    _TOTAL.format(src="geo"),
    _BY.format(cat="host", col="host", src="geo"),
    _BY_DAY.format(cat="host", col="host", src="geo"),
    _BY.format(cat="province", col="province", src="geo"),
    _BY_DAY.format(cat="province", col="province", src="geo")])

HOST_KEY_COUNTERS_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT 'all:' || host AS key, count(*) AS count FROM visits GROUP BY host"""

STATISTICS_LOOKUP_SQL = f"""SELECT * FROM ({VISIT_STATISTICS_SQL}) s
WHERE category = '{LOOKUP_CATEGORY}' AND clue = '{LOOKUP_CLUE}' AND date = {LOOKUP_DATE}"""

COUNTER_MERGE_SQL = VISIT_STATISTICS_SQL

DISTINCT_VISITORS_BY_HOST_DAY_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT host, day, count(DISTINCT nullif(ip, '')) AS visitors, count(*) AS visits
FROM visits GROUP BY host, day"""

VISIT_LOG_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT url, ip, cookies, CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) AS time
FROM visits"""

VISIT_LOG_COMPACTION_SQL = f"""WITH {ACCEPTED_VISITS_CTE}
SELECT day, url, ip, cookies, CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) AS time
FROM visits"""

PROVINCE_RECOUNT_SQL = f"""WITH {GEOLOCATED_VISITS_CTE},
newest AS (
  SELECT end_ip, coalesce(string_split(location, chr(9))[2], '') AS new_province
  FROM bounds WHERE release_id = (
    SELECT release_id FROM ip_bounds ORDER BY published_at DESC, release_id DESC LIMIT 1)),
both_ways AS (
  SELECT g.day, g.province, coalesce(n.new_province, '') AS new_province
  FROM geo g ASOF LEFT JOIN newest n ON g.lookup <= n.end_ip),
counted AS (
  SELECT province AS clue, unnest([0, day]) AS date, 1 AS old, 0 AS new FROM both_ways
  UNION ALL
  SELECT new_province, unnest([0, day]), 0, 1 FROM both_ways)
SELECT clue, date, CAST(sum(old) AS BIGINT) AS old_count, CAST(sum(new) AS BIGINT) AS new_count
FROM counted GROUP BY clue, date HAVING sum(old) <> sum(new)"""

FIRST_DELIVERIES_CTE = """firsts AS (
  SELECT topic_partition, msg_offset, msg_time, value, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, msg_offset
      ORDER BY received_at ASC NULLS FIRST, msg_time ASC NULLS FIRST,
               value ASC NULLS FIRST) AS rn
    FROM visit_messages) WHERE rn = 1
)"""

VISIT_STATISTICS_DEDUPLICATED_SQL = (
    "WITH " + FIRST_DELIVERIES_CTE + ",\n"
    + GEOLOCATED_VISITS_CTE.replace("FROM visit_messages WHERE", "FROM firsts WHERE", 1)
    + "\n" + "\nUNION ALL\n".join([
        _TOTAL.format(src="geo"),
        _BY.format(cat="host", col="host", src="geo"),
        _BY_DAY.format(cat="host", col="host", src="geo"),
        _BY.format(cat="province", col="province", src="geo"),
        _BY_DAY.format(cat="province", col="province", src="geo")]))

VISIT_CUBE_SQL = f"""WITH {GEOLOCATED_VISITS_CTE}
SELECT day, province, host, count(*) AS visits, count(DISTINCT nullif(ip, '')) AS visitors
FROM geo GROUP BY CUBE (day, province, host) HAVING count(*) > 0"""

_FIRST_VISITS_CTE = FIRST_DELIVERIES_CTE + ",\n" + GEOLOCATED_VISITS_CTE.replace(
    "FROM visit_messages WHERE", "FROM firsts WHERE", 1)

IP_PEAK_HOUR_SQL = f"""WITH {_FIRST_VISITS_CTE},
hours AS (
  SELECT ip, received_at, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(received_at)
    RANGE BETWEEN CURRENT ROW AND {PEAK_SECONDS * 1_000_000 - 1} FOLLOWING) AS held
  FROM visits WHERE ip <> '')
SELECT ip, count(*) AS visits, max(held) AS peak,
  min(received_at) FILTER (WHERE held = most) AS peak_start
FROM (SELECT *, max(held) OVER (PARTITION BY ip) AS most FROM hours) GROUP BY ip"""

_VISITORS_CTE = f"""{_FIRST_VISITS_CTE},
uids AS (
  SELECT *, list_filter(list_transform(string_split(cookies, ';'), lambda e: trim(e)),
                        lambda e: starts_with(e, 'uid='))[1][5:] AS uid FROM geo),
who AS (SELECT *, coalesce(nullif(uid, ''), ip) AS visitor FROM uids)"""

VISITOR_PROFILES_SQL = f"""WITH {_VISITORS_CTE},
favourites AS (
  SELECT visitor, host AS top_host FROM (SELECT visitor, host, row_number() OVER (
    PARTITION BY visitor ORDER BY count(*) DESC, host) AS place FROM who GROUP BY visitor, host)
  WHERE place = 1),
latest AS (
  SELECT visitor, host AS last_host, province AS last_province FROM (SELECT *, row_number() OVER (
    PARTITION BY visitor ORDER BY received_at DESC, topic_partition DESC, msg_offset DESC) AS place
    FROM who) WHERE place = 1)
SELECT visitor, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS visits,
  count(DISTINCT host) AS hosts, any_value(top_host) AS top_host,
  any_value(last_host) AS last_host, any_value(last_province) AS last_province
FROM who JOIN favourites USING (visitor) JOIN latest USING (visitor) GROUP BY visitor"""

HOST_TRANSITIONS_SQL = f"""WITH {_VISITORS_CTE},
moves AS (
  SELECT visitor, host AS to_host, lag(host) OVER w AS from_host,
    epoch_us(received_at) - epoch_us(lag(received_at) OVER w) AS gap
  FROM who WINDOW w AS (PARTITION BY visitor ORDER BY received_at, topic_partition, msg_offset))
SELECT from_host, to_host, count(*) AS moves, count(DISTINCT visitor) AS visitors FROM moves
WHERE gap <= {STAY_SECONDS * 1_000_000} AND from_host <> to_host GROUP BY from_host, to_host"""

PAGE_REPORT_SQL = f"""WITH {_VISITORS_CTE},
near AS (
  SELECT visitor, host, coalesce(nullif(regexp_extract(url, '{PATH_PATTERN}', 1), ''), '/') AS path,
    coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > {STAY_SECONDS * 1_000_000}, true) AS enters,
    coalesce(epoch_us(lead(received_at) OVER w) - epoch_us(received_at) > {STAY_SECONDS * 1_000_000}, true) AS leaves
  FROM who WINDOW w AS (PARTITION BY visitor, host ORDER BY received_at, topic_partition, msg_offset))
SELECT host, path, count(*) AS views, count(DISTINCT visitor) AS visitors,
  count(*) FILTER (WHERE enters) AS entries, count(*) FILTER (WHERE leaves) AS exits,
  count(*) FILTER (WHERE enters AND leaves) AS bounces
FROM near GROUP BY host, path"""

VISIT_QUALITY_BY_DAY_SQL = f"""WITH {FIRST_DELIVERIES_CTE},
rows AS (
  SELECT m.*, CAST(strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) AS day,
    string_split(rtrim(value, '|'), '|') AS f
  FROM visit_messages m
),
flags AS (
  SELECT day, value IS NOT NULL AND len(f) = 3
      AND nullif(regexp_extract(f[1], '{HOST_PATTERN}', 1), '') IS NOT NULL AS ok,
    f[2] AS ip
  FROM rows
),
kept AS (
  SELECT CAST(strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) AS day,
         count(*) AS n FROM firsts GROUP BY 1
)
SELECT f.day, count(*) AS deliveries,
  count(*) FILTER (WHERE ok) AS accepted,
  count(*) FILTER (WHERE NOT ok) AS rejected,
  count(*) FILTER (WHERE ok AND ({IP_NUMBER_SQL_EXPR.format(ip='ip')}) IS NULL) AS fallback,
  count(*) - coalesce(any_value(k.n), 0) AS redelivered
FROM flags f LEFT JOIN kept k ON f.day = k.day GROUP BY f.day"""


# ------------------------------------------------ approximate and learning

# Share of accepted visits above which a host is a heavy hitter, and the
# number of counters each task keeps.
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_COUNTERS = 1000

def visitor_sketches_by_host_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and day: an HLL sketch of the non-empty visitor IPs and the
    exact visit count. Sketches merge into any span of days."""
    from tallyline.operators.sketches import distinct_sketch
    visits = _visits(spark, folder)
    return (visits.groupBy("host", "day")
            .agg(distinct_sketch(F.when(F.col("ip") != "", F.col("ip")))
                 .alias("visitor_sketch"),
                 F.count(F.lit(1)).alias("visits")))


def approx_distinct_visitors_by_host_day(spark: SparkSession,
                                         folder: str) -> DataFrame:
    """Estimated distinct visitor IPs per host and day, from HLL sketches."""
    sketches = visitor_sketches_by_host_day(spark, folder)
    return sketches.select(
        "host", "day",
        F.hll_sketch_estimate("visitor_sketch").cast("bigint").alias("visitors_est"),
        "visits")


def approx_top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts with at least one percent of accepted visits (Misra-Gries)."""
    from tallyline.operators.sketches import heavy_hitters
    hits = heavy_hitters(_visits(spark, folder), "host", HEAVY_HITTER_SHARE,
                         HEAVY_HITTER_COUNTERS)
    return hits.select(F.col("item").alias("host"), "count_est")


def host_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top unvisited hosts per visitor from implicit-feedback ALS."""
    from tallyline.operators.recommend import recommend_hosts, visit_ratings
    return recommend_hosts(visit_ratings(_visits(spark, folder)))

PROVINCE_VISIT_TREND_SQL = f"""WITH {GEOLOCATED_VISITS_CTE},
daily AS (SELECT province, day, count(*) AS visits FROM geo GROUP BY province, day),
day_numbers AS (
  SELECT *, CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) - DATE '1970-01-01' AS n
  FROM daily
)
SELECT province, day, visits,
  round(sum(visits) OVER (PARTITION BY province ORDER BY n
        RANGE BETWEEN {TREND_DAYS - 1} PRECEDING AND CURRENT ROW) / {TREND_DAYS}, 6)
    AS visits_7d_avg
FROM day_numbers"""

VISIT_SESSIONS_SQL = f"""WITH {ACCEPTED_VISITS_CTE},
who AS (
  SELECT *, regexp_extract(cookies, '(?:^|;\\s*)uid=([^;]*)', 1) AS uid FROM visits
),
v AS (
  SELECT CASE WHEN uid <> '' THEN 'uid:' || uid ELSE 'ip:' || ip END AS visitor,
         received_at, host FROM who
),
flagged AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
      OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > {SESSION_GAP_SECONDS} * 1000000
    THEN 1 ELSE 0 END AS st
  FROM v WINDOW w AS (PARTITION BY visitor ORDER BY received_at)
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY visitor ORDER BY received_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM flagged
)
SELECT visitor, min(received_at) AS session_start, max(received_at) AS session_end,
  (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000000 AS duration_seconds,
  count(*) AS visits, count(DISTINCT host) AS hosts
FROM numbered GROUP BY visitor, sn"""

HOST_RETURN_VISITORS_SQL = f"""WITH {ACCEPTED_VISITS_CTE},
who AS (
  SELECT *, regexp_extract(cookies, '(?:^|;\\s*)uid=([^;]*)', 1) AS uid FROM visits
),
days AS (
  SELECT DISTINCT host,
    CASE WHEN uid <> '' THEN 'uid:' || uid ELSE 'ip:' || ip END AS visitor, day,
    CAST(floor(epoch_us(received_at) / 86400000000) AS BIGINT) AS day_no
  FROM who
),
flagged AS (
  SELECT d.host, d.visitor, d.day,
    EXISTS (SELECT 1 FROM days e WHERE e.host = d.host AND e.visitor = d.visitor
            AND e.day_no > d.day_no AND e.day_no <= d.day_no + {RETURN_WINDOW_DAYS}) AS back
  FROM days d
)
SELECT host, day, count(*) AS visitors, count(*) FILTER (WHERE back) AS returning,
  round(count(*) FILTER (WHERE back) / count(*), 6) AS return_rate
FROM flagged GROUP BY host, day"""

PROVINCE_TOP_HOSTS_SQL = f"""WITH {GEOLOCATED_VISITS_CTE},
counts AS (
  SELECT province, day // 100 AS month, host, count(*) AS visits
  FROM geo GROUP BY province, day // 100, host
)
SELECT province, month, CAST(rank AS INT) AS rank, host, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY province, month
    ORDER BY visits DESC, host ASC) AS rank FROM counts)
WHERE rank <= {TOP_HOSTS_PER_PROVINCE}"""
