"""Visit messages: parsing, quarantine, calendar keys and the five counters.

A visit message is ``<url>|<ipv4>|<cookies>``. It is accepted when it is not
NULL, has exactly three fields once trailing ``|`` are dropped, and its URL
has a host. Every delivery of a message counts; nothing here deduplicates.

The counters form one statistics relation keyed by (category, clue, date):
``('', '', 0)`` for all visits, ``('host', host, 0 | day)`` and
``('province', province, 0 | day)``. They are computed with a single
shuffle: each visit expands into its counter keys, which are partially
aggregated on the map side (so the hot total key and hot hosts never
concentrate raw rows in one task) and finished after the exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import field, split_fields
from tallyline.functions.url import url_host

MESSAGE_KEY = ("topic_partition", "msg_offset")

REASON_NULL = "null_value"
REASON_FIELDS = "field_count"
REASON_URL = "bad_url"

COUNTER_COLUMNS = ("category", "clue", "date", "count")

# The five counters of the statistics table.
ALL_COUNTERS = ("total", "host", "host_day", "province", "province_day")


def utc_day_key(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp as the number yyyyMMdd (bigint)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    date = F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return (F.year(date) * 10000 + F.month(date) * 100
            + F.dayofmonth(date)).cast("bigint")


def classify_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add url, ip, cookies, host and ``reason`` (NULL for accepted visits).

    The reason is the first that applies: ``null_value``, ``field_count``
    (not exactly three fields) or ``bad_url`` (no host). An invalid IP is
    not a reason to reject.

    The host is extracted inside a one-element ``inline``, so a later filter
    on ``reason`` cannot be pushed below it and the regular expression runs
    once per message.
    """
    staged = messages.select("*", split_fields(value_col, "|").alias("_fields"))
    f = F.col("_fields")
    typed = staged.select("*", F.inline(F.array(F.struct(
        url_host(field(f, 0)).alias("host")))))
    reason = (F.when(F.col(value_col).isNull(), F.lit(REASON_NULL))
              .when(F.size(f) != 3, F.lit(REASON_FIELDS))
              .when(F.col("host").isNull(), F.lit(REASON_URL)))
    return typed.select(
        *messages.columns, field(f, 0).alias("url"), field(f, 1).alias("ip"),
        field(f, 2).alias("cookies"), "host", reason.alias("reason"))


def parsed_visits(messages: DataFrame) -> DataFrame:
    """Messages with exactly three fields, split into url, ip and cookies."""
    fields = split_fields("value", "|")
    return (messages.where(F.col("value").isNotNull() & (F.size(fields) == 3))
            .select(*MESSAGE_KEY, "received_at",
                    field(fields, 0).alias("url"), field(fields, 1).alias("ip"),
                    field(fields, 2).alias("cookies")))


def accepted_visits(messages: DataFrame) -> DataFrame:
    """Accepted visits with host and UTC receive day, one row per delivery.

    Keeps the message key, msg_time and received_at next to the parsed
    fields so later steps can geolocate, deduplicate or log them.
    """
    extra = [c for c in ("msg_time",) if c in messages.columns]
    classified = classify_messages(messages)
    return (classified.where(F.col("reason").isNull())
            .select(*MESSAGE_KEY, *extra, "received_at", "url", "ip",
                    "cookies", "host",
                    utc_day_key("received_at").alias("day")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not accepted visits, with the reason."""
    return (classify_messages(messages).where(F.col("reason").isNotNull())
            .select(*MESSAGE_KEY, "received_at", "value", "reason"))


def _counter_key(category: str, clue: Column | None, date: Column | None) -> Column:
    return F.struct(
        F.lit(category).alias("category"),
        (clue if clue is not None else F.lit("")).cast("string").alias("clue"),
        (date if date is not None else F.lit(0)).cast("bigint").alias("date"))


def counter_keys(counters: Iterable[str] = ALL_COUNTERS,
                 clue_columns: dict[str, str] | None = None) -> Column:
    """Array of the counter keys one visit contributes to.

    ``clue_columns`` maps a category to the visit column holding its clue;
    by default host and province. Every category gets an all-time key
    (date 0) and, with the ``_day`` variant, a per-day key.
    """
    clue_columns = clue_columns or {"host": "host", "province": "province"}
    keys = []
    for counter in counters:
        if counter == "total":
            keys.append(_counter_key("", None, None))
            continue
        category, _, per_day = counter.partition("_")
        clue = F.col(clue_columns[category])
        keys.append(_counter_key(category, clue,
                                 F.col("day") if per_day else None))
    return F.array(*keys)


def count_counters(visits: DataFrame, counters: Iterable[str] = ALL_COUNTERS,
                   clue_columns: dict[str, str] | None = None,
                   weight: str | None = None) -> DataFrame:
    """Counter table ``category, clue, date, count`` over ``visits``.

    ``visits`` needs the clue columns and ``day``. With ``weight`` each row
    counts that many visits (used when visits are pre-aggregated). No input
    rows give no output rows.
    """
    counters = tuple(counters)
    keys = counter_keys(counters, clue_columns)
    amount = F.col(weight) if weight else F.lit(1)
    exploded = visits.select(F.explode(keys).alias("k"),
                             amount.cast("bigint").alias("_w"))
    return (exploded.groupBy(F.col("k.category").alias("category"),
                             F.col("k.clue").alias("clue"),
                             F.col("k.date").alias("date"))
            .agg(F.sum("_w").cast("bigint").alias("count")))


def merge_counters(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` counts into ``current`` by (category, clue, date).

    Missing counters start at zero. Both inputs are pre-aggregated, so the
    union is small and the sum aggregates partially before its shuffle.
    """
    cols = ["category", "clue", "date", "count"]
    return (current.select(*cols).unionByName(delta.select(*cols))
            .groupBy("category", "clue", "date")
            .agg(F.sum("count").cast("bigint").alias("count")))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): its first receipt.

    The kept row has the earliest received_at, then the smallest msg_time,
    then the smallest value, NULLs first. Implemented as a ``min`` over a
    struct, which aggregates partially on the map side, so a message
    delivered many times never gathers its copies in one task.
    """
    order = F.struct("received_at", "msg_time", "value")
    best = (messages.groupBy(*MESSAGE_KEY)
            .agg(F.min(order).alias("_first")))
    return best.select(*MESSAGE_KEY, F.col("_first.msg_time").alias("msg_time"),
                       F.col("_first.value").alias("value"),
                       F.col("_first.received_at").alias("received_at"))
