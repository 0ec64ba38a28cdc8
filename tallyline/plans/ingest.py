"""Ingestion queries: relational imports of ``shop_accounts`` and the topic
round trip of ``text_lines``.

The relational source here is the account table as stored; with a JDBC
source the same functions read ``jdbc_source(url, table)`` in parallel key
ranges and push the filters into the database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import work_dir
from tallyline.sources import relational, topic
from tallyline.sources.ip_files import decode_ip_files
from tallyline.sources.tables import table_path
from tallyline.streaming.source import file_topic

ACCOUNT_KEY = "account_id"

# Filter of the filtered import, evaluated in the source.
ACTIVE_STATUS = "active"

# Interval of the incremental import: [last, upper) on modified_at, UTC.
INCREMENT_LAST = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
INCREMENT_UPPER = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _account_source(folder: str) -> relational.RelationalSource:
    return relational.RelationalSource("parquet", table_path(folder, "shop_accounts"))


WAREHOUSE = "warehouse"


def _warehouse_location(spark: SparkSession) -> str:
    return f"{work_dir(spark, 'warehouse')}/{WAREHOUSE}.db"


def jdbc_import(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the account table in full into the warehouse."""
    return relational.import_table(spark, _account_source(folder), WAREHOUSE,
                                   "shop_accounts", ACCOUNT_KEY,
                                   location=_warehouse_location(spark))


def jdbc_import_where(spark: SparkSession, folder: str) -> DataFrame:
    """Copy only active accounts; the filter is pushed into the source scan."""
    return relational.import_table(
        spark, _account_source(folder), WAREHOUSE, "shop_accounts_active",
        ACCOUNT_KEY, where=F.col("status") == F.lit(ACTIVE_STATUS),
        location=_warehouse_location(spark))


def jdbc_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The increment of accounts modified in [last, upper), merged by key."""
    job = relational.IncrementalImport(spark, work_dir(spark, "accounts-incremental"),
                                       ACCOUNT_KEY, "modified_at")
    source = relational.read_source(spark, _account_source(folder), ACCOUNT_KEY)
    return job.run(source, INCREMENT_UPPER, last=INCREMENT_LAST).select(
        "account_id", "login", "shop_name", "status", "created_at", "modified_at")


# Column and number of the ranges of the parallel import.
RANGE_COLUMN, MOST_RANGES = "modified_at", 16


def import_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the account table by ranges of its uneven modification times;
    returns the ranges and how many rows each brought."""
    _, ranges = relational.import_in_ranges(
        spark, _account_source(folder), WAREHOUSE, "shop_accounts_by_range", RANGE_COLUMN,
        MOST_RANGES, _warehouse_location(spark))
    return spark.createDataFrame(
        [(k, r.lower, r.upper, r.rows) for k, r in enumerate(ranges)],
        "range_no int, lower timestamp, upper timestamp, rows bigint")


def ip_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Write the range tables of landed IP database files, and a table of the
    files refused; returns the ranges."""
    base = work_dir(spark, "ip-files")
    ranges, refused = decode_ip_files(spark.read.parquet(table_path(folder, "ip_files")))
    ranges.write.parquet(f"{base}/ranges")
    refused.write.parquet(f"{base}/refused")
    return spark.read.parquet(f"{base}/ranges")


def topic_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every text line as one message, then replay the topic."""
    base = work_dir(spark, "topic")
    lines = spark.read.parquet(table_path(folder, "text_lines"))
    t = file_topic(f"{base}/topic")
    topic.publish(lines, t, value_col="line")
    return topic.replay(spark, t, f"{base}/replay", f"{base}/checkpoint")


# ------------------------------------------------------------ reference SQL

JDBC_IMPORT_SQL = """SELECT account_id, login, shop_name, status, created_at,
  modified_at FROM shop_accounts"""

JDBC_IMPORT_WHERE_SQL = JDBC_IMPORT_SQL + f"\nWHERE status = '{ACTIVE_STATUS}'"

JDBC_INCREMENTAL_SQL = JDBC_IMPORT_SQL + f"""
WHERE modified_at >= TIMESTAMPTZ '{INCREMENT_LAST.strftime("%Y-%m-%d %H:%M:%S")}+00'
  AND modified_at < TIMESTAMPTZ '{INCREMENT_UPPER.strftime("%Y-%m-%d %H:%M:%S")}+00'"""

TOPIC_ROUNDTRIP_SQL = "SELECT line AS value FROM text_lines"
