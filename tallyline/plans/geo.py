"""Queries over the IP database table ``ip_bounds``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import geo
from tallyline.session import work_dir
from tallyline.sources import tables


def _bounds(spark: SparkSession, folder: str) -> DataFrame:
    return tables.ip_bounds(spark, folder)


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each bound with the start of its range in the same release."""
    return geo.ip_ranges(_bounds(spark, folder))


def ip_location_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each bound's location split into its four parts and an address."""
    return geo.location_parts(_bounds(spark, folder))


def ip_database_import(spark: SparkSession, folder: str) -> DataFrame:
    """Write each release's range table (start, end, four location parts)
    and read it back."""
    path = work_dir(spark, "ip-ranges")
    geo.range_table(_bounds(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def ip_range_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive ranges with the same location, merged."""
    return geo.coalesce_ranges(_bounds(spark, folder))


def geolocation_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Address intervals whose province differs between releases 1 and 2."""
    return geo.release_province_diff(_bounds(spark, folder), 1, 2)


# ------------------------------------------------------------ reference SQL

_RANGES_CTE = """ranges AS (
  SELECT release_id, end_ip, location,
    coalesce(max(end_ip) OVER (PARTITION BY release_id ORDER BY end_ip
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, 0) AS start_ip
  FROM ip_bounds
)"""

IP_RANGES_SQL = f"""WITH {_RANGES_CTE}
SELECT release_id, CAST(start_ip AS BIGINT) AS start_ip, end_ip, location FROM ranges"""

_PARTS = """coalesce(string_split(location, chr(9))[1], '') AS country,
  coalesce(string_split(location, chr(9))[2], '') AS province,
  coalesce(string_split(location, chr(9))[3], '') AS city,
  coalesce(string_split(location, chr(9))[4], '') AS county"""

IP_LOCATION_PARTS_SQL = f"""SELECT release_id, end_ip, country, province, city, county,
  country || ' ' || province || ' ' || city || ' ' || county AS address
FROM (SELECT release_id, end_ip, {_PARTS} FROM ip_bounds)"""

IP_DATABASE_IMPORT_SQL = f"""WITH {_RANGES_CTE}
SELECT release_id, CAST(start_ip AS BIGINT) AS start_ip, end_ip, {_PARTS} FROM ranges"""

IP_RANGE_COALESCE_SQL = """WITH b AS (SELECT DISTINCT release_id, end_ip, location FROM ip_bounds),
r AS (
  SELECT *, coalesce(lag(end_ip) OVER w + 1, 0) AS start_ip,
    CASE WHEN lag(location) OVER w IS NOT DISTINCT FROM location THEN 0 ELSE 1 END AS new_run
  FROM b WINDOW w AS (PARTITION BY release_id ORDER BY end_ip)
),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY release_id ORDER BY end_ip
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r)
SELECT release_id, CAST(min(start_ip) AS BIGINT) AS start_ip, max(end_ip) AS end_ip,
  any_value(location) AS location, count(*) AS ranges
FROM g GROUP BY release_id, run"""

GEOLOCATION_RELEASE_DIFF_SQL = """WITH b AS (
  SELECT DISTINCT release_id, end_ip,
    coalesce(string_split(location, chr(9))[2], '') AS province
  FROM ip_bounds WHERE release_id IN (1, 2)
),
cuts AS (SELECT DISTINCT end_ip FROM b),
pieces AS (
  SELECT end_ip, coalesce(lag(end_ip) OVER (ORDER BY end_ip) + 1, 0) AS start_ip FROM cuts
),
p1 AS (SELECT p.*, b.province AS province_1 FROM pieces p
       ASOF LEFT JOIN (SELECT * FROM b WHERE release_id = 1) b ON p.end_ip <= b.end_ip),
p2 AS (SELECT p.*, b.province AS province_2 FROM p1 p
       ASOF LEFT JOIN (SELECT * FROM b WHERE release_id = 2) b ON p.end_ip <= b.end_ip),
flagged AS (
  SELECT *, CASE WHEN lag(province_1) OVER (ORDER BY end_ip) IS NOT DISTINCT FROM province_1
             AND lag(province_2) OVER (ORDER BY end_ip) IS NOT DISTINCT FROM province_2
            THEN 0 ELSE 1 END AS new_run FROM p2
),
runs AS (SELECT *, sum(new_run) OVER (ORDER BY end_ip ROWS BETWEEN UNBOUNDED PRECEDING
         AND CURRENT ROW) AS run FROM flagged)
SELECT CAST(min(start_ip) AS BIGINT) AS start_ip, max(end_ip) AS end_ip,
  any_value(province_1) AS province_1, any_value(province_2) AS province_2
FROM runs GROUP BY run
HAVING any_value(province_1) IS DISTINCT FROM any_value(province_2)"""
