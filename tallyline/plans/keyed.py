"""Keyed-table queries over ``cell_writes`` and ``hash_writes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import keyed
from tallyline.sources import tables

# Row keys fetched by the multi-get and the field inspected per hash.
GET_ROW_KEYS = ("u-crawler-0001", "u-missing")
LOOKUP_FIELD = "host"


def cell_put(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells: the latest write of every (row, family, qualifier)."""
    return keyed.cell_put(tables.cell_writes(spark, folder))


def cell_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells in key order with their position."""
    return keyed.cell_scan(cell_put(spark, folder))


def cell_get(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells of the requested rows; the key filter runs before the
    reduction, so only those rows' writes are read and grouped."""
    writes = tables.cell_writes(spark, folder)
    wanted = writes.where(writes["row_key"].isin(list(GET_ROW_KEYS)))
    return keyed.cell_get(keyed.cell_put(wanted), GET_ROW_KEYS)


def hash_get_all(spark: SparkSession, folder: str) -> DataFrame:
    """One field map per hash key, latest write per field."""
    return keyed.hash_get_all(tables.hash_writes(spark, folder))


def hash_field_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per hash: its size, whether it has the field, and the value."""
    return keyed.hash_field_lookup(hash_get_all(spark, folder), LOOKUP_FIELD)


# ------------------------------------------------------------ reference SQL

CELL_PUT_SQL = """SELECT row_key, family, qualifier, arg_max(value, seq) AS value,
  max(seq) AS seq
FROM cell_writes GROUP BY row_key, family, qualifier"""

CELL_SCAN_SQL = f"""SELECT row_key, family, qualifier, value,
  row_number() OVER (ORDER BY row_key, family, qualifier) AS position
FROM ({CELL_PUT_SQL})"""

CELL_GET_SQL = f"""SELECT row_key, family, qualifier, value FROM ({CELL_PUT_SQL})
WHERE row_key IN ({", ".join("'" + k + "'" for k in GET_ROW_KEYS)})"""

HASH_FIELD_LOOKUP_SQL = f"""WITH latest AS (
  SELECT hkey, field, arg_max(value, seq) AS value FROM hash_writes
  GROUP BY hkey, field
)
SELECT hkey, CAST(count(*) AS INT) AS n_fields,
  bool_or(field = '{LOOKUP_FIELD}') AS has_field,
  max(value) FILTER (WHERE field = '{LOOKUP_FIELD}') AS value
FROM latest GROUP BY hkey"""
