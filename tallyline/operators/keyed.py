"""Last-write-wins keyed tables: wide-column cells and field hashes.

Writes carry a sequence number that is unique and grows with time. A cell
or hash field holds the value of its write with the largest sequence
number, whatever order or batches the writes arrive in. ``max_by`` is a
partial aggregate, so a hot row key (a crawler writing to one profile)
is reduced on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ordering import with_position

CELL_KEY = ("row_key", "family", "qualifier")


def cell_put(writes: DataFrame) -> DataFrame:
    """Current cells: ``row_key, family, qualifier, value, seq``."""
    return (writes.groupBy(*CELL_KEY)
            .agg(F.max_by("value", "seq").alias("value"),
                 F.max("seq").alias("seq")))


def merge_cells(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply a batch of ``writes`` to ``current`` cells (same result as one put)."""
    cols = [*CELL_KEY, "value", "seq"]
    return cell_put(current.select(*cols).unionByName(writes.select(*cols)))


def cell_scan(cells: DataFrame) -> DataFrame:
    """Current cells in key order with their 1-based ``position``."""
    ranked = with_position(cells.select(*CELL_KEY, "value"),
                           [F.asc(c) for c in CELL_KEY])
    return ranked


def cell_get(cells: DataFrame, row_keys: Iterable[str]) -> DataFrame:
    """Current cells of the given row keys (an ``IN`` filter, pushed down)."""
    keys = list(row_keys)
    return (cells.where(F.col("row_key").isin(keys))
            .select(*CELL_KEY, "value"))


def latest_fields(writes: DataFrame) -> DataFrame:
    """Latest value per (hkey, field)."""
    return (writes.groupBy("hkey", "field")
            .agg(F.max_by("value", "seq").alias("value")))


def hash_get_all(writes: DataFrame) -> DataFrame:
    """One row per hash: ``hkey, fields map, n_fields``.

    Writes are reduced to one per field first (a partial aggregate, so a
    hash written millions of times is reduced on the map side), and a map
    is built from at most one entry per distinct field; entries are sorted
    by field. A hash's map is itself the output row, so its size is the
    number of distinct fields of that hash.
    """
    latest = latest_fields(writes)
    entries = F.array_sort(F.collect_list(F.struct("field", "value")))
    return (latest.groupBy("hkey")
            .agg(F.map_from_entries(entries).alias("fields"))
            .withColumn("n_fields", F.size("fields").cast("int")))


def hash_field_lookup(hashes: DataFrame, field_name: str) -> DataFrame:
    """Size of each hash, whether it has ``field_name`` and its value."""
    key = F.lit(field_name)
    return hashes.select(
        "hkey", F.size("fields").cast("int").alias("n_fields"),
        F.map_contains_key("fields", key).alias("has_field"),
        F.try_element_at("fields", key).alias("value"))
