"""Importing IP database files into a bounds table.

File layout (byte offsets from the start of the file):

* ``[0, 4)``: ``L``, a big-endian 32-bit integer;
* ``[4, 1028)``: 256 little-endian 32-bit first-record numbers, one per first
  octet (a lookup accelerator, not needed for a full import);
* ``[1028, L - 1024)``: 8-byte records, each a big-endian unsigned 32-bit
  inclusive upper bound, a little-endian 24-bit text offset and an 8-bit
  text length;
* text at ``L - 1024 + offset``: the UTF-8, tab-separated location.

Files are listed and read with the ``binaryFile`` source; each file is
decoded by one task (``mapInPandas``, vectorised with NumPy for the
records), so many releases decode in parallel. Strict mode skips files
smaller than 512 KiB, which cannot be a complete database.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.geo import with_range_start

RECORDS_START = 1028
TEXT_BASE_FROM_L = 1024
RECORD_BYTES = 8
STRICT_MIN_BYTES = 512 * 1024

BOUNDS_SCHEMA = "file string, record_no bigint, end_ip bigint, location string"


def decode_records(content: bytes) -> tuple[np.ndarray, list[str]]:
    """Upper bounds and locations of one database file."""
    total = int.from_bytes(content[0:4], "big")
    text_base = total - TEXT_BASE_FROM_L
    n = (text_base - RECORDS_START) // RECORD_BYTES
    rec = np.frombuffer(content, dtype=np.uint8, count=n * RECORD_BYTES,
                        offset=RECORDS_START).reshape(n, RECORD_BYTES).astype(np.int64)
    end_ip = (rec[:, 0] << 24) | (rec[:, 1] << 16) | (rec[:, 2] << 8) | rec[:, 3]
    offset = rec[:, 4] | (rec[:, 5] << 8) | (rec[:, 6] << 16)
    length = rec[:, 7]
    locations = [content[text_base + o:text_base + o + ln].decode("utf-8")
                 for o, ln in zip(offset.tolist(), length.tolist())]
    return end_ip, locations


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            end_ip, locations = decode_records(bytes(content))
            yield pd.DataFrame({"file": path,
                                "record_no": np.arange(len(end_ip), dtype=np.int64),
                                "end_ip": end_ip, "location": locations})


def read_ip_database_files(spark: SparkSession, paths: str | list[str],
                           strict: bool = False) -> DataFrame:
    """``file, record_no, end_ip, location`` for every record of every file.

    With ``strict``, a file under 512 KiB fails the read as incomplete.
    """
    files = spark.read.format("binaryFile").load(paths)
    if strict:
        files = files.withColumn("content", F.when(
            F.col("length") >= STRICT_MIN_BYTES, F.col("content")).otherwise(F.raise_error(
                F.concat(F.lit("too small for an IP database: "), F.col("path")))))
    return files.select("path", "content").mapInPandas(_decode_files, BOUNDS_SCHEMA)


def ranges_from_files(spark: SparkSession, paths: str | list[str],
                      strict: bool = False) -> DataFrame:
    """Range table per file: ``file, start_ip, end_ip, location``."""
    bounds = read_ip_database_files(spark, paths, strict).withColumnRenamed(
        "file", "release_id")
    return with_range_start(bounds).select(
        F.col("release_id").alias("file"), "start_ip", "end_ip", "location")
