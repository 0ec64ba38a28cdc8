"""Decoding IP database files into ranges, refusing damaged files whole.

The files' layout is that of ``sources.ip_database``. Here a file is a row with
its bytes, and it is cut into runs of records before it is decoded, so a file
far larger than the others is spread over several tasks. What a run needs beside
its own records is the bound before them and the texts, 16 MB at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ip import location_columns
from tallyline.session import materialize
from tallyline.sources.ip_database import RECORD_BYTES, RECORDS_START, TEXT_BASE_FROM_L

RUN_RECORDS = 1 << 17

CUT_SHORT, PARTIAL_RECORD = "cut_short", "partial_record"
OUT_OF_ORDER, TEXT_OUTSIDE, BAD_TEXT = "out_of_order", "text_outside", "bad_text"

_DECODED = "file_id bigint, start_ip bigint, end_ip bigint, location string, reason string"


def _big_endian(data: Column) -> Column:
    """Four bytes as a number."""
    return F.conv(F.hex(data), 16, 10).cast("bigint")


def _runs(files: DataFrame) -> DataFrame:
    """Runs of records of each file, or its reason to be refused."""
    text_at = _big_endian(F.substring("content", 1, 4)) - TEXT_BASE_FROM_L
    known = files.select("file_id", "content", F.octet_length("content").cast("bigint").alias("size"),
                         text_at.alias("text_at"))
    records = F.col("text_at") - RECORDS_START
    known = known.withColumn("reason", F.when(
        F.col("text_at").isNull() | (F.col("size") < 4) | (F.col("text_at") > F.col("size")), CUT_SHORT)
        .when((records < RECORD_BYTES) | (records % RECORD_BYTES != 0), PARTIAL_RECORD))
    first = F.when(F.col("reason").isNull(), F.sequence(
        F.lit(0).cast("bigint"), (records / RECORD_BYTES).cast("bigint") - 1, F.lit(RUN_RECORDS).cast("bigint"))) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    runs = known.withColumn("first", F.explode(first.cast("array<bigint>")))
    begin = (RECORDS_START + F.col("first") * RECORD_BYTES).cast("int")
    length = F.least(F.lit(RUN_RECORDS * RECORD_BYTES), F.col("text_at") - begin).cast("int")
    usable = F.col("reason").isNull()
    return runs.select(
        "file_id", "reason",
        F.when(F.col("first") > 0, _big_endian(F.substring("content", begin - RECORD_BYTES + 1, F.lit(4))))
        .alias("before"),
        F.when(usable, F.substring("content", begin + 1, length)).alias("records"),
        F.when(usable, F.substring("content", (F.col("text_at") + 1).cast("int"), F.lit(1 << 25))).alias("texts"))


def decode_run(before: int | None, records: bytes, texts: bytes) -> tuple[np.ndarray, pa.Array] | str:
    """Upper bounds and locations of a run of records, or why it is damaged."""
    parts = np.frombuffer(records, np.uint8).reshape(-1, RECORD_BYTES).astype(np.int64)
    end_ip = parts[:, :4] @ (1 << np.array([24, 16, 8, 0]))
    at, size = parts[:, 4:7] @ (1 << np.array([0, 8, 16])), parts[:, 7]
    if (np.diff(end_ip, prepend=-1 if before is None else before) <= 0).any():
        return OUT_OF_ORDER
    if (at + size > len(texts)).any():
        return TEXT_OUTSIDE
    # Records share texts: each is decoded once.
    different, which = np.unique(at << 8 | size, return_inverse=True)
    try:
        found = [texts[k >> 8:(k >> 8) + (k & 255)].decode() for k in different.tolist()]
    except UnicodeDecodeError:
        return BAD_TEXT
    return end_ip, pa.array(found, pa.string()).take(pa.array(which))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_id", "start_ip", "end_ip", "location", "reason"]
    for batch in batches:
        for file_id, reason, before, records, texts in zip(*batch.columns):
            found = reason.as_py() or decode_run(before.as_py(), records.as_py(), texts.as_py())
            if isinstance(found, str):
                nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id.as_py()], pa.int64()), *nothing, pa.array([found])], names)
                continue
            end_ip, locations = found
            start_ip = np.r_[-1 if before.as_py() is None else before.as_py(), end_ip[:-1]] + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(end_ip), file_id.as_py())), pa.array(start_ip), pa.array(end_ip),
                 locations, pa.nulls(len(end_ip), pa.string())], names)


def decode_ip_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ranges of ``file_id, content`` rows, and the refused files.

    Ranges are ``file_id, start_ip, end_ip`` and the four location parts, without
    gaps from 0 on. A file is refused (``file_id, reason``) unless it holds at
    least one record and no partial one, its bounds rise, and all its texts lie
    inside it and are valid UTF-8. A null content is an empty file.
    """
    runs = _runs(files.select(F.col("file_id").cast("bigint").alias("file_id"),
                              F.coalesce("content", F.lit(b"")).alias("content")))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    decoded = materialize(runs.repartition(tasks).mapInArrow(_decode, _DECODED), "ip-files")
    refused = decoded.where("reason is not null").groupBy("file_id").agg(F.min("reason").alias("reason"))
    ranges = decoded.where("reason is null").join(refused.select("file_id"), "file_id", "left_anti")
    return ranges.select("file_id", "start_ip", "end_ip", *location_columns("location")), refused
