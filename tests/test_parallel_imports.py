"""Imports by key ranges and decoding of IP database files, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyline.plans import ingest
from tallyline.sources import ip_files
from tallyline.sources.key_ranges import key_ranges

DAY = dt.datetime(2025, 1, 1)


def keys_of(kind):
    rng = random.Random(7)
    if kind == "even":
        return list(range(1000))
    if kind == "steep":
        return [int(1.02 ** k) for k in range(1500)]
    if kind == "few":
        return [5, 5, 9]
    if kind == "heavy":
        return [3] * 400 + [4] * 300 + [rng.randint(0, 10 ** 9) for _ in range(500)] + [None] * 50
    if kind == "one":
        return [8] * 100
    return [None] * 20 if kind == "missing" else []


@pytest.mark.parametrize("kind", ["even", "steep", "few", "heavy", "one", "missing", "none"])
@pytest.mark.parametrize("as_time", [False, True])
def test_ranges_cover_every_row_once(spark, kind, as_time):
    keys = keys_of(kind)
    if as_time:
        keys = [k if k is None else DAY + dt.timedelta(microseconds=k) for k in keys]
    df = spark.createDataFrame([(k,) for k in keys], f"k {'timestamp' if as_time else 'bigint'}")
    ranges = key_ranges(df, "k", 16)
    assert len(ranges) <= 16 and ranges[0].missing
    known = [k for k in keys if k is not None]
    rows = [df.where(r.holds("k")).collect() for r in ranges]
    assert sorted(r.k for some in rows[1:] for r in some) == sorted(known)
    assert [len(some) for some in rows] == [r.rows for r in ranges]
    assert all(rows[1:]) and len(rows[0]) == len(keys) - len(known)
    for some in rows[1:]:
        assert len(some) <= len(known) / 8 or len(set(some)) == 1
    for a, b in zip(ranges[1:], ranges[2:]):
        assert a.upper == b.lower is not None

    # A database evaluates the conditions as SQL.
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE TABLE t (k {'TIMESTAMP' if as_time else 'BIGINT'})")
    if keys:
        con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    assert [con.sql(f"SELECT count(*) FROM t WHERE {r.predicate('k')}").fetchall()[0][0]
            for r in ranges] == [r.rows for r in ranges]


def test_import_by_ranges_brings_every_account(spark, small):
    ranges = ingest.import_key_ranges(spark, small)
    source = spark.read.parquet(f"{small}/shop_accounts.parquet")
    copy = spark.table("warehouse.shop_accounts_by_range")
    assert ranges.agg(F.sum("rows")).first()[0] == source.count() == copy.count()
    assert copy.exceptAll(source.select(*copy.columns)).isEmpty()


def database(records, texts, cut=0):
    """A file's bytes from (end_ip, offset, length) records and its texts."""
    body = b"".join(e.to_bytes(4, "big") + o.to_bytes(3, "little") + bytes([n]) for e, o, n in records)
    data = (1028 + len(body) + 1024).to_bytes(4, "big") + bytes(1024) + body + texts
    return data[:len(data) - cut]


TEXTS = "国\tpr".encode() + b"\tX" + b"a\tb"


@pytest.mark.parametrize("run_records", [1 << 17, 2])
def test_damaged_ip_files_are_refused_whole(spark, monkeypatch, run_records):
    monkeypatch.setattr(ip_files, "RUN_RECORDS", run_records)
    good = [(9, 0, 6), (300, 8, 3), (2 ** 32 - 1, 0, 6)]
    files = {
        1: database(good, TEXTS), 2: database(good, TEXTS), 3: database([], TEXTS), 4: b"", 5: None,
        6: database([*good[:2], (300, 0, 6)], TEXTS), 7: database([*good[:2], (999, 9, 3)], TEXTS),
        8: database([*good[:2], (999, 1, 3)], TEXTS), 9: database(good, TEXTS, cut=len(TEXTS) + 1),
        10: (1028 + 1024 + 12).to_bytes(4, "big") + bytes(2000), 11: b"\0\0"}
    df = spark.createDataFrame(list(files.items()), "file_id bigint, content binary")
    ranges, refused = ip_files.decode_ip_files(df)
    expected = [(0, 9, "国", "pr", "", ""), (10, 300, "a", "b", "", ""), (301, 2 ** 32 - 1, "国", "pr", "", "")]
    assert sorted(map(tuple, ranges.collect())) == [(k, *row) for k in (1, 2) for row in expected]
    assert dict(map(tuple, refused.collect())) == {
        3: "partial_record", 4: "cut_short", 5: "cut_short", 6: "out_of_order", 7: "text_outside",
        8: "bad_text", 9: "cut_short", 10: "partial_record", 11: "cut_short"}
