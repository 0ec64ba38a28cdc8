"""Binary IP database files decode to the bounds they were built from."""

from __future__ import annotations

import os
import struct

import pytest

from tallyline.sources.ip_database import (STRICT_MIN_BYTES, ranges_from_files,
                                           read_ip_database_files)

# Made-up IP database: four bounds with their locations.
BOUNDS = [(167772415, "甲国\t北省\t河市\t"), (2130706431, "Farland\tFarland\t\t"),
          (2147483647, "Loopback\tLoopback\t\t"), (4294967295, "甲国\t南省\t山市\t东区")]


def encode(bounds, pad_to=0) -> bytes:
    """Build a database file in the layout the importer reads."""
    text, records = b"", b""
    for end_ip, location in bounds:
        raw = location.encode("utf-8")
        records += struct.pack(">I", end_ip) + len(text).to_bytes(3, "little") + bytes([len(raw)])
        text += raw
    total = 1028 + len(records) + 1024
    index = b"".join(struct.pack("<i", 0) for _ in range(256))
    body = struct.pack(">i", total) + index + records + text
    return body + b"\0" * max(0, pad_to - len(body))


def test_round_trip(spark, scratch):
    folder = os.path.join(scratch, "ipdb")
    os.makedirs(folder)
    with open(os.path.join(folder, "small.dat"), "wb") as fh:
        fh.write(encode(BOUNDS))
    with open(os.path.join(folder, "full.dat"), "wb") as fh:
        fh.write(encode(BOUNDS[:2] + BOUNDS[3:], pad_to=STRICT_MIN_BYTES))
    rows = read_ip_database_files(spark, folder).collect()
    small = sorted((r["end_ip"], r["location"]) for r in rows if r["file"].endswith("small.dat"))
    assert small == BOUNDS
    full = os.path.join(folder, "full.dat")
    assert read_ip_database_files(spark, full, strict=True).count() == len(BOUNDS) - 1
    with pytest.raises(Exception, match="too small for an IP database"):
        read_ip_database_files(spark, folder, strict=True).collect()
    ranges = {(r["file"].rsplit("/", 1)[1], r["start_ip"], r["end_ip"])
              for r in ranges_from_files(spark, folder).collect()}
    assert ("full.dat", 2130706432, 4294967295) in ranges
    assert ("small.dat", 0, 167772415) in ranges
    assert ("small.dat", 2130706432, 2147483647) in ranges
