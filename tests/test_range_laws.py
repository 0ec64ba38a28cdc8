"""Laws of the IP range queries on the sf0.01 tables."""

from __future__ import annotations

from tallyline.plans import geo


def test_ranges_cover_each_release_without_gaps(spark, small):
    rows = sorted((r["release_id"], r["start_ip"], r["end_ip"])
                  for r in geo.ip_ranges(spark, small).collect())
    by_release = {}
    for rel, start, end in rows:
        by_release.setdefault(rel, []).append((start, end))
    for ranges in by_release.values():
        assert ranges[0][0] == 0
        for (s1, e1), (s2, e2) in zip(ranges, ranges[1:]):
            assert s2 == e1 + 1 and s1 <= e1


def test_coalesced_runs_alternate_locations(spark, small):
    rows = sorted((r["release_id"], r["start_ip"], r["end_ip"], r["location"])
                  for r in geo.ip_range_coalesce(spark, small).collect())
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert b[1] == a[2] + 1
            assert a[3] != b[3]


def test_release_diff_intervals_do_not_overlap(spark, small):
    rows = sorted((r["start_ip"], r["end_ip"], r["province_1"], r["province_2"])
                  for r in geo.geolocation_release_diff(spark, small).collect())
    assert rows
    for a, b in zip(rows, rows[1:]):
        assert a[1] < b[0]
    assert all(r[2] != r[3] and r[0] <= r[1] for r in rows)
