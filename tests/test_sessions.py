"""Sessions against a brute-force split, with one visitor dominating."""

from __future__ import annotations

import datetime as dt
import random

from tallyline.operators.sessions import session_summary, sessionize


def brute_force(rows, gap):
    out = []
    by_visitor = {}
    for v, t, h in rows:
        by_visitor.setdefault(v, []).append((t, h))
    for v, items in by_visitor.items():
        items.sort()
        current = [items[0]]
        for t, h in items[1:]:
            if (t - current[-1][0]).total_seconds() > gap:
                out.append((v, current))
                current = []
            current.append((t, h))
        out.append((v, current))
    return sorted((v, s[0][0], s[-1][0], len(s), len({h for _, h in s})) for v, s in out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(9)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up visits: a crawler with most rows, and a few ordinary visitors.
    for _ in range(3000):
        rows.append(("uid:crawler", base + dt.timedelta(seconds=rng.randrange(0, 86400 * 3)),
                     "h%d" % rng.randrange(20)))
    for v in range(40):
        for _ in range(rng.randrange(1, 30)):
            rows.append(("ip:10.0.0.%d" % v,
                         base + dt.timedelta(seconds=rng.randrange(0, 86400 * 3, 600)),
                         "h%d" % rng.randrange(5)))
    df = spark.createDataFrame(rows, "visitor string, received_at timestamp, host string")
    got = session_summary(sessionize(df, gap_seconds=1800, num_partitions=7)).collect()
    norm = sorted((r["visitor"], r["session_start"].replace(tzinfo=dt.timezone.utc)
                   if r["session_start"].tzinfo is None else r["session_start"],
                   r["session_end"].replace(tzinfo=dt.timezone.utc)
                   if r["session_end"].tzinfo is None else r["session_end"],
                   r["visits"], r["hosts"]) for r in got)
    assert norm == brute_force(rows, 1800)
    durations = {r["duration_seconds"] for r in got}
    assert min(durations) >= 0
