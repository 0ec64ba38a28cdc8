"""Key ranges of similar size for parallel imports.

Equal widths between the smallest and largest key leave most rows to one reader
when keys are uneven. These ranges are cut at quantiles instead. A key that many
rows share can't be split, so it gets a range of its own where it is too large
to share one; rows without a key have theirs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Quantiles that ranges are put together from, and their allowed error.
QUANTILES, ACCURACY = 64, 10_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class KeyRange:
    """Rows with ``lower <= key < upper`` (None: no limit), or without a key."""

    lower: int | dt.datetime | None
    upper: int | dt.datetime | None
    missing: bool
    rows: int

    def holds(self, key: str) -> Column:
        """The rows of this range, as a filter that sources can evaluate."""
        if self.missing:
            return F.col(key).isNull()
        found = F.col(key).isNotNull()
        if self.lower is not None:
            found = found & (F.col(key) >= F.lit(self.lower))
        if self.upper is not None:
            found = found & (F.col(key) < F.lit(self.upper))
        return found

    def predicate(self, key: str) -> str:
        """The same as a condition in a database's SQL."""
        if self.missing:
            return f"{key} IS NULL"
        limits = [f"{key} {sign} {_literal(value)}" for sign, value in (
            (">=", self.lower), ("<", self.upper)) if value is not None]
        return " AND ".join(limits) or f"{key} IS NOT NULL"


def _literal(value: int | dt.datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S.%f}'" if isinstance(value, dt.datetime) else str(value)


def key_ranges(df: DataFrame, key: str, most: int = 16) -> list[KeyRange]:
    """At most ``most`` (4 at least) disjoint ranges that cover every row of
    ``df`` by its whole-number or timestamp ``key``.

    The first is that of missing keys, also if it is empty; the others are in
    the order of keys and not empty. None of these holds more than about two
    shares of ``most`` rows, but for those of a single key. Two passes read
    the key column alone: one for quantiles, one for the exact number of rows
    below each. Only these numbers reach the driver.
    """
    is_time = isinstance(df.schema[key].dataType, TimestampType)
    number = F.unix_micros(key) if is_time else F.col(key).cast("bigint")
    keys = df.select(number.alias("k"))
    cuts = keys.agg(F.percentile_approx(
        "k", [q / QUANTILES for q in range(QUANTILES)], ACCURACY)).first()[0] or []
    # A key met twice has a large share of the rows: cut on both sides of it.
    cuts = sorted({c for c in cuts[1:]} | {a + 1 for a, b in zip(cuts, cuts[1:]) if a == b})
    below = keys.agg(F.count_if(F.col("k").isNull()), F.count("k"),
                     *(F.count_if(F.col("k") < c) for c in cuts)).first()
    missing, total, *below = below
    ranges = [KeyRange(None, None, True, missing)]
    if not total:
        return ranges
    allowed = 2 * total // most
    bounds, start = [], 0  # where ranges end, and how many rows lie before the open one
    for cut, here, after in zip(cuts, below, [*below[1:], total]):
        if here > start and after - start > allowed:
            bounds.append((cut, here))
            start = here
    if bounds and bounds[-1][1] == total:
        bounds.pop()

    def value(number: int) -> int | dt.datetime:
        return _EPOCH + dt.timedelta(microseconds=number) if is_time else number

    edges = [(None, 0), *((value(c), n) for c, n in bounds), (None, total)]
    return ranges + [KeyRange(a, b, False, n - m) for (a, m), (b, n) in zip(edges, edges[1:])]
