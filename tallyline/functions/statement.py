"""Typed values from payment statement fields.

Statement times are wall-clock ``yyyy-MM-dd HH:mm:ss`` with optional padding
of month to second. They are validated by shape, then as a real calendar
date and time of day; the calendar keys are computed from a DATE so the
result never depends on a time zone. Amounts are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statement time: 4-digit year, then month, day, hour, minute and second of
# one or two digits, one space between date and time, nothing around it.
TIME_SHAPE = (r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} "
              r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z")

# Amount after trimming spaces: optional sign, digits, optional point with
# one to eighteen decimals.
AMOUNT_SHAPE = r"\A[+-]?[0-9]+(\.[0-9]{1,18})?\z"

PRICE_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statement_date(raw_time: Column | str) -> Column:
    """The calendar date of a valid statement time, else NULL."""
    raw = _col(raw_time)
    clock = F.split(F.substring_index(raw, " ", -1), ":", -1)
    hour, minute, second = (F.get(clock, i).try_cast("int") for i in range(3))
    date = F.try_to_date(F.substring_index(raw, " ", 1), "yyyy-M-d")
    valid = (raw.rlike(TIME_SHAPE) & (hour <= 23) & (minute <= 59)
             & (second <= 59))
    return F.when(valid, date)


def calendar_keys(date: Column | str) -> list[Column]:
    """order_year, order_month (yyyyMM) and order_date (yyyyMMdd) ints."""
    date = _col(date)
    year, month, day = F.year(date), F.month(date), F.dayofmonth(date)
    return [year.alias("order_year"),
            (year * 100 + month).alias("order_month"),
            (year * 10000 + month * 100 + day).alias("order_date")]


def parse_amount(raw: Column | str) -> Column:
    """Exact decimal(38,18) of an amount field, NULL when invalid.

    Surrounding spaces are ignored; thousands separators, empty strings and
    more than eighteen decimals are invalid.
    """
    trimmed = F.trim(_col(raw))
    return F.when(trimmed.rlike(AMOUNT_SHAPE), trimmed.try_cast(PRICE_TYPE))
