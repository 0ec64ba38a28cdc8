"""Splitting delimited strings the way line-oriented producers expect.

Statement lines and visit messages are plain delimited text with no quoting.
Trailing empty fields are not significant (a line may end with stray
separators), while leading and inner empty fields are. Spark's ``split``
keeps trailing empties, so the trailing separators are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str) -> Column:
    """Split ``value`` on the one-character ``sep`` after removing all
    trailing ``sep`` characters. NULL stays NULL."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    trimmed = F.rtrim(_col(value), F.lit(sep))
    return F.split(trimmed, re.escape(sep), -1)


def field(fields: Column | str, index: int) -> Column:
    """0-based field access that yields NULL when the field is missing."""
    return F.get(_col(fields), index)


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on single spaces after trailing spaces are
    removed. An empty line gives one empty token; a line of only spaces
    gives none; leading and doubled spaces give empty tokens."""
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(" "))
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
