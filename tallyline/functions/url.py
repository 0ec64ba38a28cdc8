"""URL host extraction.

The host is taken with one regular expression rather than a URL parser:
any ``scheme://`` is accepted, user info and port are dropped, case,
Unicode and underscores are kept, and an IPv6 literal keeps its brackets.
A URL that does not match, or whose host is empty, has no host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, optional user info, then the host (bracketed IPv6 literal or the
# run of characters up to '/', '?', '#' or ':'). Group 1 is the host.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def url_host(url: Column | str) -> Column:
    """Host of ``url``; NULL when the URL does not match or the host is empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.regexp_extract(url, HOST_PATTERN, 1), F.lit(""))


PATH_PATTERN = r"(?s)^.*?://[^/?#]*([^?#]*)"


def url_path(url: Column | str) -> Column:
    """What follows the authority, up to a query or fragment; ``/`` if nothing does."""
    return F.coalesce(F.nullif(F.regexp_extract(url, PATH_PATTERN, 1), F.lit("")), F.lit("/"))
