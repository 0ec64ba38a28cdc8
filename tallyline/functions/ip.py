"""IPv4 numbers and IP database location strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated parts of one to three ASCII digits, nothing else.
IPV4_SHAPE = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# 127.0.0.1, whose location stands in for addresses that cannot be looked up.
LOOPBACK_IP = 2130706433

LOCATION_PARTS = ("country", "province", "city", "county")


def ip_to_long(ip: Column | str) -> Column:
    """Unsigned 32-bit value of a dotted IPv4 string, NULL when invalid.

    Valid means exactly four parts of 1 to 3 ASCII digits, each at most 255;
    leading zeros are allowed. Spaces, signs, IPv6 and names are invalid.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    number = (octets[0] * 16777216 + octets[1] * 65536
              + octets[2] * 256 + octets[3])
    return F.when(ip.rlike(IPV4_SHAPE) & in_range, number)


def location_part(location: Column | str, index: int) -> Column:
    """Part ``index`` (0-based) of a tab-separated location, '' if missing.

    Empty parts are kept, trailing ones included, and nothing is trimmed.
    """
    location = F.col(location) if isinstance(location, str) else location
    return F.coalesce(F.get(F.split(location, "\t", -1), index), F.lit(""))


def location_columns(location: Column | str) -> list[Column]:
    """country, province, city and county columns of a location string."""
    return [location_part(location, i).alias(name)
            for i, name in enumerate(LOCATION_PARTS)]
