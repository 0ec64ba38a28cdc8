"""Column expressions shared by batch and streaming jobs."""

from tallyline.functions.fields import field, space_tokens, split_fields
from tallyline.functions.ip import (LOOPBACK_IP, ip_to_long, location_columns,
                                    location_part)
from tallyline.functions.statement import (calendar_keys, parse_amount,
                                           statement_date)
from tallyline.functions.url import HOST_PATTERN, url_host

__all__ = [
    "HOST_PATTERN", "LOOPBACK_IP", "calendar_keys", "field", "ip_to_long",
    "location_columns", "location_part", "parse_amount", "space_tokens",
    "split_fields", "statement_date", "url_host",
]
