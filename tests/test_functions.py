"""Column functions on small hand-made inputs, odd values included.

All URLs, addresses and statement values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.functions import (ip_to_long, location_columns, parse_amount,
                                 space_tokens, split_fields, statement_date,
                                 url_host)


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_split_fields_drops_only_trailing_empties(spark):
    df = one_col(spark, ["u|i|", "u|i|c||", "u|i|a|b", "|i|c", "u||c", "", "|||", None])
    got = [r[0] for r in df.select(split_fields("s", "|")).collect()]
    assert got[0] == ["u", "i"]
    assert got[1] == ["u", "i", "c"]
    assert got[2] == ["u", "i", "a", "b"]
    assert got[3] == ["", "i", "c"]
    assert got[4] == ["u", "", "c"]
    assert len(got[5]) <= 1 and len(got[6]) <= 1
    assert got[7] is None


def test_url_host(spark):
    urls = ["http://shop.example.com", "http://u@A_b.example.com:81/",
            "https://h.example.com?id=1", "nourl", "http:///path",
            "ftp://x.example.org/a", "HTTP://Upper.Example.COM/p",
            "http://[::1]:8080/x", "www.example.com/no-scheme", None]
    got = [r[0] for r in one_col(spark, urls).select(url_host("s")).collect()]
    assert got == ["shop.example.com", "A_b.example.com", "h.example.com", None,
                   None, "x.example.org", "Upper.Example.COM", "[::1]", None, None]


def test_ip_to_long(spark):
    ips = ["0.0.0.0", "10.0.0.255", "255.255.255.255", "010.1.1.1", "300.1.1.1",
           "1.2.3", "1.2.3.4.5", " 10.2.3.4", "::1", "", "+1.2.3.4", "1.2.3.4\n",
           "１.2.3.4", None]
    got = [r[0] for r in one_col(spark, ips).select(ip_to_long("s")).collect()]
    assert got == [0, 167772415, 4294967295, 167837953, None, None, None, None,
                   None, None, None, None, None, None]


def test_location_parts_keep_empty_and_pad(spark):
    df = one_col(spark, ["甲国\t北省\t河市\t", "Farland\tFarland", "a\t b\tc\td\te"],
                 "location")
    rows = df.select(*location_columns("location")).collect()
    assert tuple(rows[0]) == ("甲国", "北省", "河市", "")
    assert tuple(rows[1]) == ("Farland", "Farland", "", "")
    assert tuple(rows[2]) == ("a", " b", "c", "d")


def test_statement_date(spark):
    raw = ["2024-01-31 10:00:00", "2024-1-5 3:4:5", "2024-02-30 00:00:00",
           "2024-01-01 24:00:00", "2024-01-01 00:00:60", "2024-01-01T00:00:00",
           "2024-01-01 00:00:00.0", "", " 2024-01-01 00:00:00", "2024-02-29 23:59:59"]
    got = [r[0] for r in one_col(spark, raw).select(statement_date("s")).collect()]
    assert got == [dt.date(2024, 1, 31), dt.date(2024, 1, 5), None, None, None,
                   None, None, None, None, dt.date(2024, 2, 29)]


def test_parse_amount(spark):
    raw = ["250", "0.10", " 5.74 ", "1,200.00", "", "-3", "+7.5", "1.2345",
           "5.", "abc", "1." + "1" * 19]
    got = [r[0] for r in one_col(spark, raw).select(parse_amount("s")).collect()]
    assert got[:4] == [Decimal("250"), Decimal("0.10"), Decimal("5.74"), None]
    assert got[4] is None
    assert got[5] == Decimal("-3") and got[6] == Decimal("7.5")
    assert got[7] == Decimal("1.2345")
    assert got[8:] == [None, None, None]


def test_space_tokens(spark):
    lines = ["to be  to", "To be.", "", " ", " lead", "tab\there", "end  "]
    got = [r[0] for r in one_col(spark, lines).select(space_tokens("s")).collect()]
    assert got == [["to", "be", "", "to"], ["To", "be."], [""], [], ["", "lead"],
                   ["tab\there"], ["end"]]
    exploded = one_col(spark, lines).select(F.explode(space_tokens("s")))
    assert exploded.count() == 4 + 2 + 1 + 0 + 2 + 1 + 1


def python_ip_to_long(s):
    if s is None:
        return None
    parts = s.split(".")
    if len(parts) != 4:
        return None
    if not all(1 <= len(p) <= 3 and all(c in "0123456789" for c in p) for p in parts):
        return None
    octets = [int(p) for p in parts]
    if any(o > 255 for o in octets):
        return None
    return octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]


def test_ip_to_long_against_python(spark):
    import random
    rng = random.Random(4)
    pieces = ["0", "7", "10", "255", "256", "999", "010", "0010", "", " 1", "+1", "-1",
              "a", "１", "1 "]
    values = []
    for _ in range(400):
        n = rng.choice([3, 4, 4, 4, 5])
        values.append(".".join(rng.choice(pieces) for _ in range(n)))
    values += ["%d.%d.%d.%d" % tuple(rng.randrange(256) for _ in range(4)) for _ in range(100)]
    got = [r[0] for r in one_col(spark, values).select(ip_to_long("s")).collect()]
    assert got == [python_ip_to_long(v) for v in values]


def python_statement_date(s):
    import re
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})",
                     s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(x) for x in m.groups())
    if h > 23 or mi > 59 or se > 59:
        return None
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def test_statement_date_against_python(spark):
    import random
    rng = random.Random(8)
    values = []
    for _ in range(400):
        y = rng.choice(["2024", "2025", "0999", "24", "20240"])
        mo = rng.choice(["1", "01", "2", "02", "12", "13", "0", "001"])
        d = rng.choice(["1", "09", "28", "29", "30", "31", "32", "0"])
        h = rng.choice(["0", "00", "9", "23", "24"])
        mi = rng.choice(["0", "59", "60", "5"])
        se = rng.choice(["0", "59", "60", "7"])
        sep = rng.choice([" ", " ", " ", "T", "  "])
        tail = rng.choice(["", "", "", ".0", " "])
        values.append(f"{y}-{mo}-{d}{sep}{h}:{mi}:{se}{tail}")
    got = [r[0] for r in one_col(spark, values).select(statement_date("s")).collect()]
    assert got == [python_statement_date(v) for v in values]


def test_url_host_against_python(spark):
    import random
    import re

    from tallyline.functions.url import HOST_PATTERN
    rng = random.Random(6)
    schemes = ["http://", "https://", "ftp://", "HTTP://", "x+y.z://", "1http://", "", "http:/"]
    users = ["", "", "u@", "u:p@", "@"]
    hosts = ["a.example.com", "A_b.Example.COM", "[::1]", "", "h.example.com", "例子.example"]
    tails = ["", "/", "/p?q=1", "?id=1", "#x", ":8080/", ":", "/a b"]
    values = [rng.choice(schemes) + rng.choice(users) + rng.choice(hosts) + rng.choice(tails)
              for _ in range(400)]

    def expected(url):
        m = re.match(HOST_PATTERN, url)
        return (m.group(1) or None) if m else None

    got = [r[0] for r in one_col(spark, values).select(url_host("s")).collect()]
    assert got == [expected(v) for v in values]
