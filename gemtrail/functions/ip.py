"""Address text to fixed-width lowercase hexadecimal, for range lookups.

IPv4 is parsed with built-in expressions.  IPv6 (groups, '::', dotted
tails) is parsed by the standard library in an Arrow-batched pandas UDF;
it only ever runs over distinct addresses.
"""

from __future__ import annotations

import ipaddress
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDF below only needs the standard library and pandas, so it is shipped to
# the Python workers by value and the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

IPV4_HEX_WIDTH = 8
IPV6_HEX_WIDTH = 32


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for 'a.b.c.d' with each part 0..255; else NULL."""
    parts = [F.regexp_extract(ip, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(valid, number)


def long_to_hex(n: Column, width: int) -> Column:
    """A non-negative integer as ``width`` lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(n)), width, "0")


def ipv4_hex(ip: Column) -> Column:
    """IPv4 text as 8 lowercase hexadecimal digits, or NULL when it is not IPv4 text."""
    return long_to_hex(ipv4_number(ip), IPV4_HEX_WIDTH)


def _ipv6_to_hex(text: str | None) -> str | None:
    if text is None or "%" in text or text != text.strip() or ":" not in text:
        return None
    try:
        return f"{int(ipaddress.IPv6Address(text)):032x}"
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def ipv6_hex(ip: pd.Series) -> pd.Series:
    """IPv6 text as 32 lowercase hexadecimal digits, or NULL when it is not IPv6 text."""
    return ip.map(_ipv6_to_hex)
