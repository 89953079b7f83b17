"""Parsing of the loosely typed text fields of tracked events.

All functions take and return ``Column`` expressions built from Spark
built-ins, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Extended-JSON integer wrappers as written by the event database export.
_NUMBER_INT = r'"\$numberInt"\s*:\s*"([0-9]+)"'
_WRAPPED_INT = r'^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}\z'

# Largest epoch second that still gives a valid timestamp (9999-12-31).
_MAX_EPOCH = 253402300799


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def plain_number(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def price_default(text: Column) -> Column:
    """The staging price reading: drop every ',' and read a plain decimal; else 0.

    '1,234.50' gives 1234.5, '880,00' gives 88000 and '1.234,50' gives 1.2345,
    which is how the star schema has always read prices.
    """
    return F.coalesce(plain_number(F.regexp_replace(text, ",", "")), F.lit(0.0))


def price_decimal_comma(text: Column) -> Column:
    """The sales-line price reading, which understands a decimal comma.

    When the text ends in ',' and one or two digits, dots are thousands
    separators and that comma is the decimal mark; otherwise commas are
    thousands separators.  Anything that is not a number gives 0.
    """
    comma_decimal = text.rlike(r",[0-9]{1,2}\z")
    no_dots = F.regexp_replace(text, r"\.", "")
    as_point = F.regexp_replace(
        F.regexp_replace(no_dots, r",([0-9]{1,2})\z", ".$1"), ",", ""
    )
    cleaned = F.when(comma_decimal, as_point).otherwise(F.regexp_replace(text, ",", ""))
    return F.coalesce(plain_number(cleaned), F.lit(0.0))


def number_int_digits(json_text: Column) -> Column:
    """The digits N of ``{"$numberInt":"N"}`` (white space allowed around the colon), else NULL."""
    return _nonempty(F.regexp_extract(json_text, _NUMBER_INT, 1))


def epoch_digits(json_text: Column) -> Column:
    """Epoch-second digits from ``$numberInt``/``$numberLong`` wrappers or bare digits, else NULL."""
    bare = F.when(json_text.rlike(r"^[0-9]+\z"), json_text)
    wrapped = _nonempty(F.regexp_extract(json_text, _WRAPPED_INT, 2))
    return F.coalesce(bare, wrapped)


def wrapped_or_bare_digits(json_text: Column) -> Column:
    """Digits N of a whole value that is N, ``{"$numberInt":"N"}`` or ``{"$numberLong":"N"}``."""
    return epoch_digits(json_text)


def digits_to_long(digits: Column) -> Column:
    """Digit text as a 64-bit integer; NULL when it does not fit."""
    return digits.try_cast("bigint")


def epoch_to_date(digits: Column) -> Column:
    """UTC date of a count of epoch seconds given as digit text."""
    seconds = digits.try_cast("bigint")
    return F.when(seconds <= F.lit(_MAX_EPOCH), F.to_date(F.timestamp_seconds(seconds)))


def event_seconds(time_stamp: Column) -> Column:
    """Event time as UTC epoch seconds, from a wrapped or bare count of seconds; NULL for any other text."""
    seconds = epoch_digits(time_stamp).try_cast("bigint")
    return F.when(seconds <= F.lit(_MAX_EPOCH), seconds)


_LOCAL_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def parse_local_time(text: Column) -> Column:
    """Shop-local time text as a timestamp.

    NULL becomes 1970-01-01 00:00:00; 'yyyy-MM-dd' with an optional time,
    fraction and offset (Z, +hh, +hhmm or +hh:mm) becomes that instant (UTC without an offset); any
    other text, including impossible dates, gives NULL.
    """
    spelled = F.regexp_replace(text, r"(:[0-9.]+[+-][0-9]{2})([0-9]{2})\z", "$1:$2")
    parsed = F.when(text.rlike(_LOCAL_TIME), spelled.try_cast("timestamp"))
    return F.when(text.isNull(), F.lit("1970-01-01 00:00:00").cast("timestamp")).otherwise(parsed)


def oid_text(id_text: Column) -> Column:
    """The ``$oid`` inside an ``_id`` JSON text, or the whole text when it holds none."""
    oid = _nonempty(F.regexp_extract(id_text, r'"\$oid"\s*:\s*"([^"]*)"', 1))
    return F.coalesce(oid, id_text)
