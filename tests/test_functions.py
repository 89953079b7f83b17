"""Column functions: price readings, epoch dates, local times, Monday weeks and IPv4 numbers."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from gemtrail.functions import ip as IP
from gemtrail.functions import parsing as P


def _eval(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_price_readings(spark):
    texts = ["1,234.50", "1,234", "880,00", "1.234,50", "1.234.567,00", None, "", "n/a", "12d", "1'234.50", "-5", "1e3", "NaN"]
    assert _eval(spark, texts, P.price_default) == [1234.5, 1234.0, 88000.0, 1.2345, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 1000.0, 0.0]
    assert _eval(spark, texts, P.price_decimal_comma) == [1234.5, 1234.0, 880.0, 1234.5, 1234567.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 1000.0, 0.0]


def test_epoch_forms(spark):
    texts = ['{"$numberInt":"1591266092"}', '{"$numberInt": "1609459199"}', '{"$numberLong":"1609459200"}',
             "1609459200", '{"$numberInt":"-5"}', None, "x"]
    assert _eval(spark, texts, P.number_int_digits) == ["1591266092", "1609459199", None, None, None, None, None]
    assert _eval(spark, texts, P.epoch_digits) == ["1591266092", "1609459199", "1609459200", "1609459200", None, None, None]
    dates = _eval(spark, texts, lambda c: P.epoch_to_date(P.epoch_digits(c)))
    assert dates[:4] == [datetime.date(2020, 6, 4), datetime.date(2020, 12, 31), datetime.date(2021, 1, 1), datetime.date(2021, 1, 1)]


def test_local_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    texts = [None, "2020-06-04 12:21:32", "2020-06-04T12:21:32+02:00", "2020-06-04", "", "undefined",
             "04/06/2020 14:21", "0000-00-00 00:00:00", "2020-13-45 25:61:00", "2020", "2020-06-04 12:21:32.5Z"]
    got = [None if v is None else v.isoformat(sep=" ") for v in _eval(spark, texts, P.parse_local_time)]
    assert got == ["1970-01-01 00:00:00", "2020-06-04 12:21:32", "2020-06-04 10:21:32", "2020-06-04 00:00:00",
                   None, None, None, None, None, None, "2020-06-04 12:21:32.500000"]


def test_ipv4_numbers(spark):
    texts = ["10.0.0.1", "255.255.255.255", "0.0.0.0", " 10.0.0.1", "10.300.1.2", "1.2.3", "::1", "", None, "010.1.1.1"]
    assert _eval(spark, texts, IP.ipv4_number) == [167772161, 4294967295, 0, None, None, None, None, None, None, 167837953]
    assert _eval(spark, ["10.0.0.1"], IP.ipv4_hex) == ["0a000001"]


def test_ipv6_hex(spark):
    texts = ["2001:db8::1", "2001:DB8:0:0:0:0:0:1", "::ffff:10.0.0.1", "::1", "2001:db8::1%eth0", " ::1",
             "2001:db8:::1", "10.0.0.1", "unknown", None]
    got = _eval(spark, texts, IP.ipv6_hex)
    assert got[0] == got[1] == "20010db8000000000000000000000001"
    assert got[2] == "00000000000000000000ffff0a000001"
    assert got[3] == "0" * 31 + "1"
    assert got[4:] == [None] * 6
