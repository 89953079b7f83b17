"""Property test: both price readings agree with a plain-Python model of their rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gemtrail.functions import parsing as P

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(text: str) -> float:
    return float(text) if PLAIN.fullmatch(text) else 0.0


def default_model(text):
    return 0.0 if text is None else _number(text.replace(",", ""))


def comma_model(text):
    if text is None:
        return 0.0
    if re.search(r",[0-9]{1,2}$", text):
        text = re.sub(r",([0-9]{1,2})$", r".\1", text.replace(".", "")).replace(",", "")
    else:
        text = text.replace(",", "")
    return _number(text)


prices = st.one_of(st.none(), st.text(alphabet="0123456789.,-+e' ", max_size=12))


@settings(max_examples=30, deadline=None)
@given(st.lists(prices, min_size=1, max_size=40))
def test_price_rules_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select(P.price_default(F.col("p")).alias("d"), P.price_decimal_comma(F.col("p")).alias("c")).collect()
    for text, row in zip(texts, got):
        for value, expected in ((row.d, default_model(text)), (row.c, comma_model(text))):
            if math.isinf(expected):
                continue  # exponents beyond the double range are outside the rule
            assert value == expected, (text, value, expected)
