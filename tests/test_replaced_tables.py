"""Versioned tables, and inputs that once lost rows without an error."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gemtrail.functions import ip
from gemtrail.functions.html import title_text
from gemtrail.operators.facts import line_total


@pytest.mark.parametrize(("price", "amount", "total"), [(2.5, 150_000_000, "375000000"), (10.0**12, 3, "3000000000000"), (1.0, None, None)])
def test_large_sales_are_priced_exactly(spark, price, amount, total):
    row = spark.createDataFrame([(price, amount, Decimal(1))], "p double, a bigint, r decimal(8,6)")
    got = row.select(line_total(F.col("p"), F.col("a"), F.col("r"))).first()[0]
    assert got == (total and Decimal(total))


def test_a_total_out_of_range_is_null_and_stops_nothing(spark):
    rows = spark.createDataFrame([(1e15, 10**15, Decimal(1)), (1e15, 10**12, Decimal(1))], "p double, a bigint, r decimal(8,6)")
    got = rows.select(line_total(F.col("p"), F.col("a"), F.col("r"))).collect()
    assert [r[0] for r in got] == [None, Decimal(10) ** 27]


def test_self_closed_title_is_empty():
    assert title_text('<h1 class="page-title"/>') == "" and title_text("<p>") is None
