"""Shop currency labels and their fixed US dollar rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# USD value of one unit of each shop currency label, in the order the model lists them.
# Labels are matched as exact text: the Kuwaiti dinar label ends in U+200F
# (right-to-left mark) and the yen sign is the full-width U+FFE5.
USD_RATES = [
    ("CHF", "1.04"),
    ("CAD $", "0.75"),
    ("zł", "0.25"),
    ("CLP", "0.0013"),
    ("CRC ₡", "0.0018"),
    ("NZD $", "0.61"),
    ("Lei", "0.23"),
    ("лв.", "0.56"),
    ("PEN S/.", "0.27"),
    ("₺", "0.11"),
    ("GTQ Q", "0.13"),
    ("₱", "0.020"),
    ("₫", "0.000042"),
    ("din.", "1.50"),
    ("kn", "0.16"),
    ("HKD $", "0.13"),
    ("￥", "0.0070"),
    ("د.ك.\u200f", "3.27"),
    ("USD $", "1.00"),
    ("COP $", "0.00026"),
    ("₹", "0.012"),
    ("BOB Bs", "0.14"),
    ("UYU", "0.025"),
    ("DOP $", "0.018"),
    ("R$", "0.20"),
    ("₲", "0.00014"),
    ("€", "1.10"),
    ("£", "1.25"),
    ("kr", "0.10"),
    ("AU $", "0.70"),
    ("SGD $", "0.74"),
    ("$", "1.00"),
    ("Kč", "0.046"),
    ("Ft", "0.0034"),
    ("Unknown", "0"),
    ("MXN $", "0.054"),
]

# Exact decimal type of a rate, used for money arithmetic.
RATE_DECIMAL = T.DecimalType(8, 6)

RATE_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType(), False),
        T.StructField("usd_conversion_rate", T.DoubleType(), False),
        T.StructField("usd_rate_exact", RATE_DECIMAL, False),
    ]
)


def rate_table(spark: SparkSession, rates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The currency labels with their rate as a double and as an exact decimal."""
    rows = [(label, float(rate), Decimal(rate)) for label, rate in (rates or USD_RATES)]
    return spark.createDataFrame(rows, RATE_SCHEMA)
