"""The seven dimensions of the order star schema.

Each dimension is built from the staged checkouts (or, for alloys, from all
events).  Joins run on de-duplicated keys first: the distinct checkout keys
are far fewer than the checkouts, so the shuffles move little data even when
one product or address holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.functions import alloy as A
from gemtrail.functions import calendar as C
from gemtrail.functions.currency import USD_RATES, rate_table
from gemtrail.operators.staging import LOCATION_RENAMES, UNKNOWN

LOCATION_COLUMNS = [dst for _, dst in LOCATION_RENAMES]


def dim_product(checkouts: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name) of purchased products that have a name row."""
    ids = checkouts.select("product_id").distinct()
    return (
        ids.join(names.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                 "product_id", "inner")
        .distinct()
    )


def dim_location(checkouts: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct locations of checkout addresses; every unmatched address becomes one 'Unknown' row."""
    ips = checkouts.select("ip").distinct()
    locs = locations.select(*LOCATION_COLUMNS).distinct()
    joined = ips.join(locs.withColumn("_hit", F.lit(True)), "ip", "left")
    missing = F.col("_hit").isNull()
    out = joined.select(
        *[
            (F.when(missing, F.lit(-1.0)).otherwise(F.col(c)) if c in ("latitude", "longitude")
             else F.when(missing, F.lit(UNKNOWN)).otherwise(F.col(c))).alias(c)
            for c in LOCATION_COLUMNS
        ]
    )
    return out.distinct()


def dim_device(checkouts: DataFrame) -> DataFrame:
    """Distinct device descriptions seen at checkout."""
    return checkouts.select("device_id", "resolution", "user_agent", "api_version").distinct()


def dim_user(checkouts: DataFrame) -> DataFrame:
    """Distinct (user id, email) pairs seen at checkout."""
    return checkouts.select(
        F.col("user_id_db").alias("user_id"), F.col("email_address").alias("email")
    ).distinct()


def date_attributes(d) -> list:
    """Calendar columns of the date dimension for a date column ``d``."""
    return [
        d.alias("date"),
        C.weekday_name(d).alias("day_of_week"),
        C.weekday_short(d).alias("day_of_week_short"),
        C.weekday_or_weekend(d).alias("is_weekday_or_weekend"),
        F.date_format(d, "dd").alias("day_of_month"),
        C.year_month(d).alias("year_month"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofyear(d).cast("bigint").alias("day_of_the_year"),
        C.monday_week(d).alias("week_of_year"),
        F.quarter(d).cast("bigint").alias("quarter_number"),
        F.date_format(d, "yyyy").alias("year"),
        F.year(d).cast("bigint").alias("year_number"),
    ]


def dim_date(checkouts: DataFrame) -> DataFrame:
    """Calendar attributes of every date that has a checkout; the dates are de-duplicated first."""
    dates = checkouts.select("full_date").where(F.col("full_date").isNotNull()).distinct()
    return dates.select(*date_attributes(F.col("full_date")))


def dim_currency(spark: SparkSession, rates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The shop currency labels and the USD value of one unit, sorted by label."""
    return rate_table(spark, rates or USD_RATES).select("currency", "usd_conversion_rate").orderBy("currency")


def alloy_labels(raw: DataFrame) -> DataFrame:
    """Distinct alloy option labels of all events (option_label exactly 'alloy')."""
    return (
        raw.select(F.explode("option").alias("o"))
        .where(F.col("o.option_label") == "alloy")
        .select(F.col("o.value_label").alias("alloy_value"))
        .distinct()
    )


def dim_alloy(raw: DataFrame) -> DataFrame:
    """One row per alloy label with colour and metal names and their keys.

    Labels whose text or colour part has no non-white-space character are dropped.
    """
    labels = alloy_labels(raw)
    colour = A.colour_part(F.col("alloy_value"))
    metal = A.metal_name(A.metal_code(F.col("alloy_value")))
    visible = r"(?U)\S"
    return labels.where(F.col("alloy_value").rlike(visible) & colour.rlike(visible)).select(
        "alloy_value",
        A.stable_key(colour).alias("color_key"),
        A.color_name(colour).alias("color_name"),
        metal.alias("metal_name"),
        A.stable_key(metal).alias("metal_key"),
    )
