"""Staging models: clean the loaded tables before the dimensions are built.

Missing values become sentinels ('Unknown' for text, -1 for ids, 0 for
amounts) so that joins on them meet the dimensions' member rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtrail.functions import parsing

CHECKOUT = "checkout_success"
UNKNOWN = "Unknown"

# Text columns of a checkout that default to 'Unknown', in output order with the typed ones.
STG_RAW_COLUMNS = [
    "viewing_product_id", "user_agent", "collect_id", "product_id", "collection", "price",
    "currency", "amount", "utm_source", "recommendation", "utm_medium", "show_recommendation",
    "user_id_db", "local_time", "email_address", "referrer_url", "cat_id", "is_paypal",
    "device_id", "key_search", "current_url", "api_version", "resolution", "ip", "store_id",
    "time_stamp", "full_date", "option",
]

# Option fields kept by staging, in output order.
OPTION_FIELDS = [
    "alloy", "diamond", "option_label", "option_id", "value_label", "value_id", "quality",
    "quality_label",
]


def filter_checkouts(raw: DataFrame) -> DataFrame:
    """Completed checkouts: ``collection`` is exactly 'checkout_success'."""
    return raw.where(F.col("collection") == CHECKOUT)


def trim_options(option: Column) -> Column:
    """Keep eight option fields, turn 'Unknown' into NULL, and make a NULL array empty."""
    return F.transform(
        F.coalesce(option, F.array()),
        lambda o: F.struct(*[F.nullif(o[f], F.lit(UNKNOWN)).alias(f) for f in OPTION_FIELDS]),
    )


def stg_raw(raw: DataFrame) -> DataFrame:
    """Cleaned checkout events; repeats kept.  One filter and one projection, no shuffle."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name)

    epoch = parsing.number_int_digits(F.col("time_stamp"))
    exprs = {
        "product_id": F.coalesce(F.col("product_id"), F.lit(-1)).cast("bigint").alias("product_id"),
        "price": parsing.price_default(F.col("price")).alias("price"),
        "amount": F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("amount"),
        "local_time": parsing.parse_local_time(F.col("local_time")).alias("local_time"),
        "is_paypal": F.coalesce(F.col("is_paypal"), F.lit(False)).alias("is_paypal"),
        "time_stamp": epoch.alias("time_stamp"),
        "full_date": parsing.epoch_to_date(epoch).alias("full_date"),
        "option": trim_options(F.col("option")).alias("option"),
    }
    return filter_checkouts(raw).select(*[exprs.get(c, text(c)) for c in STG_RAW_COLUMNS])


LOCATION_RENAMES = [
    ("zip_code", "zipcode"), ("time_zone", "timezone"), ("latitude", "latitude"),
    ("region_name", "region"), ("country_code", "country_short"), ("longtitude", "longitude"),
    ("city_name", "city"), ("country_name", "country_long"), ("ip", "ip"),
]
_COORDINATES = {"latitude", "longitude"}


def _placeholder(c: Column) -> Column:
    return c.isNull() | (c == "-")


def strict_double(c: Column) -> Column:
    """Cast text to double, failing the job on anything but a decimal number."""
    return F.when(
        c.rlike(parsing.PLAIN_DECIMAL), c.cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit("not a decimal number: "), c)).cast("double"))


def strict_long(c: Column) -> Column:
    """Cast text to a 64-bit integer, failing the job on anything else."""
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: "), c)).cast("bigint")
    )


def stg_location(locations: DataFrame) -> DataFrame:
    """Cleaned location cache rows plus an unknown member at 0.0, 0.0; repeats kept."""
    cols = []
    for src, dst in LOCATION_RENAMES:
        c = F.col(src)
        if dst in _COORDINATES:
            cols.append(F.when(_placeholder(c), F.lit(-1.0)).otherwise(strict_double(c)).alias(dst))
        else:
            cols.append(F.when(_placeholder(c), F.lit(UNKNOWN)).otherwise(c).alias(dst))
    cleaned = locations.select(*cols)
    member = cleaned.sparkSession.range(1).select(
        *[
            (F.lit(0.0) if dst in _COORDINATES else F.lit(UNKNOWN)).alias(dst)
            for _, dst in LOCATION_RENAMES
        ]
    )
    return cleaned.unionByName(member)


def stg_product_name(names: DataFrame) -> DataFrame:
    """Cleaned product names plus the member ('Unknown', -1); repeats kept."""
    cleaned = names.select(
        F.when(_placeholder(F.col("name")), F.lit(UNKNOWN)).otherwise(F.col("name")).alias("name"),
        F.when(_placeholder(F.col("id")), F.lit(-1).cast("bigint"))
        .otherwise(strict_long(F.col("id").cast("string")))
        .alias("id"),
    )
    member = cleaned.sparkSession.range(1).select(
        F.lit(UNKNOWN).alias("name"), F.lit(-1).cast("bigint").alias("id")
    )
    return cleaned.unionByName(member)
