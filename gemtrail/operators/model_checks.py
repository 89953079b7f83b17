"""Checks of the star schema's keys, on which the order fact's joins rely."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtrail.operators.facts import product_option_tuples

# Dimension -> its key, and the staged checkout column that the fact joins it by.
CHECKOUT_KEYS = {
    "dim_product": ("product_id", "product_id"), "dim_location": ("ip", "ip"), "dim_device": ("device_id", "device_id"),
    "dim_user": ("user_id", "user_id_db"), "dim_date": ("date", "full_date"), "dim_currency": ("currency", "currency"),
}


def star_schema_checks(checkouts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: its rows, the keys that several rows share, and the fact's keys without a row.

    The fact is not built: it holds every staged checkout, so its keys are the
    checkouts' own, and its alloys are those of the products' options.  Rows
    are counted per key before tables meet, so a common key is one row.
    """
    alloys = product_option_tuples(checkouts).where(F.col("option_label") == "alloy")
    keys = {name: (key, checkouts.select(F.col(column).alias("key"))) for name, (key, column) in CHECKOUT_KEYS.items()}
    keys["dim_alloy"] = ("alloy_value", alloys.select(F.col("value_label").alias("key")))

    def tagged(name: str, rows: DataFrame, in_dim: int) -> DataFrame:
        return rows.select(F.lit(name).alias("model"), F.col("key").cast("string").alias("key"), F.lit(in_dim).alias("row"))

    both = [part for name, (key, used) in keys.items() for part in (
        tagged(name, dims[name].select(F.col(key).alias("key")), 1), tagged(name, used.distinct(), 0)
    )]
    # a row without a key for each dimension, so that empty ones are listed too
    both += [tagged(name, checkouts.sparkSession.range(1).select(F.lit(None).alias("key")), 0) for name in keys]
    per_key = reduce(DataFrame.unionByName, both).groupBy("model", "key").agg(
        F.sum("row").alias("rows"), F.count_if(F.col("row") == 0).alias("used")
    )
    known = F.col("key").isNotNull()
    checks = per_key.groupBy("model").agg(
        F.sum("rows").alias("dimension_rows"), F.count_if(known & (F.col("rows") > 1)).alias("repeated_keys"),
        F.count_if(known & (F.col("used") > 0) & (F.col("rows") == 0)).alias("orphan_keys"),
    )
    return checks.withColumn("passed", (F.col("repeated_keys") == 0) & (F.col("orphan_keys") == 0))
