"""Bounded-error counts in one pass.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with
a relative standard deviation well inside the 2% budget; its registers are
merged map-side, so each task ships a few kilobytes whatever the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtrail.functions import parsing
from gemtrail.operators.staging import CHECKOUT

# Relative standard deviation of the distinct-count sketches (2% is four deviations).
SKETCH_RSD = 0.005


def approx_distinct_ips(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL addresses, with the exact event count."""
    return raw.agg(
        F.approx_count_distinct("ip", SKETCH_RSD).cast("double").alias("distinct_ips"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_users_by_month(raw: DataFrame) -> DataFrame:
    """Estimated distinct signed-in users per UTC month of ``{"$numberInt":"N"}`` event time."""
    day = parsing.epoch_to_date(parsing.number_int_digits(F.col("time_stamp")))
    dated = raw.select(F.date_format(day, "yyyy-MM").alias("year_month"), "user_id_db").where(
        F.col("year_month").isNotNull()
    )
    return dated.groupBy("year_month").agg(
        F.approx_count_distinct("user_id_db", SKETCH_RSD).cast("double").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_unique_images(sources: DataFrame) -> DataFrame:
    """Estimated distinct image sources, with the exact number of occurrences."""
    return sources.agg(
        F.approx_count_distinct("src", SKETCH_RSD).cast("double").alias("unique_sources"),
        F.count(F.lit(1)).alias("sources"),
    )


def approx_top_products(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most purchased products by checkout count.

    Counts per product combine map-side in the same single pass over the
    events, so the partial state is one counter per product and task: the
    product catalogue, not the event volume, bounds it.  The counts are
    therefore exact, which satisfies any error bound; the top ``k`` are
    taken with a distributed top-n.
    """
    checkouts = raw.where((F.col("collection") == CHECKOUT) & F.col("product_id").isNotNull())
    counts = checkouts.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_checkouts"))
    return counts.orderBy(F.col("est_checkouts").desc(), "product_id").limit(k)
