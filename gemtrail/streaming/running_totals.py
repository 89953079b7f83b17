"""Revenue totals maintained while checkout events stream in.

Events are de-duplicated by ``_id`` with checkpointed streaming state (an
event's copies may arrive in different batches) and summed per key in
streaming aggregation state.  There is no watermark: a month or product
stays open to late events however late they arrive.  Each batch writes the
complete, small per-key table; the report joins it to the product names
at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemtrail.operators import dimensions as D
from gemtrail.operators import facts as X
from gemtrail.operators import staging as S
from gemtrail.plans import reports as R
from gemtrail.streaming.versioned import write_version


def _checkout_stream(spark: SparkSession, events_path: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(events_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(events_path)
    return S.filter_checkouts(stream).dropDuplicates(["_id"])


def _keep_version(path: str):
    """Store each batch's complete totals as version ``v=<batch id>`` (a replay rewrites its own version)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, path, batch_id)
    return process


def _run_totals(totals: DataFrame, work: str) -> DataFrame:
    spark = totals.sparkSession
    query = (
        totals.writeStream.outputMode("complete").foreachBatch(_keep_version(f"{work}/totals"))
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # events without checkouts leave no file to take the schema from
    schema = T.StructType([*totals.schema.fields, T.StructField("v", T.IntegerType())])
    versions = spark.read.schema(schema).parquet(f"{work}/totals")
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == newest).drop("v")


def _measures():
    return [
        F.sum("line_total").alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("line_total").isNull()).alias("_unpriced"),
    ]


def stream_revenue_by_product(
    spark: SparkSession, events_path: str, names: DataFrame, work: str, files_per_batch: int = 100
) -> DataFrame:
    """Revenue per product name over everything streamed so far; equals the batch report.

    The product dimension only names products that some checkout carries as
    its own product id, so the same streaming aggregation also records,
    per product key, whether a checkout event carried it.
    """
    checkouts = _checkout_stream(spark, events_path, files_per_batch)
    lines = X.sales_lines(checkouts, dedupe=False).select(
        "product_key", "line_total", F.lit(1).alias("is_line"), F.lit(0).alias("is_event_product")
    )
    event_products = checkouts.select(
        F.coalesce(F.col("product_id"), F.lit(-1)).cast("bigint").alias("product_key"),
        F.lit(None).cast(X.LINE_TOTAL).alias("line_total"),
        F.lit(0).alias("is_line"), F.lit(1).alias("is_event_product"),
    )
    totals = lines.unionByName(event_products).groupBy("product_key").agg(
        F.sum("line_total").alias("_revenue"),
        F.sum("is_line").alias("_lines"),
        F.count_if((F.col("is_line") == 1) & F.col("line_total").isNull()).alias("_unpriced"),
        F.max("is_event_product").alias("purchased"),
    )
    per_key = _run_totals(totals, work)
    purchased = per_key.where(F.col("purchased") == 1).select(F.col("product_key").alias("product_id"))
    dim = D.dim_product(purchased, S.stg_product_name(names))
    named = R.with_product_name(per_key.where(F.col("_lines") > 0), dim).groupBy("product_name").agg(*R.rollup())
    return named.orderBy(F.coalesce(F.col("_revenue"), F.lit(0)).desc(), "product_name").select(
        "product_name", R.money(F.col("_revenue")).alias("revenue_usd"),
        F.col("_lines").alias("lines"), F.col("_unpriced").alias("unpriced_lines"),
    )


def stream_sales_by_month(spark: SparkSession, events_path: str, work: str, files_per_batch: int = 100) -> DataFrame:
    """US dollar sales per month over everything streamed so far; equals the batch report."""
    checkouts = _checkout_stream(spark, events_path, files_per_batch)
    lines = X.sales_lines(checkouts, dedupe=False)
    per_month = _run_totals(
        lines.groupBy(R.month_label(F.col("order_date")).alias("year_month")).agg(*_measures()), work
    )
    return per_month.orderBy(F.col("year_month") == "Unknown", "year_month").select(
        "year_month", R.money(F.col("_revenue")).alias("revenue_usd"),
        F.col("_lines").alias("lines"), F.col("_unpriced").alias("unpriced_lines"),
    )
