"""Keep the address location cache current while events stream in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.operators import geo as G
from gemtrail.streaming.versioned import read_all


def enrich_batch(cache: DataFrame, geo_v4: DataFrame, geo_v6: DataFrame, work: str):
    """The ``foreachBatch`` function: resolve addresses of the batch that no earlier batch resolved."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ips = batch.select("ip").where(F.col("ip").isNotNull()).distinct()
        known = [cache.select("ip")]
        earlier = read_all(spark, f"{work}/lookups")
        if earlier is not None:
            known.append(earlier.where(F.col("batch") < batch_id).select("ip"))
        new = ips.join(reduce(DataFrame.unionByName, known).distinct(), "ip", "left_anti")
        resolved = G.resolve_addresses(new, geo_v4, geo_v6).select(*G.OUTPUT)
        (resolved.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{work}/lookups"))

    return process


def stream_enrich_ips(
    spark: SparkSession, events_path: str, cache: DataFrame, geo_v4: DataFrame, geo_v6: DataFrame,
    work: str, files_per_batch: int = 100,
) -> DataFrame:
    """Extend the cache with each newly seen event address, resolved once, as events stream in.

    Each batch writes its lookups to ``<work>/lookups/batch=<id>``
    (replaced if the batch runs again), so the result is the same whatever
    the batch boundaries and after restarts.  Returns the cache.
    """
    schema = spark.read.parquet(events_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(events_path)
    query = (
        stream.select("ip").writeStream.foreachBatch(enrich_batch(cache, geo_v4, geo_v6, work))
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    cached = G.cached_records(cache).withColumn("source", F.lit("cache"))
    lookups = read_all(spark, f"{work}/lookups")
    if lookups is None:
        return cached
    return cached.unionByName(lookups.drop("batch").withColumn("source", F.lit("lookup")))
