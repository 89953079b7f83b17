"""Streaming jobs: results equal the batch jobs whatever the batch boundaries, and survive restarts."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F

from gemtrail.operators import dimensions as D
from gemtrail.operators import facts as X
from gemtrail.operators import geo as G
from gemtrail.operators import staging as S
from gemtrail.plans import reports as R
from gemtrail.session import read_table
from gemtrail.streaming import enrich, running_totals


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files under ``folder`` (one stream batch each), copies spread apart."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(F.monotonically_increasing_id())) % parts)
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p:03d}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_running_totals_equal_batch_reports_across_a_restart(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "shop_events")
    # copies of one event land in different files, and the second run sees more files (a restart)
    _split(spark, events, f"{scratch}/parts", 4)
    names = read_table(spark, sf0001, "product_names")
    source = f"{scratch}/stream"
    os.makedirs(source)
    for p in range(2):
        os.rename(f"{scratch}/parts/part={p:03d}", f"{source}/part={p:03d}")
    running_totals.stream_sales_by_month(spark, source, f"{scratch}/m", files_per_batch=1)
    running_totals.stream_revenue_by_product(spark, source, names, f"{scratch}/p", files_per_batch=1)
    for p in range(2, 4):
        os.rename(f"{scratch}/parts/part={p:03d}", f"{source}/part={p:03d}")
    by_month = running_totals.stream_sales_by_month(spark, source, f"{scratch}/m", files_per_batch=1)
    by_product = running_totals.stream_revenue_by_product(spark, source, names, f"{scratch}/p", files_per_batch=1)
    lines = X.sales_lines(events)
    assert _rows(by_month) == _rows(R.sales_by_month(lines))
    dim = D.dim_product(S.stg_raw(events), S.stg_product_name(names))
    assert _rows(by_product) == _rows(R.revenue_by_product(lines, dim))


def test_stream_enrichment_equals_batch(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "shop_events")
    _split(spark, events, f"{scratch}/events", 3)
    cache = read_table(spark, sf0001, "ip_locations")
    v4, v6 = read_table(spark, sf0001, "geo_ranges_v4"), read_table(spark, sf0001, "geo_ranges_v6")
    streamed = enrich.stream_enrich_ips(spark, f"{scratch}/events", cache, v4, v6, f"{scratch}/work", files_per_batch=1)
    assert streamed.count() == streamed.select("ip").distinct().count()
    assert _rows(streamed) == _rows(G.enrich_ip_locations(events, cache, v4, v6))
    # a rerun over the same input adds nothing
    again = enrich.stream_enrich_ips(spark, f"{scratch}/events", cache, v4, v6, f"{scratch}/work", files_per_batch=1)
    assert _rows(again) == _rows(streamed)


def _notices(spark, rows, folder):
    df = spark.createDataFrame(rows, "seq bigint, bucket string, object_name string, generation bigint, noticed_at timestamp")
    for i, r in enumerate(rows):  # one file per notice: one batch each
        spark.createDataFrame([r], df.schema).write.parquet(f"{folder}/n={i:03d}")
