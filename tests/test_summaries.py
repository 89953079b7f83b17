"""Sketch accuracy, schema inference, duplicate audit, the model build and the fact inflation audit."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F
from gemtrail.operators import crawl as C
from gemtrail.operators import sketches as K
from gemtrail.session import read_table


def _within(estimate, exact, tolerance=0.02):
    return abs(estimate - exact) <= tolerance * exact


def test_sketches_stay_within_two_percent(spark):
    from .conftest import data_root

    root = f"{data_root()}/sf0.1"
    raw = read_table(spark, root, "shop_events")
    est = K.approx_distinct_ips(raw).first()
    assert est.events == raw.count()
    assert _within(est.distinct_ips, raw.select("ip").where("ip is not null").distinct().count())
    months = {r.year_month: r for r in K.approx_distinct_users_by_month(raw).collect()}
    day = F.to_date(F.timestamp_seconds(F.regexp_extract("time_stamp", r'"\$numberInt"\s*:\s*"([0-9]+)"', 1).try_cast("bigint")))
    exact = raw.select(F.date_format(day, "yyyy-MM").alias("m"), "user_id_db").where("m is not null").groupBy("m").agg(
        F.count_distinct("user_id_db").alias("u"), F.count(F.lit(1)).alias("n")).collect()
    assert {r.m for r in exact} == set(months)
    for r in exact:
        assert months[r.m].events == r.n and _within(months[r.m].users, r.u)
    refs = C.collect_product_refs(raw)
    pages = read_table(spark, root, "product_pages")
    images = K.approx_unique_images(C.crawled_sources(refs, pages)).first()
    counts = C.unique_images(refs, pages).first()
    assert images.sources == counts.sources and _within(images.unique_sources, counts.unique_sources)


def test_top_products_are_the_heaviest(spark, sf001):
    raw = read_table(spark, sf001, "shop_events")
    top = K.approx_top_products(raw, k=5).collect()
    exact = raw.where("collection = 'checkout_success' and product_id is not null").groupBy("product_id").count()
    kth = sorted((r["count"] for r in exact.collect()), reverse=True)[4]
    assert len(top) == 5 and min(r.est_checkouts for r in top) == kth
