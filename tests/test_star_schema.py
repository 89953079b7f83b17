"""The star schema on a small hand-made scenario: row multiplication, dimensions and revenue."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gemtrail.operators import dimensions as D
from gemtrail.operators import facts as X
from gemtrail.operators import staging as S

DAY = 1591266092  # 2020-06-04


def test_dim_currency_has_36_sorted_labels(spark):
    rows = D.dim_currency(spark).collect()
    assert len(rows) == 36 and [r.currency for r in rows] == sorted(r.currency for r in rows)
    rates = {r.currency: r.usd_conversion_rate for r in rows}
    assert rates["د.ك.‏"] == 3.27 and rates["￥"] == 0.007 and rates["Unknown"] == 0


def test_strict_casts_fail_the_job(spark):
    import pytest

    bad_names = spark.createDataFrame([("12a", "x")], "id string, name string")
    with pytest.raises(Exception):
        S.stg_product_name(bad_names).collect()
    bad_loc = spark.createDataFrame([("1.1.1.1", "n/a")], "ip string, latitude string").select(
        "ip", *[F.lit(None).cast("string").alias(c) for c in
                ["country_code", "country_name", "region_name", "city_name", "longtitude", "zip_code", "time_zone"]],
        "latitude")
    with pytest.raises(Exception):
        S.stg_location(bad_loc).collect()
    ok = S.stg_location(bad_loc.withColumn("latitude", F.lit("-"))).collect()
    assert sorted((r.ip, r.latitude, r.longitude) for r in ok) == [("1.1.1.1", -1.0, -1.0), ("Unknown", 0.0, 0.0)]


def test_many_copies_of_a_fact_row_are_made_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(X, "COPIES_AT_ONCE", 4)
    rows = spark.createDataFrame([("a", 1), ("b", 4), ("c", 5), ("d", 11)], "name string, copies bigint")
    got = {r["name"]: r["count"] for r in X._repeat(rows).groupBy("name").count().collect()}
    assert got == {"a": 1, "b": 4, "c": 5, "d": 11}


def test_many_tasks_deal_a_common_products_options_to_its_slices(spark, monkeypatch):
    monkeypatch.setattr(X, "SLICES_AT_ONCE", 5)
    packed = spark.createDataFrame([(7, 0, 998), (7, 1, 998), (8, 0, 1)], "product_key bigint, part bigint, slices bigint").coalesce(1)
    dealt = X._deal_to_slices(packed, 20).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.product_key, r.part, r.slice) for r in dealt) == sorted(
        [(7, part, n) for part in (0, 1) for n in range(998)] + [(8, 0, 0)])
    assert max(Counter(r.task for r in dealt).values()) < 300


def test_dashboard_sums_equal_the_reports(spark, sf0001):
    from gemtrail.plans import star

    table = star.dashboard_sales_at(spark, sf0001)
    assert table.count() == star.sales_lines_at(spark, sf0001).count()
    reports = {
        ("product_name",): star.revenue_by_product_at, ("year_month",): star.sales_by_month_at, ("country_name",): star.sales_by_country_at,
        ("color_name", "metal_name"): star.revenue_by_alloy_at, ("utm_source", "utm_medium"): star.sales_by_utm_source_at,
    }
    for labels, report in reports.items():
        sums = table.groupBy(*labels).agg(X.money(F.sum("line_total")).alias("revenue_usd"))
        assert {tuple(r) for r in sums.collect()} == {tuple(r) for r in report(spark, sf0001).select(*labels, "revenue_usd").collect()}
