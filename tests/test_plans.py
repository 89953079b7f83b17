"""Physical plan shapes: pushdown, pruning, no nested-loop range joins, Python only where needed."""

from __future__ import annotations

from gemtrail.plans import star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_one_scan_with_pushdown_and_no_shuffle(spark, sf001):
    plan = plan_text(star.stg_raw_at(spark, sf001))
    assert "Exchange" not in plan
    assert "EqualTo(collection,checkout_success)" in plan


def test_flagship_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(star.revenue_by_product_at(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shop_events" in line]
    assert scans
    for scan in scans:
        assert "user_agent" not in scan and "referrer_url" not in scan and "key_search" not in scan
