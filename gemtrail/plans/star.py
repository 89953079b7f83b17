"""Jobs of the star schema and its reports, each reading tables under a root folder.

Every ``*_at(spark, root)`` function reads the Parquet tables it needs from
``root`` and returns a DataFrame; nothing is collected.  Shared inputs
(the staged checkouts, the sales lines) are derived once per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.functions.currency import rate_table
from gemtrail.operators import dimensions as D
from gemtrail.operators import facts as X
from gemtrail.operators import staging as S
from gemtrail.operators.model_checks import star_schema_checks
from gemtrail.plans import reports as R
from gemtrail.session import read_table, run_dir, stored, use_utc
from gemtrail.sources import versions as V


def events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "shop_events")


def stg_raw_at(spark: SparkSession, root: str) -> DataFrame:
    return S.stg_raw(events(spark, root))


def stg_location_at(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return S.stg_location(read_table(spark, root, "ip_locations"))


def stg_product_name_at(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return S.stg_product_name(read_table(spark, root, "product_names"))


def dim_product_at(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_product(stg_raw_at(spark, root), stg_product_name_at(spark, root))


def dim_location_at(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_location(stg_raw_at(spark, root), stg_location_at(spark, root))


def dim_device_at(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_device(stg_raw_at(spark, root))


def dim_user_at(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_user(stg_raw_at(spark, root))


def dim_date_at(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_date(stg_raw_at(spark, root))


def dim_currency_at(spark: SparkSession, root: str) -> DataFrame:
    """The fixed currency dimension; the events never change it."""
    use_utc(spark)
    return D.dim_currency(spark)


def dim_alloy_at(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_alloy(events(spark, root))


def fact_order_at(spark: SparkSession, root: str) -> DataFrame:
    checkouts = stg_raw_at(spark, root)
    return X.fact_order(
        checkouts,
        D.dim_product(checkouts, stg_product_name_at(spark, root)),
        D.dim_location(checkouts, stg_location_at(spark, root)),
        D.dim_device(checkouts),
        D.dim_user(checkouts),
    )


def sales_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return X.sales_lines(events(spark, root))


def revenue_by_product_at(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    raw = events(spark, root)
    dim = D.dim_product(S.stg_raw(raw), stg_product_name_at(spark, root))
    return R.revenue_by_product(X.sales_lines(raw), dim, n)


def sales_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_month(sales_lines_at(spark, root))


def sales_by_country_at(spark: SparkSession, root: str) -> DataFrame:
    raw = events(spark, root)
    dim = D.dim_location(S.stg_raw(raw), stg_location_at(spark, root))
    return R.sales_by_country(X.sales_lines(raw), dim)


def monthly_sales_by_country_at(spark: SparkSession, root: str) -> DataFrame:
    raw = events(spark, root)
    dim = D.dim_location(S.stg_raw(raw), stg_location_at(spark, root))
    return R.monthly_sales_by_country(X.sales_lines(raw), dim)


def top_products_by_country_at(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    raw = events(spark, root)
    checkouts = S.stg_raw(raw)
    return R.top_products_by_country(
        X.sales_lines(raw),
        D.dim_location(checkouts, stg_location_at(spark, root)),
        D.dim_product(checkouts, stg_product_name_at(spark, root)),
        k,
    )


def revenue_by_currency_at(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_currency(sales_lines_at(spark, root))


def sales_by_weekday_at(spark: SparkSession, root: str) -> DataFrame:
    raw = events(spark, root)
    return R.sales_by_weekday(X.sales_lines(raw), D.dim_date(S.stg_raw(raw)))


def sales_by_day_at(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_day(sales_lines_at(spark, root))


def customer_revenue_at(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_revenue(sales_lines_at(spark, root))


def repeat_customers_at(spark: SparkSession, root: str) -> DataFrame:
    return R.repeat_customers(sales_lines_at(spark, root))


def sales_by_utm_source_at(spark: SparkSession, root: str) -> DataFrame:
    lines = X.sales_lines(
        events(spark, root),
        carry={"utm_source": F.col("event_utm_source"), "utm_medium": F.col("event_utm_medium")},
    )
    return R.sales_by_utm_source(lines)


def store_revenue_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    lines = X.sales_lines(events(spark, root), carry={"store_id": F.col("event_store_id")})
    return R.store_revenue_by_month(lines)


def revenue_by_alloy_at(spark: SparkSession, root: str) -> DataFrame:
    raw = events(spark, root)
    lines = X.sales_lines(raw, carry={"alloy_label": R.line_alloy_label()})
    return R.revenue_by_alloy(lines, D.dim_alloy(raw))


def out_of_range_lines_at(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose total is too large to be counted in the revenue reports."""
    return X.out_of_range_lines(sales_lines_at(spark, root))


def dashboard_sales_at(spark: SparkSession, root: str) -> DataFrame:
    """The table behind the sales dashboard, written as a table that replaces its old contents."""
    raw = events(spark, root)
    checkouts = S.stg_raw(raw)
    lines = stored(X.sales_lines(raw, carry={
        "utm_source": F.col("event_utm_source"), "utm_medium": F.col("event_utm_medium"), "store_id": F.col("event_store_id"),
        "alloy_label": R.line_alloy_label(),
    }), "dashboard_sales")
    table = f"{run_dir(spark, 'dashboard_sales')}/table"
    V.write_next_version(R.dashboard_sales(
        lines, D.dim_product(checkouts, stg_product_name_at(spark, root)), D.dim_location(checkouts, stg_location_at(spark, root)), D.dim_alloy(raw)
    ), table)
    return V.read_latest(spark, table)


def star_schema_checks_at(spark: SparkSession, root: str) -> DataFrame:
    """Are the dimensions unique on their keys, and does every key of the order fact have a row?"""
    raw = events(spark, root)
    checkouts = S.stg_raw(raw)
    dims = {
        "dim_product": D.dim_product(checkouts, stg_product_name_at(spark, root)),
        "dim_location": D.dim_location(checkouts, stg_location_at(spark, root)),
        "dim_device": D.dim_device(checkouts), "dim_user": D.dim_user(checkouts), "dim_date": D.dim_date(checkouts),
        "dim_currency": D.dim_currency(spark), "dim_alloy": D.dim_alloy(raw),
    }
    return star_schema_checks(checkouts, dims)


def report_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    raw = events(spark, root)
    checkouts = S.stg_raw(raw)
    lines = X.sales_lines(raw).persist()
    try:
        return R.report_reconciliation(
            lines,
            R.revenue_by_product(lines, D.dim_product(checkouts, stg_product_name_at(spark, root))),
            R.sales_by_month(lines),
            R.sales_by_country(lines, D.dim_location(checkouts, stg_location_at(spark, root))),
        )
    finally:
        lines.unpersist()


def fact_inflation_audit_at(spark: SparkSession, root: str) -> DataFrame:
    raw = events(spark, root)
    checkouts = S.stg_raw(raw)
    counts = X.fact_row_counts(
        checkouts,
        D.dim_product(checkouts, stg_product_name_at(spark, root)),
        D.dim_location(checkouts, stg_location_at(spark, root)),
        D.dim_device(checkouts),
        D.dim_user(checkouts),
    )
    return R.fact_inflation_audit(checkouts, counts, X.sales_lines(raw), rate_table(spark))
