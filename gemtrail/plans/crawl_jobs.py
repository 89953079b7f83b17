"""Jobs of the product crawl, the audits and the sketches, each reading tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemtrail.operators import audits as Q
from gemtrail.operators import crawl as C
from gemtrail.operators import sketches as K
from gemtrail.operators import staging as S
from gemtrail.session import read_table, run_dir, use_utc
from gemtrail.sources import sheets


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _refs(spark: SparkSession, root: str) -> DataFrame:
    return C.collect_product_refs(_t(spark, root, "shop_events"))


def collect_product_refs_at(spark: SparkSession, root: str) -> DataFrame:
    return _refs(spark, root)


def attach_pages_at(spark: SparkSession, root: str) -> DataFrame:
    return C.attach_pages(_refs(spark, root), _t(spark, root, "product_pages"))


def extract_product_names_at(spark: SparkSession, root: str) -> DataFrame:
    return C.extract_product_names(_t(spark, root, "product_pages"))


def extract_image_sources_at(spark: SparkSession, root: str) -> DataFrame:
    return C.extract_image_sources(_t(spark, root, "product_pages"))


def crawl_product_names_at(spark: SparkSession, root: str) -> DataFrame:
    """Build the name list and write it as NDJSON (keys id and name) for loading as product names."""
    target = run_dir(spark, "crawl_product_names")
    names = C.crawl_product_names(_refs(spark, root), _t(spark, root, "product_pages"))
    names.write.parquet(f"{target}/names")
    written = spark.read.parquet(f"{target}/names")
    C.write_product_names_ndjson(written, f"{target}/product_names_ndjson")
    return written


def product_catalogue_at(spark: SparkSession, root: str) -> DataFrame:
    return C.product_catalogue(_refs(spark, root), _t(spark, root, "product_pages"))


def image_manifest_at(spark: SparkSession, root: str) -> DataFrame:
    return C.image_manifest(_refs(spark, root), _t(spark, root, "product_pages"))


def unique_images_at(spark: SparkSession, root: str) -> DataFrame:
    return C.unique_images(_refs(spark, root), _t(spark, root, "product_pages"))


def approx_unique_images_at(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_unique_images(C.crawled_sources(_refs(spark, root), _t(spark, root, "product_pages")))


def approx_distinct_ips_at(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_ips(_t(spark, root, "shop_events"))


def approx_distinct_users_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_users_by_month(_t(spark, root, "shop_events"))


def approx_top_products_at(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return K.approx_top_products(_t(spark, root, "shop_events"), k)


def duplicate_event_audit_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_event_audit(_t(spark, root, "shop_events"))


def collection_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.collection_profile(_t(spark, root, "shop_events"))


def price_parse_audit_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.price_parse_audit(_t(spark, root, "shop_events"))


def cart_only_checkouts_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.cart_only_checkouts(_t(spark, root, "shop_events"))


def unnamed_products_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.unnamed_products(S.stg_raw(_t(spark, root, "shop_events")), _t(spark, root, "product_names"))


def product_view_to_checkout_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.product_view_to_checkout(_t(spark, root, "shop_events"))


def paypal_share_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.paypal_share_by_month(_t(spark, root, "shop_events"))


def checkout_funnel_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.checkout_funnel(_t(spark, root, "shop_events"))


def late_event_lag_at(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_event_lag(_t(spark, root, "landing_lines"))


def url_sheet_csv_at(spark: SparkSession, root: str) -> DataFrame:
    """Name the products of the crawler's URL sheets, write the list as CSV and return it as read back."""
    rows = sheets.url_sheet_rows(_t(spark, root, "url_sheets")).select(*sheets.SHEET_COLUMNS)
    target = f"{run_dir(spark, 'url_sheet_csv')}/named"
    sheets.write_csv(sheets.name_url_sheet(rows, _t(spark, root, "product_pages")), target)
    return sheets.read_url_csv(spark, target)
