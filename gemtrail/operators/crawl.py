"""Crawl inputs and outputs: product references, fetched pages, names and images.

Page bodies are the widest column here, so pages are chosen by their small
keys (url, fetch time, status) first and bodies are read only for the
chosen pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtrail.functions import html as H
from gemtrail.operators.hot_keys import look_up
from gemtrail.session import stored

PRODUCT_EVENTS = ["view_product_detail", "select_product_option", "select_product_option_quality",
                  "product_detail_recommendation_visible"]
RECOMMENDATION_EVENT = "product_detail_recommendation_visible"


def collect_product_refs(events: DataFrame) -> DataFrame:
    """(product_id, url) of each product-viewing event, repeats kept; rows with both NULL dropped."""
    product = F.when(F.col("collection") == RECOMMENDATION_EVENT, F.col("viewing_product_id")).otherwise(
        F.col("product_id").cast("string")
    )
    refs = events.where(F.col("collection").isin(PRODUCT_EVENTS)).select(
        product.alias("product_id"), F.col("current_url").alias("url")
    )
    return refs.where(F.col("product_id").isNotNull() | F.col("url").isNotNull())


def crawl_urls(refs: DataFrame) -> DataFrame:
    """Distinct non-NULL URLs to crawl."""
    return refs.select("url").where(F.col("url").isNotNull()).distinct()


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per URL, the latest fetch (ties: the higher status) without its body, plus usability flags."""
    fetch = F.struct(F.col("fetched_at"), F.col("status_code"), F.col("html").isNotNull().alias("has_html"))
    per_url = pages.groupBy("url").agg(F.max(fetch).alias("f"))
    return per_url.select(
        "url",
        F.col("f.status_code").alias("status_code"),
        F.col("f.fetched_at").alias("fetched_at"),
        ((F.col("f.status_code") == 200) & F.col("f.has_html")).alias("name_page"),
        ((F.col("f.status_code") < 400) & F.col("f.has_html")).alias("image_page"),
    )


def attach_pages(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Each URL to crawl with its latest page and whether it can serve names and images."""
    joined = crawl_urls(refs).join(latest_pages(pages), "url", "left")
    return joined.select(
        "url", "status_code", "fetched_at",
        F.coalesce("name_page", F.lit(False)).alias("name_page"),
        F.coalesce("image_page", F.lit(False)).alias("image_page"),
    )


def chosen_bodies(refs: DataFrame, pages: DataFrame, flag: str) -> DataFrame:
    """Bodies of the latest page of each crawled URL where ``flag`` holds.

    A fetch is stored once, so the bodies are only filtered.
    """
    fetch = ["url", "fetched_at", "status_code"]
    chosen = attach_pages(refs, pages).where(F.col(flag)).select(*fetch)
    return pages.where(F.col("html").isNotNull()).select(*fetch, "html").join(chosen, fetch, "left_semi")


def extract_product_names(pages: DataFrame) -> DataFrame:
    """Product name of every fetched page (NULL unless status 200 with a body)."""
    usable = (F.col("status_code") == 200) & F.col("html").isNotNull()
    return pages.select("url", "fetched_at", H.page_title(F.when(usable, F.col("html"))).alias("product_name"))


def _positioned_sources(bodies: DataFrame) -> DataFrame:
    return bodies.select(
        "url", "fetched_at", F.posexplode(H.page_images(F.col("html"))).alias("pos", "src")
    ).select("url", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), "src")


def extract_image_sources(pages: DataFrame) -> DataFrame:
    """One row per img source of every usable page (status below 400 with a body), in page order."""
    usable = pages.where((F.col("status_code") < 400) & F.col("html").isNotNull())
    return _positioned_sources(usable.select("url", "fetched_at", "html"))


def crawl_product_names(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Crawled (product_id, url) pairs with the name found on the URL's latest page; no-name rows dropped."""
    pairs = refs.where(F.col("product_id").isNotNull() & F.col("url").isNotNull()).distinct()
    names = chosen_bodies(refs, pages, "name_page").select("url", H.page_title(F.col("html")).alias("product_name"))
    return pairs.join(names.where(F.col("product_name").isNotNull()), "url", "inner").select(
        "product_id", "url", "product_name"
    )


def crawled_sources(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """All image sources of the latest usable page of each crawled URL."""
    return _positioned_sources(chosen_bodies(refs, pages, "image_page"))


def url_file_name(src: Column) -> Column:
    """Text after the last '/', query string included, or the whole text without '/'."""
    return F.substring_index(src, "/", -1)


def image_manifest(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Unique images to download with their file names and file-name collisions."""
    unique = crawled_sources(refs, pages).select("src").distinct()
    named = unique.select(
        "src",
        url_file_name(F.col("src")).alias("file_name"),
        F.lower(F.col("src")).rlike("^https?://").alias("is_absolute"),
    )
    counts = named.groupBy("file_name").agg(F.count(F.lit(1)).alias("name_count"))
    return named.join(counts, "file_name", "inner").select("src", "file_name", "is_absolute", "name_count")


def unique_images(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row: pages used, image sources found and how many are distinct, in one pass."""
    spark = refs.sparkSession
    bodies = chosen_bodies(refs, pages, "image_page")
    # explode_outer keeps pages without images, whose NULL source counts as no source
    sources = bodies.select("url", "fetched_at", F.explode_outer(H.page_images(F.col("html"))).alias("src"))
    row = sources.agg(
        F.count_distinct("url", "fetched_at").alias("pages"),
        F.count("src").alias("sources"),
        F.count_distinct("src").alias("unique_sources"),
    ).first()
    return spark.createDataFrame(
        [(row["pages"], row["sources"], row["unique_sources"])], "pages bigint, sources bigint, unique_sources bigint"
    )


def product_catalogue(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Each product seen in the shop with its name, its number of pages and the pictures that are its own.

    A picture is a product's own if no page of only other products shows it, so logos and banners go. That holds
    when the product's pages are all the pages that show the picture, which two counts tell: a logo on every page
    is counted where the pages are read, and its pages never meet.
    """
    pairs = refs.where(F.col("product_id").isNotNull() & F.col("url").isNotNull()).distinct()
    title = H.page_title(F.when(F.col("status_code") == 200, F.col("html")))
    read = chosen_bodies(refs, pages, "image_page").select(
        "url", title.alias("name"), H.page_pictures(F.col("url"), F.col("html")).alias("pictures")
    )
    # written once, as three aggregations need what the page bodies say
    shown = pairs.join(read, "url", "left").select("product_id", "url", "name", "pictures", F.col("pictures").isNotNull().alias("has_page"))
    shown = stored(shown, "product_catalogue")
    products = shown.groupBy("product_id").agg(
        F.min(F.when(F.col("name") != "", F.col("name"))).alias("product_name"), F.count_if("has_page").alias("pages")
    )
    on_product = shown.select("product_id", F.explode("pictures").alias("picture")).groupBy("product_id", "picture").agg(F.count(F.lit(1)).alias("own"))
    per_page = shown.where("has_page").groupBy("url").agg(F.first("pictures").alias("pictures"))
    everywhere = per_page.select(F.explode("pictures").alias("picture")).groupBy("picture").agg(F.count(F.lit(1)).alias("all"))
    own = look_up(on_product, everywhere, ["picture"]).where(F.col("own") == F.col("all"))
    images = own.groupBy("product_id").agg(F.sort_array(F.collect_list("picture")).alias("images"))
    return products.join(images, "product_id", "left").select(
        "product_id", "product_name", "pages", F.coalesce("images", F.array().cast("array<string>")).alias("images")
    )


def write_product_names_ndjson(names: DataFrame, path: str) -> None:
    """Write the crawled names as NDJSON with keys ``id`` and ``name``, ready to load as product names."""
    names.select(F.col("product_id").alias("id"), F.col("product_name").alias("name")).write.mode(
        "errorifexists"
    ).json(path)
