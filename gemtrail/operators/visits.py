"""What visitors do on the way to a purchase: visits, searches, recommendations and abandoned carts.

Input is the raw events table; copies of an event (equal ``_id``) count once.
No step brings the events of one device together: they are summed per second,
or per half hour, before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemtrail.functions import parsing
from gemtrail.functions.currency import rate_table
from gemtrail.operators.facts import item_columns, line_total, money, sales_lines
from gemtrail.operators.staging import CHECKOUT
from gemtrail.operators.timelines import carry_forward, unique_events

PRODUCT_VIEW = "view_product_detail"
SEARCH = "search_box_action"
RECOMMENDATION = "product_detail_recommendation_"
VISIT_GAP_SECONDS = 30 * 60


def on_device(events: DataFrame) -> DataFrame:
    return events.where(F.col("device_id").isNotNull() & F.col("seconds").isNotNull())


def visit_slots(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, *sums: Column) -> DataFrame:
    """(device_id, slot, visit, ...): the visit that each device's stretch of ``gap_seconds`` belongs to.

    Events in one stretch are never further apart than the gap, so they share
    a visit and are summed first; a device then has one row per stretch,
    however many events it sent.  Visits are numbered from 0 per device.
    ``sums`` are further aggregates of a stretch's events.
    """
    slots = on_device(events).groupBy("device_id", F.floor(F.col("seconds") / gap_seconds).alias("slot")).agg(
        F.min("seconds").alias("started"), F.max("seconds").alias("ended"), F.count(F.lit(1)).alias("events"),
        F.min_by("current_url", F.struct("seconds", "_id")).alias("landing_url"),
        F.max(F.coalesce(F.col("collection") == CHECKOUT, F.lit(False))).alias("converted"),
        *sums,
    )
    in_time = Window.partitionBy("device_id").orderBy("slot")
    begins = F.col("started") - F.lag("ended").over(in_time) > gap_seconds
    return slots.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("long")).withColumn(
        "visit", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("begins")


def visitor_sessions(raw: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit: a device's events without a pause of more than ``gap_seconds``.

    Events without a device or a readable time belong to no visit.
    """
    events = unique_events(raw, "device_id", "product_id", "current_url", "collection")
    slots = visit_slots(events, gap_seconds, F.collect_set("product_id").alias("seen"))
    # one row per product seen in a stretch; the first stands for the stretch's events, which are counted already
    products = slots.select("*", F.posexplode_outer("seen").alias("nth", "product_id"))
    first = F.coalesce(F.col("nth") == 0, F.lit(True))
    return products.groupBy("device_id", "visit").agg(
        F.timestamp_seconds(F.min("started")).alias("started_at"), F.timestamp_seconds(F.max("ended")).alias("ended_at"),
        F.sum(F.when(first, F.col("events"))).alias("events"), F.count_distinct("product_id").alias("products"),
        F.min_by("landing_url", "slot").alias("landing_url"), F.max("converted").alias("converted"),
    ).drop("visit")


def search_text(key_search: Column) -> Column:
    """A search as typed, in lower case and with single spaces; NULL without a visible character."""
    text = F.regexp_replace(F.regexp_replace(F.lower(key_search), r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", " ")
    return F.when(text != "", text)


def search_terms_to_purchase(raw: DataFrame) -> DataFrame:
    """Per search text: its searches, and the product views and checkouts that follow them.

    An event follows the latest search on its device at or before its own
    time, so it counts for one search at most.  Of several searches in one
    second the one with the greatest ``_id`` counts as the latest.
    """
    events = unique_events(raw, "device_id", "collection", "key_search").withColumn(
        "search_text", F.when(F.col("collection") == SEARCH, search_text(F.col("key_search")))
    )
    searches = events.where(F.col("search_text").isNotNull()).groupBy("search_text").agg(F.count(F.lit(1)).alias("searches"))
    views, checkouts = F.col("collection") == PRODUCT_VIEW, F.col("collection") == CHECKOUT
    moments = on_device(events).where(F.col("search_text").isNotNull() | views | checkouts).groupBy("device_id", "seconds").agg(
        F.max_by("search_text", F.when(F.col("search_text").isNotNull(), F.col("_id"))).alias("search_text"),
        F.count_if(views).alias("views"), F.count_if(checkouts).alias("checkouts"),
    )
    followed = carry_forward(moments, ["device_id"], "search_text").groupBy("search_text").agg(
        F.sum("views").alias("views"), F.sum("checkouts").alias("checkouts")
    )
    none = F.lit(0).cast("long")
    return searches.join(followed, "search_text", "left").select(
        "search_text", "searches", F.coalesce("views", none).alias("views"), F.coalesce("checkouts", none).alias("checkouts")
    )


def recommendation_performance(raw: DataFrame) -> DataFrame:
    """Per position in the recommendation box: shown, noticed, clicked, and what the clicks later sell.

    A sales line belongs to the latest click on its product on its device, at
    or before the checkout; of several clicks in one second, to the one with
    the greatest ``_id``.
    """
    events = unique_events(raw, "device_id", "collection", "recommendation_clicked_position",
                           "recommendation_product_position", "recommendation_product_id").where(
        F.col("collection").isin(*[RECOMMENDATION + step for step in ("visible", "noticed", "clicked")])
    )
    clicked = F.col("collection") == RECOMMENDATION + "clicked"
    digits = parsing.wrapped_or_bare_digits(
        F.when(clicked, F.col("recommendation_clicked_position")).otherwise(F.col("recommendation_product_position"))
    )
    events = events.withColumn("position", parsing.digits_to_long(digits))
    steps = events.groupBy("position").agg(
        F.count_if(F.col("collection") == RECOMMENDATION + "visible").alias("shown"),
        F.count_if(F.col("collection") == RECOMMENDATION + "noticed").alias("noticed"),
        F.count_if(clicked).alias("clicked"), F.lit(0).cast("long").alias("sold_lines"),
        F.lit(None).cast("decimal(38,10)").alias("revenue"),
    )
    clicks = on_device(events).where(clicked & F.col("recommendation_product_id").isNotNull()).select(
        "device_id", F.col("recommendation_product_id").alias("product"), "seconds", "_id",
        F.struct("position").alias("click"), F.lit(0).alias("line"), F.lit(None).cast("decimal(38,10)").alias("line_total"),
    )
    lines = sales_lines(raw, carry={"device_id": F.col("event_device_id"), "seconds": F.col("event_seconds")})
    sold = on_device(lines).where("product_key >= 0").select(
        "device_id", F.col("product_key").cast("string").alias("product"), "seconds", F.lit(None).cast("string").alias("_id"),
        F.lit(None).cast("struct<position:bigint>").alias("click"), F.lit(1).alias("line"), "line_total",
    )
    moments = clicks.unionByName(sold).groupBy("device_id", "product", "seconds").agg(
        F.max_by("click", "_id").alias("click"), F.sum("line").alias("sold_lines"), F.sum("line_total").alias("revenue")
    )
    earned = carry_forward(moments, ["device_id", "product"], "click").where("click is not null").groupBy(
        F.col("click.position").alias("position")
    ).agg(F.sum("sold_lines").alias("sold_lines"), F.sum("revenue").alias("revenue"))
    none = F.lit(0).cast("long")
    unseen = earned.select("position", none.alias("shown"), none.alias("noticed"), none.alias("clicked"), "sold_lines", "revenue")
    totals = steps.unionByName(unseen).groupBy("position").agg(
        *[F.sum(c).alias(c) for c in ("shown", "noticed", "clicked", "sold_lines", "revenue")]
    )
    return totals.select(
        "position", "shown", "noticed", "clicked",
        F.when(F.col("shown") > 0, F.col("clicked") / F.col("shown")).alias("click_rate"), "sold_lines",
        money(F.col("revenue")).alias("revenue_usd"),
    )


def abandoned_carts(raw: DataFrame) -> DataFrame:
    """Each device's last filled cart, if no checkout came at the same time or later.

    One aggregation keeps, per device, the latest cart (ties: the greatest
    ``_id``) and the time of the latest checkout; only the carts that stay are
    priced.
    """
    events = on_device(raw.select(
        "_id", parsing.event_seconds(F.col("time_stamp")).alias("seconds"), "device_id", "email_address", "cart_products", "collection"
    ))
    bought = F.coalesce(F.col("collection") == CHECKOUT, F.lit(False))
    has_cart = ~bought & (F.size(F.coalesce("cart_products", F.array())) > 0)
    latest = events.where(bought | has_cart).groupBy("device_id").agg(
        F.max(F.when(bought, F.col("seconds"))).alias("bought"),
        F.max_by(F.struct("_id", "seconds", "email_address", "cart_products"), F.when(has_cart, F.struct("seconds", "_id"))).alias("cart"),
    )
    left = latest.where(F.col("cart").isNotNull() & (F.col("bought").isNull() | (F.col("bought") < F.col("cart.seconds"))))
    items = left.select("device_id", "cart", F.posexplode("cart.cart_products").alias("pos", "item"))
    priced = items.select("device_id", *[c.alias(name) for name, c in item_columns(F.col("item")).items()]).join(
        F.broadcast(rate_table(raw.sparkSession)), "currency", "left"
    )
    total = line_total(F.col("price"), F.col("amount"), F.col("usd_rate_exact"))
    values = priced.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("items"), money(F.sum(total)).alias("value_usd"), F.count_if(total.isNull()).alias("unpriced_items")
    )
    return left.join(values, "device_id").select(
        "device_id", F.col("cart._id").alias("event_id"), F.timestamp_seconds("cart.seconds").alias("left_at"),
        F.col("cart.email_address").alias("email_address"), "items", "value_usd", "unpriced_items",
    )
