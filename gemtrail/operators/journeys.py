"""Customers' ways to a purchase, over all their devices: campaigns that brought them, and what each purchase took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtrail.operators.facts import money, sales_lines
from gemtrail.operators.hot_keys import look_up
from gemtrail.operators.identities import event_identifiers, identifier_roots
from gemtrail.operators.staging import CHECKOUT, UNKNOWN
from gemtrail.operators.timelines import carry_forward, unique_events
from gemtrail.operators.visits import PRODUCT_VIEW, SEARCH, VISIT_GAP_SECONDS, search_text, visit_slots
from gemtrail.session import stored

IDENTIFIERS = ["device_id", "email_address", "user_id_db"]


def customer_events(raw: DataFrame, *columns: str) -> DataFrame:
    """Each event once, with its time and its ``customer``: the smallest identifier tied to it, or NULL."""
    events = unique_events(raw, *IDENTIFIERS, *columns).withColumn("node", F.get(event_identifiers(), 0))
    customers = identifier_roots(raw).withColumnRenamed("root", "customer")
    return stored(look_up(stored(events, "customer_events"), customers, ["node"]).drop("node"), "customer_events")


def campaign_attribution(raw: DataFrame) -> DataFrame:
    """Per campaign: its touches, and the sales lines that it brought first and last.

    A touch is an event with a campaign source.  A sales line counts for its
    customer's earliest and latest touch up to the checkout; without any, for
    the campaign 'Unknown'.
    """
    events = customer_events(raw, "utm_source", "utm_medium")
    medium = F.coalesce("utm_medium", F.lit(UNKNOWN)).alias("utm_medium")
    touch = F.when(F.col("utm_source").isNotNull(), F.struct("utm_source", medium))
    sold = sales_lines(raw).groupBy(F.col("event_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue")
    )
    known = events.select("_id", "seconds", "customer", touch.alias("touch")).join(sold, "_id", "left").where(
        "touch is not null or lines is not null"
    )
    known = stored(known, "campaign_attribution")
    placed = F.col("customer").isNotNull() & F.col("seconds").isNotNull()
    moments = known.where(placed).groupBy("customer", "seconds").agg(
        F.max_by("touch", F.when(F.col("touch").isNotNull(), F.col("_id"))).alias("last"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    firsts = known.where(placed & F.col("touch").isNotNull()).groupBy("customer").agg(
        F.min("seconds").alias("since"), F.min_by("touch", F.struct("seconds", "_id")).alias("first")
    )
    dated = stored(carry_forward(moments, ["customer"], "last").where("lines is not null"), "campaign_attribution")
    first = F.when(F.col("since") <= F.col("seconds"), F.col("first"))
    lines = look_up(dated, firsts, ["customer"]).select(first.alias("first"), "last", "lines", "revenue").unionByName(
        known.where(~placed & F.col("lines").isNotNull()).select(
            F.lit(None).cast(known.schema["touch"].dataType).alias("first"), F.lit(None).cast(known.schema["touch"].dataType).alias("last"), "lines", "revenue")
    )
    counts = ["touches", "first_lines", "first_revenue", "last_lines", "last_revenue"]

    def part(rows: DataFrame, campaign: str, **found) -> DataFrame:
        nobody = F.struct(F.lit(UNKNOWN).alias("utm_source"), F.lit(UNKNOWN).alias("utm_medium"))
        kinds = {name: "decimal(38,10)" if name.endswith("revenue") else "bigint" for name in counts}
        return rows.select(F.coalesce(campaign, nobody).alias("campaign"), *[found.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in counts])

    both = part(known.where("touch is not null"), "touch", touches=F.lit(1)).unionByName(
        part(lines, "first", first_lines=F.col("lines"), first_revenue=F.col("revenue"))
    ).unionByName(part(lines, "last", last_lines=F.col("lines"), last_revenue=F.col("revenue")))
    totals = both.groupBy("campaign").agg(*[F.sum(c).alias(c) for c in counts])

    def count(name: str):
        return F.coalesce(name, F.lit(0).cast("bigint")).alias(name)

    return totals.select(
        "campaign.utm_source", "campaign.utm_medium", count("touches"), count("first_lines"), money(F.col("first_revenue")).alias("first_revenue_usd"),
        count("last_lines"), money(F.col("last_revenue")).alias("last_revenue_usd"),
    )


def purchase_journeys(raw: DataFrame) -> DataFrame:
    """Per checkout: when its customer's journey began, and its visits, devices, viewed products and searches.

    A journey holds the customer's events since the checkout before, up to
    this one.  Checkouts in the same second share it.
    """
    events = customer_events(raw, "collection", "product_id", "key_search", "current_url").where(
        F.col("customer").isNotNull() & F.col("seconds").isNotNull()
    )
    bought = F.coalesce(F.col("collection") == CHECKOUT, F.lit(False))
    # carried forward along reversed time: the next checkout at or after each second
    moments = events.groupBy("customer", (-F.col("seconds")).alias("seconds")).agg(F.max(F.when(bought, F.col("seconds"))).alias("bought"))
    owned = carry_forward(moments, ["customer"], "bought").where("bought is not null").select(
        "customer", (-F.col("seconds")).alias("seconds"), "bought"
    )
    slots = visit_slots(unique_events(raw, "device_id", "current_url", "collection")).select("device_id", "slot", "visit")
    slot = F.floor(F.col("seconds") / VISIT_GAP_SECONDS)
    is_search = F.coalesce((F.col("collection") == SEARCH) & search_text(F.col("key_search")).isNotNull(), F.lit(False))
    viewed = F.when(F.col("collection") == PRODUCT_VIEW, F.col("product_id"))
    steps = events.groupBy("customer", "seconds", slot.alias("slot"), "device_id", viewed.alias("product")).agg(F.count_if(is_search).alias("searches"))
    rows = stored(steps.join(owned, ["customer", "seconds"]).join(slots, ["device_id", "slot"], "left"), "purchase_journeys")
    journey = ["customer", "bought"]
    totals = rows.groupBy(*journey).agg(F.min("seconds").alias("started"), F.sum("searches").alias("searches"))
    parts = F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("what"), F.lit(None).cast("bigint").alias("number")),
        F.struct(F.lit("visit").alias("kind"), F.when(F.col("visit").isNotNull(), F.col("device_id")).alias("what"), F.col("visit").alias("number")),
        F.struct(F.lit("product").alias("kind"), F.col("product").cast("string").alias("what"), F.lit(None).cast("bigint").alias("number")),
    ))
    distinct = rows.select(*journey, parts.alias("part")).where("part.what is not null").distinct().groupBy(*journey).agg(
        *[F.count_if(F.col("part.kind") == kind).alias(kind) for kind in ("device", "visit", "product")]
    )
    checkouts = events.where(bought).select(F.col("_id").alias("event_id"), "customer", F.col("seconds").alias("bought"))

    def count(name: str, alias: str):
        return F.coalesce(name, F.lit(0).cast("bigint")).alias(alias)

    return checkouts.join(totals.join(distinct, journey, "left"), journey).select(
        "event_id", F.col("customer").alias("customer_id"), F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("bought").alias("bought_at"),
        count("visit", "visits"), count("device", "devices"), count("product", "products_viewed"), "searches",
    )
