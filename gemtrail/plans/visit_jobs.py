"""Jobs about visitors and customers, each reading tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemtrail.operators import identities as I
from gemtrail.operators import journeys, related, visits
from gemtrail.plans.star import events


def visitor_sessions_at(spark: SparkSession, root: str) -> DataFrame:
    """Every visit: its length, the products seen, the landing page and whether it led to a checkout."""
    return visits.visitor_sessions(events(spark, root))


def search_terms_to_purchase_at(spark: SparkSession, root: str) -> DataFrame:
    """Which searches sell: product views and checkouts that follow each search text."""
    return visits.search_terms_to_purchase(events(spark, root))


def recommendation_performance_at(spark: SparkSession, root: str) -> DataFrame:
    """How each recommendation position performs, from being shown to sales."""
    return visits.recommendation_performance(events(spark, root))


def abandoned_carts_at(spark: SparkSession, root: str) -> DataFrame:
    """Carts that were left without a checkout, with their value, for reminders."""
    return visits.abandoned_carts(events(spark, root))


def customer_identities_at(spark: SparkSession, root: str) -> DataFrame:
    """Devices, user ids and email addresses that belong to one customer."""
    return I.customer_identities(events(spark, root))


def related_products_at(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the products that the same visitors viewed, best first."""
    return related.related_products(events(spark, root))


def campaign_attribution_at(spark: SparkSession, root: str) -> DataFrame:
    """Which campaigns first bring buyers, and which lead them to the purchase."""
    return journeys.campaign_attribution(events(spark, root))


def purchase_journeys_at(spark: SparkSession, root: str) -> DataFrame:
    """What each purchase took: time, visits, devices, viewed products and searches."""
    return journeys.purchase_journeys(events(spark, root))
