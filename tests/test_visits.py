"""Visits, searches, recommendations, carts and related products, with one device that holds most events."""

from __future__ import annotations

import datetime
import random

from gemtrail.operators import related
from gemtrail.operators.visits import (
    abandoned_carts, recommendation_performance, search_terms_to_purchase, search_text, visitor_sessions,
)
from pyspark.sql import functions as F

DAY = 86_400


def seconds(row: dict) -> int | None:
    text = row["time_stamp"]
    return int(text.split('"')[3]) if text.startswith("{") else None


def distinct(rows: list[dict]) -> list[dict]:
    return list({r["_id"]: r for r in rows}.values())


def test_search_text_is_tidied(spark):
    texts = ["  Gold\t　 Ring ", " ", "", None, "Náušnice"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(search_text(F.col("t"))).collect()] == ["gold ring", None, None, None, "náušnice"]
