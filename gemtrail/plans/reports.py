"""Revenue reports over the sales lines.

Every report sums ``line_total`` exactly as a decimal and rounds half-up
to cents once at the end, so results do not depend on partition order.
Reports that need a dimension attribute (product name, country, weekday,
alloy) first aggregate the lines by the dimension key, then join the
small per-key aggregate to a one-row-per-key lookup and aggregate again:
the join never sees the raw lines, so a hot product or address cannot
skew it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemtrail.functions import calendar as C
from gemtrail.operators.facts import MONEY, line_total, money
from gemtrail.operators.hot_keys import look_up
from gemtrail.operators.staging import UNKNOWN

def _score() -> Column:
    """Exact revenue for ranking; a group whose lines are all unpriced earns 0."""
    return F.coalesce(F.col("_revenue"), F.lit(0).cast(T.DecimalType(38, 10)))


def _line_measures() -> list[Column]:
    return [
        F.sum("line_total").alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("line_total").isNull()).alias("_unpriced"),
    ]


def rollup() -> list[Column]:
    return [
        F.sum("_revenue").alias("_revenue"),
        F.sum("_lines").alias("_lines"),
        F.sum("_unpriced").alias("_unpriced"),
    ]


def product_name_lookup(dim_product: DataFrame) -> DataFrame:
    """One name per product id: the smallest name other than 'Unknown', else 'Unknown'."""
    return dim_product.groupBy("product_id").agg(
        F.coalesce(
            F.min(F.when(F.col("product_name") != UNKNOWN, F.col("product_name"))), F.lit(UNKNOWN)
        ).alias("product_name")
    )


def country_lookup(dim_location: DataFrame) -> DataFrame:
    """One country per address: the smallest country_long other than 'Unknown', else 'Unknown'."""
    return dim_location.groupBy("ip").agg(
        F.coalesce(
            F.min(F.when(F.col("country_long") != UNKNOWN, F.col("country_long"))), F.lit(UNKNOWN)
        ).alias("country_name")
    )


def with_product_name(agg: DataFrame, dim_product: DataFrame) -> DataFrame:
    names = product_name_lookup(dim_product).withColumnRenamed("product_id", "product_key")
    return agg.join(names, "product_key", "left").withColumn(
        "product_name", F.coalesce("product_name", F.lit(UNKNOWN))
    )


def _with_country(agg: DataFrame, dim_location: DataFrame) -> DataFrame:
    countries = country_lookup(dim_location).withColumnRenamed("ip", "location_key")
    return agg.join(countries, "location_key", "left").withColumn(
        "country_name", F.coalesce("country_name", F.lit(UNKNOWN))
    )


def keep_top(df: DataFrame, score: str, n: int | None) -> DataFrame:
    """Rows whose ``score`` ranks among the ``n`` highest, ties at the boundary kept.

    The n-th highest score is found with a distributed top-n and applied as
    a scalar subquery, so no single task sees every row.
    """
    if n is None:
        return df
    if n <= 0:
        return df.limit(0)
    threshold = df.orderBy(F.col(score).desc()).limit(n).select(F.min(score)).scalar()
    return df.where(F.col(score) >= threshold)


def revenue_by_product(lines: DataFrame, dim_product: DataFrame, n: int | None = None) -> DataFrame:
    """US dollar revenue per product name, highest first; optionally the top ``n`` (ties kept)."""
    per_key = lines.groupBy("product_key").agg(*_line_measures())
    per_name = with_product_name(per_key, dim_product).groupBy("product_name").agg(*rollup())
    top = keep_top(per_name.withColumn("_score", _score()), "_score", n)
    return top.orderBy(F.col("_score").desc(), "product_name").select(
        "product_name",
        money(F.col("_revenue")).alias("revenue_usd"),
        F.col("_lines").alias("lines"),
        F.col("_unpriced").alias("unpriced_lines"),
    )


def month_label(order_date: Column) -> Column:
    """'yyyy-MM' of the order date, or 'Unknown' for an undated line."""
    return F.coalesce(C.year_month(order_date), F.lit(UNKNOWN))


def sales_by_month(lines: DataFrame) -> DataFrame:
    """US dollar revenue per calendar month of the order date, in time order, 'Unknown' last."""
    per_month = lines.groupBy(month_label(F.col("order_date")).alias("year_month")).agg(*_line_measures())
    return per_month.orderBy(F.col("year_month") == UNKNOWN, "year_month").select(
        "year_month",
        money(F.col("_revenue")).alias("revenue_usd"),
        F.col("_lines").alias("lines"),
        F.col("_unpriced").alias("unpriced_lines"),
    )


def sales_by_country(lines: DataFrame, dim_location: DataFrame) -> DataFrame:
    """US dollar revenue per country of the checkout address, with each country's share."""
    per_key = lines.groupBy("location_key").agg(*_line_measures())
    per_country = _with_country(per_key, dim_location).groupBy("country_name").agg(*rollup())
    total = per_country.select(F.sum("_revenue")).scalar()
    share = F.when(total != 0, _score().cast("double") / total.cast("double"))
    return per_country.orderBy(_score().desc(), "country_name").select(
        "country_name",
        money(F.col("_revenue")).alias("revenue_usd"),
        F.col("_lines").alias("lines"),
        share.alias("share"),
    )


def monthly_sales_by_country(lines: DataFrame, dim_location: DataFrame) -> DataFrame:
    """US dollar revenue per (month, country)."""
    per_key = lines.groupBy(
        month_label(F.col("order_date")).alias("year_month"), "location_key"
    ).agg(*_line_measures())
    per_pair = _with_country(per_key, dim_location).groupBy("year_month", "country_name").agg(*rollup())
    return per_pair.orderBy("year_month", "country_name").select(
        "year_month", "country_name",
        money(F.col("_revenue")).alias("revenue_usd"),
        F.col("_lines").alias("lines"),
    )


def top_products_by_country(
    lines: DataFrame, dim_location: DataFrame, dim_product: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` best-earning products per country (rank by unrounded revenue; ties kept)."""
    per_key = lines.groupBy("location_key", "product_key").agg(*_line_measures())
    named = with_product_name(_with_country(per_key, dim_location), dim_product)
    per_pair = named.groupBy("country_name", "product_name").agg(*rollup())
    w = Window.partitionBy("country_name").orderBy(_score().desc())
    ranked = per_pair.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "country_name", "product_name", money(F.col("_revenue")).alias("revenue_usd"), "rank"
    )


def revenue_by_currency(lines: DataFrame) -> DataFrame:
    """Per shop currency: lines, local-unit total, rate and US dollar revenue (NULL without a rate)."""
    native = F.col("price").try_cast(T.DecimalType(20, 4)) * F.col("amount").cast(T.DecimalType(20, 0))
    per = lines.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(native).alias("_native"),
        F.max("usd_conversion_rate").alias("usd_conversion_rate"),
        F.sum("line_total").alias("_revenue"),
    )
    return per.select(
        "currency",
        "lines",
        F.coalesce(F.col("_native").cast(T.DecimalType(38, 4)), F.lit(0).cast(T.DecimalType(38, 4)))
        .alias("native_total"),
        "usd_conversion_rate",
        F.when(F.col("usd_conversion_rate").isNotNull(), money(F.col("_revenue"))).alias("revenue_usd"),
    )


def sales_by_weekday(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """US dollar revenue per day of the week of the order date; undated lines under 'Unknown'."""
    per_day = lines.groupBy("order_date").agg(*_line_measures())
    days = dim_date.select(F.col("date").alias("order_date"), "day_of_week", "is_weekday_or_weekend")
    joined = per_day.join(days, "order_date", "left").select(
        F.coalesce("day_of_week", F.lit(UNKNOWN)).alias("day_of_week"),
        F.coalesce("is_weekday_or_weekend", F.lit(UNKNOWN)).alias("is_weekday_or_weekend"),
        "_revenue", "_lines", "_unpriced",
    )
    per = joined.groupBy("day_of_week", "is_weekday_or_weekend").agg(*rollup())
    return per.select(
        "day_of_week", "is_weekday_or_weekend",
        money(F.col("_revenue")).alias("revenue_usd"), F.col("_lines").alias("lines"),
    )


def sales_by_day(lines: DataFrame) -> DataFrame:
    """Daily US dollar revenue, lines and orders (distinct checkouts); NULL date as its own row."""
    per = lines.groupBy("order_date").agg(
        F.sum("line_total").alias("_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("event_id").alias("orders"),
    )
    return per.orderBy("order_date").select(
        "order_date", money(F.col("_revenue")).alias("revenue_usd"), "lines", "orders"
    )


def customer_revenue(lines: DataFrame) -> DataFrame:
    """Per customer: orders, lines, US dollar revenue and first and last order dates."""
    per = lines.groupBy("user_key").agg(
        F.count_distinct("event_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per.select(
        "user_key", "orders", "lines", money(F.col("_revenue")).alias("revenue_usd"),
        "first_order_date", "last_order_date",
    )


def sales_by_utm_source(lines: DataFrame) -> DataFrame:
    """Revenue per campaign source and medium of the checkout event.

    ``lines`` must carry ``utm_source`` and ``utm_medium`` (see ``sales_lines(carry=...)``).
    """
    per = lines.groupBy(
        F.coalesce("utm_source", F.lit(UNKNOWN)).alias("utm_source"),
        F.coalesce("utm_medium", F.lit(UNKNOWN)).alias("utm_medium"),
    ).agg(
        F.count_distinct("event_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("_revenue"),
    )
    return per.select("utm_source", "utm_medium", "orders", "lines",
                      money(F.col("_revenue")).alias("revenue_usd"))


def repeat_customers(lines: DataFrame) -> DataFrame:
    """Per month, signed-in buyers buying for the first time versus returning, with orders and revenue.

    Only dated lines of signed-in buyers (``user_key`` other than 'Unknown')
    count.  A buyer is 'new' in the month of their first dated order and
    'returning' in every later month with an order.  Lines are aggregated per
    (buyer, month) first, so the anonymous 'Unknown' key never reaches a join.
    """
    month = F.date_format(F.col("order_date"), "yyyy-MM")
    per_buyer_month = lines.where((F.col("user_key") != UNKNOWN) & F.col("order_date").isNotNull()).groupBy(
        "user_key", month.alias("year_month")
    ).agg(F.count_distinct("event_id").alias("_orders"), F.sum("line_total").alias("_revenue"))
    first = per_buyer_month.groupBy("user_key").agg(F.min("year_month").alias("_first"))
    typed = per_buyer_month.join(first, "user_key").withColumn(
        "buyer_type", F.when(F.col("year_month") == F.col("_first"), "new").otherwise("returning")
    )
    per = typed.groupBy("year_month", "buyer_type").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_orders").alias("orders"), F.sum("_revenue").alias("_revenue")
    )
    return per.select("year_month", "buyer_type", "buyers", "orders", money(F.col("_revenue")).alias("revenue_usd"))


def store_revenue_by_month(lines: DataFrame) -> DataFrame:
    """US dollar revenue, orders and lines per store and month of the order date.

    ``lines`` must carry ``store_id`` (see ``sales_lines(carry=...)``); a NULL
    store and an undated line go to 'Unknown'.
    """
    per = lines.groupBy(
        F.coalesce("store_id", F.lit(UNKNOWN)).alias("store_id"), month_label(F.col("order_date")).alias("year_month")
    ).agg(
        F.count_distinct("event_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("_revenue"),
    )
    return per.select("store_id", "year_month", "orders", "lines", money(F.col("_revenue")).alias("revenue_usd"))


def first_alloy_label(options: Column) -> Column:
    """value_label of the first option element whose option_label is exactly 'alloy'."""
    return F.get(F.filter(options, lambda o: o["option_label"] == "alloy"), 0)["value_label"]


ITEM_OPTIONS = T.ArrayType(
    T.StructType([T.StructField("option_label", T.StringType()), T.StructField("value_label", T.StringType())])
)


def line_alloy_label() -> Column:
    """Alloy label of a sales line: from the cart item's option JSON, or the event's options."""
    from_item = first_alloy_label(F.from_json(F.col("item.option"), ITEM_OPTIONS))
    from_event = first_alloy_label(F.col("event_option"))
    return F.when(F.col("item").isNotNull() | F.col("pos").isNotNull(), from_item).otherwise(from_event)


def revenue_by_alloy(lines: DataFrame, dim_alloy: DataFrame) -> DataFrame:
    """Revenue per (colour name, metal name) of each line's alloy option.

    ``lines`` must carry ``alloy_label`` (see ``line_alloy_label``).  A line
    without a label or with a label missing from the dimension goes to
    'Unknown'; a NULL metal name stays NULL.
    """
    per_label = lines.groupBy("alloy_label").agg(*_line_measures())
    alloys = dim_alloy.select(F.col("alloy_value").alias("alloy_label"), "color_name", "metal_name",
                              F.lit(True).alias("_hit"))
    joined = per_label.join(alloys, "alloy_label", "left").select(
        F.when(F.col("_hit").isNull(), F.lit(UNKNOWN)).otherwise(F.col("color_name")).alias("color_name"),
        F.when(F.col("_hit").isNull(), F.lit(UNKNOWN)).otherwise(F.col("metal_name")).alias("metal_name"),
        "_revenue", "_lines", "_unpriced",
    )
    per = joined.groupBy("color_name", "metal_name").agg(*rollup())
    return per.select("color_name", "metal_name", money(F.col("_revenue")).alias("revenue_usd"),
                      F.col("_lines").alias("lines"))


def dashboard_sales(
    lines: DataFrame, dim_product: DataFrame, dim_location: DataFrame, dim_alloy: DataFrame
) -> DataFrame:
    """Every sales line once, with the labels that the revenue reports give it, so that any sum is right.

    ``lines`` must be stored and carry ``utm_source``, ``utm_medium``,
    ``store_id`` and ``alloy_label`` (see ``sales_lines(carry=...)``).
    """
    names = product_name_lookup(dim_product).withColumnRenamed("product_id", "product_key")
    countries = country_lookup(dim_location).withColumnRenamed("ip", "location_key")
    alloys = dim_alloy.select(F.col("alloy_value").alias("alloy_label"), "color_name", "metal_name", F.lit(True).alias("known_alloy"))
    labelled = lines
    for table, key in ((names, "product_key"), (countries, "location_key"), (alloys, "alloy_label")):
        labelled = look_up(labelled, table, [key], counted=lines)

    def or_unknown(name: str) -> Column:
        return F.coalesce(name, F.lit(UNKNOWN)).alias(name)

    def of_alloy(name: str) -> Column:
        return F.when(F.col("known_alloy").isNull(), F.lit(UNKNOWN)).otherwise(F.col(name)).alias(name)

    return labelled.select(
        "event_id", "line_number", "order_date", month_label(F.col("order_date")).alias("year_month"), "product_key",
        or_unknown("product_name"), or_unknown("country_name"), of_alloy("color_name"), of_alloy("metal_name"), "store_id",
        or_unknown("utm_source"), or_unknown("utm_medium"), "user_key", "amount", "line_total",
    )


def report_reconciliation(
    lines: DataFrame, by_product: DataFrame, by_month: DataFrame, by_country: DataFrame
) -> DataFrame:
    """One row checking that the three reports hold the same revenue and lines as the sales lines.

    Each input is aggregated once to a single row (one small job each); the
    check is then assembled from those few numbers.
    """
    spark = lines.sparkSession
    base = lines.agg(money(F.sum("line_total")).alias("total"), F.count(F.lit(1)).alias("lines")).first()
    totals = {}
    for name, report in (("by_product", by_product), ("by_month", by_month), ("by_country", by_country)):
        totals[name] = report.agg(
            F.coalesce(F.sum("revenue_usd"), F.lit(0).cast(MONEY)).cast(MONEY).alias("usd"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.count(F.lit(1)).alias("rows"),
        ).first()
    consistent = all(
        t["lines"] == base["lines"] and abs(t["usd"] - base["total"]) <= t["rows"] * Decimal("0.005")
        for t in totals.values()
    )
    row = (base["total"], totals["by_product"]["usd"], totals["by_month"]["usd"], totals["by_country"]["usd"],
           base["lines"], consistent)
    return spark.createDataFrame(
        [row], "total_usd decimal(38,2), by_product decimal(38,2), by_month decimal(38,2), "
               "by_country decimal(38,2), lines bigint, consistent boolean")


def fact_inflation_audit(
    checkouts: DataFrame, fact_counts: DataFrame, lines: DataFrame, rates: DataFrame
) -> DataFrame:
    """One row comparing the order fact's rows and revenue with the sales lines.

    ``fact_counts`` says how many fact rows each checkout gives
    (``facts.fact_row_counts``), so the fact itself is never built: n rows of
    a checkout earn what one row of n times its amount would.
    """
    spark = lines.sparkSession
    priced = fact_counts.join(F.broadcast(rates.select("currency", "usd_rate_exact")), "currency", "left")
    fact_row = priced.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        money(F.sum(line_total(F.col("price"), F.col("amount") * F.col("rows"), F.col("usd_rate_exact")))).alias("usd"),
    ).first()
    checkout_rows = checkouts.agg(F.count(F.lit(1))).first()[0]
    lines_row = lines.agg(F.count(F.lit(1)).alias("rows"), money(F.sum("line_total")).alias("usd")).first()
    inflation = fact_row["rows"] / checkout_rows if checkout_rows else None
    return spark.createDataFrame(
        [(checkout_rows, fact_row["rows"], lines_row["rows"], fact_row["usd"], lines_row["usd"], inflation)],
        "checkout_rows bigint, fact_rows bigint, sales_rows bigint, fact_usd decimal(38,2), "
        "sales_usd decimal(38,2), inflation double",
    )
