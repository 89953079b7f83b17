"""Fact tables: the order fact as the model defines it, and the summable sales lines.

The order fact repeats a checkout once per matching dimension row and per
option tuple of its product, so summing it overstates revenue.  The sales
lines hold one row per purchased cart item (or per checkout with an empty
cart) and are what every revenue report sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemtrail.functions import parsing
from gemtrail.functions.currency import RATE_DECIMAL, rate_table
from gemtrail.operators.hot_keys import look_up
from gemtrail.operators.staging import UNKNOWN, filter_checkouts
from gemtrail.session import spread, stored

# Exact money types of price (to 4 places) and amount; their product with a rate fits decimal(38,10).
# The first pair leaves room for high prices, the second for large amounts.
PRICE_AND_AMOUNT = [
    (T.DecimalType(20, 4), T.DecimalType(8, 0)),
    (T.DecimalType(14, 4), T.DecimalType(14, 0)),
]
LINE_TOTAL = T.DecimalType(38, 10)
MONEY = T.DecimalType(38, 2)
# Types for any other size: the rate counts in millionths, so every step keeps the price's 4 places exactly.
WIDE_PRICE = T.DecimalType(36, 4)
WIDE_FACTOR = T.DecimalType(20, 0)


def _wide_total(price: Column, amount: Column, rate: Column) -> Column:
    """The same total for numbers of any size; NULL beyond 28 digits before the decimal point."""
    millionths = (rate * 1_000_000).cast(WIDE_FACTOR)
    product = F.try_multiply(price.try_cast(WIDE_PRICE), amount.try_cast(WIDE_FACTOR))
    text = F.try_multiply(product, millionths).cast("string")
    digits = F.lpad(F.regexp_replace(text, "[-.]", ""), 38, "0")
    total = F.concat(F.substring(digits, 1, 28), F.lit("."), F.substring(digits, 29, 10))
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), total).try_cast(LINE_TOTAL)


def line_total(price: Column, amount: Column, exact_rate: Column) -> Column:
    """price rounded to 4 places x amount x rate, exact; NULL without a rate.

    A total of over 28 digits before the decimal point is NULL too, so that one
    absurd event cannot stop every report; ``out_of_range_lines`` lists such lines.
    """
    rate = exact_rate.cast(RATE_DECIMAL)
    exact = [(price.try_cast(p) * amount.try_cast(a) * rate).cast(LINE_TOTAL) for p, a in PRICE_AND_AMOUNT]
    nothing = F.when(rate.isNotNull() & ((amount == 0) | (rate == 0)), F.lit(0).cast(LINE_TOTAL))
    return F.coalesce(*exact, nothing, _wide_total(price, amount, rate))


def money(total: Column) -> Column:
    """Round an exact sum half-up to 2 places; a missing sum is 0."""
    return F.coalesce(F.round(total, 2).cast(MONEY), F.lit(0).cast(MONEY))


def out_of_range_lines(lines: DataFrame) -> DataFrame:
    """Sales lines that have a rate but no total, as it is too large for the money type."""
    return lines.where(F.col("usd_conversion_rate").isNotNull() & F.col("line_total").isNull()).select(
        "event_id", "line_number", "product_key", "price", "currency", "amount"
    )


def item_columns(item: Column) -> dict[str, Column]:
    """Product id, price, currency and amount of a cart item (unreadable: -1, 0, 'Unknown' and 0)."""
    def number(field: str, default: int) -> Column:
        return F.coalesce(parsing.digits_to_long(parsing.wrapped_or_bare_digits(item[field])), F.lit(default).cast("bigint"))

    return {
        "product_key": number("product_id", -1), "price": parsing.price_decimal_comma(item["price"]),
        "currency": F.coalesce(item["currency"], F.lit(UNKNOWN)), "amount": number("amount", 0),
    }


def sales_lines(
    raw: DataFrame,
    rates: DataFrame | None = None,
    carry: dict[str, Column] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """One row per purchased cart item, or one event row for a checkout with an empty cart.

    Cart items read their product id and amount from bare digits or from
    ``$numberInt``/``$numberLong`` wrappers (unreadable: -1 and 0).  Prices
    use the decimal-comma reading.  The rate table has 36 rows, so it is
    broadcast; nothing else shuffles except the de-duplication of event
    copies, done on the narrow exploded line rows (partial aggregation
    combines copies map-side).

    ``carry`` adds event-level columns (name -> expression over the event
    row, which may use the cart ``item`` struct and its 0-based ``pos``) so
    that reports needing other event fields do not join back to the events.
    ``dedupe=False`` skips the ``_id`` de-duplication for inputs that are
    already unique (a stream de-duplicated with checkpointed state).
    """
    carry = carry or {}
    spark = raw.sparkSession
    rates = rates if rates is not None else rate_table(spark)
    events = filter_checkouts(raw).select(
        F.col("_id").alias("event_id"),
        parsing.wrapped_or_bare_digits(F.col("order_id")).alias("order_id"),
        F.coalesce(F.col("product_id"), F.lit(-1)).cast("bigint").alias("event_product"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("event_amount"),
        F.col("price").alias("event_price"),
        F.col("currency").alias("event_currency"),
        F.coalesce(F.col("user_id_db"), F.lit(UNKNOWN)).alias("user_key"),
        F.coalesce(F.col("ip"), F.lit(UNKNOWN)).alias("location_key"),
        F.coalesce(F.col("device_id"), F.lit(UNKNOWN)).alias("device_key"),
        parsing.epoch_to_date(parsing.number_int_digits(F.col("time_stamp"))).alias("order_date"),
        parsing.event_seconds(F.col("time_stamp")).alias("event_seconds"),
        F.col("device_id").alias("event_device_id"),
        F.col("cart_products"),
        F.col("option").alias("event_option"),
        F.col("utm_source").alias("event_utm_source"),
        F.col("utm_medium").alias("event_utm_medium"),
        F.col("store_id").alias("event_store_id"),
    )
    # NULL or empty cart: one event row at position 0; otherwise one row per item from 1.
    items = F.when(F.size(F.coalesce(F.col("cart_products"), F.array())) > 0, F.col("cart_products"))
    exploded = events.select("*", F.posexplode_outer(items).alias("pos", "item"))
    is_item = F.col("item").isNotNull() | F.col("pos").isNotNull()
    of_item = item_columns(F.col("item"))
    of_event = {
        "product_key": F.col("event_product"), "price": parsing.price_decimal_comma(F.col("event_price")),
        "currency": F.coalesce("event_currency", F.lit(UNKNOWN)), "amount": F.col("event_amount"),
    }
    value = {name: F.when(is_item, of_item[name]).otherwise(of_event[name]).alias(name) for name in of_item}
    lines = exploded.select(
        "event_id",
        "order_id",
        F.when(is_item, F.col("pos") + 1).otherwise(F.lit(0)).cast("int").alias("line_number"),
        value["product_key"],
        "user_key",
        "location_key",
        "device_key",
        "order_date",
        value["price"],
        value["currency"],
        value["amount"],
        *[expr.alias(name) for name, expr in carry.items()],
    )
    if dedupe:
        # copies of an event give the same line rows, so de-duplicating the narrow line
        # rows by (event, line) equals de-duplicating the events without moving arrays
        lines = lines.dropDuplicates(["event_id", "line_number"])
    priced = lines.join(F.broadcast(rates), "currency", "left")
    return priced.select(
        "event_id", "order_id", "line_number", "product_key", "user_key", "location_key",
        "device_key", "order_date", "price", "currency", "amount", "usd_conversion_rate",
        line_total(F.col("price"), F.col("amount"), F.col("usd_rate_exact")).alias("line_total"),
        *carry.keys(),
    )


OPTION_TUPLE = ["alloy", "diamond", "option_label", "option_id", "value_label", "value_id",
                "quality", "quality_label"]

FACT_COLUMNS = [
    "order_line_key", "product_key", "user_key", "location_key", "device_key", "order_date",
    "viewing_product_id", "collect_id", "collection", "utm_source", "recommendation",
    "utm_medium", "show_recommendation", "is_paypal", "key_search", "price", "currency",
    "amount", *OPTION_TUPLE,
]


COPIES_AT_ONCE = 100  # copies of a fact row made from one array
TUPLES_AT_ONCE = 1_000  # option tuples of a product that are joined as one array, about
ROWS_AT_ONCE = 200_000  # fact rows that share one such array, about
ROWS_PER_TASK = 2_000_000  # fact rows that one task makes, about
TASKS_PER_DEALER = 20  # such tasks that get their checkouts and tuples from one task before them, about
SLICES_AT_ONCE = 50  # slices to which one task deals the same tuples


def product_option_tuples(checkouts: DataFrame) -> DataFrame:
    """Distinct option tuples per product over all staged checkouts.

    Each option element gives a tuple; a checkout with an empty option array
    gives one all-NULL tuple.
    """
    exploded = checkouts.select("product_id", F.explode_outer("option").alias("o"))
    return exploded.select(
        "product_id", *[F.col(f"o.{f}").alias(f) for f in OPTION_TUPLE]
    ).distinct()


def _key_counts(dim: DataFrame, key: str, alias: str) -> DataFrame:
    return dim.groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias(f"n_{alias}"))


def _fact_rows(
    checkouts: DataFrame,
    dim_product_df: DataFrame,
    dim_location_df: DataFrame,
    dim_device_df: DataFrame,
    dim_user_df: DataFrame,
) -> DataFrame:
    """The fact columns of each staged checkout, with ``copies``: how often its dimension rows repeat it.

    Each non-unique dimension is reduced to a count per key, so a join never
    multiplies rows, and common keys (product -1, 'Unknown') do not gather theirs.
    """
    rows = checkout_rows = spread(checkouts).select(
        F.col("product_id").alias("product_key"),
        F.col("user_id_db").alias("user_key"),
        F.col("ip").alias("location_key"),
        F.col("device_id").alias("device_key"),
        F.col("full_date").alias("order_date"),
        "viewing_product_id", "collect_id", "collection", "utm_source", "recommendation",
        "utm_medium", "show_recommendation", "is_paypal", "key_search", "price", "currency",
        "amount",
    )
    copies = F.lit(1).cast("bigint")
    for dim, column, key in [
        (dim_product_df, "product_id", "product_key"), (dim_location_df, "ip", "location_key"),
        (dim_device_df, "device_id", "device_key"), (dim_user_df, "user_id", "user_key"),
    ]:
        rows = look_up(rows, _key_counts(dim, column, key), [key], counted=checkout_rows)
        copies = copies * F.coalesce(F.col(f"n_{key}"), F.lit(1))
    return rows.withColumn("copies", copies)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Each row once per block of COPIES_AT_ONCE copies, with the block's number and its own ``copies``."""
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / COPIES_AT_ONCE))
    left = F.least(F.col("copies") - F.col("_block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE).cast("bigint"))
    return rows.withColumn("_block", F.explode(blocks)).withColumn("copies", left)


def _repeat(rows: DataFrame) -> DataFrame:
    """Each row ``copies`` times, in blocks, so that no task builds one array of all copies."""
    return _in_blocks(rows).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))


def _deal_to_slices(packed: DataFrame, tasks: int) -> DataFrame:
    """Each row once per slice from 0 to ``slices`` - 1.

    A common product's tuples go to very many slices, so ``tasks`` tasks share
    that work, in groups of SLICES_AT_ONCE slices.
    """
    last = F.col("slices") - 1
    step = F.lit(SLICES_AT_ONCE).cast("bigint")
    groups = packed.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("bigint"), last, step)))
    shared = groups.repartition(tasks, "product_key", "part", "_first")
    return shared.withColumn("slice", F.explode(F.sequence("_first", F.least(F.col("_first") + step - 1, last)))).drop("_first")


def fact_order(
    checkouts: DataFrame,
    dim_product_df: DataFrame,
    dim_location_df: DataFrame,
    dim_device_df: DataFrame,
    dim_user_df: DataFrame,
) -> DataFrame:
    """The order fact: each staged checkout repeated per matching dimension row and option tuple.

    The option tuples are de-duplicated per product before the join, which is
    what the model's final DISTINCT achieves (every row already carries its
    own random key).

    The fact has far more rows than its inputs: a product's checkouts times its
    tuples. So tasks are dealt by the fact rows that they will make, not by the
    size of what they read: a product's tuples come in parts, and each part goes
    to as many slices as its checkouts need.  The tasks that deal them out
    follow the fact's size too.
    """
    rows = stored(_fact_rows(checkouts, dim_product_df, dim_location_df, dim_device_df, dim_user_df), "fact_order")
    tuples = stored(product_option_tuples(checkouts).withColumnRenamed("product_id", "product_key"), "fact_order")
    per_product = rows.groupBy("product_key").agg(F.sum("copies").alias("copies")).join(
        tuples.groupBy("product_key").agg(F.count(F.lit(1)).alias("tuples")), "product_key"
    )
    total = per_product.agg(F.sum(F.col("copies") * F.col("tuples"))).first()[0] or 0
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-total // ROWS_PER_TASK))
    dealers = max(cores, -(-tasks // TASKS_PER_DEALER))

    parts = F.ceil(F.col("tuples") / TUPLES_AT_ONCE)
    slices = F.ceil(F.col("copies") * F.col("tuples") / parts / ROWS_AT_ONCE)
    sizes = per_product.select("product_key", parts.alias("parts"), slices.alias("slices"))

    place = ["product_key", "part", "slice"]
    part = F.pmod(F.xxhash64(*OPTION_TUPLE), F.col("parts")).alias("part")
    packed = tuples.join(sizes, "product_key").groupBy("product_key", part, "slices").agg(
        F.collect_list(F.struct(*OPTION_TUPLE)).alias("tuples")
    )
    packed = _deal_to_slices(packed, dealers).select(*place, "tuples")
    # the stored rows are numbered, so that equal checkouts go to different slices
    numbered = look_up(rows.withColumn("_row", F.monotonically_increasing_id()), sizes, ["product_key"], counted=rows)
    each_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    dealt = _in_blocks(numbered.repartition(dealers, "_row")).withColumn("part", each_part).withColumn(
        "slice", F.pmod(F.xxhash64("_row", "_block", "part"), F.col("slices"))
    )
    joined = dealt.repartition(tasks, *place).hint("merge").join(packed.repartition(tasks, *place), place)
    repeated = _repeat(joined).withColumn("tuple", F.explode("tuples")).select("*", "tuple.*")
    return repeated.select(F.expr("uuid()").alias("order_line_key"), *FACT_COLUMNS[1:])


def fact_row_counts(
    checkouts: DataFrame,
    dim_product_df: DataFrame,
    dim_location_df: DataFrame,
    dim_device_df: DataFrame,
    dim_user_df: DataFrame,
) -> DataFrame:
    """(price, currency, amount, rows): how many rows of the order fact each staged checkout gives."""
    rows = _fact_rows(checkouts, dim_product_df, dim_location_df, dim_device_df, dim_user_df)
    tuples = _key_counts(product_option_tuples(checkouts), "product_id", "product_key").withColumnRenamed("n_product_key", "tuples")
    counted = rows.join(tuples, "product_key", "left")
    return counted.select("price", "currency", "amount", (F.col("copies") * F.coalesce("tuples", F.lit(1))).alias("rows"))
