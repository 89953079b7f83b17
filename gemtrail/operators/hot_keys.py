"""Joins in which no key, however common, gathers its rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1_000  # a key with more than one in this many rows is hot, so there are fewer hot keys than this
SALTS = 1 << 20


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], counted: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` to ``table``, which holds at most one row per key.

    The hot keys' table rows are broadcast: fewer than HOT_SHARE, whatever the
    data's size. The other keys shuffle, each with few rows; rows of hot keys
    and of NULL keys are dealt over all tasks, as they need no partner there.
    Hot keys are found by counting ``counted``, by default ``rows`` itself:
    name a stored or plainly scanned table with the same keys where ``rows`` is
    costly to compute.
    """
    counted = rows if counted is None else counted
    values = [c for c in table.columns if c not in keys]
    counts = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counted.agg(F.count(F.lit(1))).scalar()
    hot_keys = counts.where(F.col("_n") * HOT_SHARE > total).select(*keys)
    packed = table.select(*keys, F.struct(*values).alias("_found"))
    hot_rows = packed.join(F.broadcast(hot_keys), keys, "left_semi").withColumnRenamed("_found", "_hot")
    hot = hot_keys.join(F.broadcast(hot_rows), keys, "left").withColumn("_is_hot", F.lit(True))
    first = rows.join(F.broadcast(hot), keys, "left")
    settled = F.coalesce("_is_hot", F.lit(False))
    for key in keys:
        settled = settled | F.col(key).isNull()
    salt = F.when(settled, 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS))).otherwise(F.lit(0).cast("bigint"))
    both = first.withColumn("_salt", salt).join(
        packed.withColumn("_salt", F.lit(0).cast("bigint")), [*keys, "_salt"], "left"
    )
    found = F.coalesce("_hot", "_found")
    return both.select(*rows.columns, *[found[c].alias(c) for c in values])
