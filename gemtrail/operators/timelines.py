"""Event timelines: unique events with their time, and carrying the latest state forward along a timeline.

A busy device may hold a large share of all events. Its events are therefore
first summed per second, which Spark does before shuffling, and its timeline is
dealt to tasks by the day; only one row per day meets in the step across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemtrail.functions import parsing

DAY = 86_400


def unique_events(raw: DataFrame, *columns: str) -> DataFrame:
    """``_id``, ``seconds`` (event time, NULL if unreadable) and ``columns`` of each event; copies count once."""
    narrow = raw.select("_id", parsing.event_seconds(F.col("time_stamp")).alias("seconds"), *columns)
    return narrow.dropDuplicates(["_id"])


def carry_forward(moments: DataFrame, keys: list[str], state: str) -> DataFrame:
    """``moments`` with ``state`` as the latest one that is not NULL at or before each row's ``seconds``.

    ``moments`` has one row per ``keys`` (never NULL) and ``seconds``, so a
    day of a timeline has at most 86,400 rows.
    """
    dealt = moments.withColumn("_day", F.floor(F.col("seconds") / DAY))
    by_day = [*keys, "_day"]
    last_of_day = F.max_by(state, F.when(F.col(state).isNotNull(), F.col("seconds")))
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(*by_day).agg(last_of_day.alias("_last")).select(
        *by_day, F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried")
    )
    same_day = Window.partitionBy(*by_day).orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    filled = dealt.withColumn(state, F.last(state, ignorenulls=True).over(same_day)).join(carried, by_day)
    return filled.withColumn(state, F.coalesce(state, "_carried")).select(*moments.columns)
