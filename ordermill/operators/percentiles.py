"""Exact percentiles of groups of any size, none of which is ever whole in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values that differ only in so many low bits are ranked together.
LOW_BITS = 20


def ranked_values(rows: DataFrame, group: str, value: str, ranks: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Per ``group``: its number of rows ``n``, and the values that have certain ranks.

    ``value`` is a whole number, null values are left out.  ``ranks`` gives the rank for each output
    column (1 is the smallest value) as a function of ``n``.

    Equal values are counted before the shuffle.  The counts of wide ranges of values tell in which
    range a rank lies, and only that range is then put in order.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    counted = counted.withColumn("_range", F.shiftright("_value", LOW_BITS))
    upwards = Window.partitionBy(group).orderBy("_range")
    ranges = (
        counted.groupBy(group, "_range").agg(F.sum("_count").alias("_in_range"))
        .withColumn("_up_to", F.sum("_in_range").over(upwards))
        .withColumn("n", F.sum("_in_range").over(Window.partitionBy(group)))
    )
    asked = F.array(*(F.struct(F.lit(name).alias("name"), rank(F.col("n")).cast("bigint").alias("rank")) for name, rank in ranks.items()))
    asked = ranges.select(group, "_range", "n", "_up_to", (F.col("_up_to") - F.col("_in_range")).alias("_before"), F.explode(asked).alias("_asked"))
    asked = asked.where((F.col("_asked.rank") > F.col("_before")) & (F.col("_asked.rank") <= F.col("_up_to")))
    within = Window.partitionBy(group, "_range", "_asked.name").orderBy("_value")
    found = (
        counted.join(asked, [group, "_range"])
        .withColumn("_reached", F.col("_before") + F.sum("_count").over(within))
        .where((F.col("_reached") >= F.col("_asked.rank")) & (F.col("_reached") - F.col("_count") < F.col("_asked.rank")))
    )
    return found.groupBy(group).agg(
        F.max("n").alias("n"), *(F.max(F.when(F.col("_asked.name") == name, F.col("_value"))).alias(name) for name in ranks)
    )


def share(percent: int) -> Callable[[Column], Column]:
    """The rank of the least value that at least ``percent`` of all rows do not exceed."""
    return lambda n: F.floor((n * percent + 99) / 100)
