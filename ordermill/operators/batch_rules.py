"""Batch route rules and the audit of the source table's declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schema import SNAPSHOT, STATUSES


def quality_condition():
    """Non-null order_id, quantity > 0, unit_price >= 0; a NULL fails its rule."""
    return (
        F.col("order_id").isNotNull()
        & F.coalesce(F.col("quantity") > 0, F.lit(False))
        & F.coalesce(F.col("unit_price") >= 0, F.lit(False))
    )


def batch_quality_filter(snapshot: DataFrame) -> DataFrame:
    """Keep snapshot rows passing the three quality rules, silently dropping the rest."""
    return snapshot.filter(quality_condition())


# Declared length limits of the source table's text columns.
LENGTH_LIMITS = (
    ("order_id", 36), ("customer_id", 36), ("product_id", 36),
    ("order_status", 20), ("region", 20),
)


def constraint_audit(snapshot: DataFrame) -> DataFrame:
    """Violations of each declared constraint of the source orders table, one row per rule.

    All rule counts come from one pass; key uniqueness needs a second
    aggregation by order_id, combined map-side so a hot id costs one row per
    task.  Rules with no violations report 0.
    """
    counts = [
        F.count_if(F.col(f.name).isNull()).alias(f"{f.name}_not_null") for f in SNAPSHOT.fields
    ] + [
        F.count_if(F.col("quantity") <= 0).alias("quantity_positive"),
        F.count_if(F.col("unit_price") < 0).alias("unit_price_nonnegative"),
        F.count_if(~F.col("order_status").isin(*STATUSES)).alias("status_domain"),
    ] + [
        F.count_if(F.char_length(c) > limit).alias(f"{c}_length") for c, limit in LENGTH_LIMITS
    ]
    per_rule = snapshot.agg(*counts)
    repeats = (
        snapshot.filter(F.col("order_id").isNotNull())
        .groupBy("order_id").count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("order_id_unique"))
    )
    rules = per_rule.columns
    stacked = F.expr(
        "stack({n}, {pairs}) as (rule, violations)".format(
            n=len(rules), pairs=", ".join(f"'{r}', cast(`{r}` as bigint)" for r in rules)
        )
    )
    unique_rule = repeats.select(
        F.lit("order_id_unique").alias("rule"), F.col("order_id_unique").cast("bigint").alias("violations")
    )
    return unique_rule.unionByName(per_rule.select(stacked))
