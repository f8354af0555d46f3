"""Sales with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.models import exclude_cancelled

DIMENSIONS = {"month": "all_months", "region": "all_regions", "category": "all_categories"}


def sales_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for every combination of month, region and category.

    A column that a subtotal runs over is null and its ``all_`` flag true; a null with a false flag
    is a value of its own.  Products missing from ``products`` have no category.  Orders are summed per
    customer before they are multiplied by the eight kinds of subtotals.
    """
    sales = exclude_cancelled(facts).join(products.select("product_id", "category"), "product_id", "left")
    summed = sales.groupBy(F.trunc("order_date", "month").alias("month"), "region", "category", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("order_total").alias("revenue")
    )
    return summed.cube(*DIMENSIONS).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()),
        F.sum("orders").cast("bigint").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
