"""How customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.models import exclude_cancelled


def customer_cohorts(curated: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them ordered again how much later.

    Cancelled orders and those without customer or date are left out; months without orders are
    absent.  Orders are first summed per customer and month, so that the largest customer leaves one
    row per month and task before anything is shuffled.
    """
    orders = exclude_cancelled(curated).where("customer_id is not null and order_date is not null")
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")
    )
    dated = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = dated.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "orders", "revenue")
