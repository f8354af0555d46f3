"""Curated orders and the marts derived from them.

``orders_enriched`` unifies the three staging tables and keeps the most
recently *ingested* version of each order; every revenue summary then drops
cancelled orders.  Sums of money stay exact decimals; each aggregation is
combined map-side before its shuffle, so a customer holding a tenth of all
rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import CURATED_VERSION_ORDER, latest_per_key
from ordermill.schema import CANONICAL, conform


def union_staging(batch: DataFrame, streaming: DataFrame, uploads: DataFrame) -> DataFrame:
    """Bag union of the three staging tables, bound by column name and cast to canonical types."""
    return conform(batch).unionByName(conform(streaming)).unionByName(conform(uploads))


def orders_enriched(staged: DataFrame) -> DataFrame:
    """One row per order_id: the most recently ingested version (ties: every other column)."""
    return latest_per_key(conform(staged), "order_id", CURATED_VERSION_ORDER).select(
        *[f.name for f in CANONICAL.fields]
    )


def exclude_cancelled(curated: DataFrame) -> DataFrame:
    """Drop cancelled orders (exact 'CANCELLED'); a NULL status is dropped too."""
    return curated.filter(F.coalesce(F.col("order_status") != "CANCELLED", F.lit(False)))


def _sales(*keys: str):
    def measure(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("order_total").cast("decimal(28,2)").alias("revenue"),
        )
    return measure


def daily_sales_by_region(curated: DataFrame) -> DataFrame:
    """Orders, units and revenue per (order_date, region) of non-cancelled orders."""
    return _sales("order_date", "region")(exclude_cancelled(curated))


def agg_daily_sales(curated: DataFrame) -> DataFrame:
    """Orders, units and revenue per order_date of non-cancelled orders; quiet days are absent."""
    return _sales("order_date")(exclude_cancelled(curated))


def product_sales(curated: DataFrame) -> DataFrame:
    """Orders, units and revenue per product of non-cancelled orders."""
    return _sales("product_id")(exclude_cancelled(curated))


def product_revenue(curated: DataFrame) -> DataFrame:
    """Units and revenue per product of non-cancelled orders."""
    return product_sales(curated).select("product_id", "units", "revenue")


def top_products_by_revenue(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties by ascending product_id, NULL id last."""
    return revenue.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(n)


def customer_lifetime_value(curated: DataFrame) -> DataFrame:
    """Per customer of non-cancelled orders: orders, units, lifetime value, first and last order date."""
    return exclude_cancelled(curated).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("order_total").cast("decimal(28,2)").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def dim_customer(lifetime: DataFrame) -> DataFrame:
    """Customer dimension, copied from the lifetime-value table without units."""
    return lifetime.select(
        "customer_id", "first_order_date", "last_order_date", "order_count", "lifetime_value"
    )


def dim_product(catalog: DataFrame) -> DataFrame:
    """Product dimension: the catalogue as given; no product is invented from orders."""
    return catalog.select("product_id", "product_name", "category", "list_price")


def fact_orders(curated: DataFrame) -> DataFrame:
    """Fact table: every curated order, cancelled ones included, unchanged."""
    return curated.select(*[f.name for f in CANONICAL.fields])


def category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and paid revenue per catalogue category; unknown products fall in NULL.

    Sales are reduced to one row per product before the join, so the join
    sees at most one row per product on each side and the hot customer or
    product never meets the catalogue row by row.
    """
    per_product = exclude_cancelled(facts).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("order_total").alias("revenue"),
    )
    matched = per_product.join(products.select("product_id", "category"), "product_id", "left")
    return matched.groupBy("category").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def source_row_counts(batch: DataFrame, streaming: DataFrame, uploads: DataFrame) -> DataFrame:
    """Rows of each staging table as (source, order_count); an empty table reports 0."""
    def counted(df, label):
        return df.agg(F.count(F.lit(1)).alias("order_count")).select(
            F.lit(label).alias("source"), "order_count"
        )
    return counted(batch, "batch").unionByName(counted(streaming, "streaming")).unionByName(
        counted(uploads, "uploads")
    )
