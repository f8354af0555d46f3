"""Rebuild the curated and mart tables from the three staging tables.

``orders_enriched`` is computed once, written, and every derived table is
computed from the written copy, so the unify-and-rank shuffle happens once
per refresh and the lineage of the marts starts at a stored table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import models as M
from ordermill.operators.dedup import CURATED_VERSION_ORDER, latest_per_key
from ordermill.plans import layout as L
from ordermill.plans.uploads import read_upload_staging
from ordermill.schema import CANONICAL
from ordermill.sinks.tables import TableStore


def staged_orders(store: TableStore) -> DataFrame:
    """Bag union of the three staging tables."""
    return M.union_staging(
        store.read(L.BATCH_STAGING, CANONICAL),
        store.read(L.STREAM_STAGING, CANONICAL),
        read_upload_staging(store),
    )


def write_orders_enriched(store: TableStore) -> DataFrame:
    """Replace the curated orders table from staging; returns the stored table."""
    return store.replace(M.orders_enriched(staged_orders(store)), L.ORDERS_ENRICHED)


def read_orders_enriched(store: TableStore) -> DataFrame:
    return store.read(L.ORDERS_ENRICHED, CANONICAL)


def refresh_models(store: TableStore, catalog: DataFrame) -> DataFrame:
    """Write the eight curated and mart tables; returns (table_name, row_count) per table.

    Order matters: orders_enriched first, customer_lifetime_value before
    dim_customer.  Each write replaces its table whole.
    """
    curated = write_orders_enriched(store)
    written = {L.ORDERS_ENRICHED: curated}
    written[L.DAILY_SALES_BY_REGION] = store.replace(M.daily_sales_by_region(curated), L.DAILY_SALES_BY_REGION)
    written[L.TOP_PRODUCTS_BY_REVENUE] = store.replace(
        M.top_products_by_revenue(M.product_revenue(curated)), L.TOP_PRODUCTS_BY_REVENUE
    )
    lifetime = store.replace(M.customer_lifetime_value(curated), L.CUSTOMER_LIFETIME_VALUE)
    written[L.CUSTOMER_LIFETIME_VALUE] = lifetime
    written[L.DIM_CUSTOMER] = store.replace(M.dim_customer(lifetime), L.DIM_CUSTOMER)
    written[L.DIM_PRODUCT] = store.replace(M.dim_product(catalog), L.DIM_PRODUCT)
    written[L.FACT_ORDERS] = store.replace(M.fact_orders(curated), L.FACT_ORDERS)
    written[L.AGG_DAILY_SALES] = store.replace(M.agg_daily_sales(curated), L.AGG_DAILY_SALES)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.split("/")[-1]).alias("table_name"), "row_count"
        )
        for name, df in written.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def merge_orders_enriched(store: TableStore, increment: DataFrame) -> DataFrame:
    """Upsert newly staged rows into the stored curated table by order_id.

    Each stored row competes with the new rows of its order under the curated
    ranking; an order without new rows keeps its own.  One ranking of both
    does that in a single shuffle of one row per order and the new rows,
    while a rebuild would read and rank every version ever staged.  The
    result is written as the table's new snapshot.
    """
    current = read_orders_enriched(store)
    contested = current.unionByName(increment.select(*current.columns))
    return store.replace(latest_per_key(contested, "order_id", CURATED_VERSION_ORDER), L.ORDERS_ENRICHED)


def incremental_orders_enriched(store: TableStore, cutoff: datetime) -> DataFrame:
    """Build the curated table from staging rows before ``cutoff``, then merge the rest."""
    staged = staged_orders(store)
    before = F.col("ingested_at") < F.lit(cutoff)
    store.replace(M.orders_enriched(staged.filter(before)), L.ORDERS_ENRICHED)
    return merge_orders_enriched(store, staged.filter(~F.coalesce(before, F.lit(False))))
