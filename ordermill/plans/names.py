"""SQL names for the tables of a store: ``staging.raw_orders_batch``, ``marts.fact_orders`` and so on."""

from __future__ import annotations

from ordermill.plans import layout as L
from ordermill.plans.staging import STAGING_TABLES
from ordermill.plans.uploads import upload_partitions
from ordermill.schema import CANONICAL, CANONICAL_COLUMNS
from ordermill.sinks.tables import TableStore

NAMED_TABLES = (
    *STAGING_TABLES, L.ORDERS_ENRICHED, L.DAILY_SALES_BY_REGION, L.TOP_PRODUCTS_BY_REVENUE, L.CUSTOMER_LIFETIME_VALUE,
    L.DIM_CUSTOMER, L.DIM_PRODUCT, L.FACT_ORDERS, L.AGG_DAILY_SALES,
)
#: Tables that tell which files of the upload staging table count.
_UPLOAD_LISTS = (L.UPLOAD_LEDGER, L.UPLOAD_MERGES)


def sql_name(table: str) -> str:
    """``layer.table`` for ``layer/table``."""
    return table.replace("/", ".")


def name_table(store: TableStore, table: str) -> None:
    """Make a table readable in SQL by its name.

    Pass this to a ``TableStore`` as ``on_change``: every write that replaces a table's files then points
    its name at the new ones.  The names are views of the session's catalogue; with a shared catalogue
    other sessions see them too.
    """
    table = L.UPLOAD_STAGING if table in _UPLOAD_LISTS else table
    if table not in NAMED_TABLES:
        return
    columns = ", ".join(CANONICAL_COLUMNS) if table in STAGING_TABLES else "*"
    query = f"SELECT {columns} FROM parquet.`{store.current(table) or store.path(table)}`"
    if table == L.UPLOAD_STAGING:
        partitions = upload_partitions(store)
        query = f"{query} WHERE {partitions}" if partitions else _no_rows()
    layer = table.split("/")[0]
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{store.path(layer)}'")
    store.spark.sql(f"CREATE OR REPLACE VIEW {sql_name(table)} AS {query}")


def _no_rows() -> str:
    """A query for the staging columns without a row."""
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in CANONICAL.fields)
    return f"SELECT {columns} WHERE false"
