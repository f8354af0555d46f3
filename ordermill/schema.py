"""Schemas and fixed domains shared by every route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The order statuses the source database allows; compared case-sensitively.
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")

# Keys every order message must carry (a null value counts as present).
EVENT_REQUIRED_KEYS = (
    "order_id", "customer_id", "product_id", "quantity",
    "unit_price", "order_status", "region", "event_timestamp",
)

# Columns every uploaded CSV header must name.
UPLOAD_REQUIRED_COLUMNS = (
    "order_id", "customer_id", "product_id", "quantity", "unit_price",
    "order_status", "region", "created_at", "updated_at",
)

# The source database table as a full read returns it.
SNAPSHOT = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("order_status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("region", T.StringType()),
])

# Messages as the order topic delivers them.
MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# What the writer of the lookup logs: which batch handled a message, and when that could be read.
LOOKUP_COMMITS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# One row per write notification of the upload bucket.
UPLOAD_OBJECTS = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(10, 2)),
])

# The canonical order row shared by the three staging tables, the curated
# orders and the fact table.  Column order is fixed: every producer emits it.
PRICE = T.DecimalType(18, 6)
MONEY = T.DecimalType(18, 2)
CANONICAL = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", PRICE),
    T.StructField("order_total", MONEY),
    T.StructField("order_status", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL.fields)

# Lookup rows: key customer_id#yyyy-MM-dd and five text cells.
LOOKUP_CELLS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("order_total", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("region", T.StringType()),
])


def conform(df: DataFrame, schema: T.StructType = CANONICAL) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    Binding by name (never by position) keeps a reordered producer from
    silently swapping columns; the casts are exact widenings for every
    producer in this package, so money stays decimal and dates stay dates.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
