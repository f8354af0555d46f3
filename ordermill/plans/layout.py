"""Names of the tables the jobs maintain inside a ``TableStore``."""

BATCH_STAGING = "staging/raw_orders_batch"
STREAM_STAGING = "staging/raw_orders_streaming"
UPLOAD_STAGING = "staging/raw_orders_uploads"
EVENT_REJECTS = "staging/event_rejects"
RECOVERED_MESSAGES = "ops/recovered_messages"
REPLAYED_ROWS = "ops/replayed_rows"

UPLOAD_LEDGER = "ops/upload_ledger"
UPLOAD_MERGES = "ops/upload_merges"
UPLOAD_VERDICTS = "ops/upload_verdicts"
QUARANTINE = "ops/upload_quarantine"

LOOKUP_LOG = "serving/order_lookup_log"
STREAM_REJECT_COUNTS = "monitoring/stream_reject_counts"
STREAM_STAGING_COUNTS = "monitoring/stream_staging_counts"

ORDERS_ENRICHED = "curated/orders_enriched"
ORDER_STATUS_HISTORY = "curated/order_status_history"
DAILY_SALES_BY_REGION = "curated/daily_sales_by_region"
TOP_PRODUCTS_BY_REVENUE = "curated/top_products_by_revenue"
CUSTOMER_LIFETIME_VALUE = "curated/customer_lifetime_value"
DIM_CUSTOMER = "marts/dim_customer"
DIM_PRODUCT = "marts/dim_product"
FACT_ORDERS = "marts/fact_orders"
AGG_DAILY_SALES = "marts/agg_daily_sales"
