"""Runnable jobs over a folder of raw tables, one function per job.

Every function takes ``(spark, folder)`` -- ``folder`` holds
``order_snapshot``, ``order_events``, ``upload_objects`` and
``product_catalog`` as ``<name>.parquet`` -- runs the job end to end in a
fresh workspace under the session's checkpoint folder, and returns the
resulting DataFrame (read back from storage when the job writes a table).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.timestamps import utc_date
from ordermill.operators import audits as A
from ordermill.operators import batch_rules as B
from ordermill.operators import csv_rules as C
from ordermill.operators import event_rules as E
from ordermill.operators import history as H
from ordermill.operators import models as M
from ordermill.operators.cube import sales_cube as _sales_cube
from ordermill.operators.customers import customer_cohorts as _customer_cohorts
from ordermill.operators.dedup import dedup_latest_update as _dedup
from ordermill.operators.enrich import batch_enrich as _batch_enrich
from ordermill.operators.enrich import lookup_rows as _lookup_rows
from ordermill.operators.latency import stream_lookup_latency as _stream_lookup_latency
from ordermill.plans import layout as L
from ordermill.plans.batch import batch_ingest as _batch_ingest, batch_staging_rows
from ordermill.plans.events import event_backfill as _event_backfill
from ordermill.plans.events import accepted_rows, rejected_messages, replay_rejects, stream_staging_rows
from ordermill.plans.names import NAMED_TABLES, name_table, sql_name
from ordermill.plans.staging import STAGING_TABLES, ensure_staging_tables, read_staging
from ordermill.plans.refresh import (
    incremental_orders_enriched,
    read_orders_enriched,
    refresh_models as _refresh_models,
    staged_orders,
    write_orders_enriched,
)
from ordermill.plans.uploads import (
    LEDGER_SCHEMA,
    merge_uploads,
    read_quarantine_log,
    read_upload_staging,
    read_verdicts,
    upload_ingest as _upload_ingest,
    upload_partition_files,
    upload_staging_rows,
)
from ordermill.schema import CANONICAL, MESSAGES
from ordermill.session import new_workspace
from ordermill.sinks.tables import TableStore
from ordermill.sources import events as EV
from ordermill.sources import uploads as U
from ordermill.sources.tables import RawTables
from ordermill.streaming import ingest as S

# These jobs replay a fixed folder, so their daily run has a fixed time: 02:00 UTC on the first day
# after the order year.  Callers of the library pass their own.
RUN_TIME = datetime(2027, 1, 1, 2, 0, tzinfo=timezone.utc)

# Split point for the incremental merge of the curated table.
DEFAULT_MERGE_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)

# Until then messages come from a backfill, from then on from the stream.
DEFAULT_CUTOVER = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _raw(spark, folder) -> RawTables:
    return RawTables(spark, folder)


def _store(spark, label, on_change=None) -> TableStore:
    return TableStore(spark, new_workspace(spark, label), on_change)


def _staged_store(spark, folder, label, on_change=None) -> TableStore:
    """A fresh store holding the three staging tables of the raw tables.

    The three routes are independent, so their jobs are submitted together
    and share the cluster instead of waiting on each other.
    """
    raw, store = _raw(spark, folder), _store(spark, label, on_change)
    with ThreadPoolExecutor(max_workers=3) as pool:
        runs = [
            pool.submit(_batch_ingest, raw.order_snapshot(), store, RUN_TIME),
            pool.submit(_event_backfill, raw.order_events(), store),
            pool.submit(_upload_ingest, raw.upload_objects(), store),
        ]
        for run in runs:
            run.result()
    return store


def _table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Layer, name, number of rows and columns of each table."""
    def size(name, rows):
        layer, table = name.split("/")
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", F.array(*map(F.lit, rows.columns)).alias("column_names")
        )
    return reduce(DataFrame.unionByName, (size(name, rows) for name, rows in tables.items()))


def _curated(spark, folder, label):
    store = _staged_store(spark, folder, label)
    return store, write_orders_enriched(store)


# -- batch route --------------------------------------------------------------
def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of the source orders table, declared schema, nothing filtered."""
    return _raw(spark, folder).order_snapshot()


def batch_quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with an order id, positive quantity and non-negative price."""
    return B.batch_quality_filter(_raw(spark, folder).order_snapshot())


def dedup_latest_update(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid snapshot version of each order."""
    return _dedup(B.batch_quality_filter(_raw(spark, folder).order_snapshot()))


def batch_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical batch rows from the latest valid snapshot versions."""
    valid = B.batch_quality_filter(_raw(spark, folder).order_snapshot())
    return _batch_enrich(_dedup(valid), F.lit(RUN_TIME))


def batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot -> rules -> latest version -> canonical rows, replacing the batch staging table."""
    return _batch_ingest(_raw(spark, folder).order_snapshot(), _store(spark, "batch-ingest"), RUN_TIME)


def snapshot_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs replace the batch staging table; only the second run's rows remain."""
    store = _store(spark, "snapshot-overwrite")
    snapshot = _raw(spark, folder).order_snapshot()
    _batch_ingest(snapshot, store, datetime(2026, 12, 31, 2, 0, tzinfo=timezone.utc))
    return _batch_ingest(snapshot, store, RUN_TIME)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each declared constraint of the source orders table."""
    return B.constraint_audit(_raw(spark, folder).order_snapshot())


# -- stream route, batch form -------------------------------------------------
def event_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The event log as stripped, non-blank lines."""
    return EV.event_log_scan(_raw(spark, folder).order_events())


def event_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: whether it decodes, parses as an object and carries every required key."""
    return E.event_parse(_raw(spark, folder).order_events())


def event_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: accepted or the first failed rule, with converted quantity and price."""
    return E.event_validate(_raw(spark, folder).order_events())


def event_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of accepted messages."""
    return stream_staging_rows(_raw(spark, folder).order_events())


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with payload and first failed rule."""
    return rejected_messages(_raw(spark, folder).order_events())


def event_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per reason."""
    return A.event_reject_summary(rejected_messages(_raw(spark, folder).order_events()))


def event_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-publish verdict per log line (prices unchecked)."""
    return E.event_preflight(_raw(spark, folder).order_events())


def preflight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines per pre-publish outcome."""
    return A.preflight_summary(E.event_preflight(_raw(spark, folder).order_events()))


def event_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the message table as one batch job into staging and rejects."""
    return _event_backfill(_raw(spark, folder).order_events(), _store(spark, "event-backfill"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events published more than a day after they happened, per publish date."""
    return A.late_event_report(stream_staging_rows(_raw(spark, folder).order_events()))


def lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-per-day lookup rows of accepted messages."""
    return _lookup_rows(stream_staging_rows(_raw(spark, folder).order_events()))


def lookup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write lookup rows by key to the lookup log and read back the latest per key."""
    store = _store(spark, "lookup-upsert")
    staged = stream_staging_rows(_raw(spark, folder).order_events())
    store.append(_lookup_rows(staged, keep_ordering=True), L.LOOKUP_LOG)
    return S.read_lookup(store)


def lookup_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys shared by several orders and how many the lookup hides."""
    return A.lookup_collisions(_lookup_rows(stream_staging_rows(_raw(spark, folder).order_events())))


# -- stream route, streaming form ---------------------------------------------
def _message_stream(spark, folder):
    return EV.message_stream(spark, _raw(spark, folder).stream_path("order_events"))


def event_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a checkpointed stream, each delivered message once, landed in a table."""
    store = _store(spark, "event-stream-source")
    stream = _message_stream(spark, folder).dropDuplicates(["message_id"])
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{store.root}/_checkpoints/source")
        .trigger(availableNow=True)
        .start(store.path("staging/messages"))
    )
    S.await_all([query])
    return store.read("staging/messages", MESSAGES)


def _run_stream_ingest(spark, folder, label, dual_write=False):
    store = _store(spark, label)
    S.await_all(S.stream_ingest(_message_stream(spark, folder), store, f"{store.root}/_checkpoints", dual_write=dual_write))
    return store


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of the topic into staging and rejects; returns the staging table."""
    store = _run_stream_ingest(spark, folder, "stream-ingest")
    return store.read(L.STREAM_STAGING, CANONICAL)


def stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted rows to an existing, empty streaming staging table."""
    store = _store(spark, "stream-append")
    S.ensure_stream_tables(store)
    query = S.append_accepted(_message_stream(spark, folder), store, f"{store.root}/_checkpoints")
    S.await_all([query])
    return store.read(L.STREAM_STAGING, CANONICAL)


def stream_dual_write(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest that also maintains the lookup; returns the lookup as read."""
    store = _run_stream_ingest(spark, folder, "stream-dual-write", dual_write=True)
    return S.read_lookup(store)


def stream_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Load past messages in one batch, let the stream take over on the same tables, then load them again.

    The stream starts with a new checkpoint and meets the past messages as well.  Nothing is lost or
    repeated in the staging table returned.
    """
    store = _store(spark, "stream-handover")
    messages = _raw(spark, folder).order_events()
    past = messages.where(F.col("publish_time") < F.lit(DEFAULT_CUTOVER))
    _event_backfill(past, store)
    S.await_all(S.stream_ingest(_message_stream(spark, folder), store, f"{store.root}/_checkpoints", dual_write=True))
    _event_backfill(past, store)
    return store.read(L.STREAM_STAGING, CANONICAL)


def stream_restart(spark: SparkSession, folder: str, stop_after_batches: int = 2) -> DataFrame:
    """Stop the ingest after a few micro-batches, restart on its checkpoint, let it finish."""
    store = _store(spark, "stream-restart")
    landing = f"{store.root}/landing"
    files = EV.land_messages(_raw(spark, folder).order_events(), landing, 4)
    checkpoint = f"{store.root}/_checkpoints"
    first = S.stream_ingest(
        EV.message_stream(spark, landing, files), store, checkpoint, S.Trigger(processing_time="0 seconds")
    )
    for q in first:
        while q.isActive and (q.lastProgress or {}).get("batchId", -1) < stop_after_batches - 1:
            q.awaitTermination(0.2)
        q.stop()
    S.await_all(S.stream_ingest(EV.message_stream(spark, landing, files), store, checkpoint))
    return store.read(L.STREAM_STAGING, CANONICAL)


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of rejected messages per reason, kept in checkpointed state."""
    store = _store(spark, "stream-reject-counts")
    S.await_all([S.reject_counts(_message_stream(spark, folder), store, f"{store.root}/_checkpoints")])
    return store.read(L.STREAM_REJECT_COUNTS)


def stream_staging_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of accepted messages per order date, kept in checkpointed state."""
    store = _store(spark, "stream-staging-counts")
    S.await_all([S.staging_counts(_message_stream(spark, folder), store, f"{store.root}/_checkpoints")])
    return store.read(L.STREAM_STAGING_COUNTS)


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Move messages that the stream refused only for their time zone to the staging table."""
    return replay_rejects(_run_stream_ingest(spark, folder, "reject-replay"))


# -- upload route -------------------------------------------------------------
def _pending(spark, folder):
    return U.pending_uploads(_raw(spark, folder).upload_objects(), None)


def upload_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded file versions awaiting handling (first run: empty ledger)."""
    return _pending(spark, folder).select("object_name", "generation", "uploaded_at", "size_bytes")


def csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of each pending upload as a header-name to text map."""
    return U.csv_header_scan(_pending(spark, folder))


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header check of each pending upload."""
    return C.csv_header_check(_pending(spark, folder))


def csv_row_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Record rules of each record of well-headed uploads."""
    return C.csv_row_validate(_pending(spark, folder))


def csv_file_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-file verdict of each pending upload."""
    return C.csv_file_verdict(C.checked_files(_pending(spark, folder)))


def file_verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upload files and loaded rows per verdict."""
    return A.file_verdict_summary(C.csv_file_verdict(C.checked_files(_pending(spark, folder))))


def upload_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of the records of accepted uploads."""
    return upload_staging_rows(C.checked_files(_pending(spark, folder)))


def _run_upload_ingest(spark, folder, label, runs=1):
    store, objects = _store(spark, label), _raw(spark, folder).upload_objects()
    for _ in range(runs):
        _upload_ingest(objects, store)
    return store


def upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upload ingest into the staging table; returns the table."""
    return read_upload_staging(_run_upload_ingest(spark, folder, "upload-ingest"))


def upload_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs over the same objects and ledger; the second adds nothing."""
    return read_upload_staging(_run_upload_ingest(spark, folder, "upload-rerun", runs=2))


def upload_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one upload ingest."""
    store = _run_upload_ingest(spark, folder, "upload-ledger")
    return store.read(L.UPLOAD_LEDGER, LEDGER_SCHEMA).drop("run_id")


def upload_append(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended per accepted file, from the run's verdict log."""
    store = _run_upload_ingest(spark, folder, "upload-append")
    verdicts = read_verdicts(store)
    return verdicts.filter("accepted").select("object_name", "generation", "row_count")


def file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected uploads with quarantine path and reason."""
    store = _run_upload_ingest(spark, folder, "file-quarantine")
    return read_quarantine_log(store).select("object_name", "generation", "quarantine_path", "reject_reason")


def partitioned_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per order_date partition of the stored upload staging table."""
    store = _run_upload_ingest(spark, folder, "partitioned-layout")
    return read_upload_staging(store).groupBy("order_date").agg(F.count(F.lit(1)).alias("row_count"))


def upload_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads month by month, then merge the files that the runs left per order date."""
    store, objects = _store(spark, "upload-compaction"), _raw(spark, folder).upload_objects()
    month = F.trunc(utc_date(F.col("uploaded_at")), "month")
    for row in objects.select(month.alias("month")).distinct().orderBy("month").collect():
        _upload_ingest(objects.where(month == F.lit(row.month)), store)
    merge_uploads(store)
    return upload_partition_files(store)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the staging tables that a store with uploads alone lacks, and again, which changes nothing."""
    store = _run_upload_ingest(spark, folder, "ensure-tables")
    created = ensure_staging_tables(store)
    ensure_staging_tables(store)
    return _table_sizes({name: read_staging(store, name) for name in STAGING_TABLES}).select(
        "table_name", F.concat_ws("/", "layer", "table_name").isin(created).alias("created"), "row_count", "column_names"
    )


# -- curated and marts --------------------------------------------------------
def union_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the three staging tables."""
    return staged_orders(_staged_store(spark, folder, "union-staging"))


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each staging table."""
    store = _staged_store(spark, folder, "source-row-counts")
    return M.source_row_counts(
        store.read(L.BATCH_STAGING, CANONICAL),
        store.read(L.STREAM_STAGING, CANONICAL),
        read_upload_staging(store),
    )


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The curated orders table: latest ingested version per order."""
    return _curated(spark, folder, "orders-enriched")[1]


def exclude_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Curated orders without cancelled (or status-less) ones."""
    return M.exclude_cancelled(_curated(spark, folder, "exclude-cancelled")[1])


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table: every curated order."""
    store, curated = _curated(spark, folder, "fact-orders")
    return store.replace(M.fact_orders(curated), L.FACT_ORDERS)


def daily_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order date and region, replacing that table."""
    store, curated = _curated(spark, folder, "daily-sales-by-region")
    return store.replace(M.daily_sales_by_region(curated), L.DAILY_SALES_BY_REGION)


def agg_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order date, replacing that table."""
    store, curated = _curated(spark, folder, "agg-daily-sales")
    return store.replace(M.agg_daily_sales(curated), L.AGG_DAILY_SALES)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product."""
    return M.product_revenue(_curated(spark, folder, "product-revenue")[1])


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue products, replacing that table."""
    store, curated = _curated(spark, folder, "top-products")
    return store.replace(M.top_products_by_revenue(M.product_revenue(curated)), L.TOP_PRODUCTS_BY_REVENUE)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer totals and first/last order date, replacing that table."""
    store, curated = _curated(spark, folder, "customer-lifetime-value")
    return store.replace(M.customer_lifetime_value(curated), L.CUSTOMER_LIFETIME_VALUE)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension, written after the lifetime-value table."""
    store, curated = _curated(spark, folder, "dim-customer")
    lifetime = store.replace(M.customer_lifetime_value(curated), L.CUSTOMER_LIFETIME_VALUE)
    return store.replace(M.dim_customer(lifetime), L.DIM_CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension from the catalogue."""
    store = _store(spark, "dim-product")
    return store.replace(M.dim_product(_raw(spark, folder).product_catalog()), L.DIM_PRODUCT)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per catalogue category from the fact table and product dimension."""
    store, curated = _curated(spark, folder, "category-revenue")
    facts = store.replace(M.fact_orders(curated), L.FACT_ORDERS)
    products = store.replace(M.dim_product(_raw(spark, folder).product_catalog()), L.DIM_PRODUCT)
    return M.category_revenue(facts, products)


def refresh_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all three routes, then rebuild the eight curated and mart tables."""
    store = _staged_store(spark, folder, "refresh-models")
    return _refresh_models(store, _raw(spark, folder).product_catalog())


def layer_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every stored table, read in SQL by its name after a refresh."""
    store = _staged_store(spark, folder, "layer-table-scan", name_table)
    _refresh_models(store, _raw(spark, folder).product_catalog())
    return _table_sizes({name: spark.table(sql_name(name)) for name in NAMED_TABLES})


def orders_enriched_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated table from rows before a cutoff, then merge the later rows into it."""
    store = _staged_store(spark, folder, "orders-enriched-merge")
    return incremental_orders_enriched(store, DEFAULT_MERGE_CUTOFF)


def curated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness and null keys of the curated orders."""
    return A.curated_key_audit(_curated(spark, folder, "curated-key-audit")[1])


def curated_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Curated orders won by each route, per status."""
    return A.curated_source_mix(_curated(spark, folder, "curated-source-mix")[1])


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, units and revenue of each summary next to the curated orders."""
    store = _staged_store(spark, folder, "revenue-reconciliation")
    _refresh_models(store, _raw(spark, folder).product_catalog())
    curated = read_orders_enriched(store)
    return A.revenue_reconciliation(
        curated,
        store.read(L.DAILY_SALES_BY_REGION),
        store.read(L.AGG_DAILY_SALES),
        store.read(L.CUSTOMER_LIFETIME_VALUE),
        M.product_sales(curated),
    )


# -- analyses -----------------------------------------------------------------
def _upload_rows(spark, folder) -> DataFrame:
    return upload_staging_rows(C.checked_files(_pending(spark, folder)))


def sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far late messages and uploads changed each day's sales after its first nightly report."""
    streamed = stream_staging_rows(_raw(spark, folder).order_events())
    return H.sales_restatement(streamed.unionByName(_upload_rows(spark, folder)))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every order over all three routes, written as a table."""
    raw = _raw(spark, folder)
    routes = [B.batch_quality_filter(raw.order_snapshot()), accepted_rows(raw.order_events()), _upload_rows(spark, folder)]
    snapshot, streamed, uploaded = (rows.select("order_id", "order_status", "updated_at") for rows in routes)
    history = H.order_status_history(snapshot.unionByName(streamed).unionByName(uploaded))
    return _store(spark, "order-status-history").replace(history, L.ORDER_STATUS_HISTORY)


def fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of placing: orders shipped, delivered and cancelled, and the median time to delivery."""
    return H.fulfilment_funnel(order_status_history(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return _customer_cohorts(_curated(spark, folder, "customer-cohorts")[1])


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, region and category with every subtotal."""
    facts = _curated(spark, folder, "sales-cube")[1]
    return _sales_cube(M.fact_orders(facts), M.dim_product(_raw(spark, folder).product_catalog()))


def stream_lookup_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: how long its messages took from publishing until the lookup showed them."""
    raw = _raw(spark, folder)
    return _stream_lookup_latency(accepted_rows(raw.order_events()), raw.lookup_commits())


def ingest_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: inputs = accepted + rejected + superseded."""
    raw = _raw(spark, folder)
    messages = raw.order_events()
    return A.ingest_balance(
        raw.order_snapshot(),
        batch_staging_rows(raw.order_snapshot(), RUN_TIME),
        messages,
        stream_staging_rows(messages),
        rejected_messages(messages),
        raw.upload_objects(),
        C.csv_file_verdict(C.checked_files(U.pending_uploads(raw.upload_objects(), None))),
    )


def upload_partner_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected upload files and loaded rows per partner folder and month."""
    objects = _raw(spark, folder).upload_objects()
    verdicts = C.csv_file_verdict(C.checked_files(U.pending_uploads(objects, None)))
    return A.upload_partner_quality(objects, verdicts)


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose latest snapshot version disagrees with the curated row in status or total."""
    store, curated = _curated(spark, folder, "snapshot-drift")
    return A.snapshot_drift(store.read(L.BATCH_STAGING, CANONICAL), curated)
