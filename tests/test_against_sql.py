"""Every job with a SQL statement of its result must return exactly those rows."""

import pytest

from ordermill import job_sql, jobs
from tests.compare import diff, duck, duck_bag, spark_bag

JOBS = [
    "snapshot_scan", "batch_quality_filter", "dedup_latest_update", "batch_enrich", "batch_ingest",
    "snapshot_overwrite", "constraint_audit",
    "event_stream_source", "event_log_scan", "event_parse", "event_validate", "event_enrich",
    "event_rejects", "event_reject_summary", "event_preflight", "preflight_summary", "event_backfill",
    "stream_ingest", "stream_append", "stream_dual_write", "stream_restart", "stream_reject_counts",
    "stream_staging_counts", "late_event_report", "lookup_rows", "lookup_upsert", "lookup_collisions",
    "upload_discovery", "csv_header_scan", "csv_header_check", "csv_row_validate", "csv_file_verdict",
    "file_verdict_summary", "upload_enrich", "upload_ingest", "upload_rerun", "upload_ledger",
    "upload_append", "file_quarantine", "partitioned_layout",
    "union_staging", "orders_enriched", "exclude_cancelled", "fact_orders", "daily_sales_by_region",
    "agg_daily_sales", "product_revenue", "top_products_by_revenue", "customer_lifetime_value",
    "dim_customer", "dim_product", "category_revenue", "source_row_counts", "refresh_models",
    "orders_enriched_merge", "curated_key_audit", "curated_source_mix", "revenue_reconciliation",
    "ingest_balance", "upload_partner_quality", "snapshot_drift",
    "stream_handover", "sales_restatement", "order_status_history", "fulfilment_funnel", "customer_cohorts", "sales_cube",
    "stream_lookup_latency", "reject_replay", "upload_compaction", "ensure_tables", "layer_table_scan",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, small_dir, name):
    got = spark_bag(getattr(jobs, name)(spark, small_dir))
    want = duck_bag(duck(small_dir), getattr(job_sql, name.upper()))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["event_validate", "csv_file_verdict", "batch_enrich", "upload_enrich"])
def test_odd_tables_match_sql(spark, odd_dir, name):
    """The copy with nulls, repeated rows and repeated keys gives the same rows too."""
    got = spark_bag(getattr(jobs, name)(spark, odd_dir))
    want = duck_bag(duck(odd_dir), getattr(job_sql, name.upper()))
    assert got == want, diff(got, want)


def test_backfill_writes_the_same_rejects(spark, small_dir):
    import os
    import tempfile

    from ordermill.plans.events import event_backfill
    from ordermill.plans.layout import EVENT_REJECTS
    from ordermill.sinks.tables import TableStore
    from ordermill.sources.tables import RawTables

    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store"))
    event_backfill(RawTables(spark, small_dir).order_events(), store)
    got = spark_bag(store.read(EVENT_REJECTS).select("message_id", "payload", "reject_reason"))
    assert got == duck_bag(duck(small_dir), job_sql.EVENT_REJECTS)
