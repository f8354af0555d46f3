"""Summaries and checks over the routes' outputs: counts per reason, balances, reconciliations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.timestamps import utc_date
from ordermill.operators.models import exclude_cancelled

_MICROS_PER_HOUR = 3_600_000_000


def event_reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages per reason; reasons that never occur are absent."""
    return rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected"))


def preflight_summary(preflight: DataFrame) -> DataFrame:
    """Log lines per outcome of the pre-publish screen: 'ok' or the reject reason."""
    verdict = F.when(F.col("ok"), F.lit("ok")).otherwise(F.col("reject_reason"))
    return preflight.groupBy(verdict.alias("verdict")).agg(F.count(F.lit(1)).alias("lines"))


def file_verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Upload files per outcome ('accepted' or the reason) and the rows they loaded."""
    verdict = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reject_reason"))
    return verdicts.groupBy(verdict.alias("verdict")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def curated_key_audit(curated: DataFrame) -> DataFrame:
    """Total rows, distinct and NULL order ids, and rows beyond one per id (must be 0)."""
    audit = curated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
    )
    return audit.select(
        "total_rows", "distinct_order_ids", "null_order_ids",
        (F.col("total_rows") - F.col("distinct_order_ids") - F.col("null_order_ids")).alias("duplicate_rows"),
    )


def curated_source_mix(curated: DataFrame) -> DataFrame:
    """How many curated orders each route won, per exact status (NULL its own group)."""
    return curated.groupBy("source", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def revenue_reconciliation(
    curated: DataFrame,
    by_day_region: DataFrame,
    by_day: DataFrame,
    lifetime: DataFrame,
    by_product: DataFrame,
) -> DataFrame:
    """Order count, units and revenue summed over each summary and the curated orders.

    All five rows must agree; a difference points at the summary that lost
    or double-counted rows.  ``by_product`` is the per-product sales with
    their order count (``product_sales``), since the stored product revenue
    carries none.
    """
    def totals(df, label, count_col, revenue_col):
        count = F.sum(count_col) if count_col else F.count(F.lit(1))
        return df.agg(
            F.coalesce(count, F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.sum("units" if count_col else "quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(revenue_col), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        ).select(F.lit(label).alias("summary"), "order_count", "units", "revenue")

    parts = [
        totals(exclude_cancelled(curated), "orders_enriched", None, "order_total"),
        totals(by_day_region, "daily_sales_by_region", "order_count", "revenue"),
        totals(by_day, "agg_daily_sales", "order_count", "revenue"),
        totals(lifetime, "customer_lifetime_value", "order_count", "lifetime_value"),
        totals(by_product, "product_revenue", "order_count", "revenue"),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def late_event_report(streamed: DataFrame, lag: timedelta = timedelta(days=1)) -> DataFrame:
    """Accepted events published more than ``lag`` after they happened, per UTC publish date."""
    lag_micros = int(lag / timedelta(microseconds=1))
    delay = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    hours = (F.col("_delay") - F.pmod(F.col("_delay"), F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)
    late = streamed.select(utc_date(F.col("ingested_at")).alias("publish_date"), delay.alias("_delay"))
    late = late.filter(F.col("_delay") > lag_micros)
    return late.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(hours).cast("bigint").alias("max_lag_hours"),
    )


def lookup_collisions(rows: DataFrame) -> DataFrame:
    """Lookup keys carried by two or more distinct orders; all but one are hidden."""
    orders = rows.groupBy("row_key").agg(F.count_distinct(F.col("order.order_id")).alias("orders"))
    return orders.filter(F.col("orders") >= 2).select(
        "row_key", "orders", (F.col("orders") - 1).alias("hidden")
    )


def ingest_balance(
    snapshot: DataFrame,
    batch_rows: DataFrame,
    messages: DataFrame,
    stream_rows: DataFrame,
    rejects: DataFrame,
    objects: DataFrame,
    verdicts: DataFrame,
) -> DataFrame:
    """Per route: inputs = accepted + rejected + superseded, each unit counted once.

    batch: snapshot rows; accepted are staged rows, rejected fail the quality
    rules, superseded are older versions.  streaming: distinct messages,
    accepted or rejected.  upload: distinct file versions, accepted or
    rejected by verdict, superseded when outside the upload folder.
    """
    from ordermill.operators.batch_rules import quality_condition
    from ordermill.sources.uploads import FILE_KEY, UPLOAD_PREFIX

    measures = ("inputs", "accepted", "rejected", "superseded")

    def part(df, route, **cols):
        """One partial row of a route: the given measures, the others NULL."""
        return df.agg(*[
            (cols[m] if m in cols else F.lit(None)).cast("bigint").alias(m) for m in measures
        ]).select(F.lit(route).alias("route"), *measures)

    one = F.count(F.lit(1))
    parts = [
        part(snapshot, "batch", inputs=one, rejected=F.count_if(~quality_condition())),
        part(batch_rows, "batch", accepted=one),
        part(messages.select("message_id").distinct(), "streaming", inputs=one, superseded=F.lit(0)),
        part(stream_rows, "streaming", accepted=one),
        part(rejects, "streaming", rejected=one),
        part(objects.select(*FILE_KEY).distinct(), "upload", inputs=one,
             superseded=F.count_if(~F.col("object_name").startswith(UPLOAD_PREFIX))),
        part(verdicts, "upload", accepted=F.count_if(F.col("accepted")), rejected=F.count_if(~F.col("accepted"))),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    summed = stacked.groupBy("route").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    batch_superseded = F.col("inputs") - F.col("accepted") - F.col("rejected")
    return summed.select(
        "route", "inputs", "accepted", "rejected",
        F.when(F.col("route") == "batch", batch_superseded).otherwise(F.col("superseded")).alias("superseded"),
    )


def upload_partner_quality(objects: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Upload files and loaded rows per partner folder and upload month.

    The partner is the first folder below raw/uploads/ (NULL for files placed
    directly in it); the month is the UTC month of the version's upload.
    Verdicts are one row per file version, so the join meets one row per
    file on each side.
    """
    from ordermill.sources.uploads import FILE_KEY

    partner = F.nullif(F.regexp_extract("object_name", "^raw/uploads/([^/]+)/", 1), F.lit(""))
    month = F.trunc(utc_date(F.col("uploaded_at")), "month")
    versions = objects.select(*FILE_KEY, "uploaded_at").dropDuplicates(list(FILE_KEY))
    judged = verdicts.join(versions, list(FILE_KEY), "inner")
    return judged.groupBy(partner.alias("partner"), month.alias("upload_month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("accepted")).alias("accepted_files"),
        F.count_if(~F.col("accepted")).alias("rejected_files"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def snapshot_drift(batch_rows: DataFrame, curated: DataFrame) -> DataFrame:
    """Orders whose latest valid snapshot version disagrees with the curated row.

    A disagreement in status or total means another route's later version won
    the order; a large count points at a stale snapshot or a lagging stream.
    Both sides hold one row per order_id, so the join is one-to-one.
    """
    snap = batch_rows.select(
        "order_id", F.col("order_status").alias("snapshot_status"), F.col("order_total").alias("snapshot_total")
    )
    cur = curated.select(
        "order_id", F.col("order_status").alias("curated_status"),
        F.col("order_total").alias("curated_total"), F.col("source").alias("curated_source"),
    )
    joined = snap.join(cur, "order_id", "inner")
    differs = ~F.col("snapshot_status").eqNullSafe(F.col("curated_status")) | ~F.col(
        "snapshot_total"
    ).eqNullSafe(F.col("curated_total"))
    return joined.filter(differs).select(
        "order_id", "snapshot_status", "curated_status", "snapshot_total", "curated_total", "curated_source"
    )
