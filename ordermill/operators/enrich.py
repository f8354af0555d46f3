"""Shape each route's accepted rows into the canonical order row (and lookup rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import json_fields as J
from ordermill.functions.money import cents_text, checked_total, order_total
from ordermill.functions.timestamps import utc_date, written_date
from ordermill.operators.csv_rules import record_texts, typed_record
from ordermill.schema import CANONICAL, LOOKUP_CELLS, PRICE


def _canonical(cols: dict[str, Column]) -> list[Column]:
    return [cols[f.name].cast(f.dataType).alias(f.name) for f in CANONICAL.fields]


def batch_enrich(latest: DataFrame, run_time: Column) -> DataFrame:
    """Canonical rows of the batch route from deduplicated snapshot rows.

    Region loses leading and trailing spaces (only spaces); order_date is
    the UTC date of created_at; every row carries the run's ``run_time``.
    A total too large for the money type stops the job.
    """
    quantity = F.col("quantity").cast("bigint")
    return latest.select(_canonical({
        "order_id": F.col("order_id"),
        "customer_id": F.col("customer_id"),
        "product_id": F.col("product_id"),
        "quantity": quantity,
        "unit_price": F.col("unit_price").cast(PRICE),
        "order_total": checked_total(quantity, F.col("unit_price")),
        "order_status": F.col("order_status"),
        "region": F.trim(F.col("region")),
        "created_at": F.col("created_at"),
        "updated_at": F.col("updated_at"),
        "order_date": utc_date(F.col("created_at")),
        "source": F.lit("batch"),
        "ingested_at": run_time,
    }))


def event_enrich(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical rows of the stream route from accepted, validated messages.

    created_at and updated_at are both the event time, whatever the payload
    says; ingested_at is the broker's publish_time; extra keys are dropped.
    Columns named in ``keep`` (such as message_id) are carried in front.
    """
    doc = F.col("doc")
    return validated.select(*keep, *_canonical({
        "order_id": J.text(J.field(doc, "order_id")),
        "customer_id": J.text(J.field(doc, "customer_id")),
        "product_id": J.text(J.field(doc, "product_id")),
        "quantity": F.col("_quantity"),
        "unit_price": F.col("_price"),
        "order_total": order_total(F.col("_quantity"), F.col("_price")),
        "order_status": F.col("_status"),
        "region": J.text(J.field(doc, "region")),
        "created_at": F.col("_event_time"),
        "updated_at": F.col("_event_time"),
        "order_date": utc_date(F.col("_event_time")),
        "source": F.lit("streaming"),
        "ingested_at": F.col("publish_time"),
    }))


def upload_enrich(records: DataFrame) -> DataFrame:
    """Canonical rows of the upload route from records of accepted files.

    Text fields are kept as written (empty means NULL); a timestamp without
    offset is UTC; order_date is the date written in created_at, in its own
    offset; ingested_at is the upload time of the file's version.
    """
    staged = records.withColumn("_v", record_texts(F.col("fields"))).withColumn(
        "_t", typed_record(F.col("_v"))
    )
    v, t = F.col("_v"), F.col("_t")
    return staged.select(_canonical({
        "order_id": v["order_id"],
        "customer_id": v["customer_id"],
        "product_id": v["product_id"],
        "quantity": t["quantity"],
        "unit_price": t["unit_price"],
        "order_total": order_total(t["quantity"], t["unit_price"]),
        "order_status": v["order_status"],
        "region": v["region"],
        "created_at": t["created_at"],
        "updated_at": t["updated_at"],
        "order_date": written_date(v["created_at"]),
        "source": F.lit("upload"),
        "ingested_at": F.col("uploaded_at"),
    }))


def lookup_rows(staged: DataFrame, keep_ordering: bool = False) -> DataFrame:
    """Customer-per-day lookup rows from streaming staging rows.

    row_key is ``customer_id#yyyy-MM-dd``; the cells are text, the total with
    exactly two decimals.  Rows without a customer give no key.  With
    ``keep_ordering`` the columns that decide which row a key shows are kept.
    """
    cells = F.struct(
        F.col("order_id").alias("order_id"),
        F.col("product_id").alias("product_id"),
        cents_text(F.col("order_total")).alias("order_total"),
        F.col("order_status").alias("status"),
        F.col("region").alias("region"),
    ).cast(LOOKUP_CELLS)
    key = F.concat(F.col("customer_id"), F.lit("#"), F.col("order_date").cast("string"))
    extra = [F.col("ingested_at"), F.col("created_at"), F.col("order_id").alias("_order_id")] if keep_ordering else []
    return staged.filter(F.col("customer_id").isNotNull()).select(
        key.alias("row_key"), cells.alias("order"), *extra
    )
