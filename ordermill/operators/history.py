"""What was known about orders at other times: reports as they were, and each order's statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.timestamps import utc_date
from ordermill.operators.dedup import CURATED_VERSION_ORDER
from ordermill.operators.models import exclude_cancelled
from ordermill.operators.percentiles import ranked_values
from ordermill.operators.select import rows_where
from ordermill.schema import STATUSES

#: The nightly report of a day runs so many hours after the day has ended (UTC).
REPORT_HOUR = 2


def _first_report(day: Column) -> Column:
    """When the nightly report of a date ran, in microseconds since 1970."""
    return (F.unix_date(day).cast("bigint") * 24 + 24 + REPORT_HOUR) * 3_600_000_000


def sales_restatement(staged: DataFrame) -> DataFrame:
    """Each day's sales in its first nightly report and in the final one.

    A version of an order is the current one from its ingestion until that of the next version, so one
    pass over each order's versions tells which of them the first report of their day contained.  Days
    on which neither report has an order are absent.
    """
    upwards = Window.partitionBy("order_id").orderBy(*(F.col(c).asc_nulls_first() for c in CURATED_VERSION_ORDER))
    versions = staged.select("order_date", "order_total", "order_status", F.unix_micros("ingested_at").alias("from"), *(
        F.lead(c).over(upwards).alias(name) for c, name in ((F.unix_micros("ingested_at"), "until"), (F.lit(True), "has_next"))
    ))
    report = _first_report(F.col("order_date"))
    in_first = (F.col("from") <= report) & F.coalesce(F.col("until") > report, F.lit(True))
    reported = exclude_cancelled(versions).select(
        "order_date", "order_total", F.coalesce(in_first, F.lit(False)).alias("first"), F.col("has_next").isNull().alias("final")
    ).where("first or final")

    def revenue(report: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(report), F.col("order_total"))), F.lit(0)).cast("decimal(28,2)")

    return reported.groupBy("order_date").agg(
        F.count_if("first").alias("first_orders"), revenue("first").alias("first_revenue"),
        F.count_if("final").alias("final_orders"), revenue("final").alias("final_revenue"),
    ).withColumn("revenue_change", (F.col("final_revenue") - F.col("first_revenue")).cast("decimal(28,2)"))


def order_status_history(reports: DataFrame) -> DataFrame:
    """The periods in which each order had each status, from reports of its status at ``updated_at``.

    Reports without an order, time or known status are left out.  Of several statuses at one time the
    furthest counts, in the order of ``STATUSES``.  Reports that repeat the status before them add
    nothing, and repeated rows neither.  A period ends where the next begins; the last is open.
    """
    known = F.col("order_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("order_status").isin(*STATUSES)
    progress = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("order_status"))
    known = rows_where(reports, known, ["order_id", "order_status", F.col("updated_at").alias("valid_from"), progress.alias("progress")])
    # Three looks along the same order of rows, which are shuffled and sorted once.
    by_time = Window.partitionBy("order_id").orderBy("valid_from", "progress")
    last_at_time = known.withColumn("next", F.lead("valid_from").over(by_time)).where("next is null or next > valid_from")
    changes = last_at_time.withColumn("before", F.lag("order_status").over(by_time)).where("before is null or before != order_status")
    return changes.select("order_id", "order_status", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def fulfilment_funnel(history: DataFrame) -> DataFrame:
    """Per UTC month of placing: orders placed, shipped, delivered and cancelled, and the median time to delivery.

    ``history`` is that of ``order_status_history``.  Orders never placed are left out, and so is what
    happened before an order was placed.
    """
    placed = F.min(F.when(F.col("order_status") == "PLACED", F.col("valid_from"))).over(Window.partitionBy("order_id"))
    events = history.withColumn("placed_at", placed).where("valid_from >= placed_at")
    status = F.col("order_status")
    orders = events.groupBy("order_id", "placed_at").agg(
        F.bool_or(status == "SHIPPED").alias("shipped"), F.bool_or(status == "CANCELLED").alias("cancelled"),
        F.min(F.when(status == "DELIVERED", F.col("valid_from"))).alias("delivered_at"),
    ).select(
        F.trunc(utc_date(F.col("placed_at")), "month").alias("placed_month"), "shipped", "cancelled",
        (F.unix_micros("delivered_at") - F.unix_micros("placed_at")).alias("took"),
    )
    counts = orders.groupBy("placed_month").agg(
        F.count(F.lit(1)).alias("placed"), F.count_if("shipped").alias("shipped"), F.count("took").alias("delivered"),
        F.count_if("cancelled").alias("cancelled"),
    )
    middle = ranked_values(orders, "placed_month", "took", {
        "lower": lambda n: F.floor((n + 1) / 2), "upper": lambda n: F.floor(n / 2) + 1,
    })
    hours = (F.col("lower") + F.col("upper")) / 2 / 3_600_000_000
    return counts.join(middle.select("placed_month", hours.alias("median_delivery_hours")), "placed_month", "left")
