"""Streaming ingest of order messages.

One streaming query parses each micro-batch once and adds it to the staging,
rejects and lookup tables.  A message that a table already holds is not added
again: a redelivery, a micro-batch replayed after a crash, a new checkpoint
and an earlier backfill all leave each message there once, without any state.

The running counts drop redeliveries by ``dropDuplicates("message_id")`` with
state in their checkpoints.  They use no watermark on purpose: a late or
year-old event must still be counted, so the set of seen ids is unbounded --
run them with the RocksDB state store provider when the topic is large.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.dedup import latest_per_key
from ordermill.plans import layout as L
from ordermill.plans.events import STAGING, accepted_rows, add_messages, rejected_rows
from ordermill.sinks.tables import TableStore


@dataclass
class Trigger:
    """How queries run: ``available_now`` drains what is there and stops."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def accepted_stream(messages: DataFrame) -> DataFrame:
    """Canonical rows of accepted messages, each message_id once."""
    return accepted_rows(messages).dropDuplicates(["message_id"]).drop("message_id")


def rejected_stream(messages: DataFrame) -> DataFrame:
    """Rejected messages with payload and reason, each message_id once."""
    return rejected_rows(messages).dropDuplicates(["message_id"])


def ensure_stream_tables(store: TableStore) -> None:
    """Create the streaming staging table if it is absent."""
    store.create_if_absent(L.STREAM_STAGING, STAGING)


def _start(messages: DataFrame, store: TableStore, checkpoint: str, trigger: Trigger, tables: tuple[str, ...]) -> StreamingQuery:
    def add(batch: DataFrame, _batch_id: int) -> None:
        add_messages(batch, TableStore(batch.sparkSession, store.root), tables)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).queryName(f"ordermill_ingest_{uuid.uuid4().hex[:8]}")
    return trigger.apply(writer.foreachBatch(add)).start()


def append_accepted(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Append accepted rows to the streaming staging table, which must already exist."""
    if not store.exists(L.STREAM_STAGING):
        raise FileNotFoundError(f"staging table {store.path(L.STREAM_STAGING)} does not exist")
    return _start(messages, store, f"{checkpoint}/staging", trigger, (L.STREAM_STAGING,))


def stream_ingest(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    dual_write: bool = False,
) -> list[StreamingQuery]:
    """Start the ingest into staging and rejects (and the lookup when ``dual_write``)."""
    ensure_stream_tables(store)
    tables = (L.STREAM_STAGING, L.EVENT_REJECTS, *([L.LOOKUP_LOG] if dual_write else []))
    return [_start(messages, store, f"{checkpoint}/ingest", trigger, tables)]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for drained queries to stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def _snapshot_sink(df, store: TableStore, table: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    def publish(batch: DataFrame, _batch_id: int) -> None:
        store.replace(batch, table)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return trigger.apply(writer).start()


def reject_counts(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep rejected messages per reason current in checkpointed state."""
    counts = rejected_stream(messages).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    return _snapshot_sink(counts, store, L.STREAM_REJECT_COUNTS, f"{checkpoint}/reject_counts", trigger)


def staging_counts(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep accepted messages per order date current; late events update their own date."""
    counts = accepted_stream(messages).groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))
    return _snapshot_sink(counts, store, L.STREAM_STAGING_COUNTS, f"{checkpoint}/staging_counts", trigger)


def read_lookup(store: TableStore) -> DataFrame:
    """The lookup as readers see it: per row_key the latest written order.

    Latest means greatest ingested_at, then created_at, then order_id.
    """
    log = store.read(L.LOOKUP_LOG)
    cells = ["order.order_id", "order.product_id", "order.order_total", "order.status", "order.region"]
    flat = log.select("*", *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cells)])
    order = ("ingested_at", "created_at", "_order_id", *[f"_c{i}" for i in range(len(cells))])
    return latest_per_key(flat, "row_key", order).select("row_key", "order")
