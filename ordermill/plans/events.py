"""Stream route as a batch job: replay a table of messages into staging and rejects."""

from __future__ import annotations

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.timestamps import STREAM_EVENT_TIME, ZONED_EVENT_TIME
from ordermill.operators.enrich import event_enrich, lookup_rows
from ordermill.operators.event_rules import validated_messages
from ordermill.operators.select import rows_where
from ordermill.plans.layout import EVENT_REJECTS, LOOKUP_LOG, RECOVERED_MESSAGES, REPLAYED_ROWS, STREAM_STAGING
from ordermill.schema import CANONICAL, conform
from ordermill.sinks.tables import TableStore
from ordermill.sources.events import distinct_messages

#: Staging rows as stored: the canonical columns and the message they came from.
STAGING = T.StructType([T.StructField("message_id", T.LongType()), *CANONICAL.fields])
REJECTS_COLUMNS = ("message_id", "payload", "reject_reason")


def fail_on_reject(validated: DataFrame) -> DataFrame:
    """Make the first rejected message stop the job with its id and reason.

    The default is to set bad messages aside with a reason; this is the
    strict alternative for feeds that must never carry a bad message.
    """
    problem = F.concat(
        F.lit("rejected message "), F.col("message_id").cast("string"), F.lit(": "), F.col("reject_reason")
    )
    return validated.withColumn(
        "reject_reason", F.when(F.col("reject_reason").isNotNull(), F.raise_error(problem))
    )


def accepted_rows(messages: DataFrame, on_error: str = "reject", event_time: str = STREAM_EVENT_TIME) -> DataFrame:
    """Canonical rows of accepted messages with their message_id (redeliveries not yet removed).

    ``on_error="fail"`` stops the job at the first bad message instead.
    ``event_time`` is the pattern that event times must match.
    """
    validated = validated_messages(messages, event_time)
    if on_error == "fail":
        validated = fail_on_reject(validated)
    shaped = event_enrich(validated, keep=("message_id", "reject_reason"))
    columns = ["message_id", *[c for c in shaped.columns if c not in ("message_id", "reject_reason")]]
    return rows_where(shaped, F.col("reject_reason").isNull(), columns)


def rejected_rows(messages: DataFrame) -> DataFrame:
    """Rejected messages with payload and reason (redeliveries not yet removed)."""
    validated = validated_messages(messages)
    return rows_where(validated, F.col("reject_reason").isNotNull(), REJECTS_COLUMNS)


def stream_staging_rows(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Staging rows the stream ingest produces: one per distinct accepted message."""
    return distinct_messages(accepted_rows(messages, on_error)).drop("message_id")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages, each message_id once."""
    return distinct_messages(rejected_rows(messages))


def validated_slim(messages: DataFrame) -> DataFrame:
    """One row per message: id, reason, canonical columns, and the payload only when rejected."""
    validated = validated_messages(messages)
    shaped = event_enrich(validated, keep=("message_id", "reject_reason", "payload"))
    return shaped.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )


def add_messages(messages: DataFrame, store: TableStore, tables: Collection[str]) -> None:
    """Add a table of messages to those of the staging, rejects and lookup tables named in ``tables``.

    The backfill and every micro-batch of the stream write this way, so they
    can share a store in any order.  Messages are parsed and freed of
    redeliveries once: the slim validated rows are kept on the executors for
    all writes.  A message that
    a table already holds is not added again, so a repeated or interrupted
    run completes the tables.
    """
    kept = distinct_messages(validated_slim(messages)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = rows_where(kept, F.col("reject_reason").isNull(), STAGING.fieldNames())
        if STREAM_STAGING in tables:
            store.append_new(staged, STREAM_STAGING, "message_id")
        if EVENT_REJECTS in tables:
            published = F.col("ingested_at").alias("publish_time")
            rejects = rows_where(kept, F.col("reject_reason").isNotNull(), [*REJECTS_COLUMNS, published])
            store.append_new(rejects, EVENT_REJECTS, "message_id")
        if LOOKUP_LOG in tables:
            # Repeated rows do no harm here: readers take the latest of each key.
            store.append(lookup_rows(staged, keep_ordering=True), LOOKUP_LOG)
    finally:
        kept.unpersist()


def event_backfill(messages: DataFrame, store: TableStore) -> DataFrame:
    """Add the whole message table's staging rows and rejects; returns the staging table."""
    add_messages(messages, store, (STREAM_STAGING, EVENT_REJECTS))
    return store.read(STREAM_STAGING, CANONICAL)


def read_rejects(store: TableStore) -> DataFrame:
    """Rejected messages that were not recovered since: id, payload, reason and publish_time."""
    rejects = store.read(EVENT_REJECTS)
    if store.exists(RECOVERED_MESSAGES):
        rejects = rejects.join(store.read(RECOVERED_MESSAGES), "message_id", "left_anti")
    return rejects


def replay_rejects(store: TableStore) -> DataFrame:
    """Move messages refused only for their time zone to the staging table; returns the rows moved.

    Any UTC offset is accepted now, and a time without one is UTC.  The rows are first added to the
    staging table, which takes no message twice, and then taken out of the rejects by noting their ids.
    A replay that stops in between is completed by the next one; after that, nothing is left to move.
    """
    refused = read_rejects(store).where("reject_reason = 'bad_timestamp'").drop("reject_reason")
    moved = store.replace(distinct_messages(accepted_rows(refused, event_time=ZONED_EVENT_TIME)), REPLAYED_ROWS)
    store.append_new(moved, STREAM_STAGING, "message_id")
    store.append(moved.select("message_id"), RECOVERED_MESSAGES)
    return conform(moved)
