"""Backfill and stream on the same tables, and values too large for the money type (made-up messages)."""

import datetime as dt
import tempfile

import pytest

from ordermill.operators import event_rules as E
from ordermill.plans import layout as L
from ordermill.plans.batch import batch_staging_rows
from ordermill.plans.events import event_backfill
from ordermill.schema import CANONICAL, SNAPSHOT
from ordermill.sinks.tables import TableStore
from ordermill.sources import events
from ordermill.sources.events import land_messages, message_stream
from ordermill.streaming import ingest as S
from tests.test_event_rules import T0, messages, payload


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def orders(spark, numbers):
    """One message per number; every fourth has an unknown status."""
    rows = [payload(order_id=f"O{i}", customer_id=f"C{i}", order_status="LOST" if i % 4 == 3 else "PLACED") for i in numbers]
    return messages(spark, [b""] * min(numbers) + rows).where(f"message_id >= {min(numbers)}")


def stream(spark, store, numbers, checkpoint, files=1):
    folder = f"{store.root}/landing-{checkpoint}"
    orders(spark, numbers).repartition(files).write.mode("append").parquet(folder)
    S.await_all(S.stream_ingest(message_stream(spark, folder, 1), store, f"{store.root}/{checkpoint}", dual_write=True))


def held(store):
    ids = lambda table: sorted(r.message_id for r in store.read(table).select("message_id").collect())
    return ids(L.STREAM_STAGING), ids(L.EVENT_REJECTS)


def test_backfill_then_stream(spark, store):
    event_backfill(orders(spark, range(0, 5)), store)
    stream(spark, store, range(3, 8), "a")
    assert held(store) == ([0, 1, 2, 4, 5, 6], [3, 7])
    assert store.read(L.STREAM_STAGING, CANONICAL).columns == CANONICAL.fieldNames()


def test_stream_then_backfill_twice_and_a_new_checkpoint(spark, store):
    stream(spark, store, range(0, 8), "a", files=6)
    event_backfill(orders(spark, range(5, 12)), store)
    event_backfill(orders(spark, range(5, 12)), store)
    stream(spark, store, range(0, 14), "b", files=3)
    assert held(store) == ([i for i in range(14) if i % 4 != 3], [3, 7, 11])
    assert S.read_lookup(store).count() == 11


def test_a_larger_backlog_makes_no_more_batches(spark, store, monkeypatch):
    monkeypatch.setattr(events, "MESSAGES_PER_FILE", 5)
    folder = f"{store.root}/backlog"
    files = land_messages(orders(spark, range(0, 40)), folder, 2)
    (query,) = S.stream_ingest(message_stream(spark, folder, files), store, f"{store.root}/a")
    S.await_all([query])
    assert files == 4 and len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 2
    assert held(store) == ([i for i in range(40) if i % 4 != 3], list(range(3, 40, 4)))


def test_a_run_that_stopped_between_its_tables_is_completed(spark, store):
    event_backfill(orders(spark, range(0, 3)), store)  # no rejects yet
    event_backfill(orders(spark, range(0, 4)), store)
    assert held(store) == ([0, 1, 2], [3])


def test_total_too_large_is_rejected(spark):
    found = E.event_validate(messages(spark, [payload(quantity=10**12, unit_price=100000), payload()])).orderBy("message_id").collect()
    assert [r.reject_reason for r in found] == ["total_too_large", None]


def test_total_too_large_stops_the_batch_route(spark):
    row = ("O1", "C1", "P1", 2**31 - 1, 99_999_999, "PLACED", T0, T0, "North")
    rows = spark.createDataFrame([row], ", ".join(f"{n} {'int' if n in ('quantity', 'unit_price') else 'timestamp' if n.endswith('_at') else 'string'}" for n in SNAPSHOT.fieldNames()))
    with pytest.raises(Exception, match="does not fit the money type"):
        batch_staging_rows(rows, dt.datetime(2027, 1, 1)).collect()


def test_nothing_may_follow_the_object(spark):
    good = payload()
    texts = [good + b" garbage", good + good, good + b"," + good, good + b"]", b" \n" + good + b"\r\n "]
    texts[:0] = [good + b"] {}", good + b"],[" + good, good + b"] garbage }", good + b',"x"', b""]
    found = E.event_parse(messages(spark, texts)).orderBy("message_id").collect()
    assert [r.reject_reason for r in found] == ["invalid_json"] * 9 + [None]
