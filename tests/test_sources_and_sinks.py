"""JDBC snapshot reads, whole-table replacement and the streaming sinks."""

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest

from ordermill.plans import layout as L
from ordermill.schema import CANONICAL, SNAPSHOT
from ordermill.sinks.tables import TableStore
from ordermill.sources.tables import RawTables
from ordermill.streaming import ingest as S
from ordermill.sources.events import message_stream
from tests.compare import spark_bag


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replace_keeps_old_content_until_a_new_write_commits(spark):
    store = TableStore(spark, scratch())
    first = spark.createDataFrame([(1,)], "x int")
    store.replace(first, "t/table")
    # A crashed writer leaves a snapshot folder without its commit marker.
    os.makedirs(os.path.join(store.path("t/table"), "_snapshot_99999999999999999999_dead"), exist_ok=True)
    assert [r.x for r in store.read("t/table").collect()] == [1]
    store.replace(spark.createDataFrame([(2,), (3,)], "x int"), "t/table")
    assert sorted(r.x for r in store.read("t/table").collect()) == [2, 3]


def test_stream_append_refuses_a_missing_table(spark, small_dir):
    store = TableStore(spark, scratch())
    stream = message_stream(spark, RawTables(spark, small_dir).stream_path("order_events"))
    with pytest.raises(FileNotFoundError):
        S.append_accepted(stream, store, os.path.join(store.root, "_checkpoints"))
    assert not store.exists(L.STREAM_STAGING)


def test_stream_rerun_on_same_checkpoint_adds_nothing(spark, small_dir):
    store = TableStore(spark, scratch())
    checkpoint = os.path.join(store.root, "_checkpoints")
    path = RawTables(spark, small_dir).stream_path("order_events")
    S.await_all(S.stream_ingest(message_stream(spark, path), store, checkpoint, dual_write=True))
    before = spark_bag(store.read(L.STREAM_STAGING, CANONICAL))
    rejects = store.read(L.EVENT_REJECTS).count()
    S.await_all(S.stream_ingest(message_stream(spark, path), store, checkpoint, dual_write=True))
    assert spark_bag(store.read(L.STREAM_STAGING, CANONICAL)) == before
    assert store.read(L.EVENT_REJECTS).count() == rejects
    lookup = S.read_lookup(store)
    assert lookup.count() == lookup.select("row_key").distinct().count()


def test_snapshot_columns_keep_declared_types(spark, small_dir):
    df = RawTables(spark, small_dir).order_snapshot()
    assert dict(df.dtypes)["unit_price"] == "decimal(10,2)"
    row = df.filter("quantity is not null").first()
    assert isinstance(row.unit_price, Decimal) and isinstance(row.created_at, dt.datetime)
