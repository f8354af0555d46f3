"""Stored tables keep their laws: merges, replays and names survive failures and repetition (all rows are made up)."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermill.plans import layout as L
from ordermill.plans.events import add_messages, read_rejects, replay_rejects
from ordermill.plans.names import name_table
from ordermill.plans.staging import ensure_staging_tables, read_staging
from ordermill.plans.uploads import merge_uploads, read_upload_staging, upload_ingest, upload_partition_files
from ordermill.schema import CANONICAL, CANONICAL_COLUMNS, MESSAGES, UPLOAD_OBJECTS
from ordermill.sinks.tables import TableStore
from tests.compare import spark_bag

NOW = dt.datetime(2026, 3, 2, 8, 0)
HEADER = "order_id,customer_id,product_id,quantity,unit_price,order_status,created_at,updated_at,region"


def new_store(spark, on_change=None):
    return TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store"), on_change)


def uploads(spark, *files):
    """Files of one order each: (name, order id, day of March)."""
    lines = [(name, f"{HEADER}\n{order},C1,P1,2,1.50,PLACED,2026-03-0{day}T10:00:00Z,2026-03-0{day}T10:00:00Z,North\n") for name, order, day in files]
    return spark.createDataFrame([(f"raw/uploads/{n}.csv", 1, NOW, len(t), t.encode()) for n, t in lines], UPLOAD_OBJECTS)


def files_per_day(store):
    return {r.order_date.day: (r.row_count, r.files) for r in upload_partition_files(store).collect()}


def test_merging_uploads_changes_files_but_no_rows(spark, monkeypatch):
    store = new_store(spark)
    first, second = uploads(spark, ("a", "O1", 1), ("b", "O2", 2)), uploads(spark, ("c", "O3", 1))
    upload_ingest(first, store)
    upload_ingest(second, store)
    rows = spark_bag(read_upload_staging(store))
    assert files_per_day(store) == {1: (2, 2), 2: (1, 1)}

    def fail(*_):
        raise OSError("storage is full")

    with monkeypatch.context() as broken:
        broken.setattr(store, "append", fail)  # the merged rows are written by then
        with pytest.raises(OSError):
            merge_uploads(store)
    assert spark_bag(read_upload_staging(store)) == rows and files_per_day(store) == {1: (2, 2), 2: (1, 1)}

    assert merge_uploads(store) == 2  # only the first of March came in two runs
    assert spark_bag(read_upload_staging(store)) == rows and files_per_day(store) == {1: (2, 1), 2: (1, 1)}
    assert merge_uploads(store) == 0

    upload_ingest(first.union(second).union(uploads(spark, ("d", "O4", 1))), store)
    assert files_per_day(store) == {1: (3, 2), 2: (1, 1)}
    assert merge_uploads(store) == 2 and files_per_day(store) == {1: (3, 1), 2: (1, 1)}


def messages(spark, *times):
    body = {"order_id": "O", "customer_id": "C", "product_id": "P", "quantity": 1, "unit_price": 2, "order_status": "PLACED", "region": "North"}
    rows = [(i, NOW, json.dumps({**body, "event_timestamp": t}).encode()) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, MESSAGES)


def test_replay_moves_each_message_once(spark, monkeypatch):
    store = new_store(spark)
    times = ["2026-03-01T10:00:00Z", "2026-03-01T23:30:00-05:00", "2026-03-01 10:00:00", "yesterday", "20260301T100000Z", "2026-02-30T10:00:00", 7]
    tables = (L.STREAM_STAGING, L.EVENT_REJECTS)
    add_messages(messages(spark, *times), store, tables)

    append = store.append

    def fail_on_list(df, table, *args):
        if table == L.RECOVERED_MESSAGES:
            raise OSError("storage is full")
        append(df, table, *args)

    with monkeypatch.context() as broken:
        broken.setattr(store, "append", fail_on_list)
        with pytest.raises(OSError):
            replay_rejects(store)

    moved = replay_rejects(store)
    assert {(r.order_date, r.created_at) for r in moved.collect()} == {
        (dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 4, 30)), (dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 10)),
    }
    held = sorted(r.message_id for r in store.read(L.STREAM_STAGING).collect())
    refused = sorted(r.message_id for r in read_rejects(store).collect())
    assert held == [0, 1, 2] and refused == [3, 4, 5, 6]
    assert replay_rejects(store).count() == 0
    add_messages(messages(spark, *times), store, tables)  # the stream meets them all again
    assert store.read(L.STREAM_STAGING).count() == 3 and read_rejects(store).count() == 4


def test_missing_staging_tables_are_created_once(spark):
    store = new_store(spark)
    upload_ingest(uploads(spark, ("a", "O1", 1)), store)
    assert ensure_staging_tables(store) == [L.BATCH_STAGING, L.STREAM_STAGING]
    assert ensure_staging_tables(store) == []
    assert [read_staging(store, t).count() for t in (L.BATCH_STAGING, L.STREAM_STAGING, L.UPLOAD_STAGING)] == [0, 0, 1]
    blocked = new_store(spark)
    os.makedirs(blocked.root)
    open(f"{blocked.root}/staging", "w").close()  # a file where the folder should be
    with pytest.raises(Exception):
        ensure_staging_tables(blocked)


def test_names_follow_the_tables(spark):
    store = new_store(spark, name_table)
    ensure_staging_tables(store)

    def count(name):
        return spark.sql(f"SELECT count(*) AS n FROM {name}").first().n

    assert count("staging.raw_orders_uploads") == count("staging.raw_orders_batch") == 0
    upload_ingest(uploads(spark, ("a", "O1", 1)), store)
    upload_ingest(uploads(spark, ("b", "O2", 1)), store)
    assert count("staging.raw_orders_uploads") == 2
    merge_uploads(store)
    assert count("staging.raw_orders_uploads") == 2
    add_messages(messages(spark, "2026-03-01T10:00:00Z"), store, (L.STREAM_STAGING,))
    assert spark.table("staging.raw_orders_streaming").columns == list(CANONICAL_COLUMNS) and count("staging.raw_orders_streaming") == 1
    rows = spark.createDataFrame([(str(i), *[None] * 12) for i in range(5)], CANONICAL)
    store.replace(rows, L.FACT_ORDERS)
    store.replace(rows.where(F.col("order_id") > "2"), L.FACT_ORDERS)
    assert sorted(r.order_id for r in spark.sql("SELECT order_id FROM marts.fact_orders").collect()) == ["3", "4"]
