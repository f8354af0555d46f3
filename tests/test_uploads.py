"""Upload parsing and whole-file verdicts on hand-made files (all file contents are made up for the tests)."""

import csv
import datetime as dt
import io
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.operators import csv_rules as C
from ordermill.plans.uploads import upload_ingest, upload_staging_rows
from ordermill.schema import UPLOAD_OBJECTS
from ordermill.sinks.tables import TableStore
from ordermill.sources import uploads as U
from ordermill.sources.tables import RawTables

T = dt.datetime(2026, 3, 2, 8, 0)
HEADER = "order_id,customer_id,product_id,quantity,unit_price,order_status,created_at,updated_at,region"


def row(oid="O1", qty="2", price="10.50", status="PLACED", created="2026-03-01T10:00:00Z",
        updated="2026-03-01T11:00:00Z", region="North"):
    return f"{oid},C1,P1,{qty},{price},{status},{created},{updated},{region}"


def objects(spark, files):
    rows = [(name, gen, T, len(body), body) for name, gen, body in files]
    return spark.createDataFrame(rows, UPLOAD_OBJECTS)


def verdicts(spark, files):
    df = C.csv_file_verdict(C.checked_files(U.pending_uploads(objects(spark, files), None)))
    return {r.object_name: (r.accepted, r.reject_reason, r.record_no, r.row_count) for r in df.collect()}


def test_verdicts_follow_the_first_failure(spark):
    files = [
        ("raw/uploads/a/ok.csv", 1, (HEADER + "\n" + row() + "\n" + row("O2") + "\n").encode()),
        ("raw/uploads/a/empty.csv", 1, b""),
        ("raw/uploads/a/blank.csv", 1, b"\n\n\r\n"),
        ("raw/uploads/a/header_only.csv", 1, (HEADER + "\r\n").encode()),
        ("raw/uploads/a/missing.csv", 1, b"order_id,customer_id,product_id,quantity,unit_price,order_status,created_at\n"),
        ("raw/uploads/a/two_bad.csv", 1, "\n".join([HEADER, row(), row(status="placed"), row(), row(qty="x")]).encode()),
        ("raw/uploads/a/short.csv", 1, (HEADER + "\n" + "O1,C1,P1,2,10.50,PLACED\n").encode()),
        ("raw/uploads/a/latin1.csv", 1, (HEADER + "\n" + row(region="Süd")).encode("latin-1")),
        ("raw/uploads/a/slashes.csv", 1, (HEADER + "\n" + row(created="2026/03/01 10:00")).encode()),
        ("raw/uploads/a/comma_price.csv", 1, (HEADER + "\n" + row(price='"12,50"')).encode()),
        ("raw/archive/x.csv", 1, b""),
    ]
    got = verdicts(spark, files)
    assert got == {
        "raw/uploads/a/ok.csv": (True, None, None, 2),
        "raw/uploads/a/empty.csv": (False, "no_header", None, None),
        "raw/uploads/a/blank.csv": (False, "no_header", None, None),
        "raw/uploads/a/header_only.csv": (True, None, None, 0),
        "raw/uploads/a/missing.csv": (False, "missing_columns", None, None),
        "raw/uploads/a/two_bad.csv": (False, "bad_status", 3, None),
        "raw/uploads/a/short.csv": (False, "bad_created_at", 2, None),
        "raw/uploads/a/latin1.csv": (False, "undecodable", None, None),
        "raw/uploads/a/slashes.csv": (False, "bad_created_at", 2, None),
        "raw/uploads/a/comma_price.csv": (False, "bad_price", 2, None),
    }


def test_missing_columns_are_sorted(spark):
    body = b"order_id,customer_id,product_id,quantity,unit_price,order_status,created_at\n"
    rows = C.csv_header_check(objects(spark, [("raw/uploads/m.csv", 1, body)])).collect()
    assert rows[0].missing_columns == ["region", "updated_at"]


def test_fields_bind_by_the_files_own_header(spark):
    text = (
        "﻿region,note,quantity,unit_price,order_status,created_at,updated_at,order_id,customer_id,product_id\r\n"
        '"East","a, ""quoted""\nsecond line",3,1.10,SHIPPED,2026-03-01T23:30:00-05:00,2026-03-02 01:00:00,O9,,P9\r\n'
        "\r\n"
        "West,,1,2.675,PLACED,2026-03-01T10:00:00Z,2026-03-01T10:00:00+00:00,O10,C2,P9\r\n"
    )
    staged = upload_staging_rows(C.checked_files(objects(spark, [("raw/uploads/x/y.csv", 7, text.encode())])))
    rows = {r.order_id: r for r in staged.collect()}
    first = rows["O9"]
    assert (first.region, first.quantity, first.customer_id) == ("East", 3, None)
    assert first.created_at == dt.datetime(2026, 3, 2, 4, 30)
    assert first.order_date == dt.date(2026, 3, 1)
    assert first.updated_at == dt.datetime(2026, 3, 2, 1, 0)
    assert rows["O10"].order_total == Decimal("2.68")
    scan = U.csv_header_scan(objects(spark, [("raw/uploads/x/y.csv", 7, text.encode())])).collect()
    assert [r.record_no for r in scan] == [2, 3]
    assert scan[0].fields["note"] == 'a, "quoted"\nsecond line'
    assert scan[1].fields.get("note") is None


def test_repeated_header_name_keeps_the_later_field(spark):
    text = "a,a,b\n1,2\n"
    rows = U.csv_header_scan(objects(spark, [("raw/uploads/d.csv", 1, text.encode())])).collect()
    assert rows[0].fields == {"a": "2"}


def _python_records(content: bytes):
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    reader = csv.reader(io.StringIO(text, newline=""))
    rows = [r for r in reader if r]
    if not rows:
        return []
    header, out = rows[0], []
    for i, rec in enumerate(rows[1:], start=2):
        fields = {}
        for name, value in zip(header, rec):
            fields[name] = value if value != "" else None
        out.append((i, fields))
    return out


def test_scan_equals_pythons_csv_reader_on_the_sample_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        raw = RawTables(spark, folder).upload_objects()
        pending = U.pending_uploads(raw, None)
        got = {(r.object_name, r.generation, r.record_no): r.fields for r in U.csv_header_scan(pending).collect()}
        want = {}
        for r in pending.collect():
            try:
                recs = _python_records(bytes(r.content))
            except UnicodeDecodeError:
                continue
            for no, fields in recs:
                want[(r.object_name, r.generation, no)] = fields
        assert got == want


def test_rerun_adds_nothing_and_a_new_generation_loads_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(root, "store"))
    first = [("raw/uploads/p/a.csv", 1, (HEADER + "\n" + row() + "\n").encode()),
             ("raw/uploads/p/bad.csv", 1, (HEADER + "\n" + row(qty="0") + "\n").encode())]
    assert upload_ingest(objects(spark, first), store).count() == 1
    assert upload_ingest(objects(spark, first), store).count() == 1
    again = first + [("raw/uploads/p/a.csv", 2, (HEADER + "\n" + row() + "\n" + row("O3") + "\n").encode())]
    assert upload_ingest(objects(spark, again), store).count() == 3
    ledger = store.read("ops/upload_ledger").collect()
    assert sorted((r.object_name, r.generation, r.outcome) for r in ledger) == [
        ("raw/uploads/p/a.csv", 1, "accepted"), ("raw/uploads/p/a.csv", 2, "accepted"),
        ("raw/uploads/p/bad.csv", 1, "rejected"),
    ]
    quarantine = store.read("ops/upload_quarantine").collect()
    assert [(q.quarantine_path, q.reject_reason) for q in quarantine] == [("raw/rejected/p/bad.csv", "nonpositive_quantity")]


def test_a_run_that_dies_before_the_ledger_leaves_nothing_visible(spark):
    from ordermill.operators.csv_rules import checked_files as decide
    from ordermill.plans import uploads as P

    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store"))
    files = objects(spark, [("raw/uploads/p/a.csv", 1, (HEADER + "\n" + row() + "\n" + row("O2") + "\n").encode())])
    # A crashed run: its staging rows and verdicts were written, its ledger rows never were.
    dead = "00000000000000000001-deadbeef"
    checked = decide(U.pending_uploads(files, None))
    store.append(P.upload_staging_rows(checked), f"{P.UPLOAD_STAGING}/run_id={dead}")
    store.append(C.csv_file_verdict(checked).select("*", F.lit(dead).alias("run_id")), P.UPLOAD_VERDICTS)
    assert P.read_upload_staging(store).count() == 0
    assert upload_ingest(files, store).count() == 2
    assert P.read_verdicts(store).count() == 1
    assert upload_ingest(files, store).count() == 2


def test_a_short_record_binds_a_repeated_column_to_the_field_it_reaches(spark):
    header = HEADER + ",quantity"
    files = [
        ("raw/uploads/r/short.csv", 1, (header + "\n" + row(qty="4") + "\n").encode()),
        ("raw/uploads/r/full.csv", 1, (header + "\n" + row(qty="4") + ",x\n").encode()),
    ]
    got = verdicts(spark, files)
    assert got["raw/uploads/r/short.csv"] == (True, None, None, 1)
    assert got["raw/uploads/r/full.csv"] == (False, "bad_quantity", 2, None)
    staged = upload_staging_rows(C.checked_files(objects(spark, files[:1]))).collect()
    assert [r.quantity for r in staged] == [4]
