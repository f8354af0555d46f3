"""Stream and pre-publish rules on hand-made messages (all payloads are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from ordermill.operators import event_rules as E
from ordermill.plans.events import rejected_messages, stream_staging_rows
from ordermill.schema import MESSAGES
from ordermill.sources.events import event_log_scan

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
BASE = {
    "order_id": "O1", "customer_id": "C1", "product_id": "P1", "quantity": 2, "unit_price": 10.5,
    "order_status": "PLACED", "region": "North", "event_timestamp": "2026-03-01T10:00:00Z",
}


def payload(**overrides):
    import json

    doc = dict(BASE)
    for k, v in overrides.items():
        if v is _ABSENT:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc).encode()


_ABSENT = object()


def messages(spark, payloads):
    rows = [(i, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES)


def verdicts(spark, payloads):
    out = E.event_validate(messages(spark, payloads)).orderBy("message_id").collect()
    return [(r.accepted, r.reject_reason, r.quantity, r.unit_price) for r in out]


def test_parse_failures_are_named_in_order(spark):
    rows = E.event_parse(messages(spark, [
        b"\xff\xfe{}", b'{"order_id": "O1"', b"[1, 2]", b"42", b"", payload(region=_ABSENT, quantity=_ABSENT),
        payload(region=None),
    ])).orderBy("message_id").collect()
    assert [r.reject_reason for r in rows] == [
        "invalid_utf8", "invalid_json", "not_object", "not_object", "invalid_json", "missing_keys", None,
    ]
    assert rows[5].missing_keys == ["quantity", "region"]
    assert rows[6].parse_ok and rows[6].missing_keys is None


@pytest.mark.parametrize("quantity,expected", [
    (2.9, (True, None, 2)), ("3", (True, None, 3)), ("2.9", (False, "bad_quantity", None)),
    (0.5, (False, "nonpositive_quantity", None)), (None, (False, "bad_quantity", None)),
    (True, (False, "bad_quantity", None)), (-2.9, (False, "nonpositive_quantity", None)),
    (99999999999999999999, (False, "bad_quantity", None)),
])
def test_quantity_conversion(spark, quantity, expected):
    accepted, reason, q, _ = verdicts(spark, [payload(quantity=quantity)])[0]
    assert (accepted, reason, q) == expected


def test_price_status_and_time_rules(spark):
    got = verdicts(spark, [
        payload(unit_price=-1.25), payload(unit_price="abc"), payload(unit_price="65.74"),
        payload(unit_price=None), payload(order_status="placed"), payload(order_status=" SHIPPED"),
        payload(event_timestamp="2026-03-01T10:00:00-05:00"), payload(event_timestamp="2026-03-01T10:00:00"),
        payload(event_timestamp="2026-03-01T10:00:00.123456+00:00"), payload(event_timestamp=20260301),
    ])
    assert [g[1] for g in got] == [
        None, "bad_price", None, "bad_price", "bad_status", "bad_status",
        "bad_timestamp", "bad_timestamp", None, "bad_timestamp",
    ]
    assert got[0][3] == Decimal("-1.25") and got[2][3] == Decimal("65.74")


def test_a_final_line_end_is_no_part_of_a_number_or_time(spark):
    from pyspark.sql import functions as F

    from ordermill.functions.json_fields import whole_quantity
    from ordermill.functions.timestamps import STREAM_EVENT_TIME, parse_instant

    row = spark.createDataFrame([("2026-03-01T10:00:00Z", '"3"'), ("2026-03-01T10:00:00Z\n", '"3\\n"')], "time string, json string").select(
        parse_instant(F.col("time")).isNotNull().alias("any"), parse_instant(F.col("time"), STREAM_EVENT_TIME).isNotNull().alias("stream"),
        whole_quantity(F.parse_json("json")).alias("quantity"))
    assert [tuple(r) for r in row.collect()] == [(True, True, 3), (False, False, None)]


def test_quantity_rule_comes_before_price(spark):
    assert verdicts(spark, [payload(quantity="x", unit_price="abc")])[0][1] == "bad_quantity"
    assert verdicts(spark, [payload(quantity=0, unit_price="abc")])[0][1] == "bad_price"


def test_enrich_takes_times_from_the_event(spark):
    row = stream_staging_rows(messages(spark, [
        payload(updated_at="2020-01-01T00:00:00Z", created_at="2020-01-01T00:00:00Z",
                event_timestamp="2026-03-01T23:30:00Z", unit_price=2.675, quantity=1, note="x" * 5000),
    ])).collect()[0]
    assert row.created_at == row.updated_at == dt.datetime(2026, 3, 1, 23, 30)
    assert row.order_date == dt.date(2026, 3, 1)
    assert row.order_total == Decimal("2.68")
    assert row.ingested_at == T0.replace(tzinfo=None)
    assert row.source == "streaming"


def test_redelivery_counts_once_and_republish_counts_again(spark):
    p = payload()
    df = spark.createDataFrame([(1, T0, p), (1, T0, p), (2, T0, p)], MESSAGES)
    assert stream_staging_rows(df).count() == 2
    bad = spark.createDataFrame([(1, T0, b"[]"), (1, T0, b"[]")], MESSAGES)
    assert rejected_messages(bad).count() == 1


def test_preflight_allows_any_offset_and_skips_blank_lines(spark):
    rows = E.event_preflight(messages(spark, [
        b"   \n\t", payload(unit_price="abc", event_timestamp="2026-03-01T10:00:00-05:00"),
        payload(event_timestamp="2026-03-01 10:00:00"), payload(event_timestamp="20260301T100000Z"),
        payload(quantity=0), b"\xff",
    ])).orderBy("message_id").collect()
    assert [(r.message_id, r.reject_reason) for r in rows] == [
        (1, None), (2, None), (3, "bad_timestamp"), (4, "bad_quantity"), (5, "invalid_utf8"),
    ]


def test_log_scan_strips_white_space(spark):
    rows = event_log_scan(messages(spark, [b"  {\"a\": 1}\r\n", b"\t \n", b"\xff"])).orderBy("message_id").collect()
    assert [(r.message_id, r.line) for r in rows] == [(0, '{"a": 1}'), (2, None)]


def test_strict_mode_stops_at_a_bad_message(spark):
    good = stream_staging_rows(messages(spark, [payload()]), on_error="fail")
    assert good.count() == 1
    with pytest.raises(Exception, match="rejected message 1: bad_status"):
        stream_staging_rows(messages(spark, [payload(), payload(order_status="placed")]), on_error="fail").collect()
