"""Random order messages (made up by the test) are judged as a plain-Python statement of the rules judges them."""

import datetime as dt
import json
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.operators import event_rules as E
from ordermill.schema import MESSAGES

STATUSES = {"PLACED", "SHIPPED", "DELIVERED", "CANCELLED"}
KEYS = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_status", "region", "event_timestamp"]
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)")
DECIMAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")

QUANTITIES = st.one_of(
    st.integers(-3, 12), st.floats(-3, 12, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from(["3", "-2", "2.9", " 4", "x", "", True, False, None, 2**70, 1e25]),
)
PRICES = st.one_of(
    st.decimals(-100, 1000, places=2).map(float), st.integers(-5, 500),
    st.sampled_from(["65.74", "abc", "1e3", " 12.5 ", "12,50", None, True, "nan"]),
)
TIMES = st.sampled_from([
    "2026-03-01T10:00:00Z", "2026-03-01T10:00:00+00:00", "2026-03-01T10:00:00.123456Z",
    "2026-03-01T10:00:00-05:00", "2026-03-01T10:00:00", "2026-03-01 10:00:00Z", "20260301T100000Z",
    "yesterday", "2026-02-30T10:00:00Z", 20260301, None,
])


def expected(doc):
    if not isinstance(doc, dict):
        return "not_object", None
    if any(k not in doc for k in KEYS):
        return "missing_keys", None
    q = doc["quantity"]
    if isinstance(q, bool) or q is None:
        qty = None
    elif isinstance(q, int):
        qty = q if -2**63 <= q < 2**63 else None
    elif isinstance(q, float):
        qty = int(q) if abs(q) < 2**63 else None
    elif isinstance(q, str) and re.fullmatch(r"[+-]?[0-9]+", q):
        qty = int(q) if -2**63 <= int(q) < 2**63 else None
    else:
        qty = None
    p = doc["unit_price"]
    price_ok = (not isinstance(p, bool) and isinstance(p, (int, float))) or (
        isinstance(p, str) and DECIMAL.fullmatch(p) is not None
    )
    if qty is None:
        return "bad_quantity", None
    if not price_ok:
        return "bad_price", None
    if qty <= 0:
        return "nonpositive_quantity", None
    if doc["order_status"] not in STATUSES or not isinstance(doc["order_status"], str):
        return "bad_status", None
    t = doc["event_timestamp"]
    if not isinstance(t, str) or not STAMP.fullmatch(t):
        return "bad_timestamp", None
    try:
        dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return "bad_timestamp", None
    return None, qty


@st.composite
def message(draw):
    doc = {
        "order_id": "O1", "customer_id": "C1", "product_id": "P1", "region": draw(st.sampled_from(["N", None])),
        "quantity": draw(QUANTITIES), "unit_price": draw(PRICES),
        "order_status": draw(st.sampled_from(["PLACED", "CANCELLED", "placed", " SHIPPED", 7])),
        "event_timestamp": draw(TIMES), "note": "x",
    }
    for k in draw(st.lists(st.sampled_from(KEYS), max_size=1)):
        doc.pop(k, None)
    shape = draw(st.sampled_from(["object", "object", "object", "array"]))
    return json.dumps(doc if shape == "object" else [doc]).encode()


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message(), min_size=1, max_size=40))
def test_validation_matches_plain_python(spark, payloads):
    stamp = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(i, stamp, p) for i, p in enumerate(payloads)], MESSAGES)
    got = {r.message_id: (r.reject_reason, r.quantity) for r in E.event_validate(df).collect()}
    want = {i: expected(json.loads(p)) for i, p in enumerate(payloads)}
    assert got == want
    prices = {r.message_id: r.unit_price for r in E.event_validate(df).collect() if r.accepted}
    for i, price in prices.items():
        raw = json.loads(payloads[i])["unit_price"]
        assert price == Decimal(str(raw).strip()).quantize(Decimal("0.000001"))
