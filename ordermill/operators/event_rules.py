"""Stream rules: decode and parse a message, then validate it in a fixed order.

``event_parse`` and ``event_validate`` follow the streaming route;
``event_preflight`` is the lighter screen run over the event log before
publishing (no price rule, any timestamp offset).  Each rule yields the
*first* failure as ``reject_reason`` instead of raising, so bad messages are
set aside with a reason and never stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import json_fields as J
from ordermill.functions.money import total_too_large
from ordermill.functions.text import decode_utf8, strip_whitespace
from ordermill.functions.timestamps import ISO_DATE_TIME, STREAM_EVENT_TIME, parse_instant
from ordermill.operators.select import rows_where
from ordermill.schema import EVENT_REQUIRED_KEYS, STATUSES
from ordermill.sources.events import distinct_messages


#: Follows each message's text when it is parsed; no message may hold it.
_END = "end-of-message-5f0c2a9e71"


def with_doc(rows: DataFrame, text: str) -> DataFrame:
    """Add ``doc``, the JSON value that column ``text`` holds, NULL unless it holds just one.

    Spark's parser ignores what follows a complete value.  The text is
    therefore parsed as the first element of a list whose second element is
    known: anything after the value is an error, or keeps that element from
    being read back in its place.
    """
    value = F.col(text)
    alone = ~value.contains(_END)
    listed = rows.withColumn("_listed", F.when(alone, F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))))
    closed = F.try_variant_get("_listed", "$[1]", "string") == _END
    return listed.withColumn("doc", F.when(closed, F.try_variant_get("_listed", "$[0]", "variant"))).drop("_listed")


def _parse_checks(doc: Column, text: Column) -> dict[str, Column]:
    """Parse-stage reason and missing keys of a parsed ``doc`` (a column, parsed once).

    Valid JSON is an object exactly when its text opens with a brace, which
    is cheaper to test than the parsed value's type.
    """
    missing = F.array_compact(F.array(*[
        F.when(J.field(doc, k).isNull(), F.lit(k)) for k in sorted(EVENT_REQUIRED_KEYS)
    ]))
    reason = (
        F.when(text.isNull(), F.lit("invalid_utf8"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(~text.rlike("^[ \\t\\n\\r]*\\{"), F.lit("not_object"))
        .when(F.size(missing) > 0, F.lit("missing_keys"))
    )
    return {"parse_reason": reason, "missing_keys": F.when(reason == "missing_keys", missing)}


def with_parse(messages: DataFrame) -> DataFrame:
    """Add ``doc`` (the payload as VARIANT), ``parse_reason`` and ``missing_keys``.

    The payload is decoded and parsed in its own step so that every later
    field lookup reads the parsed value instead of parsing again.
    """
    text = decode_utf8(F.col("payload"))
    parsed = with_doc(messages.withColumn("_text", text), "_text")
    return parsed.withColumns(_parse_checks(F.col("doc"), F.col("_text"))).drop("_text")


def event_parse(messages: DataFrame) -> DataFrame:
    """One row per distinct message: parse_ok, reject_reason and the sorted missing keys."""
    parsed = with_parse(messages).select(
        "message_id",
        F.col("parse_reason").isNull().alias("parse_ok"),
        F.col("parse_reason").alias("reject_reason"),
        "missing_keys",
    )
    return distinct_messages(parsed)


def with_validation(parsed: DataFrame, time_pattern: str = STREAM_EVENT_TIME) -> DataFrame:
    """Add the stream's converted fields and ``reject_reason`` (NULL when accepted).

    Rule order: bad_quantity, bad_price, nonpositive_quantity, bad_status,
    bad_timestamp, total_too_large, after the parse checks.
    """
    doc = F.col("doc")
    quantity = J.whole_quantity(J.field(doc, "quantity"))
    price = J.finite_price(J.field(doc, "unit_price"))
    status = J.string_value(J.field(doc, "order_status"))
    event_time = parse_instant(J.string_value(J.field(doc, "event_timestamp")), time_pattern)
    staged = parsed.withColumns({
        "_quantity": quantity, "_price": price, "_status": status, "_event_time": event_time,
    })
    reason = F.coalesce(
        F.col("parse_reason"),
        F.when(F.col("_quantity").isNull(), F.lit("bad_quantity")),
        F.when(F.col("_price").isNull(), F.lit("bad_price")),
        F.when(F.col("_quantity") <= 0, F.lit("nonpositive_quantity")),
        F.when(F.col("_status").isNull() | ~F.col("_status").isin(*STATUSES), F.lit("bad_status")),
        F.when(F.col("_event_time").isNull(), F.lit("bad_timestamp")),
        F.when(total_too_large(F.col("_quantity"), F.col("_price")), F.lit("total_too_large")),
    )
    return staged.withColumn("reject_reason", reason)


def validated_messages(messages: DataFrame, time_pattern: str = STREAM_EVENT_TIME) -> DataFrame:
    """Messages (not deduplicated here) with parse and validation columns."""
    return with_validation(with_parse(messages), time_pattern)


def event_validate(messages: DataFrame) -> DataFrame:
    """One row per distinct message: accepted, reject_reason, converted quantity and price."""
    checked = validated_messages(messages)
    accepted = F.col("reject_reason").isNull()
    return distinct_messages(checked.select(
        "message_id",
        accepted.alias("accepted"),
        "reject_reason",
        F.when(accepted, F.col("_quantity")).alias("quantity"),
        F.when(accepted, F.col("_price")).alias("unit_price"),
    ))


def with_preflight_reason(lines: DataFrame) -> DataFrame:
    """Add the first failed pre-publish rule of each log ``line`` as ``reject_reason``."""
    parsed = with_doc(lines, "line")
    checks = _parse_checks(F.col("doc"), F.col("line"))
    doc = F.col("doc")
    staged = parsed.withColumns({
        "_parse_reason": checks["parse_reason"],
        "_quantity": J.whole_quantity(J.field(doc, "quantity")),
        "_status": J.string_value(J.field(doc, "order_status")),
        "_stamp": parse_instant(J.string_value(J.field(doc, "event_timestamp")), ISO_DATE_TIME),
    })
    return staged.withColumn("reject_reason", F.coalesce(
        F.col("_parse_reason"),
        F.when(F.col("_quantity").isNull() | (F.col("_quantity") <= 0), F.lit("bad_quantity")),
        F.when(F.col("_status").isNull() | ~F.col("_status").isin(*STATUSES), F.lit("bad_status")),
        F.when(F.col("_stamp").isNull(), F.lit("bad_timestamp")),
    ))


def event_preflight(messages: DataFrame) -> DataFrame:
    """One verdict per non-blank log line: ok, or the first failed rule (prices unchecked)."""
    line = strip_whitespace(decode_utf8(F.col("payload")))
    lines = messages.select("message_id", line.alias("line"))
    lines = rows_where(lines, F.col("line").isNull() | (F.col("line") != ""), ["message_id", "line"])
    judged = with_preflight_reason(lines)
    return distinct_messages(judged.select(
        "message_id", F.col("reject_reason").isNull().alias("ok"), "reject_reason"
    ))
