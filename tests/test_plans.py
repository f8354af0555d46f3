"""Physical plan checks: the properties that keep the jobs fast at scale."""

import re

from ordermill.operators import batch_rules as B
from ordermill.operators import models as M
from ordermill.operators.dedup import dedup_latest_update
from ordermill.plans.events import rejected_messages, stream_staging_rows
from ordermill.plans.uploads import upload_staging_rows
from ordermill.operators.csv_rules import checked_files
from ordermill.sources import uploads as U
from ordermill.sources.tables import RawTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan(dedup_latest_update(B.batch_quality_filter(RawTables(spark, small_dir).order_snapshot())))
    exchange = text.index("Exchange hashpartitioning(order_id")
    assert "WindowGroupLimit" in text[exchange:], "no group limit below the shuffle"
    assert "PushedFilters: [IsNotNull(order_id)" in text


def test_aggregations_combine_map_side(spark, small_dir):
    staged = stream_staging_rows(RawTables(spark, small_dir).order_events())
    text = plan(M.customer_lifetime_value(M.orders_enriched(staged)))
    assert "partial_sum(order_total" in text and "partial_count(1)" in text


def test_upload_prefix_reaches_the_scan(spark, small_dir):
    text = plan(U.pending_uploads(RawTables(spark, small_dir).upload_objects(), None))
    assert "PushedFilters: [IsNotNull(object_name), StringStartsWith(object_name,raw/uploads/)]" in text


def test_messages_are_parsed_once_and_no_python_runs(spark, small_dir):
    messages = RawTables(spark, small_dir).order_events()
    for df in (stream_staging_rows(messages), rejected_messages(messages)):
        text = plan(df)
        assert text.count("parseJson(") == 1, text
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_upload_records_are_parsed_once(spark, small_dir):
    files = U.pending_uploads(RawTables(spark, small_dir).upload_objects(), None)
    text = plan(upload_staging_rows(checked_files(files)))
    assert len(re.findall(r"regexp_extract_all\(text#\d+,", text)) == 1, text
    assert text.count("isValid()") == 1, text
    assert "EvalPython" not in text
