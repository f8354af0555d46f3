"""Analyses of orders on a few rows each, against results worked out by hand or in plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ordermill.operators.customers import customer_cohorts
from ordermill.operators.history import fulfilment_funnel, order_status_history, sales_restatement
from ordermill.operators.latency import stream_lookup_latency
from ordermill.operators.percentiles import ranked_values, share
from ordermill.schema import CANONICAL
from tests.compare import spark_bag

DAY = dt.date(2026, 3, 1)


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def order(order_id, total, ingested_at, status="PLACED", day=DAY, customer="C1"):
    values = {
        "order_id": order_id, "customer_id": customer, "quantity": 1, "order_total": Decimal(total), "order_status": status,
        "order_date": day, "ingested_at": ingested_at,
    }
    return tuple(values.get(f.name) for f in CANONICAL.fields)


def test_restatement_follows_every_version(spark):
    rows = [
        order("on time", 10, at(1, 12)),
        order("on time", 10, at(1, 12)),
        order("just in time", 20, at(2, 2)),
        order("late", 40, at(2, 2, 1)),
        order("corrected", 5, at(1, 9)), order("corrected", 7, at(5)),
        order("cancelled", 100, at(1, 9)), order("cancelled", 100, at(5), "CANCELLED"),
        order("moved", 3, at(1, 9)), order("moved", 3, at(5), day=dt.date(2026, 2, 27)),
        order("replaced before the report", 1000, at(1, 9)), order("replaced before the report", 1, at(1, 10)),
    ]
    found = {r.order_date: tuple(r)[1:] for r in sales_restatement(spark.createDataFrame(rows, CANONICAL)).collect()}
    assert found == {
        DAY: (6, Decimal(139), 5, Decimal(78), Decimal(-61)),
        dt.date(2026, 2, 27): (0, Decimal(0), 1, Decimal(3), Decimal(3)),
    }


REPORTS = "order_id string, order_status string, updated_at timestamp"


def test_equal_statuses_merge_into_one_period(spark):
    reports = [
        ("a", "PLACED", at(1)), ("a", "PLACED", at(1)), ("a", "PLACED", at(2)), ("a", "SHIPPED", at(3)), ("a", "PLACED", at(3)),
        ("a", "PLACED", at(4)), ("b", "placed", at(1)), ("b", None, at(1)), ("b", "CANCELLED", None), (None, "PLACED", at(1)),
    ]
    found = order_status_history(spark.createDataFrame(reports, REPORTS))
    rows = {(r.order_status, r.valid_from.astimezone(dt.timezone.utc).day, r.valid_to and r.valid_to.astimezone(dt.timezone.utc).day) for r in found.collect()}
    assert rows == {("PLACED", 1, 3), ("SHIPPED", 3, 4), ("PLACED", 4, None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning(order_id") == 1


def test_periods_neither_overlap_nor_leave_gaps(spark):
    random.seed(1)
    statuses = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "lost"]
    reports = [(f"o{random.randrange(40)}", random.choice(statuses), at(1, 0, random.randrange(30))) for _ in range(600)]
    periods = defaultdict(list)
    for r in order_status_history(spark.createDataFrame(reports, REPORTS).repartition(5)).collect():
        periods[r.order_id].append((r.valid_from, r.valid_to, r.order_status))
    assert len(periods) == 40
    for found in periods.values():
        found.sort()
        assert [end for _, end, _ in found] == [start for start, _, _ in found[1:]] + [None]
        assert all(a[2] != b[2] for a, b in zip(found, found[1:]))


def test_funnel_counts_what_follows_the_placing(spark):
    reports = [
        ("a", "DELIVERED", at(1)), ("a", "PLACED", at(2)), ("a", "SHIPPED", at(3)), ("a", "DELIVERED", at(4)), ("a", "CANCELLED", at(5)),
        ("b", "PLACED", at(1)), ("b", "DELIVERED", at(1, 1)),
        ("c", "DELIVERED", at(1)), ("c", "PLACED", at(2)), ("d", "SHIPPED", at(1)),
    ]
    history = order_status_history(spark.createDataFrame(reports, REPORTS))
    assert [tuple(r) for r in fulfilment_funnel(history).collect()] == [(DAY, 3, 1, 2, 1, 24.5)]
    nobody = fulfilment_funnel(history.where("order_id = 'c'")).collect()
    assert [tuple(r) for r in nobody] == [(DAY, 1, 0, 0, 0, None)]


def test_cohorts(spark):
    april, june = dt.date(2026, 4, 9), dt.date(2027, 3, 1)
    rows = [order(str(i), 2, at(1), customer="big") for i in range(50)]
    rows += [order("x", 3, at(1), customer="big", day=june), order("y", 4, at(1), customer="small"), order("z", 5, at(1), customer="new", day=april)]
    rows += [order("n", 9, at(1), customer=None), order("c", 9, at(1), "CANCELLED", customer="gone")]
    found = customer_cohorts(spark.createDataFrame(rows, CANONICAL))
    assert {tuple(r) for r in found.collect()} == {
        (DAY, 0, 2, 2, 51, Decimal(104)), (DAY, 12, 2, 1, 1, Decimal(3)), (dt.date(2026, 4, 1), 0, 1, 1, 1, Decimal(5)),
    }


def test_percentiles_of_a_skewed_group(spark):
    random.seed(2)
    values = [("big", random.randrange(-(10**8), 10**8)) for _ in range(4000)] + [("big", 7)] * 3000 + [("one", -5), ("one", None), ("two", 1), ("two", 2)]
    found = ranked_values(spark.createDataFrame(values, "name string, v long"), "name", "v", {"p50": share(50), "p95": share(95), "top": share(100)})
    big = sorted(v for name, v in values if name == "big")
    assert {tuple(r) for r in found.collect()} == {
        ("big", 7000, big[3499], big[6649], big[-1]), ("one", 1, -5, -5, -5), ("two", 2, 1, 2, 2),
    }


def test_latency_counts_the_first_commit_of_each_message(spark):
    accepted = [(1, "C", at(1)), (1, "C", at(1)), (2, "C", at(1)), (3, None, at(1)), (4, "C", at(1))]
    second = dt.timedelta(seconds=1)
    commits = [
        (1, 8, at(1) + second), (1, 9, at(1) + 5 * second), (2, 8, at(1) - dt.timedelta(microseconds=1500)), (2, 7, at(1) + second),
        (3, 8, at(1)), (5, 8, at(1)),
    ]
    found = stream_lookup_latency(
        spark.createDataFrame(accepted, "message_id long, customer_id string, ingested_at timestamp"),
        spark.createDataFrame(commits, "message_id long, batch_id long, committed_at timestamp"),
    )
    assert spark_bag(found.select("batch_id", "messages", "p50_ms", "p95_ms", "max_ms")) == {(8, 2, -1, 1000, 1000): 1}
