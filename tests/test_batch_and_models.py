"""Batch rules, latest-version choice and the summaries on hand-made orders (made up for the tests)."""

import datetime as dt
from decimal import Decimal


from ordermill.operators import audits as A
from ordermill.operators import batch_rules as B
from ordermill.operators import models as M
from ordermill.operators.dedup import dedup_latest_update
from ordermill.jobs import RUN_TIME
from ordermill.plans.batch import batch_staging_rows
from ordermill.schema import CANONICAL, SNAPSHOT

D = dt.datetime


def snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)


def order(oid, qty=1, price="1.00", status="PLACED", region="North", updated=D(2026, 1, 2), customer="C1", product="P1"):
    return (oid, customer, product, qty, Decimal(price), status, D(2026, 1, 1), updated, region)


def test_quality_filter_drops_only_failing_rows(spark):
    df = snapshot(spark, [
        order(None), order("O2", qty=0), order("O3", price="-0.01"), order("O4", price="0.00"),
        order("O5", qty=None), order("O6", status="shipped"),
    ])
    assert sorted(r.order_id for r in B.batch_quality_filter(df).collect()) == ["O4", "O6"]


def test_invalid_newest_version_exposes_older_one(spark):
    df = snapshot(spark, [
        order("O1", qty=3, updated=D(2026, 1, 2)), order("O1", qty=0, updated=D(2026, 1, 5)),
    ])
    rows = dedup_latest_update(B.batch_quality_filter(df)).collect()
    assert [(r.order_id, r.quantity) for r in rows] == [("O1", 3)]


def test_ties_resolve_the_same_way_whatever_the_partitioning(spark):
    rows = [order("O1", region=r, updated=D(2026, 1, 2)) for r in ("East", "West", "North")]
    rows += [order("O1", region=None, updated=None)]
    picks = set()
    for parts in (1, 3, 7):
        df = snapshot(spark, rows).repartition(parts)
        picks.add(tuple(dedup_latest_update(df).collect()[0]))
    assert len(picks) == 1 and next(iter(picks))[8] == "West"


def test_batch_rows_trim_region_and_round_half_up(spark):
    df = snapshot(spark, [order("O1", qty=1, price="2.675", region="  North  \t")])
    row = batch_staging_rows(df, RUN_TIME).collect()[0]
    assert row.region == "North  \t"
    assert row.order_total == Decimal("2.68")
    assert row.source == "batch" and row.order_date == dt.date(2026, 1, 1)


def curated(spark, rows):
    base = dict(
        order_id="O", customer_id="C1", product_id="P1", quantity=1, unit_price=Decimal("1"),
        order_total=Decimal("1.00"), order_status="PLACED", region="North", created_at=D(2026, 1, 1),
        updated_at=D(2026, 1, 1), order_date=dt.date(2026, 1, 1), source="batch", ingested_at=D(2026, 1, 1),
    )
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in CANONICAL.fields) for r in rows], CANONICAL)


def test_later_ingestion_wins_and_cancellation_removes_revenue(spark):
    staged = curated(spark, [
        dict(order_id="O1", updated_at=D(2026, 5, 1), ingested_at=D(2026, 5, 1)),
        dict(order_id="O1", updated_at=D(2026, 1, 1), ingested_at=D(2026, 6, 1), order_status="CANCELLED"),
        dict(order_id="O2", customer_id="C2", order_status="cancelled"),
        dict(order_id="O3", customer_id="C3", order_status=None),
    ])
    cur = M.orders_enriched(staged)
    assert {r.order_id: r.order_status for r in cur.collect()} == {"O1": "CANCELLED", "O2": "cancelled", "O3": None}
    assert [r.customer_id for r in M.customer_lifetime_value(cur).collect()] == ["C2"]
    assert M.fact_orders(cur).count() == 3


def test_top_products_cut_ties_by_lower_id(spark):
    rows = [dict(order_id=f"O{i}", product_id=f"P{i:02d}", order_total=Decimal(100 - i)) for i in range(9)]
    rows += [dict(order_id="X1", product_id="P20", order_total=Decimal(50)),
             dict(order_id="X2", product_id="P15", order_total=Decimal(50)),
             dict(order_id="X3", product_id="P30", order_total=Decimal(1))]
    top = M.top_products_by_revenue(M.product_revenue(curated(spark, rows))).collect()
    assert len(top) == 10 and top[-1].product_id == "P15"


def test_source_counts_report_empty_tables(spark):
    empty = spark.createDataFrame([], CANONICAL)
    one = curated(spark, [dict(order_id="O1")])
    counts = {r.source: r.order_count for r in M.source_row_counts(one, empty, one).collect()}
    assert counts == {"batch": 1, "streaming": 0, "uploads": 1}


def test_summaries_reconcile(spark):
    rows = [dict(order_id=f"O{i}", customer_id=f"C{i % 3}", region=["North", None][i % 2],
                 order_total=Decimal(i) / 4, quantity=i, order_status=["PLACED", "CANCELLED"][i % 5 == 0])
            for i in range(40)]
    cur = curated(spark, rows)
    rec = A.revenue_reconciliation(
        cur, M.daily_sales_by_region(cur), M.agg_daily_sales(cur), M.customer_lifetime_value(cur), M.product_sales(cur)
    ).collect()
    assert len(rec) == 5 and len({(r.order_count, r.units, r.revenue) for r in rec}) == 1


def test_constraint_audit_counts_each_rule(spark):
    df = snapshot(spark, [
        order("O1"), order("O1"), order(None), order("O2", qty=0), order("O3", price="-1.00"),
        order("O4", status="placed"), order("X" * 37), order("O5", region="R" * 21),
    ])
    got = {r.rule: r.violations for r in B.constraint_audit(df).collect()}
    assert got["order_id_unique"] == 1 and got["order_id_not_null"] == 1
    assert got["quantity_positive"] == 1 and got["unit_price_nonnegative"] == 1
    assert got["status_domain"] == 1 and got["order_id_length"] == 1 and got["region_length"] == 1
    assert got["customer_id_not_null"] == 0 and len(got) == 18


def test_key_audit_on_null_ids(spark):
    cur = curated(spark, [dict(order_id=None), dict(order_id="O1")])
    row = A.curated_key_audit(M.orders_enriched(cur.unionByName(cur))).collect()[0]
    assert (row.total_rows, row.distinct_order_ids, row.null_order_ids, row.duplicate_rows) == (2, 1, 1, 0)


def test_category_revenue_puts_unknown_products_in_null(spark):
    cur = curated(spark, [dict(order_id="O1", product_id="P1"), dict(order_id="O2", product_id="PX"),
                          dict(order_id="O3", product_id=None)])
    catalog = spark.createDataFrame([("P1", "n", "Audio", Decimal("9.99"))],
                                    "product_id string, product_name string, category string, list_price decimal(10,2)")
    got = {r.category: r.order_count for r in M.category_revenue(cur, catalog).collect()}
    assert got == {"Audio": 1, None: 2}


def test_curated_orders_do_not_depend_on_partitioning(spark, small_dir):
    from ordermill.plans.batch import batch_staging_rows as batch_rows
    from ordermill.plans.events import stream_staging_rows
    from ordermill.sources.tables import RawTables
    from tests.compare import spark_bag

    raw = RawTables(spark, small_dir)
    staged = M.union_staging(
        batch_rows(raw.order_snapshot(), RUN_TIME), stream_staging_rows(raw.order_events()),
        spark.createDataFrame([], CANONICAL),
    ).cache()
    bags = [spark_bag(M.orders_enriched(staged.repartition(n))) for n in (1, 5, 13)]
    assert bags[0] == bags[1] == bags[2]
    staged.unpersist()
