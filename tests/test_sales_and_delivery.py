"""Sales cube, payment checks, next purchases, backlog and delivery promises on rows worked out by hand."""

import os
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from agora.plans import baskets, cube, delivery, order_level
from agora.sources.tables import Marketplace
from tests.test_order_analyses import market


def test_findings_of_unbalanced_orders(spark):
    item = lambda order, price, freight="0": {"order_id": order, "order_item_id": 1, "product_id": 1, "seller_id": 1, "price": price and D(price), "freight_value": D(freight)}
    paid = lambda order, n, value: {"order_id": order, "payment_sequential": n, "payment_value": D(value)}
    m = market(
        spark,
        market_orders=[{"order_id": i, "order_status": "shipped"} for i in range(1, 9)],
        order_items=[item(1, "10", "2"), item(2, "10"), item(3, "10"), item(4, None), item(4, "5"), item(5, "10"), item(5, "10"), item(9, "1")],
        order_payments=[paid(1, 1, "7"), paid(1, 1, "7"), paid(1, 2, "5"), paid(2, 1, "9.99"), paid(4, 1, "5"), paid(5, 1, "21"), paid(6, 1, "3"), paid(9, 1, "1")],
    )
    assert {(r["order_id"], r["order_status"], r["difference"], r["finding"]) for r in order_level.payment_reconciliation(m).collect()} == {
        (2, "shipped", D("-0.01"), "underpaid"), (3, "shipped", D("-10.00"), "no payments"), (4, "shipped", D("0.00"), "amount missing"),
        (5, "shipped", D("1.00"), "overpaid"), (6, "shipped", D("3.00"), "no items"), (9, None, D("0.00"), "unknown order"),
    }


def test_steps_to_the_next_purchase(spark):
    # Person 1 buys a+b, then a on the same day, then b ten days later; person 2 buys once.
    start = datetime(2024, 1, 1)
    orders = [(1, 1, start, "ab"), (2, 2, start + timedelta(hours=12), "a"), (3, 1, start + timedelta(days=10), "bb"), (4, 3, start, "a"), (5, 3, None, "a"), (6, 3, start, "?")]
    m = market(
        spark,
        customers=[{"customer_id": 1, "customer_unique_id": 1}, {"customer_id": 2, "customer_unique_id": 1}, {"customer_id": 3, "customer_unique_id": 2}],
        products=[{"product_id": ord(c), "product_category_name": c} for c in "ab"] + [{"product_id": ord("?")}],
        market_orders=[{"order_id": i, "customer_id": c, "order_status": "delivered", "order_purchase_timestamp": at} for i, c, at, _ in orders],
        order_items=[{"order_id": i, "order_item_id": n, "product_id": ord(c), "seller_id": 1} for i, *_, held in orders for n, c in enumerate(held)],
    )
    assert {tuple(r) for r in baskets.next_category_bought(m).collect()} == {("a", "a", 1, D("33.33"), D("0.5")), ("b", "a", 1, D("50.00"), D("0.5")), ("a", "b", 1, D("33.33"), D("9.5"))}


def test_backlog_counts_orders_at_midnight(spark):
    day = lambda d, h=12: datetime(2024, 1, d, h)
    columns = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_status")
    rows = [
        (day(1), day(2), day(3), day(5, 0), "delivered"),  # arrives at midnight: still under way at the end of day 4
        (day(2), None, day(2), None, "shipped"),
        (day(5), None, None, day(5), "delivered"),
        (day(3), None, None, None, "canceled"),
        (day(3), day(3), day(3), None, "delivered"),
        (day(4), day(1), None, None, None),  # approved before it was bought
    ]
    m = market(spark, market_orders=[{"order_id": i, **dict(zip(columns, r))} for i, r in enumerate(rows)])
    got = {(r["day"].day, r["stage"]): r["waiting_orders"] for r in delivery.fulfilment_backlog_by_day(m).collect()}
    waiting = {(1, "awaiting approval"): 1, (2, "awaiting carrier"): 1, (2, "in transit"): 1, (3, "in transit"): 2, (4, "in transit"): 2, (4, "awaiting carrier"): 1, (5, "in transit"): 1, (5, "awaiting carrier"): 1}
    assert got == {(d, s): waiting.get((d, s), 0) for d in range(1, 6) for s in delivery.STAGES}
    assert delivery.fulfilment_backlog_by_day(market(spark, market_orders=[])).count() == 0


@pytest.mark.parametrize("share", [0.9, 0.5])
def test_promises_are_kept_as_often_as_stated(spark, data_root, share):
    m = Marketplace.read(spark, os.path.join(data_root, "sf0.1"))
    promised = delivery.delivery_time_promises(m, share=share)
    days = (F.unix_micros(F.col("order_delivered_customer_date").cast("timestamp")) - F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))) / 86_400_000_000
    arrived = promised.join(m.orders, "order_id").where("order_delivered_customer_date IS NOT NULL")
    kept, n = arrived.agg(F.avg((days <= F.col("promised_days")).cast("double")), F.count("*")).first()
    assert n >= 500 and abs(kept - share) <= 0.05


def test_what_happens_later_changes_no_promise(spark, sf001):
    m, as_of = Marketplace.read(spark, sf001), datetime(2023, 9, 1)
    late = lambda c: F.when(F.col(c) <= F.lit("2023-09-01").cast("timestamp_ntz"), F.col(c)).alias(c)
    unaware = m.orders.withColumns({c: late(c) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}).withColumn("order_status", F.lit("created"))
    other = Marketplace.of(spark, market_orders=unaware, order_items=m.items, customers=m.customers, sellers=m.sellers)
    ask = lambda market: {r[0]: r[1] for r in delivery.delivery_time_promises(market, as_of).collect()}
    got = ask(m)
    assert got == ask(other) and min(got.values()) > 0
    assert len(got) == m.orders.where("order_purchase_timestamp > '2023-09-01'").count()


def test_promises_without_earlier_deliveries(spark):
    bought = [{"order_id": i, "customer_id": 1, "order_purchase_timestamp": datetime(2024, 1, 1) + timedelta(days=100 * i)} for i in range(3)]
    tables = {"order_items": [], "customers": [], "sellers": []}
    assert [tuple(r) for r in delivery.delivery_time_promises(market(spark, market_orders=bought, **tables)).collect()] == [(2, delivery.FIRST_PROMISE_DAYS)]
    assert delivery.delivery_time_promises(market(spark, market_orders=[], **tables)).count() == 0
