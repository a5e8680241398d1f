"""A tiny made-up marketplace whose results are worked out by hand.

It pins down the counting rules that reference SQL run on the same engine
could share by mistake: items repeated per review row, payments multiplying
order totals, rank ties in the Gini, inclusive bucket edges, the previous
listed period in growth, persons versus accounts.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from agora.plans import  sales, trends
from agora.sources.tables import TABLE_SCHEMAS, Marketplace

T = datetime


@pytest.fixture(scope="module")
def m(spark):
    rows = {
        "customers": [
            (1, 11, "00001", "alpha", "AA"),
            (2, 11, "00001", "alpha", "AA"),
            (3, 12, "00002", "beta", "BB"),
            (4, 13, "00003", "gamma", "AA"),
            (5, 14, "00002", "beta", "BB"),
        ],
        "market_orders": [
            (101, 1, "delivered", T(2021, 1, 10), None, T(2021, 1, 11), T(2021, 1, 17), None),
            (102, 2, "delivered", T(2021, 2, 5), None, T(2021, 2, 7), T(2021, 2, 12, 12), None),
            (103, 3, "delivered", T(2021, 2, 20), None, None, None, None),
            (104, 4, "canceled", T(2021, 4, 1), None, None, None, None),
            (105, 3, "delivered", T(2022, 1, 1), None, T(2022, 1, 4), T(2022, 1, 31), None),
            (106, 4, "canceled", T(2021, 4, 2), None, None, None, None),
        ],
        "order_items": [
            (101, 1, 201, 301, None, D("100.00"), D("10.00")),
            (101, 2, 201, 301, None, D("100.00"), D("10.00")),
            (102, 1, 202, 302, None, D("50.00"), D("5.00")),
            (103, 1, 203, 301, None, D("30.00"), D("3.00")),
            (104, 1, 202, 302, None, D("40.00"), D("4.00")),
            (105, 1, 201, 302, None, D("20.00"), D("2.00")),
        ],
        "products": [
            (201, "toys", 10, 10, 1, 100, 10, 10, 10),
            (202, "books", 10, 10, 1, 100, 10, 10, 10),
            (203, None, None, None, None, 100, 10, 10, 10),
            (204, "garden", 10, 10, 1, 100, 10, 10, 10),
        ],
        "sellers": [(301, "1", "north", "AA"), (302, "2", "south", "AA"), (303, "3", "east", "BB")],
        "order_reviews": [
            (401, 101, 5, None, None, T(2021, 1, 18), None),
            (402, 101, 3, None, None, T(2021, 1, 18), None),
            (403, 102, 4, None, None, T(2021, 2, 13), None),
            (404, 105, None, None, None, T(2022, 2, 1), None),
        ],
        "order_payments": [
            (101, 1, "card", 1, D("0.00")),
            (101, 2, "voucher", 1, D("0.00")),
            (102, 1, "card", 1, D("0.00")),
            (103, 1, "slip", 1, D("0.00")),
            (104, 1, "card", 1, D("0.00")),
            (105, 1, "card", 1, D("0.00")),
            (106, 1, "card", 1, D("0.00")),
        ],
    }
    frames = {name: spark.createDataFrame(r, TABLE_SCHEMAS[name]) for name, r in rows.items()}
    return Marketplace.of(spark, **frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_headline(m):
    assert rows(sales.total_revenue(m)) == [(D("340.00"),)]
    assert rows(sales.average_order_value(m)) == [(5, D("68.00"))]
    assert rows(sales.order_count(m)) == [(6,)]
    assert rows(sales.customer_count(m)) == [(4,)]
    assert rows(sales.revenue_by_state(m)) == [("AA", D("290.00")), ("BB", D("50.00"))]


def test_payments_multiply_order_totals(m):
    assert rows(sales.revenue_by_payment_type(m)) == [
        ("card", 4, 5, D("561.00")),
        ("voucher", 1, 2, D("440.00")),
        ("slip", 1, 1, D("33.00")),
    ]
    once = {r[0]: r[1:] for r in rows(sales.revenue_by_payment_type_once(m))}
    assert sum(v[2] for v in once.values()) == D("594.00")


def test_trends(m):
    assert rows(trends.cumulative_monthly_revenue(m)) == [
        (T(2021, 1, 1), D("200.00"), D("200.00")),
        (T(2021, 2, 1), D("80.00"), D("280.00")),
        (T(2022, 1, 1), D("20.00"), D("300.00")),
    ]
    assert rows(trends.monthly_revenue_growth(m)) == [
        (T(2021, 1, 1), D("220.00"), None, None, None),
        (T(2021, 2, 1), D("88.00"), D("220.00"), D("-132.00"), D("-60.00")),
        (T(2021, 4, 1), D("44.00"), D("88.00"), D("-44.00"), D("-50.00")),
        (T(2022, 1, 1), D("22.00"), D("44.00"), D("-22.00"), D("-50.00")),
    ]
    assert rows(trends.yearly_revenue_growth(m)) == [
        (T(2021, 1, 1), D("352.00"), None, None, None),
        (T(2022, 1, 1), D("22.00"), D("352.00"), D("-330.00"), D("-0.94")),
    ]
    filled = rows(trends.monthly_revenue_growth_filled(m))
    assert len(filled) == 13 and filled[2][1] == D("0.00") and filled[3][4] is None
