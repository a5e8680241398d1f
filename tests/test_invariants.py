"""Figures that different analyses must agree on, independence from input
partitioning, and plan properties."""

import importlib

import pytest

from agora.plans import  trends
from agora.sources.tables import Marketplace


def test_monthly_revenue_agrees_with_growth(spark, sf001):
    a = {r[0]: r[1] for r in trends.monthly_revenue(spark, sf001).collect()}
    b = {r[0]: r[1] for r in trends.monthly_revenue_growth(spark, sf001).collect()}
    assert a == b


def _batch_analyses():
    out = []
    for name in ["trends", "sales", "customers", "fulfilment", "reports", "quality", "estimates"]:
        mod = importlib.import_module(f"agora.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(fn)
    return out


def test_order_preview_falls_back_when_few_candidates_match(spark):
    """Made-up orders whose smallest ids belong to unknown accounts."""
    from agora.plans import sales
    from agora.sources.tables import TABLE_SCHEMAS

    orders = spark.createDataFrame(
        [(i, 1 if i > 45 else 999, "delivered", None, None, None, None, None) for i in range(1, 61)],
        TABLE_SCHEMAS["market_orders"],
    )
    accounts = spark.createDataFrame([(1, 11, "00001", "alpha", "AA")], TABLE_SCHEMAS["customers"])
    m = Marketplace.of(spark, market_orders=orders, customers=accounts)
    got = [r[0] for r in sales.orders_with_customer(m, n=10).collect()]
    assert got == list(range(46, 56))
