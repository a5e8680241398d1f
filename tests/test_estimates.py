"""Estimates must stay within their stated error of the exact figures."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from agora.operators.concentration import approx_gini
from agora.plans import estimates, sales


def test_distinct_persons_per_state_within_two_percent(spark, sf001):
    exact = {r[0]: r[1] for r in sales.customers_by_state(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in estimates.approx_customers_by_state(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.02 * n


def test_monthly_unique_customers_within_two_percent(spark, sf001):
    from agora.sources.tables import Marketplace

    m = Marketplace.read(spark, sf001)
    with_items = m.items.select("order_id").distinct()
    exact_df = (
        m.orders.where(F.col("order_status") == "delivered")
        .join(with_items, "order_id", "left_semi")
        .join(m.customers, "customer_id")
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").cast("timestamp_ntz").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
    )
    exact = {r[0]: r[1] for r in exact_df.collect()}
    approx = {r[0]: r[1] for r in estimates.approx_monthly_unique_customers(m).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n


def test_heavy_sellers_bounds(spark, sf001):
    from agora.sources.tables import Marketplace

    m = Marketplace.read(spark, sf001)
    n = m.items.count()
    exact = {r[0]: r[1] for r in m.items.groupBy("seller_id").count().collect()}
    got = {r[0]: r[1] for r in estimates.approx_top_sellers_by_items(m).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, c in got.items():
        assert abs(c - exact[seller]) <= 0.001 * n


@pytest.mark.parametrize("spends", ["near", "outlier", "tail", "hot", "equal", "negative"])
def test_approx_gini_whatever_the_spread(spark, spends):
    """Made-up spends in cents, against the sorted formula."""
    draw, n = np.random.default_rng(1), 20_000
    cents = {
        "near": 100_000 + draw.integers(0, 40, n),
        "outlier": np.append(draw.integers(100_000, 100_050, n - 2), [1, 900_000_000]),
        "tail": (100 * draw.pareto(0.9, n) + 1).astype(int),
        "hot": np.where(draw.random(n) < 0.6, 5_000, draw.integers(4_990, 5_010, n)),
        "equal": np.full(n, 700),
        "negative": draw.integers(-50, 1_000, n),
    }[spends]
    df = spark.createDataFrame(pd.DataFrame({"x": cents})).select((F.col("x") / 100).cast("decimal(18,2)").alias("x"))
    exact = float((2 * np.arange(1, n + 1) - n - 1) @ np.sort(cents)) / ((n - 1) * float(cents.sum()))
    assert approx_gini(df, "x").first()[0] == pytest.approx(exact, rel=0.01)
