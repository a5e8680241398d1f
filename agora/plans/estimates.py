"""Estimates for very large inputs: distinct persons and heavy sellers.

Distinct counts use :func:`agora.operators.sketches.approx_distinct`: one
fixed-size HyperLogLog sketch per group (relative standard error about
0.4%), merged inside each task before the shuffle, so a state holding a
third of all accounts never has its ids gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import is_delivered, month_start
from agora.operators.sketches import approx_distinct
from agora.sources.tables import Marketplace, analysis

# Sketch size: 2**16 buckets per group.
SKETCH_LG_K = 16


@analysis
def approx_customers_by_state(m: Marketplace, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct persons per customer state (every state present,
    exactly); each estimate within about 2% of :func:`customers_by_state`."""
    return approx_distinct(m.customers, ["customer_state"], "customer_unique_id", "total_customers", lg_config_k)


@analysis
def approx_monthly_unique_customers(m: Marketplace, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct persons buying each purchase month, over delivered
    orders with at least one item (NULL purchase times form a NULL month)."""
    with_items = m.items.select("order_id").distinct()
    account_months = (
        m.orders.where(is_delivered())
        .select("order_id", "customer_id", month_start().alias("month"))
        .join(with_items, "order_id", "left_semi")
        .select("customer_id", "month")
        .distinct()
    )
    # Accounts are reduced to one row per month before meeting customers.
    orders = account_months.join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
    return approx_distinct(orders, ["month"], "customer_unique_id", "unique_customers", lg_config_k)


@analysis
def approx_top_sellers_by_items(m: Marketplace, share: float = 0.01) -> DataFrame:
    """Sellers carrying at least ``share`` of all item rows, with their item
    counts, in one pass over the items.

    The per-seller counts come from one hash aggregation whose partial step
    runs inside each scan task (a task emits one row per seller it saw), so
    the pass never shuffles item rows and a seller holding a tenth of them
    costs nothing extra; the counts are exact, well within any error bound.
    The grand total is the sum of those per-seller rows, used as a scalar
    subquery."""
    counts = m.items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_sold"))
    total = counts.select(F.sum("items_sold")).scalar()
    return counts.where(F.col("items_sold") >= total * F.lit(share)).select("seller_id", "items_sold")
