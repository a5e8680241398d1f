"""Headline KPIs, breakdowns, rankings and row-level previews of sales.

Aggregations are pushed below joins wherever the output allows: items are
summed per order, seller or product first (partial aggregation runs before
the shuffle, so a seller holding a tenth of all items costs one row per
task, not a skewed partition), and only those small per-key rows are joined
to the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.measures import MONEY, is_delivered, money, month_start, percent, rounded_mean, rounded_ratio
from agora.functions.sql_text import exact_ratio_sql
from agora.operators.ranking import top_n, top_n_per_group
from agora.plans.common import order_item_totals
from agora.sources.tables import Marketplace, analysis


@analysis
def total_revenue(m: Marketplace) -> DataFrame:
    """Net revenue over item prices that are present and positive, any
    status.  NULL when no price qualifies."""
    return m.items.where(F.col("price") > 0).agg(money(F.sum("price")).alias("total_revenue"))


TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(price) AS DECIMAL(18,2)) AS total_revenue FROM order_items WHERE price > 0
"""


@analysis
def average_order_value(m: Marketplace) -> DataFrame:
    """Orders that have items, and net revenue (every present price, zero
    and negative ones included) per such order, rounded once."""
    per_order = m.items.groupBy("order_id").agg(F.sum("price").alias("net"))
    return per_order.agg(
        F.count(F.lit(1)).alias("total_no_of_orders"),
        rounded_mean(F.sum("net"), F.count(F.lit(1))).alias("avg_order_value"),
    )


AVERAGE_ORDER_VALUE_SQL = f"""
SELECT COUNT(DISTINCT order_id) AS total_no_of_orders,
       {exact_ratio_sql('SUM(price)', 'COUNT(DISTINCT order_id)')} AS avg_order_value
FROM order_items
"""


def _net_per_customer(m: Marketplace, *, delivered_only: bool = False, use_gross: bool = False) -> DataFrame:
    """Revenue per buyer account: per-order sums joined to orders, then summed
    per account (the per-account shuffle sees one row per order)."""
    per_order = order_item_totals(m.items.select("order_id", "price", "freight_value"))
    orders = m.orders.where(is_delivered()) if delivered_only else m.orders
    measure = "gross_total" if use_gross else "net_total"
    return (
        per_order.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum(measure).alias("revenue"))
    )


@analysis
def revenue_by_state(m: Marketplace) -> DataFrame:
    """Net revenue of all items per customer state, highest first (NULL
    first).  Items need a matching order and account."""
    per_customer = _net_per_customer(m)
    joined = per_customer.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    return (
        joined.groupBy("customer_state")
        .agg(money(F.sum("revenue")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


REVENUE_BY_STATE_SQL = """
SELECT c.customer_state, CAST(SUM(i.price) AS DECIMAL(18,2)) AS total_revenue
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST
"""


@analysis
def order_count(m: Marketplace) -> DataFrame:
    """Distinct orders, including orders without items."""
    return m.orders.agg(F.count_distinct("order_id").alias("total_orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS total_orders FROM market_orders"


@analysis
def customer_count(m: Marketplace) -> DataFrame:
    """Distinct persons (``customer_unique_id``), whether or not they ordered."""
    return m.customers.agg(F.count_distinct("customer_unique_id").alias("total_customers"))


CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_unique_id) AS total_customers FROM customers"


@analysis
def customers_by_state(m: Marketplace) -> DataFrame:
    """Distinct persons per customer state, highest first.  A person with
    accounts in two states counts in both."""
    return (
        m.customers.groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("total_customers"))
        .orderBy(F.col("total_customers").desc())
    )


CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, COUNT(DISTINCT customer_unique_id) AS total_customers
FROM customers GROUP BY 1 ORDER BY 2 DESC
"""


@analysis
def top_categories_by_revenue(m: Marketplace, n: int = 5) -> DataFrame:
    """The ``n`` categories with the highest delivered net revenue; the NULL
    category competes.  Ties by category ascending."""
    delivered = m.orders.where(is_delivered()).select("order_id")
    per_product = (
        m.items.select("order_id", "product_id", "price")
        .join(delivered, "order_id")
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"))
    )
    per_category = (
        per_product.join(m.products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(money(F.sum("revenue")).alias("total_revenue"))
    )
    return top_n(
        per_category,
        n,
        F.col("total_revenue").desc_nulls_first(),
        F.col("product_category_name").asc_nulls_last(),
    )


TOP_CATEGORIES_BY_REVENUE_SQL = """
SELECT p.product_category_name, CAST(SUM(i.price) AS DECIMAL(18,2)) AS total_revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
JOIN market_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST LIMIT 5
"""


@analysis
def top_cities_by_orders(m: Marketplace, n: int = 10) -> DataFrame:
    """The ``n`` customer cities (as stored; same names in different states
    merge, NULL is a city) with the most distinct orders."""
    per_customer = m.orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    per_city = (
        per_customer.join(m.customers.select("customer_id", "customer_city"), "customer_id")
        .groupBy("customer_city")
        .agg(F.sum("orders").cast("long").alias("total_orders"))
    )
    return top_n(per_city, n, F.col("total_orders").desc(), F.col("customer_city").asc_nulls_last())


TOP_CITIES_BY_ORDERS_SQL = """
SELECT c.customer_city, COUNT(DISTINCT o.order_id) AS total_orders
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""


@analysis
def avg_price_by_category(m: Marketplace) -> DataFrame:
    """Mean price of items sold per known category, exact and rounded once,
    highest first (NULL first)."""
    per_product = m.items.groupBy("product_id").agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("price_count")
    )
    per_category = (
        per_product.join(
            m.products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name"),
            "product_id",
        )
        .groupBy("product_category_name")
        .agg(rounded_mean(F.sum("price_sum"), F.sum("price_count")).alias("average_product_price"))
    )
    return per_category.orderBy(F.col("average_product_price").desc_nulls_first())


AVG_PRICE_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, {exact_ratio_sql('SUM(i.price)', 'COUNT(i.price)')} AS average_product_price
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.product_category_name IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST
"""


@analysis
def delivered_orders_by_state(m: Marketplace) -> DataFrame:
    """Delivered orders per customer state, highest first."""
    per_customer = m.orders.where(is_delivered()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        per_customer.join(m.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.sum("orders").cast("long").alias("order_count"))
        .orderBy(F.col("order_count").desc())
    )


DELIVERED_ORDERS_BY_STATE_SQL = """
SELECT c.customer_state, COUNT(*) AS order_count
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 2 DESC
"""


def _items_per_seller(m: Marketplace) -> DataFrame:
    """Item rows per seller present in ``sellers`` (every status and price)."""
    counts = m.items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_sold"))
    return counts.join(m.sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")


@analysis
def top_sellers_by_items(m: Marketplace, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most item rows, ties by seller id."""
    ranked = top_n(_items_per_seller(m), n, F.col("items_sold").desc(), F.col("seller_id").asc())
    return ranked.select("seller_id", F.col("items_sold").alias("total_items_sold"))


TOP_SELLERS_BY_ITEMS_SQL = """
SELECT s.seller_id, COUNT(*) AS total_items_sold
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
"""


@analysis
def seller_rank_by_items(m: Marketplace, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most item rows, numbered 1..n with their
    city.  The numbering runs over at most ``n`` rows."""
    ranked = top_n(_items_per_seller(m), n, F.col("items_sold").desc(), F.col("seller_id").asc())
    # At most n rows are numbered here.
    w = Window.orderBy(F.col("items_sold").desc(), F.col("seller_id").asc())
    return ranked.select(
        "seller_id", "seller_city", "items_sold", F.row_number().over(w).cast("long").alias("rank")
    )


SELLER_RANK_BY_ITEMS_SQL = """
SELECT seller_id, seller_city, items_sold,
       CAST(ROW_NUMBER() OVER (ORDER BY items_sold DESC, seller_id) AS BIGINT) AS rank
FROM (
  SELECT s.seller_id, s.seller_city, COUNT(*) AS items_sold
  FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
  GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 10
) t
"""


@analysis
def top_sellers_per_state(m: Marketplace, k: int = 3) -> DataFrame:
    """Within each seller state, the ``k`` sellers with the most item rows,
    numbered from 1; sorted by state and number."""
    ranked = top_n_per_group(
        _items_per_seller(m),
        ["seller_state"],
        [F.col("items_sold").desc(), F.col("seller_id").asc()],
        k,
        "rank_in_state",
    )
    return ranked.select("seller_id", "seller_state", "seller_city", "items_sold", "rank_in_state").orderBy(
        "seller_state", "rank_in_state"
    )


TOP_SELLERS_PER_STATE_SQL = """
SELECT * FROM (
  SELECT seller_id, seller_state, seller_city, items_sold,
         CAST(ROW_NUMBER() OVER (PARTITION BY seller_state ORDER BY items_sold DESC, seller_id) AS BIGINT)
           AS rank_in_state
  FROM (
    SELECT s.seller_id, s.seller_state, s.seller_city, COUNT(*) AS items_sold
    FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
    GROUP BY 1, 2, 3
  ) t
) r WHERE rank_in_state <= 3 ORDER BY seller_state, rank_in_state
"""


@analysis
def revenue_by_payment_type(m: Marketplace) -> DataFrame:
    """Per payment type, by the established report definition: distinct orders, the
    sum of item rows over payment rows, and the order's gross total counted
    once per payment x item row.  See :func:`revenue_by_payment_type_once`
    for each order counted once."""
    per_order = order_item_totals(m.items.select("order_id", "price", "freight_value"))
    payments = m.payments.groupBy("order_id", "payment_type").agg(F.count(F.lit(1)).alias("payment_rows"))
    joined = payments.join(per_order, "order_id")
    return (
        joined.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.col("item_rows") * F.col("payment_rows")).cast("long").alias("total_items"),
            money(F.sum(F.col("gross_total") * F.col("item_rows") * F.col("payment_rows"))).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


REVENUE_BY_PAYMENT_TYPE_SQL = """
WITH per_order AS (
  SELECT order_id, COUNT(*) AS c, SUM(price + freight_value) AS g FROM order_items GROUP BY 1
)
SELECT p.payment_type, COUNT(DISTINCT p.order_id) AS order_count,
       CAST(SUM(t.c) AS BIGINT) AS total_items,
       CAST(SUM(t.g * t.c) AS DECIMAL(18,2)) AS total_revenue
FROM order_payments p JOIN per_order t ON p.order_id = t.order_id
GROUP BY 1 ORDER BY 4 DESC NULLS FIRST
"""


@analysis
def revenue_by_payment_type_once(m: Marketplace) -> DataFrame:
    """Per payment type, the orders paid with it (at least one payment row)
    and their item rows and gross revenue, each order counted once per type."""
    per_order = order_item_totals(m.items.select("order_id", "price", "freight_value"))
    paid = m.payments.select("order_id", "payment_type").distinct()
    return (
        paid.join(per_order, "order_id")
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("item_rows").cast("long").alias("total_items"),
            money(F.sum("gross_total")).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


REVENUE_BY_PAYMENT_TYPE_ONCE_SQL = """
WITH per_order AS (
  SELECT order_id, COUNT(*) AS c, SUM(price + freight_value) AS g FROM order_items GROUP BY 1
), paid AS (SELECT DISTINCT order_id, payment_type FROM order_payments)
SELECT p.payment_type, COUNT(*) AS order_count, CAST(SUM(t.c) AS BIGINT) AS total_items,
       CAST(SUM(t.g) AS DECIMAL(18,2)) AS total_revenue
FROM paid p JOIN per_order t ON p.order_id = t.order_id
GROUP BY 1 ORDER BY 4 DESC NULLS FIRST
"""


@analysis
def top_customers_by_spend(m: Marketplace, n: int = 5) -> DataFrame:
    """The ``n`` buyer accounts with the highest delivered gross spend (NULL
    first), ties by account id."""
    spend = _net_per_customer(m, delivered_only=True, use_gross=True)
    known = spend.join(m.customers.select("customer_id"), "customer_id")
    ranked = top_n(
        known.select("customer_id", money("revenue").alias("total_spending")),
        n,
        F.col("total_spending").desc_nulls_first(),
        F.col("customer_id").asc(),
    )
    return ranked


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT c.customer_id, CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_spending
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 5
"""


@analysis
def top_customers_per_state(m: Marketplace, k: int = 5) -> DataFrame:
    """Within each customer state, the ``k`` accounts with the highest gross
    spend over every status (NULL first), numbered; sorted by state, rank."""
    spend = _net_per_customer(m, use_gross=True)
    joined = spend.join(m.customers.select("customer_id", "customer_state"), "customer_id").select(
        "customer_id", "customer_state", money("revenue").alias("total_spending")
    )
    ranked = top_n_per_group(
        joined, ["customer_state"], [F.col("total_spending").desc_nulls_first(), F.col("customer_id").asc()], k, "rank"
    )
    return ranked.orderBy("customer_state", "rank")


TOP_CUSTOMERS_PER_STATE_SQL = """
SELECT * FROM (
  SELECT customer_id, customer_state, total_spending,
         CAST(ROW_NUMBER() OVER (PARTITION BY customer_state
              ORDER BY total_spending DESC NULLS FIRST, customer_id) AS BIGINT) AS rank
  FROM (
    SELECT c.customer_id, c.customer_state,
           CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_spending
    FROM customers c JOIN market_orders o ON c.customer_id = o.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1, 2
  ) t
) r WHERE rank <= 5 ORDER BY customer_state, rank
"""


@analysis
def orders_with_customer(m: Marketplace, n: int = 10) -> DataFrame:
    """Preview: the ``n`` orders with the smallest id that have a matching
    account, with the account's city and state."""
    orders = m.orders.select("order_id", "order_status", "customer_id")
    accounts = m.customers.select("customer_id", "customer_city", "customer_state")
    columns = ["order_id", "order_status", "customer_city", "customer_state"]
    return top_n(orders.join(accounts, "customer_id").select(*columns), n, F.col("order_id").asc())


ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, o.order_status, c.customer_city, c.customer_state
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
ORDER BY o.order_id LIMIT 10
"""


@analysis
def items_with_category(m: Marketplace) -> DataFrame:
    """Every sold item with its price and its product's category."""
    return m.items.select("order_id", "product_id", "price").join(
        m.products.select("product_id", "product_category_name"), "product_id"
    ).select("order_id", "price", "product_category_name")


ITEMS_WITH_CATEGORY_SQL = """
SELECT i.order_id, i.price, p.product_category_name
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""


@analysis
def orders_with_reviews(m: Marketplace) -> DataFrame:
    """One row per order and review row (exact repeats included)."""
    return m.orders.select("order_id", "order_status").join(
        m.reviews.select("order_id", "review_score"), "order_id"
    )


ORDERS_WITH_REVIEWS_SQL = """
SELECT o.order_id, o.order_status, r.review_score
FROM market_orders o JOIN order_reviews r ON o.order_id = r.order_id
"""


@analysis
def purchases_by_city(m: Marketplace, n: int = 20) -> DataFrame:
    """Preview of sold items with buyer city and state and the product
    category: the first ``n`` rows sorted by all four columns, NULL last."""
    joined = (
        m.items.select("order_id", "product_id", "price")
        .join(m.orders.select("order_id", "customer_id"), "order_id")
        .join(m.customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
        .join(m.products.select("product_id", "product_category_name"), "product_id")
        .select("customer_city", "customer_state", "price", "product_category_name")
    )
    return top_n(joined, n, *[F.col(c).asc_nulls_last() for c in joined.columns])


PURCHASES_BY_CITY_SQL = """
SELECT c.customer_city, c.customer_state, i.price, p.product_category_name
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON i.product_id = p.product_id
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST LIMIT 20
"""


@analysis
def headline_kpi_summary(m: Marketplace) -> DataFrame:
    """The dashboard's headline cards in one row: net revenue over positive
    prices, orders with items and revenue per such order, all orders and all
    persons.  Each figure equals its own query's value.

    The three single-row aggregates are stacked and folded into one row
    (no join between them is needed)."""
    items_part = total_revenue(m).select(
        "total_revenue", F.lit(None).cast("long").alias("total_no_of_orders"),
        F.lit(None).cast(MONEY).alias("avg_order_value"),
    )
    aov = average_order_value(m).select(
        F.lit(None).cast(MONEY).alias("total_revenue"), "total_no_of_orders", "avg_order_value"
    )
    orders = order_count(m)
    persons = customer_count(m)
    cards = (
        items_part.unionByName(aov)
        .unionByName(orders, allowMissingColumns=True)
        .unionByName(persons, allowMissingColumns=True)
    )
    return cards.agg(
        F.max("total_revenue").alias("total_revenue"),
        F.max("total_no_of_orders").alias("total_no_of_orders"),
        F.max("avg_order_value").alias("avg_order_value"),
        F.max("total_orders").alias("total_orders"),
        F.max("total_customers").alias("total_customers"),
    )


HEADLINE_KPI_SUMMARY_SQL = f"""
SELECT (SELECT CAST(SUM(price) AS DECIMAL(18,2)) FROM order_items WHERE price > 0) AS total_revenue,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS total_no_of_orders,
       (SELECT {exact_ratio_sql('SUM(price)', 'COUNT(DISTINCT order_id)')} FROM order_items) AS avg_order_value,
       (SELECT COUNT(DISTINCT order_id) FROM market_orders) AS total_orders,
       (SELECT COUNT(DISTINCT customer_unique_id) FROM customers) AS total_customers
"""


@analysis
def payment_installments_profile(m: Marketplace) -> DataFrame:
    """How payments are split, per payment type and installment count:
    payments (whole-row repeats counted once), distinct orders, the paid
    total and the mean payment (2 places); sorted by type and installments."""
    payments = m.payments.dropDuplicates(["order_id", "payment_sequential"])
    return (
        payments.groupBy("payment_type", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            money(F.sum("payment_value")).alias("total_value"),
            rounded_mean(F.sum("payment_value"), F.count("payment_value")).alias("avg_value"),
        )
        .orderBy("payment_type", "payment_installments")
    )


PAYMENT_INSTALLMENTS_PROFILE_SQL = f"""
SELECT payment_type, payment_installments, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(payment_value) AS DECIMAL(18,2)) AS total_value,
       {exact_ratio_sql('SUM(payment_value)', 'COUNT(payment_value)')} AS avg_value
FROM (SELECT DISTINCT * FROM order_payments) p GROUP BY 1, 2 ORDER BY 1, 2
"""


@analysis
def freight_share_by_category(m: Marketplace) -> DataFrame:
    """Where shipping cost weighs most: per product category (NULL included)
    and purchase month, every status, the item rows, net revenue and freight
    (sums of present values), and freight as a percent of price plus freight
    over items with both present (2 places).  Items are summed per product
    and month before the join to products, so a best-selling product is one
    row per month there."""
    months = m.orders.select("order_id", month_start().alias("month"))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_product = (
        m.items.select("order_id", "product_id", "price", "freight_value")
        .join(months, "order_id")
        .groupBy("product_id", "month")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("net"),
            F.sum("freight_value").alias("freight"),
            F.sum(F.when(both, F.col("freight_value"))).alias("paired_freight"),
            F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("paired_gross"),
        )
    )
    return (
        per_product.join(m.products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "month")
        .agg(
            F.sum("items").cast("long").alias("items"),
            money(F.sum("net")).alias("net_revenue"),
            money(F.sum("freight")).alias("freight"),
            F.sum("paired_freight").alias("paired_freight"),
            F.sum("paired_gross").alias("paired_gross"),
        )
        .select(
            "product_category_name",
            "month",
            "items",
            "net_revenue",
            "freight",
            rounded_ratio("paired_freight", "paired_gross", 2, scale=100).alias("freight_share_pct"),
        )
        .orderBy(F.col("product_category_name").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH r AS (
  SELECT p.product_category_name, CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
         i.price, i.freight_value
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
)
SELECT product_category_name, month, COUNT(*) AS items,
       CAST(SUM(price) AS DECIMAL(18,2)) AS net_revenue, CAST(SUM(freight_value) AS DECIMAL(18,2)) AS freight,
       {exact_ratio_sql('SUM(CASE WHEN price IS NOT NULL THEN freight_value END)', 'SUM(price + freight_value)', 2, 100)}
         AS freight_share_pct
FROM r GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


@analysis
def seller_review_scores(m: Marketplace) -> DataFrame:
    """Review scores per seller over delivered orders, each review counted
    once per order the seller took part in (not once per item): orders,
    orders with a scored review, scored reviews (whole-row repeats
    collapsed), their mean score and the percent of scores 1 or 2.  The
    seller's state and city come from ``sellers``; unknown sellers drop out."""
    delivered = m.orders.where(is_delivered()).select("order_id")
    pairs = m.items.select("order_id", "seller_id").distinct().join(delivered, "order_id", "left_semi")
    scores = (
        m.reviews.dropDuplicates(["review_id", "order_id"])
        .where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.sum("review_score").cast("long").alias("score_sum"),
            F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("low"),
        )
    )
    per_seller = (
        pairs.join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("scored").alias("reviewed_orders"),
            F.coalesce(F.sum("scored"), F.lit(0)).cast("long").alias("scored_reviews"),
            F.sum("score_sum").alias("score_sum"),
            F.coalesce(F.sum("low"), F.lit(0)).alias("low"),
        )
    )
    return per_seller.join(m.sellers.select("seller_id", "seller_state", "seller_city"), "seller_id").select(
        "seller_id",
        "seller_state",
        "seller_city",
        "orders",
        "reviewed_orders",
        "scored_reviews",
        rounded_mean("score_sum", "scored_reviews").alias("avg_score"),
        percent("low", "scored_reviews").alias("low_score_pct"),
    )


SELLER_REVIEW_SCORES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT i.order_id, i.seller_id FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
), sc AS (
  SELECT order_id, COUNT(*) AS scored, SUM(review_score) AS score_sum,
         COUNT(CASE WHEN review_score <= 2 THEN 1 END) AS low
  FROM (SELECT DISTINCT * FROM order_reviews) r WHERE review_score IS NOT NULL GROUP BY 1
), ps AS (
  SELECT p.seller_id, COUNT(*) AS orders, COUNT(sc.scored) AS reviewed_orders,
         CAST(COALESCE(SUM(sc.scored), 0) AS BIGINT) AS scored_reviews, SUM(sc.score_sum) AS score_sum,
         COALESCE(SUM(sc.low), 0) AS low
  FROM pairs p LEFT JOIN sc ON p.order_id = sc.order_id GROUP BY 1
)
SELECT ps.seller_id, s.seller_state, s.seller_city, orders, reviewed_orders, scored_reviews,
       {exact_ratio_sql('score_sum', 'scored_reviews')} AS avg_score,
       {exact_ratio_sql('low', 'scored_reviews', 2, 100)} AS low_score_pct
FROM ps JOIN sellers s ON ps.seller_id = s.seller_id
"""


@analysis
def seller_state_reach(m: Marketplace) -> DataFrame:
    """How far sellers ship, per seller state over delivered orders: the
    order-seller shipments (an order counts once per seller in it), those to
    a buyer in the same state, that share in percent, and the number of
    buyer states reached.  Shipments are counted per seller and account,
    then per seller and buyer state, before meeting ``sellers``, so a seller
    with a tenth of all items is at most one row per buyer state there."""
    delivered = m.orders.where(is_delivered()).select("order_id", "customer_id")
    shipments = m.items.select("order_id", "seller_id").distinct().join(delivered, "order_id")
    per_account = shipments.groupBy("seller_id", "customer_id").agg(F.count(F.lit(1)).alias("shipments"))
    per_buyer_state = (
        per_account.join(m.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.sum("shipments").alias("shipments"))
    )
    rows = per_buyer_state.join(m.sellers.select("seller_id", "seller_state"), "seller_id")
    same = F.col("customer_state") == F.col("seller_state")
    return (
        rows.groupBy("seller_state")
        .agg(
            F.sum("shipments").cast("long").alias("shipments"),
            F.coalesce(F.sum(F.when(same, F.col("shipments"))), F.lit(0)).cast("long").alias("same_state_shipments"),
            F.count_distinct("customer_state").alias("buyer_states"),
        )
        .withColumn("same_state_pct", percent("same_state_shipments", "shipments"))
        .orderBy("seller_state")
    )


SELLER_STATE_REACH_SQL = f"""
WITH ship AS (
  SELECT DISTINCT i.order_id, i.seller_id, o.customer_id
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id WHERE o.order_status = 'delivered'
), r AS (
  SELECT s.seller_state, c.customer_state
  FROM ship JOIN customers c ON ship.customer_id = c.customer_id JOIN sellers s ON ship.seller_id = s.seller_id
), a AS (
  SELECT seller_state, COUNT(*) AS shipments,
         COUNT(CASE WHEN customer_state = seller_state THEN 1 END) AS same_state_shipments,
         COUNT(DISTINCT customer_state) AS buyer_states
  FROM r GROUP BY 1
)
SELECT seller_state, shipments, same_state_shipments, buyer_states,
       {exact_ratio_sql('same_state_shipments', 'shipments', 2, 100)} AS same_state_pct
FROM a ORDER BY 1
"""
