"""The order-level fact table behind the dashboards, and what is derived per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.measures import gross, micros_between, money, rounded_days, rounded_mean
from agora.sources.storage import job_dir
from agora.sources.tables import Marketplace, analysis
from agora.sources.versions import replace_table


def once(key: str, value: str) -> Column:
    """The rows of a group as a list of structs, rows that repeat ``key`` and ``value`` counted once.
    An order has few payments and reviews, so the list stays short."""
    return F.collect_set(F.struct(key, value))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """What was paid for each order, repeated payment rows counted once."""
    paid = F.aggregate(once("payment_sequential", "payment_value"), F.lit(0).cast("decimal(38,2)"), lambda t, p: (t + p["payment_value"]).cast("decimal(38,2)"))
    return payments.where("payment_value IS NOT NULL").groupBy("order_id").agg(money(paid).alias("paid_total"))


@analysis
def order_fact_rows(m: Marketplace) -> DataFrame:
    """One row per order, whatever its status: account, items, money, payments, reviews and delivery.

    Items, payments and reviews are reduced to one row per order before they meet, so nothing
    is multiplied. Repeated payment and review rows count once. Where an order has none, counts
    are 0 and other measures NULL."""
    items = m.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        money(F.sum("price")).alias("net_revenue"),
        money(F.sum(gross())).alias("gross_revenue"),
    )
    scores = m.reviews.groupBy("order_id").agg(once("review_id", "review_score").alias("reviews"))
    present = F.filter("reviews", lambda r: r["review_score"].isNotNull())
    reviews = scores.select(
        "order_id",
        F.size("reviews").cast("long").alias("review_count"),
        rounded_mean(F.aggregate(present, F.lit(0).cast("long"), lambda t, r: t + r["review_score"]), F.size(present)).alias("avg_review_score"),
    )
    days = rounded_days(micros_between("order_purchase_timestamp", "order_delivered_customer_date"), F.lit(1))
    orders = m.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", days.alias("delivery_days"))
    joined = orders
    for part in (items, payments_per_order(m.payments), reviews):
        joined = joined.join(part, "order_id", "left")
    joined = joined.join(m.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state", count("item_count"), count("seller_count"),
        "net_revenue", "gross_revenue", "paid_total", count("review_count"), "avg_review_score", "delivery_days",
    )


def order_facts(spark: SparkSession, location: str, table: str = "order_facts", folder: str | None = None) -> DataFrame:
    """Rebuilds the table of :func:`order_fact_rows` and returns it. Readers see the earlier
    rows until all new ones are written."""
    return replace_table(order_fact_rows(spark, location), table, folder or job_dir(spark, "order_facts", location))


ORDER_FACT_ROWS_SQL = """
WITH item AS (
  SELECT order_id, COUNT(*) AS item_count, COUNT(DISTINCT seller_id) AS seller_count, SUM(price) AS net_revenue, SUM(price + freight_value) AS gross_revenue
  FROM order_items GROUP BY ALL
), payment AS (
  SELECT order_id, SUM(payment_value) AS paid_total FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY ALL
), review AS (
  SELECT order_id, COUNT(*) AS review_count, SUM(review_score) AS total, COUNT(review_score) AS scored
  FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews) GROUP BY ALL
), lasted AS (
  SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)::HUGEINT AS us FROM market_orders
)
SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state,
       COALESCE(item_count, 0) AS item_count, COALESCE(seller_count, 0) AS seller_count,
       net_revenue::DECIMAL(18,2) AS net_revenue, gross_revenue::DECIMAL(18,2) AS gross_revenue, paid_total::DECIMAL(18,2) AS paid_total,
       COALESCE(review_count, 0) AS review_count,
       CASE WHEN scored > 0 THEN (((200 * total + scored) // (2 * scored))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) END AS avg_review_score,
       (sign(us)::DECIMAL(38,0) * ((20 * abs(us) + 86400000000) // 172800000000)::DECIMAL(30,0) * 0.1)::DECIMAL(18,1) AS delivery_days
FROM lasted LEFT JOIN customers USING (customer_id) LEFT JOIN item USING (order_id) LEFT JOIN payment USING (order_id) LEFT JOIN review USING (order_id)
"""


@analysis
def payment_reconciliation(m: Marketplace) -> DataFrame:
    """Every order whose payments don't match its items, with both amounts and what is wrong, for finance to follow up.

    Due is the price and freight of the items; an item that lacks either adds nothing and is reported.
    Repeated payment rows count once. Orders that balance to the cent have no row. All orders with
    items or payments are compared, whatever their status, unknown ones included."""
    items = m.items.groupBy("order_id").agg(F.sum(gross()).alias("due"), F.count_if(gross().isNull()).alias("incomplete"))
    # Repeats are removed per payment, so that an order with very many payments stays spread out.
    payments = m.payments.groupBy("order_id", "payment_sequential").agg(F.max("payment_value").alias("value")).groupBy("order_id").agg(F.sum("value").alias("paid"), F.lit(True).alias("has_payments"))
    orders = m.orders.select("order_id", "order_status", F.lit(True).alias("known"))
    amount = lambda c: money(F.coalesce(c, F.lit(0)))
    compared = items.join(payments, "order_id", "full").join(orders, "order_id", "left").withColumns({"amount_due": amount("due"), "amount_paid": amount("paid")})
    compared = compared.withColumn("difference", money(F.col("amount_paid") - F.col("amount_due")))
    finding = (
        F.when(F.col("known").isNull(), "unknown order")
        .when(F.col("incomplete").isNull(), "no items")
        .when(F.col("has_payments").isNull(), "no payments")
        .when(F.col("incomplete") > 0, "amount missing")
        .when(F.col("difference") < 0, "underpaid")
        .when(F.col("difference") > 0, "overpaid")
    )
    return compared.select("order_id", "order_status", "amount_due", "amount_paid", "difference", finding.alias("finding")).where("finding IS NOT NULL")


PAYMENT_RECONCILIATION_SQL = """
WITH item AS (
  SELECT order_id, SUM(price + freight_value) AS due, COUNT(*) - COUNT(price + freight_value) AS incomplete FROM order_items GROUP BY ALL
), payment AS (
  SELECT order_id, SUM(value) AS paid, COUNT(*) AS payments
  FROM (SELECT order_id, payment_sequential, MAX(payment_value) AS value FROM order_payments GROUP BY ALL) GROUP BY ALL
), compared AS (
  SELECT order_id, COALESCE(due, 0)::DECIMAL(18,2) AS amount_due, COALESCE(paid, 0)::DECIMAL(18,2) AS amount_paid, incomplete, payments
  FROM item FULL JOIN payment USING (order_id)
)
SELECT c.order_id, order_status, amount_due, amount_paid, (amount_paid - amount_due)::DECIMAL(18,2) AS difference,
       CASE WHEN o.order_id IS NULL THEN 'unknown order' WHEN incomplete IS NULL THEN 'no items' WHEN payments IS NULL THEN 'no payments'
            WHEN incomplete > 0 THEN 'amount missing' WHEN amount_paid < amount_due THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM compared c LEFT JOIN market_orders o USING (order_id)
WHERE o.order_id IS NULL OR incomplete IS NULL OR payments IS NULL OR incomplete > 0 OR amount_paid <> amount_due
"""
