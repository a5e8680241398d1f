"""Delivered sales by month, state and category with every subtotal, for dashboards that drill down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.measures import money, month_date
from agora.plans.common import delivered_orders
from agora.sources.storage import job_dir
from agora.sources.tables import Marketplace, analysis
from agora.sources.versions import replace_table


@analysis
def sales_cube_rows(m: Marketplace) -> DataFrame:
    """Orders, persons, items and net revenue for each combination of purchase month, customer state and
    product category, and for every subset of these dimensions.

    ``by_month``, ``by_state`` and ``by_category`` tell which dimensions a row is split by; the others are
    NULL there. A missing month or category is a value of its own. Orders of several categories and persons
    who return count once in each row, so these two don't add up to the totals.

    Sales are summed per account, month and category before they meet the persons. Then each person
    becomes one row per combination, so persons are counted without a set of them in any task."""
    sums = [F.sum("items").alias("items"), F.sum("net_revenue").alias("net_revenue")]
    lines = m.items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("net_revenue"))
    categories = m.products.select("product_id", "product_category_name")
    lines = lines.join(categories, "product_id", "left").groupBy("order_id", "product_category_name").agg(*sums)
    lines = lines.join(delivered_orders(m.orders, "customer_id", month_date().alias("month")), "order_id")

    orders = F.count(F.lit(1)).alias("orders")
    split = lines.groupBy("customer_id", "month", "product_category_name").agg(orders, *sums).withColumn("by_category", F.lit(True))
    whole = lines.groupBy("order_id", "customer_id", "month").agg(*sums).groupBy("customer_id", "month").agg(orders, *sums)
    whole = whole.withColumns({"by_category": F.lit(False), "product_category_name": F.lit(None).cast("string")})
    accounts = split.unionByName(whole).join(m.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")

    flags = [F.struct(F.lit(month).alias("by_month"), F.lit(state).alias("by_state")) for month in (True, False) for state in (True, False)]
    cells = accounts.withColumn("flags", F.explode(F.array(*flags))).select(
        "flags.*", "by_category", F.when(F.col("flags.by_month"), F.col("month")).alias("month"),
        F.when(F.col("flags.by_state"), F.col("customer_state")).alias("customer_state"), "product_category_name",
        "customer_unique_id", "orders", "items", "net_revenue",
    )
    cell = ["by_month", "by_state", "by_category", "month", "customer_state", "product_category_name"]
    persons = cells.groupBy(*cell, "customer_unique_id").agg(F.sum("orders").alias("orders"), *sums)
    return persons.groupBy(*cell).agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("persons"), F.sum("items").alias("items"), money(F.sum("net_revenue")).alias("net_revenue")
    )


def sales_cube(spark: SparkSession, location: str, table: str = "sales_cube", folder: str | None = None) -> DataFrame:
    """Rebuilds the table of :func:`sales_cube_rows` and returns it. Readers see the earlier rows until
    all new ones are written."""
    return replace_table(sales_cube_rows(spark, location), table, folder or job_dir(spark, "sales_cube", location))


SALES_CUBE_ROWS_SQL = """
WITH sale AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_state, product_category_name, order_id, customer_unique_id, price
  FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
  WHERE order_status = 'delivered'
)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(customer_state) = 0 AS by_state, GROUPING(product_category_name) = 0 AS by_category,
       month, customer_state, product_category_name,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_unique_id) AS persons, COUNT(*) AS items, SUM(price)::DECIMAL(18,2) AS net_revenue
FROM sale GROUP BY CUBE (month, customer_state, product_category_name) HAVING COUNT(*) > 0
"""
