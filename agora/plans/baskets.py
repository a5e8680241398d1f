"""What is bought together, and what is bought next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.measures import micros_between, percent, rounded_days
from agora.functions.sql_text import exact_days_sql, exact_ratio_sql
from agora.operators.ranking import ordered_positions, top_n_per_group
from agora.plans.common import delivered_orders
from agora.sources.storage import shared_root
from agora.sources.tables import Marketplace, analysis


@analysis
def products_bought_together(m: Marketplace, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that share most delivered orders with it.

    Several units of a product in an order count once. ``together_pct`` is the share of the
    product's orders that hold the partner too. Ties go to the smaller partner id; products
    never bought with another have no row.

    An order's products become one list, and each pair in it is counted once, in partial
    sums before the shuffle. A very popular product is spread over its partners there, and
    sends at most ``k`` of them per task to its ranking."""
    lines = m.items.select("order_id", "product_id").join(delivered_orders(m.orders), "order_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    first = baskets.where(F.size("basket") > 1).select("basket", F.posexplode("basket").alias("at", "a"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    together = first.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_product_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_product_id"))))
    partners = together.select(both.alias("pair"), "orders_together").select("pair.*", "orders_together")
    best = top_n_per_group(partners, ["product_id"], [F.desc("orders_together"), F.asc("partner_product_id")], k, "rank")
    orders = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return best.join(orders, "product_id").select(
        "product_id", "partner_product_id", "orders_together", percent("orders_together", "orders").alias("together_pct"), "rank"
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH line AS (
  SELECT DISTINCT order_id, product_id FROM order_items JOIN market_orders USING (order_id) WHERE order_status = 'delivered'
), pair AS (
  SELECT x.product_id, y.product_id AS partner_product_id, COUNT(*) AS orders_together
  FROM line x JOIN line y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_product_id) AS rank FROM pair
), sold AS (SELECT product_id, COUNT(*) AS orders FROM line GROUP BY ALL)
SELECT product_id, partner_product_id, orders_together,
       CAST(CAST((20000 * orders_together + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS together_pct, rank
FROM numbered JOIN sold USING (product_id) WHERE rank <= 5
"""


def next_purchases(purchases: DataFrame) -> DataFrame:
    """Each purchase with the same person's ``following`` one, by time ``at`` and then ``order_id``; last ones are left out.

    Purchases are put in order within each day first. Only the first and last of a day then meet
    those of other days, so a person with very many purchases is never sorted in one task."""
    following = F.struct("at", "categories")
    same_day = Window.partitionBy("person", F.to_date("at")).orderBy("at", "order_id")
    marked = purchases.select("*", F.lead(following).over(same_day).alias("following"), F.row_number().over(same_day).alias("n"))
    ends = marked.where("n = 1 OR following IS NULL").withColumn("later", F.lead(following).over(Window.partitionBy("person").orderBy("at", "order_id")))
    across = ends.where("following IS NULL AND later IS NOT NULL").withColumn("following", F.col("later")).drop("later")
    return marked.where("following IS NOT NULL").unionByName(across).drop("n")


@analysis
def next_category_bought(m: Marketplace) -> DataFrame:
    """From which category persons buy in their next order after buying from a given one, how often, and after how
    many days (median).

    Purchases are delivered orders with a purchase time and an item of a known category. ``step_pct`` is the
    share of all purchases from the category, those that nothing followed included. A pair of
    categories counts once for each step from one purchase to the next.

    Medians are exact and found by position in the ranking of all steps, so a pair that holds a large
    share of them is spread over many tasks."""
    shared_root(m.spark)
    known = m.products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    bought = m.items.select("order_id", "product_id").distinct().join(known, "product_id").groupBy("order_id").agg(F.collect_set("product_category_name").alias("categories"))
    orders = delivered_orders(m.orders, "customer_id", F.col("order_purchase_timestamp").alias("at")).where("at IS NOT NULL")
    persons = m.customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    purchases = orders.join(bought, "order_id").join(persons, "customer_id").drop("customer_id").checkpoint()

    took = micros_between("at", "following.at").cast("decimal(20,0)").alias("took")
    steps = next_purchases(purchases).select("order_id", took, F.explode("categories").alias("category"), "following.categories")
    steps = steps.select("order_id", "took", "category", F.explode("categories").alias("next_category"))
    pair = ["category", "next_category"]
    placed = ordered_positions(steps, "took", "order_id", descending=False, partition_by=pair, count_as="steps")
    middle = placed.where("position IN ((steps + 1) div 2, (steps + 2) div 2)").groupBy(*pair, "steps").agg(F.sum("took").alias("took"), F.count(F.lit(1)).alias("n"))
    total = purchases.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("purchases"))
    return middle.join(total, "category").select(*pair, "steps", percent("steps", "purchases").alias("step_pct"), rounded_days("took", "n").alias("median_days"))


NEXT_CATEGORY_BOUGHT_SQL = f"""
WITH bought AS (
  SELECT DISTINCT order_id, product_category_name AS category FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL
), purchase AS (
  SELECT order_id, order_purchase_timestamp AS bought_at, LEAD(order_id) OVER w AS next_id, LEAD(order_purchase_timestamp) OVER w AS next_at
  FROM market_orders JOIN customers USING (customer_id)
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_id IN (SELECT order_id FROM bought)
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
), step AS (
  SELECT a.category, b.category AS next_category, COUNT(*) AS steps, list_sort(list(date_diff('microsecond', bought_at, next_at))) AS took
  FROM purchase p JOIN bought a ON a.order_id = p.order_id JOIN bought b ON b.order_id = p.next_id GROUP BY ALL
), total AS (SELECT category, COUNT(*) AS purchases FROM bought JOIN purchase USING (order_id) GROUP BY ALL)
SELECT category, next_category, steps, {exact_ratio_sql("steps", "purchases", scale=100)} AS step_pct,
       {exact_days_sql("(took[(steps + 1) // 2] + took[(steps + 2) // 2])", "2")} AS median_days
FROM step JOIN total USING (category)
"""
