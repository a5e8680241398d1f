"""Building blocks shared by the analyses.

Most reports join items to orders, customers and reviews.  Done literally,
those joins multiply rows (an order with two reviews repeats each item) and
shuffle the largest table several times.  These helpers first reduce items
and reviews to one row per order (partial aggregation happens before the
shuffle, so a hot order or seller never lands whole in one task), which
keeps the later joins one-to-one and small while every figure still counts
the rows the definitions ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import gross, is_delivered


def order_item_totals(items: DataFrame, *keys: str) -> DataFrame:
    """One row per order (and ``keys``): item rows, gross and net sums, and
    how many prices are present.  A NULL part adds nothing; a sum whose
    items are all NULL is NULL."""
    return items.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(gross()).alias("gross_total"),
        F.sum("price").alias("net_total"),
        F.count("price").alias("priced_items"),
    )


def order_review_stats(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: review rows (exact repeats included),
    the sum and count of present scores, and present review ids."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum("review_score").cast("long").alias("score_sum"),
        F.count("review_score").alias("scored_rows"),
        F.count("review_id").alias("review_ids"),
    )


def with_review_weights(per_order: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach review stats to per-order rows.  ``row_weight`` is how many
    times each item row of the order repeats after a left join to reviews:
    its review rows, or 1 when it has none."""
    stats = order_review_stats(reviews)
    return (
        per_order.join(stats, "order_id", "left")
        .withColumn("row_weight", F.greatest(F.coalesce("review_rows", F.lit(0)), F.lit(1)))
        .withColumn("score_sum", F.coalesce("score_sum", F.lit(0)))
        .withColumn("scored_rows", F.coalesce("scored_rows", F.lit(0)))
        .withColumn("review_ids", F.coalesce("review_ids", F.lit(0)))
    )


def delivered_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return orders.where(is_delivered()).select("order_id", *columns)
