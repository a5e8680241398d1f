"""Data quality: rows that break what the analyses lean on.

Repeated rows and the row-level checks of a table come from one grouping
by all its columns; referential checks are anti joins on per-key counts (only
the key columns are read).  The result is
one row per check and table, zero counts included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import is_delivered
from agora.sources.tables import TABLE_NAMES, Marketplace, analysis


def _table_checks(df: DataFrame, table: str, checks: dict) -> DataFrame:
    """Repeated rows and the row-level ``checks`` of one table in one pass.

    Rows are grouped by all their columns (partial counts inside each task);
    a group of c equal rows adds c - 1 repeats, and c to every check its
    values fail, since the checks only read columns the group shares."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    named = {"repeated_rows": F.lit(True), **checks}
    agg = groups.agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_rows"),
        *[F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0)).alias(name) for name, cond in checks.items()],
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in named)
    return agg.selectExpr(f"stack({len(named)}, {pairs}) AS (check_name, failing_rows)").select(
        "check_name", F.lit(table).alias("table_name"), F.col("failing_rows").cast("long")
    )


def _count(df: DataFrame, check: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "failing_rows"
    )


def _unknown(df: DataFrame, key: str, ref: DataFrame, ref_key: str, check: str, table: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``ref``.  Rows are counted
    per key first (partial counts inside each task), so a key holding a
    third of the table is one row in the anti join."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = per_key.join(ref.select(F.col(ref_key).alias(key)), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failing_rows")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "failing_rows"
    )


@analysis
def data_quality_report(m: Marketplace) -> DataFrame:
    """Counts of repeated rows in every table, missing values, broken
    references, impossible dates, orders without items or reviews, and
    review ids shared by several orders."""
    o, i, r = m.orders, m.items, m.reviews
    row_checks = {
        "customers": {},
        "market_orders": {
            "null_purchase_time": F.col("order_purchase_timestamp").isNull(),
            "delivered_without_date": is_delivered() & F.col("order_delivered_customer_date").isNull(),
            "delivered_before_purchase": F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
        },
        "order_items": {
            "null_price": F.col("price").isNull(),
            "nonpositive_price": F.col("price") <= 0,
            "null_freight": F.col("freight_value").isNull(),
        },
        "products": {"null_category": F.col("product_category_name").isNull()},
        "sellers": {},
        "order_reviews": {"null_score": F.col("review_score").isNull()},
        "order_payments": {},
    }
    parts = [_table_checks(m.table(t), t, row_checks[t]) for t in TABLE_NAMES]
    parts += [
        _unknown(o, "customer_id", m.customers, "customer_id", "unknown_customer", "market_orders"),
        _unknown(o, "order_id", i, "order_id", "no_items", "market_orders"),
        _unknown(o, "order_id", r, "order_id", "no_review", "market_orders"),
        _unknown(i, "order_id", o, "order_id", "unknown_order", "order_items"),
        _unknown(i, "product_id", m.products, "product_id", "unknown_product", "order_items"),
        _unknown(i, "seller_id", m.sellers, "seller_id", "unknown_seller", "order_items"),
        _unknown(r, "order_id", o, "order_id", "unknown_order", "order_reviews"),
        _unknown(m.payments, "order_id", o, "order_id", "unknown_order", "order_payments"),
    ]
    shared_ids = (
        r.groupBy("review_id").agg(F.count_distinct("order_id").alias("orders")).where(F.col("orders") > 1)
    )
    parts.append(_count(r.select("review_id").join(shared_ids, "review_id", "left_semi"), "shared_review_id", "order_reviews"))
    return reduce(DataFrame.unionByName, parts)


def _count_sql(check: str, table: str, where: str, source: str | None = None) -> str:
    return (
        f"SELECT '{check}' AS check_name, '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS failing_rows "
        f"FROM {source or table} x WHERE {where}"
    )


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        "SELECT 'repeated_rows' AS check_name, t AS table_name, CAST(n AS BIGINT) AS failing_rows FROM ("
        + " UNION ALL ".join(
            f"SELECT '{t}' AS t, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS n"
            for t in TABLE_NAMES
        )
        + ") q",
        _count_sql("null_purchase_time", "market_orders", "order_purchase_timestamp IS NULL"),
        _count_sql(
            "delivered_without_date",
            "market_orders",
            "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
        ),
        _count_sql(
            "delivered_before_purchase",
            "market_orders",
            "order_delivered_customer_date < order_purchase_timestamp",
        ),
        _count_sql(
            "unknown_customer", "market_orders", "customer_id NOT IN (SELECT customer_id FROM customers)"
        ),
        _count_sql("no_items", "market_orders", "order_id NOT IN (SELECT order_id FROM order_items)"),
        _count_sql("no_review", "market_orders", "order_id NOT IN (SELECT order_id FROM order_reviews)"),
        _count_sql("null_price", "order_items", "price IS NULL"),
        _count_sql("nonpositive_price", "order_items", "price <= 0"),
        _count_sql("null_freight", "order_items", "freight_value IS NULL"),
        _count_sql("unknown_order", "order_items", "order_id NOT IN (SELECT order_id FROM market_orders)"),
        _count_sql("unknown_product", "order_items", "product_id NOT IN (SELECT product_id FROM products)"),
        _count_sql("unknown_seller", "order_items", "seller_id NOT IN (SELECT seller_id FROM sellers)"),
        _count_sql("null_category", "products", "product_category_name IS NULL"),
        _count_sql("null_score", "order_reviews", "review_score IS NULL"),
        _count_sql("unknown_order", "order_reviews", "order_id NOT IN (SELECT order_id FROM market_orders)"),
        _count_sql("unknown_order", "order_payments", "order_id NOT IN (SELECT order_id FROM market_orders)"),
        _count_sql(
            "shared_review_id",
            "order_reviews",
            "review_id IN (SELECT review_id FROM order_reviews GROUP BY 1 HAVING COUNT(DISTINCT order_id) > 1)",
        ),
    ]
)
