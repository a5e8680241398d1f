"""Revenue over time: monthly and yearly series, growth and forecasts.

A period's revenue is summed per order first (one row per order), then per
period, so the only wide shuffle is the items-to-orders join; the period
series itself has one row per month or year, and the windows that look back
one period run over that small series.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.measures import MONEY, is_delivered, money, month_start, rounded_ratio, year_start
from agora.functions.sql_text import exact_ratio_sql
from agora.plans.common import order_item_totals
from agora.sources.tables import Marketplace, analysis


def _gross_by_period(m: Marketplace, period, name: str, *, delivered_only: bool = False, net: bool = False, by_state: bool = False) -> DataFrame:
    per_order = order_item_totals(m.items.select("order_id", "price", "freight_value"))
    orders = m.orders
    if delivered_only:
        orders = orders.where(is_delivered())
    cols = ["order_id", period.alias(name)]
    if by_state:
        cols.append("customer_id")
    joined = per_order.join(orders.select(*cols), "order_id")
    keys = [name]
    if by_state:
        joined = joined.join(m.customers.select("customer_id", "customer_state"), "customer_id")
        keys = ["customer_state", name]
    measure = "net_total" if net else "gross_total"
    return joined.groupBy(*keys).agg(money(F.sum(measure)).alias("revenue"))


@analysis
def monthly_revenue(m: Marketplace) -> DataFrame:
    """Gross revenue (price + freight) of all orders per purchase month.

    Every status counts; an item with a NULL part adds nothing; months with
    no items are absent; a NULL purchase time forms one NULL month, last."""
    return _gross_by_period(m, month_start(), "month").orderBy(F.col("month").asc_nulls_last())


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
       CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def _growth(series: DataFrame, period: str, prev_as: str, *, partition: tuple[str, ...] = (), scale: int = 100) -> DataFrame:
    """Previous listed period's revenue, the change and the relative change
    (times ``scale``, rounded to 2 places).  The previous period is the
    previous row, not the previous calendar period."""
    w = Window.partitionBy(*partition).orderBy(F.col(period).asc_nulls_last())
    prev = F.lag("revenue").over(w)
    framed = series.withColumn(prev_as, prev)
    change = (F.col("revenue") - F.col(prev_as)).cast(MONEY)
    return framed.select(
        *partition,
        period,
        "revenue",
        prev_as,
        change.alias("revenue_growth"),
        rounded_ratio(change, F.col(prev_as), 2, scale=scale).alias("growth_percentage"),
    )


@analysis
def monthly_revenue_growth(m: Marketplace) -> DataFrame:
    """Monthly gross revenue with the previous listed month's revenue, the
    change and the change in percent (NULL when the previous value is NULL
    or 0).  A gap of several months compares with the last month listed."""
    series = _gross_by_period(m, month_start(), "month")
    return _growth(series, "month", "previous_month_revenue").orderBy(F.col("month").asc_nulls_last())


_GROWTH_PCT = exact_ratio_sql("revenue - prev", "prev", 2, 100)
_GROWTH_FRACTION = exact_ratio_sql("revenue - prev", "prev", 2, 1)

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
         CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  GROUP BY 1
), l AS (
  SELECT month, revenue, LAG(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev FROM s
)
SELECT month, revenue, prev AS previous_month_revenue,
       CAST(revenue - prev AS DECIMAL(18,2)) AS revenue_growth,
       {_GROWTH_PCT} AS growth_percentage
FROM l ORDER BY month NULLS LAST
"""


@analysis
def yearly_revenue_growth(m: Marketplace) -> DataFrame:
    """Yearly gross revenue with the previous listed year's revenue, the
    change and the change as a fraction (not times 100), as the yearly
    report defines it.  See :func:`yearly_revenue_growth_percent` for percent."""
    series = _gross_by_period(m, year_start(), "year")
    return _growth(series, "year", "previous_year_revenue", scale=1).orderBy(F.col("year").asc_nulls_last())


YEARLY_REVENUE_GROWTH_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('year', o.order_purchase_timestamp) AS TIMESTAMP) AS year,
         CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  GROUP BY 1
), l AS (
  SELECT year, revenue, LAG(revenue) OVER (ORDER BY year ASC NULLS LAST) AS prev FROM s
)
SELECT year, revenue, prev AS previous_year_revenue,
       CAST(revenue - prev AS DECIMAL(18,2)) AS revenue_growth,
       {_GROWTH_FRACTION} AS growth_percentage
FROM l ORDER BY year NULLS LAST
"""


@analysis
def yearly_revenue_growth_percent(m: Marketplace) -> DataFrame:
    """As :func:`yearly_revenue_growth`, with the change in percent."""
    series = _gross_by_period(m, year_start(), "year")
    return _growth(series, "year", "previous_year_revenue", scale=100).orderBy(F.col("year").asc_nulls_last())


YEARLY_REVENUE_GROWTH_PERCENT_SQL = YEARLY_REVENUE_GROWTH_SQL.replace(_GROWTH_FRACTION, _GROWTH_PCT)


@analysis
def state_monthly_growth(m: Marketplace) -> DataFrame:
    """Gross revenue per customer state and purchase month, with the
    previous listed month of that state, the change and the change as a
    fraction.  Sorted by state, newest month first."""
    series = _gross_by_period(m, month_start(), "month", by_state=True)
    grown = _growth(series, "month", "previous_month_revenue", partition=("customer_state",), scale=1)
    return grown.orderBy("customer_state", F.col("month").desc_nulls_first())


STATE_MONTHLY_GROWTH_SQL = f"""
WITH s AS (
  SELECT c.customer_state,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
         CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
  FROM customers c JOIN market_orders o ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  GROUP BY 1, 2
), l AS (
  SELECT customer_state, month, revenue,
         LAG(revenue) OVER (PARTITION BY customer_state ORDER BY month ASC NULLS LAST) AS prev FROM s
)
SELECT customer_state, month, revenue, prev AS previous_month_revenue,
       CAST(revenue - prev AS DECIMAL(18,2)) AS revenue_growth,
       {_GROWTH_FRACTION} AS growth_percentage
FROM l ORDER BY customer_state, month DESC NULLS FIRST
"""


@analysis
def cumulative_monthly_revenue(m: Marketplace) -> DataFrame:
    """Delivered net revenue per purchase month and its running total,
    months ascending with the NULL month last."""
    series = _gross_by_period(m, month_start(), "month", delivered_only=True, net=True)
    w = Window.orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select("month", "revenue", money(F.sum("revenue").over(w)).alias("cumulative_revenue")).orderBy(
        F.col("month").asc_nulls_last()
    )


CUMULATIVE_MONTHLY_REVENUE_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
         CAST(SUM(i.price) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
)
SELECT month, revenue,
       CAST(SUM(revenue) OVER (ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS cumulative_revenue
FROM s ORDER BY month NULLS LAST
"""


@analysis
def monthly_revenue_growth_filled(m: Marketplace) -> DataFrame:
    """Month-over-month gross revenue growth on a full calendar: every month
    from the first to the last purchase month with items, a month without
    items at 0.00, the NULL month left out; the previous value is the
    previous calendar month."""
    series = _gross_by_period(m, month_start(), "month").where(F.col("month").isNotNull())
    calendar = series.agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).where(F.col("month").isNotNull())
    filled = calendar.join(series, "month", "left").select(
        F.col("month").cast("timestamp_ntz").alias("month"),
        F.coalesce("revenue", F.lit(Decimal("0.00")).cast(MONEY)).alias("revenue"),
    )
    return _growth(filled, "month", "previous_month_revenue").orderBy("month")


MONTHLY_REVENUE_GROWTH_FILLED_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
         CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM s
), f AS (
  SELECT cal.month, COALESCE(s.revenue, CAST(0 AS DECIMAL(18,2))) AS revenue
  FROM cal LEFT JOIN s ON cal.month = s.month
), l AS (
  SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev FROM f
)
SELECT month, revenue, prev AS previous_month_revenue,
       CAST(revenue - prev AS DECIMAL(18,2)) AS revenue_growth,
       {_GROWTH_PCT} AS growth_percentage
FROM l ORDER BY month
"""


@analysis
def monthly_revenue_forecast(m: Marketplace, horizon: int = 6) -> DataFrame:
    """Forecast gross revenue for the ``horizon`` months after the last
    purchase month, overall (``scope='ALL'``) and per customer state.

    Each series is fitted with an ordinary least-squares line of revenue on
    the month index (``regr_slope``/``regr_intercept``, computed as one
    aggregation per series on the JVM) and extended forward.  Months without
    items count as 0 within a series' span.  Columns: scope, month,
    forecast_revenue (2 places), slope_per_month, fitted_months.
    """
    overall = _gross_by_period(m, month_start(), "month").withColumn("scope", F.lit("ALL"))
    states = _gross_by_period(m, month_start(), "month", by_state=True).withColumnRenamed("customer_state", "scope")
    series = overall.unionByName(states).where(F.col("month").isNotNull())
    idx = (F.year("month") * 12 + F.month("month")).cast("double")
    # The series has one row per scope and month, so these windows are small.
    spans = (
        series.withColumn("last_month", F.max("month").over(Window.partitionBy()))
        .groupBy("scope")
        .agg(F.min("month").alias("first_month"), F.max("last_month").alias("last_month"))
    )
    calendar = spans.select(
        "scope", F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = calendar.join(series, ["scope", "month"], "left").withColumn(
        "y", F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    )
    fits = filled.groupBy("scope").agg(
        F.regr_slope("y", idx).alias("slope"),
        F.regr_intercept("y", idx).alias("intercept"),
        F.count(F.lit(1)).alias("fitted_months"),
        F.avg("y").alias("mean_y"),
        F.max("month").alias("last_month"),
    )
    ahead = fits.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn("month", F.add_months(F.col("last_month"), F.col("step")).cast("timestamp_ntz"))
    target = (F.year("month") * 12 + F.month("month")).cast("double")
    predicted = F.coalesce(F.col("intercept") + F.col("slope") * target, F.col("mean_y"))
    return ahead.select(
        "scope",
        "month",
        F.round(predicted, 2).cast(MONEY).alias("forecast_revenue"),
        F.col("slope").alias("slope_per_month"),
        F.col("fitted_months").cast("long"),
    )
