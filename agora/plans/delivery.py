"""Orders on their way: how many wait at each stage, and how long buyers should expect to wait."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.measures import days_between, is_delivered
from agora.sources.storage import shared_root
from agora.sources.tables import Marketplace, analysis

STAGES = ("awaiting approval", "awaiting carrier", "in transit")
#: Lanes and states with fewer earlier deliveries than this take the promise of a larger area.
LEAST_DELIVERIES = 200
#: Promised while nothing has been delivered yet.
FIRST_PROMISE_DAYS = 30.0


@analysis
def fulfilment_backlog_by_day(m: Marketplace) -> DataFrame:
    """Orders that wait for approval, for the carrier and for delivery at the end of every day from the first to the
    last purchase.

    Canceled and unavailable orders don't count, nor do delivered ones without a delivery time. An order
    is in the furthest stage that it has a time for, even where an earlier time is missing.

    Each order enters and leaves a stage once. These changes are summed per day, and only the sums are
    added up over the calendar, so no order is repeated for the days that it waits."""
    status = F.coalesce("order_status", F.lit(""))
    closed = status.isin("canceled", "unavailable") | (is_delivered(status) & F.col("order_delivered_customer_date").isNull())
    day = lambda c: F.to_date(F.col(c))
    orders = m.orders.where(F.col("order_purchase_timestamp").isNotNull() & ~closed).select(
        day("order_purchase_timestamp").alias("bought"), day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("sent"), day("order_delivered_customer_date").alias("arrived"),
    )
    # An order without a time never enters the stage; greatest and least skip missing times.
    enters = (F.col("bought"), *(F.when(F.col(c).isNotNull(), F.greatest("bought", c)) for c in ("approved", "sent")))
    leaves = (F.least("approved", "sent", "arrived"), F.least("sent", "arrived"), F.col("arrived"))

    def change(at: Column, stage: str, by: Column | int) -> Column:
        return F.struct(at.alias("day"), F.lit(stage).alias("stage"), (F.lit(by) if isinstance(by, int) else by).alias("change"))

    changes = [F.struct(F.col("bought").alias("day"), F.lit(None).cast("string").alias("stage"), F.lit(0).alias("change"))]
    for stage, start, end in zip(STAGES, enters, leaves):
        waits = F.when(start.isNotNull() & (end.isNull() | (end > start)), 1).otherwise(0)
        changes += [change(start, stage, waits), change(end, stage, -waits)]
    daily = orders.select(F.explode(F.array(*changes)).alias("c")).select("c.*").where("day IS NOT NULL").groupBy("day", "stage").agg(F.sum("change").alias("change"))
    span = daily.where("stage IS NULL").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
    waiting = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("stage").orderBy("day"))
    return calendar.join(daily, ["day", "stage"], "left").select("day", "stage", waiting.alias("waiting_orders"))


FULFILMENT_BACKLOG_BY_DAY_SQL = """
WITH counted AS (
  SELECT * FROM market_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
), calendar AS (
  SELECT unnest(generate_series(MIN(order_purchase_timestamp)::DATE, MAX(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day FROM counted
), waiting AS (
  SELECT day, CASE WHEN order_delivered_carrier_date < day + 1 THEN 'in transit' WHEN order_approved_at < day + 1 THEN 'awaiting carrier' ELSE 'awaiting approval' END AS stage,
         COUNT(*) AS waiting_orders
  FROM calendar JOIN counted ON order_purchase_timestamp < day + 1 AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= day + 1)
  GROUP BY ALL
)
SELECT day, stage, COALESCE(waiting_orders, 0) AS waiting_orders
FROM calendar CROSS JOIN (VALUES ('awaiting approval'), ('awaiting carrier'), ('in transit')) AS s(stage) LEFT JOIN waiting USING (day, stage)
"""


def lanes(m: Marketplace, orders: DataFrame) -> DataFrame:
    """Adds ``buyer_state`` and ``seller_state`` to orders, NULL where unknown. An order from several states counts
    under the first by name."""
    sellers = m.items.select("order_id", "seller_id").distinct().join(m.sellers.select("seller_id", "seller_state"), "seller_id")
    buyers = m.customers.select("customer_id", F.col("customer_state").alias("buyer_state"))
    return orders.join(sellers.groupBy("order_id").agg(F.min("seller_state").alias("seller_state")), "order_id", "left").join(buyers, "customer_id", "left")


@analysis
def delivery_time_promises(m: Marketplace, as_of: datetime | None = None, share: float = 0.9) -> DataFrame:
    """For every order purchased after ``as_of`` (default: 90 days before the latest purchase), the days within which it
    should arrive, so that ``share`` of the orders keep the promise.

    The promise is that share's quantile of earlier delivery times between the seller's and the buyer's
    state. Where few were delivered there, it is that of the buyer's state, else that of all orders.

    Only what was recorded by ``as_of`` is used. Of the latest purchases only the fast ones have arrived
    by then, which would make promises too short, so purchases count once nearly all of their time
    (99 of 100) have arrived."""
    at = F.col("order_purchase_timestamp")
    if as_of is None:
        latest = m.orders.agg(F.max(at)).first()[0]
        if latest is None:
            return m.spark.createDataFrame([], "order_id long, promised_days double")
        as_of = latest - timedelta(days=90)
    end = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    shared_root(m.spark)
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date").cast("double")
    arrived = m.orders.where((at <= end) & (F.col("order_delivered_customer_date") <= end)).select("order_id", "customer_id", at, days.alias("days")).where("days > 0")
    slowest = arrived.agg(F.percentile_approx("days", 0.99, 10_000)).first()[0]
    settled = arrived.where(days_between(at, end) >= F.lit(slowest or 0.0))
    quantile = lambda name: F.when(F.count(F.lit(1)) >= LEAST_DELIVERIES, F.percentile_approx("days", share, 10_000)).alias(name)
    past = lanes(m, settled).select("seller_state", "buyer_state", "days").checkpoint()
    by_lane = past.groupBy("seller_state", "buyer_state").agg(quantile("lane"))
    by_state = past.groupBy("buyer_state").agg(quantile("state"))
    # With hardly any settled purchases, all that arrived must do.
    overall = past.agg(F.percentile_approx("days", share, 10_000)).first()[0] or arrived.agg(F.percentile_approx("days", share, 10_000)).first()[0]
    asked = lanes(m, m.orders.where(at > end).select("order_id", "customer_id"))
    promised = asked.join(by_lane, ["seller_state", "buyer_state"], "left").join(by_state, "buyer_state", "left")
    return promised.select("order_id", F.coalesce("lane", "state", F.lit(overall or FIRST_PROMISE_DAYS)).alias("promised_days"))
