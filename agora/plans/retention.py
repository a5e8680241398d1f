"""Who will buy again: a model of repeat purchases for retention campaigns."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import days_between
from agora.plans.common import delivered_orders
from agora.sources.storage import shared_root
from agora.sources.tables import Marketplace, analysis

#: Model inputs, all from a person's purchases up to a date.
FEATURES = ("recent", "frequent", "long", "pace", "spent")
#: With fewer persons of either outcome, everybody gets the common rate.
LEAST_OUTCOMES = 20


def purchase_history(m: Marketplace, until: datetime, days: float) -> DataFrame:
    """One row per person with purchases up to ``until``: model inputs as of that date, and ``again``,
    whether the person purchased within ``days`` after it.

    Purchases are summed per account before they meet the persons, so that an account shared
    by many is one row there. Spend is the price of the items, which may be missing."""
    end = F.lit(until.isoformat()).cast("timestamp_ntz")
    later = F.lit((until + timedelta(days=days)).isoformat()).cast("timestamp_ntz")
    at = F.col("order_purchase_timestamp")
    orders = delivered_orders(m.orders, "customer_id", "order_purchase_timestamp").where(at <= later)
    net = m.items.groupBy("order_id").agg(F.sum("price").cast("double").alias("net"))
    known = at <= end
    accounts = orders.join(net, "order_id", "left").groupBy("customer_id").agg(
        F.count_if(known).alias("orders"), F.min(F.when(known, at)).alias("first"), F.max(F.when(known, at)).alias("last"),
        F.sum(F.when(known, F.col("net"))).alias("net"), F.bool_or(~known).alias("again"),
    )
    persons = accounts.join(m.customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("customer_unique_id").agg(
        F.sum("orders").alias("orders"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("net").alias("net"), F.bool_or("again").alias("again"),
    )
    since = lambda c: F.greatest(days_between(c, end).cast("double"), F.lit(0.0))
    return persons.where("orders > 0").select(
        "customer_unique_id",
        F.log1p(since("last")).alias("recent"),
        F.log1p("orders").alias("frequent"),
        F.log1p(since("first")).alias("long"),
        F.log1p(F.col("orders") * 365 / (since("first") + 30)).alias("pace"),
        F.log1p(F.greatest(F.coalesce("net", F.lit(0.0)), F.lit(0.0))).alias("spent"),
        F.col("again").cast("double").alias("again"),
    )


@analysis
def repeat_purchase_prediction(m: Marketplace, as_of: datetime | None = None, days: float = 180) -> DataFrame:
    """For every person with a delivered order up to ``as_of`` (default: the latest purchase), the chance that
    they purchase again within ``days`` after it.

    The model learns from the persons known ``days`` before ``as_of`` and from what they did
    since. Nothing dated after ``as_of`` is read, for learning or for prediction. Where too few
    persons did or did not return to learn from, everybody gets their share, smoothed."""
    if as_of is None:
        as_of = delivered_orders(m.orders, "order_purchase_timestamp").agg(F.max("order_purchase_timestamp")).first()[0]
        if as_of is None:
            return m.spark.createDataFrame([], "customer_unique_id long, repeat_probability double")
    shared_root(m.spark)
    earlier = purchase_history(m, as_of - timedelta(days=days), days).checkpoint()
    persons = purchase_history(m, as_of, 0)
    returned, known = earlier.agg(F.coalesce(F.sum("again"), F.lit(0.0)), F.count(F.lit(1))).first()
    if min(returned, known - returned) < LEAST_OUTCOMES:
        return persons.select("customer_unique_id", F.lit((returned + 1) / (known + 2)).alias("repeat_probability"))
    inputs = VectorAssembler(inputCols=[*FEATURES], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(inputs.transform(earlier))
    # Logistic regression with an intercept is calibrated: its mean probability is the share that returned.
    model = LogisticRegression(labelCol="again", regParam=1e-4, standardization=False).fit(scale.transform(inputs.transform(earlier)))
    scored = model.transform(scale.transform(inputs.transform(persons)))
    return scored.select("customer_unique_id", vector_to_array("probability")[1].alias("repeat_probability"))
