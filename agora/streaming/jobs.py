"""Structured Streaming jobs over arriving marketplace rows.

Every job reads a table as a file stream (new Parquet files are new rows),
keeps its progress and state in a checkpoint folder, and can be stopped and
started again: rows of a batch that was not committed are processed again,
rows of committed batches never.  Results are independent of batch
boundaries and arrival order because every running figure is a sum, a count
or a de-duplication keyed on the rows' own identity.

* Aggregating jobs run in complete mode; each batch replaces the stored
  result (``foreachBatch``), so a re-run batch rewrites the same result.
* De-duplication uses ``dropDuplicates`` on the rows' key with state in the
  checkpoint: a repeat is dropped however far apart the copies arrive.
  Late rows are never dropped (no watermark), so the de-duplication state
  grows with the number of distinct keys; use the RocksDB state store
  (``spark.sql.streaming.stateStore.providerClass``) for large streams.

Each job function runs its stream until the input present now is consumed
(``availableNow``) and returns the result as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.measures import gross, money, month_start, rounded_mean
from agora.sources.storage import job_dir
from agora.sources.tables import TABLE_SCHEMAS, read_table


#: Files that a batch takes at most. A stream that starts late catches up in few large batches.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, location: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the rows of table ``name`` under ``location``: the files of a
    ``<name>.parquet`` folder, or a ``<name>.parquet`` file among others."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    folder = f"{location.rstrip('/')}/{name}.parquet"
    if os.path.isdir(folder) or "://" in folder:
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replace_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_complete_aggregation(stream: DataFrame, work: str) -> str:
    """Run a streaming aggregation in complete mode; each batch replaces the
    stored result.  Returns the result folder."""
    result = f"{work}/result"
    _run(stream.writeStream.outputMode("complete").foreachBatch(_replace_result(result)), f"{work}/checkpoint")
    return result


def streaming_monthly_revenue(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Monthly gross revenue kept current while item rows arrive; each item
    joins its order (a static table) on ``order_id``.  Equals the batch
    monthly revenue whatever the batches or arrival order."""
    work = work or job_dir(spark, "stream_monthly_revenue", location)
    orders = read_table(spark, location, "market_orders").select("order_id", month_start().alias("month"))
    items = table_stream(spark, location, "order_items").select("order_id", gross().alias("gross"))
    running = items.join(orders, "order_id").groupBy("month").agg(F.sum("gross").alias("revenue"))
    result = run_complete_aggregation(running, work)
    return spark.read.parquet(result).select("month", money("revenue").alias("revenue"))


def streaming_seller_items_sold(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Running items sold and net revenue per seller from arriving item rows."""
    work = work or job_dir(spark, "stream_seller_items", location)
    items = table_stream(spark, location, "order_items")
    running = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("price").alias("revenue")
    )
    result = run_complete_aggregation(running, work)
    return spark.read.parquet(result).select("seller_id", "items_sold", money("revenue").alias("revenue"))


def streaming_daily_review_scores(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Daily review volume and mean score by review creation day.  A row
    arriving long after later days still counts in its own day: there is
    no watermark, and the state holds one small row per day."""
    work = work or job_dir(spark, "stream_daily_reviews", location)
    reviews = table_stream(spark, location, "order_reviews")
    running = reviews.groupBy(F.to_date("review_creation_date").alias("review_day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored_reviews"),
        F.sum("review_score").cast("long").alias("score_sum"),
    )
    result = run_complete_aggregation(running, work)
    return spark.read.parquet(result).select(
        "review_day", "reviews", "scored_reviews", rounded_mean("score_sum", "scored_reviews").alias("avg_score")
    )


def streaming_review_ingest(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Append arriving review rows to a review table, dropping whole-row
    repeats (equal ``review_id`` and ``order_id``) across the whole stream.
    The Parquet sink commits each batch once, so a restart neither loses
    nor doubles rows.  Returns the table's rows."""
    work = work or job_dir(spark, "stream_review_ingest", location)
    reviews = table_stream(spark, location, "order_reviews").dropDuplicates(["review_id", "order_id"])
    sink = f"{work}/reviews"
    _run(reviews.writeStream.outputMode("append").format("parquet").option("path", sink), f"{work}/checkpoint")
    return spark.read.schema(TABLE_SCHEMAS["order_reviews"]).parquet(sink)


def payment_changes(payments: DataFrame) -> DataFrame:
    """What a stream of payment rows adds to the totals of its types. A payment (``order_id`` and
    ``payment_sequential``) counts once across the stream, and so does an order within a type."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    amount = F.col("payment_value").cast("decimal(18,2)")
    new = payments.dropDuplicates(["order_id", "payment_sequential"])
    orders = payments.dropDuplicates(["payment_type", "order_id"])
    return new.select("payment_type", one.alias("payments"), zero.alias("orders"), amount.alias("total_value")).unionAll(
        orders.select("payment_type", zero.alias("payments"), one.alias("orders"), F.lit(0).cast("decimal(18,2)").alias("total_value"))
    )


def summed_by_type(changes: DataFrame) -> DataFrame:
    return changes.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"), F.sum("orders").alias("orders"), money(F.sum("total_value")).alias("total_value")
    )


def streaming_payment_type_totals(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Running payment counts, distinct orders and paid amounts per payment
    type.  Each batch adds one row per type to ``<work>/totals``, in a folder of
    its own that a repeated batch writes again, so the sum of these few rows is
    right after every batch, and no payment is read twice."""
    work = work or job_dir(spark, "stream_payment_totals", location)
    totals = f"{work}/totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        summed_by_type(batch).coalesce(1).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")

    _run(payment_changes(table_stream(spark, location, "order_payments")).writeStream.foreachBatch(add), f"{work}/checkpoint")
    return summed_by_type(spark.read.parquet(totals))


def payment_type_totals(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, distinct orders and the exact paid sum."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        money(F.sum("payment_value")).alias("total_value"),
    )


STREAMING_SELLER_ITEMS_SOLD_SQL = """
SELECT seller_id, COUNT(*) AS items_sold, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue
FROM order_items GROUP BY 1
"""

STREAMING_DAILY_REVIEW_SCORES_SQL = """
SELECT CAST(review_creation_date AS DATE) AS review_day, COUNT(*) AS reviews,
       COUNT(review_score) AS scored_reviews,
       CASE WHEN COUNT(review_score) > 0 THEN CAST(CAST(
         (2 * 100 * SUM(review_score) + COUNT(review_score)) // (2 * COUNT(review_score))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_score
FROM order_reviews GROUP BY 1
"""

STREAMING_REVIEW_INGEST_SQL = "SELECT DISTINCT * FROM order_reviews"

STREAMING_PAYMENT_TYPE_TOTALS_SQL = """
SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(payment_value) AS DECIMAL(18,2)) AS total_value
FROM (SELECT DISTINCT * FROM order_payments) p GROUP BY 1
"""
