"""Streaming jobs: the final result equals the batch answer whatever the
batch boundaries and arrival order, and a restart after a stop neither
loses nor recounts rows."""

import os

import pytest
from pyspark.sql import functions as F

from agora.plans import trends
from agora.sources.tables import TABLE_NAMES, TABLE_SCHEMAS
from agora.streaming import jobs
from tests.oracle import rows_of


def _split_copy(spark, src, dst, table, parts, seed):
    """Copy ``table`` into ``parts`` files in shuffled row order; the other
    tables are copied whole.  Returns the file paths of ``table`` in the
    order they should arrive."""
    for name in TABLE_NAMES:
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{src}/{name}.parquet")
        if name != table:
            df.write.parquet(f"{dst}/{name}.parquet")
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{src}/{table}.parquet")
    chunks = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    out = []
    for p in range(parts):
        path = f"{dst}/_incoming/{table}/part={p}"
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _arrive(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(paths):
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(folder, f"{i:04d}-{f}"))


@pytest.fixture()
def stream_dir(tmp_path):
    return str(tmp_path)


def test_monthly_revenue_stream_with_restart(spark, sf001, stream_dir):
    paths = _split_copy(spark, sf001, stream_dir, "order_items", 4, seed=3)
    folder = f"{stream_dir}/order_items.parquet"
    work = f"{stream_dir}/work"
    _arrive(paths[:2], folder)
    jobs.streaming_monthly_revenue(spark, stream_dir, work).collect()
    _arrive(paths[2:], folder + "_later")
    for f in os.listdir(folder + "_later"):
        os.link(os.path.join(folder + "_later", f), os.path.join(folder, f))
    got = jobs.streaming_monthly_revenue(spark, stream_dir, work).collect()
    expected = trends.monthly_revenue(spark, sf001).collect()
    assert rows_of(got) == rows_of(expected)


def test_seller_items_stream(spark, sf001, stream_dir):
    paths = _split_copy(spark, sf001, stream_dir, "order_items", 3, seed=5)
    _arrive(paths[::-1], f"{stream_dir}/order_items.parquet")
    got = jobs.streaming_seller_items_sold(spark, stream_dir, f"{stream_dir}/w").collect()
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    expected = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("price").cast("decimal(18,2)").alias("revenue")
    )
    assert rows_of(got) == rows_of(expected.collect())
    assert sum(r[1] for r in got) == items.count()


def test_daily_reviews_stream_counts_late_rows(spark, odd, stream_dir):
    paths = _split_copy(spark, odd, stream_dir, "order_reviews", 3, seed=11)
    _arrive(paths, f"{stream_dir}/order_reviews.parquet")
    got = jobs.streaming_daily_review_scores(spark, stream_dir, f"{stream_dir}/w").collect()
    reviews = spark.read.parquet(f"{odd}/order_reviews.parquet")
    exp = reviews.groupBy(F.to_date("review_creation_date").alias("d")).agg(
        F.count(F.lit(1)), F.count("review_score"), F.sum("review_score")
    ).collect()
    by_day = {r[0]: r for r in got}
    assert len(by_day) == len(exp)
    for d, n, scored, total in exp:
        assert by_day[d][1] == n and by_day[d][2] == scored
        if scored:
            assert abs(float(by_day[d][3]) - total / scored) <= 0.005 + 1e-9


def test_review_ingest_drops_repeats_across_restart(spark, odd, stream_dir):
    paths = _split_copy(spark, odd, stream_dir, "order_reviews", 4, seed=2)
    folder = f"{stream_dir}/order_reviews.parquet"
    work = f"{stream_dir}/w"
    _arrive(paths[:1], folder)
    jobs.streaming_review_ingest(spark, stream_dir, work).count()
    _arrive(paths[1:], folder + "_b")
    for f in os.listdir(folder + "_b"):
        os.link(os.path.join(folder + "_b", f), os.path.join(folder, f))
    got = jobs.streaming_review_ingest(spark, stream_dir, work)
    expected = spark.read.parquet(f"{odd}/order_reviews.parquet").dropDuplicates(["review_id", "order_id"])
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_payment_totals_are_right_after_every_batch(spark, odd, stream_dir, monkeypatch):
    monkeypatch.setattr(jobs.table_stream, "__defaults__", (1,))
    paths = _split_copy(spark, odd, stream_dir, "order_payments", 4, seed=4)
    _arrive(paths, f"{stream_dir}/order_payments.parquet")
    jobs.streaming_payment_type_totals(spark, stream_dir, f"{stream_dir}/w")
    changes = spark.read.parquet(f"{stream_dir}/w/totals")
    assert [r[0] for r in changes.select("batch").distinct().orderBy("batch").collect()] == [0, 1, 2, 3]
    files = sorted(os.listdir(f"{stream_dir}/order_payments.parquet"))
    for batch in range(4):
        seen = spark.read.parquet(*(f"{stream_dir}/order_payments.parquet/{f}" for f in files[: batch + 1])).dropDuplicates(["order_id", "payment_sequential"])
        now = jobs.summed_by_type(changes.where(F.col("batch") <= batch))
        assert rows_of(now.collect()) == rows_of(jobs.payment_type_totals(seen).collect())


def test_payment_totals_stream(spark, odd, stream_dir):
    paths = _split_copy(spark, odd, stream_dir, "order_payments", 3, seed=9)
    _arrive(paths, f"{stream_dir}/order_payments.parquet")
    got = jobs.streaming_payment_type_totals(spark, stream_dir, f"{stream_dir}/w").collect()
    pays = spark.read.parquet(f"{odd}/order_payments.parquet").dropDuplicates(["order_id", "payment_sequential"])
    expected = jobs.payment_type_totals(pays).collect()
    assert rows_of(got) == rows_of(expected)
