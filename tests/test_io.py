"""Loading, publishing, exporting and merging."""

import os

import pytest
from pyspark.sql import functions as F
from agora.sources import loading, publishing
from agora.sources.tables import TABLE_NAMES, TABLE_SCHEMAS
from agora.sources.versions import replace_table


def _copy(spark, src, dst, replace=None):
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if replace and name in replace:
            df = replace[name](df)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_load_quarantines_bad_rows(spark, odd, scratch_dir):
    src = f"{scratch_dir}/raw"
    # Made-up damage for the test: ids stored as text, one not a number, one missing.
    def damage(df):
        bad = F.when(F.col("customer_id") % 97 == 0, F.lit("not-a-number")).when(
            F.col("customer_id") % 89 == 0, F.lit(None)
        ).otherwise(F.col("customer_id").cast("string"))
        return df.withColumn("customer_id", bad)

    _copy(spark, odd, src, {"customers": damage})
    out = f"{scratch_dir}/typed"
    summary = {r[0]: r for r in loading.load_marketplace_tables(spark, src, out).collect()}
    raw = spark.read.parquet(f"{odd}/customers.parquet")
    expected_bad = raw.where((F.col("customer_id") % 97 == 0) | (F.col("customer_id") % 89 == 0)).count()
    _, read, written, quarantined = summary["customers"]
    assert read == raw.count() and quarantined == expected_bad and written == read - quarantined
    for name in TABLE_NAMES:
        if name != "customers":
            assert summary[name][3] == 0
            assert summary[name][1] == spark.read.parquet(f"{odd}/{name}.parquet").count()
    reasons = {r[0] for r in spark.read.parquet(f"{out}/quarantine/customers").select("reason").distinct().collect()}
    assert reasons == {"unconvertible customer_id", "missing customer_id"}
    typed = spark.read.schema(TABLE_SCHEMAS["customers"]).parquet(f"{out}/tables/customers")
    assert typed.count() == written
    # A rerun replaces the output: still exactly one copy.
    loading.load_marketplace_tables(spark, src, out).collect()
    assert spark.read.parquet(f"{out}/tables/customers").count() == written


def test_a_table_is_replaced_only_when_its_new_rows_are_there(spark, scratch_dir):
    first = replace_table(spark.range(5), "replaced_test", scratch_dir)
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stop half-way"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop half-way"):
        replace_table(broken, "replaced_test", scratch_dir)
    assert spark.table("replaced_test").count() == 5
    replace_table(spark.range(3), "replaced_test", scratch_dir)
    assert spark.table("replaced_test").count() == 3 and first.count() == 5  # readers of the earlier rows finish
    replace_table(spark.range(2).select(F.col("id").cast("string").alias("name")), "replaced_test", scratch_dir)
    assert spark.table("replaced_test").dtypes == [("name", "string")]


def test_load_sets_aside_values_that_the_declared_type_would_change(spark, odd, scratch_dir):
    # Made-up values for the test: a fraction in a whole-number column, a third decimal place in a price.
    def fraction(df):
        return df.withColumn("order_item_id", F.col("order_item_id") + F.lit(0.7)).withColumn("price", F.lit(1.5))

    _copy(spark, odd, f"{scratch_dir}/raw", {"order_items": fraction})
    summary = {r[0]: r for r in loading.load_marketplace_tables(spark, f"{scratch_dir}/raw", f"{scratch_dir}/typed").collect()}
    assert summary["order_items"][1] == summary["order_items"][3] > 0 == summary["order_items"][2]
