"""The bucketed ranking operator must equal plain global windows, also when
one value holds a third of all rows, NULLs are many, and buckets are tiny."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.operators.ranking import ordered_positions


def _frame(spark):
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            v = Decimal("50.00")  # a hot value: a third of all rows
        elif i % 17 == 0:
            v = None
        else:
            v = Decimal(i % 97) + Decimal("0.25")
        rows.append((i * 7919 % 100003, i % 4, v))
    return spark.createDataFrame(rows, "k BIGINT, g INT, v DECIMAL(12,2)")


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("rows_per_bucket,with_nulls", [(40, True), (40, False), (10_000, True), (10_000, False)])
def test_equals_plain_window(spark, descending, grouped, rows_per_bucket, with_nulls):
    df = _frame(spark)
    if not with_nulls:
        df = df.where(F.col("v").isNotNull())
    parts = ["g"] if grouped else []
    got = ordered_positions(
        df, "v", "k", descending=descending, partition_by=parts, rows_per_bucket=rows_per_bucket, max_buckets=64
    )
    order = F.col("v").desc_nulls_first() if descending else F.col("v").asc_nulls_last()
    w = Window.partitionBy(*parts).orderBy(order, F.col("k"))
    wr = Window.partitionBy(*parts).orderBy(order)
    expected = df.select(
        *parts,
        "k",
        "v",
        F.row_number().over(w).alias("position"),
        F.rank().over(wr).alias("rank"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.count(F.lit(1)).over(Window.partitionBy(*parts)).alias("group_rows"),
        F.sum("v").over(Window.partitionBy(*parts)).alias("group_total"),
    )
    cols = [*parts, "k", "v", "position", "rank", "running_total", "group_rows", "group_total"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert a == b


def test_rows_are_windowed_by_bucket(spark):
    """Only the bucket table (bounded by the bucket count) may be gathered in
    one partition; the rows themselves are hash-partitioned by bucket."""
    df = _frame(spark)
    plan = ordered_positions(df, "v", "k", rows_per_bucket=40)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_bucket" in plan
    for line in plan.splitlines():
        if "Window [row_number()" in line:
            assert "_bucket" in line
