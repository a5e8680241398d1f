"""Ranking operators that stay distributed.

* :func:`top_n` — global top-n; Spark plans it as ``TakeOrderedAndProject``
  (each task keeps n rows, one merge).
* :func:`top_n_per_group` — ``row_number() <= k`` per group; Spark inserts a
  ``WindowGroupLimit`` before the shuffle, so even a group holding a third of
  all rows sends only k rows per input partition across the network.
* :func:`ordered_positions` — a global ``row_number``, ``rank`` and running
  sum over a whole population (every buyer account, every seller) without a
  window over a single partition.  It uses bucketed prefix sums:

  1. cut points of the sort value are estimated with ``percentile_approx`` and
     brought to the driver once (a bounded list, never rows);
  2. each row gets a bucket from its value alone, so equal values share a
     bucket; a value that alone fills several buckets (a hot value) and the
     NULL group get buckets of their own, split further by the tie-break key;
  3. per-bucket counts and sums form a small table whose exclusive running
     totals are the offsets of each bucket;
  4. that table, bounded by the bucket count, is broadcast back and added to
     the position, rank and running sum computed within each bucket.

  Cut points only steer balance; the result is exact for any cut points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.storage import shared_root

_P = "_bucket"
_Q = "_sub_bucket"


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, number_as: str) -> DataFrame:
    """Rows numbered 1.. within each group by ``order``, keeping numbers <= k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(number_as, F.row_number().over(w).cast("long")).where(F.col(number_as) <= k)


def splits_from_cuts(cuts: list[float]) -> tuple[list[float], set[int]]:
    """Bucket splits from sorted cut points, and the indexes of buckets that
    hold one hot value only.  A value repeated among the cut points fills at
    least one whole bucket; it becomes the singleton bucket [h, next(h))."""
    counts: dict[float, int] = {}
    for c in cuts:
        if c is None or math.isnan(c) or math.isinf(c):
            continue
        counts[c] = counts.get(c, 0) + 1
    hot = {v for v, k in counts.items() if k > 1}
    bounds = set(counts)
    for h in hot:
        bounds.add(math.nextafter(h, math.inf))
    inner = sorted(bounds)
    splits = [-math.inf, *inner, math.inf]
    singletons = {i + 1 for i, b in enumerate(inner) if b in hot}
    return splits, singletons


def bucketize(df: DataFrame, source: Column, splits: list[float], out: str) -> DataFrame:
    if len(splits) <= 2:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    tmp = f"{out}_input"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(
        df.withColumn(tmp, source)
    )
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def ordered_positions(
    df: DataFrame,
    value: str,
    key: str,
    *,
    descending: bool = True,
    partition_by: Sequence[str] = (),
    rows_per_bucket: int = 2_000_000,
    max_buckets: int = 2048,
    position_as: str = "position",
    rank_as: str = "rank",
    running_as: str = "running_total",
    count_as: str = "group_rows",
    total_as: str = "group_total",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of ``df`` by ``value`` (NULL sorts as the largest
    value), then ``key`` ascending, within each ``partition_by`` group.

    Adds ``position`` (1..n), ``rank`` (1 + rows with a value strictly ahead,
    so ties share a rank), ``running_total`` (sum of ``value`` over positions
    up to this one; NULL values add nothing), and the group's row count and
    total.  ``key`` must be numeric and should be unique within a group.
    Columns named in ``carry`` pass through unchanged.
    """
    parts = list(partition_by)
    # The population is read three times (size, cut points, final pass), so
    # it is computed once and kept in the shared checkpoint folder; that
    # also cuts its lineage, so a lost executor does not recompute the joins
    # that produced it.
    shared_root(df.sparkSession)
    carry = list(carry)
    base = df.select(*parts, key, value, *carry).checkpoint(eager=True)
    ahead = F.col(value).desc_nulls_first() if descending else F.col(value).asc_nulls_last()
    # Sort value on an ascending double axis used only to choose buckets.
    axis = (-F.col(value) if descending else F.col(value)).cast("double")

    stats = base.agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("nn")).first()
    n, non_null = int(stats["n"]), int(stats["nn"])
    buckets = max(1, min(max_buckets, math.ceil(non_null / rows_per_bucket)))
    cuts: list[float] = []
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        row = base.where(F.col(value).isNotNull()).agg(
            F.percentile_approx(axis, fractions, max(10_000, 20 * buckets)).alias("cuts")
        ).first()
        cuts = [float(c) for c in (row["cuts"] or [])]
    splits, singletons = splits_from_cuts(cuts)
    null_bucket = -1 if descending else len(splits) - 1

    marked = bucketize(base, F.coalesce(axis, F.lit(0.0)), splits, _P)
    marked = marked.withColumn(_P, F.when(F.col(value).isNull(), F.lit(null_bucket)).otherwise(F.col(_P)))

    # Split hot values and a large NULL group by ranges of the key.
    split_groups = list(singletons)
    null_rows = n - non_null
    hot_filter = F.col(_P).isin(split_groups) if split_groups else F.lit(False)
    if null_rows > rows_per_bucket:
        hot_filter = hot_filter | (F.col(_P) == null_bucket)
    key_splits: list[float] = []
    if split_groups or null_rows > rows_per_bucket:
        hot_share = max((cuts.count(v) for v in cuts), default=0) / buckets
        largest = max(null_rows, hot_share * non_null)
        pieces = max(2, min(max_buckets, math.ceil(largest / rows_per_bucket) + 1))
        key_fractions = [i / pieces for i in range(1, pieces)]
        row = marked.where(hot_filter).agg(
            F.percentile_approx(F.col(key).cast("double"), key_fractions, max(10_000, 20 * pieces)).alias("cuts")
        ).first()
        key_cuts = sorted({float(c) for c in (row["cuts"] or []) if c is not None})
        key_splits = [-math.inf, *key_cuts, math.inf]
    marked = bucketize(marked, F.col(key).cast("double"), key_splits, _Q)
    marked = marked.withColumn(_Q, F.when(hot_filter, F.col(_Q)).otherwise(F.lit(0)))

    # Offsets of every bucket within its group: a table bounded by the bucket count.
    per_bucket = marked.groupBy(*parts, _P, _Q).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum")
    )
    in_group = Window.partitionBy(*parts)
    before = Window.partitionBy(*parts).orderBy(_P, _Q).rowsBetween(Window.unboundedPreceding, -1)
    before_primary = Window.partitionBy(*parts).orderBy(_P).rangeBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *parts,
        _P,
        _Q,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.sum("_sum").over(before).alias("_sum_offset"),
        F.coalesce(F.sum("_rows").over(before_primary), F.lit(0)).alias("_rank_offset"),
        F.sum("_rows").over(in_group).alias(count_as),
        F.sum("_sum").over(in_group).alias(total_as),
    )
    if not parts:
        offsets = F.broadcast(offsets)

    within = Window.partitionBy(*parts, _P, _Q).orderBy(ahead, F.col(key).asc_nulls_last())
    running_within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rank looks at the value only.  Stacked on the first window, it reuses
    # that window's sort (bucket, value, key), so no second sort is needed.
    by_value = Window.partitionBy(*parts, _P, _Q).orderBy(ahead)
    local = marked.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.sum(value).over(running_within).alias("_run"),
    ).select("*", F.rank().over(by_value).alias("_rk"))
    joined = local.join(offsets, [*parts, _P, _Q])
    running = F.when(
        F.col("_sum_offset").isNull() & F.col("_run").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_sum_offset"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0)))
    rank = F.col("_rank_offset") + F.when(F.col(_Q) > 0, F.lit(1)).otherwise(F.col("_rk"))
    return joined.select(
        *parts,
        key,
        value,
        *carry,
        (F.col("_row_offset") + F.col("_rn")).cast("long").alias(position_as),
        rank.cast("long").alias(rank_as),
        running.alias(running_as),
        F.col(count_as).cast("long").alias(count_as),
        F.col(total_as),
    )
