"""Concentration measures over a population of values (Gini coefficients).

* :func:`gini_from_positions` turns rows numbered by
  :func:`agora.operators.ranking.ordered_positions` into
  ``(2 S - (n + 1) T) / ((n - 1) T)``, where S sums weight x value and T the
  values.  With ascending positions (ties in any order) as the weight this
  is the sample Gini ``sum |x_i - x_j| / (2 n (n - 1) mean)`` over ordered
  pairs, without forming any pair; with ascending RANK it is the rank
  formula, which ties pull down.  Both parts are exact decimals and only the
  last division is a double.
* :func:`approx_gini` estimates the sample Gini without ordering the rows:
  values fall into bins of about equally many rows, with exact counts and
  sums.  Pairs in different bins contribute their exact difference through
  prefix sums over the small bin table; pairs inside one bin are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.ranking import bucketize, splits_from_cuts
from agora.sources.storage import shared_root


def _gini(n: Column, s: Column, t: Column) -> Column:
    num = (s * 2 - (n + 1).cast("decimal(20,0)") * t).cast("double")
    den = ((n - 1).cast("decimal(20,0)") * t).cast("double")
    return F.when((n > 1) & (t != 0), num / den)


def gini_from_positions(ranked: DataFrame, weight: str, value: str, group: Sequence[str] = ()) -> DataFrame:
    """Gini per ``group`` (one row overall when empty) from ranked rows; NULL
    when a group has one row or a zero total.  Without groups, an empty
    input gives no row."""
    agg = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(weight).cast("decimal(20,0)") * F.col(value)).alias("_s"),
        F.sum(value).alias("_t"),
    )
    if not group:
        agg = agg.where(F.col("_n") > 0)
    return agg.select(
        *group,
        F.col("_n").alias("rows"),
        _gini(F.col("_n"), F.col("_s"), F.col("_t")).alias("gini_coefficient"),
    )


def approx_gini(df: DataFrame, value: str, bins: int = 1000) -> DataFrame:
    """Estimated sample Gini of the non-NULL ``value``s: one row, NULL with
    fewer than two values or a zero total, no row without values.

    Bins follow the ranks of the values, so the estimate does not depend on how
    these spread.  Any row outside a bin is at least half as far from two rows
    in it, on average, as these are from each other.  With a share of at most s
    of the rows in each bin, the pairs left out are therefore at most about 2 s of
    the whole.  A value that alone fills a bin has one to itself, without error."""
    shared_root(df.sparkSession)
    x = df.where(F.col(value).isNotNull()).select(value).checkpoint()
    v = F.col(value).cast("double")
    cuts = x.agg(F.percentile_approx(v, [i / bins for i in range(bins)], 20 * bins)).first()[0]
    marked = bucketize(x, v, splits_from_cuts(cuts or [])[0], "bin")
    sums = marked.groupBy("bin").agg(F.count(F.lit(1)).alias("c"), F.sum(value).alias("s"))
    # One row per occupied bin; the window runs over that bounded table.
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    prefixed = sums.select(
        "c",
        "s",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c_before"),
        F.coalesce(F.sum("s").over(before), F.lit(0)).alias("s_before"),
    )
    # Exact until the last division: near-equal values leave a small difference of large numbers.
    whole = lambda c: F.col(c).cast("decimal(20,0)")
    agg = prefixed.agg(
        F.sum("c").alias("n"), F.sum("s").alias("t"), F.sum(F.col("s") * whole("c_before") - F.col("s_before") * whole("c")).alias("d")
    ).where(F.col("n") > 0)
    return agg.select(
        F.when((F.col("n") > 1) & (F.col("t") != 0), F.col("d").cast("double") / ((F.col("n") - 1) * F.col("t").cast("double"))).alias(
            "gini_coefficient"
        )
    )
