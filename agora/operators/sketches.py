"""Distinct counts for very large groups with mergeable sketches.

:func:`approx_distinct` keeps one HyperLogLog sketch per group (Spark's
DataSketches functions ``hll_sketch_agg`` / ``hll_sketch_estimate``).  A
sketch has a fixed size, partial sketches are merged inside each task
before the shuffle, and small groups are held in the sketch's exact list
mode.  With ``lg_config_k=16`` the relative standard error in estimation
mode is about 0.4%.  :func:`distinct_sketches` returns the sketches
themselves, which can be stored and merged later (``hll_union_agg``), for
example to roll months up into quarters without rereading the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 16


def distinct_sketches(df: DataFrame, keys: Sequence[str], value: str, out: str = "sketch", lg_config_k: int = DEFAULT_LG_K) -> DataFrame:
    """One HLL sketch (binary) of the non-NULL ``value``s per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_config_k).alias(out))


def approx_distinct(
    df: DataFrame, keys: Sequence[str], value: str, out: str, lg_config_k: int = DEFAULT_LG_K
) -> DataFrame:
    """One row per group of ``keys`` with ``out``, the estimated number of
    distinct non-NULL ``value``s (a double)."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("double").alias(out)
    )
