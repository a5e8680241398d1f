"""Column expressions shared by the analyses.

All money stays decimal and every rounded figure is rounded exactly once,
halves away from zero, with integer arithmetic (see :func:`rounded_ratio`).
Means are ``sum / count`` rather than ``avg`` so that no intermediate step
rounds or passes through a double.  Everything here is a built-in Spark
expression, so it compiles into whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
DAY_MICROS = 86_400_000_000

DELIVERED = "delivered"
CANCELED = "canceled"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status="order_status") -> Column:
    """Status is exactly ``'delivered'``: case and spaces matter."""
    return col(status) == F.lit(DELIVERED)


def is_canceled(status="order_status") -> Column:
    return col(status) == F.lit(CANCELED)


def gross(price="price", freight="freight_value") -> Column:
    """Price plus freight of one item; NULL when either part is NULL."""
    return col(price) + col(freight)


def money(c) -> Column:
    """Cast a decimal with two places to the reporting money type."""
    return col(c).cast(MONEY)


def month_start(ts="order_purchase_timestamp") -> Column:
    """First instant of the calendar month, as a zoneless timestamp.

    Goes through ``date`` so that no session time zone is involved."""
    return F.trunc(F.to_date(col(ts)), "month").cast("timestamp_ntz")


def year_start(ts="order_purchase_timestamp") -> Column:
    return F.trunc(F.to_date(col(ts)), "year").cast("timestamp_ntz")


def month_date(ts="order_purchase_timestamp") -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(start, end) -> Column:
    """Fractional days from ``start`` to ``end`` as an exact decimal."""
    return micros_between(start, end).cast("decimal(38,0)") / F.lit(DAY_MICROS).cast("decimal(20,0)")


def _scaled_integer(c: Column) -> Column:
    # Inputs carry at most two decimal places; scaling both sides of a ratio
    # by the same factor leaves it unchanged and makes them integers.
    return (c.cast("decimal(36,2)") * F.lit(100)).cast("decimal(38,0)")


def _round_integer_ratio(a: Column, b: Column, places: int) -> Column:
    """``a / b`` for integral decimals, rounded once to ``places`` halves away
    from zero: the quotient in units of ``10**-places`` is
    ``(2 * 10**places * |a| + |b|) div (2 |b|)`` with the sign of ``a / b``."""
    unit = 10**places
    abs_a = F.abs(a).cast("decimal(38,0)")
    abs_b = F.abs(b).cast("decimal(38,0)")
    numerator = (abs_a * F.lit(2 * unit) + abs_b).cast("decimal(38,0)")
    denominator = (abs_b * F.lit(2)).cast("decimal(38,0)")
    steps = F.call_function("div", numerator, denominator)
    signed = steps * F.signum(a).cast("long") * F.signum(b).cast("long")
    result = (signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(18,{places})")
    return F.when(b != 0, result)


def rounded_ratio(num, den, places: int = 2, scale: int = 1) -> Column:
    """``num * scale / den`` rounded once to ``places``, halves away from zero.

    Exact for integral and two-place decimal inputs.  NULL when either side
    is NULL or the divisor is 0."""
    return _round_integer_ratio(_scaled_integer(col(num)) * F.lit(scale), _scaled_integer(col(den)), places)


def rounded_mean(total, count, places: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded once; NULL if count is 0."""
    return rounded_ratio(total, count, places)


def percent(part, whole, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded once; NULL if ``whole`` is 0 or NULL."""
    return rounded_ratio(part, whole, places, scale=100)


HOUR_MICROS = 3_600_000_000


def rounded_duration(total_micros, count, unit_micros: int, places: int = 1) -> Column:
    """Mean duration in units of ``unit_micros`` from a sum of microseconds
    and a row count, rounded once."""
    a = col(total_micros).cast("decimal(38,0)")
    b = (col(count).cast("decimal(20,0)") * F.lit(unit_micros)).cast("decimal(38,0)")
    return _round_integer_ratio(a, b, places)


def rounded_days(total_micros, count, places: int = 1) -> Column:
    """Mean days from a sum of microseconds and a row count, rounded once."""
    return rounded_duration(total_micros, count, DAY_MICROS, places)
