"""Text snippets for reference SQL written in the DuckDB dialect.

Each analysis may carry a reference SQL constant that states what it
returns; the tests run it with DuckDB over the same Parquet tables and
compare.  Rounding there uses the same integer rule as
:func:`agora.functions.measures.rounded_ratio`, so both sides agree to the
last digit even on exact halves.
"""

from __future__ import annotations


def exact_ratio_sql(num: str, den: str, places: int = 2, scale: int = 1) -> str:
    """``num * scale / den`` rounded once, halves away from zero, NULL on a
    zero divisor.  ``num`` and ``den`` have at most two decimal places."""
    a = f"(CAST(({num}) * 100 AS HUGEINT) * {scale})"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    unit = 10**places
    step = "0." + "0" * (places - 1) + "1" if places > 0 else "1"
    return (
        f"(CASE WHEN {b} <> 0 THEN CAST(CAST(sign({a}) * sign({b}) * "
        f"((2 * {unit} * abs({a}) + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0)) * {step} "
        f"AS DECIMAL(18,{places})) END)"
    )


def exact_days_sql(total_micros: str, count: str, places: int = 1, unit_micros: int = 86400000000) -> str:
    """Mean days (or another unit) from a sum of microseconds and a row
    count, rounded once."""
    a = f"CAST({total_micros} AS HUGEINT)"
    b = f"(CAST({count} AS HUGEINT) * {unit_micros})"
    unit = 10**places
    step = "0." + "0" * (places - 1) + "1"
    return (
        f"(CASE WHEN {b} <> 0 THEN CAST(CAST(sign({a}) * "
        f"((2 * {unit} * abs({a}) + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0)) * {step} "
        f"AS DECIMAL(18,{places})) END)"
    )


def micros_sql(start: str, end: str) -> str:
    """Microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"
