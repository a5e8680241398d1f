"""Shared column expressions (exact rounding, periods, durations) and the
DuckDB text used by reference SQL."""
